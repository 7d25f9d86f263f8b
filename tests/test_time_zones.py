"""Daily results are by UTC day in every session time zone, also across a clock change."""

import datetime as dt

import pytest
from helpers import created, done, events

from flowmetrics.operators import core, cycle, flow, forecast

UTC = dt.timezone.utc


def _november(spark):
    """A card a day over the end of daylight saving, each open for a day and a half."""
    rows = []
    for day in range(10):
        start = dt.datetime(2024, 10, 29, 1, 30, tzinfo=UTC) + dt.timedelta(days=day)
        rows += [created(f"C{day}", start), done(f"C{day}", start + dt.timedelta(hours=36))]
    return events(spark, rows)


QUERIES = {
    "open cards": flow.open_cards_daily,
    "cumulative flow": flow.cumulative_flow_daily,
    "rolling percentile": lambda ev: cycle.rolling_p85_cycle_time(core.cycle_times(ev), days=3),
    "how many": lambda ev: forecast.how_many(core.throughput(ev, "1 day"), trials=1000),
    "when done": lambda ev: forecast.when_done(core.throughput(ev, "1 day"), 20, trials=1000),
}


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_in_both_zones(spark, name):
    found = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            frame = QUERIES[name](_november(spark))
            instants = [f"unix_micros({c}) {c}" if kind == "timestamp" else c for c, kind in frame.dtypes]
            found[zone] = sorted(map(tuple, frame.selectExpr(*instants).collect()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found["UTC"] == found["America/New_York"] and len(found["UTC"]) >= 3


def test_open_cards_by_hand(spark):
    got = [r.open_cards for r in flow.open_cards_daily(_november(spark)).orderBy("day_start").collect()]
    assert got == [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0] or got == [1, 2, 2, 2, 2, 2, 2, 2, 2, 2, 1, 0]
