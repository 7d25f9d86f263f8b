"""Report parts: summary, SLA, slowest cards, totals and the one-row report."""

import json

from helpers import at, cycles

from flowmetrics.operators import cycle, sla
from flowmetrics.plans import report


def test_summary_of_a_week_of_tickets(spark):
    minutes = [7.0, 33.0, 33.0, 410.5, 1500.0, -4.0, None]
    for exact in (True, False):
        (r,) = cycle.cycle_time_summary(cycles(spark, [(f"T{i}", m) for i, m in enumerate(minutes)]), exact).collect()
        assert tuple(r) == (7, 329.9, 33.0, 1500.0, 1500.0, 1500.0)


def test_percentiles_rank_repeated_and_spread_values(spark):
    data = [(f"T{i}", float(i * i % 997)) for i in range(400)]
    ranked = sorted(m for _, m in data)
    (r,) = cycle.cycle_time_summary(cycles(spark, data), True).collect()
    assert (r.median_minutes, r.p85_minutes, r.p95_minutes) == (ranked[199], ranked[339], ranked[379])


def test_median_is_an_observed_value(spark):
    (r,) = cycle.cycle_time_summary(cycles(spark, [("a", 30.0), ("b", 90.0)]), True).collect()
    assert r.median_minutes == 30.0


def test_summary_empty(spark):
    (r,) = cycle.cycle_time_summary(cycles(spark, []), True).collect()
    assert tuple(r) == (0, None, None, None, None, None)


def test_attainment_counts_the_target_itself(spark):
    cyc = cycles(spark, [(f"T{i}", m) for i, m in enumerate([15.0, 45.0, 45.0, 200.0, 201.0, 900.0, 4000.0])])
    got = {t: sla.sla_attainment(cyc, t).collect()[0].attainment_pct for t in (14.9, 45, 200, 5000)}
    assert got == {14.9: 0.0, 45: 42.9, 200: 57.1, 5000: 100.0}
    assert sla.sla_attainment(cyc.limit(0), 45).collect()[0].attainment_pct == 0.0


def test_sla_half_even_and_null_misses(spark):
    one_of_16 = cycles(spark, [("a", 1.0)] + [(f"b{i}", 100.0) for i in range(15)])
    assert sla.sla_attainment(one_of_16, 10).collect()[0].attainment_pct == 6.2
    with_null = cycles(spark, [("a", 30.0), ("b", None)])
    assert sla.sla_attainment(with_null, 60).collect()[0].attainment_pct == 50.0


def test_sla_by_target_is_monotone_and_handles_nulls(spark):
    cyc = cycles(spark, [("a", 30.0), ("b", 60.0), ("c", 90.0), ("d", None), ("e", -5.0)])
    targets = spark.createDataFrame(
        [(1, 60.0, "x"), (2, 0.0, "zero"), (3, None, "unset"), (4, 60.0, "again"), (5, 1000.0, None)],
        "target_id bigint, target_minutes double, label string",
    )
    got = {r.target_id: r.attainment_pct for r in sla.sla_attainment_by_target(cyc, targets).collect()}
    assert got == {1: 60.0, 2: 20.0, 3: None, 4: 60.0, 5: 80.0}


def test_slowest_cards_come_longest_first(spark):
    cyc = cycles(spark, [("T5", 61.5), ("T1", 8000.0), ("T4", None), ("T9", 61.5), ("T2", 720.0)])
    assert [r.card_id for r in report.top_slowest(cyc, 4).collect()] == ["T1", "T2", "T5", "T9"]


WINDOWS = "window_start timestamp, window_end timestamp, completed bigint"


def test_throughput_total_of_a_day_and_of_nothing(spark):
    day = spark.createDataFrame([(at(h), at(h + 1), h * h) for h in range(0, 23, 2)], WINDOWS)
    assert report.throughput_total(day).first().total_completed == sum(h * h for h in range(0, 23, 2))
    assert report.throughput_total(day.limit(0)).first().total_completed == 0


def test_latest_wip_follows_time_not_row_order(spark):
    levels = spark.createDataFrame([(at(6, day=9), -2), (at(23, day=8), 40), (at(5, day=9), 17)], "window_start timestamp, wip bigint")
    assert report.latest_wip(levels).first().current_wip == -2
    assert report.latest_wip(levels.limit(0)).first().current_wip == 0


def _sprint(spark):
    """Eight tickets of which two took days, a slow morning and a rising level of open work."""
    tickets = cycles(spark, [(f"WEB-{n}", m) for n, m in [(11, 25.5), (12, 310.0), (13, 95.0), (14, 5200.0), (15, 480.0), (16, 61.0), (17, 2890.5), (18, 95.0)]])
    morning = spark.createDataFrame([(at(8), at(9), 1), (at(9), at(10), 0), (at(11), at(12), 7)], WINDOWS)
    open_work = spark.createDataFrame([(at(11), 12), (at(8), 9)], "window_start timestamp, wip bigint")
    return tickets, morning, open_work


def test_report_of_a_sprint(spark):
    (r,) = report.build_report(*_sprint(spark), sla_minutes=480, exact=True).collect()
    summary = r.cycle_time_minutes
    assert (summary.cards, summary.median_minutes, summary.max_minutes) == (8, 95.0, 5200.0)
    assert (r.total_completed, r.current_wip) == (8, 12)
    assert [c.card_id for c in r.slowest_cards] == ["WEB-14", "WEB-17", "WEB-15", "WEB-12", "WEB-13"]
    assert (r.sla.target_minutes, r.sla.attainment_pct) == (480.0, 75.0)


def test_json_report_has_an_sla_only_with_a_target(spark):
    documents = [json.loads(report.report_json(report.build_report(*_sprint(spark), sla_minutes=target, exact=True)).first().report) for target in (None, 60)]
    assert [set(d) for d in documents] == [set(documents[1]) - {"sla"}, set(documents[0]) | {"sla"}]
    assert documents[1]["sla"]["attainment_pct"] == 12.5
    assert documents[0]["slowest_cards"][1] == {"card_id": "WEB-17", "cycle_minutes": 2890.5}


def test_report_before_the_first_completion(spark):
    tickets, morning, open_work = _sprint(spark)
    (r,) = report.build_report(tickets.limit(0), morning.limit(0), open_work, sla_minutes=0).collect()
    assert (r.slowest_cards, r.sla.attainment_pct, r.cycle_time_minutes.cards, r.total_completed, r.current_wip) == ([], 0.0, 0, 0, 12)
