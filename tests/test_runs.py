"""The trusted log, runs of cards, and the forecasts and reports built on them, on small logs made up for the tests."""

import datetime as dt

import pytest
from helpers import at, created, done, events, moved

from flowmetrics.operators import runs, trusted


def _trusted(spark, rows):
    return trusted.trusted_events(events(spark, rows))


def _runs(spark, rows):
    return runs.card_runs(_trusted(spark, rows))


def _by_run(frame):
    return {(r.card_id, r.run): r for r in frame.collect()}


def test_spellings_and_cut_fractions_are_one_event(spark):
    log = _trusted(spark, [
        ("e1", "card_done", "AB-7", "doing", "done", at(9, 0, 5, 250_000)),
        ("e1", " Card_Done ", "ab-7", "DOING", " dоne", at(9, 0, 5)),  # a Cyrillic letter in the status
        ("e1", "card_done", "AB-7", "doing", "done", at(9, 0, 6)),
    ])
    assert sorted(tuple(r) for r in log.collect()) == [
        ("e1", "card_done", "AB-7", "doing", "done", at(9, 0, 5, 250_000)), ("e1", "card_done", "AB-7", "doing", "done", at(9, 0, 6))]


def test_cleaning_again_changes_nothing(spark):
    odd = [("e", " ", "ß-1", None, "Straße", at(9)), ("e", "QA", " x-01", "", "İn", at(9)), (None, "card_moved", "b-2", "o", "О", at(9))]
    once = trusted.clean_events(events(spark, odd))
    again = trusted.clean_events(once.drop("reason"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, once.collect()))


def test_unusable_events_are_quarantined_with_a_reason(spark):
    rows = [("1", "card_done", None, None, None, at(9)), ("2", "card_done", "AB-7\n", None, None, at(9)), ("3", " ", "AB-7", None, None, at(9)),
            ("4", "card_done", "AB-7", None, None, None), ("5", "card_done", "7-AB", None, None, None), ("6", "odd", "AB-7", None, "odd", at(9))]
    log = events(spark, rows)
    assert {r.event_id: r.reason for r in trusted.quarantined_events(log).collect()} == {
        "1": "no_card", "2": "no_card", "3": "no_type", "4": "no_time", "5": "no_card"}
    assert [r.event_id for r in trusted.trusted_events(log).collect()] == ["6"]


def test_reused_ids_repeats_and_reopened_cards(spark):
    rows = [
        # One key used for two cards, the first completion sent twice.
        created("A-1", at(8)), moved("A-1", at(9)), done("A-1", at(10)), done("A-1", at(10)),
        created("A-1", at(12)), done("A-1", at(12, 30)),
        # Reopened and finished again; reopened and left open.
        created("B-1", at(8)), done("B-1", at(9)), moved("B-1", at(10), src="done"), done("B-1", at(11)),
        created("C-1", at(8)), done("C-1", at(9)), moved("C-1", at(10), src="done"),
        # A completion in the instant of the next creation belongs to the next run.
        created("D-1", at(8)), created("D-1", at(9), eid="x"), done("D-1", at(9)),
        # Began before the log, or never created.
        moved("E-1", at(7)), created("E-1", at(8)), done("F-1", at(8)),
    ]
    got = {k: (r.created_at, r.started_at, r.done_at, r.reopens, r.cycle_minutes) for k, r in _by_run(_runs(spark, rows)).items()}
    assert got == {
        ("A-1", 1): (at(8), at(9), at(10), 0, 120.0), ("A-1", 2): (at(12), None, at(12, 30), 0, 30.0),
        ("B-1", 1): (at(8), at(10), at(11), 1, 180.0), ("C-1", 1): (at(8), at(10), None, 1, None),
        ("D-1", 1): (at(8), None, None, 0, None), ("D-1", 2): (at(9), None, at(9), 0, 0.0),
    }


def test_runs_continue_over_many_hours_of_one_card(spark):
    day = dt.timedelta(days=1)
    rows = [created("A-1", at(0) + i * day, eid=f"c{i}") for i in range(5)] + [done("A-1", at(5) + i * day, eid=f"d{i}") for i in range(5)]
    assert [(k[1], r.cycle_minutes) for k, r in sorted(_by_run(_runs(spark, rows)).items())] == [(i, 300.0) for i in range(1, 6)]


@pytest.fixture(scope="module")
def finished_and_open(spark):
    """Four cards finished after 1, 2, 3 and 3 hours; open ones of 30 minutes, 2 hours and 10 hours, and an abandoned one."""
    rows = []
    for i, hours in enumerate([1, 2, 3, 3]):
        rows += [created(f"A-{i}", at(1, i)), done(f"A-{i}", at(1 + hours, i))]
    rows += [created("O-1", at(11, 30)), created("O-2", at(10)), created("O-3", at(2))]
    rows += [created("O-4", at(1), eid="old"), created("O-4", at(11)), done("O-4", at(12))]
    return _runs(spark, rows).cache()


def _noon(spark):
    from pyspark.sql import functions as F

    return F.lit(at(12)).cast("timestamp")


def test_forecast_looks_at_slower_cards_only(spark, finished_and_open):
    got = {r.card_id: (r.age_minutes, r.peers, r.p50_minutes, r.p85_minutes) for r in runs.open_card_forecast(finished_and_open, _noon(spark)).collect()}
    assert got == {"O-1": (30.0, 5, 120.0, 180.0), "O-2": (120.0, 2, 180.0, 180.0), "O-3": (600.0, 0, None, None)}


def test_forecast_is_the_same_in_small_ranges(spark, finished_and_open):
    whole = sorted(map(tuple, runs.open_card_forecast(finished_and_open, _noon(spark)).collect()))
    assert sorted(map(tuple, runs.open_card_forecast(finished_and_open, _noon(spark), rank_rows=1).collect())) == whole


def test_survival_counts_open_cards(spark, finished_and_open):
    got = [tuple(r) for r in runs.cycle_time_survival(finished_and_open, _noon(spark)).orderBy("age_hours").collect()]
    # Eight runs: finished at 1, 1, 2, 3 and 3 hours, open at 0, 2 and 10.
    assert [r[:3] for r in got] == [(1, 7, 2), (2, 5, 1), (3, 3, 2)]
    assert [r[3] for r in got] == pytest.approx([5 / 7, 5 / 7 * 4 / 5, 5 / 7 * 4 / 5 / 3])


def test_scorecard_months_balance(spark):
    jan, mar = at(9, day=20), dt.datetime(2025, 3, 2, 9)
    rows = [created("A-1", jan), done("A-1", mar), created("A-2", jan), done("A-2", jan + dt.timedelta(hours=2)), created("B-1", mar), moved("B-1", dt.datetime(2025, 4, 1))]
    log = _trusted(spark, rows)
    got = [tuple(r) for r in runs.team_flow_scorecard(runs.card_runs(log), log.selectExpr("max(ts) as t").scalar()).orderBy("board", "month_start").collect()]
    month = lambda m: dt.datetime(2025, m, 1)
    assert got == [
        ("A", month(1), 2, 1, 1, 120.0, 120.0), ("A", month(2), 0, 0, 1, None, None), ("A", month(3), 0, 1, 0, 59040.0, 59040.0),
        ("A", month(4), 0, 0, 0, None, None), ("B", month(3), 1, 0, 1, None, None), ("B", month(4), 0, 0, 1, None, None)]


def test_empty_log(spark):
    none = _runs(spark, [])
    assert none.count() == runs.open_card_forecast(none, _noon(spark)).count() == runs.cycle_time_survival(none, _noon(spark)).count() == 0
    assert runs.team_flow_scorecard(none, _noon(spark)).count() == 0
