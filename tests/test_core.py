"""Known answers and edge cases of the core metrics on small hand-made logs."""

from helpers import at, created, done, events, moved

from flowmetrics.operators import core


def _tp(df):
    return {(r.window_start.hour, r.completed) for r in df.collect()}


def test_release_night_is_split_at_midnight(spark):
    night = [done(f"REL-{i}", ts) for i, ts in enumerate([at(23, 58), at(23, 59, 59, 999999), at(0, day=2), at(0, 0, 1, day=2), at(0, 44, day=2)])]
    ev = events(spark, [*night, moved("REL-9", at(23, 58)), created("REL-10", at(0, 5, day=2))])
    assert _tp(core.throughput(ev)) == {(23, 2), (0, 3)}
    assert sorted(r.completed for r in core.throughput(ev, "1 day").collect()) == [2, 3]


def test_throughput_window_edges_and_null_time(spark):
    ev = events(spark, [done("C1", at(10)), done("C2", None)])
    rows = core.throughput(ev).collect()
    assert [(r.window_start, r.window_end, r.completed) for r in rows] == [(at(10), at(11), 1)]


def test_throughput_counts_repeats_and_is_exact_on_text(spark):
    ev = events(spark, [done("C1", at(9)), done("C1", at(9)), ("x", "Card_Done", "C2", "doing", "done", at(9))])
    assert _tp(core.throughput(ev)) == {(9, 2)}


def test_weekly_windows_start_on_thursday(spark):
    ev = events(spark, [done("C1", at(12, day=6))])
    (row,) = core.throughput(ev, "7 days").collect()
    assert row.window_start.weekday() == 3


def test_cycle_time_runs_through_nights_and_ignores_moves(spark):
    ev = events(spark, [created("OPS-7", at(17, 42, 10, day=3)), moved("OPS-7", at(9, day=4)), moved("OPS-7", at(16, day=5), "x", "doing", "blocked"), done("OPS-7", at(8, 3, 40, day=6))])
    assert [(r.card_id, r.cycle_minutes) for r in core.cycle_times(ev).collect()] == [("OPS-7", 2 * 1440 + 14 * 60 + 21.5)]


def test_cycle_time_fan_out_negative_and_whole_seconds(spark):
    ev = events(
        spark,
        [
            created("A", at(9)), created("A", at(10)), done("A", at(11)), done("A", at(12)),
            created("B", at(10)), done("B", at(9)),
            created("C", at(0, 0, 0, 900000)), done("C", at(0, 1, 0, 100000)),
            created(None, at(9)), done(None, at(10)),
        ],
    )
    got = sorted((r.card_id, r.cycle_minutes) for r in core.cycle_times(ev).collect())
    assert [g for g in got if g[0] == "A"] == [("A", 60.0), ("A", 120.0), ("A", 120.0), ("A", 180.0)]
    assert ("B", -60.0) in got and ("C", 1.0) in got
    assert all(g[0] is not None for g in got)


def test_cycle_time_null_time_gives_null(spark):
    ev = events(spark, [created("A", None), done("A", at(10))])
    assert [r.cycle_minutes for r in core.cycle_times(ev).collect()] == [None]


def test_open_cards_age_until_the_last_event_of_any_card(spark):
    last = moved("NEW-3", at(0, day=4))
    ev = events(spark, [created("NEW-3", at(13, 5, day=2)), last, created("OLD-1", at(8, 15)), created("MID-2", at(20, 30)), done("GONE-4", at(7, day=2)), created("GONE-4", at(6))])
    rows = core.aging_wip(ev).collect()
    assert [(r.card_id, r.age_minutes) for r in rows] == [("OLD-1", 3825.0), ("MID-2", 3090.0), ("NEW-3", 2095.0)]
    assert {r.as_of for r in rows} == {at(0, day=4)}


def test_card_completed_before_its_creation_is_not_open(spark):
    skewed = [done("SKEW-1", at(13, 59)), created("SKEW-1", at(14, 1))]
    assert core.aging_wip(events(spark, skewed)).count() == 0


def test_aging_wip_as_of_counts_every_type_and_null_cards(spark):
    ev = events(spark, [created("C1", at(9)), ("e", "card_commented", "C9", None, "x", at(10)), created(None, at(9))])
    rows = core.aging_wip(ev).collect()
    assert {(r.card_id, r.age_minutes) for r in rows} == {("C1", 60.0), (None, 60.0)}


def test_wip_carries_over_quiet_hours(spark):
    ev = events(spark, [moved("A", at(13, 1)), done("A", at(13, 30)), moved("B", at(13, 59)), done("B", at(22)), moved("C", at(7, day=2)), moved("D", at(7, 20, day=2)), moved("E", at(7, 21, day=2))])
    rows = core.wip_timeline(ev).collect()
    assert [(r.window_start, r.entered, r.completed, r.net, r.wip) for r in rows] == [
        (at(13), 2, 1, 1, 1),
        (at(22), 0, 1, -1, 0),
        (at(7, day=2), 3, 0, 3, 3),
    ]


def test_wip_single_done_goes_negative(spark):
    rows = core.wip_timeline(events(spark, [done("C1", at(9))])).collect()
    assert [(r.entered, r.completed, r.wip) for r in rows] == [(0, 1, -1)]


def test_wip_backward_move_does_not_lower_wip(spark):
    ev = events(
        spark,
        [moved("C1", at(9)), moved("C1", at(10), "b", "doing", "todo"), moved("C1", at(11), "c")],
    )
    assert core.wip_timeline(ev).collect()[-1].wip == 2


def test_complete_lifecycles_chain(spark):
    rows = []
    for i in range(30):
        c = f"C{i}"
        rows += [created(c, at(1 + i % 8)), moved(c, at(2 + i % 8, 30)), done(c, at(12 + i % 8))]
    ev = events(spark, rows)
    assert core.cycle_times(ev).count() == 30
    assert sum(r.completed for r in core.throughput(ev).collect()) == 30
    assert core.wip_timeline(ev).collect()[-1].wip == 0
    assert core.aging_wip(ev).count() == 0
