"""Audits and status history, compared with the obvious single-window answer."""

from helpers import at, created, done, events, moved

from flowmetrics.operators import audit, status
from flowmetrics.operators.sequence import with_neighbours
from pyspark.sql import Window
from pyspark.sql import functions as F


def test_audit_rules(spark):
    ev = events(spark, [created("C1", at(9)), done("C1", at(10)), ("x", "Card_Done", "C2", "doing", "Done", at(9))])
    got = sorted((r.card_id, r.event_id, r.violation) for r in audit.lifecycle_audit(ev).collect())
    assert ("C1", "C1-3", "broken_chain") in got
    assert ("C2", "x", "unknown_type") in got and ("C2", "x", "unknown_status") in got
    assert ("C2", "x", "illegal_transition") in got and ("C2", "x", "broken_chain") in got
    assert len(got) == 5


def test_clean_log_has_no_violations(spark):
    ev = events(spark, [created("C1", at(9)), moved("C1", at(10)), done("C1", at(11))])
    assert audit.lifecycle_audit(ev).count() == 0


def test_neighbours_match_plain_window_across_buckets(spark):
    rows = []
    for i in range(300):
        rows.append((f"e{i:03d}", "card_moved", "HOT" if i % 3 else f"C{i % 7}", "todo", ["todo", "doing"][i % 2],
                     at(i % 24, i % 60, day=1 + i % 5) if i % 17 else None))
    rows += rows[:20]
    ev = events(spark, rows)
    order = ["ts", "event_id", "from_status", "to_status"]
    bucket = F.coalesce(F.floor(F.unix_micros("ts") / F.lit(3_600_000_000)), F.lit(-(2**63))).cast("bigint")
    got = with_neighbours(ev, ["card_id"], order, bucket, prev={"p": F.col("to_status")}, nxt={"n": F.col("ts")})
    w = Window.partitionBy("card_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = ev.select("*", F.lag("to_status").over(w).alias("p"), F.lead("ts").over(w).alias("n"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_status_intervals_and_time_in_status(spark):
    ev = events(spark, [created("C1", at(9)), moved("C1", at(10)), done("C1", at(12)), created("C2", at(11))])
    iv = sorted((r.card_id, r.status, r.valid_from.hour, r.valid_to.hour if r.valid_to else None)
                for r in status.status_intervals(ev).collect())
    assert iv == [("C1", "doing", 10, 12), ("C1", "done", 12, None), ("C1", "todo", 9, 10), ("C2", "todo", 11, None)]
    tis = {(r.card_id, r.status): r.minutes for r in status.time_in_status(ev).collect()}
    assert tis[("C1", "doing")] == 120.0 and tis[("C1", "done")] == 0.0 and tis[("C2", "todo")] == 60.0


def test_flow_efficiency(spark):
    ev = events(spark, [created("C1", at(9)), moved("C1", at(10)), done("C1", at(12)), created("C2", at(9))])
    (r,) = status.flow_efficiency(ev).collect()
    assert (r.card_id, r.active_minutes, r.elapsed_minutes) == ("C1", 120.0, 180.0)
    assert abs(r.efficiency_pct - 200.0 / 3) < 1e-9


def test_last_status_takes_a_null_status_when_it_is_last(spark):
    ev = events(spark, [created("C1", at(9)), ("C1-3", "card_done", "C1", "doing", None, at(10))])
    (r,) = status.last_status(ev).collect()
    assert (r.status, r.events, r.done) == (None, 2, True)


def test_duplicates_and_reuse(spark):
    ev = events(spark, [created("C1", at(9)), created("C1", at(9)), created("C1", at(9), "C1-1b"),
                        done("C1", at(10)), done("C1", at(11), "C1-3")])
    dup = {r.event_id: (r.rows, r.variants, r.conflicting) for r in audit.duplicate_event_ids(ev).collect()}
    assert dup == {"C1-1": (2, 1, False), "C1-3": (2, 2, True)}
    (reuse,) = audit.card_id_reuse(ev).collect()
    assert (reuse.creations, reuse.completions, reuse.cycle_rows) == (3, 2, 6)
