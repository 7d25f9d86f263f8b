"""Jobs that write tables: snapshots replace their folders, the merged log never duplicates."""

import os

from helpers import at, created, done, events, moved

from flowmetrics.plans import jobs, queries
from flowmetrics.sources.store import read_metrics
from flowmetrics.plans import report


def test_snapshot_twice_leaves_same_contents(spark, scratch):
    ev = events(spark, [created("C1", at(9)), moved("C1", at(9, 30)), done("C1", at(12))])
    for _ in range(2):
        cyc = jobs.snapshot_job(spark, ev, f"{scratch}/m")
    assert [r.cycle_minutes for r in cyc.collect()] == [180.0]
    assert spark.read.parquet(f"{scratch}/m/wip").count() == 2


def test_report_from_store_equals_direct_report(spark, scratch):
    ev = events(spark, [created("C1", at(9)), done("C1", at(10)), created("C2", at(9)), done("C2", at(12))])
    jobs.snapshot_job(spark, ev, f"{scratch}/m")
    from flowmetrics.operators import core

    core.throughput(ev).write.parquet(f"{scratch}/thr")
    stored = report.build_report(*read_metrics(spark, f"{scratch}/m", f"{scratch}/thr"), sla_minutes=60, exact=True)
    direct = report.build_report(core.cycle_times(ev), core.throughput(ev), core.wip_timeline(ev), 60, exact=True)
    assert stored.collect() == direct.collect()


def test_history_append_is_idempotent(spark, scratch):
    history = events(spark, [created("C1", at(9)), created("C1", at(9))])
    feed = events(spark, [created("C1", at(9)), done("C1", at(10)), done("C1", at(10)), (None,) * 6])
    first = jobs.append_new_events(spark, history, feed, f"{scratch}/log").count()
    second = jobs.append_new_events(spark, history, feed, f"{scratch}/log").count()
    assert first == second == 4


def test_compaction_keeps_one_of_each_row(spark, scratch):
    ev = events(spark, [created("C1", at(9)), created("C1", at(9)), created("C1", at(10))])
    out = jobs.compaction_job(spark, ev, f"{scratch}/c")
    assert out.count() == 2
    assert queries.REPORT_TARGET_MINUTES == 1440.0


def test_interrupted_first_copy_is_completed(spark, scratch):
    history = events(spark, [created("C1", at(9)), created("C1", at(9)), done("C1", at(10)), created("C2", at(9))])
    feed = events(spark, [done("C2", at(11))])
    # One row arrived, the commit never came.
    history.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/log")
    merged = jobs.append_new_events(spark, history, feed, f"{scratch}/log")
    assert sorted(map(str, merged.collect())) == sorted(map(str, history.unionByName(feed).collect()))
    assert jobs.append_new_events(spark, history, feed, f"{scratch}/log").count() == 5
    assert os.listdir(scratch) == ["log"]
