"""Laws that hold on any log, and results that do not depend on partitioning."""

import pytest
from oracle import data_dir, rows_of_spark, same_rows
from pyspark.sql import functions as F

from flowmetrics.operators import audit, core, status
from flowmetrics.plans import report
from flowmetrics.sources import tables


@pytest.fixture(scope="module")
def events(spark):
    return tables.card_events(spark, data_dir("sf0.01"))


def test_totals_and_levels(spark, events):
    done_rows = events.where((F.col("event_type") == "card_done") & F.col("ts").isNotNull()).count()
    assert report.throughput_total(core.throughput(events)).collect()[0].total_completed == done_rows
    timeline = core.wip_timeline(events)
    net = timeline.agg(F.sum("net")).collect()[0][0]
    assert report.latest_wip(timeline).collect()[0].current_wip == net


def test_cycle_rows_equal_fan_out(spark, events):
    per_card = (
        events.where(F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(
            F.count_if(F.col("event_type") == "card_created").alias("a"),
            F.count_if(F.col("event_type") == "card_done").alias("b"),
        )
        .agg(F.sum(F.col("a") * F.col("b")))
        .collect()[0][0]
    )
    assert core.cycle_times(events).count() == per_card


def test_status_intervals_chain_without_gaps(spark, events):
    iv = status.status_intervals(events)
    per_card = iv.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), F.count("valid_to").alias("closed"))
    assert per_card.where(F.col("n") - F.col("closed") != 1).count() == 0
    starts = iv.select("card_id", F.col("valid_from").alias("t"))
    ends = iv.where(F.col("valid_to").isNotNull()).select("card_id", F.col("valid_to").alias("t"))
    assert ends.exceptAll(starts).count() == 0


@pytest.mark.parametrize("fn", [audit.lifecycle_audit, status.status_intervals, status.time_in_status])
def test_results_do_not_depend_on_partitioning(spark, events, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        one = rows_of_spark(fn(events.repartition(1)))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        many = rows_of_spark(fn(events.repartition(13, "event_id")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, why = same_rows(one, many)
    assert ok, why
