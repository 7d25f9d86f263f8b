"""Approximate activity counts from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.time import day_start
from flowmetrics.model import DEFAULT_WORKFLOW, Workflow

# HLL sketch size 2^14 buckets: about 0.8 percent standard error. Small
# cardinalities are held as exact coupon lists, so quiet days count exactly.
HLL_LG_K = 14


def daily_card_sketches(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per UTC day: exact row count and an HLL sketch of the distinct card ids touched.

    Day sketches merge with ``hll_union_agg``, so weeks or years of distinct
    cards come from the stored day rows without rescanning events.
    """
    return (
        events.where(F.col(wf.ts).isNotNull() & F.col(wf.item).isNotNull())
        .groupBy(day_start(F.col(wf.ts)).alias("day_start"))
        .agg(F.count(F.lit(1)).alias("events"), F.hll_sketch_agg(F.col(wf.item), lg_k).alias("sketch"))
    )


def approx_active_cards_daily(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per UTC day: events and the approximate number of distinct cards touched."""
    return daily_card_sketches(events, wf).select(
        "day_start", "events", F.hll_sketch_estimate("sketch").alias("active_cards")
    )


def active_cards_between(sketches: DataFrame, start, end) -> DataFrame:
    """Approximate distinct cards touched in ``[start, end)`` by merging stored day sketches."""
    picked = sketches.where((F.col("day_start") >= F.lit(start)) & (F.col("day_start") < F.lit(end)))
    return picked.agg(
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(0)).alias("active_cards"),
    )
