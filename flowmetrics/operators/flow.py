"""Flow over time: daily arrivals and departures, cumulative flow, true WIP and gap-filled series.

Every running total here is taken over per-day or per-hour aggregates, whose
row count depends on the time span, not on the data volume. Calendars are
generated from the log's own first and last times with ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.time import day_start, instants
from flowmetrics.model import DEFAULT_WORKFLOW, Workflow

HOUR, DAY = 3600, 86400

_UPTO = (Window.unboundedPreceding, Window.currentRow)


def _calendar(bounds: DataFrame, lo: str, hi: str, step: int, name: str) -> DataFrame:
    """One row per ``step`` seconds from ``lo`` to ``hi`` inclusive; none when the bounds are null."""
    return bounds.where(F.col(lo).isNotNull()).select(
        F.explode(instants(F.col(lo), F.col(hi), step)).alias(name)
    )


def day_calendar(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """UTC days from that of the earliest event time to that of the latest."""
    bounds = events.agg(day_start(F.min(wf.ts)).alias("lo"), day_start(F.max(wf.ts)).alias("hi"))
    return _calendar(bounds, "lo", "hi", DAY, "day_start")


def arrivals_vs_departures_daily(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per UTC day with a creation or completion: both counts, net and the running backlog."""
    counts = (
        events.where(F.col(wf.ts).isNotNull() & F.col(wf.event_type).isin(wf.created, wf.done))
        .groupBy(day_start(F.col(wf.ts)).alias("day_start"))
        .agg(
            F.count_if(F.col(wf.event_type) == F.lit(wf.created)).alias("created"),
            F.count_if(F.col(wf.event_type) == F.lit(wf.done)).alias("completed"),
        )
        .withColumn("net", F.col("created") - F.col("completed"))
    )
    upto = Window.orderBy("day_start").rowsBetween(*_UPTO)
    return counts.withColumn("backlog", F.sum("net").over(upto).cast("bigint"))


def cumulative_flow_daily(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Cumulative flow: per (day, status) the moves into that status by the day's end."""
    per_day = (
        events.where(F.col(wf.to_status).isin(*wf.statuses) & F.col(wf.ts).isNotNull())
        .groupBy(day_start(F.col(wf.ts)).alias("day_start"), F.col(wf.to_status).alias("status"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    grid = day_calendar(events, wf).select(
        "day_start", F.explode(F.array(*[F.lit(s) for s in wf.statuses])).alias("status")
    )
    upto = Window.partitionBy("status").orderBy("day_start").rowsBetween(*_UPTO)
    return grid.join(per_day, ["day_start", "status"], "left").select(
        "day_start",
        "status",
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(upto).cast("bigint").alias("arrivals"),
    )


def open_cards_daily(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """True WIP per day: cards started before the day's end and not finished before it.

    A card starts at its first creation and finishes at its first completion at
    or after that start. Each card adds +1 on its start day and -1 on its
    finish day; the running sum of those per-day changes is the open count.
    """
    item = wf.item
    starts = (
        events.where((F.col(wf.event_type) == F.lit(wf.created)) & F.col(item).isNotNull() & F.col(wf.ts).isNotNull())
        .groupBy(F.col(item).alias("card_id"))
        .agg(F.min(wf.ts).alias("start"))
    )
    dones = events.where(
        (F.col(wf.event_type) == F.lit(wf.done)) & F.col(item).isNotNull() & F.col(wf.ts).isNotNull()
    ).select(F.col(item).alias("card_id"), F.col(wf.ts).alias("_done"))
    finishes = (
        dones.join(starts, "card_id", "inner")
        .where(F.col("_done") >= F.col("start"))
        .groupBy("card_id")
        .agg(F.min("_done").alias("finish"))
    )
    changes = (
        starts.select(day_start(F.col("start")).alias("day_start"), F.lit(1).alias("d"))
        .unionByName(finishes.select(day_start(F.col("finish")).alias("day_start"), F.lit(-1).alias("d")))
        .groupBy("day_start")
        .agg(F.sum("d").alias("d"))
    )
    upto = Window.orderBy("day_start").rowsBetween(*_UPTO)
    return (
        day_calendar(events, wf)
        .join(changes, "day_start", "left")
        .select("day_start", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(upto).cast("bigint").alias("open_cards"))
    )


def throughput_gapfilled(hourly: DataFrame, step: int = HOUR) -> DataFrame:
    """A throughput series with every window from the first to the last, empty ones as 0."""
    bounds = hourly.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    spine = _calendar(bounds, "lo", "hi", step, "window_start")
    return spine.join(hourly.select("window_start", "completed"), "window_start", "left").select(
        "window_start", F.coalesce(F.col("completed"), F.lit(0)).cast("bigint").alias("completed")
    )


def wip_gapfilled(timeline: DataFrame, step: int = HOUR) -> DataFrame:
    """A WIP timeline with every window present; quiet windows carry the last WIP level."""
    bounds = timeline.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    spine = _calendar(bounds, "lo", "hi", step, "window_start")
    upto = Window.orderBy("window_start").rowsBetween(*_UPTO)
    joined = spine.join(timeline, "window_start", "left")
    return joined.select(
        "window_start",
        F.coalesce(F.col("entered"), F.lit(0)).cast("bigint").alias("entered"),
        F.coalesce(F.col("completed"), F.lit(0)).cast("bigint").alias("completed"),
        F.coalesce(F.col("net"), F.lit(0)).cast("bigint").alias("net"),
        F.last("wip", ignorenulls=True).over(upto).cast("bigint").alias("wip"),
    )


def _week(c: str):
    return F.window(c, "7 days").start.alias("week_start")


def littles_law_weekly(wip_hours: DataFrame, cycle: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per week: mean hourly WIP against throughput per day x mean cycle time (in days)."""
    wip = wip_hours.groupBy(_week("window_start")).agg(F.avg("wip").alias("avg_wip"))
    done = hourly.groupBy(_week("window_start")).agg(F.sum("completed").cast("bigint").alias("completed"))
    cyc = (
        cycle.where(F.col("done_at").isNotNull())
        .groupBy(_week("done_at"))
        .agg(F.avg("cycle_minutes").alias("avg_cycle_minutes"))
    )
    return (
        wip.join(done, "week_start", "left")
        .join(cyc, "week_start", "left")
        .select(
            "week_start",
            "avg_wip",
            F.coalesce(F.col("completed"), F.lit(0)).cast("bigint").alias("completed"),
            "avg_cycle_minutes",
        )
        .withColumn("throughput_per_day", F.col("completed") / F.lit(7.0))
        .withColumn("implied_wip", F.col("throughput_per_day") * F.col("avg_cycle_minutes") / F.lit(1440.0))
    )
