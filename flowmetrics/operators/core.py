"""The four core flow metrics: throughput, cycle time, aging work and WIP.

Each takes an event DataFrame (batch, or for throughput also a stream) and
returns a DataFrame; nothing is collected. Filters on literal labels come
first so Catalyst pushes them into the Parquet scan, and only the columns a
metric needs are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.time import minutes_between
from flowmetrics.model import DEFAULT_WORKFLOW, Workflow


def completions(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Completion rows (event type exactly the done label) with a known time."""
    return events.where((F.col(wf.event_type) == F.lit(wf.done)) & F.col(wf.ts).isNotNull())


def throughput(events: DataFrame, every: str = "1 hour", wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Completion events per tumbling window ``[start, start + every)``.

    Counts events, not distinct cards, so a repeated completion counts twice.
    Empty windows have no row. Works on a stream as well; the filter runs
    before any watermark, so only completions advance event time.
    """
    done = completions(events, wf)
    return (
        done.groupBy(F.window(wf.ts, every).alias("w"))
        .agg(F.count(F.lit(1)).alias("completed"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.col("completed"),
        )
    )


def cycle_times(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Minutes from creation to completion, one row per (creation, completion) pair of a card.

    A card with a creations and b completions gives a x b rows; statuses and
    order are not checked, so negative durations stay. The pairing is an
    equi-join on the card key; AQE splits a key that is skewed on either side.
    """
    item = wf.item
    created = events.where((F.col(wf.event_type) == F.lit(wf.created)) & F.col(item).isNotNull()).select(
        F.col(item).alias("card_id"), F.col(wf.ts).alias("created_at")
    )
    done = events.where((F.col(wf.event_type) == F.lit(wf.done)) & F.col(item).isNotNull()).select(
        F.col(item).alias("card_id"), F.col(wf.ts).alias("done_at")
    )
    return created.join(done, "card_id", "inner").select(
        "card_id",
        "created_at",
        "done_at",
        minutes_between(F.col("created_at"), F.col("done_at")).alias("cycle_minutes"),
    )


def latest_event_time(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW):
    """Scalar subquery: the largest non-null event time over all rows."""
    return events.agg(F.max(wf.ts)).scalar()


def open_creations(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Creations whose card has no completion at any time, aged at the log's latest time; unordered.

    ``as_of`` is the log's own latest time, never the wall clock, so the result
    is reproducible. Creations without a card id always stay open.
    """
    item = wf.item
    created = events.where(F.col(wf.event_type) == F.lit(wf.created)).select(
        F.col(item).alias("card_id"), F.col(wf.ts).alias("created_at")
    )
    finished = events.where((F.col(wf.event_type) == F.lit(wf.done)) & F.col(item).isNotNull()).select(
        F.col(item).alias("card_id")
    )
    as_of = latest_event_time(events, wf)
    return (
        created.join(finished, "card_id", "left_anti")
        .select(
            "card_id",
            "created_at",
            as_of.alias("as_of"),
        )
        .withColumn("age_minutes", minutes_between(F.col("created_at"), F.col("as_of")))
    )


def aging_wip(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Open creations, oldest first, ties by card id."""
    return open_creations(events, wf).orderBy(
        F.col("age_minutes").desc_nulls_last(), F.col("card_id").asc_nulls_first()
    )


def wip_counts(events: DataFrame, every: str = "1 hour", wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Entries to the active status and completions per window, before the running sum."""
    moves = events.where(
        F.col(wf.to_status).isin(wf.active_status, wf.done_status) & F.col(wf.ts).isNotNull()
    )
    return (
        moves.groupBy(F.window(wf.ts, every).start.alias("window_start"))
        .agg(
            F.count_if(F.col(wf.to_status) == F.lit(wf.active_status)).alias("entered"),
            F.count_if(F.col(wf.to_status) == F.lit(wf.done_status)).alias("completed"),
        )
        .withColumn("net", F.col("entered") - F.col("completed"))
    )


def running_wip(counts: DataFrame) -> DataFrame:
    """Add the running sum of ``net`` in window order.

    The sum runs over the aggregated windows, one row per window, whose number
    depends on the time span and not on the data volume, so one ordered pass
    is cheap at any scale.
    """
    upto = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "window_start",
        "entered",
        "completed",
        "net",
        F.sum("net").over(upto).cast("bigint").alias("wip"),
    ).orderBy("window_start")


def wip_timeline(events: DataFrame, every: str = "1 hour", wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per window: entries to doing, completions, net change and the WIP level at its end.

    Keyed on the status moved to, so a backward move does not lower WIP and a
    skip straight to done does. Only windows with a move appear; WIP may be
    negative on a log that starts mid-flow.
    """
    return running_wip(wip_counts(events, every, wf))


# A well-formed card key is <BOARD>-<number> with an upper-case board code.
CARD_KEY = r"^([A-Z]+)-([0-9]+)$"


def throughput_by_board(events: DataFrame, every: str = "1 day", wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Completions per window and board, the board being the prefix of a well-formed card key.

    Completions whose card id is not a well-formed key (lower-cased, free
    text, null) are counted under a null board, so the boards sum to the
    window's throughput.
    """
    done = completions(events, wf)
    board = F.when(F.col(wf.item).rlike(CARD_KEY), F.regexp_extract(F.col(wf.item), CARD_KEY, 1))
    return (
        done.groupBy(F.window(wf.ts, every).alias("w"), board.alias("board"))
        .agg(F.count(F.lit(1)).alias("completed"))
        .select(F.col("w.start").alias("window_start"), "board", "completed")
    )
