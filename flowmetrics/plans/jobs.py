"""Batch jobs that write tables: snapshots, compaction, history merge, card state."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.model import EVENT_COLUMNS
from flowmetrics.operators.audit import compact_events
from flowmetrics.operators.core import completions, throughput
from flowmetrics.operators.status import last_status
from flowmetrics.operators.trusted import quarantined_events, trusted_events
from flowmetrics.plans.workspace import path_exists, remove_own
from flowmetrics.sources.store import write_snapshot


def snapshot_job(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the cycle-time and WIP snapshot folders; return the stored cycle rows."""
    write_snapshot(events, out_dir)
    return spark.read.parquet(f"{out_dir.rstrip('/')}/cycle_times")


def compaction_job(spark: SparkSession, events: DataFrame, out_path: str) -> DataFrame:
    """Write the log without exact repeated rows as a new Parquet table; return it."""
    compact_events(events).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def _same_row() -> list:
    return [F.col(f"n.{c}").eqNullSafe(F.col(f"h.{c}")) for c in EVENT_COLUMNS]


def new_rows(candidates: DataFrame, log: DataFrame) -> DataFrame:
    """Candidate rows equal (null-safely, on all six columns) to no log row; repeats among them kept.

    Rows whose six columns are all null carry no event and are left out. Only
    log rows inside the candidates' time range (or without a time) can match,
    so the log is filtered to that range before the anti-join shuffles it: an
    append of a day of events touches that day of history, not all of it.
    """
    some_value = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in EVENT_COLUMNS])
    cand = candidates.select(*EVENT_COLUMNS).where(some_value)
    span = cand.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).select(F.struct("lo", "hi")).scalar()
    hist = log.select(*EVENT_COLUMNS).where(
        F.col("ts").isNull() | ((F.col("ts") >= span["lo"]) & (F.col("ts") <= span["hi"]))
    )
    cond = reduce(lambda a, b: a & b, _same_row())
    return (
        cand.alias("n")
        .join(hist.alias("h"), cond, "left_anti")
        .select(*[F.col(f"n.{c}").alias(c) for c in EVENT_COLUMNS])
    )


def append_new_events(spark: SparkSession, history: DataFrame, incoming: DataFrame, log_path: str) -> DataFrame:
    """Merge ``incoming`` events into the Parquet event log at ``log_path``.

    The log starts as a copy of ``history`` when it does not exist yet. Only
    rows the log does not already hold are appended, so replays and a second
    run with the same input add nothing. A copy that broke off before it was
    committed is completed first. Returns the merged log.
    """
    history = history.select(*EVENT_COLUMNS)
    if not path_exists(spark, log_path):
        history.write.mode("errorifexists").parquet(log_path)
    elif not path_exists(spark, f"{log_path.rstrip('/')}/_SUCCESS"):
        missing = f"{log_path.rstrip('/')}_missing-{uuid.uuid4().hex[:12]}"
        history.exceptAll(spark.read.schema(history.schema).parquet(log_path)).write.parquet(missing)
        spark.read.parquet(missing).write.mode("append").parquet(log_path)
        remove_own(spark, missing)
    log = spark.read.parquet(log_path)
    run = uuid.uuid4().hex[:12]
    # Stage the incoming rows once: decoding is the expensive part and both
    # the time span and the anti-join read them; the staged copy also cuts
    # the lineage if an executor is lost.
    incoming_path = f"{log_path.rstrip('/')}_incoming-{run}"
    incoming.select(*EVENT_COLUMNS).write.mode("errorifexists").parquet(incoming_path)
    fresh = new_rows(spark.read.parquet(incoming_path), log)
    # Materialise the delta before appending: it is computed from the log it extends.
    staged = f"{log_path.rstrip('/')}_staging-{run}"
    fresh.write.mode("errorifexists").parquet(staged)
    spark.read.parquet(staged).write.mode("append").parquet(log_path)
    remove_own(spark, incoming_path)
    remove_own(spark, staged)
    return spark.read.parquet(log_path)


def reconciled_throughput(log: DataFrame, live: DataFrame, every: str = "1 hour") -> DataFrame:
    """True completions per window from the captured log beside the live counts, and the correction between them.

    Rows of the log that are equal in all event columns are one completion. A stream
    drops late completions, counts redeliveries and withholds open windows; the log has
    every record, so none of this affects it.
    """
    true = throughput(completions(log).select(*EVENT_COLUMNS).distinct(), every)
    both = true.join(live.select("window_start", F.col("completed").alias("live_completed")), "window_start", "left")
    correction = F.col("completed") - F.coalesce(F.col("live_completed"), F.lit(0))
    return both.select("window_start", "window_end", "live_completed", "completed", correction.alias("correction"))


def reconcile_job(spark: SparkSession, log: DataFrame, live: DataFrame, out_path: str) -> DataFrame:
    """Write the corrected throughput table, replacing an earlier one; the same inputs give the same table."""
    reconciled_throughput(log, live).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def trusted_log_job(events: DataFrame, out_dir: str) -> None:
    """Write the trusted log to ``events/`` and what cannot be used to ``quarantine/``, with the reason."""
    trusted_events(events).write.mode("errorifexists").parquet(f"{out_dir}/events")
    quarantined_events(events).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def card_state(events: DataFrame) -> DataFrame:
    """One row per card: latest status and time, event count and whether it was ever completed."""
    return last_status(events)
