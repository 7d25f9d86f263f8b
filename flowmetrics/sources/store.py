"""The metric store: Parquet snapshot folders and their read-back.

A snapshot holds ``cycle_times/`` and ``wip/`` under one directory; each is
replaced as a whole on every run, so running a job twice leaves the same
contents. Read-back uses the stored schema and only the columns a report
needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.model import DEFAULT_WORKFLOW, Workflow
from flowmetrics.operators.core import cycle_times, wip_timeline


def write_snapshot(events: DataFrame, out_dir: str, wf: Workflow = DEFAULT_WORKFLOW) -> None:
    """Overwrite ``cycle_times/`` with the cycle rows and ``wip/`` with the hourly WIP timeline."""
    base = out_dir.rstrip("/")
    cycle_times(events, wf).write.mode("overwrite").parquet(f"{base}/cycle_times")
    wip_timeline(events, "1 hour", wf).write.mode("overwrite").parquet(f"{base}/wip")


def read_snapshot(spark: SparkSession, metrics_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored cycle rows and WIP timeline, with their stored schemas."""
    base = metrics_dir.rstrip("/")
    return spark.read.parquet(f"{base}/cycle_times"), spark.read.parquet(f"{base}/wip")


def read_metrics(spark: SparkSession, metrics_dir: str, throughput_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables a report reads: cycle rows, throughput windows and the WIP timeline."""
    cycle, wip = read_snapshot(spark, metrics_dir)
    throughput = spark.read.parquet(throughput_path)
    return (
        cycle.select("card_id", "cycle_minutes"),
        throughput.select("completed"),
        wip.select("window_start", "wip"),
    )
