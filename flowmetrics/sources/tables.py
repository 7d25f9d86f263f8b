"""Load the input tables of a data folder by name.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Reading is
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def card_events(spark: SparkSession, folder: str) -> DataFrame:
    """The persisted history of card status changes."""
    return table(spark, folder, "card_events")


def board_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records of the board topic as landed (partition, offset, key, payload, times)."""
    return table(spark, folder, "board_feed")


def sla_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle-time targets: target_id, target_minutes, label."""
    return table(spark, folder, "sla_targets")
