"""Streaming sources.

The board topic is read either from Kafka or from a landing folder where a
connector drops the raw records in files (one folder per landing hour). The
file source reads the folder in file-time order, a bounded number of files
per micro-batch, and remembers in its checkpoint which files it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmetrics.model import EVENT_SCHEMA, FEED_SCHEMA
from flowmetrics.sources.codec import decode_events
from flowmetrics.sources.feed import decode_feed

# Folders that the driver lists itself. A landing folder holds hundreds, and a running query
# looks at all of them whenever it has caught up; beyond 32, Spark would start a task for each.
LISTED_FOLDERS = 1000
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"

FEED_KEEP = ("feed_partition", "feed_offset", "record_key", "appended_at", "landing_batch")


def read_feed_files(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Raw feed records landed as Parquet files under ``landing_dir`` (``landing_batch=N`` folders).

    The source lists by the session's settings for as long as it runs, so a session
    without a value of its own for ``spark.sql.sources.parallelPartitionDiscovery.threshold``
    is given ``LISTED_FOLDERS``, and keeps it.
    """
    if spark.conf.get(_LISTING, None) is None:
        spark.conf.set(_LISTING, str(LISTED_FOLDERS))
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def read_event_files(spark: SparkSession, events_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Typed card events stored as Parquet files, as a stream."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(events_dir)


def decoded_feed(records: DataFrame, keep: tuple[str, ...] = FEED_KEEP) -> DataFrame:
    """The six event columns decoded from feed records, with the record's position and landing info."""
    return decode_feed(records, keep=keep)


def read_topic(
    spark: SparkSession,
    bootstrap: str,
    topic: str = "board.events",
    starting_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic and decode its values into events.

    Needs the ``spark-sql-kafka-0-10`` connector matching the Spark version on
    the classpath. The record's partition and offset come along as
    ``feed_partition`` and ``feed_offset``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load().selectExpr(
        "CAST(key AS STRING) AS record_key",
        "CAST(value AS STRING) AS value",
        "partition AS feed_partition",
        "offset AS feed_offset",
        "timestamp AS appended_at",
    )
    return decode_events(raw, "value", keep=("feed_partition", "feed_offset", "record_key", "appended_at"))
