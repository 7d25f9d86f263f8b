"""Audits of the raw board feed: decode, quarantine, keys, offsets, schema and lateness.

Records that share a (partition, offset) are copies of one landed record, so
per-record results are made distinct on that position, after filtering, so
only the few interesting records are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.model import EVENT_COLUMNS
from flowmetrics.operators.sequence import with_neighbours
from flowmetrics.sources.codec import decoded_columns, parse_payload, parse_sole_object

POSITION = ("feed_partition", "feed_offset")

# Rows per offset bucket in the offset audit; buckets are ranges of offsets.
OFFSET_BUCKET_ROWS = 1_000_000


def decode_feed(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The six typed event columns of every feed record, plus any ``keep`` columns.

    Each payload is parsed once: a filter on decoded columns isn't moved below the
    one-item list, where it would parse the payload again for every column it reads.
    """
    parsed = feed.select(*[F.col(k) for k in keep], parse_payload(F.col("payload")).alias("_parsed"))
    once = parsed.select(*[F.col(k) for k in keep], F.explode(F.array("_parsed")).alias("_wire"))
    return once.select(*decoded_columns(F.col("_wire")), *[F.col(k) for k in keep])


def classify_feed(feed: DataFrame) -> DataFrame:
    """Feed records with their decoded columns and a ``reason``: null when usable,
    ``unreadable`` when the payload is not a JSON object, ``bad_ts`` when the time is missing or invalid."""
    parsed = feed.select("*", parse_payload(F.col("payload")).alias("_wire"))
    decoded = parsed.select("*", *decoded_columns(F.col("_wire")))
    return decoded.withColumn(
        "reason",
        F.when(F.col("_wire").isNull(), F.lit("unreadable")).when(F.col("ts").isNull(), F.lit("bad_ts")),
    ).drop("_wire")


def quarantined(feed: DataFrame) -> DataFrame:
    """One row per quarantined record position: partition, offset, payload as stored, reason."""
    return (
        classify_feed(feed)
        .where(F.col("reason").isNotNull())
        .select(*POSITION, "payload", "reason")
        .dropDuplicates(list(POSITION))
    )


def usable_events(feed: DataFrame) -> DataFrame:
    """Decoded events of the usable records, one per input row, with their record position."""
    return classify_feed(feed).where(F.col("reason").isNull()).select(*EVENT_COLUMNS, *POSITION)


def split_feed(feed: DataFrame, events_dir: str, quarantine_dir: str) -> None:
    """Write usable decoded events and quarantined records to their own new folders."""
    usable_events(feed).write.mode("errorifexists").parquet(events_dir)
    quarantined(feed).write.mode("errorifexists").parquet(quarantine_dir)


def key_mismatches(feed: DataFrame) -> DataFrame:
    """Records whose message key differs (null-safely, exactly) from the card id in their JSON object."""
    rows = feed.select(*POSITION, "record_key", parse_payload(F.col("payload")).alias("_wire"))
    return (
        rows.where(F.col("_wire").isNotNull() & ~F.col("record_key").eqNullSafe(F.col("_wire.card_id")))
        .select(*POSITION, "record_key", F.col("_wire.card_id").alias("card_id"))
        .dropDuplicates(list(POSITION))
    )


def offset_audit(feed: DataFrame, bucket_rows: int = OFFSET_BUCKET_ROWS) -> DataFrame:
    """Per topic partition: records, distinct offsets, repeats, range, out-of-order and conflicting offsets.

    Offsets are first reduced to one row each: record count, landing time, and the
    smallest and largest hash of whole records, which differ when records conflict.
    So payloads are hashed where they are read and never shuffled. Consecutive offsets are then compared within
    offset ranges, so no partition is sorted in a single task.
    """
    # Nulls leave a hash unchanged, so which columns are null is hashed with them.
    record = F.xxhash64(*feed.columns, *[F.col(c).isNull() for c in feed.columns])
    per_offset = feed.select(*POSITION, "appended_at", record.alias("_hash")).groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_rows"),
        (F.min("_hash") != F.max("_hash")).alias("_conflict"),
        F.min("appended_at").alias("_at"),
    )
    stats = per_offset.agg(
        F.min("feed_offset").alias("lo"), F.max("feed_offset").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    width = stats.select(
        F.greatest(
            F.lit(1),
            F.ceil((F.col("hi") - F.col("lo") + 1) / F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(bucket_rows)))),
        ).cast("bigint")
    ).scalar()
    linked = with_neighbours(
        per_offset,
        keys=["feed_partition"],
        order=["feed_offset"],
        bucket=F.floor(F.col("feed_offset") / width).cast("bigint"),
        prev={"_prev_at": F.col("_at")},
    )
    return linked.groupBy("feed_partition").agg(
        F.sum("_rows").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_offsets"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.min("feed_offset").alias("min_offset"),
        F.max("feed_offset").alias("max_offset"),
        F.count_if(F.col("_at") < F.col("_prev_at")).alias("out_of_order"),
        F.count_if("_conflict").alias("conflicting"),
    )


def schema_census(feed: DataFrame) -> DataFrame:
    """Per top-level JSON key: records holding it, JSON-null values and non-string values."""
    mark_of = lambda item: F.try_variant_get(item["mark"], "$", "string")
    fields = F.map_entries(parse_sole_object(F.col("payload"), "map<string, variant>", "mark", mark_of))
    # A key that an object repeats counts once, with its last value.
    later = lambda field, at: F.exists(F.slice("fields", at + 2, F.size("fields")), lambda x: x["key"] == field["key"])
    pairs = (
        feed.select(fields.alias("fields"))
        .select(F.explode(F.filter("fields", lambda field, at: ~later(field, at))).alias("f"))
        .select("f.key", F.coalesce(F.schema_of_variant("f.value"), F.lit("VOID")).alias("kind"))
    )
    return pairs.groupBy(F.col("key").alias("key_name")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == F.lit("VOID")).alias("null_values"),
        F.count_if((F.col("kind") != F.lit("VOID")) & (F.col("kind") != F.lit("STRING"))).alias("non_string"),
    )


def arrival_lag(feed: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Per landing batch: records, timed records, late ones and the lag range in seconds."""
    decoded = decode_feed(feed, keep=("appended_at", "landing_batch"))
    lag = (F.unix_micros("appended_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return (
        decoded.withColumn("_lag", lag)
        .groupBy("landing_batch")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("ts").alias("timed"),
            F.count_if(F.col("_lag") > F.lit(late_seconds)).alias("late"),
            F.max("_lag").alias("max_lag_seconds"),
            F.min("_lag").alias("min_lag_seconds"),
        )
    )
