"""Publishing events as keyed JSON records, to Kafka or to a record folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowmetrics.sources.codec import encode_events


def publish_to_kafka(events: DataFrame, bootstrap: str, topic: str = "board.events", checkpoint: str | None = None):
    """Write events to a Kafka topic keyed by card id; a stream returns its ``StreamingQuery``.

    Spark's Kafka sink is at-least-once; readers deduplicate by event id.
    """
    records = encode_events(events)
    if events.isStreaming:
        writer = (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("topic", topic)
        )
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()
    return None


def publish_to_folder(events: DataFrame, out_dir: str) -> None:
    """Write the same (key, value) records as Parquet, for replay or tests without a broker."""
    encode_events(events).write.mode("errorifexists").parquet(out_dir)
