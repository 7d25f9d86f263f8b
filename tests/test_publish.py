"""Topic-facing pieces that run without a broker: record shape and the Kafka reader's requirement."""

import json

import pytest
from helpers import at, created, events

from flowmetrics.sources import codec
from flowmetrics.streaming import publish, source


def test_publish_to_folder_writes_keyed_records(spark, scratch):
    ev = events(spark, [created("C1", at(9)), created(None, at(9), "x")])
    publish.publish_to_folder(ev, f"{scratch}/records")
    rows = spark.read.parquet(f"{scratch}/records").collect()
    assert sorted(r.key or "" for r in rows) == ["", "C1"]
    assert all(json.loads(r.value)["card_id"] == r.key for r in rows)
    back = codec.decode_events(spark.read.parquet(f"{scratch}/records"), "value")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, ev.collect()), key=repr)


def test_topic_reader_needs_the_kafka_connector(spark):
    try:
        spark.readStream.format("kafka").option("subscribe", "t").option("kafka.bootstrap.servers", "h:1").load()
    except Exception as err:
        assert "kafka" in str(err).lower()
        with pytest.raises(Exception, match="(?i)kafka"):
            source.read_topic(spark, "h:1", "board.events")
    else:
        stream = source.read_topic(spark, "h:1", "board.events")
        assert stream.isStreaming and "feed_offset" in stream.columns
