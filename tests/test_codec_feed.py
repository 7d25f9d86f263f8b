"""Decoding and encoding of topic records, and the feed audits."""

import datetime as dt
import json

from helpers import at, created, events

from flowmetrics.model import EVENT_COLUMNS
from flowmetrics.sources import codec, feed

FEED = "feed_partition int, feed_offset bigint, record_key string, payload string, appended_at timestamp, landing_batch bigint"


def _decode(spark, values):
    raw = spark.createDataFrame([(v,) for v in values], "value string")
    return [tuple(r) for r in codec.decode_events(raw).collect()]


def test_decode_well_formed(spark):
    v = json.dumps({"event_id": "CARD-1-1", "event_type": "card_created", "card_id": "CARD-1",
                    "from_status": None, "to_status": "todo", "ts": "2025-01-01T09:00:00"})
    assert _decode(spark, [v]) == [("CARD-1-1", "card_created", "CARD-1", None, "todo", at(9))]


def test_decode_bad_records_give_nulls(spark):
    # Deliberately broken payloads, made up for the test.
    rows = _decode(spark, ["{oops", "", None, "[1, 2]", '"text"', "12", '{"event_id": "a"} junk'])
    assert rows == [(None,) * 6] * 7
    assert _decode(spark, ['{"event_id": "a"}\n '])[0][0] == "a"


def test_payloads_cannot_close_the_text_around_them(spark):
    # Made up for the test: fragments that would be whole JSON inside some wrapper.
    closing = ['{"event_id":"a"}],"mark":"end","x":[1', '{"event_id":"a"}]', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}] ']
    assert _decode(spark, closing) == [(None,) * 6] * 4


def test_decode_times(spark):
    forms = {
        "2025-01-01T09:00:00+02:00": at(7),
        "2025-01-01T09:00:00.123Z": at(9, 0, 0, 123000),
        "2025-01-01 09:00:00": at(9),
        "2025-01-01T09:00:00-05:00": at(14),
        "2025-01-01": at(0),
        "2025-01-01T09:00:00.1234567+00:00": None,
        "junk": None,
        "": None,
        "1735722000": None,
        "2025-02-30T09:00:00": None,
    }
    vals = [json.dumps({"ts": k}) for k in forms]
    got = [r[5] for r in _decode(spark, vals)]
    assert got == list(forms.values())
    assert _decode(spark, ['{"ts": 1735722000, "to_status": 3}'])[0][4:] == ("3", None)


def test_decode_keeps_strings_exactly(spark):
    v = json.dumps({"event_type": " Card_Done", "card_id": "tоdo", "extra": {"x": 1}})
    assert _decode(spark, [v])[0][1:3] == (" Card_Done", "tоdo")


def test_encode_decode_round_trip(spark):
    rows = [created("C1", at(9, 1, 2, 345678)), ("e2", "card_done", "Cé", "doing", "done", None),
            (None, None, None, None, None, None)]
    ev = events(spark, rows)
    rec = codec.encode_events(ev)
    (first,) = [r for r in rec.collect() if r.key == "C1"]
    assert list(json.loads(first.value)) == list(EVENT_COLUMNS)
    assert '"from_status":null' in first.value and "+00:00" in first.value
    back = codec.decode_events(rec, "value")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED)


def test_quarantine_and_key_mismatch(spark):
    good = json.dumps({"event_id": "a", "card_id": "C1", "ts": "2025-01-01T09:00:00Z"})
    no_ts = json.dumps({"event_id": "b", "card_id": "C2"})
    rows = [
        (0, 1, "C1", good, at(9), 0),
        (0, 2, "C9", no_ts, at(9), 0),
        (0, 2, "C9", no_ts, at(9), 0),
        (1, 1, None, "{oops", at(9), 0),
        (1, 2, None, None, at(9), 0),
    ]
    q = {(r.feed_partition, r.feed_offset): r.reason for r in feed.quarantined(_feed(spark, rows)).collect()}
    assert q == {(0, 2): "bad_ts", (1, 1): "unreadable", (1, 2): "unreadable"}
    assert feed.usable_events(_feed(spark, rows)).count() == 1
    mm = {(r.feed_partition, r.feed_offset) for r in feed.key_mismatches(_feed(spark, rows)).collect()}
    assert mm == {(0, 2)}


def test_offset_audit(spark):
    rows = [
        (0, 10, "k", "{}", at(9), 0), (0, 10, "k", "{}", at(9), 0),
        (0, 20, "k", "{}", at(8), 0), (0, 30, "k", "{}", at(10), 0),
        (1, 5, "k", "{}", at(9), 0), (1, 5, "j", "{}", at(9), 0),
    ]
    got = {r.feed_partition: tuple(r)[1:] for r in feed.offset_audit(_feed(spark, rows), bucket_rows=1).collect()}
    assert got[0] == (4, 3, 1, 10, 30, 1, 0)
    assert got[1] == (2, 1, 1, 5, 5, 0, 1)


def test_schema_census(spark):
    rows = [
        (0, 1, "k", '{"a": 1, "b": null, "c": "x"}', at(9), 0),
        (0, 2, "k", '{"a": "1", "d": {"e": 1}}', at(9), 0),
        (0, 3, "k", "[1]", at(9), 0),
        (0, 4, "k", "{bad", at(9), 0),
    ]
    got = {r.key_name: tuple(r)[1:] for r in feed.schema_census(_feed(spark, rows)).collect()}
    assert got == {"a": (2, 0, 1), "b": (1, 1, 0), "c": (1, 0, 0), "d": (1, 0, 1)}


def test_arrival_lag(spark):
    late = json.dumps({"ts": "2025-01-01T09:00:00Z"})
    rows = [(0, 1, "k", late, at(9, 20), 9), (0, 2, "k", late, at(8, 59), 9), (0, 3, "k", "x", at(9), 9)]
    (r,) = feed.arrival_lag(_feed(spark, rows)).collect()
    assert (r.records, r.timed, r.late, r.max_lag_seconds, r.min_lag_seconds) == (3, 2, 1, 1200.0, -60.0)
    assert isinstance(r.max_lag_seconds, float) and dt.datetime is not None


def test_only_one_strict_object_is_an_event(spark):
    # Deliberately malformed payloads, made up for the test.
    bad = ['{"event_id":"a"} {"event_id":"b"}', '{"event_id":"a"}}', "{'event_id':'a'}", '{"event_id": NaN}', '{"event_id":"a"},{"event_id":"b"}', '[{"event_id":"a"}]']
    assert _decode(spark, bad) == [(None,) * 6] * len(bad)
    assert _decode(spark, ['{"event_id":"a","event_id":"b","note":"}] , {"}'])[0][0] == "b"


def test_census_counts_a_repeated_key_once(spark):
    rows = [(0, i, None, payload, at(9), 0) for i, payload in enumerate(['{"a":1,"a":"x","b":null}', '{"a":2}', '{"a":1}}', None])]
    got = {r.key_name: tuple(r)[1:] for r in feed.schema_census(spark.createDataFrame(rows, FEED)).collect()}
    assert got == {"a": (2, 0, 1), "b": (1, 1, 0)}


def test_filter_on_decoded_columns_parses_no_payload_again(spark):
    raw = spark.createDataFrame([("{}",), ('{"event_type": "card_done", "ts": "2025-01-01"}',)], "payload string")
    decoded = feed.decode_feed(raw)
    done = decoded.where("event_type = 'card_done' and ts is not null")
    parses = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("from_json")
    assert done.count() == 1 and 0 < parses(done) <= parses(decoded)
