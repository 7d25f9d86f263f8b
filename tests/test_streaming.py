"""Streams over small landing folders: watermark trace, restarts, dedup and live tables.

Records are made up for the tests and landed one Parquet file per landing
batch, with file times in batch order, as a connector would drop them.
"""

from __future__ import annotations

import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from helpers import at, created, events

from flowmetrics.streaming import card_state, live
from flowmetrics.streaming.source import decoded_feed, read_feed_files

_T0 = 1_700_000_000


def _payload(eid, etype, card, src, dst, ts):
    return json.dumps({"event_id": eid, "event_type": etype, "card_id": card, "from_status": src,
                       "to_status": dst, "ts": ts.isoformat() + "+00:00"})


def land(landing: str, batch: int, records: list[tuple]) -> None:
    """Write one landing batch; ``records`` are (event_type, card, ts)."""
    folder = os.path.join(landing, f"landing_batch={batch}")
    os.makedirs(folder, exist_ok=True)
    rows = {
        "feed_partition": [0] * len(records),
        "feed_offset": [batch * 1000 + i for i in range(len(records))],
        "record_key": [r[1] for r in records],
        "payload": [_payload(f"{r[1]}-{batch}-{i}", r[0], r[1], None, "done" if r[0] == "card_done" else "todo", r[2])
                    for i, r in enumerate(records)],
        "appended_at": [at(23) for _ in records],
    }
    schema = pa.schema([("feed_partition", pa.int32()), ("feed_offset", pa.int64()), ("record_key", pa.string()),
                        ("payload", pa.string()), ("appended_at", pa.timestamp("us", tz="UTC"))])
    path = os.path.join(folder, "part-0.parquet")
    pq.write_table(pa.table(rows, schema=schema), path)
    os.utime(path, (_T0 + batch, _T0 + batch))


def _stream(spark, landing):
    return decoded_feed(read_feed_files(spark, landing, files_per_batch=1))


def _hours(spark, path):
    return sorted((r.window_start.hour, r.completed) for r in spark.read.parquet(path).collect())


def test_watermark_trace_across_restarts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    steps = [
        [("card_done", "A", at(9, 10)), ("card_done", "B", at(9, 50))],
        [("card_created", "C", at(13))],
        [("card_done", "D", at(9, 20))],
        [("card_done", "E", at(10, 10))],
        [("card_done", "F", at(9, 30)), ("card_done", "G", at(12))],
    ]
    expected = [[], [], [], [(9, 3)], [(9, 3), (10, 1)]]
    for i, (records, want) in enumerate(zip(steps, expected)):
        land(landing, i, records)
        live.throughput_to_parquet(_stream(spark, landing), out, state_partitions=1).awaitTermination()
        got = _hours(spark, out) if os.path.exists(f"{out}/_spark_metadata") else []
        assert got == want, f"step {i + 1}"


def test_late_rows_dropped_only_after_window_closes(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, 0, [("card_done", "A", at(9, 10)), ("card_done", "B", at(11, 50))])
    land(landing, 1, [("card_done", "C", at(9, 40)), ("card_done", "D", at(11, 5))])
    kept = live.throughput_updates(_stream(spark, landing), f"{scratch}/kept", state_partitions=1)
    counted = live.updates_to_parquet(live.counted_rows(_stream(spark, landing)), f"{scratch}/counted",
                                      state_partitions=1)
    kept.awaitTermination()
    counted.awaitTermination()
    k = live.latest_updates(spark.read.parquet(f"{scratch}/kept"), ["window_start"])
    c = live.latest_updates(spark.read.parquet(f"{scratch}/counted"), ["window_start"])
    assert sorted((r.window_start.hour, r.completed) for r in k.collect()) == [(9, 1), (11, 2)]
    drops = live.late_drops(k, c).collect()
    assert [(r.window_start.hour, r.dropped) for r in drops] == [(9, 1)]


def test_window_counts_stay_in_one_state_partition(spark, scratch, monkeypatch):
    monkeypatch.setattr(live, "STATE_PARTITIONS", 3)  # as for a state of many cards
    landing = f"{scratch}/landing"
    land(landing, 0, [("card_done", "A", at(9, 10)), ("card_created", "B", at(11, 50))])
    starts = [live.throughput_to_parquet, live.throughput_updates, live.throughput_changes, live.live_event_counts, live.live_wip_timeline]
    for start in starts:
        query = start(_stream(spark, landing), f"{scratch}/{start.__name__}", available_now=True)
        query.awaitTermination()
        assert {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]} == {1}, start.__name__
    cards = live.live_aging_wip(_stream(spark, landing), f"{scratch}/cards")
    cards.awaitTermination()
    assert cards.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] == 3


def test_large_batch_is_read_by_several_tasks(spark, scratch):
    landing, tasks = f"{scratch}/landing", []
    land(landing, 0, [("card_created", os.urandom(200_000).hex(), at(9))])  # a made-up card key that doesn't compress
    writer = _stream(spark, landing).writeStream.option("checkpointLocation", f"{scratch}/checkpoint")
    live.start_query(writer.foreachBatch(lambda batch, _: tasks.append(batch.rdd.getNumPartitions())), True).awaitTermination()
    assert tasks[0] > 1


def test_waiting_query_starts_no_jobs(spark, scratch):
    landing = f"{scratch}/landing"
    for batch in range(40):
        land(landing, batch, [("card_done", "A", at(9))])
    query = live.throughput_changes(decoded_feed(read_feed_files(spark, landing, files_per_batch=40)), f"{scratch}/changes")
    jobs = lambda: set(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId)))
    try:
        query.processAllAvailable()
        before = jobs()
        time.sleep(2)
        assert before and jobs() == before
    finally:
        query.stop()


def test_watermark_probe(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, 0, [("card_created", "A", at(9))])
    land(landing, 1, [("card_done", "A", at(10)), ("card_done", "B", at(9))])
    land(landing, 2, [("card_done", "C", at(8))])
    live.watermark_probe(_stream(spark, landing), f"{scratch}/probe").awaitTermination()
    trace = live.watermark_trace(spark.read.parquet(f"{scratch}/probe")).collect()
    assert [(r.landing_batch, r.records, r.watermark) for r in trace] == [
        (0, 1, None), (1, 2, at(9, 50)), (2, 1, at(9, 50))]


def test_capture_and_dedup_survive_restart(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, 0, [("card_created", "A", at(9)), ("card_created", "A", at(9))])
    live.capture_log(_stream(spark, landing), f"{scratch}/log").awaitTermination()
    live.dedup_events(_stream(spark, landing), f"{scratch}/dedup").awaitTermination()
    land(landing, 1, [("card_done", "A", at(10))])
    live.capture_log(_stream(spark, landing), f"{scratch}/log").awaitTermination()
    live.dedup_events(_stream(spark, landing), f"{scratch}/dedup").awaitTermination()
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == 3 and "event_date" in log.columns
    assert spark.read.parquet(f"{scratch}/dedup").count() == 3


def test_live_wip_and_aging_tables(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, 0, [("card_created", "A", at(9)), ("card_created", "B", at(9, 30))])
    land(landing, 1, [("card_done", "A", at(11))])
    live.live_aging_wip(_stream(spark, landing), f"{scratch}/aging").awaitTermination()
    rows = live.latest_batch(spark, f"{scratch}/aging").collect()
    assert [(r.card_id, r.age_minutes) for r in rows] == [("B", 90.0)]
    live.live_wip_timeline(_stream(spark, landing), f"{scratch}/wip").awaitTermination()
    wip = live.latest_batch(spark, f"{scratch}/wip").collect()
    assert [(r.window_start.hour, r.completed, r.wip) for r in wip] == [(11, 1, -1)]


def _card_states(spark, path):
    return {r.card_id: (r.status, r.updated_at, r.events, r.done) for r in card_state.read_card_state(spark, path).collect()}


def test_card_state_is_updated_by_part(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/state"
    land(landing, 0, [("card_done", "A", at(10))])
    land(landing, 1, [("card_created", "B", at(11)), ("card_done", "A", at(9))])
    history = events(spark, [created("A", at(8)), created("C", at(7)), *(created(f"X{i}", at(6)) for i in range(40))])
    start = lambda: card_state.keep_card_state(_stream(spark, landing), table, history, parts=8).awaitTermination()
    start()
    want = {"A": ("done", at(10), 3, True), "B": ("todo", at(11), 1, False), "C": ("todo", at(7), 1, False)}
    rest = {f"X{i}": ("todo", at(6), 1, False) for i in range(40)}
    assert _card_states(spark, table) == want | rest
    before = card_state.current_parts(spark, table)
    start()  # nothing new landed
    assert card_state.current_parts(spark, table) == before
    land(landing, 2, [("card_done", "B", at(12))])
    start()
    after = card_state.current_parts(spark, table)
    assert len(before) == 8 and sum(after[part] != before[part] for part in after) == 1
    assert _card_states(spark, table) == want | rest | {"B": ("done", at(12), 2, True)}


def test_repeated_card_state_batch_counts_once(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/state"
    land(landing, 0, [("card_done", "A", at(10)), ("card_done", "A", at(11))])
    # A new checkpoint repeats batch 0 on the same table, as after a failure before its commit.
    for run in range(2):
        card_state.keep_card_state(_stream(spark, landing), table, checkpoint=f"{scratch}/checkpoint-{run}").awaitTermination()
    assert _card_states(spark, table) == {"A": ("done", at(11), 2, True)}


def test_running_throughput_logs_changes_and_drops(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/changes"
    land(landing, 0, [("card_done", "A", at(9, 10)), ("card_done", "B", at(9, 50))])
    query = live.throughput_changes(_stream(spark, landing), out, state_partitions=1)
    query.processAllAvailable()
    land(landing, 1, [("card_created", "C", at(13))])
    land(landing, 2, [("card_done", "D", at(9, 20)), ("card_done", "E", at(11, 15))])
    query.processAllAvailable()
    assert query.isActive
    land(landing, 3, [("card_done", "F", at(9, 30)), ("card_done", "F", at(9, 40)), ("card_done", "G", at(11, 5))])
    query.processAllAvailable()
    query.stop()
    log = spark.read.parquet(out)
    assert sorted((r.landing_batch, r.window_start.hour, r.completed) for r in live.emitted_changes(log).collect()) == [
        (0, 9, 2), (2, 9, 3), (2, 11, 1), (3, 11, 2)]
    landed = spark.createDataFrame([(i,) for i in (0, 1, 2, 2, 3)], "landing_batch long")
    # Two late rows of one window are two drops.
    assert sorted(map(tuple, live.throughput_health(log, landed).collect())) == [(0, 2, 0, 1), (1, 0, 0, 1), (2, 2, 0, 1), (3, 3, 2, 1)]


def test_sla_alerts_first_batch_and_no_alert_after_completion(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, 0, [("card_created", "A", at(9)), ("card_created", "B", at(9))])
    land(landing, 1, [("card_done", "B", at(9, 30)), ("card_moved", "X", at(10, 30))])
    land(landing, 2, [("card_moved", "X", at(12))])
    targets = spark.createDataFrame([(1, 60.0), (2, 120.0), (3, None)], "target_id bigint, target_minutes double")
    live.live_sla_alerts(_stream(spark, landing), targets, f"{scratch}/b").awaitTermination()
    got = {(r.target_id, r.card_id, r.alert_batch, r.deadline) for r in
           live.sla_alerts(spark.read.parquet(f"{scratch}/b")).collect()}
    assert got == {(1, "A", 1, at(10)), (2, "A", 2, at(11))}


def _land_ids(landing, batch, records):
    """Land records with explicit event ids: (event_id, event_type, card, ts)."""
    folder = os.path.join(landing, f"landing_batch={batch}")
    os.makedirs(folder, exist_ok=True)
    payloads = [json.dumps({"event_id": e, "event_type": t, "card_id": c, "from_status": None,
                            "to_status": "todo", "ts": ts.isoformat() + "+00:00"}) for e, t, c, ts in records]
    schema = pa.schema([("feed_partition", pa.int32()), ("feed_offset", pa.int64()), ("record_key", pa.string()),
                        ("payload", pa.string()), ("appended_at", pa.timestamp("us", tz="UTC"))])
    table = pa.table({"feed_partition": [0] * len(records), "feed_offset": list(range(len(records))),
                      "record_key": [r[2] for r in records], "payload": payloads,
                      "appended_at": [at(23)] * len(records)}, schema=schema)
    path = os.path.join(folder, "part-0.parquet")
    pq.write_table(table, path)
    os.utime(path, (_T0 + batch, _T0 + batch))


def test_dedup_within_watermark_forgets_old_ids(spark, scratch):
    landing = f"{scratch}/landing"
    _land_ids(landing, 0, [("e1", "card_created", "A", at(9)), ("e1", "card_created", "A", at(9, 5))])
    _land_ids(landing, 1, [("e9", "card_created", "Z", at(12))])
    # The watermark (11:50) has passed e1's expiry; its key is evicted at the
    # end of the next batch, after which the id passes again.
    _land_ids(landing, 2, [("e8", "card_created", "Y", at(12, 10))])
    _land_ids(landing, 3, [("e1", "card_created", "A", at(12, 30))])
    live.dedup_events(_stream(spark, landing), f"{scratch}/wm", within="10 minutes").awaitTermination()
    live.dedup_events(_stream(spark, landing), f"{scratch}/all").awaitTermination()
    within = sorted((r.event_id, r.ts) for r in spark.read.parquet(f"{scratch}/wm").collect())
    assert within == [("e1", at(9)), ("e1", at(12, 30)), ("e8", at(12, 10)), ("e9", at(12))]
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/all").collect()) == ["e1", "e8", "e9"]


def test_stream_pairs_each_creation_with_each_completion_once(spark, scratch):
    landing = f"{scratch}/landing"
    _land_ids(landing, 0, [("a1", "card_created", "A", at(9)), ("b3", "card_done", "B", at(9, 30))])
    _land_ids(landing, 1, [("a3", "card_done", "A", at(10)), ("b1", "card_created", "B", at(8))])
    _land_ids(landing, 2, [("a4", "card_done", "A", at(11))])
    live.pair_cycles(_stream(spark, landing), f"{scratch}/pairs").awaitTermination()
    got = sorted((r.card_id, r.cycle_minutes) for r in spark.read.parquet(f"{scratch}/pairs").collect())
    assert got == [("A", 60.0), ("A", 120.0), ("B", 90.0)]
