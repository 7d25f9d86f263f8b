"""Live flow metrics on an event stream.

Watermarks follow completions only: the completion filter is applied before
``withWatermark``, so other event types never move event time forward. A
window is final once the watermark reaches its end; a late event still
counts while its window is open and is dropped after.

Sinks are exactly-once: the Parquet file sink commits each batch's files in
its metadata log, and ``foreachBatch`` writers overwrite a folder named after
the batch id, so a replayed batch after a failure rewrites the same files.
Every query takes a checkpoint folder and survives a restart on it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.model import DEFAULT_WORKFLOW, Workflow
from flowmetrics.operators.core import completions, running_wip

DELAY = "10 minutes"


def _checkpoint(out_path: str, checkpoint: str | None) -> str:
    return checkpoint or f"{out_path.rstrip('/')}/_checkpoint"


# State partitions of a new query, fixed in its checkpoint at the first start. What a
# batch costs grows with the square of this number, as every state task reports on all
# partitions. Window counts have a few keys for each hour, however many events arrive,
# and events are counted before they are shuffled, so one partition holds them.
WINDOW_PARTITIONS = 1

# State that grows with the cards or events, such as seen event ids, is spread over this
# many partitions; None keeps the session's ``spark.sql.shuffle.partitions``.
STATE_PARTITIONS: int | None = None

# A batch is one file or a few, far smaller than the 4 MB that Spark's default leaves
# to one task. With this size a larger batch is decoded by several tasks.
READ_BYTES = 128 * 1024


def start_query(writer, available_now: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query with the settings its results depend on.

    Late rows are judged against the watermark in force when their batch
    starts, the same watermark that closes windows (Spark's default since 3.4
    judges them against the one before, which lets a row one batch late into
    a closed window). The state partition count is fixed at the first start.
    The stream thread copies the session before its first trigger, so the
    caller's settings are restored once that trigger has run.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false", "spark.sql.files.openCostInBytes": str(READ_BYTES)}
    parts = state_partitions or STATE_PARTITIONS
    if parts:
        settings["spark.sql.shuffle.partitions"] = str(parts)
    spark = SparkSession.active()
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        query = writer.start()
        while query.isActive and not query.recentProgress:
            time.sleep(0.05)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return query


def windowed_completions(
    events: DataFrame, every: str = "1 hour", delay: str = DELAY, slide: str | None = None, wf: Workflow = DEFAULT_WORKFLOW
) -> DataFrame:
    """Completions per event-time window behind a watermark of ``delay``."""
    done = completions(events, wf).withWatermark(wf.ts, delay)
    win = F.window(wf.ts, every, slide) if slide else F.window(wf.ts, every)
    return (
        done.groupBy(win.alias("w"))
        .agg(F.count(F.lit(1)).alias("completed"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "completed")
    )


def throughput_to_parquet(
    events: DataFrame,
    out_path: str,
    every: str = "1 hour",
    delay: str = DELAY,
    slide: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = True,
    state_partitions: int = WINDOW_PARTITIONS,
) -> StreamingQuery:
    """Append each final window once to a Parquet folder; the checkpoint defaults to ``<out>/_checkpoint``."""
    counts = windowed_completions(events, every, delay, slide)
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", _checkpoint(out_path, checkpoint))
        .option("path", out_path)
    )
    return start_query(writer, available_now, state_partitions)


def _batch_folder_writer(out_path: str):
    """A ``foreachBatch`` function writing each batch to ``<out>/batch_id=N``, replacing it on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    return write


def updates_to_parquet(
    changes: DataFrame,
    out_path: str,
    checkpoint: str | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run an aggregation in update mode and keep every batch's changed rows, tagged by batch id."""
    writer = (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", _checkpoint(out_path, checkpoint))
        .foreachBatch(_batch_folder_writer(out_path))
    )
    return start_query(writer, available_now, state_partitions)


def latest_updates(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The last update of each key from an update log with a ``batch_id`` column."""
    value_cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    last = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return last.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def throughput_updates(
    events: DataFrame,
    out_path: str,
    every: str = "1 hour",
    delay: str = DELAY,
    checkpoint: str | None = None,
    available_now: bool = True,
    state_partitions: int = WINDOW_PARTITIONS,
) -> StreamingQuery:
    """Live window counts in update mode: each micro-batch emits the windows it changed."""
    return updates_to_parquet(
        windowed_completions(events, every, delay), out_path, checkpoint, available_now, state_partitions
    )


def throughput_changes(
    events: DataFrame,
    out_path: str,
    every: str = "1 hour",
    delay: str = DELAY,
    checkpoint: str | None = None,
    available_now: bool = False,
    state_partitions: int = WINDOW_PARTITIONS,
    wf: Workflow = DEFAULT_WORKFLOW,
) -> StreamingQuery:
    """Keep live window counts running until stopped, and log every change that they emit.

    Each micro-batch appends the windows whose count it changed, tagged with the landing
    batch. One more group holds all completions that were read, late ones too, as a
    total without a window is never late. ``emitted_changes`` reads the log, and
    ``throughput_health`` compares the total with the windows to count what was dropped.
    """
    done = completions(events, wf).withWatermark(wf.ts, delay)
    counts = done.rollup(F.window(wf.ts, every).alias("w")).agg(
        F.max("landing_batch").alias("landing_batch"), F.count(F.lit(1)).alias("completed"), F.max(wf.ts).alias("latest")
    )
    changes = counts.select("landing_batch", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "completed", "latest")
    return updates_to_parquet(changes, out_path, checkpoint, available_now, state_partitions)


def emitted_changes(log: DataFrame) -> DataFrame:
    """Every changed window count, by landing batch, from the log of ``throughput_changes``."""
    return log.where(F.col("window_start").isNotNull()).select("landing_batch", "window_start", "window_end", "completed")


def throughput_health(log: DataFrame, landed: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """Per landing batch: completions read, those dropped as late, and windows still open after it.

    ``log`` is that of ``throughput_changes``, ``landed`` has the landing batches that
    arrived, as some hold no completion. What a batch added to the total but to no window
    was dropped, row by row. The ordered steps see a row for each window and batch only.
    """
    line = Window.partitionBy(F.lit(0))
    grown = F.col("completed") - F.coalesce(F.lag("completed").over(Window.partitionBy("window_start").orderBy("landing_batch")), F.lit(0))
    steps = log.select("landing_batch", "window_start", "window_end", "latest", grown.alias("rows"))
    windows = steps.where(F.col("window_start").isNotNull())
    per_batch = steps.groupBy("landing_batch").agg(
        F.sum(F.when(F.col("window_start").isNull(), F.col("rows"))).alias("counted"),
        F.sum(F.when(F.col("window_start").isNotNull(), F.col("rows"))).alias("kept"),
        F.max("latest").alias("latest"),
    )
    first_seen = windows.groupBy("window_end").agg(F.min("landing_batch").alias("landing_batch"))
    opened = first_seen.groupBy("landing_batch").agg(F.count(F.lit(1)).alias("opened"))
    batches = landed.select("landing_batch").distinct().join(per_batch, "landing_batch", "left").join(opened, "landing_batch", "left")
    upto = line.orderBy("landing_batch")
    placed = batches.fillna(0, ["counted", "kept", "opened"]).select(
        "landing_batch", "counted", (F.col("counted") - F.col("kept")).alias("dropped"), F.sum("opened").over(upto).alias("seen"),
        (F.max("latest").over(upto) - F.make_dt_interval(mins=F.lit(delay_minutes))).alias("at"), F.lit(0).alias("closed"),
    )
    ends = first_seen.select(F.col("window_end").alias("at"), F.lit(1).alias("closed"))
    closed = placed.unionByName(ends, allowMissingColumns=True).withColumn("closed", F.sum("closed").over(line.orderBy("at")))
    return closed.where(F.col("landing_batch").isNotNull()).select("landing_batch", "counted", "dropped", (F.col("seen") - F.col("closed")).alias("open_windows"))


def dropped_rows(query: StreamingQuery) -> int:
    """Rows the query has dropped as late in its recent batches, by its own count.

    Aggregations count rows after combining them within a task, so equal windows
    of one batch and task count once. ``late_drops`` counts every event.
    """
    return sum(int(state["numRowsDroppedByWatermark"]) for batch in query.recentProgress for state in batch["stateOperators"])


def counted_rows(events: DataFrame, every: str = "1 hour", wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """All completions per window with nothing dropped (a stream aggregation without a watermark)."""
    done = completions(events, wf)
    return (
        done.groupBy(F.window(wf.ts, every).alias("w"))
        .agg(F.count(F.lit(1)).alias("counted"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "counted")
    )


def late_drops(kept: DataFrame, counted: DataFrame) -> DataFrame:
    """Per window, completions dropped by the watermark: counted rows minus the rows the live count kept."""
    joined = counted.join(kept.select("window_start", "completed"), "window_start", "left")
    return joined.select(
        "window_start",
        "window_end",
        (F.col("counted") - F.coalesce(F.col("completed"), F.lit(0))).cast("bigint").alias("dropped"),
    ).where(F.col("dropped") > 0)


def watermark_probe(
    events: DataFrame,
    out_path: str,
    checkpoint: str | None = None,
    wf: Workflow = DEFAULT_WORKFLOW,
    available_now: bool = True,
) -> StreamingQuery:
    """Per micro-batch: landing batch, record count and the latest completion time seen in it."""
    per_batch = events.select(
        "landing_batch",
        F.when((F.col(wf.event_type) == F.lit(wf.done)) & F.col(wf.ts).isNotNull(), F.col(wf.ts)).alias("_done_ts"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("landing_batch")
            .agg(F.count(F.lit(1)).alias("records"), F.max("_done_ts").alias("max_done_ts"))
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")
        )

    writer = (
        per_batch.writeStream.option("checkpointLocation", _checkpoint(out_path, checkpoint)).foreachBatch(write)
    )
    return start_query(writer, available_now)


def watermark_trace(probe: DataFrame, delay_minutes: int = 10) -> DataFrame:
    """The watermark after each landing batch: latest completion seen so far minus the delay, never falling."""
    upto = Window.orderBy("landing_batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_landing = probe.groupBy("landing_batch").agg(
        F.sum("records").cast("bigint").alias("records"), F.max("max_done_ts").alias("_m")
    )
    return per_landing.select(
        "landing_batch",
        "records",
        (F.max("_m").over(upto) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(delay_minutes))).alias("watermark"),
    )


def capture_log(
    events: DataFrame, out_path: str, checkpoint: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Append every decoded record to a Parquet event log partitioned by the UTC date of its time.

    No watermark and no filter: late rows are kept. The file sink's commit log
    and the checkpoint make a restart at any batch boundary repeat nothing.
    """
    rows = events.select(
        "event_id",
        "event_type",
        "card_id",
        "from_status",
        "to_status",
        "ts",
        "feed_partition",
        "feed_offset",
        F.date_from_unix_date(F.floor(F.unix_seconds(F.col("ts")) / F.lit(86400)).cast("int")).alias("event_date"),
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("event_date")
        .option("checkpointLocation", _checkpoint(out_path, checkpoint))
        .option("path", out_path)
    )
    return start_query(writer, available_now)


def dedup_events(
    events: DataFrame,
    out_path: str,
    checkpoint: str | None = None,
    within: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass each non-null event id once. Without ``within`` the seen ids are kept for ever in the
    checkpoint; with it, only while the event time is inside that watermark."""
    rows = events.where(F.col("event_id").isNotNull()).select(
        "event_id", "event_type", "card_id", "from_status", "to_status", "ts"
    )
    if within:
        rows = rows.withWatermark("ts", within).dropDuplicatesWithinWatermark(["event_id"])
    else:
        rows = rows.dropDuplicates(["event_id"])
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", _checkpoint(out_path, checkpoint))
        .option("path", out_path)
    )
    return start_query(writer, available_now)


def _current_table_writer(out_path: str, build):
    """``foreachBatch`` writer that rebuilds a current table from the complete aggregate of each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    return write


def live_wip_timeline(events: DataFrame, out_path: str, every: str = "1 hour", checkpoint: str | None = None,
                      wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True) -> StreamingQuery:
    """Keep the WIP timeline current: window counts live in the state store and the
    running WIP is rebuilt after each batch, so a late move fixes all later windows."""
    moves = events.where(F.col(wf.to_status).isin(wf.active_status, wf.done_status) & F.col(wf.ts).isNotNull())
    counts = moves.groupBy(F.window(wf.ts, every).start.alias("window_start")).agg(
        F.count_if(F.col(wf.to_status) == F.lit(wf.active_status)).alias("entered"),
        F.count_if(F.col(wf.to_status) == F.lit(wf.done_status)).alias("completed"),
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(out_path, checkpoint))
        .foreachBatch(_current_table_writer(out_path, _timeline_from_counts))
    )
    return start_query(writer, available_now, WINDOW_PARTITIONS)


def _timeline_from_counts(counts: DataFrame) -> DataFrame:
    return running_wip(counts.withColumn("net", F.col("entered") - F.col("completed")))


def live_aging_wip(events: DataFrame, out_path: str, checkpoint: str | None = None,
                   wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True) -> StreamingQuery:
    """Keep the aging-WIP table current while the stream runs.

    The state store holds a row for each card: its creation times, whether it has
    a completion and its latest event time. After each batch the open cards are
    written anew from that state, which is computed once and held for the two
    steps. Nothing is dropped as late and no card state is evicted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        state = batch.persist()
        as_of = state.agg(F.unix_micros(F.max("latest"))).first()[0]
        _open_creations(state, as_of).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")
        state.unpersist()

    writer = (
        _card_creations(events, wf).writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(out_path, checkpoint))
        .foreachBatch(write)
    )
    return start_query(writer, available_now)


def live_sla_alerts(events: DataFrame, targets: DataFrame, out_path: str, checkpoint: str | None = None,
                    wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True) -> StreamingQuery:
    """Raise an alert when an open card's age passes a cycle-time target.

    Uses the same per-card state as the live aging table. After each batch, every
    open creation whose age at the latest event time exceeds a target is written
    as that batch's breaches; ``sla_alerts`` keeps each (target, card, creation) with the first
    batch that raised it. A card that completes before its deadline never alerts.
    """
    bounds = [(r["target_id"], r["target_minutes"]) for r in targets.where(F.col("target_minutes").isNotNull()).select("target_id", "target_minutes").distinct().collect()]
    limits = F.array(*[F.struct(F.lit(i).cast("bigint").alias("target_id"), F.lit(m).alias("target_minutes")) for i, m in bounds]) if bounds else None

    def write(batch: DataFrame, batch_id: int) -> None:
        if limits is None:
            return
        state = batch.persist()
        as_of = state.agg(F.unix_micros(F.max("latest"))).first()[0]
        over = _open_creations(state, as_of).where(F.col("age_minutes").isNotNull())
        breaches = over.select(F.explode(F.filter(limits, lambda t: F.col("age_minutes") > t["target_minutes"])).alias("_t"), "card_id", "created_at", "as_of")
        breaches.select("_t.target_id", "_t.target_minutes", "card_id", "created_at", "as_of").distinct().write.mode("overwrite").parquet(
            f"{out_path.rstrip('/')}/batch_id={batch_id}"
        )
        state.unpersist()

    writer = (
        _card_creations(events, wf).writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(out_path, checkpoint))
        .foreachBatch(write)
    )
    return start_query(writer, available_now)


def sla_alerts(breach_sets: DataFrame) -> DataFrame:
    """One alert per (target, card, creation): when it was first seen breaching and its deadline."""
    first = breach_sets.groupBy("target_id", "target_minutes", "card_id", "created_at").agg(
        F.min("batch_id").alias("alert_batch"), F.min("as_of").alias("detected_at")
    )
    return first.select(
        "target_id",
        "card_id",
        "created_at",
        (F.col("created_at") + F.make_dt_interval(secs=F.col("target_minutes") * F.lit(60.0))).alias("deadline"),
        "detected_at",
        "alert_batch",
    )


def _card_creations(events: DataFrame, wf: Workflow) -> DataFrame:
    """Per card: creation times (null ones too), whether it was completed, and its latest event time.

    Events without a card have nothing in common, so they are kept apart by their time.
    """
    created = F.coalesce(F.col(wf.event_type) == F.lit(wf.created), F.lit(False))
    keyed = events.withColumn("_loose", F.when(F.col(wf.item).isNull(), F.col(wf.ts)))
    return keyed.groupBy(F.col(wf.item).alias("card_id"), "_loose").agg(
        F.collect_list(F.when(created, F.struct(F.col(wf.ts).alias("at")))).alias("creations"),
        F.max(F.coalesce(F.col(wf.event_type) == F.lit(wf.done), F.lit(False))).alias("done"),
        F.max(wf.ts).alias("latest"),
    )


def _open_creations(state: DataFrame, as_of_micros: int | None) -> DataFrame:
    """A row for each creation of a card without a completion, with its age at the given time."""
    as_of = F.timestamp_micros(F.lit(as_of_micros).cast("bigint"))
    rows = state.where(F.col("card_id").isNull() | ~F.col("done")).select("card_id", F.explode("creations").alias("c"))
    age = (F.unix_seconds(as_of) - F.unix_seconds("c.at")) / F.lit(60.0)
    return rows.select("card_id", F.col("c.at").alias("created_at"), as_of.alias("as_of"), age.alias("age_minutes"))


def live_event_counts(events: DataFrame, out_path: str, every: str = "1 hour", checkpoint: str | None = None,
                      wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True) -> StreamingQuery:
    """Hourly event counts per event type, exactly as decoded, in update mode."""
    counts = (
        events.where(F.col(wf.ts).isNotNull())
        .groupBy(F.window(wf.ts, every).start.alias("window_start"), F.col(wf.event_type).alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return updates_to_parquet(counts, out_path, checkpoint, available_now, WINDOW_PARTITIONS)


def pair_cycles(events: DataFrame, out_path: str, checkpoint: str | None = None,
                wf: Workflow = DEFAULT_WORKFLOW, available_now: bool = True) -> StreamingQuery:
    """Cycle times on the stream: a stream-stream inner join of creations and completions by card.

    Each pair is emitted once, when its second event arrives. Without a
    watermark both sides stay in state, which is the price of pairing cards
    that stay open for weeks.
    """
    item = wf.item
    created = events.where((F.col(wf.event_type) == F.lit(wf.created)) & F.col(item).isNotNull()).select(
        F.col(item).alias("card_id"), F.col(wf.ts).alias("created_at")
    )
    done = events.where((F.col(wf.event_type) == F.lit(wf.done)) & F.col(item).isNotNull()).select(
        F.col(item).alias("d_card"), F.col(wf.ts).alias("done_at")
    )
    pairs = created.join(done, F.col("card_id") == F.col("d_card"), "inner").select(
        "card_id",
        "created_at",
        "done_at",
        ((F.unix_seconds("done_at") - F.unix_seconds("created_at")) / F.lit(60.0)).alias("cycle_minutes"),
    )
    writer = (
        pairs.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", _checkpoint(out_path, checkpoint))
        .option("path", out_path)
    )
    return start_query(writer, available_now)


def latest_batch(spark, out_path: str) -> DataFrame:
    """The table written by the latest batch of a current-table writer."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(out_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(root)
        if st.getPath().getName().startswith("batch_id=")
    ]
    return spark.read.parquet(f"{out_path.rstrip('/')}/batch_id={max(ids)}")
