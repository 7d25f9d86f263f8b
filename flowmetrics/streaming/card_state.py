"""A table with the current state of every card, updated in place by each batch of events.

The table is split by card into parts. A batch merges its events into the parts that
its cards belong to and writes only these anew, as ``version=N/part=K``; the current
table is the newest version of every part. Versions are whole once written and are
never changed, so readers see a consistent part at any time, and a batch that is
repeated after a failure starts from the versions before it and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmetrics.model import DEFAULT_WORKFLOW, Workflow
from flowmetrics.plans.workspace import path_exists, remove_own
from flowmetrics.streaming.live import start_query

#: Parts of a new table. Choose it so that a part is a file of ordinary size.
PARTS = 16

_SCHEMA = "card_id string, last struct<t:timestamp,e:string,f:string,s:string>, events bigint, done boolean, parts int"


def _states(events: DataFrame, wf: Workflow, parts: int) -> DataFrame:
    """Latest event, event count and completion of each card, in a form that merges."""
    timed = events.where(F.col(wf.item).isNotNull() & F.col(wf.ts).isNotNull())
    order = F.struct(F.col(wf.ts).alias("t"), F.col(wf.event_id).alias("e"), F.col(wf.from_status).alias("f"), F.col(wf.to_status).alias("s"))
    return timed.groupBy(F.col(wf.item).alias("card_id")).agg(
        F.max(order).alias("last"), F.count(F.lit(1)).alias("events"),
        F.max(F.coalesce(F.col(wf.event_type) == F.lit(wf.done), F.lit(False))).alias("done"),
    ).withColumn("parts", F.lit(parts))


def _part():
    return F.pmod(F.xxhash64("card_id"), F.col("parts")).cast("int")


def _write(states: DataFrame, path: str) -> None:
    """Write states by part, merging those of a card. Dealing them out by part brings a card's states together, so they move once."""
    dealt = states.withColumn("part", _part()).repartition("part")
    merged = dealt.groupBy("part", "card_id", "parts").agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.max("done").alias("done"))
    merged.select("card_id", "last", "events", "done", "parts", "part").write.mode("overwrite").partitionBy("part").parquet(path)


def current_parts(spark: SparkSession, out_path: str, before: int | None = None) -> dict[int, tuple[int, str]]:
    """The newest whole version of each part as (version, path), or the newest before a version."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbered = lambda path, key: {int(d.getPath().getName().split("=")[1]): d.getPath() for d in fs.listStatus(path) if d.getPath().getName().startswith(f"{key}=")}
    found: dict[int, tuple[int, str]] = {}
    for version, folder in sorted(numbered(root, "version").items()) if fs.exists(root) else []:
        if (before is None or version < before) and path_exists(spark, f"{folder.toString()}/_SUCCESS"):
            found |= {part: (version, path.toString()) for part, path in numbered(folder, "part").items()}
    return found


def keep_card_state(events: DataFrame, out_path: str, history: DataFrame | None = None, parts: int = PARTS, checkpoint: str | None = None,
                    available_now: bool = True, wf: Workflow = DEFAULT_WORKFLOW) -> StreamingQuery:
    """Start a stream that keeps the state table of ``out_path`` current.

    A new table starts from ``history``, later starts ignore it. A table keeps the number
    of parts that it was made with. Superseded versions that this query has
    written itself are removed once the batch after them has begun.
    """
    spark = events.sparkSession
    out_path = out_path.rstrip("/")
    if history is not None and not path_exists(spark, f"{out_path}/version=0/_SUCCESS"):
        _write(_states(history, wf, parts), f"{out_path}/version=0")
    known = current_parts(spark, out_path)
    if known:
        parts = spark.read.schema(_SCHEMA).parquet(next(iter(known.values()))[1]).first()["parts"]
    written: set[str] = set()
    replaced: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        own = batch.sparkSession
        while replaced:  # the batch that replaced these has been committed
            remove_own(own, replaced.pop())
        changed = _states(batch, wf, parts).persist()
        touched = [row["part"] for row in changed.select(_part().alias("part")).distinct().collect()]
        current = current_parts(own, out_path, before=version)
        old = [current[part][1] for part in touched if part in current]
        if touched:
            merged = changed.unionByName(own.read.schema(_SCHEMA).parquet(*old)) if old else changed
            _write(merged, f"{out_path}/version={version}")
            replaced.extend(path for path in old if path in written)
            written.update(path for at, path in current_parts(own, out_path).values() if at == version)
        changed.unpersist()

    writer = events.writeStream.option("checkpointLocation", checkpoint or f"{out_path}/_checkpoint").foreachBatch(upsert)
    return start_query(writer, available_now)


def read_card_state(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per card: its latest status and when it got it, the number of its events, and whether it was ever completed."""
    paths = [path for _, path in current_parts(spark, out_path).values()]
    rows = spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)
    return rows.select("card_id", F.col("last.s").alias("status"), F.col("last.t").alias("updated_at"), "events", "done")
