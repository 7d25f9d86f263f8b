"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Each permutation of the shingles gives two signature values, its minimum and
its maximum, so a signature takes half the hash evaluations of plain MinHash.
Bands of the signature bring likely copies together. The steps:

1. Documents with the same words collapse into one, however many there are.
2. In every band bucket the member that shares most buckets is the hub. Each
   member is compared with its hubs only, so a group of n copies costs about n
   comparisons, and links form components.
3. Documents that share a bucket but are still apart are joined on the rarest of
   their shingles, which any two that are similar enough must share. This finds
   the links that no hub has, without comparing all members of a bucket.

Every link is an exact comparison of both documents' full sets. A pair at the
threshold shares no bucket with a probability near ``(1 - s**rows)**bands``,
5 in a million by default.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.text import HASHES, each, gram_hashes, utf8, words
from flowmetrics.plans.workspace import run_dir

#: Ids up to this many are sent to every task as a filter (8 bytes each); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class Similarity:
    """Shingle length in words, least Jaccard similarity in percent, and the shape of the bands."""

    shingle: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of the distinct shingles, sorted; a text of fewer words is one shingle; no words, no shingles."""
    hashes = HASHES.of(words(text))
    return np.unique(gram_hashes(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def band_keys(shingles: np.ndarray, seeds: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of the min-max signature; ``seeds`` has two numbers a permutation."""
    flip, turn = seeds[:, :, None]
    least = np.full(len(flip), np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(len(flip), np.uint64)
    for start in range(0, len(shingles), 256):  # blocks that stay in the processor's cache
        mixed = (shingles[start : start + 256] ^ flip) * turn
        np.minimum(least, mixed.min(axis=1), out=least)
        np.maximum(most, mixed.max(axis=1), out=most)
    bands = np.concatenate([least, most]).reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for row in range(rows):
        keys = (keys ^ (keys >> np.uint64(31)) ^ bands[:, row]) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(32))


def signatures(text_col: str, rules: Similarity) -> Column:
    """For each text its number of shingles, a digest of its words, and its band keys."""
    if rules.bands * rules.rows % 2 or rules.bands % 2:
        raise ValueError("minima and maxima fill half of the bands each, so their number must be even")
    permutations = rules.bands * rules.rows // 2
    seeds = np.random.default_rng(7).integers(1, 2**63, (2, permutations), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    @F.arrow_udf("n_shingles long, digest binary, bands array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        sizes, digests, bands = [], [], []
        for text in each(texts):
            shingles = shingle_set(text, rules.shingle)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(b" ".join(words(text))) if len(shingles) else None)
            bands.append(band_keys(shingles, seeds, rules.rows) if len(shingles) else shingles)
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), list_array(bands)]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands"])

    return sign(utf8(text_col))


def list_array(lists: list[np.ndarray]) -> pa.ListArray:
    """Unsigned 64-bit arrays as one Arrow column of lists of longs."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    values = np.concatenate(lists).view(np.int64) if lists else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(offsets, values)


def shingles_of(text_col: str, size: int) -> Column:
    """The sorted shingle hashes of each text."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return list_array([shingle_set(text, size) for text in each(texts)])

    return shingles(utf8(text_col))


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Of each set (id, root, shingles) the rarest shingles that matter, as (id, root, n, shingle, place).

    Two sets of ``percent`` similarity share so many shingles that, with all sets in
    the same order, some shared one is among the first ``n - ceil(n * percent / 100) + 1``
    of both. With the rarest first, texts that were changed too much meet hardly anyone.
    """
    pieces = sets.select("id", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = pieces.groupBy("shingle").agg(F.count("*").alias("found"))
    order = Window.partitionBy("id").orderBy("found", "shingle")
    placed = pieces.join(counts, "shingle").withColumn("place", F.row_number().over(order))
    return placed.where(f"found > 1 and place <= n - ceil(n * {percent} / 100) + 1").select("id", "root", "n", "shingle", "place")


class Stage:
    """Tables of one run, written to the shared folder and read back, so that no later step computes them again."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.path = spark, run_dir(spark, job)

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{self.path}/{name}")
        return self.spark.read.parquet(f"{self.path}/{name}")


def components(edges: DataFrame, stage: Stage, name: str) -> DataFrame:
    """Smallest id that each linked id can reach, as (id, root), from edges (a, b) with a > b.

    Every node's neighbours are moved to its smallest neighbour, first the larger
    ones and then all, until each node hangs on its root directly: a number of
    rounds near the logarithm of the longest chain. Each round groups by node with
    partial minima and joins, so a node with very many links is no single task.
    """
    step, state = 0, None
    edges = stage.keep(edges.distinct(), f"{name}-0")
    while True:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges_ = large.unionByName(low.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        low = edges_.groupBy("a").agg(F.min("b").alias("low"))
        small = edges_.join(low, "a")
        moved = small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b"))).distinct()
        edges = stage.keep(moved, f"{name}-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now


def labelled(frame: DataFrame, column: str, roots: DataFrame, label: str) -> DataFrame:
    """The frame with the component of ``column``; ids without links are their own."""
    return frame.join(roots.select(F.col("id").alias(column), F.col("root").alias(label)), column, "left").withColumn(label, F.coalesce(label, column))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Similarity = Similarity()) -> DataFrame:
    """Put near copies into groups.

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles of
    the lower-cased words), ``component_id`` (the smallest id that can be reached
    over links) and ``kept``, true for the document that has that id.

    Null, empty and blank texts have no shingles and match nothing. Rows that
    repeat an id are one document to the grouping and share its component; a null
    id gets a null component and is kept. Other columns are ignored. Ids are integers.
    """
    spark = docs.sparkSession
    stage = Stage(spark, "near-copies")
    signed = stage.keep(docs.select(F.col(id_col).cast("long").alias("id"), signatures(text_col, rules).alias("s")).select("id", "s.*"), "signed")
    texts = signed.where("digest is not null and id is not null")
    copies = stage.keep(texts.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "copies")
    same = stage.keep(texts.join(copies, "digest").where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct(), "same")
    single = texts.select("id", "n_shingles", "bands").join(same.select(F.col("a").alias("id")), "id", "left_anti")

    entries = single.select("id", "n_shingles", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = stage.keep(entries.join(buckets, "band"), "shared")
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    ranked = stage.keep(shared.join(weights, "id"), "ranked")
    hubs = ranked.groupBy("band").agg(F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("hub")).select("band", (-F.col("hub.id")).alias("hub"))
    sized = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * rules.percent
    spokes = ranked.select("band", "id").join(hubs, "band").where("id <> hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()

    ids = weights.select("id")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    sets = stage.keep(source.join(ids, "id", "left_semi").select("id", shingles_of("text", rules.shingle).alias("shingles")), "sets")

    def linked(pairs: DataFrame) -> DataFrame:
        left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        both = left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b").where(sized(F.size("x"), F.size("y")))
        common = F.size(F.array_intersect("x", "y"))
        return both.where(common * 100 >= (F.size("x") + F.size("y") - common) * rules.percent).select("a", "b")

    links = stage.keep(linked(spokes), "hub-links")
    roots = components(links, stage, "hub-groups")

    apart = labelled(ranked.select("band", "id"), "id", roots, "root")
    open_bands = apart.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    apart = stage.keep(apart.join(open_bands, "band").select("id", "root").distinct(), "apart")
    rare = stage.keep(rarest_shingles(sets.join(apart, "id"), rules.percent), "rare")
    split = rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    rare = stage.keep(rare.join(split, "shingle"), "rare-apart")
    other = rare.select("shingle", F.col("id").alias("b"), F.col("root").alias("root_b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    # What two sets can still share from their first common shingle on must be enough for a link.
    left = F.least(F.col("n") - F.col("place"), F.col("n_b") - F.col("place_b")) + 1
    enough = left * (100 + rules.percent) >= (F.col("n") + F.col("n_b")) * rules.percent
    rest = rare.join(other, "shingle").where((F.col("id") > F.col("b")) & (F.col("root") != F.col("root_b")) & sized(F.col("n"), F.col("n_b")) & enough).select(F.col("id").alias("a"), "b").distinct()
    links = links.unionByName(linked(rest)).unionByName(same)
    roots = components(links, stage, "groups")

    result = labelled(signed.select("id", "n_shingles"), "id", roots, "component_id")
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
