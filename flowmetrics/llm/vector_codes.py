"""Short codes for embedding vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned to integers, so results do not depend on how sums are ordered,
and cut into equal parts with a codebook each. The nearest entry is found by
slicing and intersecting bit masks:

* For every dimension of a part the entries are sorted by that coordinate. Beside
  each place stands a 64-bit mask of the entries before it.
* The distance to any one entry is a radius that the nearest cannot exceed; the least of
  a few is taken. In each dimension the entries within the radius are a slice of the
  sorted order, and the masks at its two ends differ in exactly those entries.
* The masks of all dimensions are ANDed. What is left holds the nearest entry, so only
  these few distances are computed, and the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.near_dedup import BROADCAST_IDS, Stage

#: Entries of a codebook; a mask has a bit for each.
ENTRIES = 64
#: Integer components are kept within this, so that squared distances fit in 64 bits.
LARGEST = 1 << 24


@dataclass(frozen=True)
class Shape:
    """Parts of a vector, integer steps per unit of a component, and rounds in which the codebooks learn."""

    parts: int = 16
    scale: int = 256
    rounds: int = 2


class NearestEntry:
    """Exact nearest-entry search in one codebook (entries x dimensions, integers)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.uint64(1) << order.astype(np.uint64)
        self.before = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])
        self.order = order

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """For each point a mask of entries that holds all nearest ones."""
        nearest = np.full(len(points), np.iinfo(np.int64).max)
        for axis in range(points.shape[1]):  # one entry that is close in each dimension
            near = np.minimum(np.searchsorted(self.sorted[:, axis], points[:, axis]), len(self.entries) - 1)
            np.minimum(nearest, ((points - self.entries[self.order[near, axis]]) ** 2).sum(axis=1), out=nearest)
        radius = np.sqrt(nearest).astype(np.int64) + 1
        masks = np.full(len(points), np.iinfo(np.uint64).max, np.uint64)
        for axis in range(points.shape[1]):
            line, before = self.sorted[:, axis], self.before[:, axis]
            first = np.searchsorted(line, points[:, axis] - radius, "left")
            last = np.searchsorted(line, points[:, axis] + radius, "right")
            masks &= before[last] ^ before[first]
        return masks

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the lowest of equally near ones, and its squared distance."""
        masks = self.candidates(points)
        point, entry = np.nonzero(masks[:, None] >> np.arange(len(self.entries), dtype=np.uint64) & np.uint64(1))
        far = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        starts = np.searchsorted(point, np.arange(len(points)))
        least = np.minimum.reduceat(far, starts)
        hits = np.flatnonzero(far == least[point])
        return entry[hits[np.searchsorted(point[hits], np.arange(len(points)))]], least


def whole_components(vectors: pa.Array, scale: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Places of the vectors without null or non-finite components, and each of them as integers."""
    kept, out = [], []
    for place, vector in enumerate(vectors):
        if vector.is_valid and len(vector.values):
            numbers = vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            if np.isfinite(numbers).all():
                kept.append(place)
                out.append(np.clip(np.floor(numbers * scale), -LARGEST, LARGEST).astype(np.int32))
    return np.array(kept, np.int64), out


def _matrix(units: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(units).to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _assign(points: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances, points x parts."""
    width = codebooks.shape[2]
    found = [NearestEntry(entries).find(points[:, part * width : (part + 1) * width]) for part, entries in enumerate(codebooks)]
    return np.stack([codes for codes, _ in found], axis=1), np.stack([far for _, far in found], axis=1)


def learn(units: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Move every entry to the mean, rounded down, of the parts nearest to it; unused entries stay.

    Each batch of vectors sends its sums by part, entry and dimension, and only the
    sums of all of them, as many as the codebooks have numbers, come back.
    """
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            points = _matrix(batch.column(0), parts * width)
            codes, _ = _assign(points, codebooks)
            for part in range(parts):
                np.add.at(sums[part], codes[:, part], points[:, part * width : (part + 1) * width])
                counts[part] += np.bincount(codes[:, part], minlength=entries)
        part, entry, axis = np.nonzero(np.broadcast_to(counts[:, :, None] > 0, sums.shape))
        columns = [(part * entries + entry) * width + axis, sums[part, entry, axis], counts[part, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["place", "total", "n"])

    moved = units.select("units").mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    flat = codebooks.ravel().copy()
    for row in moved.collect():
        flat[row["place"]] = row["total"] // row["n"]
    return flat.reshape(codebooks.shape)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", shape: Shape = Shape()) -> DataFrame:
    """Learn the codebooks and encode every vector.

    Returns the id, ``code`` (two hex digits for each part), ``error`` (squared
    distance to what the code stands for), the label, ``label_error`` (the error of all
    vectors with that label, those without a label together) and ``codebooks_sha256``.

    Codebooks start as the parts of the vectors with the smallest ids, or of all if there
    are fewer than 64. Left out are vectors that are null or empty, hold a null or
    non-finite component, or are not as long as the vector with the smallest id.
    Components are kept within 2**24 steps. Rows that repeat count each; a null id sorts
    last. The length must be a multiple of the number of parts. Other columns are ignored.
    """
    stage = Stage(vectors.sparkSession, "vector-codes")
    scale = shape.scale

    def to_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, units = whole_components(batch.column(2), scale)
            columns = [batch.column(0).take(pa.array(kept)), batch.column(1).take(pa.array(kept)), pa.array(units, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "units"])

    source = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kinds = {field.name: field.dataType.simpleString() for field in source.schema}
    units = stage.keep(source.mapInArrow(to_units, f"id {kinds['id']}, label {kinds['label']}, units array<int>"), "units")
    first = units.orderBy(F.asc_nulls_last("id"), "units").limit(ENTRIES).collect()
    length = len(first[0]["units"]) if first else shape.parts
    if length % shape.parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {shape.parts} equal parts")
    units = units.where(F.size("units") == length)
    starts = np.array([row["units"] for row in first if len(row["units"]) == length], np.int64).reshape(-1, shape.parts, length // shape.parts)
    codebooks = np.ascontiguousarray(starts.transpose(1, 0, 2))
    for _ in range(shape.rounds if first else 0):
        codebooks = learn(units, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, far = _assign(_matrix(batch.column(2), length), codebooks)
            texts = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(far.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

    coded = stage.keep(units.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long"), "codes")
    return with_label_error(coded).select(
        F.col("id").alias(id_col), "code", "error", F.col("label").alias(label_col), "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )


def with_label_error(coded: DataFrame, broadcast_rows: int = BROADCAST_IDS) -> DataFrame:
    """Add the error of each row's label. The sums go to every task if they are few; else both sides are dealt by label."""
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    few = sums.count() <= broadcast_rows
    same: Column = F.col("label").eqNullSafe(F.col("of"))
    return coded.join(F.broadcast(sums) if few else sums, same).drop("of")
