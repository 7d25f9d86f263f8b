"""Pack tokenised examples into training sequences under several limits at once.

A sequence has three limits: tokens, segments (examples or parts of them that
share it) and loss-bearing tokens. Each open sequence takes the waiting example
whose demand has the largest dot product with the room that is left, both as
shares of the limits, so a sequence short of segments draws long examples and
one short of loss tokens draws prompts. When nothing waiting fits, the best
example is cut to fill the rest, so padding remains only where the segment or
loss limit closes a sequence, and in the last sequence of a task.

Tasks pack their own input partition: no shuffle, and memory holds one bounded
pool of examples at a time. The same partition gives the same sequences, so a
task that is run again after losing an executor repeats its result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's byte pairs are kept apart before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks a ``.tiktoken`` file lists."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class Pool:
    """Examples waiting for a place, as arrays: tokens left, loss tokens left, start of what is left."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.caps = limits
        self.keys: list[tuple] = []
        self.ids: list[np.ndarray] = []
        self.loss: list[np.ndarray] = []
        self.need = np.zeros((0, 3))
        self.start = np.zeros(0, np.int64)

    def add(self, rows: list[tuple[tuple, np.ndarray, np.ndarray]]) -> None:
        self.keys += [row[0] for row in rows]
        self.ids += [row[1] for row in rows]
        self.loss += [row[2] for row in rows]
        new = np.array([[len(ids), 1, loss[-1]] for _, ids, loss in rows], float).reshape(-1, 3)
        self.need = np.vstack([self.need, new])
        self.start = np.append(self.start, np.zeros(len(rows), np.int64))

    def compact(self) -> None:
        left = np.flatnonzero(self.need[:, 0] > 0)
        self.keys, self.ids, self.loss = ([part[i] for i in left] for part in (self.keys, self.ids, self.loss))
        self.need, self.start = self.need[left], self.start[left]

    def tokens(self) -> int:
        return int(self.need[:, 0].sum())

    def take(self, at: int, room: np.ndarray) -> tuple[int, int, int]:
        """Cut the longest start of example ``at`` that fits: (first token, length, loss tokens)."""
        first, sums = int(self.start[at]), self.loss[at]
        end = min(len(sums) - 1, first + int(room[0]))
        end = int(np.searchsorted(sums[: end + 1], sums[first] + room[2], side="right")) - 1
        loss = int(sums[end] - sums[first])
        self.need[at] -= (end - first, 0, loss)
        self.start[at] = end
        return first, end - first, loss

    def sequence(self) -> list[tuple[int, int, int, int]]:
        """Fill one sequence: (example, first token, length, offset) for each piece."""
        room, pieces, offset = self.limits.copy(), [], 0
        while room[0] > 0 and room[1] > 0:
            waiting = self.need[:, 0] > 0
            fit = self.need @ (room / self.limits**2)
            whole = waiting & (self.need <= room).all(axis=1)
            options = whole if whole.any() else waiting
            if not options.any():
                break
            best = int(np.argmax(np.where(options, fit, -1.0)))
            first, length, loss = self.take(best, room)
            if not length:  # its next token bears loss and no loss token fits: only free tokens may follow
                free = [i for i in np.flatnonzero(waiting) if self.loss[i][self.start[i] + 1] == self.loss[i][self.start[i]]]
                if not free:
                    break
                best = int(free[0])
                first, length, loss = self.take(best, room)
            pieces.append((best, first, length, offset))
            offset += length
            room -= (length, 1, loss)
        return pieces


def pack_examples(examples: Iterator[tuple[tuple, np.ndarray, np.ndarray]], limits: Limits, pool_size: int = 512) -> Iterator[tuple]:
    """Sequences of one stream of examples.

    An example is ``(key, token ids, loss mask)``. Yields ``(key, start,
    ids, example tokens, sequence number, offset)`` for each piece. Examples
    longer than a sequence fill whole sequences as they come.
    """
    pool, number, fresh = Pool(limits), 0, []

    def emit(final: bool) -> Iterator[tuple]:
        nonlocal number
        least = 0 if final else pool_size * limits.tokens // 4
        while pool.tokens() > least:
            for at, first, length, offset in pool.sequence():
                ids = pool.ids[at]
                yield pool.keys[at], first, ids[first : first + length], len(ids), number, offset
            number += 1
        pool.compact()

    waiting = 0
    for key, ids, mask in examples:
        if len(ids):
            fresh.append((key, ids, np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])))
            waiting += len(ids)
        if len(fresh) >= pool_size or waiting >= pool_size * limits.tokens:
            pool.add(fresh)
            fresh, waiting = [], 0
            yield from emit(final=False)
    pool.add(fresh)
    yield from emit(final=True)


def pack_texts(
    texts: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limits: Limits = Limits(),
    end_id: int = 0,
    loss_from_col: str | None = None,
) -> DataFrame:
    """Tokenise texts and pack them into sequences.

    Each example is its text's token ids followed by ``end_id``. Tokens whose
    text begins at character ``loss_from_col`` or later bear loss (an
    instruction example: the length of its prompt); without that column, all do.

    Returns a row for each piece: the id, ``start`` (the example's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``, its place in the sequence. Each token lies
    in exactly one piece and a sequence has no gaps.

    A null or empty text is the end token alone. Rows that repeat an id are
    packed each on their own, and a null id stays null. Other columns are
    ignored. An empty table gives no rows.
    """
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    id_type = texts.schema[id_col].dataType
    picked = texts.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        (F.coalesce(F.col(loss_from_col).cast("long"), F.lit(0)) if loss_from_col else F.lit(0).cast("long")).alias("loss_from"),
        F.spark_partition_id().alias("part"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = load_tokenizer(tokenizer_path), 0

        def examples() -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
            nonlocal part
            for batch in batches:
                ids, texts_, loss_from, parts = batch.columns
                for row in range(batch.num_rows):
                    part = parts[row].as_py()
                    text, prompt = texts_[row].as_py(), loss_from[row].as_py()
                    cut = max(prompt, 0)
                    free, learnt = (encoding.encode_to_numpy(side, allowed_special="all") for side in (text[:cut], text[cut:]))
                    tokens = np.concatenate([free, learnt, [end_id]]).astype("<u4")
                    mask = np.ones(len(tokens), np.int8)
                    mask[: len(free)] = 0
                    yield ids[row].as_py(), tokens, mask

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            keys, starts, ids, totals, numbers, offsets = zip(*rows)
            whole = lambda values: pa.array(values, pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, id_arrow), whole(starts), whole([len(x) for x in ids]), pa.array([x.tobytes() for x in ids], pa.binary()), whole(totals), whole([(part << 40) + n for n in numbers]), whole(offsets)],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        rows: list[tuple] = []
        for piece in pack_examples(examples(), limits):
            rows.append(piece)
            if len(rows) >= 1024:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    from pyspark.sql.pandas.types import to_arrow_type

    id_arrow = to_arrow_type(id_type)
    schema = f"id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return picked.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
