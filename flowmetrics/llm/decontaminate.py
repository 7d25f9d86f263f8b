"""Find training texts that hold test items, also when the copy was edited.

Every run of a few words that a text shares with an item is a hit. Around the hits,
Smith-Waterman alignment compares the item with the text; changed, missing and added
words lower the score but don't end it. Set phrases hit often and prove nothing, so
the words around a hit are looked up first: where too few of the item's are there for
the least score, in whatever order, no alignment is made.

The items are the fixed side. They go to the tasks in blocks of bounded size, and
the corpus is read once for each block, never joined with itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.alignment import PUNCTUATION, Match, WordCodes, align
from flowmetrics.llm.text import each, gram_hashes, utf8, words

FOUND_SCHEMA = "doc_id long, item_id long, score double, coverage double, first_word long, last_word long"


@dataclass(frozen=True)
class Matching:
    """Words in a run, the alignment score from which a text holds an item (as a share of its words), and items in a block."""

    run: int = 4
    least_score: float = 0.5
    block: int = 10_000


class Items:
    """Test items of one block as numbers, with an index of their runs."""

    def __init__(self, rows: list[tuple[int | None, bytes | None]], run: int):
        self.vocabulary: dict[bytes, int] = {}
        self.ids, self.words, owners, places, runs = [], [], [], [], []
        for item_id, text in rows:
            tokens = [token for token in (word.strip(PUNCTUATION) for word in words(text)) if token]
            codes = np.array([self.vocabulary.setdefault(token, len(self.vocabulary) + 1) for token in tokens], np.int64)
            if len(codes) < run:
                continue
            hashes = gram_hashes(codes.view(np.uint64), run)
            owners.append(np.full(len(hashes), len(self.ids)))
            places.append(np.arange(len(hashes)))
            runs.append(hashes)
            self.ids.append(item_id)
            self.words.append(codes)
        self.lengths = np.array([len(codes) for codes in self.words], np.int64)
        join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        hashes = join(runs, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.runs, self.owners, self.places = hashes[order], join(owners, np.int64)[order], join(places, np.int64)[order]

    def hits(self, codes: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
        """Text positions and index entries of every run that the text shares with an item."""
        known = np.flatnonzero(np.convolve(codes != 0, np.ones(run, int), "valid") == run) if len(codes) >= run else codes[:0]
        if not len(known):
            return known, known
        hashes = gram_hashes(codes.view(np.uint64), run)[known]
        low, high = np.searchsorted(self.runs, hashes, "left"), np.searchsorted(self.runs, hashes, "right")
        many = high - low
        entries = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        return np.repeat(known, many), entries


def reachable_score(pattern: np.ndarray, text: np.ndarray) -> int:
    """A score that no alignment of the two exceeds: every pattern word in it adds 1, or costs 1 if the text lacks it."""
    sums = np.concatenate([[0], np.cumsum(np.where(np.isin(pattern, text), 1, -1))])
    return int((sums - np.minimum.accumulate(sums)).max())


def held_items(items: Items, codes: np.ndarray, matching: Matching) -> Iterator[tuple[int, Match, int]]:
    """For each item and each place where the text holds it: its number, the match, and the text position that the match counts from."""
    at, entries = items.hits(codes, matching.run)
    if not len(at):
        return
    owner, diagonal = items.owners[entries], at - items.places[entries]
    order = np.lexsort((diagonal, owner))
    owner, diagonal = owner[order], diagonal[order]
    # Added and missing words shift a match by no more than they may cost.
    slack = (items.lengths * (1 - matching.least_score)).astype(int) + 1
    apart = np.flatnonzero((np.diff(owner) != 0) | (np.diff(diagonal) > slack[owner[1:]])) + 1
    for start, end in zip([0, *apart.tolist()], [*apart.tolist(), len(owner)]):
        item = int(owner[start])
        pattern, least = items.words[item], matching.least_score * len(items.words[item])
        low, high = int(diagonal[start] - slack[item]), int(diagonal[end - 1] + slack[item])
        first = max(low, 0)
        window = codes[first : high + len(pattern)]
        if reachable_score(pattern, window) >= least:
            match = align(pattern, window, low - first, high - first)
            if match and match.score >= least:
                yield item, match, first


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", matching: Matching = Matching()) -> DataFrame:
    """Pairs of a text and an item that it holds.

    Returns ``id_col``, ``item_id``, ``score`` (alignment score by item word, 1 for
    an exact copy), ``coverage`` (share of the item's words found), and the first
    and last word of the best match, counted from 0, ``last_word`` exclusive. A pair
    appears once, with its best match; repeated rows and items with equal ids are
    one. Words are compared in lower case without punctuation around them.

    Every copy with the least score is found if it has one run of the item's words
    unchanged. Null and empty texts hold nothing. Items of fewer words than a run are
    never found. A null document id stays null; such rows are one document. Other columns
    are ignored. Ids are integers.
    """
    found = [_find_block(docs, block, id_col, text_col, matching) for block in item_blocks(items, item_id_col, item_text_col, matching)]
    best = reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "coverage", (-F.col("first_word")).alias("first"), "last_word")).alias("best"))
    return best.select(F.col("doc_id").alias(id_col), "item_id", "best.score", "best.coverage", (-F.col("best.first")).alias("first_word"), "best.last_word")


def item_blocks(items: DataFrame, item_id_col: str, item_text_col: str, matching: Matching) -> Iterator[Items]:
    """The items in blocks of bounded size, one after the other."""
    blocks = max(1, -(-items.count() // matching.block))
    rows = items.select(F.col(item_id_col).cast("long").alias("id"), utf8(item_text_col).alias("text"), F.pmod(F.xxhash64(item_text_col), F.lit(blocks)).alias("block"))
    for block in range(blocks):
        yield Items([(r["id"], bytes(r["text"] or b"")) for r in rows.where(F.col("block") == block).orderBy("id", "text").collect()], matching.run)


def _find_block(docs: DataFrame, items: Items, id_col: str, text_col: str, matching: Matching) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordCodes(items.vocabulary)
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [
                (doc_id, items.ids[item], match.score / len(items.words[item]), match.equal / len(items.words[item]), first + match.text[0], first + match.text[1])
                for doc_id, text in zip(batch.column(0).to_pylist(), each(batch.column(1)))
                for item, match, first in held_items(items, numbers.of(words(text)), matching)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=["doc_id", "item_id", "score", "coverage", "first_word", "last_word"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), utf8(text_col).alias("text")).mapInArrow(compare, FOUND_SCHEMA)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", matching: Matching = Matching()) -> DataFrame:
    """The rows whose text holds no test item, with their columns. Each row is judged by its own text, whatever its id."""
    for block in item_blocks(items, item_id_col, item_text_col, matching):
        docs = docs.where(~_holds_any(block, matching)(utf8(text_col)))
    return docs


def _holds_any(items: Items, matching: Matching) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def holds(texts: pa.Array) -> pa.Array:
        numbers = WordCodes(items.vocabulary)
        return pa.array([next(held_items(items, numbers.of(words(text)), matching), None) is not None for text in each(texts)], pa.bool_())

    return holds
