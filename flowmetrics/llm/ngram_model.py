"""An interpolated modified Kneser-Ney model of word pairs, counted by Spark and read by memory mapping.

Training writes arrays to the shared folder, in blocks of bounded size:

* words: the sorted 64-bit hashes of all words and their running counts. A word's
  place in that order is its number.
* pairs: the sorted numbers of every pair of neighbours, with its count. Pairs are
  dealt to blocks by where their tokens fall in the corpus, so the pairs of a very
  frequent word spread over many blocks, and blocks follow each other in order.
* followers: for each word, how many words follow it once, twice or more, and
  how many different words it follows.

Scoring tasks map these files into memory and search them; the operating system
keeps one copy for all workers of a machine and drops what isn't needed. Nothing
of the model passes through the driver but a few totals.

A text is a ring: its words, then one end, which also precedes the first word.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.text import HASHES, utf8, words
from flowmetrics.plans.workspace import run_dir

#: The end of a text; no word contains white space.
END = b"\n"
STATS = ("once", "twice", "thrice", "four", "after", "before")
#: Tokens that are counted or scored together, to bound a worker's memory.
TOKENS_AT_ONCE = 1 << 19


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array to the shared folder; it appears whole or not at all, and writing it again changes nothing."""
    store, path = files.FileSystem.from_uri(folder)
    store.create_dir(path)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
    store.move(part, f"{path}/{name}.npy")


@lru_cache(maxsize=4096)
def mapped(folder: str, name: str) -> np.ndarray:
    """Map an array of the shared folder into memory. From a store without local paths it is copied to a file that has no name once open."""
    store, path = files.FileSystem.from_uri(folder)
    if isinstance(store, files.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with tempfile.NamedTemporaryFile(suffix=".npy") as copy:
        with store.open_input_stream(f"{path}/{name}.npy") as source:
            while data := source.read(1 << 20):
                copy.write(data)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")


def discounts(ones: float, twos: float, threes: float, fours: float) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and 3 or more, from how many things occur 1 to 4 times.

    Where too few things occur for the estimate, half a count is taken, at most.
    """
    out = np.array([0.0, 0.5, 0.5, 0.5])
    if ones and twos:
        share = ones / (ones + 2 * twos)
        for count, (now, more) in enumerate([(ones, twos), (twos, threes), (threes, fours)], 1):
            if now and more:
                out[count] = min(max(count - (count + 1) * share * more / now, 0.01), count - 0.01)
    return out


@dataclass(frozen=True)
class Model:
    """Where the arrays are, the first word number of each word block, token counts before each, and discounts."""

    folder: str
    block_starts: tuple[int, ...]
    tokens_before: tuple[int, ...]
    n_words: int
    n_tokens: int
    pair_blocks: int
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    n_pairs: int = 0
    unseen_share: float = 1.0

    def block_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32)) * np.uint64(len(self.block_starts)) >> np.uint64(32)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For sorted hashes: word numbers (-1 if unknown), counts, and tokens of all words before."""
        number, count, before = (np.full(len(hashes), fill, np.int64) for fill in (-1, 0, 0))
        blocks = self.block_of(hashes)
        for block in np.unique(blocks):
            start, end = np.searchsorted(blocks, [block, block + np.uint64(1)])
            keys, ends = mapped(self.folder, f"words-{block}"), mapped(self.folder, f"counts-{block}")
            if not len(keys):
                continue
            at = np.minimum(np.searchsorted(keys, hashes[start:end]), len(keys) - 1)
            known = keys[at] == hashes[start:end]
            until, since = ends[at + 1], ends[at]
            number[start:end] = np.where(known, at + self.block_starts[int(block)], -1)
            count[start:end] = np.where(known, until - since, 0)
            before[start:end] = since + self.tokens_before[int(block)]
        return number, count, before

    def pair_block(self, count: np.ndarray, before: np.ndarray, next_before: np.ndarray) -> np.ndarray:
        """Block of pairs by the first word's count and place and the second's place; it never falls as pairs rise."""
        place = before + count * (next_before / max(self.n_tokens, 1))
        return np.minimum(place * (self.pair_blocks / max(self.n_tokens, 1)), self.pair_blocks - 1).astype(np.int64)


def _token_groups(texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, token hashes, tokens in each text) of groups of about ``TOKENS_AT_ONCE`` tokens."""
    first, group, size = 0, [], 0
    for at, text in enumerate(texts, 1):
        group.append(HASHES.of([*words(text), END]))
        size += len(group[-1])
        if size >= TOKENS_AT_ONCE or at == len(texts):
            yield first, np.concatenate(group), np.array([len(x) for x in group])
            first, group, size = at, [], 0


def _previous(lengths: np.ndarray) -> np.ndarray:
    """For each token the place of the one before it; for a text's first, its end."""
    ends = np.cumsum(lengths)
    before = np.arange(-1, ends[-1] - 1)
    before[ends - lengths] = ends - 1
    return before


def train(texts: DataFrame, text_col: str = "text", words_in_block: int = 1 << 20, pairs_in_block: int = 1 << 20) -> Model:
    """Count the texts' words and pairs. Null and empty texts are an end alone; repeated rows count each."""
    spark, folder = texts.sparkSession, run_dir(texts.sparkSession, "word-pairs")
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    source = texts.select(utf8(text_col).alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, _ in _token_groups(batch.column(0).to_pylist()):
                found, counts = np.unique(tokens, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])

    source.mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/word-counts")
    counted = spark.read.parquet(f"{folder}/word-counts")
    n_words = counted.count()
    blocks = max(1, -(-n_words // words_in_block))
    # The upper half of the hash, scaled to the number of blocks, as block_of does.
    block = F.shiftright(F.shiftrightunsigned("word", 32) * blocks, 32)

    def write_words(key: tuple, table: pa.Table) -> pa.Table:
        found = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(found)
        save(folder, f"words-{key[0].as_py()}", found[order])
        save(folder, f"counts-{key[0].as_py()}", np.concatenate([[0], np.cumsum(table["n"].to_numpy()[order])]))
        return pa.table({"block": [key[0].as_py()], "words": [len(found)], "tokens": [int(table["n"].to_numpy().sum())]})

    written = counted.withColumn("block", block).groupBy("block").applyInArrow(write_words, "block long, words long, tokens long").collect()
    sizes = np.zeros((blocks, 2), np.int64)
    for row in written:
        sizes[row["block"]] = row["words"], row["tokens"]
    for missing in set(range(blocks)) - {row["block"] for row in written}:
        save(folder, f"words-{missing}", np.zeros(0, np.uint64))
        save(folder, f"counts-{missing}", np.zeros(1, np.int64))
    starts = np.cumsum(sizes, axis=0) - sizes
    n_tokens = int(sizes[:, 1].sum())
    model = Model(folder, tuple(starts[:, 0].tolist()), tuple(starts[:, 1].tolist()), n_words, n_tokens, max(1, -(-n_tokens // pairs_in_block)))
    return _count_pairs(source, model, words_in_block)


def _count_pairs(source: DataFrame, model: Model, words_in_block: int) -> Model:
    spark, folder = source.sparkSession, model.folder

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens, lengths in _token_groups(batch.column(0).to_pylist()):
                found, at = np.unique(tokens, return_inverse=True)
                number, count, before = model.look_up(found)
                pairs, counts = np.unique(at[_previous(lengths)] * len(found) + at, return_counts=True)
                one, two = np.divmod(pairs, len(found))
                columns = [model.pair_block(count[one], before[one], before[two]), number[one] << 32 | number[two], counts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["block", "pair", "n"])

    def write_pairs(key: tuple, table: pa.Table) -> pa.Table:
        pairs = table["pair"].to_numpy()
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.add.reduceat(table["n"].to_numpy()[order].astype(np.int64), first)
        pairs = pairs[first]
        save(folder, f"pairs-{key[0].as_py()}", pairs)
        save(folder, f"pair-counts-{key[0].as_py()}", counts.astype(np.min_scalar_type(counts.max())))
        one, two = pairs >> 32, pairs & 0xFFFFFFFF
        numbers, at = np.unique(np.concatenate([one, two]), return_inverse=True)
        at_one, at_two = at[: len(one)], at[len(one) :]
        stats = [np.bincount(at_one[counts == n], minlength=len(numbers)) for n in (1, 2, 3, 4)]
        stats += [np.bincount(at_one, minlength=len(numbers)), np.bincount(at_two, minlength=len(numbers))]
        return pa.table({"word": numbers, **{name: column.astype(np.int64) for name, column in zip(STATS, stats)}})

    schema = "word long, " + ", ".join(f"{name} long" for name in STATS)
    pairs = source.mapInArrow(count_pairs, "block long, pair long, n int")
    pairs.groupBy("block").applyInArrow(write_pairs, schema).groupBy("word").agg(*(F.sum(name).alias(name) for name in STATS)).write.parquet(f"{folder}/follower-counts")
    followers = spark.read.parquet(f"{folder}/follower-counts")

    def write_followers(key: tuple, table: pa.Table) -> pa.Table:
        block = key[0].as_py()
        out = np.zeros((min(words_in_block, model.n_words - block * words_in_block), 4), np.int64)
        columns = {name: table[name].to_numpy() for name in ("word", *STATS)}
        at = columns["word"] - block * words_in_block
        for place, name in enumerate(("once", "twice", "after", "before")):
            out[at, place] = columns[name]
        save(folder, f"followers-{block}", out)
        return pa.table({"block": [block]})

    followers.withColumn("block", F.floor(F.col("word") / words_in_block)).groupBy("block").applyInArrow(write_followers, "block long").collect()
    sums = followers.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in STATS), *(F.count_if(F.col("before") == n) for n in (1, 2, 3, 4)), F.count("*")).first()
    word_discounts = discounts(*sums[6:10])
    distinct = sums[5]
    taken = word_discounts[1] * sums[6] + word_discounts[2] * sums[7] + word_discounts[3] * (sums[10] - sums[6] - sums[7])
    return Model(folder, model.block_starts, model.tokens_before, model.n_words, model.n_tokens, model.pair_blocks, tuple(discounts(*sums[:4]).tolist()), tuple(word_discounts.tolist()), distinct, taken / distinct if distinct else 1.0)


def log_probabilities(model: Model, tokens: np.ndarray, lengths: np.ndarray, words_in_block: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Count and log10 probability of each token, given the one before it."""
    found, at = np.unique(tokens, return_inverse=True)
    number, count, before = model.look_up(found)
    stats = np.zeros((len(found), 4), np.int64)
    seen = np.flatnonzero(number >= 0)
    for block in np.unique(number[seen] // words_in_block):
        own = seen[number[seen] // words_in_block == block]
        stats[own] = mapped(model.folder, f"followers-{block}")[number[own] - block * words_in_block]
    once, twice, after, contexts = stats.T
    of_word, of_pair = np.array(model.word_discounts), np.array(model.pair_discounts)
    alone = (contexts - of_word[np.minimum(contexts, 3)]) / max(model.n_pairs, 1) + model.unseen_share / (model.n_words + 1)

    pairs, back = np.unique(at[_previous(lengths)] * len(found) + at, return_inverse=True)
    one, two = np.divmod(pairs, len(found))
    times = np.zeros(len(pairs), np.int64)
    both = np.flatnonzero((number[one] >= 0) & (number[two] >= 0))
    keys = number[one[both]] << 32 | number[two[both]]
    blocks = model.pair_block(count[one[both]], before[one[both]], before[two[both]])
    edges = np.flatnonzero(np.diff(blocks, prepend=-1, append=model.pair_blocks))
    for start, end in zip(edges[:-1], edges[1:]):
        stored = _pairs(model, int(blocks[start]))
        if stored is not None:
            place = np.minimum(np.searchsorted(stored[0], keys[start:end]), len(stored[0]) - 1)
            times[both[start:end]] = np.where(stored[0][place] == keys[start:end], stored[1][place], 0)
    total = count[one]
    kept = of_pair[1] * once[one] + of_pair[2] * twice[one] + of_pair[3] * (after - once - twice)[one]
    with np.errstate(divide="ignore", invalid="ignore"):
        chance = np.where(total > 0, (times - of_pair[np.minimum(times, 3)] + kept * alone[two]) / total, alone[two])
    return count[at], np.log10(chance)[back]


def _pairs(model: Model, block: int) -> tuple[np.ndarray, np.ndarray] | None:
    """A block's pairs and counts; None where no pair of the training texts fell into it."""
    try:
        return mapped(model.folder, f"pairs-{block}"), mapped(model.folder, f"pair-counts-{block}")
    except FileNotFoundError:
        return None


def score_texts(texts: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text.

    Returns one row per input row: the id, ``n_tokens`` (words and the end),
    ``n_known`` (those found in training), ``unigram_score`` (log10 probability from
    word counts smoothed by one), ``score`` (the model's log10 probability) and
    ``perplexity`` by token. Null and empty texts are an end alone. Other columns
    are ignored; repeated and null ids keep their rows. Ids are integers.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, tokens, lengths in _token_groups(batch.column(1).to_pylist()):
                count, chance = log_probabilities(model, tokens, lengths)
                starts = np.cumsum(lengths) - lengths
                plain = np.log10((count + 1) / (model.n_tokens + model.n_words + 1))
                total = np.add.reduceat(chance, starts)
                columns = [batch.column(0).slice(first, len(lengths)), lengths, np.add.reduceat((count > 0).astype(np.int64), starts), np.add.reduceat(plain, starts), total, 10 ** (-total / lengths)]
                yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=["id", "n_tokens", "n_known", "unigram_score", "score", "perplexity"])

    scored = texts.select(F.col(id_col).cast("long").alias("id"), utf8(text_col).alias("text")).mapInArrow(score, "id long, n_tokens long, n_known long, unigram_score double, score double, perplexity double")
    return scored.withColumnRenamed("id", id_col)
