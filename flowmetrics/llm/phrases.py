"""Set phrases of each language: words that stand together far more often than apart.

Phrases are counted level by level. A phrase cannot be more frequent than its parts,
so only words that are frequent enough get a number, only pairs of such words are
counted, and longer phrases only where all their pairs are frequent. A phrase is a
packed integer: two word numbers, or the number of its first pair and that of its last
word or pair. Every task counts its texts in quotient filters
(``flowmetrics.llm.quotient_filter``), dealt by the leading bits of the key, and the
filters of each such shard are merged.

Numbers of words and pairs are looked up in sorted arrays in the shared folder, which
workers map into memory.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.ngram_model import mapped, save
from flowmetrics.llm.quotient_filter import Keys
from flowmetrics.llm.text import HASHES, MIX, utf8
from flowmetrics.plans.workspace import run_dir

#: Phrases end at these characters.
ENDS = b".,;:!?\n\v\f\r"
#: Stands for an end between words; no UTF-8 text has this byte.
END = b"\xff"
_SPLIT = bytes.maketrans(ENDS + b"\t", END * len(ENDS) + b" ")
NO_LANGUAGE = "und"

#: Tokens that are counted together, distinct words held at once, and keys of a block or shard.
TOKENS_AT_ONCE = 1 << 20
WORDS_AT_ONCE = 1 << 17
KEYS_IN_SHARD = 1 << 20


@dataclass(frozen=True)
class Rules:
    """Least occurrences of a phrase, the share (percent) of them inside a longer phrase that makes it redundant, and the phrases reported of a language."""

    least: int = 30
    inside_percent: int = 80
    top: int = 2000


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased words with an end mark wherever a phrase must end."""
    return (text or b"").lower().translate(_SPLIT).replace(END, b" \xff ").split()


def _columns(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).cast("binary")
    return docs.select(lang.alias("lang"), utf8(text_col).alias("text"))


def count_words(source: DataFrame) -> DataFrame:
    """Occurrences of every word by language, as (lang, word, n), both as UTF-8 bytes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, Counter] = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            flat = [(lang, word, n) for lang, counter in found.items() for word, n in counter.items() if word != END]
            found.clear()
            columns = list(zip(*flat)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.int64())], names=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                found[lang.as_py()].update(tokens(text.as_py()))
                if sum(map(len, found.values())) > WORDS_AT_ONCE:
                    yield rows()
        yield rows()

    return source.mapInArrow(count, "lang binary, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def _word_keys(lang: bytes, words: list[bytes]) -> np.ndarray:
    """Hashes of words in a language; 0 stands for no word."""
    keys = HASHES.of(words) ^ np.uint64(HASHES[lang] * int(MIX) % (1 << 64))
    keys[np.fromiter((word == END for word in words), bool, len(words))] = 0
    return keys


@dataclass(frozen=True)
class Numbers:
    """Numbers for keys that lie in sorted blocks, by their leading bits; ``starts`` has the first number of each block."""

    folder: str
    name: str
    key_bits: int
    block_bits: int
    starts: tuple[int, ...]
    size: int

    @property
    def bits(self) -> int:
        return max(1, self.size.bit_length())

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 if it has none."""
        found, back = np.unique(keys, return_inverse=True)
        out = np.full(len(found), -1, np.int64)
        edges = np.searchsorted(found >> np.uint64(self.key_bits - self.block_bits) if self.block_bits else np.zeros(len(found), np.uint64), np.arange(len(self.starts) + 1, dtype=np.uint64))
        for block, (start, end) in enumerate(zip(edges[:-1], edges[1:])):
            stored = mapped(self.folder, f"{self.name}-{block}") if end > start else ()
            if len(stored):
                at = np.minimum(np.searchsorted(stored, found[start:end]), len(stored) - 1)
                out[start:end] = np.where(stored[at] == found[start:end], at + self.starts[block], -1)
        return out[back]

    def read(self, numbers: np.ndarray, name: str | None = None) -> np.ndarray:
        """What another array of the same blocks (by default the keys) holds for each number."""
        block = np.searchsorted(np.array(self.starts), numbers, "right") - 1
        out = None
        for one in np.unique(block):
            values = mapped(self.folder, f"{name or self.name}-{one}")
            out = np.zeros(len(numbers), values.dtype) if out is None else out
            own = block == one
            out[own] = values[numbers[own] - self.starts[one]]
        return np.zeros(0, np.uint64) if out is None else out


def numbered(folder: str, name: str, key_bits: int, block_bits: int, sizes: dict[int, int]) -> Numbers:
    """Numbers in the order of the written blocks; blocks that nothing was written to are empty."""
    for block in set(range(1 << block_bits)) - set(sizes):
        save(folder, f"{name}-{block}", np.zeros(0, np.uint64))
    counts = [sizes.get(block, 0) for block in range(1 << block_bits)]
    return Numbers(folder, name, key_bits, block_bits, tuple(np.cumsum([0, *counts[:-1]]).tolist()), sum(counts))


def shard_bits(rows: int) -> int:
    return max(0, -(-rows // KEYS_IN_SHARD) - 1).bit_length()


def number_words(words: DataFrame, folder: str) -> Numbers:
    """Number the words of a table (lang, word)."""

    @F.arrow_udf("long")
    def key(langs: pa.Array, texts: pa.Array) -> pa.Array:
        keys = [_word_keys(lang.as_py(), [word.as_py()])[0] for lang, word in zip(langs, texts)]
        return pa.array(np.array(keys, np.uint64).view(np.int64))

    return number_keys(words.select(key("lang", "word").alias("key")), folder, "words")


def number_keys(keyed: DataFrame, folder: str, name: str) -> Numbers:
    """Write distinct 64-bit keys (column ``key``) to the shared folder as sorted blocks and number them."""
    bits = shard_bits(keyed.count())

    def write(block: tuple, table: pa.Table) -> pa.Table:
        keys = np.sort(table["key"].to_numpy().view(np.uint64))
        if (keys[1:] == keys[:-1]).any():
            raise ValueError(f"two of the {name} have the same 64-bit hash")
        save(folder, f"{name}-{block[0].as_py()}", keys)
        return pa.table({"block": [block[0].as_py()], "size": [len(keys)]})

    block = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    written = keyed.withColumn("block", block).groupBy("block").applyInArrow(write, "block long, size long")
    return numbered(folder, name, 64, bits, {row["block"]: row["size"] for row in written.collect()})


def _numbered_texts(batches: Iterator[pa.RecordBatch], words: Numbers) -> Iterator[np.ndarray]:
    """Word numbers of many texts in a row, -1 for ends and rare words."""
    group, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            group.append(_word_keys(lang.as_py(), [*tokens(text.as_py()), END]))
            size += len(group[-1])
            if size >= TOKENS_AT_ONCE:
                yield words.of(np.concatenate(group))
                group, size = [], 0
    if group:
        yield words.of(np.concatenate(group))


def count_keys(source: DataFrame, kinds: dict[int, Keys], keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[int, np.ndarray]]], finish: Callable[[int, int, np.ndarray, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Count packed keys of several kinds in quotient filters and merge these by shard.

    ``keys_of`` yields (kind, keys) for batches of texts; ``finish`` turns a merged
    shard (kind, shard, sorted permuted keys, counts) into rows.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, keys in keys_of(batches):
            layout = kinds[kind]
            permuted, counts = np.unique(layout.permute(keys), return_counts=True)
            shards = layout.shard(permuted) if layout.shard_bits else np.zeros(len(permuted), np.uint64)
            edges = np.flatnonzero(np.concatenate([[True], shards[1:] != shards[:-1], [True]])) if len(shards) else [0]
            filters = [layout.pack(permuted[start:end], counts[start:end]) for start, end in zip(edges[:-1], edges[1:])]
            owners = shards[edges[:-1]].astype(np.int64) if len(shards) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(owners), kind)), pa.array(owners), pa.array(filters, pa.binary())], names=["kind", "shard", "filter"])

    def merge(group: tuple, table: pa.Table) -> pa.Table:
        kind, shard = (value.as_py() for value in group)
        return finish(kind, shard, *kinds[kind].merge(shard, (packed.as_py() for packed in table["filter"])))

    return source.mapInArrow(fill, "kind long, shard long, filter binary").groupBy("kind", "shard").applyInArrow(merge, schema)


def number_pairs(source: DataFrame, words: Numbers, n_tokens: int, least: int) -> tuple[Numbers, Keys]:
    """Count neighbouring frequent words; number the pairs that occur ``least`` times."""
    layout = Keys(2 * words.bits, min(shard_bits(n_tokens), 2 * words.bits))
    bits, folder = np.uint64(words.bits), words.folder

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for numbers in _numbered_texts(batches, words):
            both = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
            yield 2, numbers[both].astype(np.uint64) << bits | numbers[both + 1].astype(np.uint64)

    def finish(kind: int, shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        often = counts >= least
        save(folder, f"pairs-{shard}", keys[often])
        save(folder, f"pair-counts-{shard}", counts[often])
        return pa.table({"shard": [shard], "size": [int(often.sum())]})

    written = count_keys(source, {2: layout}, keys_of, finish, "shard long, size long").collect()
    return numbered(folder, "pairs", layout.bits, layout.shard_bits, {row["shard"]: row["size"] for row in written}), layout


def count_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Words and phrases of two to four words that occur ``least`` times, as (lang, phrase, size, n), and all words by language.

    Everything is exact. Null texts are empty; a null language is ``und``.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    source = _columns(docs, text_col, lang_col)
    count_words(source).write.parquet(f"{folder}/word-counts")
    counted = spark.read.parquet(f"{folder}/word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counted.where(F.col("n") >= least)
    n_tokens = counted.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = number_words(frequent, folder)
    pairs, layout = number_pairs(source, words, n_tokens, least)

    kinds = {3: Keys(pairs.bits + words.bits, min(shard_bits(n_tokens), pairs.bits)), 4: Keys(2 * pairs.bits, min(shard_bits(n_tokens), pairs.bits))}
    shift = {3: np.uint64(words.bits), 4: np.uint64(pairs.bits)}
    word_shift = np.uint64(words.bits)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        for numbers in _numbered_texts(batches, words):
            both = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0))
            pair = np.full(len(numbers) + 2, -1, np.int64)
            pair[both] = pairs.of(layout.permute(numbers[both].astype(np.uint64) << word_shift | numbers[both + 1].astype(np.uint64)))
            three = np.flatnonzero((pair[:-2] >= 0) & (pair[1:-1] >= 0))
            yield 3, pair[three].astype(np.uint64) << shift[3] | numbers[three + 2].astype(np.uint64)
            four = three[pair[three + 2] >= 0]
            yield 4, pair[four].astype(np.uint64) << shift[4] | pair[four + 2].astype(np.uint64)

    def split_pairs(numbers: np.ndarray) -> list[np.ndarray]:
        packed = layout.restore(pairs.read(numbers))
        return [packed >> word_shift, packed & np.uint64((1 << words.bits) - 1)]

    def rows(parts: list[np.ndarray], counts: np.ndarray) -> pa.Table:
        numbers = pa.array(np.stack(parts, axis=1).astype(np.int64).tolist(), pa.list_(pa.int64()))
        return pa.table({"words": numbers, "n": pa.array(counts, pa.int64())})

    def finish(kind: int, shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        often = counts >= least
        packed = kinds[kind].restore(keys[often])
        first, last = (packed >> shift[kind]).astype(np.int64), (packed & ((np.uint64(1) << shift[kind]) - np.uint64(1))).astype(np.int64)
        return rows(split_pairs(first) + ([last] if kind == 3 else split_pairs(last)), counts[often])

    def two(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                counts = mapped(folder, f"pair-counts-{shard}") if pairs.starts[shard] < (*pairs.starts, pairs.size)[shard + 1] else np.zeros(0, np.int64)
                yield from rows(split_pairs(np.arange(len(counts)) + pairs.starts[shard]), counts).to_batches()

    shards = len(pairs.starts)
    longer = count_keys(source, kinds, keys_of, finish, "words array<long>, n long").unionByName(
        spark.range(0, shards, 1, min(shards, 200)).mapInArrow(two, "words array<long>, n long")
    )
    longer.write.parquet(f"{folder}/phrase-numbers")
    spelled = _spell(spark.read.parquet(f"{folder}/phrase-numbers"), frequent, words)
    single = frequent.select(F.col("lang").cast("string").alias("lang"), F.col("word").cast("string").alias("phrase"), F.lit(1).alias("size"), "n")
    single.unionByName(spelled).write.parquet(f"{folder}/counts")
    return spark.read.parquet(f"{folder}/counts"), totals.select(F.col("lang").cast("string").alias("lang"), F.col("n").alias("n_words"))


def _spell(phrases: DataFrame, frequent: DataFrame, words: Numbers) -> DataFrame:
    """Phrases of word numbers as text."""

    @F.arrow_udf("long")
    def number(langs: pa.Array, texts: pa.Array) -> pa.Array:
        keys = [_word_keys(lang.as_py(), [word.as_py()]) for lang, word in zip(langs, texts)]
        return pa.array(words.of(np.concatenate(keys)) if keys else np.zeros(0, np.int64))

    known = frequent.select(number("lang", "word").alias("number"), F.col("lang").cast("string").alias("lang"), F.col("word").cast("string").alias("word"))
    placed = phrases.select("words", "n", F.posexplode("words").alias("place", "number")).join(known, "number")
    spelled = placed.groupBy("words", "n").agg(F.any_value("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("w"))
    return spelled.select("lang", F.array_join("w.word", " ").alias("phrase"), F.size("w").alias("size"), "n")


def set_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rules: Rules = Rules()) -> DataFrame:
    """The set phrases of every language, best first.

    A phrase of ``a`` occurrences is cut in two where that explains it best: ``score``
    is 2,000,000 * a / (l + r) rounded down, for the occurrences l and r of the parts at
    the cut with the lowest score, the first of equals. Phrases that mostly occur inside
    a longer one are left out. Returns lang, rank, phrase, a, l, r, n (all words of the
    language) and score. Case is ignored for A to Z; repeated rows count each.
    """
    counts, totals = count_phrases(docs, text_col, lang_col, rules.least)
    phrases = counts.where("size > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.expr(f"array_join(slice(w, {start}, {length}), ' ')")
    cuts = phrases.select("lang", "phrase", "size", "n", "w", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    found = lambda name: counts.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    parts = cuts.withColumns({"l_part": part("1", "k"), "r_part": part("k + 1", "size - k")})
    parts = parts.join(found("l"), ["lang", "l_part"]).join(found("r"), ["lang", "r_part"])
    score = F.expr("cast(cast(n as decimal(28,0)) * 2000000 div (l + r) as bigint)")
    scored = parts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> array_join(slice(w, s, m), ' '))))")
    inside = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("inside"))
    own = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(F.col("inside") * 100 < F.col("a") * rules.inside_percent, F.lit(True)))
    best = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # First within many groups of a language, so that no task sorts all of its phrases.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    few = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))).where(F.col("rank") <= rules.top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= rules.top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("n_words").alias("n"), "score")
