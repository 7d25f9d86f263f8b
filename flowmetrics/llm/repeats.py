"""Removal of long strings that occur more than once in a corpus, found in the order of its suffixes.

A suffix array puts equal strings side by side, but sorting every suffix of a large
corpus costs many times its size. Here suffixes start only where a hash of the next
bytes says so, which happens at the same places in every copy of a string:

1. Starts whose next bytes occur nowhere else match less than that and are set aside.
2. Tasks sort the other suffixes into runs and front-code them: each suffix is the
   length that it shares with the one before it and the rest. Suffixes that are equal
   within a run are known to repeat, and one of them stands for all.
3. The runs are cut at common splitters, exchanged, and merged with loser trees. A tree
   knows how much each candidate shares with the last suffix that came out, so bytes
   known to be equal are never compared again. What comes out has its longest match
   beside it.
4. The same is done for the texts read backwards.

From a start with a match of a certain length follow strings that are repeated (those
inside the match) and strings that are not (those that hold the start and reach beyond
the match). Forwards and backwards together this settles nearly every string; the few
left over are looked up in the whole corpus.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.near_dedup import BROADCAST_IDS, Stage
from flowmetrics.llm.ngram_model import mapped, save
from flowmetrics.llm.phrases import Numbers, count_keys, number_keys, numbered, shard_bits
from flowmetrics.llm.quotient_filter import Keys
from flowmetrics.llm.text import MIX, utf8

#: One in 2**6 places starts a suffix, chosen by the eight bytes from there on.
RATE_BITS = 6
#: Bytes that must occur twice for a suffix to be sorted.
PROBE = 48
#: Bytes beyond the wanted length by which suffixes are compared, so that a match also covers strings that start a little later.
SLACK = 128
#: Suffixes of a run, of a block of a run, and of a merged range before repeats are left out; hashes counted at once.
IN_RUN, IN_BLOCK, IN_RANGE, KEYS_AT_ONCE = 1 << 16, 1 << 7, 1 << 20, 1 << 20
#: Bytes of text that are read together, as array operations cost little more for many short texts than for one.
BYTES_AT_ONCE = 1 << 20
#: Suffixes from which the splitters are taken: every so many of those in a sample of the texts.
SAMPLE, SAMPLE_STEP = 10_000, 16

_PLACE = np.dtype([("digest", "<i8"), ("way", "u1"), ("at", "<i4")])
_MATCH = "digest long, way int, at int, length int"


def byte_words(text: bytes) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray(max(len(text) - 7, 0), "<u8", text, 0, (1,)).copy() if len(text) > 7 else np.zeros(0, np.uint64)


def suffix_starts(text: bytes, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where suffixes start, and a hash of the ``PROBE`` bytes from there on.

    For joined texts give their ``ends``, which these bytes then do not cross.
    """
    ends = np.array([len(text)]) if ends is None else ends
    words = byte_words(text)
    starts = np.flatnonzero(words * MIX < np.uint64(1 << 64 - RATE_BITS))
    starts = starts[starts + PROBE <= ends[np.searchsorted(ends, starts, "right")]]
    return starts, probe_hashes(words, starts)


def starts_by_text(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of suffixes within their texts, the hashes, and where each text's own begin and end in both."""
    begins = np.cumsum([0, *map(len, texts)])
    starts, hashes = suffix_starts(b"".join(texts), begins[1:])
    edges = np.searchsorted(starts, begins)
    return starts - np.repeat(begins[:-1], np.diff(edges)), hashes, edges


def probe_hashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the ``PROBE`` bytes from each start on."""
    total = np.zeros(1, np.uint64)
    for step in range(0, PROBE, 8):
        total = total ^ words[starts + step]
        total *= MIX
        total ^= total >> np.uint64(29)
    return total


def shared(one: bytes, two: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    end = min(len(one), len(two))
    differ = int.from_bytes(one[known:end]) ^ int.from_bytes(two[known:end])
    return end - (differ.bit_length() + 7) // 8


def neighbours_share(strings: list[bytes]) -> list[int]:
    """Length of the common prefix of each string and the one before it; 0 for the first."""
    if len(strings) < 2:
        return [0] * len(strings)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    padded = np.array(strings)  # zeros after the shorter string may seem equal, so its size is the limit
    padded = padded.view(np.uint8).reshape(len(strings), padded.itemsize)
    differ = padded[1:] != padded[:-1]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), padded.shape[1])
    return [0, *np.minimum(first, np.minimum(sizes[1:], sizes[:-1])).tolist()]


@dataclass
class Block:
    """A part of a sorted run: what each suffix shares with the one before it, the rest, where it is, and whether an equal one was left out."""

    shares: list[int]
    rests: list[bytes]
    places: np.ndarray
    doubled: list[bool]

    def pack(self) -> bytes:
        head = np.array([len(self.shares)], "<i4").tobytes()
        sizes = np.array([self.shares, list(map(len, self.rests))], "<u2").tobytes()
        return zstandard.compress(b"".join([head, sizes, np.array(self.doubled, np.uint8).tobytes(), self.places.tobytes(), *self.rests]), 1)

    @classmethod
    def unpack(cls, packed: bytes) -> Block:
        packed = zstandard.decompress(packed)
        (size,) = np.frombuffer(packed, "<i4", 1)
        shares, lengths = np.frombuffer(packed, "<u2", 2 * size, 4).reshape(2, size).tolist()
        doubled = np.frombuffer(packed, np.uint8, size, at := 4 + 4 * size).astype(bool).tolist()
        places = np.frombuffer(packed, _PLACE, size, at := at + size)
        ends = np.cumsum([at + places.nbytes, *lengths]).tolist()
        return cls(shares, [packed[a:b] for a, b in zip(ends, ends[1:])], places, doubled)

    def strings(self) -> Iterator[bytes]:
        string = b""
        for share, rest in zip(self.shares, self.rests):
            string = string[:share] + rest
            yield string

    @classmethod
    def of(cls, strings: list[bytes], places: np.ndarray, doubled: list[bool]) -> Block:
        shares = neighbours_share(strings)
        return cls(shares, [string[share:] for string, share in zip(strings, shares)], places, doubled)


def sorted_run(strings: list[bytes], places: np.ndarray, cuts: list[bytes]) -> tuple[list[tuple[int, Block]], np.ndarray]:
    """Sort suffixes into blocks (range, block); also the places of those that another one in the run equals."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    strings, places = [strings[i] for i in order], places[order]
    equal = np.fromiter(map(bytes.__eq__, strings, strings[1:]), bool, len(strings) - 1)
    after, before = np.append(equal, False), np.insert(equal, 0, False)
    strings, kept, doubled = [strings[i] for i in np.flatnonzero(~before)], places[~before], after[~before]
    ranges = [0, *(bisect_left(strings, cut) for cut in cuts), len(strings)]
    blocks = []
    for part, (first, last) in enumerate(zip(ranges, ranges[1:])):
        for start in range(first, last, IN_BLOCK):
            end = min(start + IN_BLOCK, last)
            blocks.append((part, Block.of(strings[start:end], kept[start:end], doubled[start:end].tolist())))
    return blocks, places[after | before]


class LoserTree:
    """Merge sorted front-coded runs, yielding (shared with the one before, string, place, doubled)."""

    def __init__(self, runs: list[Iterator[Block]]):
        self.runs = [self._read(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.known = [0] * len(runs)
        self.size = max(1, 1 << (len(runs) - 1).bit_length())
        self.losers = [-1] * self.size
        self.winner = self._build(1)

    @staticmethod
    def _read(blocks: Iterator[Block]) -> Iterator[tuple[int, bytes, np.void, bool]]:
        last = b""
        for block in blocks:
            for share, string, place, doubled in zip(block.shares, block.strings(), block.places, block.doubled):
                yield share or shared(last, string, 0), string, place, doubled
                last = string

    def _build(self, node: int) -> int:
        if node >= self.size:
            return node - self.size if node - self.size < len(self.runs) else -1
        return self._play(self._build(2 * node), self._build(2 * node + 1), node)

    def _play(self, one: int, two: int, node: int) -> int:
        """The run with the smaller head; the other stays at the node with what it shares with the winner."""
        if two < 0 or self.heads[two] is None:
            self.losers[node] = two
            return one
        if one < 0 or self.heads[one] is None or self.known[one] < self.known[two]:
            self.losers[node] = one
            return two
        if self.known[one] == self.known[two]:
            a, b = self.heads[one][1], self.heads[two][1]
            both = shared(a, b, self.known[one])
            if b[both : both + 1] < a[both : both + 1]:
                one, two = two, one
            self.known[two] = both
        self.losers[node] = two
        return one

    def __iter__(self) -> Iterator[tuple[int, bytes, np.void, bool]]:
        while self.winner >= 0 and self.heads[self.winner] is not None:
            run = self.winner
            _, string, place, doubled = self.heads[run]
            yield self.known[run], string, place, doubled
            self.heads[run] = following = next(self.runs[run], None)
            self.known[run] = following[0] if following else 0
            node = (run + self.size) // 2
            while node:
                run = self._play(run, self.losers[node], node)
                node //= 2
            self.winner = run


def _ways(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    yield 0, texts
    yield 1, [text[::-1] for text in texts]


def grouped(batch: pa.RecordBatch) -> Iterator[list[list]]:
    """The columns of a batch as lists, for about ``BYTES_AT_ONCE`` of its last column at a time."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(sizes // BYTES_AT_ONCE)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
        if end > start:
            yield [column.to_pylist() for column in batch.slice(start, end - start).columns]


@dataclass(frozen=True)
class Probes:
    """Hashes that two or more suffixes begin with, cut to so many bits that chance rarely makes two equal."""

    layout: Keys
    known: Numbers

    def repeated(self, hashes: np.ndarray, way: int) -> np.ndarray:
        return self.known.of(self.keys(hashes, way)) >= 0

    def keys(self, hashes: np.ndarray, way: int) -> np.ndarray:
        return self.layout.permute((hashes ^ np.uint64(way)) >> np.uint64(64 - self.layout.bits))


def repeated_probes(texts: DataFrame, size: int, folder: str) -> Probes:
    """Count in quotient filters what suffixes begin with, and write what occurs twice or more."""
    expected = max(1, size >> RATE_BITS - 1)
    layout = Keys(min(64, expected.bit_length() + 8), shard_bits(expected))

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        found, count = [], 0
        for batch in batches:
            for (texts,) in grouped(batch):
                for way, read in _ways(texts):
                    found.append((starts_by_text(read)[1] ^ np.uint64(way)) >> np.uint64(64 - layout.bits))
                    count += len(found[-1])
                if count >= KEYS_AT_ONCE:
                    yield 0, np.concatenate(found)
                    found, count = [], 0
        yield 0, np.concatenate([np.zeros(0, np.uint64), *found])

    def finish(kind: int, shard: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        save(folder, f"probes-{shard}", keys[counts > 1])
        return pa.table({"shard": [shard], "size": [int((counts > 1).sum())]})

    written = count_keys(texts.select("text"), {0: layout}, keys_of, finish, "shard long, size long").collect()
    return Probes(layout, numbered(folder, "probes", layout.bits, layout.shard_bits, {row["shard"]: row["size"] for row in written}))


def _suffixes(batches: Iterator[pa.RecordBatch], probes: Probes, length: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Suffixes that may be repeated, and where they are, for as many texts as make a run."""
    strings: list[bytes] = []
    places = [np.zeros(0, _PLACE)]
    for batch in batches:
        for digests, texts in grouped(batch):
            for way, read in _ways(texts):
                starts, hashes, edges = starts_by_text(read)
                wanted = probes.repeated(hashes, way)
                mark = b"\1" if way else b"\0"
                for digest, text, first, end in zip(digests, read, edges, edges[1:]):
                    own = starts[first:end][wanted[first:end]]
                    for some in np.array_split(own, len(own) // IN_RUN + 1) if len(own) else ():
                        strings += [mark + text[at : at + length] for at in some.tolist()]
                        rows = np.zeros(len(some), _PLACE)
                        rows["digest"], rows["way"], rows["at"] = digest, way, some
                        places.append(rows)
                        if len(strings) >= IN_RUN:
                            yield strings, np.concatenate(places)
                            strings, places = [], places[:1]
    if strings:
        yield strings, np.concatenate(places)


def splitters(texts: DataFrame, size: int, probes: Probes, length: int) -> list[bytes]:
    """Strings that cut the order of all suffixes into ranges of about ``IN_RANGE``, from a sample of the texts."""

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, _ in _suffixes(batches, probes, length):
            yield pa.RecordBatch.from_arrays([pa.array(sorted(set(strings))[::SAMPLE_STEP], pa.binary())], names=["string"])

    ranges = -(-(size >> RATE_BITS - 1) // IN_RANGE)
    share = min(1.0, SAMPLE * SAMPLE_STEP / max(size >> RATE_BITS - 1, 1))
    heads = sorted(bytes(row["string"]) for row in texts.sample(share, 7).mapInArrow(some, "string binary").collect()) if ranges > 1 else []
    return sorted({heads[i * len(heads) // ranges] for i in range(1, ranges)}) if heads else []


def _rows(places: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
    return {"digest": places["digest"].copy(), "way": places["way"].astype(np.int32), "at": places["at"].copy(), "length": lengths.astype(np.int32)}


def longest_matches(texts: DataFrame, probes: Probes, cuts: list[bytes], length: int, stage: Stage) -> DataFrame:
    """The longest match of every suffix that may be repeated, as (digest, way, at, length), up to ``length``.

    Tasks sort runs and cut them at the splitters; each range merges its parts of all runs.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, places in _suffixes(batches, probes, length):
            run = int.from_bytes(os.urandom(7))
            blocks, equal = sorted_run(strings, places, cuts)
            rows = [(part, run, at, block.pack(), None) for at, (part, block) in enumerate(blocks)]
            rows.append((run % (len(cuts) + 1), run, -1, None, equal.tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names=["part", "run", "place", "block", "equal"])

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        equal = np.frombuffer(b"".join(value.as_py() for value in table["equal"] if value.is_valid), _PLACE)
        table = table.filter(table["block"].is_valid()).sort_by([("run", "ascending"), ("place", "ascending")])
        _, first = np.unique(table["run"].to_numpy(), return_index=True)
        read = lambda start, end: (Block.unpack(table["block"][i].as_py()) for i in range(start, end))
        shares, places, doubled, ends = [], [], [], []
        for share, string, place, double in LoserTree([read(start, end) for start, end in zip(first, [*first[1:], len(table)])]):
            ends = [ends[0] if ends else string, string]
            shares.append(share), places.append(place), doubled.append(double)
        shares = np.array([0, *shares[1:], 0])
        longest = np.where(doubled, length + 1, np.maximum(shares[:-1], shares[1:])) if places else np.zeros(0, np.int64)
        rows = _rows(np.concatenate([np.array(places, _PLACE), equal]), np.concatenate([longest - 1, np.full(len(equal), length)]))
        edge = ([ends[0], *[None] * (len(places) - 2), ends[1]] if len(places) > 1 else ends[:1]) + [None] * len(equal)
        return pa.table({"part": np.full(len(edge), key[0].as_py()), "row": np.arange(len(edge)), "edge": pa.array(edge, pa.binary()), **rows})

    runs = texts.mapInArrow(sort, "part long, run long, place long, block binary, equal binary")
    merged = stage.keep(runs.groupBy("part").applyInArrow(merge, f"part long, row long, edge binary, {_MATCH}"), "merged")
    # The last suffix of a range and the first of the next are neighbours, too.
    edges = merged.where("edge is not null").orderBy("part", "row").collect()
    across = []
    for one, two in zip(edges, edges[1:]):
        if one["part"] != two["part"]:
            both = shared(bytes(one["edge"]), bytes(two["edge"]), 0) - 1
            across += [(*row[3:6], both) for row in (one, two)]
    return merged.select("digest", "way", "at", "length").unionByName(texts.sparkSession.createDataFrame(across, _MATCH))


@dataclass(frozen=True)
class Shelf:
    """Rows of numbers for each text, by its digest, in blocks that workers map into memory.

    So texts need not be dealt to where their rows are.
    """

    digests: Numbers

    def of(self, digests: list[int]) -> list[np.ndarray]:
        numbers = self.digests.of(np.array(digests, np.int64).view(np.uint64))
        blocks = np.searchsorted(self.digests.starts, numbers, "right") - 1
        out = [np.zeros((0, 3), np.int32)] * len(digests)
        for block in np.unique(blocks[numbers >= 0]).tolist():
            ends, rows = (np.asarray(mapped(self.digests.folder, f"{self.digests.name}-{part}-{block}")) for part in ("ends", "rows"))
            known = np.flatnonzero((numbers >= 0) & (blocks == block))
            own = numbers[known] - self.digests.starts[block]
            for at, first, end in zip(known.tolist(), ends[own].tolist(), ends[own + 1].tolist()):
                out[at] = rows[first:end]
        return out


def shelve(rows: DataFrame, columns: list[str], folder: str, name: str) -> Shelf:
    """Write distinct rows (digest, columns) of integers to the shared folder."""
    bits = shard_bits(rows.count())

    def write(block: tuple, table: pa.Table) -> pa.Table:
        digests = table["digest"].to_numpy().view(np.uint64)
        order = np.lexsort([*(table[column].to_numpy() for column in reversed(columns)), digests])
        known, first = np.unique(digests[order], return_index=True)
        at = block[0].as_py()
        save(folder, f"{name}-{at}", known)
        save(folder, f"{name}-ends-{at}", np.append(first, len(order)))
        save(folder, f"{name}-rows-{at}", np.stack([table[column].to_numpy()[order] for column in columns], axis=1).astype(np.int32))
        return pa.table({"block": [at], "size": [len(known)]})

    block = F.shiftrightunsigned("digest", 64 - bits) if bits else F.lit(0).cast("long")
    written = rows.withColumn("block", block).groupBy("block").applyInArrow(write, "block long, size long").collect()
    return Shelf(numbered(folder, name, 64, bits, {row["block"]: row["size"] for row in written}))


def settle(size: int, matches: list[tuple[np.ndarray, np.ndarray]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which strings of ``length`` bytes, by start, are surely repeated, and which are surely not.

    ``matches`` has the starts and their longest matches, forwards and backwards.
    """
    windows = size - length + 1
    repeated, single = np.zeros(windows + 1, np.int32), np.zeros(windows + 1, np.int32)
    for way, (starts, longest) in enumerate(matches):
        if len(starts):
            reach = starts + longest
            inside = starts, np.minimum(np.append(starts[1:], size), np.maximum.accumulate(reach) - length + 1)
            beyond = np.maximum(np.append(-1, starts[:-1]), np.minimum.accumulate(reach[::-1])[::-1] - length) + 1, starts + 1
            for total, (first, end) in ((repeated, inside), (single, beyond)):
                end = np.minimum(end, windows)
                some = first < end
                first, end = first[some], end[some]
                total[windows - end if way else first] += 1
                total[windows - first if way else end] -= 1
    return np.cumsum(repeated[:-1]) > 0, np.cumsum(single[:-1]) > 0


def all_single(starts: np.ndarray, size: int, length: int) -> bool:
    """Whether starts without a match are so close together that no string of the text can be repeated."""
    windows = size - length + 1
    return windows <= 0 or len(starts) > 0 and starts[-1] >= windows - 1 and np.diff(starts, prepend=-1).max() <= length - PROBE + 1


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merged (start, end) of the strings of ``length`` bytes at the sorted starts."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.insert(cut + 1, 0, 0)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist()))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Remove every byte that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts anywhere else, in the same text or another;
    occurrences may overlap. All strings are judged on the input. Returns one row per
    input row: the id, ``n_bytes``, ``n_removed``, ``spans`` (removed stretches as start
    and end byte) and ``kept`` (what remains, as bytes, which may cut a character).
    Null texts are empty. Repeated rows are repeats of each other; ids may repeat or be
    null, as texts are told apart by a 64-bit hash. Other columns are ignored. ``length`` is
    at least 96.
    """
    if length < 2 * PROBE:
        raise ValueError(f"strings must have at least {2 * PROBE} bytes")
    stage = Stage(docs.sparkSession, "repeats")
    folder = stage.path if "://" in stage.path else f"file://{os.path.abspath(stage.path)}"
    text = F.coalesce(utf8(text_col), F.lit(b""))
    every = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))
    # A text that occurs twice is repeated as a whole. One of its rows stands for all in what follows.
    copies = every.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"), F.min(F.length("text")).alias("e")).where("n > 1")
    copies = stage.keep(copies, "copies")
    few = copies.count() <= BROADCAST_IDS
    known = copies.select("digest", "first", "n")
    texts = every.join(F.broadcast(known) if few else known, "digest", "left").where("n is null or id <=> first").select("digest", "text", F.col("n").isNotNull().alias("copied"))
    single, texts = texts.where("not copied").select("digest", "text"), texts.select("digest", "text")
    size = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    reach = length + SLACK
    probes = repeated_probes(texts, size, folder)
    found = longest_matches(texts, probes, splitters(texts, size, probes, reach), reach, stage)
    found = stage.keep(found.groupBy("digest", "way", "at").agg(F.max("length").alias("length")), "found")
    matches = shelve(found, ["way", "at", "length"], folder, "matches")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digests, values in grouped(batch):
                for owners, *columns in judge_texts(values, matches.of(digests), length):
                    yield pa.RecordBatch.from_arrays([pa.array(np.array(digests, np.int64)[owners]), *columns], names=["digest", "s", "e", "lead", "probe", "window"])

    judged = stage.keep(single.mapInArrow(judge, "digest long, s int, e int, lead long, probe long, window binary"), "judged")
    late = look_up(texts, judged.where("window is not null"), length, folder)
    whole = copies.where(F.col("e") >= length).select("digest", F.lit(0).alias("s"), "e")
    repeated = judged.where("window is null").select("digest", "s", "e").unionByName(late.select("digest", "s", "e")).unionByName(whole)
    spans = shelve(stage.keep(repeated, "repeated"), ["s", "e"], folder, "spans")

    @F.arrow_udf("n_removed long, spans array<struct<start:int,end:int>>, kept binary")
    def cut(digests: pa.Array, values: pa.Array) -> pa.Array:
        sizes, merged, kept = [], [], []
        for value, own in zip(values, spans.of(digests.to_pylist())):
            text, out, rest, last = value.as_py(), [], [], 0
            for start, end in own[:, :2].tolist():
                if out and start <= out[-1]["end"]:
                    out[-1]["end"] = max(out[-1]["end"], end)
                else:
                    out.append({"start": start, "end": end})
            for span in out:
                rest.append(text[last : span["start"]])
                last = span["end"]
            kept.append(b"".join([*rest, text[last:]]))
            merged.append(out)
            sizes.append(len(text) - len(kept[-1]))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(merged, kind), pa.array(kept, pa.binary())], ["n_removed", "spans", "kept"])

    result = docs.select(F.col(id_col), F.length(text).cast("long").alias("n_bytes"), cut(F.xxhash64(text), text).alias("c"))
    return result.select(id_col, "n_bytes", "c.*")


def first_starts(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a suffix, the places after the start before it, and of these the first whose string of ``length`` bytes holds the start's probe."""
    after = np.insert(starts, 0, -1)[:-1] + 1
    return after, np.maximum(after, starts - (length - PROBE))


def judge_texts(texts: list[bytes], found: list[np.ndarray], length: int) -> Iterator[tuple[np.ndarray, pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]]:
    """Repeated stretches of texts as (text number, start, end, nulls), then strings that are left to look up.

    These come with the hash of the first suffix that starts in them (null if none does), that of their own first bytes, and their digest.

    ``found`` has the matches of each text's suffixes as (way, start, length).
    """
    ways = [starts_by_text(read) for _, read in _ways(texts)]
    begins = np.cumsum([0, *map(len, texts)])
    stretches: list[tuple[int, int, int]] = []
    left, windows = [np.zeros((4, 0), np.int64)], []
    for number, (text, known) in enumerate(zip(texts, found)):
        own = [slice(edges[number], edges[number + 1]) for _, _, edges in ways]
        starts, hashes = ways[0][0][own[0]], ways[0][1][own[0]]
        if len(text) < length or not len(known) and all_single(starts, len(text), length):
            continue
        matches = []
        for way, at in enumerate((starts, ways[1][0][own[1]])):
            longest = np.full(len(at), PROBE - 1)
            some = known[known[:, 0] == way]
            longest[np.searchsorted(at, some[:, 1])] = some[:, 2]
            matches.append((at, longest))
        repeated, single = settle(len(text), matches, length)
        places = np.flatnonzero(~(repeated | single))
        digests = [xxhash.xxh3_128_digest(text[at : at + length]) for at in places.tolist()]
        if len(set(digests)) < len(digests):
            # Texts with a short period have no places to start at, but repeat themselves.
            times = Counter(digests)
            again = np.fromiter((times[digest] > 1 for digest in digests), bool, len(digests))
            repeated[places[again]] = True
            places, digests = places[~again], [digest for digest in digests if times[digest] == 1]
        stretches += [(number, start, end) for start, end in covered(np.flatnonzero(repeated), length)]
        if digests:
            following = np.searchsorted(starts, places)
            leads = np.append(hashes, np.uint64(0))[following].view(np.int64)
            none = np.append(starts, len(text))[following] > places + length - PROBE
            left.append(np.stack([np.full(len(places), number), places, leads, none]))
            windows += digests
    owners, starts, ends = np.array(stretches, np.int64).reshape(-1, 3).T
    nulls = [pa.nulls(len(owners), kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
    yield owners, pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), *nulls
    if windows:
        owners, places, leads, none = np.concatenate(left, axis=1)
        probes = probe_hashes(byte_words(b"".join(texts)), begins[owners] + places).view(np.int64)
        yield owners, pa.array(places, pa.int32()), pa.array(places + length, pa.int32()), pa.array(leads, mask=none.astype(bool)), pa.array(probes), pa.array(windows, pa.binary())


def places_to_search(starts: np.ndarray, led: np.ndarray, windows: int, length: int) -> np.ndarray:
    """Places whose string has one of the ``led`` starts as its first, or holds no start at all."""
    after, near = first_starts(starts, length)
    sizes = np.stack([near - after, starts + 1 - near], axis=1).ravel()
    some = np.repeat(np.stack([np.ones(len(led), bool), led], axis=1).ravel(), sizes)[:windows]
    return np.flatnonzero(np.append(some, np.ones(windows - len(some), bool)))


def look_up(texts: DataFrame, asked: DataFrame, length: int, folder: str) -> DataFrame:
    """Of the asked strings (digest, s, e, lead, probe, window) those that occur twice or more, by a search of all texts.

    The first suffix that starts in a string is the same in all its copies, so only places before
    such a suffix are compared, and those whose string holds no start.
    """
    leads = number_keys(asked.where("lead is not null").select(F.col("lead").alias("key")).distinct(), folder, "open-leads")
    wanted = number_keys(asked.select(F.col("probe").alias("key")).distinct(), folder, "open-probes")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for (texts,) in grouped(batch):
                starts, hashes, edges = starts_by_text(texts)
                led = leads.of(hashes) >= 0
                places = [places_to_search(starts[first:end], led[first:end], max(len(text) - length + 1, 0), length) for text, first, end in zip(texts, edges, edges[1:])]
                begins = np.cumsum([0, *map(len, texts)])
                hits = wanted.of(probe_hashes(byte_words(b"".join(texts)), np.concatenate([begin + near for begin, near in zip(begins, places)]))) >= 0
                for text, near, own in zip(texts, places, np.split(hits, np.cumsum([len(near) for near in places])[:-1])):
                    found += [xxhash.xxh3_128_digest(text[at : at + length]) for at in near[own].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["window"])

    if not wanted.size:
        return asked
    twice = texts.select("text").mapInArrow(search, "window binary").groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return asked.join(twice.select("window"), "window", "left_semi")
