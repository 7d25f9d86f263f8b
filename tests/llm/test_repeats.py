"""Removal of repeated passages against a comparison of all strings, on texts made up for the tests."""

import random

import numpy as np
import pytest

from flowmetrics.llm import repeats

LENGTH = 96


def _words(rng, size):
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 8))) for _ in range(size))


def _direct(texts, length):
    """Spans covered by strings of that length that start in two places or more."""
    raw = [(text or "").encode() for text in texts]
    seen, again = set(), set()
    for text in raw:
        for at in range(len(text) - length + 1):
            piece = text[at : at + length]
            (again if piece in seen else seen).add(piece)
    out = []
    for text in raw:
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - length + 1):
            if text[at : at + length] in again:
                gone[at + 1 : at + length + 1] = True
        edges = np.flatnonzero(np.diff(gone)).tolist()
        kept = bytes(b for b, cut in zip(text, gone[1:]) if not cut)
        out.append((len(text), int(gone.sum()), list(zip(edges[::2], edges[1::2])), kept))
    return out


def _check(spark, texts, length=LENGTH):
    frame = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, Kept string")
    rows = sorted(repeats.remove_repeats(frame.repartition(3), length=length).collect(), key=lambda r: r["doc_id"])
    got = [(r["n_bytes"], r["n_removed"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in rows]
    assert got == _direct(texts, length)
    return got


def test_copies_edits_and_passages(spark):
    rng = random.Random(1)
    base, passage, notice = _words(rng, 400), _words(rng, 60), _words(rng, 19)
    edited = lambda: " ".join(w if rng.random() > 0.03 else "new" for w in base.split(" "))
    texts = [base, base, *(edited() for _ in range(25)), *(_words(rng, 30) + passage + _words(rng, 30) for _ in range(15))]
    texts += [_words(rng, 10) + notice * 2, notice, None, "", "é", _words(rng, 20_000) + passage, base[50:700] + base[300:900]]
    got = _check(spark, texts)
    assert got[0][1] == got[0][0] and got[-5][1] == 0


def test_runs_of_one_byte_and_short_periods(spark):
    _check(spark, ["a" * 500, "b" * LENGTH, "c" * (LENGTH + 1), "ab" * 300, "abc" * 200 + "x" + "abc" * 40, "\0" * 300, "é" * 250])


def test_many_ranges_and_small_runs(spark, monkeypatch):
    rng = random.Random(4)
    for name, value in (("IN_RUN", 20), ("IN_BLOCK", 4), ("IN_RANGE", 100), ("SAMPLE_STEP", 1)):
        monkeypatch.setattr(repeats, name, value)
    base = _words(rng, 500)
    _check(spark, [base[i * 37 : i * 37 + 900] for i in range(40)] + [base])


def test_ids_can_repeat_or_be_missing(spark):
    rng = random.Random(5)
    one, two = _words(rng, 60), _words(rng, 60)
    frame = spark.createDataFrame([(1, one), (1, two), (None, one), (None, "short"), (2, one + two)], "doc_id long, text string")
    removed = sorted((str(r["doc_id"]), r["n_bytes"] - r["n_removed"]) for r in repeats.remove_repeats(frame, length=LENGTH).collect())
    assert removed == [("1", 0), ("1", 0), ("2", 0), ("None", 0), ("None", 5)]


def test_unique_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema)).count() == 0
    assert [r["n_removed"] for r in repeats.remove_repeats(spark.createDataFrame([(1, "a b c")], schema)).collect()] == [0]
    with pytest.raises(ValueError):
        repeats.remove_repeats(spark.createDataFrame([], schema), length=50)


def test_merged_runs_are_sorted_and_know_what_neighbours_share():
    rng = random.Random(6)
    for _ in range(100):
        runs, everything = [], []
        for _ in range(rng.randint(1, 6)):
            own = sorted({bytes(rng.choice(b"ab") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(0, 12))})
            everything += own
            blocks = [repeats.Block.of(own[i : i + 3], np.zeros(len(own[i : i + 3]), repeats._PLACE), [False] * len(own[i : i + 3])) for i in range(0, len(own), 3)]
            runs.append(iter([repeats.Block.unpack(block.pack()) for block in blocks]))
        merged = list(repeats.LoserTree(runs))
        assert [string for _, string, _, _ in merged] == sorted(everything)
        assert all(merged[i][0] == repeats.shared(merged[i - 1][1], merged[i][1], 0) for i in range(1, len(merged)))


def test_search_skips_places_that_no_open_string_can_start_at():
    rng = random.Random(7)
    text = _words(rng, 8_000).encode()
    starts, _ = repeats.suffix_starts(text)
    windows = len(text) - LENGTH + 1
    led = np.arange(len(starts)) % 10 == 0
    want = []
    for at in range(windows):
        inside = np.flatnonzero((starts >= at) & (starts <= at + LENGTH - repeats.PROBE))
        if not len(inside) or led[inside[0]]:
            want.append(at)
    assert repeats.places_to_search(starts, led, windows, LENGTH).tolist() == want
    assert len(want) < 0.8 * windows


def test_short_texts_are_read_together_as_if_each_were_alone(monkeypatch):
    rng = random.Random(8)
    texts = [_words(rng, rng.randint(0, 60)).encode() for _ in range(300)]
    none = [np.zeros((0, 3), np.int32)] * len(texts)
    alone = [repeats.suffix_starts(text) for text in texts]
    starts, hashes, edges = repeats.starts_by_text(texts)
    for (own, marks), first, end in zip(alone, edges, edges[1:]):
        assert starts[first:end].tolist() == own.tolist() and hashes[first:end].tolist() == marks.tolist()
    calls, hashed = [], repeats.probe_hashes
    monkeypatch.setattr(repeats, "probe_hashes", lambda *given: calls.append(1) or hashed(*given))
    assert sum(len(owners) for owners, *_ in repeats.judge_texts(texts, none, LENGTH)) > 0
    assert len(calls) <= 3


def test_neighbours_share_as_much_as_a_direct_comparison_finds():
    rng = random.Random(9)
    for _ in range(200):
        strings = sorted(bytes(rng.choice(b"\0ab") for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(0, 8)))
        assert repeats.neighbours_share(strings) == [0, *map(repeats.shared, strings, strings[1:], [0] * len(strings))][: len(strings)]
