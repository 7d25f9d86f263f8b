"""Vector codes, quotient filters and set phrases against direct computations on small rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from flowmetrics.llm import phrases, vector_codes
from flowmetrics.llm.quotient_filter import Keys, add_sorted


@pytest.mark.parametrize("entries", [1, 2, 17, 64])
def test_masks_find_the_nearest_entry(entries):
    rng = np.random.default_rng(entries)
    for spread in (3, 1000):
        book, points = rng.integers(-spread, spread, (entries, 4)), rng.integers(-2 * spread, 2 * spread, (500, 4))
        far = ((points[:, None] - book) ** 2).sum(axis=2)
        found, least = vector_codes.NearestEntry(book).find(points)
        assert (found == far.argmin(axis=1)).all() and (least == far.min(axis=1)).all()


def test_masks_leave_few_candidates():
    rng = np.random.default_rng(1)
    book, points = rng.normal(0, 100, (64, 4)).astype(np.int64), rng.normal(0, 100, (2000, 4)).astype(np.int64)
    assert np.bitwise_count(vector_codes.NearestEntry(book).candidates(points)).mean() < 32


def _direct_codes(rows, parts=16, rounds=2):
    """Codes and errors by comparing every part with every entry."""
    kept = sorted((i, v) for i, v in rows)
    points = np.array([np.floor(np.array(v) * 256) for _, v in kept], np.int64).reshape(len(kept), parts, -1)
    books = points[:64].transpose(1, 0, 2).copy()
    far = lambda part: ((points[:, None, part] - books[part]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for part in range(parts):
            own = far(part).argmin(axis=1)
            for entry in set(own):
                books[part, entry] = points[own == entry, part].sum(axis=0) // (own == entry).sum()
    codes = np.stack([far(part).argmin(axis=1) for part in range(parts)], axis=1)
    error = sum(far(part).min(axis=1) for part in range(parts))
    return {i: (bytes(c.tolist()).hex(), int(e)) for (i, _), c, e in zip(kept, codes, error)}, vector_codes.digest(books)


def test_codes_match_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    good = [(i, rng.normal(0, 1, 32).tolist()) for i in range(300)] + [(300 + i, [0.25] * 32) for i in range(50)]
    odd = [(900, None), (901, []), (902, [None] + [0.0] * 31), (903, [float("nan")] + [0.0] * 31), (904, [float("inf")] * 32), (905, [1.0] * 16)]
    label = lambda i: None if i % 3 == 0 else i % 3
    frame = spark.createDataFrame([(i, v, label(i), "x") for i, v in good + odd], "vec_id long, embedding array<float>, label int, Code string")
    rows = vector_codes.compress(frame).collect()
    exact = [(i, np.array(v, np.float32).astype(float).tolist()) for i, v in good]
    want, digest = _direct_codes(exact)
    assert {r.vec_id: (r.code, r.error) for r in rows} == want and {r.codebooks_sha256 for r in rows} == {digest}
    sums = Counter()
    for i, (_, error) in want.items():
        sums[label(i)] += error
    assert all(r.label_error == sums[label(r.vec_id)] for r in rows)


def test_few_equal_or_no_vectors(spark):
    schema = "vec_id long, embedding array<double>, label string"
    same = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 16, "a"), (1, [0.5] * 16, "a"), (None, [1e30] * 16, None)], schema)).collect()
    assert sorted((str(r.vec_id), r.code, r.error) for r in same) == [("1", "00" * 16, 0)] * 2 + [("None", "02" * 16, 0)]
    assert vector_codes.compress(spark.createDataFrame([], schema)).count() == 0


def test_label_sums_are_the_same_however_they_are_joined(spark):
    coded = spark.createDataFrame([(1, None, 3), (2, None, 4), (3, "a", 5)], "id long, label string, error long")
    for limit in (0, 10):
        assert sorted((r.id, r.label_error) for r in vector_codes.with_label_error(coded, limit).collect()) == [(1, 7), (2, 7), (3, 5)]


@pytest.mark.parametrize("bits,shard_bits", [(2, 0), (7, 3), (34, 2), (63, 5), (64, 1)])
def test_filters_give_back_every_key_and_count(bits, shard_bits):
    rng = np.random.default_rng(bits)
    layout = Keys(bits, shard_bits)
    lists = [rng.integers(0, 1 << bits, rng.integers(1, 3000), dtype=np.uint64) >> np.uint64(rng.integers(0, 2)) for _ in range(6)]
    filters, want = defaultdict(list), Counter()
    for keys in lists:
        keys = np.concatenate([keys, np.repeat(keys[:1], 70_000)])
        want.update(keys.tolist())
        permuted, counts = np.unique(layout.permute(keys), return_counts=True)
        assert (np.sort(layout.restore(permuted)) == np.unique(keys)).all()
        for shard in np.unique(layout.shard(permuted)):
            own = layout.shard(permuted) == shard
            filters[int(shard)].append(layout.pack(permuted[own], counts[own]))
    got = Counter()
    for shard, packed in filters.items():
        keys, counts = layout.merge(shard, packed)
        assert (np.diff(keys.astype(object)) > 0).all()
        got.update(dict(zip(layout.restore(keys).tolist(), counts.tolist())))
    assert got == want


def test_filters_are_smaller_than_lists():
    layout = Keys(34)
    keys = np.unique(layout.permute(np.random.default_rng(2).integers(0, 1 << 34, 1 << 16, dtype=np.uint64)))
    assert len(layout.pack(keys, np.ones(len(keys), np.int64))) < 4.5 * len(keys)
    assert add_sorted([(keys[:0], np.zeros(0, np.int64))])[0].size == 0


def _direct_phrases(rows, least, top):
    """Every phrase counted as text."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(" ".join(words[i : i + m]) for m in range(1, 5) for i in range(len(words) - m + 1))
    out = []
    for lang, found in counts.items():
        often, found_in = {p: a for p, a in found.items() if a >= least and " " in p}, Counter()
        for phrase, a in often.items():
            words = phrase.split(" ")
            for inner in {" ".join(words[i : i + m]) for m in range(2, len(words)) for i in range(len(words) - m + 1)}:
                found_in[inner] = max(found_in[inner], a)
        best = []
        for phrase, a in often.items():
            words = phrase.split(" ")
            cuts = [(found[" ".join(words[:k])], found[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (l, r) = min((2_000_000 * a // sum(cut), k, cut) for k, cut in enumerate(cuts))
            if 100 * found_in[phrase] < 80 * a:
                best.append((-score, -a, phrase.encode(), (phrase, a, l, r, total[lang], score)))
        out += [(lang, rank, *row[3]) for rank, row in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_phrases_match_a_direct_count(spark):
    rng = np.random.default_rng(3)
    word = lambda: ["New", "york", "a", "ß\x1c", "é", "x" * 300, "b", "c"][min(int(rng.exponential(2.5)), 7)]
    text = lambda n: "".join(word() + " \t,.\n  "[rng.integers(0, 7)] + " " for _ in range(n))
    rows = [(["en", "de", None, "und"][rng.integers(0, 4)], text(rng.integers(0, 60))) for _ in range(80)]
    rows += [("en", "new york city!" * 40), ("en", None), (None, ""), ("fr", " .\t. "), ("en", text(20_000)), ("de", "a a a a a a a a a")] + [("en", "on and on")] * 12
    frame = spark.createDataFrame([(lang, t, 1) for lang, t in rows], "lang string, text string, Rank int")
    for least, top in ((2, 7), (10, 2000)):
        assert sorted(map(tuple, phrases.set_phrases(frame, rules=phrases.Rules(least=least, top=top)).collect())) == _direct_phrases(rows, least, top)


def test_no_phrases_without_frequent_words(spark):
    schema = "lang string, text string"
    for rows in ([], [("en", "one two three")], [("en", "a. " * 50)]):
        assert phrases.set_phrases(spark.createDataFrame(rows, schema)).count() == 0
