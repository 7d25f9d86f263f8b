"""Quality rules, classifier, secret scan, licence scan and decontamination on small texts."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from flowmetrics.llm import decontaminate, license_scan, page_rules, secret_scan, weak_quality
from flowmetrics.llm.alignment import align
from flowmetrics.llm.text import BATCH_ROWS, BATCH_SETTING, limit_batches, spare_name

SCHEMA = "doc_id long, text string, source string, kept string, N_Words int"


def docs(spark, rows):
    """Documents with further columns whose names clash with those of results."""
    return spark.createDataFrame([(i, text, source, "x", 1) for i, text, source in rows], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def covered_words(words, size=8):
    runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
    inside = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + size)}
    return len(inside)


def test_repeated_words_match_a_direct_count():
    rng = random.Random(1)
    for _ in range(60):
        words = [rng.choice([b"a", b"b", b"c"][: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
        assert page_rules.repeated_words(words) == covered_words(words)


def test_signals_count_characters_not_bytes():
    assert dict(zip(page_rules.SIGNALS, page_rules.measure("é# b\n\n é# b\né# b".encode()))) == {
        "n_words": 6, "word_chars": 9, "n_symbols": 3, "n_dup_lines": 1, "n_repeat_words": 0, "n_lines": 3, "n_upper": 0, "n_letters": 3, "n_marks": 3, "n_distinct": 2,
    }


def test_hosts_are_judged_and_small_ones_shrink(spark):
    rng = random.Random(2)
    good = [(i, prose(rng, 30), f"good{i % 4}") for i in range(80)]
    bad = [(100 + i, "too short" if i % 10 else prose(rng, 30), "bad") for i in range(40)]
    odd = [(200, "short", "tiny"), (201, prose(rng, 30), "tiny"), (202, None, None), (203, "", "good1"), (204, prose(rng, 30), None), (204, prose(rng, 30), None)]
    rows = page_rules.judge_documents(docs(spark, good + bad + odd)).collect()
    assert len(rows) == len(good + bad + odd)
    by_id = {r["doc_id"]: r for r in rows}
    assert all(by_id[i]["kept"] for i, _, _ in good) and not any(by_id[i]["kept"] for i, _, _ in bad)
    assert by_id[100]["failures"] == [] and by_id[100]["host_rate"] > 0.8
    assert by_id[201]["host_rate"] < 0.5 and by_id[201]["kept"]
    assert by_id[202]["host_rate"] is None and by_id[202]["failures"] == ["short"] and by_id[204]["kept"]
    assert page_rules.judge_documents(docs(spark, [])).count() == 0


def test_accuracies_of_simulated_labellers_are_recovered():
    rng = np.random.default_rng(5)
    on_bad, on_good = np.array([0.6, 0.7, 0.8, 0.5, 0.7]), np.array([0.05, 0.1, 0.2, 0.15, 0.08])
    bad = rng.random(20_000) < 0.25
    votes = np.where(rng.random((len(bad), 5)) < np.where(bad[:, None], on_bad, on_good), "b", "g")
    votes[rng.random(votes.shape) < 0.1] = "-"
    patterns = ["".join(row) for row in votes]
    posterior, rates = weak_quality.weigh_votes(Counter(patterns))
    assert np.abs(rates - [on_bad, on_good]).max() < 0.05
    majority = np.array([row.count("b") > row.count("g") for row in patterns])
    called_bad = np.array([posterior[row] < 0.5 for row in patterns])
    assert (called_bad == bad).mean() > max(0.92, (majority == bad).mean())
    assert weak_quality.weigh_votes({})[0] == {}


def test_classifier_learns_without_labels(spark):
    rng = random.Random(3)
    good = [(i, prose(rng, 60), "s") for i in range(150)]
    bad = [(500 + i, " ".join(word + "###" for word in prose(rng, 60).split()), "s") for i in range(25)]
    odd = [(900, None, None), (901, "", "s"), (902, " \n", "s")]
    got = {r["doc_id"]: r for r in weak_quality.classify(docs(spark, good + bad + odd)).collect()}
    assert all(got[i]["quality_kept"] for i, _, _ in good) and not any(got[i]["quality_kept"] for i, _, _ in bad + odd)
    assert got[900]["quality_score"] is None and got[1]["kept"] == "x"
    assert weak_quality.classify(docs(spark, [])).count() == 0


def test_classifier_agrees_with_held_out_labels(spark, data_dir):
    scored = weak_quality.classify(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    right = scored.join(spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id").selectExpr("avg(int(quality_kept = (quality = 1)))").first()[0]
    assert right > 0.95


# The credentials below are made up for the test.
def test_known_secret_shapes():
    key = "AKIA" + "Q7" * 8
    text = f'é PassWord = "abc" password:abcdefg {key} AKIASHORT secret: token: abcdef 0123456789abcdef01234567'
    found = secret_scan.find_secrets(text.encode(), secret_scan.EntropyRules(), re.compile(rb".*"))
    spans = [(secret_scan.KINDS[kind], text[start:end]) for start, kind, end in found]
    assert spans == [("assign", "password:abcdefg"), ("access", key), ("hex", "0123456789abcdef01234567")]


def test_entropy_by_counts_equals_entropy_by_definition():
    rng, rules = random.Random(4), secret_scan.EntropyRules()
    for _ in range(50):
        text = "".join(rng.choice("abcXYZ0123456789+/mnopq"[: rng.randint(8, 23)]) for _ in range(rng.randint(15, 40))).encode()
        hits = []
        for at in range(len(text) - rules.window + 1):
            part = text[at : at + rules.window]
            shares = [part.count(c) / len(part) for c in set(part)]
            kind = secret_scan._character_class({c: 1 for c in part})
            if -sum(p * math.log2(p) for p in shares) >= rules.least_bits[kind] - 1e-9:
                hits.append(at)
        assert secret_scan.random_stretch(text, rules) == ((hits[0], hits[-1] + rules.window) if hits else None)


def test_random_strings_are_found_and_allowed_ones_are_not(spark):
    token = "xK9mQ2vL7pR4tW8zB3nY6cF1"
    rows = [(1, f"übrig {token} end", "s"), (2, "123e4567-e89b-12d3-a456-426614174000", "s"), (3, "internationalisierung/verantwortung", "s"), (4, None, "s"), (5, "", None)]
    frame = docs(spark, rows)
    got = {r["doc_id"]: r["secrets"] for r in secret_scan.scan_secrets(frame).collect()}
    assert [tuple(x) for x in got[1]] == [("entropy", 6, 6 + len(token))] and not any(got[i] for i in (2, 3, 4, 5))
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(frame).collect()}
    assert clean == {**{i: text for i, text, _ in rows}, 1: "übrig [secret] end"}
    assert secret_scan.redact_secrets(frame).columns == frame.columns


def test_random_letters_and_digits_are_found_and_long_words_are_not():
    rng, rules = random.Random(9), secret_scan.EntropyRules()
    allowed = re.compile("|".join(f"(?:{x})" for x in rules.allow).encode())
    find = lambda text: secret_scan.find_secrets(text.encode(), rules, allowed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    for alphabet in (letters, letters.upper(), letters + letters.upper(), "0123456789"):
        keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
        assert sum(bool(find(f"key {key} end")) for key in keys) >= 195
    assert find("a XqZvKjWpYhMtRbDfGnLcXw27 b") == [(2, 3, 26)]
    words = "Geschwindigkeitsbegrenzung anticonstitutionnellement getElementsByTagName ConcurrentHashMapKeySetView Kraftfahrzeughaftpflichtversicherung2024"
    assert not find(f"{words} {letters} {letters.upper()} docs/internationalisation/getting-started-12 2024-01-01/2024-12-31 ==================== 00000000000000000000000 {'x' * 40}")


def test_urls_paths_and_slugs_are_no_secrets():
    rules = secret_scan.EntropyRules()
    find = lambda text: secret_scan.find_secrets(text.encode(), rules, re.compile(rb"(?!)"))
    for text in (
        "https://example.com/articles/2024/05/how-to-build-a-house-in-9-steps", "/usr/local/lib/python3/site-packages/numpy/core",
        "10-tips-for-better-sleep-in-2024-and-beyond", "https://example.org/wiki/History_of_the_2nd_Republic/part2", "see src/main/java/org/example/Parser2Test",
    ):
        assert find(text) == [], text
    # A random key, made up for the test, in a path.
    key = "q8Zt2LxV9bKm4RwYc7NdPf3H"
    assert find(f"https://example.com/files/{key}/download") == [(26, 3, 26 + len(key))]


def test_redaction_merges_overlapping_spans(spark):
    value = hashlib.sha1(b"made up").hexdigest()
    frame = docs(spark, [(1, f'a token = "{value}" b token={value}', "s")])
    assert secret_scan.redact_secrets(frame).first()["text"] == 'a [secret]" b [secret]'


def smith_waterman(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] != 0 else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max()


def test_alignment_scores_match_the_full_table():
    rng = np.random.default_rng(5)
    for _ in range(80):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(0, 15))
        match = align(a, b, -len(a), len(b))
        assert (match.score if match else 0) == smith_waterman(a, b)


def test_edited_test_items_are_found(spark):
    rng = random.Random(6)
    items = [(i, prose(rng, 40)) for i in range(5)] + [(9, "two words"), (10, None)]
    edited = items[1][1].split()
    edited[7] = edited[19] = edited[31] = "changed"
    del edited[25]
    rows = [
        (1, f"{prose(rng, 50)} {items[0][1].upper()}. {prose(rng, 50)}", "s"),
        (2, f"{prose(rng, 30)} {' '.join(edited)}", "s"),
        (3, f"{' '.join(items[2][1].split()[:8])} {prose(rng, 80)}", "s"),
        (4, prose(rng, 300), "s"), (5, None, None), (6, "", "s"), (None, items[3][1], "s"), (7, "two words", "s"),
        *[(20 + i, f"{items[4][1]} {prose(rng, 5)}", "s") for i in range(30)], (20, items[4][1], "s"),
    ]
    frame, tests = docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    for block in (10_000, 2):
        found = decontaminate.find_items(frame, tests, matching=decontaminate.Matching(block=block)).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1), (None, 3), *((20 + i, 4) for i in range(30))} and len(found) == 33
    assert next(r for r in found if r["doc_id"] == 1)["first_word"] == 50
    left = decontaminate.drop_contaminated(frame, tests)
    assert sorted(r["doc_id"] for r in left.collect()) == [3, 4, 5, 6, 7] and left.columns == frame.columns
    same_ids = docs(spark, [(1, items[0][1], "s"), (1, "a clean row", "s"), (None, "another one", "s"), (None, items[1][1], "s")])
    assert sorted(r["text"] for r in decontaminate.drop_contaminated(same_ids, tests).collect()) == ["a clean row", "another one"]
    assert decontaminate.find_items(docs(spark, []), tests).count() == 0 == decontaminate.find_items(frame, tests.limit(0)).count()


# The edited copies below are made up for the test.
def test_copies_with_every_fifth_word_changed_are_found(spark):
    rng = random.Random(7)
    items = [(i, prose(rng, 20)) for i in range(3)]
    changed = lambda text, step: " ".join("changed" if i % step == 0 else word for i, word in enumerate(text.split(), 1))
    halves = items[2][1].split()
    halves[4] = halves[14] = "changed"
    rows = [
        (1, f"{prose(rng, 30)} {changed(items[0][1], 5)} {prose(rng, 30)}", "s"),
        (2, f"{prose(rng, 30)} {changed(items[1][1], 5)} {prose(rng, 30)}", "s"),
        *[(10 + i, items[1][1], "s") for i in range(3)],
        (3, " ".join(halves[:10] + ["added"] * 6 + halves[10:]), "s"),
    ]
    found = decontaminate.find_items(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 0), (2, 1), (10, 1), (11, 1), (12, 1), (3, 2)}
    assert next(r["score"] for r in found if r["doc_id"] == 1) == pytest.approx((16 - 3) / 20)


def test_no_alignment_exceeds_the_reachable_score():
    rng = np.random.default_rng(8)
    for _ in range(200):
        a, b = rng.integers(1, 9, rng.integers(1, 12)), rng.integers(0, 9, rng.integers(0, 15))
        assert smith_waterman(a, b) <= decontaminate.reachable_score(a, b)


def test_licence_notices_with_coverage_and_place(spark):
    long = dict(license_scan.TEMPLATES[2:3])["MIT"]
    rows = [(1, "é x. Licensed under the Apache License, Version 2.0. y", "s"), (2, "Licensed under CC BY-NC 4.0!", "s"), (3, long.replace("charge", "cost") + " a", "s"), (4, "licensed under the moon", "s"), (5, None, "s"), (6, "", "s")]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs(spark, rows)).collect()}
    assert {i: r["license"] for i, r in got.items()} == {1: "Apache-2.0", 2: "CC-BY-NC-4.0", 3: "MIT"}
    assert rows[0][1][got[1]["start"] : got[1]["end"]] == "Licensed under the Apache License, Version 2.0."
    assert got[3]["coverage"] == pytest.approx(1 - 1 / len(long.split()))
    assert license_scan.scan_licenses(docs(spark, [])).count() == 0


@pytest.mark.parametrize("notice, license", [
    ("Licensed under the MIT License", "MIT"), ("Released under the terms of the MIT License.", "MIT"), ("It is distributed under the MIT license, see below", "MIT"),
    ("GNU General Public License v3.0", "GPL-3.0-only"), ("GNU Affero General Public License v3 or later", "AGPL-3.0-or-later"), ("GNU Lesser General Public License v2.1", "LGPL-2.1-only"),
    ("Available under the Apache License 2.0", "Apache-2.0"), ("She studied under the old master at the general public library", None),
])
def test_common_short_notices(notice, license):
    rules = license_scan.Winnowing()
    notices = license_scan.Notices(license_scan.TEMPLATES, rules)
    found = license_scan.find_notices(f"Some words before. {notice} and after it".encode(), notices, license_scan.WordCodes(notices.vocabulary), rules)
    assert [x[0] for x in found] == ([license] if license else [])


def test_whole_licences_and_tags(spark):
    cut = license_scan.MIT_TEXT.replace("_", "").split()
    # Texts made up for the test: a whole licence, one short of a tenth of its words, and tags in source files.
    rows = [
        (1, "Copyright 2020 A. Author\n\n" + "\n".join(cut), "s"), (2, " ".join(cut[: len(cut) * 9 // 10]), "s"),
        (3, "// SPDX-License-Identifier: MIT\nint x;", "s"), (4, "# é SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Apache-2.0\n", "s"), (5, "SPDX-License-Identifier:", "s"),
        (6, f"{license_scan.BSD_CLAUSES} distribution. THIS SOFTWARE IS PROVIDED BY {license_scan.BSD_DISCLAIMER}.", "s"),
    ]
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs(spark, rows)).collect()}
    assert {i: r["license"] for i, r in got.items()} == {1: "MIT", 2: "MIT", 3: "MIT", 4: "(GPL-2.0-only WITH Classpath-exception-2.0) OR Apache-2.0", 6: "BSD-2-Clause"}
    assert got[1]["coverage"] == 1 and got[2]["coverage"] == pytest.approx(0.9, abs=0.01) and got[1]["end"] == len(rows[0][1])
    assert rows[3][1][got[4]["start"] : got[4]["end"]] == rows[3][1][4:-1] and got[6]["end"] - got[6]["start"] > 1000


def test_licences_with_similar_notices_get_their_own_names():
    rules = license_scan.Winnowing()
    notices = license_scan.Notices(license_scan.TEMPLATES, rules)
    names = lambda text: [x[0] for x in license_scan.find_notices(text.encode(), notices, license_scan.WordCodes(notices.vocabulary), rules)]
    header = "This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.\n"
    for kind, version, name in [("General", "2", "GPL-2.0"), ("General", "3", "GPL-3.0"), ("Lesser General", "2.1", "LGPL-2.1"), ("Lesser General", "3", "LGPL-3.0"), ("Affero General", "3", "AGPL-3.0")]:
        assert names(header.format(f"{kind} Public License", version)) == [f"{name}-or-later"]
        assert names(f"This work is licensed under the GNU {kind} Public License, version {version}.") == [f"{name}-only"]
        assert names(f"This work is licensed under the GNU {kind} Public License, version {version} or later.") == [f"{name}-or-later"]
    clauses = """Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
"""
    third = "# 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    end = '# THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"'
    assert names(clauses + end) == ["BSD-2-Clause"] and names(clauses + third + end) == ["BSD-3-Clause"]
    assert names("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.") == ["ISC"]
    assert names("This is free and unencumbered software released into the public domain.") == ["Unlicense"]


def test_spare_names_ignore_case(spark):
    assert spare_name(docs(spark, []), "n_words") == "n_words_"


def test_batches_are_small_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    limit_batches(session)
    assert session.conf.get(BATCH_SETTING) == str(BATCH_ROWS)
    session.conf.set(BATCH_SETTING, 7)
    limit_batches(session)
    assert session.conf.get(BATCH_SETTING) == "7"
