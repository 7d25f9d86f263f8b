"""Near copies, language model, packing, archives, url verdicts and the pipeline."""

import gzip
import io
import os
import random
from collections import Counter

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from flowmetrics.llm import near_dedup, ngram_model, packing, url_filter, warc
from flowmetrics.llm.queries import SITE_RULES, TOKENIZER
from flowmetrics.llm.text import HASHES
from test_documents import docs, prose


def groups_by_comparing_all(texts, size, percent):
    sets = {i: {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} for i, t in texts.items() if (w := (t or "").lower().split())}
    root = {i: i for i in texts}
    for _ in texts:  # links spread the smallest id until nothing changes
        before = dict(root)
        for i in sets:
            for j in sets:
                if len(sets[i] & sets[j]) * 100 >= len(sets[i] | sets[j]) * percent:
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return root, {i: len(sets.get(i, ())) for i in texts}


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = {}
    for group in range(12):
        words = prose(rng, 60).split()
        for _ in range(8):
            changed = list(words)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(60)] = rng.choice("xyz")
            texts[len(texts) * 3 + 5] = " ".join(changed)
    common = prose(rng, 25)
    texts |= {1000 + i: f"{common} {prose(rng, 20)}" for i in range(20)}
    texts |= {1: None, 2: "", 3: " \n", 4: "one two", 2000: "ONE  two", 2001: "one"}
    root, sizes = groups_by_comparing_all(texts, 4, 80)
    rows = [(i, text, None) for i, text in texts.items()] + [(None, "one two", None), (2001, "one", None)]
    got = near_dedup.group_copies(docs(spark, rows), rules=near_dedup.Similarity(shingle=4)).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in got if r["doc_id"]} == {i: (root[i], sizes[i]) for i in texts}
    assert all(r["kept"] == (r["doc_id"] in (None, r["component_id"])) for r in got)
    assert near_dedup.group_copies(docs(spark, [])).count() == 0


def test_word_pair_model_sums_to_one_and_matches_counts(spark):
    rng = random.Random(2)
    training = [(i, " ".join(rng.choice("a b c d e f g h".split()[: rng.randint(2, 8)]) for _ in range(rng.randint(0, 30))), None) for i in range(60)] + [(60, None, None)]
    model = ngram_model.train(docs(spark, training), pairs_in_block=100)
    rings = [[*(text or "").split(), "\n"] for _, text, _ in training]
    tokens = Counter(token for ring in rings for token in ring)
    pairs = Counter((ring[i - 1], token) for ring in rings for i, token in enumerate(ring))
    assert (model.n_tokens, model.n_words, model.n_pairs) == (tokens.total(), len(tokens), len(pairs)) and model.pair_blocks > 3
    vocabulary = sorted(tokens) + ["unseen"]
    code = lambda words: HASHES.of([word.encode() for word in words])
    for before in ("a", "h", "unseen"):
        chances = [10 ** ngram_model.log_probabilities(model, code([before, word]), np.array([2]))[1][1] for word in vocabulary]
        assert sum(chances) == pytest.approx(1)
    # One pair by hand: its discounted share, and the rest by how many words each word follows.
    cut, low = model.pair_discounts, model.word_discounts
    after, contexts = [n for (one, _), n in pairs.items() if one == "a"], sum(two == "b" for _, two in pairs)
    lower = (contexts - low[min(contexts, 3)]) / len(pairs) + model.unseen_share / (len(tokens) + 1)
    n = pairs["a", "b"]
    expected = (n - cut[min(n, 3)] + sum(cut[min(m, 3)] for m in after) * lower) / tokens["a"]
    assert 10 ** ngram_model.log_probabilities(model, code(["a", "b"]), np.array([2]))[1][1] == pytest.approx(expected)
    scored = {r["doc_id"]: r for r in ngram_model.score_texts(docs(spark, [(1, "a b zzz", None), (2, None, None), (3, "", None)]), model).collect()}
    assert (scored[1]["n_tokens"], scored[1]["n_known"], scored[2]["n_tokens"]) == (4, 3, 1) and scored[2]["score"] == scored[3]["score"]
    plain = sum(np.log10((tokens[w] + 1) / (tokens.total() + len(tokens) + 1)) for w in ("a", "b", "zzz", "\n"))
    assert scored[1]["unigram_score"] == pytest.approx(plain)


def test_model_of_nothing_still_scores(spark):
    model = ngram_model.train(docs(spark, []))
    assert ngram_model.score_texts(docs(spark, [(1, "a b", None)]), model).first()["n_known"] == 0


def test_packing_holds_all_limits_and_every_token():
    rng = np.random.default_rng(3)
    examples = [(i, np.arange(n, dtype=np.uint32), (np.arange(n) >= rng.integers(0, n)).astype(int)) for i, n in enumerate(rng.integers(1, 90, 400))]
    limits = packing.Limits(tokens=64, segments=4, loss_tokens=40)
    pieces = list(packing.pack_examples(iter(examples), limits, pool_size=50))
    masks = {key: mask for key, _, mask in examples}
    sequences = {}
    for key, start, ids, total, number, offset in pieces:
        sequences.setdefault(number, []).append((offset, len(ids), masks[key][start : start + len(ids)].sum()))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _, _ in parts] == np.cumsum([0, *(n for _, n, _ in parts)])[:-1].tolist()
        assert sum(n for _, n, _ in parts) <= 64 and len(parts) <= 4 and sum(loss for *_, loss in parts) <= 40
    for key, ids, _ in examples:
        assert np.concatenate([p[2] for p in sorted((p for p in pieces if p[0] == key), key=lambda p: p[1])]).tolist() == ids.tolist()


def test_packed_ids_are_those_of_the_reference_tokenizer(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {1: "Größe, 12  words\n\n and more's", 2: None, 3: "", 4: "a <|endoftext|> b", 5: "x" * 3000}
    rows = packing.pack_texts(docs(spark, [(i, t, None) for i, t in texts.items()]), os.path.join(folder, TOKENIZER)).collect()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in texts.items():
        parts = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        assert np.frombuffer(b"".join(r["ids"] for r in parts), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack_texts(docs(spark, []), os.path.join(folder, TOKENIZER)).count() == 0


PAGES = "page_id long, url string, html string, payload string"


def test_archives_return_what_was_written(spark, scratch):
    pages = [(3, "http://a/é b", "<p>ü</p>"), (1, None, "<p>ü</p>"), (2, "x", None), (5, "x", ""), (7, "x", "é" * 200_000), (-4, "x", "z"), (None, "x", "z"), (None, "x", None), (9, "x", "z")]
    warc.write_archives(spark.createDataFrame([(*p, "clash") for p in pages], PAGES), f"{scratch}/w")
    rows = warc.read_archives(spark, f"{scratch}/w").collect()
    assert len(rows) == len(pages) and all(r["intact"] for r in rows)
    got = {r["page_id"]: r for r in rows if r["page_id"] is not None}
    assert {i: r["refers_to"] for i, r in got.items()} == {3: 1, 1: None, 2: None, 5: 2, 7: None, -4: None, 9: -4}
    assert {i: r["payload_bytes"] for i, r in got.items()} == {i: len((html or "").encode()) for i, _, html in pages if i is not None}
    assert all(bytes(got[i]["payload"]).decode() == (html or "") for i, _, html in pages if i is not None and got[i]["refers_to"] is None)
    assert got[3]["payload_digest"] == warc.digest("<p>ü</p>".encode())
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_reader_takes_standard_members_and_reports_damage():
    record = warc.build_record(1, "u", b"data" * 50_000, None, "1970-01-01T00:00:00Z")
    plain = gzip.compress(b"WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    first, second, third = warc.read_records(io.BytesIO(record + b"\0\0" + plain + record[:-30]))
    assert first.intact and first.payload()[1] == b"data" * 50_000
    assert second.intact and second.block == b"abc" and not third.intact
    # Deliberately wrong digest, made up for the test.
    forged = gzip.compress(gzip.decompress(record).replace(b"datadata", b"datadatE", 1))
    assert [r.intact for r in warc.read_records(io.BytesIO(forged))] == [False]


def test_reading_goes_on_behind_damaged_records():
    rng = random.Random(7)
    pages = [rng.randbytes(size) for size in (50, 300_000, 200_000, 10, 90_000)]
    records = [warc.build_record(i, "u", page, None, "1970-01-01T00:00:00Z") for i, page in enumerate(pages)]
    read = lambda parts: [(warc.page_of(r.headers.get("warc-record-id")), r.intact) for r in warc.read_records(io.BytesIO(b"".join(parts)))]
    whole = [(i, True) for i in range(5)]
    lost = (None, False)
    assert read(records) == whole
    # Deliberately damaged archives, made up for the test: a record cut short, one with a changed byte, one without its start.
    assert read([records[0], records[1][:150_000], *records[2:]]) == [whole[0], lost, *whole[2:]]
    changed = bytearray(records[2])
    changed[100_000] ^= 255
    assert read([*records[:2], changed, *records[3:]]) == [*whole[:2], lost, *whole[3:]]
    assert read([records[0][5:], *records[1:]]) == [lost, *whole[1:]]
    assert read([*records[:4], b"\0" * 70_000, records[4], b"junk"]) == [*whole, lost]
    assert read([b"WARC/1.1\r\n\r\n"]) == [lost] and read([]) == []


def test_record_ids_of_other_writers_hold_no_page():
    assert [warc.page_of(urn) for urn in ("<urn:example:17>", "<urn:uuid:92283950-ef2f-4d72-b224-f54c6ec90bb0>", "", None)] == [None] * 4
    assert [warc.page_of(warc.record_id(i)) for i in (0, 5, -5, 2**63 - 1, None)] == [0, 5, -5, 2**63 - 1, None]


def test_names_split_at_the_likeliest_places():
    counts = {"casino": 10, "win": 40, "now": 50, "in": 300, "no": 200, "w": 5}
    assert url_filter.split_name("casinowinnow", counts, 1000) == ["casino", "win", "now"]
    assert url_filter.split_name("zq", {}, 1) == ["zq"]


def test_rules_come_before_the_classifier(spark):
    urls = {
        1: ("http://A.example.net/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("https://b.net/fr", "b.net", "/fr", "net/", "block"),
        3: ("x://example.com/de/1#a", "example.com", "/de/1", "example.com/de/", "block"), 4: ("x://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        5: (None, "", "", None, "allow"), 6: ("no scheme", "", "", None, "allow"), 7: ("http://w.org?x", "w.org", "", None, "allow"), 8: ("http://casinowin.com/en/1", "casinowin.com", "/en/1", None, "block"),
    }
    good = [(100 + i, f"http://{name}.com/en/{i}", f"<p>win {name} letters</p>", "x") for i, name in enumerate(["garden", "music", "river"] * 20)]
    rows = [(i, u[0], None, "x") for i, u in urls.items()] + good + [(8, urls[8][0], None, "x")]
    got = url_filter.judge_urls(spark.createDataFrame(rows, PAGES), SITE_RULES).collect()
    assert len(got) == len(rows)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got if r["page_id"] < 100} == {i: u[1:] for i, u in urls.items()}
    assert {r["verdict"] for r in got if r["page_id"] >= 100} == {"allow"}
    assert url_filter.judge_urls(spark.createDataFrame([], PAGES), SITE_RULES).count() == 0


def test_unwanted_sites_are_known_by_their_like(spark):
    """Sites made up for the test: none has a listed word in its url, and the held-out ones have no text either."""
    rng = random.Random(8)
    kinds = {"block": (["lucky", "spin", "royal", "chips", "vegas"], "casino poker jackpot"), "allow": (["garden", "music", "river", "school", "bread"], "letters about plants")}
    rows, held_out = [], {}
    for verdict, (names, about) in kinds.items():
        hosts = [a + b for a in names for b in names if a != b]
        rng.shuffle(hosts)
        for at, host in enumerate(hosts):
            page = len(rows)
            if at < 5:
                held_out[page] = verdict
            text = None if at < 5 else f"<p>{' '.join(names)} and {about}</p>"
            rows.append((page, f"https://www.{host}.com/en/{page}.html", text, "x"))
    # One mention doesn't make a page unwanted.
    rows += [(900 + i, f"https://www.{a}news.com/en/", f"<p>The town closed its casino. {prose(rng, 80)}</p>", "x") for i, a in enumerate(kinds["allow"][0])]
    got = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES)).collect()}
    assert {page: got[page] for page in held_out} == held_out
    assert {got[900 + i] for i in range(5)} == {"allow"}


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(4)
    one, two, three, four = (prose(rng, 60) for _ in range(4))
    rows = [(7, one, "a"), (7, one, "b"), (3, f"{one} more", "c"), (3, one, "d"), (None, one, "e"), (None, two, "f"), (None, two, "g"), (9, three, "h"), (9, four, "i"), (None, None, "j")]
    left = corpus_pipeline.keep_one_copy(spark, docs(spark, rows), "")
    got = sorted((r["doc_id"] or 0, r["text"] or "") for r in left.collect())
    assert left.columns == docs(spark, []).columns and len(got) == 5
    assert got[0] == (0, "") and got[1] == (0, two) and got[2][0] == 3 and got[3:] == sorted([(9, three), (9, four)])


def test_pipeline_stages_keep_columns_and_take_odd_rows(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.001"
    table = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (0, "", "", "", 0), (5, None, "en", None, 1)], table.schema)
    for start in (table.unionByName(odd), table.limit(0)):
        current = start
        for name, stage in corpus_pipeline.STAGES:
            path = f"{scratch}/{start.count()}-{name}"
            stage(spark, current, folder).write.parquet(path)
            result = spark.read.parquet(path)
            assert name == "packing" or result.columns == table.columns
            assert name == "packing" or result.count() <= current.count()
            current = result
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100
