"""The operators of this package over a folder of Parquet tables, with production settings.

Each function takes ``(spark, folder)``. The folder holds ``documents`` (doc_id,
text, lang, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import decontaminate, license_scan, near_dedup, ngram_model, packing, page_rules, phrases, repeats, secret_scan, url_filter, vector_codes, warc, weak_quality
from flowmetrics.llm.text import limit_batches
from flowmetrics.plans.workspace import run_dir
from flowmetrics.sources.tables import table

TOKENIZER = "byte_bpe_50k.tiktoken"

#: Sites with a fixed verdict.
SITE_RULES = (
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents worth keeping by their own quality and by their source's."""
    limit_batches(spark)
    judged = page_rules.judge_documents(table(spark, folder, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.array_contains("failures", "short") | F.array_contains("failures", "repetitive")).alias("base_failed"),
        "kept", "source", "host_rate", "failures",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped with their near copies, on shingles of four words."""
    limit_batches(spark)
    return near_dedup.group_copies(table(spark, folder, "documents"), rules=near_dedup.Similarity(shingle=4))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with the share of each that is there."""
    limit_batches(spark)
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url judged by the site rules, else by its words."""
    return url_filter.judge_urls(table(spark, folder, "pages"), SITE_RULES)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of the others; a seventh of them is held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"), "score", "perplexity",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and what the archives hold of each."""
    warc.write_archives(table(spark, folder, "pages"), path := run_dir(spark, "archives"))
    records = warc.read_archives(spark, path, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "intact")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, and where."""
    limit_batches(spark)
    return decontaminate.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Documents scored by the classifier that the labellers' votes train."""
    limit_batches(spark)
    scored = weak_quality.classify(table(spark, folder, "documents").select("doc_id", "text"))
    return scored.select("doc_id", F.col("quality_score").alias("score"), F.col("quality_kept").alias("kept"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts by kind and where they are."""
    limit_batches(spark)
    found = secret_scan.scan_secrets(table(spark, folder, "documents"))
    spans = lambda secrets: F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans(F.filter("secrets", lambda x: x["kind"] != "entropy")), 256).alias("base_sha256"),
        spans(F.col("secrets")).alias("spans"),
        count("entropy").alias("n_entropy"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token ids in sequences of 1,024 tokens."""
    limit_batches(spark)
    pieces = packing.pack_texts(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as 16-byte codes, with what the compression loses."""
    coded = vector_codes.compress(table(spark, folder, "embeddings"))
    return coded.select("vec_id", "code", "error", "label_error", "codebooks_sha256")


def set_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's set phrases of two to four words, best first."""
    limit_batches(spark)
    return phrases.set_phrases(table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 200 bytes that occur elsewhere are removed."""
    limit_batches(spark)
    cut = repeats.remove_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
