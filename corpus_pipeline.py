"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, as Parquet, and all
but the last return the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetrics.llm import decontaminate, near_dedup, packing, secret_scan, weak_quality
from flowmetrics.llm.queries import TOKENIZER
from flowmetrics.llm.text import limit_batches, spare_name
from flowmetrics.plans.workspace import run_dir
from flowmetrics.sources.tables import table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; null, empty and blank texts go."""
    limit_batches(spark)
    return weak_quality.classify(docs).where("quality_kept").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: one with the smallest id, or without an id if none has any.

    Rows are grouped by a number of their own, as ids can repeat or be missing. The
    numbered rows are written first, so that every later step sees the same numbers.
    """
    limit_batches(spark)
    row = spare_name(docs, "row_number")
    path = run_dir(spark, "numbered")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = near_dedup.group_copies(numbered, id_col=row).select(F.col(row).alias("row"), "component_id")
    ids = numbered.select(F.col(row).alias("row"), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"]
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias(row))
    return numbered.join(kept.select(row), row, "left_semi").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    limit_batches(spark)
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, credentials in their texts replaced and ``n_chars`` counted again."""
    limit_batches(spark)
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 1,024: a row for each piece, with its token ids."""
    limit_batches(spark)
    return packing.pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_one_copy),
    ("benchmark_copies", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, keeping each stage's result in the shared folder."""
    docs = table(spark, sf_dir, "documents")
    path = run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}-{name}")
        docs = spark.read.parquet(f"{path}/{number}-{name}")
    return docs
