"""Quality rules that judge a document together with the host it came from.

Every document is tested against a few rules on its words and lines. Failures
are counted by host, and each host's failure rate is shrunk towards the rate of
all hosts by a beta prior fitted to the hosts themselves, so that two bad pages
do not condemn a small host. The verdict on a host then joins back to its
documents: those of a rejected host go, whatever they look like alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.text import each, utf8, words
from flowmetrics.plans.workspace import run_dir

SYMBOLS = b"#*$%&|<>"
#: 1 for bytes that continue a character, 2 for white space, 4 for symbols, 8 for A-Z, 16 for a-z,
#: 32 for bytes that start a character beyond ASCII, 64 for digits, 0 for other marks.
BYTE_KIND = np.zeros(256, np.uint8)
BYTE_KIND[0x80:0xC0] = 1
BYTE_KIND[[9, 10, 11, 12, 13, 32]] = 2
BYTE_KIND[list(SYMBOLS)] = 4
BYTE_KIND[65:91] = 8
BYTE_KIND[97:123] = 16
BYTE_KIND[0xC0:] = 32
BYTE_KIND[48:58] = 64

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_marks", "n_distinct")


@dataclass(frozen=True)
class RuleLimits:
    """Where a document fails a rule, and the host rate from which all its documents go."""

    least_words: int = 20
    repeat_percent: int = 30
    symbols_per_word: float = 0.2
    dup_line_share: float = 0.5
    upper_share: float = 0.6
    host_rate: float = 0.5


def repeated_words(tokens: list[bytes], window: int = 8) -> int:
    """How many words lie in a run of ``window`` (a power of two) words that occurs more than once."""
    if len(tokens) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    runs = np.fromiter((numbers.setdefault(token, len(numbers)) for token in tokens), np.int64, len(tokens))
    if len(numbers) == len(tokens):
        return 0
    width = 1
    while width < window:  # two equal halves make an equal run of twice the width
        pairs = runs[:-width] * (runs.max() + 1) + runs[width:]
        distinct, runs = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        width *= 2
    starts = np.flatnonzero(np.bincount(runs)[runs] > 1)
    edges = np.zeros(len(tokens) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The signals of one text, in the order of ``SIGNALS``."""
    tokens = words(text, lower=False)
    if not tokens:
        return (0,) * len(SIGNALS)
    kinds = np.bincount(BYTE_KIND[np.frombuffer(text, np.uint8)], minlength=65)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(tokens), len(text) - int(kinds[1] + kinds[2]), int(kinds[4]), len(lines) - len(set(lines)), repeated_words(tokens), len(lines), int(kinds[8]), int(kinds[8] + kinds[16]), int(kinds[0] + kinds[4]), len(set(tokens)))


def text_signals(text_col: str) -> Column:
    """A struct of counts for each text; all are 0 for a null, empty or blank text."""

    @F.arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals(texts: pa.Array) -> pa.Array:
        table = np.array([measure(text) for text in each(texts)], np.int64).reshape(-1, len(SIGNALS))
        return pa.StructArray.from_arrays([pa.array(column) for column in table.T.copy()], SIGNALS)

    return signals(utf8(text_col))


def failed_rules(limits: RuleLimits) -> dict[str, Column]:
    """Rules on the signal columns; a true value is a failure."""
    return {
        "short": F.col("n_words") < limits.least_words,
        "repetitive": F.col("n_repeat_words") * 100 > F.col("n_words") * limits.repeat_percent,
        "symbols": F.col("n_symbols") > F.col("n_words") * limits.symbols_per_word,
        "repeated_lines": F.col("n_dup_lines") > F.col("n_lines") * limits.dup_line_share,
        "capitals": F.col("n_upper") > F.col("n_letters") * limits.upper_share,
    }


def host_rates(judged: DataFrame, host_col: str, failed_col: str) -> DataFrame:
    """Failure rate of each host, shrunk by a beta prior fitted to all hosts by moments.

    The prior's mean is the rate over all documents, and its weight follows from
    how much hosts differ beyond chance: hosts that hardly differ are drawn to the
    mean, hosts that differ widely keep their own rates. Null hosts are left out.
    """
    counts = judged.where(F.col(host_col).isNotNull()).groupBy(host_col).agg(F.count("*").alias("n_docs"), F.sum(F.col(failed_col).cast("long")).alias("n_failed"))
    n, k = F.col("n_docs"), F.col("n_failed")
    mean, weight = beta_prior(*counts.agg(F.count("*"), F.sum(n), F.sum(k), F.sum(k * k / n), F.sum((n * n).cast("double"))).first())
    return counts.withColumn("host_rate", (k + mean * weight) / (n + weight))


def beta_prior(hosts: int, n: int | None, k: int | None, kk: float | None, nn: float | None) -> tuple[float, float]:
    """Mean and weight of the prior, from the hosts' number and sums of n, k, k*k/n and n*n over them."""
    if not n:
        return 0.0, 1.0
    mean = k / n
    chance = mean * (1 - mean)
    if hosts < 2 or not chance or n * n == nn:
        return mean, 1.0
    # Analysis of variance: the share of the spread between hosts that chance doesn't explain.
    between = (kk - k * mean - (hosts - 1) * chance) / (n - nn / n)
    share = min(max(between / chance, 1e-4), 0.5)
    return mean, 1 / share - 1


def judge_documents(docs: DataFrame, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text", limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Judge every document by its own rules and by its host.

    Returns a row per input row: the id, the host, the signals, ``failures`` (names
    of the rules it fails), ``host_rate`` (null without a host) and ``kept``, false
    for documents that fail a rule or come from a rejected host.

    Null, empty and blank texts have no words and fail as short. Documents without
    a host are judged alone. Repeated rows count each. Other columns are ignored.
    """
    rules = failed_rules(limits)
    path = run_dir(docs.sparkSession, "page-signals")
    measured = docs.select(F.col(id_col), F.col(host_col), text_signals(text_col).alias("signals")).select(id_col, host_col, "signals.*")
    measured.withColumn("failures", F.filter(F.array(*(F.when(failed, name) for name, failed in rules.items())), lambda x: x.isNotNull())).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)
    rates = host_rates(judged.select(host_col, (F.size("failures") > 0).alias("failed")), host_col, "failed").select(host_col, "host_rate")
    return judged.join(rates, host_col, "left").withColumn("kept", (F.size("failures") == 0) & (F.coalesce("host_rate", F.lit(0.0)) <= limits.host_rate))
