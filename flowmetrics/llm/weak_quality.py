"""A quality classifier trained without labels.

Simple labellers each look at one trait of a text and vote good, bad or nothing.
Their votes overlap and err, so expectation-maximisation estimates how often each
is right on good and on bad texts, from the vote patterns of the whole corpus. Which
labellers can be trusted shows in how they agree, so every kind of bad text needs at
least two that notice it: symbols and marks, repetition and vocabulary.
The pattern's posterior is then the label from which a linear scorer over hashed
words and word shapes learns; unlike the labellers it scores every text by all
of its words.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.page_rules import text_signals
from flowmetrics.llm.text import each, spare_name, utf8, words

BITS = 17
REPEATED = 1 << (BITS + 1)


@dataclass(frozen=True)
class Training:
    """``texts`` bounds the sample that the scorer is fitted on; vote counts always cover every text."""

    texts: int = 3000
    steps: int = 100
    l2: float = 1e-5
    least_good: float = 0.4


def labellers(signals: str) -> dict[str, tuple[Column, Column]]:
    """For each labeller when it votes bad and when it votes good; it abstains otherwise."""
    of = lambda name: F.col(f"{signals}.{name}")
    enough = of("n_words") >= 5
    length = of("word_chars") / F.greatest(of("n_words"), F.lit(1))
    # Distinct words grow more slowly than a text; against this power their share hardly depends on its length.
    richness = of("n_distinct") / F.pow(F.greatest(of("n_words"), F.lit(1)), F.lit(0.75))
    return {
        "symbols": (enough & (of("n_symbols") > 0.2 * of("n_words")), of("n_symbols") <= 0.02 * of("n_words")),
        "repetition": (enough & (of("n_repeat_words") > 0.3 * of("n_words")), of("n_repeat_words") <= 0.05 * of("n_words")),
        "capitals": (enough & (of("n_upper") > 0.6 * of("n_letters")), of("n_upper") <= 0.2 * of("n_letters")),
        "lines": (of("n_dup_lines") > 0.5 * of("n_lines"), of("n_dup_lines") == 0),
        "word_length": (enough & ~length.between(2, 20), length.between(3, 12)),
        "marks": (enough & (of("n_marks") > 0.12 * of("word_chars")), of("n_marks") <= 0.08 * of("word_chars")),
        "vocabulary": (enough & (richness < 1), richness >= 1.4),
    }


def vote_pattern(signals: str) -> Column:
    """One character a labeller: b, g or a dash; all dashes for texts without words."""
    has_words = F.col(f"{signals}.n_words") > 0
    return F.concat(*(F.when(has_words & bad, "b").when(has_words & good, "g").otherwise("-") for bad, good in labellers(signals).values()))


#: Made-up texts, bad and good, that the estimate starts from, and the share of bad votes on them.
PRIOR_TEXTS = np.array([2.0, 10.0])
PRIOR_BAD_VOTES = np.array([[0.4], [0.05]])


def weigh_votes(patterns: dict[str, int], steps: int = 200) -> tuple[dict[str, float], np.ndarray]:
    """Probability that a text with each vote pattern is good, and how often each labeller votes bad on bad and on good texts.

    Two classes, votes independent within a class, abstentions saying nothing. Each
    labeller's accuracy on either class is updated from expected counts. The priors
    weigh as much as a few texts and only keep rates off 0 and 1.
    """
    if not patterns:
        return {}, np.zeros((2, 0))
    names = list(patterns)
    counts = np.array([patterns[name] for name in names], float)
    bad_votes = np.array([[vote == "b" for vote in name] for name in names], float)
    voted = np.array([[vote != "-" for vote in name] for name in names], float)
    good = np.where(bad_votes.any(axis=1), 0.1, 0.95)
    for _ in range(steps):
        classes = np.stack([1 - good, good])
        share = (classes @ counts + PRIOR_TEXTS) / (counts.sum() + PRIOR_TEXTS.sum())
        rate = ((classes * counts) @ bad_votes + PRIOR_BAD_VOTES * PRIOR_TEXTS[:, None]) / ((classes * counts) @ voted + PRIOR_TEXTS[:, None])
        joint = np.log(share)[:, None] + np.log(rate) @ bad_votes.T + np.log(1 - rate) @ (voted - bad_votes).T
        good = 1 / (1 + np.exp(np.clip(joint[0] - joint[1], -50, 50)))
    return dict(zip(names, good.tolist())), rate


#: Letters, capitals and digits as a, A and 0; bytes beyond ASCII count as letters.
SHAPE = bytes(97 if byte >= 128 or 97 <= byte <= 122 else 65 if 65 <= byte <= 90 else 48 if 48 <= byte <= 57 else byte for byte in range(256))
RUN = re.compile(rb"(.)\1+", re.DOTALL)


class WordFeatures(dict):
    """The two hashed features of a word, itself and its shape, packed in one number."""

    LIMIT = 1 << 18

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        shape = RUN.sub(rb"\1", word.translate(SHAPE))
        index = lambda token: xxhash.xxh3_64_intdigest(token) >> (64 - BITS)
        value = self[word] = index(word.lower()) << 32 | index(shape) + (1 << BITS)
        return value


FEATURES = WordFeatures()


def features(text: bytes | None) -> np.ndarray:
    """Feature numbers of a text, repeated as often as they occur: two a word, and one for each word said twice in a row."""
    tokens = words(text, lower=False)
    packed = np.fromiter(map(FEATURES.__getitem__, tokens), np.int64, len(tokens))
    again = int((packed[1:] == packed[:-1]).sum())
    return np.concatenate([packed >> 32, packed & 0xFFFFFFFF, np.full(again, REPEATED)]).astype(np.int32)


def counted_features(text: bytes | None) -> np.ndarray:
    """Each distinct feature of a text with its count in the lower half, so that long texts stay small."""
    numbers, counts = np.unique(features(text), return_counts=True)
    return numbers.astype(np.int64) << 32 | counts


def score(found: np.ndarray, weights: np.ndarray) -> float:
    """Log odds of being good: the weights of the features, averaged over the words, and the bias."""
    return float(weights[found].sum() / damped_length(found) + weights[-1])


def damped_length(found: np.ndarray) -> int:
    """The text's words and 20 more, so that a few odd words don't decide on a short text."""
    return int((found >= 1 << BITS).sum() - (found == REPEATED).sum()) + 20


def fit(samples: list[np.ndarray], labels: np.ndarray, training: Training) -> np.ndarray:
    """Weights of a logistic regression on soft labels, both classes weighing the same; the last one is the bias.

    Samples are those of ``counted_features``.
    """
    weights = np.zeros(REPEATED + 2)
    if not samples or labels.min() > 0.5 or labels.max() < 0.5:
        weights[-1] = 1.0  # one class only: nothing to tell apart, so all texts stay
        return weights
    rows = np.repeat(np.arange(len(samples)), [len(x) for x in samples])
    columns, counts = np.divmod(np.concatenate(samples), 1 << 32)
    is_word = (columns >= 1 << BITS) & (columns != REPEATED)
    share = counts / (np.bincount(rows, counts * is_word, len(samples)) + 20)[rows]
    balance = np.where(labels > 0.5, 0.5 / (labels > 0.5).sum(), 0.5 / (labels <= 0.5).sum())
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, training.steps + 1):
        margin = np.bincount(rows, weights[columns] * share, len(samples)) + weights[-1]
        error = (1 / (1 + np.exp(-margin)) - labels) * balance
        slope = np.bincount(columns, error[rows] * share, len(weights)) + training.l2 * weights
        slope[-1] = error.sum()
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return weights


def train(docs: DataFrame, text_col: str = "text", training: Training = Training()) -> np.ndarray:
    """Fit the scorer: votes of all texts, then the ``training.texts`` texts with the smallest hashes."""
    texts = docs.select(F.col(text_col).alias("text"))
    patterns = texts.select(text_signals("text").alias("signals")).groupBy(vote_pattern("signals").alias("votes")).count()
    posterior, _ = weigh_votes({row["votes"]: row["count"] for row in patterns.collect()})

    hashed = texts.where(F.length("text") > 0).withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(training.texts).agg(F.max("hash")).first()[0]
    if last is None:
        return fit([], np.zeros(0), training)

    @F.arrow_udf("array<long>")
    def found(batch: pa.Array) -> pa.Array:
        return pa.array([counted_features(text) for text in each(batch)], pa.list_(pa.int64()))

    sample = hashed.where(F.col("hash") <= last).dropDuplicates(["hash"]).select(text_signals("text").alias("signals"), found(utf8("text")).alias("features"))
    rows = sample.select(vote_pattern("signals").alias("votes"), "features").toArrow()
    labels = np.array([posterior[votes] for votes in rows["votes"].to_pylist()])
    samples = [np.asarray(x.values) for x in rows["features"]]
    order = np.argsort([x.tobytes() for x in samples], kind="stable") if samples else []
    return fit([samples[i] for i in order], labels[order], training)


def good_odds(text_col: str, weights: np.ndarray) -> Column:
    """Log odds that each text is good; texts without words get the bias alone."""
    weights = weights.astype(np.float32)

    @F.arrow_udf("double")
    def odds(texts: pa.Array) -> pa.Array:
        return pa.array([score(features(text), weights) for text in each(texts)], pa.float64())

    return odds(utf8(text_col))


def classify(docs: DataFrame, text_col: str = "text", training: Training = Training()) -> DataFrame:
    """The rows with two more columns: ``quality_score``, the probability of being good, and ``quality_kept``.

    Null, empty and blank texts have no quality: their score is null and they are
    not kept. Repeated rows are scored each. Columns of those names in the input
    are replaced.
    """
    weights = train(docs, text_col, training)
    odds = spare_name(docs, "odds")
    scored = docs.withColumn(odds, F.when(F.col(text_col).rlike(r"[^\x20\x09-\x0D]"), good_odds(text_col, weights)))
    kept = F.coalesce(F.col("quality_score") >= training.least_good, F.lit(False))
    return scored.withColumn("quality_score", 1 / (1 + F.exp(-F.col(odds)))).withColumn("quality_kept", kept).drop(odds)
