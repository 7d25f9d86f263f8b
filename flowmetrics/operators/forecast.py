"""Monte Carlo forecasts from past daily throughput.

The samples are the daily completion counts of the log, one per calendar day
from the first to the last day with a completion, 0 on days without one. A
trial draws days uniformly with replacement; where only the waiting time
matters, a run of empty days is drawn at once from its geometric distribution. Trials are rows of a Spark range
and each draw is a hash of (seed, trial, step), so a forecast is repeatable
and spread over all executors; the samples travel as one array whose length
is the number of calendar days, which depends on the span and not on the
data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.operators.flow import DAY, throughput_gapfilled

CONFIDENCES = (0.5, 0.85, 0.95)
DEFAULT_TRIALS = 100_000
DEFAULT_SEED = 20250101


def daily_samples(daily: DataFrame) -> DataFrame:
    """Daily completion counts from a daily throughput table, with 0 for days without a row."""
    return throughput_gapfilled(daily, DAY)


def _draw(samples: Column, n: Column, trial: Column, step: Column, seed: int) -> Column:
    idx = F.pmod(F.xxhash64(F.lit(seed), trial, step), n) + F.lit(1)
    return F.element_at(samples, idx.cast("int"))


def _sample_array(daily: DataFrame, least: int = 0) -> Column:
    return daily_samples(daily).where(F.col("completed") >= least).agg(F.sort_array(F.collect_list("completed")).alias("s")).scalar()


def how_many(
    daily: DataFrame, horizon_days: int = 14, trials: int = DEFAULT_TRIALS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Items completed within ``horizon_days`` at each confidence c: the largest k with P(S >= k) >= c.

    S is a trial's sum of ``horizon_days`` draws. The k for confidence c is the
    ceil(c x trials)-th largest trial sum. No rows when there are no samples.
    """
    spark = daily.sparkSession
    samples = _sample_array(daily)
    steps = F.sequence(F.lit(0), F.lit(horizon_days - 1))
    sums = (
        spark.range(trials)
        .select("id", samples.alias("_s"))
        .select(
            F.aggregate(
                F.transform(steps, lambda j: _draw(F.col("_s"), F.size("_s"), F.col("id"), j, seed)),
                F.lit(0).cast("bigint"),
                lambda acc, x: acc + x,
            ).alias("s"),
            F.size("_s").alias("n"),
        )
        .where(F.col("n") > 0)
    )
    arr = ", ".join(str(c) for c in CONFIDENCES)
    quant = sums.agg(F.expr(f"percentile_disc(array({arr})) WITHIN GROUP (ORDER BY s DESC)").alias("q"))
    return quant.where(F.col("q").isNotNull()).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(c) for c in CONFIDENCES]).alias("confidence"), F.col("q").alias("items"))).alias("r")
    ).select(F.col("r.confidence").alias("confidence"), F.col("r.items").cast("bigint").alias("items"))


def when_done(daily: DataFrame, items: int = 500, trials: int = DEFAULT_TRIALS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Days needed for ``items`` more completions at each confidence c.

    A trial draws days until its running total reaches ``items``; the answer
    for c is the ceil(c x trials)-th smallest trial length, the smallest d
    with P(S_d >= items) >= c. Only days with completions are walked, each with
    the empty days before it, so a sparse log needs no longer walk. The walk
    covers about three times the expected draws and doubles while the highest
    confidence is undecided; ``items`` draws always suffice, as each adds one or
    more. Null days when no sample is positive.
    """
    spark = daily.sparkSession
    conf = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in CONFIDENCES])).alias("confidence"))
    busy = F.col("completed") > 0
    stats = daily_samples(daily).agg(F.count_if(busy).alias("busy"), F.count("*").alias("days"), F.avg(F.when(busy, F.col("completed"))).alias("mean")).first()
    if not stats["busy"]:
        return conf.select("confidence", F.lit(None).cast("bigint").alias("days"))
    samples = _sample_array(daily, least=1)
    most = max(items, 1)
    walk = min(most, int(3.0 * items / stats["mean"]) + 8)
    arr = ", ".join(str(c) for c in CONFIDENCES)
    while True:
        lengths = _trial_lengths(spark, samples, stats["busy"] / stats["days"], items, trials, seed, walk)
        days = lengths.agg(F.expr(f"percentile_disc(array({arr})) WITHIN GROUP (ORDER BY d)").alias("q")).first()["q"]
        if walk == most or days[-1] < NOT_YET:
            break
        walk = min(most, walk * 2)
    answers = F.create_map(*[F.lit(x) for pair in zip(CONFIDENCES, days) for x in pair])
    return conf.select("confidence", answers[F.col("confidence")].cast("bigint").alias("days"))


# Longer than any finished trial.
NOT_YET = 2**62


def _trial_lengths(spark, samples: Column, busy_share: float, items: int, trials: int, seed: int, walk: int) -> DataFrame:
    """Per trial, the number of days until the running total reaches ``items`` (``NOT_YET`` if not within ``walk`` draws)."""

    def wait(trial: Column, draw: Column) -> Column:
        if busy_share >= 1:
            return F.lit(1).cast("bigint")
        chance = (F.pmod(F.xxhash64(F.lit(seed + 1), trial, draw), F.lit(2**52)) + F.lit(1)) / F.lit(float(2**52))
        return (F.floor(F.log(chance) / F.lit(math.log1p(-busy_share))) + F.lit(1)).cast("bigint")

    def step(acc, x):
        return F.when(
            acc["total"] < F.lit(items),
            F.struct((acc["total"] + x["done"]).alias("total"), (acc["days"] + x["wait"]).alias("days")),
        ).otherwise(acc)

    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("days"))
    draws = F.sequence(F.lit(0), F.lit(walk - 1))
    trial = F.col("id")
    walked = (
        spark.range(trials)
        .select("id", samples.alias("_s"))
        .select(
            F.aggregate(
                F.transform(draws, lambda j: F.struct(_draw(F.col("_s"), F.size("_s"), trial, j, seed).alias("done"), wait(trial, j).alias("wait"))),
                start,
                step,
            ).alias("r")
        )
    )
    return walked.select(F.when(F.col("r.total") >= F.lit(items), F.col("r.days")).otherwise(F.lit(NOT_YET)).alias("d"))
