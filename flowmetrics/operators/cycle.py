"""Cycle-time distributions: summary, histogram, weekly and rolling percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.stats import REPORT_PERCENTILES, discrete_percentiles, percentiles_from_counts, round_half_up
from flowmetrics.functions.time import day_start, instants

# KLL sketch size for weekly percentiles: k = 1000 keeps the normalized rank
# error near 0.3 percent, well inside one percent of a week's rows.
KLL_K = 1000


def cycle_time_summary(cycle: DataFrame, exact: bool = False) -> DataFrame:
    """One row: count (null durations included), mean, median, p85, p95 and max, to one decimal.

    Percentiles are observed values. The approximate mode uses a sketch whose
    rank error is about 1/10,000 of the rows; the exact mode ranks the counts of
    distinct values. Only ``cycle_minutes`` is read.
    """
    basics = [F.count(F.lit(1)).alias("cards"), F.avg("cycle_minutes").alias("_avg"), F.max("cycle_minutes").alias("_max")]
    if exact:
        counts = cycle.groupBy("cycle_minutes").agg(F.count(F.lit(1)).alias("n"))
        found = percentiles_from_counts(counts, [], "cycle_minutes", REPORT_PERCENTILES).select("p").scalar()
        summary = cycle.agg(*basics).withColumn("_p", found)
    else:
        summary = cycle.agg(*basics, discrete_percentiles("cycle_minutes", REPORT_PERCENTILES, False).alias("_p"))
    return summary.select(
        "cards",
        round_half_up(F.col("_avg")).alias("avg_minutes"),
        round_half_up(F.col("_p")[0]).alias("median_minutes"),
        round_half_up(F.col("_p")[1]).alias("p85_minutes"),
        round_half_up(F.col("_p")[2]).alias("p95_minutes"),
        round_half_up(F.col("_max")).alias("max_minutes"),
    )


def cycle_time_histogram(cycle: DataFrame) -> DataFrame:
    """Cycle rows per whole-hour bin ``floor(minutes / 60)``; null durations form their own bin."""
    return cycle.groupBy(F.floor(F.col("cycle_minutes") / F.lit(60.0)).cast("bigint").alias("bin_hours")).agg(
        F.count(F.lit(1)).alias("cards")
    )


def _weekly(cycle: DataFrame) -> DataFrame:
    return cycle.where(F.col("done_at").isNotNull()).withColumn(
        "week_start", F.window("done_at", "7 days").start
    )


def cycle_time_percentiles_weekly(cycle: DataFrame) -> DataFrame:
    """Exact weekly median, p85 and p95 by completion week (epoch-aligned, starting Thursday)."""
    counts = _weekly(cycle).groupBy("week_start", "cycle_minutes").agg(F.count(F.lit(1)).alias("n"))
    cards = counts.groupBy("week_start").agg(F.sum("n").cast("bigint").alias("cards"))
    found = percentiles_from_counts(counts, ["week_start"], "cycle_minutes", REPORT_PERCENTILES)
    return cards.join(found, "week_start", "left").select(
        "week_start",
        "cards",
        round_half_up(F.col("p")[0]).alias("median_minutes"),
        round_half_up(F.col("p")[1]).alias("p85_minutes"),
        round_half_up(F.col("p")[2]).alias("p95_minutes"),
    )


def weekly_cycle_sketches(cycle: DataFrame, k: int = KLL_K) -> DataFrame:
    """Per completion week: row count and a mergeable KLL sketch of cycle minutes.

    Sketches of any range of weeks merge with ``kll_sketch_merge_double`` (or
    the ``kll_merge_agg_double`` aggregate), so roll-ups never rescan events.
    """
    return (
        _weekly(cycle)
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count("cycle_minutes").alias("timed"),
            F.expr(f"kll_sketch_agg_double(cycle_minutes, {int(k)})").alias("sketch"),
        )
    )


def approx_cycle_percentiles_weekly(cycle: DataFrame, k: int = KLL_K) -> DataFrame:
    """Weekly percentiles read from the weekly sketches."""
    sk = weekly_cycle_sketches(cycle, k)
    names = ("median_minutes", "p85_minutes", "p95_minutes")
    return sk.select(
        "week_start",
        "cards",
        *[
            round_half_up(
                F.when(F.col("timed") > 0, F.expr(f"kll_sketch_get_quantile_double(sketch, {p})"))
            ).alias(name)
            for p, name in zip(REPORT_PERCENTILES, names)
        ],
    )


def rollup_cycle_percentiles(sketches: DataFrame, start, end) -> DataFrame:
    """Percentiles over the weeks in ``[start, end)`` from stored weekly sketches, without rescanning events.

    ``sketches`` is the output of ``weekly_cycle_sketches`` (or a table written
    from it); the weekly KLL sketches merge into one, whose rank error stays
    that of a single sketch.
    """
    picked = sketches.where((F.col("week_start") >= F.lit(start)) & (F.col("week_start") < F.lit(end)))
    merged = picked.agg(
        F.coalesce(F.sum("cards"), F.lit(0)).cast("bigint").alias("cards"),
        F.coalesce(F.sum("timed"), F.lit(0)).cast("bigint").alias("timed"),
        F.expr("kll_merge_agg_double(sketch)").alias("sketch"),
    )
    names = ("median_minutes", "p85_minutes", "p95_minutes")
    return merged.select(
        "cards",
        *[
            round_half_up(
                F.when(F.col("timed") > 0, F.expr(f"kll_sketch_get_quantile_double(sketch, {p})"))
            ).alias(name)
            for p, name in zip(REPORT_PERCENTILES, names)
        ],
    )


def rolling_p85_cycle_time(cycle: DataFrame, days: int = 30) -> DataFrame:
    """Per UTC day: exact p85 of cycle rows completed in the trailing ``days`` days.

    Rows are counted by day and duration first; only those counts are copied to
    the ``days`` windows that contain them. Days with no rows in the trailing
    window keep a row with null p85.
    """
    timed = cycle.where(F.col("done_at").isNotNull() & F.col("cycle_minutes").isNotNull())
    daily = timed.groupBy(day_start(F.col("done_at")).alias("_day"), "cycle_minutes").agg(F.count(F.lit(1)).alias("n"))
    last = F.timestamp_seconds(F.unix_seconds("_day") + F.lit((days - 1) * 86400))
    spread = daily.select(F.explode(instants(F.col("_day"), last, 86400)).alias("day_start"), "cycle_minutes", "n")
    counts = spread.groupBy("day_start", "cycle_minutes").agg(F.sum("n").alias("n"))
    cards = counts.groupBy("day_start").agg(F.sum("n").cast("bigint").alias("cards"))
    found = percentiles_from_counts(counts, ["day_start"], "cycle_minutes", [0.85])
    bounds = daily.agg(F.min("_day").alias("lo"), F.max("_day").alias("hi"))
    spine = bounds.select(F.explode(instants(F.col("lo"), F.col("hi"), 86400)).alias("day_start"))
    return spine.join(cards, "day_start", "left").join(found, "day_start", "left").select(
        "day_start", F.coalesce(F.col("cards"), F.lit(0)).cast("bigint").alias("cards"), F.col("p")[0].alias("p85_minutes")
    )
