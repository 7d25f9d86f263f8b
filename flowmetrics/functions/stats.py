"""Statistics expressions: discrete percentiles, rounding and attainment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The percentiles a flow report quotes: median, 85th and 95th.
REPORT_PERCENTILES = (0.5, 0.85, 0.95)

# Rank accuracy of the approximate percentile sketch: the rank error is about
# 1 / accuracy of the row count, far inside the one percent a forecast allows.
APPROX_ACCURACY = 10_000


def discrete_percentiles(col: str, ps: Sequence[float] = REPORT_PERCENTILES, exact: bool = True) -> Column:
    """Array of observed values at percentiles ``ps``, nulls ignored, never interpolated.

    Exact: for each p the smallest value v with at least p x n of the n
    non-null values <= v (``percentile_disc``). Approximate: the Greenwald-Khanna
    sketch of ``percentile_approx``, which also returns observed values.
    """
    arr = ", ".join(repr(float(p)) for p in ps)
    if exact:
        return F.expr(f"percentile_disc(array({arr})) WITHIN GROUP (ORDER BY `{col}`)")
    return F.percentile_approx(F.col(col), [float(p) for p in ps], APPROX_ACCURACY)


def percentiles_from_counts(
    counts: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float], width: float = 60.0
) -> DataFrame:
    """Exact discrete percentiles of each group of ``keys``, as an array ``p``, from rows (keys, value, n).

    Counts are first summed by range of ``width``: so few rows that their running
    totals find the range that holds each percentile. Only the distinct values of
    those ranges are then ranked, so no task sees a group's whole distribution.
    Groups without a non-null value are left out.
    """
    keys = list(keys)
    ranged = counts.where(F.col(value).isNotNull()).withColumn("_range", F.floor(F.col(value) / F.lit(width)))
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    sums = ranged.groupBy(*keys, "_range").agg(F.sum("n").alias("_n"))
    placed = sums.select(
        *keys, "_range", "_n", F.sum("_n").over(group).alias("_all"), F.sum("_n").over(group.orderBy("_range")).alias("_upto")
    )
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), F.greatest(F.ceil(F.col("_all") * F.lit(float(p))), F.lit(1)).alias("rank")) for i, p in enumerate(ps)])
    held = placed.select(*keys, "_range", (F.col("_upto") - F.col("_n")).alias("_before"), "_upto", F.explode(wanted).alias("_p")).where(
        (F.col("_p.rank") > F.col("_before")) & (F.col("_p.rank") <= F.col("_upto"))
    )
    # Null keys are groups too, so the join must match them.
    left, right = held.alias("h"), ranged.select(*keys, "_range", value, "n").alias("r")
    same = [F.col(f"h.{k}").eqNullSafe(F.col(f"r.{k}")) for k in [*keys, "_range"]]
    near = left.join(right, same).select(*[F.col(f"h.{k}").alias(k) for k in keys], "_before", "_p", F.col(f"r.{value}").alias("_v"), "n")
    values = near.groupBy(*keys, "_p", "_before", "_v").agg(F.sum("n").alias("n"))
    rank = F.sum("n").over(Window.partitionBy(*keys, "_p").orderBy("_v")) + F.col("_before")
    found = values.withColumn("_rank", rank).where(F.col("_rank") >= F.col("_p.rank")).groupBy(*keys, "_p").agg(F.min("_v").alias("_v"))
    ranked = found.groupBy(*keys).agg(F.transform(F.sort_array(F.collect_list(F.struct("_p.i", "_v"))), lambda x: x["_v"]).alias("p"))
    return ranked.where(F.size("p") > 0)


def round_half_up(c: Column, scale: int = 1) -> Column:
    return F.round(c, scale)


def round_half_even(c: Column, scale: int = 1) -> Column:
    return F.bround(c, scale)


def attainment_pct(within: Column, total: Column) -> Column:
    """Percentage ``100 x within / total`` to one decimal, half to even; 0.0 when total is 0."""
    return F.coalesce(F.bround(F.try_divide(within * F.lit(100.0), total), 1), F.lit(0.0))
