"""Previous and next rows and running totals within a key, without putting a hot key in one task.

A plain ``lag().over(Window.partitionBy(key))`` sorts every row of a key in a
single task, so one card holding a third of the log would stall the job. Here
each key is cut into buckets that are ranges of the leading sort column (for
example the hour of the event time). Neighbours are found inside each
(key, bucket) group; the first and last row of every group are then linked to
the adjacent groups of the same key through a small summary table with one row
per group. Buckets are ranges of the sort order, so ties never straddle a
bucket boundary and the result equals the single-window answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MIN_LONG = -(2**63)


def hour_bucket(ts: Column) -> Column:
    """Hour index of a timestamp; a null time gets the lowest bucket, matching nulls-first order."""
    return F.coalesce(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(_MIN_LONG)).cast("bigint")


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    prev: dict[str, Column] | None = None,
    nxt: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``prev`` values of the previous row and ``nxt`` values of the next row per key.

    Rows of a key are ordered by the ``order`` columns, ascending with nulls
    first. ``bucket`` must be a non-decreasing function of that order (a range
    of its leading column) that is never null. Missing neighbours give null.
    """
    prev = prev or {}
    nxt = nxt or {}
    keys = list(keys)
    grp = keys + ["_bucket"]
    base = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*grp).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = base.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        *[F.lag(c).over(w).alias(f"_lp_{n}") for n, c in prev.items()],
        *[F.lead(c).over(w).alias(f"_ln_{n}") for n, c in nxt.items()],
    )
    # One summary row per (key, bucket) with the values of its first and last
    # rows, which the sorted window has marked: only those rows are grouped.
    ends = base.select(
        "*", (F.row_number().over(w) == 1).alias("_first"), F.lead(F.lit(1)).over(w).isNull().alias("_end")
    ).where("_first or _end")
    summary = ends.groupBy(*grp).agg(
        *[F.any_value(F.when(F.col("_end"), F.struct(c.alias("v"))), ignoreNulls=True)["v"].alias(f"_gl_{n}") for n, c in prev.items()],
        *[F.any_value(F.when(F.col("_first"), F.struct(c.alias("v"))), ignoreNulls=True)["v"].alias(f"_gf_{n}") for n, c in nxt.items()],
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    links = summary.select(
        *grp,
        *[F.lag(f"_gl_{n}").over(across).alias(f"_gp_{n}") for n in prev],
        *[F.lead(f"_gf_{n}").over(across).alias(f"_gn_{n}") for n in nxt],
    )
    joined = local.join(links, grp, "inner")
    return joined.select(
        *df.columns,
        *[F.when(F.col("_rn") == 1, F.col(f"_gp_{n}")).otherwise(F.col(f"_lp_{n}")).alias(n) for n in prev],
        *[F.when(F.col("_last"), F.col(f"_gn_{n}")).otherwise(F.col(f"_ln_{n}")).alias(n) for n in nxt],
    )


#: How a running value is computed, and how it takes up the value of all earlier buckets.
_RUNNING = {
    "sum": (F.sum, lambda now, before: now + F.coalesce(before, F.lit(0))),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def with_running(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, values: dict[str, tuple[str, Column]]
) -> DataFrame:
    """Add running sums, maxima or minima per key, over all rows up to this one and its ties.

    ``values`` maps a new column to ``(kind, input column)`` with kind ``sum``,
    ``max`` or ``min``; sums take a null as 0. Rows are ordered by ``order``,
    ascending with nulls first, and ``bucket`` is as in ``with_neighbours``. A key's
    rows are sorted bucket by bucket, so no task holds all of a hot key; each bucket
    then takes up the totals of the earlier ones from one row per bucket. Without
    keys all rows form one sequence. Keys must not be null.
    """
    keys = list(keys)
    grp = keys + ["_bucket"]
    inputs = {n: F.coalesce(c, F.lit(0)) if kind == "sum" else c for n, (kind, c) in values.items()}
    base = df.select("*", bucket.alias("_bucket"), *[c.alias(f"_in_{n}") for n, c in inputs.items()])
    inside = Window.partitionBy(*grp).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = base.select("*", *[_RUNNING[kind][0](f"_in_{n}").over(inside).alias(f"_now_{n}") for n, (kind, _) in values.items()])
    totals = base.groupBy(*grp).agg(*[_RUNNING[kind][0](f"_in_{n}").alias(f"_all_{n}") for n, (kind, _) in values.items()])
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*grp, *[_RUNNING[kind][0](f"_all_{n}").over(earlier).alias(f"_before_{n}") for n, (kind, _) in values.items()])
    joined = local.join(before, grp)
    return joined.select(
        *df.columns,
        *[_RUNNING[kind][1](F.col(f"_now_{n}"), F.col(f"_before_{n}")).alias(n) for n, (kind, _) in values.items()],
    )
