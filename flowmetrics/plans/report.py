"""The flow report: cycle-time summary, SLA, slowest cards, throughput and current WIP.

The report is one lazy plan with one row. Each part is a one-row aggregate
used as a scalar subquery, so a single action computes it and nothing is
collected along the way. The summary and the SLA share one aggregate over
the cycle rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.stats import REPORT_PERCENTILES, attainment_pct, discrete_percentiles, round_half_up

SLOWEST_N = 5


def top_slowest(cycle: DataFrame, n: int = SLOWEST_N) -> DataFrame:
    """The ``n`` longest cycle rows, nulls last, ties by card id (a top-k, not a full sort)."""
    return cycle.select("card_id", "cycle_minutes").orderBy(
        F.col("cycle_minutes").desc_nulls_last(), F.col("card_id").asc_nulls_first()
    ).limit(n)


def throughput_total(throughput: DataFrame) -> DataFrame:
    """Sum of ``completed`` over a throughput table; 0 when it is empty."""
    return throughput.agg(F.coalesce(F.sum("completed"), F.lit(0)).cast("bigint").alias("total_completed"))


def latest_wip(wip: DataFrame) -> DataFrame:
    """The ``wip`` of the latest window; 0 when there are no windows."""
    return wip.agg(F.coalesce(F.max_by("wip", "window_start"), F.lit(0)).cast("bigint").alias("current_wip"))


def _summary_struct(exact: bool):
    p = F.col("_p")
    return F.struct(
        F.col("_cards").alias("cards"),
        round_half_up(F.col("_avg")).alias("avg_minutes"),
        round_half_up(p[0]).alias("median_minutes"),
        round_half_up(p[1]).alias("p85_minutes"),
        round_half_up(p[2]).alias("p95_minutes"),
        round_half_up(F.col("_max")).alias("max_minutes"),
    )


def build_report(
    cycle: DataFrame,
    throughput: DataFrame,
    wip: DataFrame,
    sla_minutes: float | None = None,
    exact: bool = False,
    n: int = SLOWEST_N,
) -> DataFrame:
    """One row: ``cycle_time_minutes``, ``total_completed``, ``current_wip``, ``slowest_cards`` and,
    only when a target is given, ``sla``.

    Inputs need only ``cycle_minutes``/``card_id``, ``completed`` and
    ``window_start``/``wip``. A target of 0 is honoured.
    """
    spark = cycle.sparkSession
    aggs = [
        F.count(F.lit(1)).alias("_cards"),
        F.avg("cycle_minutes").alias("_avg"),
        discrete_percentiles("cycle_minutes", REPORT_PERCENTILES, exact).alias("_p"),
        F.max("cycle_minutes").alias("_max"),
    ]
    if sla_minutes is not None:
        aggs.append(F.count_if(F.col("cycle_minutes") <= F.lit(float(sla_minutes))).alias("_within"))
    parts = [_summary_struct(exact).alias("summary")]
    if sla_minutes is not None:
        parts.append(
            F.struct(
                F.lit(float(sla_minutes)).alias("target_minutes"),
                attainment_pct(F.col("_within"), F.col("_cards")).alias("attainment_pct"),
            ).alias("sla")
        )
    # One subquery for both: the summary and the SLA share one pass over the cycle rows.
    shared = cycle.agg(*aggs).select(F.struct(*parts)).scalar()

    # Slowest cards as an ordered list: sort the top rows on a key that puts
    # longer first, nulls last, then card id.
    top = top_slowest(cycle, n).agg(
        F.collect_list(
            F.struct(
                F.col("cycle_minutes").isNull().alias("k0"),
                (-F.col("cycle_minutes")).alias("k1"),
                F.col("card_id").alias("k2"),
                F.col("cycle_minutes").alias("v"),
            )
        ).alias("l")
    )
    slowest = top.select(
        F.transform(
            F.sort_array("l"), lambda r: F.struct(r["k2"].alias("card_id"), r["v"].alias("cycle_minutes"))
        )
    ).scalar()

    one = spark.range(1).select(
        shared.alias("_shared"),
        throughput_total(throughput).scalar().alias("total_completed"),
        latest_wip(wip).scalar().alias("current_wip"),
        slowest.alias("slowest_cards"),
    )
    cols = [
        F.col("_shared.summary").alias("cycle_time_minutes"),
        "total_completed",
        "current_wip",
        "slowest_cards",
    ]
    if sla_minutes is not None:
        cols.append(F.col("_shared.sla").alias("sla"))
    return one.select(*cols)


REPORT_JSON_OPTIONS = {"ignoreNullFields": "false"}


def report_json(report: DataFrame) -> DataFrame:
    """The report as one JSON document in column ``report``; nulls are written, absent parts are absent."""
    return report.select(F.to_json(F.struct(*[F.col(c) for c in report.columns]), REPORT_JSON_OPTIONS).alias("report"))
