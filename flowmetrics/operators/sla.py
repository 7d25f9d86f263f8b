"""Service levels: attainment of cycle-time targets and open cards that breach them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.stats import attainment_pct, percentiles_from_counts


def sla_attainment(cycle: DataFrame, target_minutes: float) -> DataFrame:
    """One row: the target and the percentage of cycle rows with ``cycle_minutes <= target``.

    Null durations are misses and negative ones hits; no cycle rows give 0.0.
    """
    target = F.lit(float(target_minutes))
    return cycle.agg(
        F.count_if(F.col("cycle_minutes") <= target).alias("_within"),
        F.count(F.lit(1)).alias("_all"),
    ).select(target.alias("target_minutes"), attainment_pct(F.col("_within"), F.col("_all")).alias("attainment_pct"))


def sla_attainment_by_target(cycle: DataFrame, targets: DataFrame) -> DataFrame:
    """Attainment for every row of a target table (target_id, target_minutes, label).

    Each cycle row is placed once, in the slot given by the number of distinct
    targets below its duration, so the cycle rows are read in one pass and
    reduced to at most (targets + 2) slot counts; no row is paired with every
    target. A target at position i covers the slots up to i.
    """
    thresholds = targets.where(F.col("target_minutes").isNotNull()).agg(
        F.sort_array(F.collect_set("target_minutes")).alias("t")
    )
    placed = cycle.select("cycle_minutes", thresholds.scalar().alias("_t")).select(
        F.when(
            F.col("cycle_minutes").isNotNull(),
            F.size(F.filter("_t", lambda t: t < F.col("cycle_minutes"))),
        ).alias("slot")
    )
    counts = (
        placed.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
            F.collect_list(F.struct("slot", "n")).alias("slots"),
        )
        .select(F.struct("total", "slots"))
        .scalar()
    )
    ranked = targets.select(
        "target_id",
        "target_minutes",
        "label",
        (F.array_position(thresholds.scalar(), F.col("target_minutes")) - 1).cast("int").alias("_pos"),
        counts.alias("_c"),
    )
    within = F.aggregate(
        F.filter("_c.slots", lambda e: e["slot"].isNotNull() & (e["slot"] <= F.col("_pos"))),
        F.lit(0).cast("bigint"),
        lambda acc, e: acc + e["n"],
    )
    return ranked.select(
        "target_id",
        "target_minutes",
        "label",
        F.when(F.col("target_minutes").isNotNull(), attainment_pct(within, F.col("_c.total"))).alias(
            "attainment_pct"
        ),
    )


def sla_attainment_weekly(cycle: DataFrame, target_minutes: float = 1440.0) -> DataFrame:
    """Per completion week: cycle rows, those within the target, and the attainment percentage."""
    target = F.lit(float(target_minutes))
    return (
        cycle.where(F.col("done_at").isNotNull())
        .groupBy(F.window("done_at", "7 days").start.alias("week_start"))
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count_if(F.col("cycle_minutes") <= target).alias("within"),
        )
        .withColumn("attainment_pct", attainment_pct(F.col("within"), F.col("cards")))
    )


def sla_breach_open_cards(aging: DataFrame, targets: DataFrame) -> DataFrame:
    """(target, open card) pairs where the card's age already exceeds the target.

    Targets are carried as one small array (one entry per target row) and each
    open card expands only into the targets it breaches, which is exactly the
    output; nothing else is paired.
    """
    bounds = targets.where(F.col("target_minutes").isNotNull()).agg(
        F.collect_list(F.struct("target_id", "target_minutes")).alias("t")
    ).scalar()
    with_bounds = aging.where(F.col("age_minutes").isNotNull()).select("card_id", "age_minutes", bounds.alias("_b"))
    return with_bounds.select(
        F.explode(F.filter("_b", lambda t: F.col("age_minutes") > t["target_minutes"])).alias("_t"),
        "card_id",
        "age_minutes",
    ).select(F.col("_t.target_id").alias("target_id"), "card_id", "age_minutes")


def aging_over_threshold(aging: DataFrame, cycle: DataFrame, p: float = 0.85) -> DataFrame:
    """Open cards older than the exact p-th percentile cycle time, oldest first."""
    counts = cycle.groupBy("cycle_minutes").agg(F.count(F.lit(1)).alias("n"))
    threshold = percentiles_from_counts(counts, [], "cycle_minutes", [p]).select(F.col("p")[0]).scalar()
    return (
        aging.select("card_id", "created_at", "age_minutes", threshold.alias("threshold_minutes"))
        .where(F.col("age_minutes") > F.col("threshold_minutes"))
        .orderBy(F.col("age_minutes").desc(), F.col("card_id").asc_nulls_first())
    )
