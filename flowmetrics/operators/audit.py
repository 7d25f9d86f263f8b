"""Log audits: lifecycle rule breaks, vocabulary, repeats and reuse of keys.

These explain dirty results elsewhere: an unknown type is why a card is never
counted, a reused card id is why cycle-time pairing fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.time import day_start
from flowmetrics.model import DEFAULT_WORKFLOW, EVENT_COLUMNS, Workflow
from flowmetrics.operators.sequence import hour_bucket, with_neighbours


def card_order(wf: Workflow = DEFAULT_WORKFLOW) -> list[str]:
    """The order of a card's rows: time, then event id and statuses, each ascending with nulls first."""
    return [wf.ts, wf.event_id, wf.from_status, wf.to_status]


def _legal_transition(wf: Workflow) -> Column:
    cond = F.lit(False)
    for etype, src, dst in wf.transitions:
        cond = cond | (
            (F.col(wf.event_type) == F.lit(etype))
            & F.col(wf.from_status).eqNullSafe(F.lit(src))
            & (F.col(wf.to_status) == F.lit(dst))
        )
    return F.coalesce(cond, F.lit(False))


def lifecycle_audit(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """One row per (event row, broken rule): card_id, event_id, violation.

    Rules: ``unknown_type`` and ``unknown_status`` (null or outside the
    vocabulary), ``illegal_transition`` (not one of the three lifecycle steps)
    and ``broken_chain`` (``from_status`` differs, null-safely, from the card's
    previous ``to_status``, or from null for its first row). Rows without a
    card id are not chained.
    """
    item = wf.item
    base = events.select(*[F.col(c) for c in wf.columns])
    type_ok = F.coalesce(F.col(wf.event_type).isin(*wf.event_types), F.lit(False))
    status_ok = F.coalesce(F.col(wf.to_status).isin(*wf.statuses), F.lit(False))
    row_rules = base.select(
        F.col(item).alias("card_id"),
        F.col(wf.event_id).alias("event_id"),
        F.array_compact(
            F.array(
                F.when(~type_ok, F.lit("unknown_type")),
                F.when(~status_ok, F.lit("unknown_status")),
                F.when(~_legal_transition(wf), F.lit("illegal_transition")),
            )
        ).alias("_v"),
    ).select("card_id", "event_id", F.explode("_v").alias("violation"))

    chained = with_neighbours(
        base.where(F.col(item).isNotNull()),
        keys=[item],
        order=card_order(wf),
        bucket=hour_bucket(F.col(wf.ts)),
        prev={"_prev_to": F.col(wf.to_status)},
    )
    chain_rules = chained.where(~F.col(wf.from_status).eqNullSafe(F.col("_prev_to"))).select(
        F.col(item).alias("card_id"), F.col(wf.event_id).alias("event_id"), F.lit("broken_chain").alias("violation")
    )
    return row_rules.unionByName(chain_rules)


def status_transition_counts(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Rows per distinct (event_type, from_status, to_status), exactly as stored."""
    return events.groupBy(wf.event_type, wf.from_status, wf.to_status).agg(F.count(F.lit(1)).alias("events"))


def duplicate_event_ids(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Event ids on more than one row, with how many distinct rows share each.

    Two-level aggregation: distinct full rows first (partial counts per row),
    then per id, so no id's rows are gathered in one place.
    """
    per_row = (
        events.where(F.col(wf.event_id).isNotNull())
        .groupBy(*wf.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_row.groupBy(F.col(wf.event_id).alias("event_id"))
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("rows") > 1)
        .withColumn("conflicting", F.col("variants") > 1)
    )


def card_id_reuse(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Cards with more than one creation or more than one completion, and their pairing fan-out."""
    return (
        events.where(F.col(wf.item).isNotNull() & F.col(wf.event_type).isin(wf.created, wf.done))
        .groupBy(F.col(wf.item).alias("card_id"))
        .agg(
            F.count_if(F.col(wf.event_type) == F.lit(wf.created)).alias("creations"),
            F.count_if(F.col(wf.event_type) == F.lit(wf.done)).alias("completions"),
        )
        .where((F.col("creations") > 1) | (F.col("completions") > 1))
        .withColumn("cycle_rows", F.col("creations") * F.col("completions"))
    )


def event_volume_daily(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Rows per (UTC day, event type), null day and null type as their own groups."""
    return events.groupBy(
        day_start(F.col(wf.ts)).alias("day_start"), F.col(wf.event_type).alias("event_type")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col(wf.item).isNull()).alias("null_card"),
    )


def reopened_cards(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Cards moved out of done at least once: reopen count, completions, first reopen time."""
    reopening = F.coalesce(F.col(wf.from_status) == F.lit(wf.done_status), F.lit(False))
    return (
        events.where(F.col(wf.item).isNotNull() & (reopening | (F.col(wf.event_type) == F.lit(wf.done))))
        .groupBy(F.col(wf.item).alias("card_id"))
        .agg(
            F.count_if(reopening).alias("reopens"),
            F.count_if(F.col(wf.event_type) == F.lit(wf.done)).alias("completions"),
            F.min(F.when(reopening, F.col(wf.ts))).alias("first_reopen"),
        )
        .where(F.col("reopens") > 0)
    )


def backflow_daily(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Backward moves (to an earlier status of the forward order) per UTC day and move kind."""
    ranks = F.create_map(*[x for i, s in enumerate(wf.statuses) for x in (F.lit(s), F.lit(i))])
    src, dst = F.try_element_at(ranks, F.col(wf.from_status)), F.try_element_at(ranks, F.col(wf.to_status))
    return (
        events.where(
            F.col(wf.from_status).isin(*wf.statuses)
            & F.col(wf.to_status).isin(*wf.statuses)
            & F.col(wf.ts).isNotNull()
            & (dst < src)
        )
        .groupBy(day_start(F.col(wf.ts)).alias("day_start"), wf.from_status, wf.to_status)
        .agg(F.count(F.lit(1)).alias("moves"))
    )


def compact_events(events: DataFrame) -> DataFrame:
    """The log without exact repeated rows; rows differing in any column all stay."""
    return events.select(*EVENT_COLUMNS).distinct()
