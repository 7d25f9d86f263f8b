"""Where each card is and has been: status intervals, time in status, current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.time import minutes_between, minutes_between_exact
from flowmetrics.model import DEFAULT_WORKFLOW, Workflow
from flowmetrics.operators.audit import card_order
from flowmetrics.operators.core import latest_event_time, open_creations
from flowmetrics.operators.sequence import hour_bucket, with_neighbours


def status_intervals(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """History table: per card row, its status from this change until the card's next change.

    Rows without card id or time are left out; the last interval of a card is
    open (``valid_to`` null). Repeated rows give zero-length intervals.
    """
    timed = events.where(F.col(wf.item).isNotNull() & F.col(wf.ts).isNotNull())
    linked = with_neighbours(
        timed.select(*wf.columns),
        keys=[wf.item],
        order=card_order(wf),
        bucket=hour_bucket(F.col(wf.ts)),
        nxt={"valid_to": F.col(wf.ts)},
    )
    return linked.select(
        F.col(wf.item).alias("card_id"),
        F.col(wf.to_status).alias("status"),
        F.col(wf.ts).alias("valid_from"),
        F.col("valid_to"),
    )


def time_in_status(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Minutes and interval count per (card, status); open intervals end at the log's latest time."""
    as_of = latest_event_time(events, wf)
    iv = status_intervals(events, wf)
    end = F.coalesce(F.col("valid_to"), as_of)
    return iv.groupBy("card_id", "status").agg(
        F.sum(minutes_between_exact(F.col("valid_from"), end)).alias("minutes"),
        F.count(F.lit(1)).alias("intervals"),
    )


def flow_efficiency(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per finished card: minutes in the active status against all closed-interval minutes."""
    finished = (
        events.where((F.col(wf.event_type) == F.lit(wf.done)) & F.col(wf.item).isNotNull())
        .select(F.col(wf.item).alias("card_id"))
        .distinct()
    )
    closed = status_intervals(events, wf).where(F.col("valid_to").isNotNull())
    spans = closed.withColumn("_m", minutes_between_exact(F.col("valid_from"), F.col("valid_to")))
    per_card = spans.groupBy("card_id").agg(
        F.coalesce(F.sum(F.when(F.col("status") == F.lit(wf.active_status), F.col("_m"))), F.lit(0.0)).alias(
            "active_minutes"
        ),
        F.sum("_m").alias("elapsed_minutes"),
    )
    return per_card.join(finished, "card_id", "left_semi").withColumn(
        "efficiency_pct",
        F.when(F.col("elapsed_minutes") != 0, F.col("active_minutes") * F.lit(100.0) / F.col("elapsed_minutes")),
    )


def last_status(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Per card (non-null id and time): the last row's status and time, the row count and whether done.

    ``max_by`` over the card order is a partial aggregate, so a hot card is
    combined map-side instead of being gathered in one task.
    """
    timed = events.where(F.col(wf.item).isNotNull() & F.col(wf.ts).isNotNull())
    order_key = F.struct(
        F.col(wf.ts).alias("t"),
        F.col(wf.event_id).alias("e"),
        F.col(wf.from_status).alias("f"),
        F.col(wf.to_status).alias("s"),
    )
    return timed.groupBy(F.col(wf.item).alias("card_id")).agg(
        F.max(order_key).alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.max(F.coalesce(F.col(wf.event_type) == F.lit(wf.done), F.lit(False))).alias("done"),
    ).select(
        "card_id",
        F.col("_last.s").alias("status"),
        F.col("_last.t").alias("updated_at"),
        "events",
        "done",
    )


def aging_wip_by_status(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Open cards with their current status, since when, and both ages at the log's latest time."""
    as_of = latest_event_time(events, wf)
    open_cards = open_creations(events, wf).where(F.col("card_id").isNotNull()).select("card_id").distinct()
    first_created = (
        events.where((F.col(wf.event_type) == F.lit(wf.created)) & F.col(wf.item).isNotNull())
        .groupBy(F.col(wf.item).alias("card_id"))
        .agg(F.min(wf.ts).alias("_created"))
    )
    state = last_status(events, wf).join(open_cards, "card_id", "left_semi")
    return state.join(first_created, "card_id", "left").select(
        "card_id",
        "status",
        F.col("updated_at").alias("since"),
        minutes_between(F.col("updated_at"), as_of).alias("status_age_minutes"),
        minutes_between(F.col("_created"), as_of).alias("age_minutes"),
    )
