"""One trusted event log from sources that spell, repeat and break events in their own ways."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.model import DEFAULT_WORKFLOW, Workflow

#: A Cyrillic letter that looks like the Latin o, as some keyboards produce it.
CYRILLIC_O = "о"

#: A usable item key: a board's letters, a dash and a number.
ITEM_KEY = r"^[A-Z]+-[0-9]+\z"


def clean_text(text: Column, upper: bool = False) -> Column:
    """Latin o for its Cyrillic twin, no outer spaces, one letter case for A to Z; empty text is null.

    Cleaning a clean text changes nothing. Letters beyond A to Z keep their case.
    """
    letters = (ascii_lowercase, ascii_uppercase) if upper else (ascii_uppercase, ascii_lowercase)
    same_case = F.translate(F.trim(text), CYRILLIC_O + letters[0], ("O" if upper else "o") + letters[1])
    return F.nullif(same_case, F.lit(""))


def clean_events(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """The event columns with clean texts, and why an event cannot be used (``reason``, null if it can).

    Reasons: ``no_card`` (no item key, or none of the usual form), ``no_type`` and
    ``no_time``. Types and statuses outside the vocabulary are usable.
    """
    lower = [wf.event_type, wf.from_status, wf.to_status]
    clean = {wf.item: clean_text(F.col(wf.item), upper=True)} | {c: clean_text(F.col(c)) for c in lower}
    reason = (
        F.when(~F.coalesce(F.col(wf.item).rlike(ITEM_KEY), F.lit(False)), "no_card")
        .when(F.col(wf.event_type).isNull(), "no_type")
        .when(F.col(wf.ts).isNull(), "no_time")
    )
    return events.select(*wf.columns).withColumns(clean).withColumn("reason", reason)


def trusted_events(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Usable events with clean texts, redeliveries merged.

    Some producers cut the fraction of a second when they send an event again, so
    events with equal texts in the same second are one event, at the latest of their
    times. The second is part of the grouping key, which spreads a busy card.
    """
    texts = [c for c in wf.columns if c != wf.ts]
    usable = clean_events(events, wf).where(F.col("reason").isNull())
    merged = usable.groupBy(*texts, F.unix_seconds(wf.ts).alias("_second")).agg(F.max(wf.ts).alias(wf.ts))
    return merged.select(*wf.columns)


def quarantined_events(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Events that cannot be used, with clean texts and the reason."""
    return clean_events(events, wf).where(F.col("reason").isNotNull())
