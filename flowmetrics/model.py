"""The event model: column names, labels and schemas.

A ``Workflow`` names the columns of an event table and the labels that mark
creation, movement and completion, so the operators serve any process whose
items change status over time (tickets, orders, cards). The default is the
card lifecycle ``created (null -> todo)``, ``moved (todo -> doing)``,
``done (doing -> done)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Workflow:
    """Column names and labels of a status-change log. Text matches are exact."""

    event_id: str = "event_id"
    event_type: str = "event_type"
    item: str = "card_id"
    from_status: str = "from_status"
    to_status: str = "to_status"
    ts: str = "ts"
    created: str = "card_created"
    moved: str = "card_moved"
    done: str = "card_done"
    # Board statuses in their forward order.
    statuses: tuple[str, ...] = ("todo", "doing", "done")
    # The status that counts as active work, and the one that ends an item.
    active_status: str = "doing"
    done_status: str = "done"

    @property
    def event_types(self) -> tuple[str, ...]:
        return (self.created, self.moved, self.done)

    @property
    def transitions(self) -> tuple[tuple[str, str | None, str], ...]:
        """The legal (event_type, from_status, to_status) triples."""
        todo, doing, done = self.statuses[0], self.active_status, self.done_status
        return ((self.created, None, todo), (self.moved, todo, doing), (self.done, doing, done))

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.event_id, self.event_type, self.item, self.from_status, self.to_status, self.ts)


DEFAULT_WORKFLOW = Workflow()

EVENT_COLUMNS = DEFAULT_WORKFLOW.columns

# All fields nullable, as they arrive from producers.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("card_id", T.StringType()),
        T.StructField("from_status", T.StringType()),
        T.StructField("to_status", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Raw records of the board topic as they land in files.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("feed_offset", T.LongType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("appended_at", T.TimestampType()),
        T.StructField("landing_batch", T.LongType()),
    ]
)

THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("completed", T.LongType()),
    ]
)

CYCLE_SCHEMA = T.StructType(
    [
        T.StructField("card_id", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("done_at", T.TimestampType()),
        T.StructField("cycle_minutes", T.DoubleType()),
    ]
)

WIP_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("entered", T.LongType()),
        T.StructField("completed", T.LongType()),
        T.StructField("net", T.LongType()),
        T.StructField("wip", T.LongType()),
    ]
)

SUMMARY_TYPE = T.StructType(
    [
        T.StructField("cards", T.LongType()),
        T.StructField("avg_minutes", T.DoubleType()),
        T.StructField("median_minutes", T.DoubleType()),
        T.StructField("p85_minutes", T.DoubleType()),
        T.StructField("p95_minutes", T.DoubleType()),
        T.StructField("max_minutes", T.DoubleType()),
    ]
)
