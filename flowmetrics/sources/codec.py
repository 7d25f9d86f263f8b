"""JSON codec between event rows and topic records.

Decoding is total: one output row per input record, nothing filtered and no
record can fail the job. A null, empty, malformed or non-object payload gives
six nulls; missing keys are null, unknown keys are ignored and a JSON number
in a text field keeps its digits. Event times follow ``parse_iso_instant``.

Encoding writes all six keys in schema order, nulls included, with the time
in ISO-8601 to the microsecond and an explicit UTC offset, so that
``decode(encode(x)) == x``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.time import parse_iso_instant
from flowmetrics.model import EVENT_COLUMNS

# Wire type: every field is text, the time included, so that bad values
# never abort parsing; the time is parsed afterwards.
WIRE_TYPE = f"struct<{', '.join(f'{c}: string' for c in EVENT_COLUMNS)}>"

# Strict JSON: text in double quotes, and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def parse_sole_object(payload: Column, kind: str, mark_key: str, mark_of: Callable[[Column], Column]) -> Column:
    """Parse a payload that is one JSON object and nothing else into the type ``kind``; otherwise null.

    The JSON reader stops after the first value, so what follows it would go
    unnoticed. Here the payload is the first of two items of a list, and the second
    repeats the payload's own hash: text that closes the list early or adds items
    to it cannot know that hash. ``mark_of`` reads the key ``mark_key`` of an item.
    """
    mark = F.xxhash64(payload).cast("string")
    text = F.concat(F.lit("["), payload, F.lit(f',{{"{mark_key}":"'), mark, F.lit('"}]'))
    items = F.from_json(text, f"array<{kind}>", STRICT_JSON)
    whole = (F.size(items) == 2) & (mark_of(items[1]) == mark)
    return F.when(F.ltrim(payload, F.lit(" \t\n\r")).startswith("{") & whole, items[0])


def parse_payload(payload: Column) -> Column:
    """The wire struct of a JSON payload; null when it is not a readable JSON object."""
    return parse_sole_object(payload, WIRE_TYPE, "event_id", lambda item: item["event_id"])


def decoded_columns(wire: Column) -> list[Column]:
    """The six typed event columns from a wire struct."""
    cols = [wire[c].alias(c) for c in EVENT_COLUMNS if c != "ts"]
    return cols + [parse_iso_instant(wire["ts"]).alias("ts")]


def decode_events(raw: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode a column of JSON text (or bytes) into the six event columns.

    ``keep`` names input columns to carry along, such as a record's position.
    Works on batch and streaming DataFrames alike.
    """
    text = F.col(value).cast("string")
    parsed = raw.select(*[F.col(k) for k in keep], parse_payload(text).alias("_wire"))
    return parsed.select(*decoded_columns(F.col("_wire")), *[F.col(k) for k in keep])


def encode_value(events: DataFrame) -> Column:
    """JSON text of the six event columns, nulls written out."""
    return F.to_json(F.struct(*[F.col(c) for c in EVENT_COLUMNS]), ENCODE_OPTIONS)


def encode_events(events: DataFrame) -> DataFrame:
    """Topic records ``(key, value)``: key is the card id, value the event as JSON text."""
    return events.select(F.col("card_id").alias("key"), encode_value(events).alias("value"))
