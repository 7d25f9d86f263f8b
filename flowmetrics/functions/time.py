"""Time expressions.

Windows are aligned to 1970-01-01 00:00 UTC whatever the session time zone,
because Spark's ``window`` works on microseconds since the epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text accepted as an event time: a date, optionally followed by
# 'T' or one space and HH:mm:ss, an optional fraction of up to six digits
# and an optional offset 'Z', '+HH:MM' or '-HH:MM'. No offset means UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?(?:Z|[+-]\d{2}:\d{2})?)?$"

# Parse pattern of the normal form: fraction of 1 to 6 digits optional,
# offset 'Z' or '+HH:MM'/'-HH:MM'.
_NORMAL_FORM = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; anything else, digits-only included, gives null.

    One regular-expression test validates the text; it is then brought to a
    normal form with 'T' and an explicit offset (UTC when none is given, so the
    session time zone never changes the instant) and parsed with
    ``try_to_timestamp``, so an impossible date is null instead of an error.
    """
    has_clock = F.length(text) > 10
    has_offset = has_clock & (text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-"))
    normal = F.concat(
        F.translate(text, " ", "T"),
        F.when(has_clock, F.lit("")).otherwise(F.lit("T00:00:00")),
        F.when(has_offset, F.lit("")).otherwise(F.lit("+00:00")),
    )
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(normal, F.lit(_NORMAL_FORM)))


def window_start(ts: Column, every: str) -> Column:
    """Start of the epoch-aligned tumbling window of length ``every`` holding ``ts``."""
    return F.window(ts, every).start


def day_start(ts: Column) -> Column:
    """Start of the UTC day holding ``ts`` (plain arithmetic, so several may share one select)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(86400)) * F.lit(86400))


def month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month holding ``ts``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
    return day_instant(F.trunc(day, "month"))


def day_instant(day: Column) -> Column:
    """The UTC midnight at which a date begins."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86400))


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end``, each cut to whole epoch seconds first.

    00:00:00.9 to 00:01:00.1 is 1.0 minute this way. Negative spans are kept;
    a null end gives null.
    """
    return (F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(60.0)


def minutes_between_exact(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)


def instants(first: Column, last: Column, step_seconds: int) -> Column:
    """Array of instants from ``first`` to ``last`` in equal steps; null when either is.

    Steps are elapsed seconds, so a day is 86,400 of them in every session time
    zone, also across a clock change.
    """
    seconds = F.sequence(F.unix_seconds(first), F.unix_seconds(last), F.lit(step_seconds).cast("bigint"))
    return F.transform(seconds, F.timestamp_seconds)
