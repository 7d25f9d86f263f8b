"""Small event tables built inside the tests; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from flowmetrics.model import EVENT_SCHEMA

DAY = dt.datetime(2025, 1, 1)


def at(hh: int, mm: int = 0, ss: int = 0, us: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2025, 1, day, hh, mm, ss, us)


def created(card, ts, eid=None):
    return (eid or f"{card}-1", "card_created", card, None, "todo", ts)


def moved(card, ts, eid=None, src="todo", dst="doing"):
    return (eid or f"{card}-2", "card_moved", card, src, dst, ts)


def done(card, ts, eid=None, src="doing"):
    return (eid or f"{card}-3", "card_done", card, src, "done", ts)


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def cycles(spark, pairs):
    return spark.createDataFrame(pairs, "card_id string, cycle_minutes double")
