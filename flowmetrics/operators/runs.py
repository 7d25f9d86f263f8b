"""Runs of a card: from a creation to the last completion before the next creation.

Card keys are reused, cards are reopened and events are sent twice, so pairing
every creation with every completion distorts cycle times. A run holds what
happened between one creation of a card and the next. Input is the trusted log
(``flowmetrics.operators.trusted``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmetrics.functions.stats import percentiles_from_counts
from flowmetrics.functions.time import day_instant, minutes_between, month_start
from flowmetrics.model import DEFAULT_WORKFLOW, Workflow
from flowmetrics.operators.sequence import hour_bucket, with_running

#: Values or ranks that one task sorts when distributions are ranked.
RANK_ROWS = 1_000_000


def with_run_start(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """Each event with ``created_at``, the latest creation of its card at or before it; null if there is none."""
    timed = events.where(F.col(wf.item).isNotNull() & F.col(wf.ts).isNotNull())
    start = F.when(F.col(wf.event_type) == F.lit(wf.created), F.col(wf.ts))
    return with_running(timed, [wf.item], [wf.ts], hour_bucket(F.col(wf.ts)), {"created_at": ("max", start)})


def card_runs(events: DataFrame, wf: Workflow = DEFAULT_WORKFLOW) -> DataFrame:
    """One row per run of a card, numbered in time order.

    ``started_at`` is the first entry to the active status and ``done_at`` the last
    completion, null when there is none or when the card was moved out of done after
    it. ``reopens`` counts moves out of done. Cards with an event before their first
    creation are left out, as their start is not known.
    """
    out_of_done = F.col(wf.from_status) == F.lit(wf.done_status)
    spans = with_run_start(events, wf).groupBy(F.col(wf.item).alias("card_id"), "created_at").agg(
        F.min(F.when(F.col(wf.to_status) == F.lit(wf.active_status), F.col(wf.ts))).alias("started_at"),
        F.max(F.when(F.col(wf.event_type) == F.lit(wf.done), F.col(wf.ts))).alias("_done"),
        F.max(F.when(out_of_done, F.col(wf.ts))).alias("_reopened"),
        F.count_if(out_of_done).alias("reopens"),
    )
    # A card's events before its first creation form a run without a start, which sorts first.
    numbered = with_running(
        spans, ["card_id"], ["created_at"], hour_bucket(F.col("created_at")),
        {"run": ("sum", F.lit(1)), "_headless": ("max", F.col("created_at").isNull())},
    )
    done_at = F.when(F.col("_reopened") > F.col("_done"), None).otherwise(F.col("_done"))
    return numbered.where(~F.col("_headless")).select(
        "card_id", F.col("run").cast("bigint").alias("run"), "created_at", "started_at", done_at.alias("done_at"), "reopens",
        minutes_between(F.col("created_at"), done_at).alias("cycle_minutes"),
    )


def board_of(item: Column) -> Column:
    """The board of a card key: the part before the dash."""
    return F.substring_index(item, "-", 1)


def open_runs(runs: DataFrame, as_of: Column) -> DataFrame:
    """Each card's last run if it is not completed, with its age; earlier unfinished runs were abandoned."""
    last = runs.groupBy("card_id").agg(F.max_by(F.struct("created_at", "done_at"), "run").alias("_last"))
    still = last.where(F.col("_last.done_at").isNull()).select("card_id", F.col("_last.created_at").alias("created_at"))
    return still.withColumn("age_minutes", minutes_between(F.col("created_at"), as_of))


def completed_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("done_at").isNotNull())


def open_card_forecast(runs: DataFrame, as_of: Column, rank_rows: int = RANK_ROWS) -> DataFrame:
    """For every open card the total cycle time to expect, given the age it has reached.

    ``peers`` are the completed runs that took longer than the card's age; p50 and
    p85 are percentiles of their cycle times. They are found by rank: the runs up to
    an age are a running count over cycle times, and a percentile is the first value
    whose running count reaches the wanted rank. Both are merges of sorted values,
    done in ranges, so no age meets all cycle times.
    """
    cards = open_runs(runs, as_of)
    ages = cards.select(F.col("age_minutes").alias("minutes")).distinct()
    times = completed_runs(runs).groupBy(F.col("cycle_minutes").alias("minutes")).agg(F.count(F.lit(1)).alias("n"))
    line = times.unionByName(ages.select("minutes", F.lit(0).cast("bigint").alias("n")))
    placed = with_running(line, [], ["minutes"], F.floor(F.col("minutes") / 60.0), {"upto": ("sum", F.col("n"))})
    total = F.coalesce(times.agg(F.sum("n").alias("n")).scalar(), F.lit(0))

    values = placed.where("n > 0").select(F.col("upto").alias("rank"), "minutes", F.lit(None).cast("double").alias("age"), F.lit(None).cast("int").alias("p"))
    wanted = F.explode(F.array(F.lit(50), F.lit(85)))
    asked = placed.where("n = 0").select(F.col("minutes").alias("age"), "upto", (total - F.col("upto")).alias("peers"), wanted.alias("p")).where("peers > 0")
    asked = asked.select((F.col("upto") + F.expr("(p * peers + 99) div 100")).alias("rank"), F.lit(None).cast("double").alias("minutes"), "age", "p")
    # From the highest rank down, the least value so far is the first one whose count reaches the rank.
    down = values.unionByName(asked).withColumn("_down", -F.col("rank"))
    found = with_running(down, [], ["_down"], F.floor(F.col("_down") / F.lit(rank_rows)), {"value": ("min", F.col("minutes"))}).where("p is not null")
    forecast = found.groupBy("age").agg(
        F.max(F.when(F.col("p") == 50, F.col("value"))).alias("p50_minutes"), F.max(F.when(F.col("p") == 85, F.col("value"))).alias("p85_minutes")
    )
    peers = placed.where("n = 0").select(F.col("minutes").alias("age_minutes"), (total - F.col("upto")).cast("bigint").alias("peers"))
    known = peers.join(forecast.withColumnRenamed("age", "age_minutes"), "age_minutes", "left")
    return cards.join(known, "age_minutes").select("card_id", "created_at", "age_minutes", "peers", "p50_minutes", "p85_minutes")


def cycle_time_survival(runs: DataFrame, as_of: Column) -> DataFrame:
    """The share of cards still unfinished at each age in hours, by the Kaplan-Meier estimate.

    Open cards count as unfinished up to their age, so slow cards that are still
    open weigh in. Only counts by hour reach the ordered steps.
    """
    finished = completed_runs(runs).select(F.floor(F.col("cycle_minutes") / 60).alias("age_hours"), F.lit(1).alias("completed"))
    still = open_runs(runs, as_of).select(F.floor(F.col("age_minutes") / 60).alias("age_hours"), F.lit(0).alias("completed"))
    hours = finished.unionByName(still).groupBy("age_hours").agg(F.count(F.lit(1)).alias("_runs"), F.sum("completed").alias("completed"))
    one = Window.partitionBy(F.lit(0))
    at_risk = F.sum("_runs").over(one.orderBy(F.desc("age_hours")))
    steps = hours.withColumn("at_risk", at_risk).where("completed > 0")
    share = F.product(1 - F.col("completed") / F.col("at_risk")).over(one.orderBy("age_hours"))
    return steps.select(F.col("age_hours").cast("bigint").alias("age_hours"), "at_risk", "completed", share.alias("unfinished_share"))


def team_flow_scorecard(runs: DataFrame, as_of: Column) -> DataFrame:
    """Per board and calendar month: runs created, completed and left open, and cycle-time percentiles.

    Every month from a board's first creation to the month of ``as_of`` has a row.
    """
    boards = runs.select(board_of(F.col("card_id")).alias("board"), "created_at", "done_at", "cycle_minutes")
    created = boards.groupBy("board", month_start(F.col("created_at")).alias("month_start")).agg(F.count(F.lit(1)).alias("created"))
    finished = completed_runs(boards).select("board", month_start(F.col("done_at")).alias("month_start"), "cycle_minutes")
    counts = finished.groupBy("board", "month_start", "cycle_minutes").agg(F.count(F.lit(1)).alias("n"))
    completed = counts.groupBy("board", "month_start").agg(F.sum("n").alias("completed"))
    found = percentiles_from_counts(counts, ["board", "month_start"], "cycle_minutes", (0.5, 0.85))
    to_date = lambda ts: F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
    months = F.sequence(to_date(F.min("month_start")), to_date(month_start(as_of)), F.expr("interval 1 month"))
    grid = created.groupBy("board").agg(months.alias("_months")).select("board", F.explode("_months").alias("_month"))
    grid = grid.select("board", day_instant(F.col("_month")).alias("month_start"))
    keys = ["board", "month_start"]
    full = grid.join(created, keys, "left").join(completed, keys, "left").join(found, keys, "left").fillna(0, ["created", "completed"])
    balance = F.sum(F.col("created") - F.col("completed")).over(Window.partitionBy("board").orderBy("month_start"))
    return full.select(*keys, "created", "completed", balance.alias("open_at_end"), F.col("p")[0].alias("median_minutes"), F.col("p")[1].alias("p85_minutes"))
