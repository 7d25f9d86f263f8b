"""Named batch queries over a data folder holding ``card_events``, ``board_feed`` and ``sla_targets``.

Each function takes ``(spark, folder)`` and returns a DataFrame. Jobs that
write tables put them in a fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from flowmetrics.operators import activity, audit, core, cycle, flow, forecast, runs, sla, status
from flowmetrics.plans import jobs, report
from flowmetrics.plans.workspace import run_dir
from flowmetrics.sources import codec, feed, tables

# The service-level target the flow report quotes: one day.
REPORT_TARGET_MINUTES = 1440.0


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return tables.card_events(spark, folder)


def _cycle(spark: SparkSession, folder: str) -> DataFrame:
    return core.cycle_times(_events(spark, folder))


# Throughput


def throughput_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Completion events (type exactly 'card_done', time known) per epoch-aligned hour; repeats count."""
    return core.throughput(_events(spark, folder), "1 hour")


def throughput_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Completion events per UTC day."""
    return core.throughput(_events(spark, folder), "1 day")


def throughput_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Completion events per seven-day window aligned to the epoch, so weeks start on Thursday."""
    return core.throughput(_events(spark, folder), "7 days")


def throughput_hourly_gapfilled(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly completions from the first to the last completed hour, empty hours as 0, for run charts."""
    return flow.throughput_gapfilled(throughput_hourly(spark, folder))


def throughput_by_board_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Completions per UTC day and board (prefix of a well-formed card key; null for other ids)."""
    return core.throughput_by_board(_events(spark, folder), "1 day")


def throughput_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the hourly throughput table; 0 when empty."""
    return report.throughput_total(throughput_hourly(spark, folder))


# Cycle time


def cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes from each creation to each completion of the same card (all pairs), whole seconds first."""
    return _cycle(spark, folder)


def cycle_time_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, median, p85, p95 and max of cycle time, percentiles from a sketch."""
    return cycle.cycle_time_summary(_cycle(spark, folder), exact=False)


def cycle_time_summary_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The cycle-time summary with exact observed-value percentiles, for audits."""
    return cycle.cycle_time_summary(_cycle(spark, folder), exact=True)


def cycle_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle rows per whole-hour bin of cycle time; null durations in a null bin."""
    return cycle.cycle_time_histogram(_cycle(spark, folder))


def cycle_time_percentiles_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, p85 and p95 of cycle time per completion week."""
    return cycle.cycle_time_percentiles_weekly(_cycle(spark, folder))


def approx_cycle_percentiles_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cycle-time percentiles read from mergeable KLL sketches."""
    return cycle.approx_cycle_percentiles_weekly(_cycle(spark, folder))


def rolling_p85_cycle_time(spark: SparkSession, folder: str) -> DataFrame:
    """Exact p85 of cycle times completed in the trailing 30 days, for every day of the log."""
    return cycle.rolling_p85_cycle_time(_cycle(spark, folder))


def top_slowest_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The five longest cycle rows, ties by card id."""
    return report.top_slowest(_cycle(spark, folder))


# Work in progress


def aging_wip(spark: SparkSession, folder: str) -> DataFrame:
    """Creations whose card never completed, aged at the log's latest time, oldest first."""
    return core.aging_wip(_events(spark, folder))


def wip_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly entries to doing, completions, net change and the running WIP level."""
    return core.wip_timeline(_events(spark, folder), "1 hour")


def wip_timeline_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The WIP timeline by UTC day."""
    return core.wip_timeline(_events(spark, folder), "1 day")


def wip_timeline_gapfilled(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly WIP timeline with every hour present, WIP carried through quiet hours."""
    return flow.wip_gapfilled(wip_timeline(spark, folder))


def latest_wip(spark: SparkSession, folder: str) -> DataFrame:
    """The WIP level of the latest hour of the timeline; 0 when empty."""
    return report.latest_wip(wip_timeline(spark, folder))


def open_cards_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cards started and not yet finished at each day's end (true WIP, unlike the move-based timeline)."""
    return flow.open_cards_daily(_events(spark, folder))


def cumulative_flow_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative flow: per day and status, moves into that status by the day's end."""
    return flow.cumulative_flow_daily(_events(spark, folder))


def arrivals_vs_departures_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Creations against completions per day with the running backlog."""
    return flow.arrivals_vs_departures_daily(_events(spark, folder))


def littles_law_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly average WIP against throughput per day times average cycle time."""
    events = _events(spark, folder)
    return flow.littles_law_weekly(
        flow.wip_gapfilled(core.wip_timeline(events)), core.cycle_times(events), core.throughput(events)
    )


def aging_wip_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Open cards with their current status, since when, and both ages."""
    return status.aging_wip_by_status(_events(spark, folder))


def aging_wip_over_p85(spark: SparkSession, folder: str) -> DataFrame:
    """Open cards older than the exact p85 cycle time, the likeliest to miss a forecast."""
    events = _events(spark, folder)
    return sla.aging_over_threshold(core.open_creations(events), core.cycle_times(events), 0.85)


# Status history


def status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per card, each status from one change to the next, as a history table."""
    return status.status_intervals(_events(spark, folder))


def time_in_status(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes and intervals per card and status, open intervals closed at the log's latest time."""
    return status.time_in_status(_events(spark, folder))


def flow_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """For finished cards: minutes in doing against all closed-interval minutes."""
    return status.flow_efficiency(_events(spark, folder))


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (event type, from, to) exactly as stored, exposing odd moves and vocabulary."""
    return audit.status_transition_counts(_events(spark, folder))


def reopened_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards moved out of done, with reopen and completion counts and the first reopen."""
    return audit.reopened_cards(_events(spark, folder))


def backflow_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Backward moves (to an earlier status of todo < doing < done) per day and move kind."""
    return audit.backflow_daily(_events(spark, folder))


# Service levels


def sla_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of cycle rows within 1,440 minutes (nulls miss, half-to-even rounding)."""
    return sla.sla_attainment(_cycle(spark, folder), REPORT_TARGET_MINUTES)


def sla_attainment_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Attainment for every row of the target table, the attainment curve."""
    return sla.sla_attainment_by_target(_cycle(spark, folder), tables.sla_targets(spark, folder))


def sla_attainment_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly attainment of the 1,440-minute target by completion week."""
    return sla.sla_attainment_weekly(_cycle(spark, folder), REPORT_TARGET_MINUTES)


def sla_breach_open_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, the open cards whose age already exceeds it."""
    return sla.sla_breach_open_cards(core.open_creations(_events(spark, folder)), tables.sla_targets(spark, folder))


# Log hygiene


def lifecycle_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the vocabulary or the created, moved, done order, one row per broken rule."""
    return audit.lifecycle_audit(_events(spark, folder))


def duplicate_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Event ids on several rows: harmless exact repeats versus conflicting reuse."""
    return audit.duplicate_event_ids(_events(spark, folder))


def card_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with several creations or completions and their cycle-pairing fan-out."""
    return audit.card_id_reuse(_events(spark, folder))


def event_volume_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per day and exact event type, with rows lacking a card id."""
    return audit.event_volume_daily(_events(spark, folder))


def event_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history without exact repeated rows as a new Parquet table; return it."""
    return jobs.compaction_job(spark, _events(spark, folder), f"{run_dir(spark, 'compacted_log')}/events")


# Forecasts and sketches


def throughput_forecast_how_many(spark: SparkSession, folder: str) -> DataFrame:
    """Monte Carlo: completions in the next 14 days at 50, 85 and 95 percent confidence."""
    return forecast.how_many(throughput_daily(spark, folder), horizon_days=14)


def completion_date_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monte Carlo: days needed for 500 more completions at 50, 85 and 95 percent confidence."""
    return forecast.when_done(throughput_daily(spark, folder), items=500)


def approx_active_cards_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Events and approximate distinct cards per day from HLL sketches."""
    return activity.approx_active_cards_daily(_events(spark, folder))


# Reports


def flow_report(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row flow report straight from the history, with the 1,440-minute target."""
    events = _events(spark, folder)
    return report.build_report(
        core.cycle_times(events), core.throughput(events), core.wip_timeline(events), REPORT_TARGET_MINUTES
    )


def metrics_snapshot_write(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the cycle-time and WIP snapshot folders from the history; return the stored cycle rows."""
    out = run_dir(spark, "metrics")
    return jobs.snapshot_job(spark, _events(spark, folder), out)


# Board feed


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return tables.board_feed(spark, folder)


def feed_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw topic record decoded into the six typed event columns; bad records give nulls."""
    return feed.decode_feed(_feed(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed into usable events and quarantined records; return the quarantine."""
    out = run_dir(spark, "feed_split")
    feed.split_feed(_feed(spark, folder), f"{out}/events", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def feed_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose message key differs from the card id in their payload."""
    return feed.key_mismatches(_feed(spark, folder))


def feed_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: repeated, conflicting and out-of-order offsets."""
    return feed.offset_audit(_feed(spark, folder))


def feed_schema_census(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level JSON keys seen in the payloads, with null and non-string counts."""
    return feed.schema_census(_feed(spark, folder))


def feed_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing batch: how late events arrive against their event time."""
    return feed.arrival_lag(_feed(spark, folder))


def history_append_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the decoded feed into a copy of the history, adding only rows it does not hold."""
    log_path = f"{run_dir(spark, 'event_log')}/events"
    return jobs.append_new_events(spark, _events(spark, folder), feed_decode(spark, folder), log_path)


def combined_cycle_times(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle times over the merged history and feed, so cards crossing the two are paired."""
    return core.cycle_times(history_append_feed(spark, folder))


def card_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest status per card over history and decoded feed, computed in one aggregate."""
    merged = _events(spark, folder).unionByName(feed_decode(spark, folder))
    return jobs.card_state(merged)


def event_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the history as keyed records and write them to a record folder; return the records."""
    out = f"{run_dir(spark, 'published')}/records"
    codec.encode_events(_events(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Runs of cards, on the trusted log


def trusted_event_log(spark: SparkSession, folder: str) -> DataFrame:
    """History and feed as one log: texts cleaned, redeliveries merged, unusable events quarantined with a reason."""
    out = run_dir(spark, "trusted_log")
    jobs.trusted_log_job(_events(spark, folder).unionByName(feed_decode(spark, folder)), out)
    return spark.read.parquet(f"{out}/events")


def card_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run of a card, so that reused ids, repeats and reopened cards do not distort cycle times."""
    return runs.card_runs(trusted_event_log(spark, folder))


def _stored_runs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, Column]:
    """The trusted log, its runs as a written table, since reports read them several times, and the latest event time."""
    log = trusted_event_log(spark, folder)
    path = f"{run_dir(spark, 'card_runs')}/runs"
    runs.card_runs(log).write.mode("errorifexists").parquet(path)
    return log, spark.read.parquet(path), core.latest_event_time(log)


def open_card_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """For every open card the total cycle time to expect at 50 and 85 percent, given the age it has reached."""
    _, stored, as_of = _stored_runs(spark, folder)
    return runs.open_card_forecast(stored, as_of)


def cycle_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cards still unfinished at each age in hours, open cards counted too."""
    _, stored, as_of = _stored_runs(spark, folder)
    return runs.cycle_time_survival(stored, as_of)


def team_flow_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per board and month: demand, delivery, work left open and cycle-time percentiles."""
    _, stored, as_of = _stored_runs(spark, folder)
    return runs.team_flow_scorecard(stored, as_of)
