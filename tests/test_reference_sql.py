"""Each named batch query equals its DuckDB reference SQL on the sf0.01 tables."""

import pytest
from oracle import data_dir, duck, rows_of_spark, rows_of_sql, same_rows

from flowmetrics.plans import queries as q
from flowmetrics.plans import reference_sql as r

PAIRS = {
    "throughput_hourly": (q.throughput_hourly, r.HOURLY_THROUGHPUT),
    "throughput_daily": (q.throughput_daily, r.DAILY_THROUGHPUT),
    "throughput_weekly": (q.throughput_weekly, r.WEEKLY_THROUGHPUT),
    "throughput_hourly_gapfilled": (q.throughput_hourly_gapfilled, r.HOURLY_THROUGHPUT_GAPFILLED),
    "throughput_total": (q.throughput_total, r.THROUGHPUT_TOTAL),
    "throughput_by_board_daily": (q.throughput_by_board_daily, r.DAILY_THROUGHPUT_BY_BOARD),
    "cycle_times": (q.cycle_times, r.CYCLE_ROWS),
    "cycle_time_summary_exact": (q.cycle_time_summary_exact, r.CYCLE_TIME_SUMMARY_EXACT),
    "cycle_time_histogram": (q.cycle_time_histogram, r.CYCLE_TIME_HISTOGRAM),
    "cycle_time_percentiles_weekly": (q.cycle_time_percentiles_weekly, r.CYCLE_TIME_PERCENTILES_WEEKLY),
    "rolling_p85_cycle_time": (q.rolling_p85_cycle_time, r.ROLLING_P85_CYCLE_TIME),
    "top_slowest_cards": (q.top_slowest_cards, r.TOP_SLOWEST_CARDS),
    "aging_wip": (q.aging_wip, r.AGING_WIP),
    "wip_timeline": (q.wip_timeline, r.HOURLY_WIP_TIMELINE),
    "wip_timeline_daily": (q.wip_timeline_daily, r.DAILY_WIP_TIMELINE),
    "wip_timeline_gapfilled": (q.wip_timeline_gapfilled, r.HOURLY_WIP_GAPFILLED),
    "latest_wip": (q.latest_wip, r.LATEST_WIP),
    "open_cards_daily": (q.open_cards_daily, r.OPEN_CARDS_DAILY),
    "cumulative_flow_daily": (q.cumulative_flow_daily, r.CUMULATIVE_FLOW_DAILY),
    "arrivals_vs_departures_daily": (q.arrivals_vs_departures_daily, r.ARRIVALS_VS_DEPARTURES_DAILY),
    "littles_law_weekly": (q.littles_law_weekly, r.LITTLES_LAW_WEEKLY),
    "aging_wip_by_status": (q.aging_wip_by_status, r.AGING_WIP_BY_STATUS),
    "aging_wip_over_p85": (q.aging_wip_over_p85, r.AGING_WIP_OVER_P85),
    "status_intervals": (q.status_intervals, r.STATUS_INTERVALS),
    "time_in_status": (q.time_in_status, r.TIME_IN_STATUS),
    "flow_efficiency": (q.flow_efficiency, r.FLOW_EFFICIENCY),
    "status_transition_counts": (q.status_transition_counts, r.STATUS_TRANSITION_COUNTS),
    "reopened_cards": (q.reopened_cards, r.REOPENED_CARDS),
    "backflow_daily": (q.backflow_daily, r.BACKFLOW_DAILY),
    "sla_attainment": (q.sla_attainment, r.SLA_ATTAINMENT_ONE_DAY),
    "sla_attainment_by_target": (q.sla_attainment_by_target, r.SLA_ATTAINMENT_BY_TARGET),
    "sla_attainment_weekly": (q.sla_attainment_weekly, r.SLA_ATTAINMENT_WEEKLY),
    "sla_breach_open_cards": (q.sla_breach_open_cards, r.SLA_BREACH_OPEN_CARDS),
    "lifecycle_audit": (q.lifecycle_audit, r.LIFECYCLE_AUDIT),
    "duplicate_event_ids": (q.duplicate_event_ids, r.DUPLICATE_EVENT_IDS),
    "card_id_reuse": (q.card_id_reuse, r.CARD_ID_REUSE),
    "event_volume_daily": (q.event_volume_daily, r.EVENT_VOLUME_DAILY),
    "event_log_compaction": (q.event_log_compaction, r.DISTINCT_EVENTS),
    "metrics_snapshot_write": (q.metrics_snapshot_write, r.CYCLE_ROWS),
    "feed_decode": (q.feed_decode, r.FEED_DECODE),
    "feed_quarantine": (q.feed_quarantine, r.FEED_QUARANTINE),
    "feed_key_mismatch": (q.feed_key_mismatch, r.FEED_KEY_MISMATCH),
    "feed_offset_audit": (q.feed_offset_audit, r.FEED_OFFSET_AUDIT),
    "feed_schema_census": (q.feed_schema_census, r.FEED_SCHEMA_CENSUS),
    "feed_arrival_lag": (q.feed_arrival_lag, r.FEED_ARRIVAL_LAG),
    "history_append_feed": (q.history_append_feed, r.MERGED_EVENT_LOG),
    "combined_cycle_times": (q.combined_cycle_times, r.COMBINED_CYCLE_ROWS),
    "card_current_state": (q.card_current_state, r.CARD_CURRENT_STATE),
    "trusted_event_log": (q.trusted_event_log, r.TRUSTED_EVENTS),
    "card_runs": (q.card_runs, r.CARD_RUNS),
    "open_card_forecast": (q.open_card_forecast, r.OPEN_CARD_FORECAST),
    "cycle_time_survival": (q.cycle_time_survival, r.CYCLE_TIME_SURVIVAL),
    "team_flow_scorecard": (q.team_flow_scorecard, r.TEAM_FLOW_SCORECARD),
}


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, con, name):
    fn, sql = PAIRS[name]
    ok, why = same_rows(rows_of_spark(fn(spark, data_dir("sf0.01"))), rows_of_sql(con, sql))
    assert ok, why


def test_odd_tables_run(spark):
    """The small odd copy (nulls, repeats, repeated keys) runs through every batch query."""
    folder = data_dir("odd")
    for name, (fn, sql) in PAIRS.items():
        ok, why = same_rows(rows_of_spark(fn(spark, folder)), rows_of_sql(duck(folder), sql))
        assert ok, f"{name}: {why}"
