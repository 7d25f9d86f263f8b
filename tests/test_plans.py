"""Plan checks on a stored event table: pushdown, pruning, no Python in the plan, no join where none is needed."""

import pytest
from oracle import data_dir

from flowmetrics.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_throughput_pushes_filter_and_prunes_columns(spark):
    plan = _plan(q.throughput_hourly(spark, data_dir("sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert {"IsNotNull(event_type)", "IsNotNull(ts)", "EqualTo(event_type,card_done)"} <= set(pushed.split(", "))
    assert "ReadSchema: struct<event_type:string,ts:timestamp>" in plan


def test_wip_timeline_has_no_join(spark):
    plan = _plan(q.wip_timeline(spark, data_dir("sf0.001")))
    assert "Join" not in plan
    assert "In(to_status, [doing,done])" in plan


@pytest.mark.parametrize(
    "name",
    ["cycle_times", "aging_wip", "lifecycle_audit", "status_intervals", "flow_report", "feed_decode",
     "sla_attainment_by_target", "throughput_forecast_how_many", "open_cards_daily", "approx_active_cards_daily"],
)
def test_no_python_udf_in_plan(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_cycle_times_reads_three_columns(spark):
    plan = _plan(q.cycle_times(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<event_type:string,card_id:string,ts:timestamp>" in plan


READ_ONLY = [
    "throughput_hourly", "throughput_by_board_daily", "throughput_hourly_gapfilled", "throughput_total",
    "cycle_times", "cycle_time_summary", "cycle_time_summary_exact", "cycle_time_histogram",
    "cycle_time_percentiles_weekly", "approx_cycle_percentiles_weekly", "rolling_p85_cycle_time",
    "top_slowest_cards", "aging_wip", "wip_timeline", "wip_timeline_gapfilled", "latest_wip",
    "open_cards_daily", "cumulative_flow_daily", "arrivals_vs_departures_daily", "littles_law_weekly",
    "aging_wip_by_status", "aging_wip_over_p85", "status_intervals", "time_in_status", "flow_efficiency",
    "status_transition_counts", "reopened_cards", "backflow_daily", "sla_attainment", "sla_attainment_by_target",
    "sla_attainment_weekly", "sla_breach_open_cards", "lifecycle_audit", "duplicate_event_ids", "card_id_reuse",
    "event_volume_daily", "throughput_forecast_how_many", "approx_active_cards_daily", "flow_report",
    "feed_decode", "feed_key_mismatch", "feed_offset_audit", "feed_schema_census", "feed_arrival_lag",
    "card_current_state",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cross_join_when_nothing_is_broadcast(spark, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(q, name)(spark, data_dir("sf0.001"))
        plans = [df._jdf.queryExecution().executedPlan().toString()]
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for plan in plans:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "Join Cross" not in plan


@pytest.mark.parametrize(
    "name,schema",
    [
        ("feed_decode", "struct<payload:string>"),
        ("feed_arrival_lag", "struct<payload:string,appended_at:timestamp,landing_batch:bigint>"),
        ("wip_timeline", "struct<to_status:string,ts:timestamp>"),
    ],
)
def test_scans_read_only_needed_columns(spark, name, schema):
    assert f"ReadSchema: {schema}" in _plan(getattr(q, name)(spark, data_dir("sf0.001")))
