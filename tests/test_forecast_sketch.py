"""Forecasts against the exact distribution, sketches against exact counts."""

import math
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from helpers import events

from flowmetrics.operators import activity, cycle, forecast


def _daily(spark, counts):
    base = dt.datetime(2025, 1, 1)
    rows = [(base + dt.timedelta(days=i), base + dt.timedelta(days=i + 1), c) for i, c in enumerate(counts) if c]
    return spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, completed bigint")


def _exact_pmf(samples, draws, cap=None):
    vals, cnt = np.unique(np.array(samples), return_counts=True)
    one = np.zeros(int(vals.max()) + 1)
    one[vals] = cnt / cnt.sum()
    dist = np.array([1.0])
    out = []
    for _ in range(draws):
        dist = np.convolve(dist, one)
        if cap is not None and len(dist) > cap + 1:
            dist = np.concatenate([dist[:cap], [dist[cap:].sum()]])
        out.append(dist)
    return out


def test_how_many_within_tolerance(spark):
    counts = [3, 0, 5, 7, 1, 0, 4, 9, 2, 6, 0, 3, 8, 5, 1, 2]
    got = {r.confidence: r.items for r in forecast.how_many(_daily(spark, counts), 14, trials=50_000).collect()}
    dist = _exact_pmf(counts, 14)[-1]
    tail = np.cumsum(dist[::-1])[::-1]  # P(S >= k)
    for c, k in got.items():
        exact = max(k for k in range(len(tail)) if tail[k] >= c)
        assert k == exact or abs(tail[k] - c) <= 0.01


def test_when_done_within_tolerance(spark):
    counts = [3, 0, 5, 7, 1, 0, 4, 9, 2, 6]
    got = {r.confidence: r.days for r in forecast.when_done(_daily(spark, counts), 60, trials=50_000).collect()}
    reach = [d[60:].sum() for d in _exact_pmf(counts, 80, cap=60)]
    for c, days in got.items():
        exact = 1 + next(i for i, p in enumerate(reach) if p >= c)
        assert days == exact or abs(reach[days - 1] - c) <= 0.01


def test_when_done_without_positive_samples(spark):
    rows = forecast.when_done(_daily(spark, [0, 0]), 10).collect()
    assert rows == [] or all(r.days is None for r in rows)


def test_active_cards_sketch(spark):
    rows = [(f"e{i}", "card_moved", f"C{i % 90}", "todo", "doing", dt.datetime(2025, 1, 1, i % 24)) for i in range(900)]
    rows += [(f"f{i}", "card_moved", f"D{i}", "todo", "doing", dt.datetime(2025, 1, 2, i % 24)) for i in range(20000)]
    got = {r.day_start.day: (r.events, r.active_cards) for r in activity.approx_active_cards_daily(events(spark, rows)).collect()}
    assert got[1] == (900, 90)
    assert got[2][0] == 20000 and abs(got[2][1] - 20000) <= 0.05 * 20000


def test_weekly_sketch_percentiles_rank_error(spark):
    rng = np.random.default_rng(7)
    vals = rng.lognormal(6, 1, 20000).round(3)
    rows = [(f"c{i}", dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3), float(v)) for i, v in enumerate(vals)]
    cyc = spark.createDataFrame(rows, "card_id string, created_at timestamp, done_at timestamp, cycle_minutes double")
    (r,) = cycle.approx_cycle_percentiles_weekly(cyc).collect()
    srt = np.sort(vals)
    n = len(srt)
    for p, got in ((0.5, r.median_minutes), (0.85, r.p85_minutes), (0.95, r.p95_minutes)):
        exact_rank = int(np.ceil(p * n)) - 1
        rounded = np.array([float(Decimal(repr(float(v))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) for v in srt])
        ranks = np.nonzero(np.abs(rounded - got) < 1e-9)[0]
        assert ranks.size and np.min(np.abs(ranks - exact_rank)) <= 0.01 * n


def test_sketch_rollups_match_exact_counts(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2025, 1, 2)
    rows = []
    for i in range(6000):
        done = base + dt.timedelta(days=int(i % 35))
        rows.append((f"c{i % 2500}", "card_moved", f"c{i % 2500}", "todo", "doing", done))
    ev = events(spark, rows)
    day_sk = activity.daily_card_sketches(ev)
    (r,) = activity.active_cards_between(day_sk, base, base + dt.timedelta(days=35)).collect()
    assert r.events == 6000 and abs(r.active_cards - 2500) <= 0.05 * 2500
    vals = rng.lognormal(6, 1, 6000).round(2)
    cyc = spark.createDataFrame(
        [(f"c{i}", base, base + dt.timedelta(days=int(i % 35)), float(v)) for i, v in enumerate(vals)],
        "card_id string, created_at timestamp, done_at timestamp, cycle_minutes double",
    )
    sk = cycle.weekly_cycle_sketches(cyc)
    (w,) = cycle.rollup_cycle_percentiles(sk, dt.datetime(2024, 12, 1), dt.datetime(2025, 3, 1)).collect()
    assert w.cards == 6000
    srt = np.sort(vals)
    for p, got in ((0.5, w.median_minutes), (0.95, w.p95_minutes)):
        rounded = np.array([float(Decimal(repr(float(v))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) for v in srt])
        ranks = np.nonzero(np.abs(rounded - got) < 1e-9)[0]
        assert ranks.size and np.min(np.abs(ranks - (int(np.ceil(p * 6000)) - 1))) <= 60


def test_when_done_with_one_huge_day_in_a_long_quiet_log(spark):
    got = {r.confidence: r.days for r in forecast.when_done(_daily(spark, [1] + [0] * 4998 + [1_000_000]), 500, trials=20_000).collect()}
    # Half of the busy days are the huge one, so it comes about once in 5,000 days.
    for confidence, days in got.items():
        assert abs(days - math.log(1 - confidence) / math.log(1 - 1 / 5000)) < 0.06 * days
