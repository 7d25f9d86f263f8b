"""Approximate queries on the sf0.01 tables stay inside their stated error bounds."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from oracle import data_dir, duck

from flowmetrics.plans import queries as q
from flowmetrics.plans import reference_sql as r


def _half_up(v: float) -> float:
    return float(Decimal(repr(float(v))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def _rank_ok(values, got, p, slack):
    srt = np.sort(np.asarray(values, dtype=float))
    n = len(srt)
    exact = math.ceil(p * n) - 1
    rounded = np.array([_half_up(v) for v in srt])
    ranks = np.nonzero(np.abs(rounded - got) < 1e-9)[0]
    return ranks.size > 0 and np.min(np.abs(ranks - exact)) <= max(1, slack * n)


def test_summary_percentiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    (row,) = q.cycle_time_summary(spark, folder).collect()
    (exact,) = q.cycle_time_summary_exact(spark, folder).collect()
    assert (row.cards, row.avg_minutes, row.max_minutes) == (exact.cards, exact.avg_minutes, exact.max_minutes)
    vals = [v for (v,) in duck(folder).execute(f"SELECT cycle_minutes FROM ({r.CYCLE_ROWS}) c WHERE cycle_minutes IS NOT NULL").fetchall()]
    for p, got in ((0.5, row.median_minutes), (0.85, row.p85_minutes), (0.95, row.p95_minutes)):
        assert _rank_ok(vals, got, p, 0.01)


def test_weekly_sketch_percentiles(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    rows = con.execute(
        f"SELECT to_timestamp(floor(epoch_us(done_at) / 604800000000) * 604800) AS w, cycle_minutes "
        f"FROM ({r.CYCLE_ROWS}) c WHERE done_at IS NOT NULL AND cycle_minutes IS NOT NULL"
    ).fetchall()
    by_week = {}
    for w, v in rows:
        by_week.setdefault(w.replace(tzinfo=None), []).append(v)
    for row in q.approx_cycle_percentiles_weekly(spark, folder).collect():
        vals = by_week[row.week_start]
        for p, got in ((0.5, row.median_minutes), (0.85, row.p85_minutes), (0.95, row.p95_minutes)):
            assert _rank_ok(vals, got, p, 0.01), (row.week_start, p)


def test_active_cards_within_five_percent(spark):
    folder = data_dir("sf0.01")
    exact = dict(
        (d.replace(tzinfo=None), n)
        for d, n in duck(folder).execute(
            "SELECT to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400), count(DISTINCT card_id) "
            "FROM card_events WHERE ts IS NOT NULL AND card_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r.day_start: r.active_cards for r in q.approx_active_cards_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] == n if n <= 100 else abs(got[day] - n) <= 0.05 * n


def _daily_samples(folder):
    rows = duck(folder).execute(f"SELECT window_start, completed FROM ({r.DAILY_THROUGHPUT}) t ORDER BY 1").fetchall()
    first, last = rows[0][0], rows[-1][0]
    days = (last - first).days + 1
    counts = {(d - first).days: c for d, c in rows}
    return [counts.get(i, 0) for i in range(days)]


def _pmf(samples):
    vals, cnt = np.unique(np.array(samples), return_counts=True)
    one = np.zeros(int(vals.max()) + 1)
    one[vals] = cnt / cnt.sum()
    return one


def test_how_many_forecast_against_exact_distribution(spark):
    folder = data_dir("sf0.01")
    one = _pmf(_daily_samples(folder))
    dist = np.array([1.0])
    for _ in range(14):
        dist = np.convolve(dist, one)
    tail = np.cumsum(dist[::-1])[::-1]
    for row in q.throughput_forecast_how_many(spark, folder).collect():
        exact = max(k for k in range(len(tail)) if tail[k] >= row.confidence)
        assert row.items == exact or abs(tail[row.items] - row.confidence) <= 0.01


def test_completion_date_forecast_against_exact_distribution(spark):
    folder = data_dir("sf0.01")
    one = _pmf(_daily_samples(folder))
    dist, reach = np.array([1.0]), []
    for _ in range(200):
        dist = np.convolve(dist, one)
        dist = np.concatenate([dist[:500], [dist[500:].sum()]]) if len(dist) > 501 else dist
        reach.append(dist[500:].sum() if len(dist) > 500 else 0.0)
    for row in q.completion_date_forecast(spark, folder).collect():
        exact = 1 + next(i for i, p in enumerate(reach) if p >= row.confidence)
        assert row.days == exact or abs(reach[row.days - 1] - row.confidence) <= 0.01
