"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant runs over views named after the input tables (``card_events``,
``board_feed``, ``sla_targets``) and is compared with the Spark query in the
tests. Times are bucketed with epoch arithmetic so windows align to
1970-01-01 UTC exactly as Spark's ``window`` does.
"""

# Completions per epoch-aligned window of N seconds.
_THROUGHPUT = """
SELECT to_timestamp(floor(epoch_us(ts) / {us}) * {s}) AS window_start,
       to_timestamp(floor(epoch_us(ts) / {us}) * {s} + {s}) AS window_end,
       count(*)::BIGINT AS completed
FROM card_events WHERE event_type = 'card_done' AND ts IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_THROUGHPUT = _THROUGHPUT.format(us=3_600_000_000, s=3600)
DAILY_THROUGHPUT = _THROUGHPUT.format(us=86_400_000_000, s=86400)
WEEKLY_THROUGHPUT = _THROUGHPUT.format(us=604_800_000_000, s=604800)

DAILY_THROUGHPUT_BY_BOARD = r"""
SELECT to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS window_start,
       CASE WHEN regexp_full_match(card_id, '([A-Z]+)-([0-9]+)') THEN regexp_extract(card_id, '^([A-Z]+)-', 1) END
         AS board,
       count(*)::BIGINT AS completed
FROM card_events WHERE event_type = 'card_done' AND ts IS NOT NULL
GROUP BY 1, 2
"""

CYCLE_ROWS = """
SELECT c.card_id, c.ts AS created_at, d.ts AS done_at,
       (floor(epoch_us(d.ts) / 1000000) - floor(epoch_us(c.ts) / 1000000)) / 60.0 AS cycle_minutes
FROM card_events c JOIN card_events d ON c.card_id = d.card_id
WHERE c.event_type = 'card_created' AND d.event_type = 'card_done'
"""

OPEN_CREATIONS = """
SELECT c.card_id, c.ts AS created_at, (SELECT max(ts) FROM card_events) AS as_of,
       (floor(epoch_us((SELECT max(ts) FROM card_events)) / 1000000) - floor(epoch_us(c.ts) / 1000000)) / 60.0
         AS age_minutes
FROM card_events c
WHERE c.event_type = 'card_created'
  AND NOT EXISTS (SELECT 1 FROM card_events d WHERE d.event_type = 'card_done' AND d.card_id = c.card_id)
"""

AGING_WIP = OPEN_CREATIONS + " ORDER BY age_minutes DESC NULLS LAST, card_id ASC NULLS FIRST"

_WIP = """
WITH c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / {us}) * {s}) AS window_start,
         count(*) FILTER (WHERE to_status = 'doing')::BIGINT AS entered,
         count(*) FILTER (WHERE to_status = 'done')::BIGINT AS completed
  FROM card_events WHERE to_status IN ('doing', 'done') AND ts IS NOT NULL GROUP BY 1)
SELECT window_start, entered, completed, entered - completed AS net,
       sum(entered - completed) OVER (ORDER BY window_start ROWS UNBOUNDED PRECEDING)::BIGINT AS wip
FROM c ORDER BY window_start
"""

HOURLY_WIP_TIMELINE = _WIP.format(us=3_600_000_000, s=3600)
DAILY_WIP_TIMELINE = _WIP.format(us=86_400_000_000, s=86400)

LIFECYCLE_AUDIT = """
WITH base AS (SELECT * FROM card_events),
rules AS (
  SELECT card_id, event_id, 'unknown_type' AS violation FROM base
   WHERE event_type IS NULL OR event_type NOT IN ('card_created', 'card_moved', 'card_done')
  UNION ALL
  SELECT card_id, event_id, 'unknown_status' FROM base
   WHERE to_status IS NULL OR to_status NOT IN ('todo', 'doing', 'done')
  UNION ALL
  SELECT card_id, event_id, 'illegal_transition' FROM base
   WHERE NOT coalesce((event_type = 'card_created' AND from_status IS NULL AND to_status = 'todo')
                   OR (event_type = 'card_moved' AND from_status = 'todo' AND to_status = 'doing')
                   OR (event_type = 'card_done' AND from_status = 'doing' AND to_status = 'done'), false)
  UNION ALL
  SELECT card_id, event_id, 'broken_chain' FROM (
    SELECT card_id, event_id, from_status,
           lag(to_status) OVER (PARTITION BY card_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST,
                                from_status NULLS FIRST, to_status NULLS FIRST) AS prev_to
    FROM base WHERE card_id IS NOT NULL) s
   WHERE from_status IS DISTINCT FROM prev_to)
SELECT * FROM rules
"""

CYCLE_TIME_SUMMARY_EXACT = f"""
WITH c AS ({CYCLE_ROWS})
SELECT count(*)::BIGINT AS cards,
       round(avg(cycle_minutes), 1) AS avg_minutes,
       round(quantile_disc(cycle_minutes, 0.5), 1) AS median_minutes,
       round(quantile_disc(cycle_minutes, 0.85), 1) AS p85_minutes,
       round(quantile_disc(cycle_minutes, 0.95), 1) AS p95_minutes,
       round(max(cycle_minutes), 1) AS max_minutes
FROM c
"""

SLA_ATTAINMENT_ONE_DAY = f"""
WITH c AS ({CYCLE_ROWS})
SELECT 1440.0::DOUBLE AS target_minutes,
       coalesce(round_even(100.0 * count(*) FILTER (WHERE cycle_minutes <= 1440) / nullif(count(*), 0), 1), 0.0)::DOUBLE
         AS attainment_pct
FROM c
"""

SLA_ATTAINMENT_BY_TARGET = f"""
WITH c AS ({CYCLE_ROWS}), n AS (SELECT count(*) AS total FROM c)
SELECT t.target_id, t.target_minutes, t.label,
       CASE WHEN t.target_minutes IS NULL THEN NULL ELSE
         coalesce(round_even(100.0 * (SELECT count(*) FROM c WHERE c.cycle_minutes <= t.target_minutes)
                             / nullif((SELECT total FROM n), 0), 1), 0.0) END::DOUBLE AS attainment_pct
FROM sla_targets t
"""

TOP_SLOWEST_CARDS = f"""
WITH c AS ({CYCLE_ROWS})
SELECT card_id, cycle_minutes FROM c ORDER BY cycle_minutes DESC NULLS LAST, card_id LIMIT 5
"""

THROUGHPUT_TOTAL = f"SELECT coalesce(sum(completed), 0)::BIGINT AS total_completed FROM ({HOURLY_THROUGHPUT}) t"

LATEST_WIP = f"SELECT coalesce(arg_max(wip, window_start), 0)::BIGINT AS current_wip FROM ({HOURLY_WIP_TIMELINE}) t"

CYCLE_TIME_HISTOGRAM = f"""
WITH c AS ({CYCLE_ROWS})
SELECT floor(cycle_minutes / 60)::BIGINT AS bin_hours, count(*)::BIGINT AS cards FROM c GROUP BY 1
"""

CYCLE_TIME_PERCENTILES_WEEKLY = f"""
WITH c AS ({CYCLE_ROWS})
SELECT to_timestamp(floor(epoch_us(done_at) / 604800000000) * 604800) AS week_start,
       count(*)::BIGINT AS cards,
       round(quantile_disc(cycle_minutes, 0.5), 1) AS median_minutes,
       round(quantile_disc(cycle_minutes, 0.85), 1) AS p85_minutes,
       round(quantile_disc(cycle_minutes, 0.95), 1) AS p95_minutes
FROM c WHERE done_at IS NOT NULL GROUP BY 1
"""

SLA_ATTAINMENT_WEEKLY = f"""
WITH c AS ({CYCLE_ROWS})
SELECT to_timestamp(floor(epoch_us(done_at) / 604800000000) * 604800) AS week_start,
       count(*)::BIGINT AS cards,
       count(*) FILTER (WHERE cycle_minutes <= 1440)::BIGINT AS within,
       round_even(100.0 * count(*) FILTER (WHERE cycle_minutes <= 1440) / count(*), 1)::DOUBLE AS attainment_pct
FROM c WHERE done_at IS NOT NULL GROUP BY 1
"""

HOURLY_THROUGHPUT_GAPFILLED = f"""
WITH t AS ({HOURLY_THROUGHPUT}),
b AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM t),
s AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS window_start FROM b WHERE lo IS NOT NULL)
SELECT s.window_start, coalesce(t.completed, 0)::BIGINT AS completed
FROM s LEFT JOIN t USING (window_start)
"""

HOURLY_WIP_GAPFILLED = f"""
WITH t AS ({HOURLY_WIP_TIMELINE}),
b AS (SELECT min(window_start) AS lo, max(window_start) AS hi FROM t),
s AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS window_start FROM b WHERE lo IS NOT NULL)
SELECT s.window_start, coalesce(t.entered, 0)::BIGINT AS entered, coalesce(t.completed, 0)::BIGINT AS completed,
       coalesce(t.net, 0)::BIGINT AS net,
       last_value(t.wip IGNORE NULLS) OVER (ORDER BY s.window_start ROWS UNBOUNDED PRECEDING)::BIGINT AS wip
FROM s LEFT JOIN t USING (window_start)
"""

_DAYS = """
SELECT unnest(generate_series(to_timestamp(floor(epoch_us(min(ts)) / 86400000000) * 86400),
                              to_timestamp(floor(epoch_us(max(ts)) / 86400000000) * 86400),
                              INTERVAL 1 DAY)) AS day_start
FROM card_events HAVING min(ts) IS NOT NULL
"""

CUMULATIVE_FLOW_DAILY = f"""
WITH d AS ({_DAYS}), s AS (SELECT unnest(['todo', 'doing', 'done']) AS status)
SELECT d.day_start, s.status,
       (SELECT count(*) FROM card_events e WHERE e.to_status = s.status AND e.ts IS NOT NULL
          AND e.ts < d.day_start + INTERVAL 1 DAY)::BIGINT AS arrivals
FROM d, s
"""

OPEN_CARDS_DAILY = f"""
WITH st AS (SELECT card_id, min(ts) AS start FROM card_events
            WHERE event_type = 'card_created' AND card_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
fi AS (SELECT st.card_id, st.start, min(e.ts) AS finish FROM st
       LEFT JOIN card_events e ON e.card_id = st.card_id AND e.event_type = 'card_done'
                              AND e.ts IS NOT NULL AND e.ts >= st.start
       GROUP BY 1, 2),
d AS ({_DAYS})
SELECT d.day_start,
       (SELECT count(*) FROM fi WHERE fi.start < d.day_start + INTERVAL 1 DAY
          AND (fi.finish IS NULL OR fi.finish >= d.day_start + INTERVAL 1 DAY))::BIGINT AS open_cards
FROM d
"""

ARRIVALS_VS_DEPARTURES_DAILY = """
WITH c AS (
  SELECT to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS day_start,
         count(*) FILTER (WHERE event_type = 'card_created')::BIGINT AS created,
         count(*) FILTER (WHERE event_type = 'card_done')::BIGINT AS completed
  FROM card_events WHERE ts IS NOT NULL AND event_type IN ('card_created', 'card_done') GROUP BY 1)
SELECT day_start, created, completed, created - completed AS net,
       sum(created - completed) OVER (ORDER BY day_start ROWS UNBOUNDED PRECEDING)::BIGINT AS backlog
FROM c
"""

STATUS_INTERVALS = """
SELECT card_id, to_status AS status, ts AS valid_from,
       lead(ts) OVER (PARTITION BY card_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST,
                      from_status NULLS FIRST, to_status NULLS FIRST) AS valid_to
FROM card_events WHERE card_id IS NOT NULL AND ts IS NOT NULL
"""

TIME_IN_STATUS = f"""
WITH iv AS ({STATUS_INTERVALS})
SELECT card_id, status,
       sum((epoch_us(coalesce(valid_to, (SELECT max(ts) FROM card_events))) - epoch_us(valid_from)) / 60000000.0)
         AS minutes,
       count(*)::BIGINT AS intervals
FROM iv GROUP BY 1, 2
"""

FLOW_EFFICIENCY = f"""
WITH iv AS ({STATUS_INTERVALS}),
m AS (SELECT card_id, status, (epoch_us(valid_to) - epoch_us(valid_from)) / 60000000.0 AS mins
      FROM iv WHERE valid_to IS NOT NULL),
agg AS (SELECT card_id, coalesce(sum(mins) FILTER (WHERE status = 'doing'), 0.0) AS active_minutes,
               sum(mins) AS elapsed_minutes FROM m GROUP BY 1)
SELECT card_id, active_minutes, elapsed_minutes,
       CASE WHEN elapsed_minutes = 0 THEN NULL ELSE 100.0 * active_minutes / elapsed_minutes END AS efficiency_pct
FROM agg WHERE card_id IN (SELECT card_id FROM card_events WHERE event_type = 'card_done' AND card_id IS NOT NULL)
"""

STATUS_TRANSITION_COUNTS = """
SELECT event_type, from_status, to_status, count(*)::BIGINT AS events FROM card_events GROUP BY 1, 2, 3
"""

AGING_WIP_BY_STATUS = f"""
WITH o AS (SELECT DISTINCT card_id FROM ({OPEN_CREATIONS}) a WHERE card_id IS NOT NULL),
r AS (SELECT card_id, to_status, ts, row_number() OVER (PARTITION BY card_id ORDER BY ts DESC NULLS LAST,
        event_id DESC NULLS LAST, from_status DESC NULLS LAST, to_status DESC NULLS LAST) AS rn
      FROM card_events WHERE card_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT card_id, min(ts) AS created FROM card_events WHERE event_type = 'card_created'
      AND card_id IS NOT NULL GROUP BY 1),
a AS (SELECT max(ts) AS as_of FROM card_events)
SELECT r.card_id, r.to_status AS status, r.ts AS since,
       (floor(epoch_us(a.as_of) / 1000000) - floor(epoch_us(r.ts) / 1000000)) / 60.0 AS status_age_minutes,
       (floor(epoch_us(a.as_of) / 1000000) - floor(epoch_us(c.created) / 1000000)) / 60.0 AS age_minutes
FROM r JOIN o USING (card_id) LEFT JOIN c USING (card_id), a WHERE r.rn = 1
"""

AGING_WIP_OVER_P85 = f"""
WITH t AS (SELECT quantile_disc(cycle_minutes, 0.85) AS thr FROM ({CYCLE_ROWS}) c)
SELECT a.card_id, a.created_at, a.age_minutes, t.thr AS threshold_minutes
FROM ({OPEN_CREATIONS}) a, t WHERE a.age_minutes > t.thr
ORDER BY a.age_minutes DESC, a.card_id
"""

SLA_BREACH_OPEN_CARDS = f"""
SELECT t.target_id, a.card_id, a.age_minutes
FROM ({OPEN_CREATIONS}) a JOIN sla_targets t ON a.age_minutes > t.target_minutes
"""

REOPENED_CARDS = """
SELECT card_id, count(*) FILTER (WHERE from_status = 'done')::BIGINT AS reopens,
       count(*) FILTER (WHERE event_type = 'card_done')::BIGINT AS completions,
       min(ts) FILTER (WHERE from_status = 'done') AS first_reopen
FROM card_events WHERE card_id IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE from_status = 'done') > 0
"""

BACKFLOW_DAILY = """
WITH r AS (SELECT *, list_position(['todo', 'doing', 'done'], from_status) AS a,
                  list_position(['todo', 'doing', 'done'], to_status) AS b FROM card_events)
SELECT to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS day_start, from_status, to_status,
       count(*)::BIGINT AS moves
FROM r WHERE a IS NOT NULL AND b IS NOT NULL AND b < a AND ts IS NOT NULL GROUP BY 1, 2, 3
"""

DUPLICATE_EVENT_IDS = """
WITH d AS (SELECT event_id, count(*) AS n FROM card_events WHERE event_id IS NOT NULL
           GROUP BY event_id, event_type, card_id, from_status, to_status, ts)
SELECT event_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS variants, count(*) > 1 AS conflicting
FROM d GROUP BY 1 HAVING sum(n) > 1
"""

CARD_ID_REUSE = """
SELECT card_id, count(*) FILTER (WHERE event_type = 'card_created')::BIGINT AS creations,
       count(*) FILTER (WHERE event_type = 'card_done')::BIGINT AS completions,
       (count(*) FILTER (WHERE event_type = 'card_created') * count(*) FILTER (WHERE event_type = 'card_done'))::BIGINT
         AS cycle_rows
FROM card_events WHERE card_id IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE event_type = 'card_created') > 1 OR count(*) FILTER (WHERE event_type = 'card_done') > 1
"""

EVENT_VOLUME_DAILY = """
SELECT to_timestamp(floor(epoch_us(ts) / 86400000000) * 86400) AS day_start, event_type,
       count(*)::BIGINT AS events, count(*) FILTER (WHERE card_id IS NULL)::BIGINT AS null_card
FROM card_events GROUP BY 1, 2
"""

DISTINCT_EVENTS = "SELECT DISTINCT event_id, event_type, card_id, from_status, to_status, ts FROM card_events"

ROLLING_P85_CYCLE_TIME = f"""
WITH c AS (SELECT * FROM ({CYCLE_ROWS}) x WHERE done_at IS NOT NULL AND cycle_minutes IS NOT NULL),
d AS (SELECT unnest(generate_series(to_timestamp(floor(epoch_us(min(done_at)) / 86400000000) * 86400),
                                    to_timestamp(floor(epoch_us(max(done_at)) / 86400000000) * 86400),
                                    INTERVAL 1 DAY)) AS day_start FROM c HAVING count(*) > 0)
SELECT d.day_start, count(c.cycle_minutes)::BIGINT AS cards, quantile_disc(c.cycle_minutes, 0.85) AS p85_minutes
FROM d LEFT JOIN c ON c.done_at >= d.day_start - INTERVAL 29 DAY AND c.done_at < d.day_start + INTERVAL 1 DAY
GROUP BY 1
"""

LITTLES_LAW_WEEKLY = f"""
WITH g AS ({HOURLY_WIP_GAPFILLED}),
w AS (SELECT to_timestamp(floor(epoch_us(window_start) / 604800000000) * 604800) AS week_start, avg(wip) AS avg_wip
      FROM g GROUP BY 1),
t AS (SELECT to_timestamp(floor(epoch_us(window_start) / 604800000000) * 604800) AS week_start,
             sum(completed) AS completed FROM ({HOURLY_THROUGHPUT}) h GROUP BY 1),
c AS (SELECT to_timestamp(floor(epoch_us(done_at) / 604800000000) * 604800) AS week_start,
             avg(cycle_minutes) AS avg_cycle_minutes FROM ({CYCLE_ROWS}) x WHERE done_at IS NOT NULL GROUP BY 1)
SELECT w.week_start, w.avg_wip, coalesce(t.completed, 0)::BIGINT AS completed, c.avg_cycle_minutes,
       coalesce(t.completed, 0) / 7.0 AS throughput_per_day,
       coalesce(t.completed, 0) / 7.0 * c.avg_cycle_minutes / 1440.0 AS implied_wip
FROM w LEFT JOIN t USING (week_start) LEFT JOIN c USING (week_start)
"""

# The board feed. A payload is usable JSON when it is a JSON object.
DECODED_FEED_ROWS = r"""
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
  FROM board_feed),
t AS (
  SELECT *, j ->> 'ts' AS ts_text,
         regexp_extract(j ->> 'ts',
           '^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?$',
           ['d', 'c', 'f', 'o']) AS m
  FROM p)
SELECT *, j ->> 'event_id' AS event_id, j ->> 'event_type' AS event_type, j ->> 'card_id' AS card_id,
       j ->> 'from_status' AS from_status, j ->> 'to_status' AS to_status,
       CASE WHEN m.d <> '' THEN try_strptime(
         m.d || 'T' || coalesce(nullif(m.c, ''), '00:00:00') || '.' || rpad(m.f, 6, '0')
             || CASE WHEN m.o IN ('', 'Z') THEN '+00:00' ELSE m.o END,
         '%Y-%m-%dT%H:%M:%S.%f%z') END AS ts
FROM t
"""

FEED_DECODE = f"SELECT event_id, event_type, card_id, from_status, to_status, ts FROM ({DECODED_FEED_ROWS}) x"

FEED_KEY_MISMATCH = f"""
SELECT DISTINCT feed_partition, feed_offset, record_key, card_id
FROM ({DECODED_FEED_ROWS}) x WHERE j IS NOT NULL AND record_key IS DISTINCT FROM card_id
"""

FEED_QUARANTINE = f"""
SELECT DISTINCT feed_partition, feed_offset, payload,
       CASE WHEN j IS NULL THEN 'unreadable' ELSE 'bad_ts' END AS reason
FROM ({DECODED_FEED_ROWS}) x WHERE j IS NULL OR ts IS NULL
"""

FEED_ARRIVAL_LAG = f"""
SELECT landing_batch, count(*)::BIGINT AS records, count(ts)::BIGINT AS timed,
       count(*) FILTER (WHERE (epoch_us(appended_at) - epoch_us(ts)) / 1e6 > 600)::BIGINT AS late,
       max((epoch_us(appended_at) - epoch_us(ts)) / 1e6) AS max_lag_seconds,
       min((epoch_us(appended_at) - epoch_us(ts)) / 1e6) AS min_lag_seconds
FROM ({DECODED_FEED_ROWS}) x GROUP BY 1
"""

FEED_OFFSET_AUDIT = """
WITH o AS (SELECT feed_partition, feed_offset, count(*) AS n,
                  count(DISTINCT row(record_key, payload, appended_at, landing_batch)) AS v,
                  min(appended_at) AS landed
           FROM board_feed GROUP BY 1, 2),
l AS (SELECT *, lag(landed) OVER (PARTITION BY feed_partition ORDER BY feed_offset) AS prev_landed FROM o)
SELECT feed_partition, sum(n)::BIGINT AS records, count(*)::BIGINT AS distinct_offsets,
       (sum(n) - count(*))::BIGINT AS repeated, min(feed_offset) AS min_offset, max(feed_offset) AS max_offset,
       count(*) FILTER (WHERE landed < prev_landed)::BIGINT AS out_of_order, count(*) FILTER (WHERE v > 1)::BIGINT AS conflicting
FROM l GROUP BY 1
"""

FEED_SCHEMA_CENSUS = """
WITH o AS (SELECT payload::JSON AS j FROM board_feed WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'),
k AS (SELECT j, unnest(json_keys(j)) AS key_name FROM o),
t AS (SELECT key_name, json_type(j, '$."' || key_name || '"') AS kind FROM k)
SELECT key_name, count(*)::BIGINT AS records, count(*) FILTER (WHERE kind = 'NULL')::BIGINT AS null_values,
       count(*) FILTER (WHERE kind NOT IN ('NULL', 'VARCHAR'))::BIGINT AS non_string
FROM t GROUP BY 1
"""

CARD_CURRENT_STATE = f"""
WITH e AS (SELECT event_id, event_type, card_id, from_status, to_status, ts FROM card_events
           UNION ALL SELECT event_id, event_type, card_id, from_status, to_status, ts FROM ({DECODED_FEED_ROWS}) x),
f AS (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY ts DESC, event_id DESC NULLS LAST,
                                      from_status DESC NULLS LAST, to_status DESC NULLS LAST) AS rn
      FROM e WHERE card_id IS NOT NULL AND ts IS NOT NULL)
SELECT card_id, max(to_status) FILTER (WHERE rn = 1) AS status, max(ts) AS updated_at,
       count(*)::BIGINT AS events, bool_or(coalesce(event_type = 'card_done', false)) AS done
FROM f GROUP BY 1
"""

_MERGED_LOG = f"""
SELECT event_id, event_type, card_id, from_status, to_status, ts FROM card_events
UNION ALL
SELECT event_id, event_type, card_id, from_status, to_status, ts FROM ({DECODED_FEED_ROWS}) x
WHERE NOT (event_id IS NULL AND event_type IS NULL AND card_id IS NULL AND from_status IS NULL
           AND to_status IS NULL AND ts IS NULL)
  AND NOT EXISTS (SELECT 1 FROM card_events h WHERE h.event_id IS NOT DISTINCT FROM x.event_id
      AND h.event_type IS NOT DISTINCT FROM x.event_type AND h.card_id IS NOT DISTINCT FROM x.card_id
      AND h.from_status IS NOT DISTINCT FROM x.from_status AND h.to_status IS NOT DISTINCT FROM x.to_status
      AND h.ts IS NOT DISTINCT FROM x.ts)
"""

MERGED_EVENT_LOG = _MERGED_LOG

COMBINED_CYCLE_ROWS = f"""
WITH m AS ({_MERGED_LOG})
SELECT c.card_id, c.ts AS created_at, d.ts AS done_at,
       (floor(epoch_us(d.ts) / 1000000) - floor(epoch_us(c.ts) / 1000000)) / 60.0 AS cycle_minutes
FROM m c JOIN m d ON c.card_id = d.card_id
WHERE c.event_type = 'card_created' AND d.event_type = 'card_done'
"""

# History and feed with clean texts; a second holds each event once.
_LOW, _UP = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _clean(column: str, upper: bool = False) -> str:
    a, b = (_LOW, _UP) if upper else (_UP, _LOW)
    return f"nullif(trim(translate({column}, 'о{a}', '{'O' if upper else 'o'}{b}'), ' '), '')"


CLEAN_EVENTS = f"""
SELECT event_id, {_clean('event_type')} AS event_type, {_clean('card_id', True)} AS card_id,
       {_clean('from_status')} AS from_status, {_clean('to_status')} AS to_status, ts
FROM (SELECT event_id, event_type, card_id, from_status, to_status, ts FROM card_events
      UNION ALL SELECT event_id, event_type, card_id, from_status, to_status, ts FROM ({DECODED_FEED_ROWS}) x) e
"""

TRUSTED_EVENTS = f"""
SELECT event_id, event_type, card_id, from_status, to_status, max(ts) AS ts
FROM ({CLEAN_EVENTS}) c
WHERE regexp_full_match(card_id, '[A-Z]+-[0-9]+') AND event_type IS NOT NULL AND ts IS NOT NULL
GROUP BY event_id, event_type, card_id, from_status, to_status, floor(epoch_us(ts) / 1000000)
"""

CARD_RUNS = f"""
WITH t AS ({TRUSTED_EVENTS}),
s AS (SELECT *, max(ts) FILTER (event_type = 'card_created') OVER (PARTITION BY card_id ORDER BY ts) AS created_at FROM t),
d AS (SELECT card_id, created_at, min(ts) FILTER (to_status = 'doing') AS started_at,
             max(ts) FILTER (event_type = 'card_done') AS last_done, max(ts) FILTER (from_status = 'done') AS last_reopen,
             count(*) FILTER (from_status = 'done')::BIGINT AS reopens
      FROM s WHERE card_id NOT IN (SELECT card_id FROM s WHERE created_at IS NULL) GROUP BY ALL),
r AS (SELECT *, CASE WHEN last_reopen > last_done THEN NULL ELSE last_done END AS done_at FROM d)
SELECT card_id, row_number() OVER (PARTITION BY card_id ORDER BY created_at)::BIGINT AS run, created_at, started_at, done_at,
       reopens, (floor(epoch_us(done_at) / 1000000) - floor(epoch_us(created_at) / 1000000)) / 60.0 AS cycle_minutes
FROM r
"""

# Runs, the latest event time, and each card's last run if it is still open.
_RUNS = f"""
WITH runs AS MATERIALIZED ({CARD_RUNS}), latest AS (SELECT max(ts) AS as_of FROM ({TRUSTED_EVENTS}) t),
finished AS (SELECT * FROM runs WHERE done_at IS NOT NULL),
still_open AS (SELECT r.card_id, r.created_at, (floor(epoch_us(as_of) / 1000000) - floor(epoch_us(r.created_at) / 1000000)) / 60.0 AS age_minutes
          FROM runs r, latest WHERE r.done_at IS NULL AND r.run = (SELECT max(run) FROM runs x WHERE x.card_id = r.card_id))
"""

OPEN_CARD_FORECAST = _RUNS + """
SELECT o.card_id, o.created_at, o.age_minutes, count(f.card_id)::BIGINT AS peers,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY f.cycle_minutes) AS p50_minutes,
       percentile_disc(0.85) WITHIN GROUP (ORDER BY f.cycle_minutes) AS p85_minutes
FROM still_open o LEFT JOIN finished f ON f.cycle_minutes > o.age_minutes GROUP BY 1, 2, 3
"""

CYCLE_TIME_SURVIVAL = _RUNS + """,
h AS (SELECT floor(cycle_minutes / 60)::BIGINT AS age_hours, 1 AS done FROM finished
      UNION ALL SELECT floor(age_minutes / 60)::BIGINT, 0 FROM still_open),
g AS (SELECT age_hours, count(*) AS n, sum(done) AS completed FROM h GROUP BY 1),
r AS (SELECT age_hours, sum(n) OVER (ORDER BY age_hours DESC) AS at_risk, completed FROM g)
SELECT age_hours, at_risk::BIGINT AS at_risk, completed::BIGINT AS completed,
       coalesce(exp(sum(ln(nullif(1 - completed / at_risk, 0))) OVER (ORDER BY age_hours)), 1)
         * min(CASE WHEN completed = at_risk THEN 0 ELSE 1 END) OVER (ORDER BY age_hours) AS unfinished_share
FROM r WHERE completed > 0
"""

TEAM_FLOW_SCORECARD = _RUNS + """,
b AS (SELECT *, split_part(card_id, '-', 1) AS board FROM runs),
grid AS (SELECT board, unnest(generate_series(date_trunc('month', min(created_at)), date_trunc('month', (SELECT as_of FROM latest)), INTERVAL 1 MONTH)) AS month_start
         FROM b GROUP BY board)
SELECT g.board, g.month_start, count(*) FILTER (date_trunc('month', created_at) = month_start)::BIGINT AS created,
       count(*) FILTER (date_trunc('month', done_at) = month_start)::BIGINT AS completed,
       count(*) FILTER (created_at < month_start + INTERVAL 1 MONTH AND (done_at IS NULL OR done_at >= month_start + INTERVAL 1 MONTH))::BIGINT AS open_at_end,
       percentile_disc(0.5) WITHIN GROUP (ORDER BY cycle_minutes) FILTER (date_trunc('month', done_at) = month_start) AS median_minutes,
       percentile_disc(0.85) WITHIN GROUP (ORDER BY cycle_minutes) FILTER (date_trunc('month', done_at) = month_start) AS p85_minutes
FROM grid g JOIN b USING (board) GROUP BY 1, 2
"""
