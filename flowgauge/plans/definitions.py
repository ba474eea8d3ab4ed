"""DuckDB common table expressions (CTEs) and SQL fragments shared by the `*_SQL` queries.

All timestamps are timezone-naive UTC, and `s` is a timestamp in whole epoch seconds.
"""

_HISTORY_CTE = """
history AS (
    SELECT * REPLACE (make_timestamp(epoch_us(ts)) AS ts) FROM board_events
)"""

_DECODED_CTES = r"""
objects AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN
                   CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value END END AS body
    FROM topic_records
),
fields AS (
    SELECT partition_no, msg_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, msg_key,
           body IS NOT NULL AS well_formed, body ->> 'event_id' AS event_id,
           body ->> 'event_type' AS event_type, body ->> 'card_id' AS card_id,
           body ->> 'from_status' AS from_status, body ->> 'to_status' AS to_status,
           regexp_extract(body ->> 'ts',
                          '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
                          ['clock', 'zone']) AS ts
    FROM objects
),
decoded AS (
    SELECT * REPLACE (make_timestamp(epoch_us(
        TRY_CAST(ts.clock || coalesce(nullif(ts.zone, ''), 'Z') AS TIMESTAMPTZ))) AS ts)
    FROM fields
)"""

_COMMON_CTES = """
events AS (
    SELECT *, epoch(date_trunc('second', ts))::BIGINT AS s, date_trunc('hour', ts) AS hour,
           ts::DATE AS day, time_bucket(INTERVAL 7 DAY, ts, TIMESTAMP '1970-01-01') AS week
    FROM log
),
newest AS (SELECT max(ts) AS ts, max(s) AS s FROM events),
completions AS (SELECT * FROM events WHERE event_type = 'card_done' AND ts IS NOT NULL),
cycles AS (
    SELECT card_id, c.ts AS created_at, d.ts AS done_at, (d.s - c.s) / 60 AS minutes,
           c.hour AS created_hour, d.day, d.week
    FROM events c JOIN events d USING (card_id)
    WHERE c.event_type = 'card_created' AND d.event_type = 'card_done'
),
board_cycles AS (SELECT * FROM cycles JOIN cards USING (card_id) WHERE minutes IS NOT NULL),
lifecycles AS (
    SELECT card_id, min(s) FILTER (event_type = 'card_created') AS created,
           min(s) FILTER (event_type = 'card_done') AS done
    FROM events WHERE card_id IS NOT NULL GROUP BY ALL HAVING created IS NOT NULL
),
wip_steps AS (
    SELECT *, if(to_status = 'doing', 1, -1) AS step
    FROM events WHERE to_status IN ('doing', 'done') AND ts IS NOT NULL
),
hourly_wip AS (
    SELECT hour AS window_start, count(*) FILTER (step = 1) AS entered,
           count(*) FILTER (step = -1) AS completed, sum(step)::BIGINT AS net,
           (sum(sum(step)) OVER (ORDER BY hour))::BIGINT AS wip
    FROM wip_steps GROUP BY hour
),
ordered AS (
    SELECT *, row_number() OVER w AS n, lag(to_status) OVER w AS previous_status,
           lead(ts) OVER w AS next_ts, lead(s) OVER w AS next_s
    FROM events WHERE card_id IS NOT NULL AND ts IS NOT NULL AND to_status IS NOT NULL
    WINDOW w AS (PARTITION BY card_id ORDER BY ts, event_id NULLS FIRST, to_status)
),
iana_zones AS (
    SELECT name FROM pg_timezone_names()
    WHERE name NOT SIMILAR TO '..T|SystemV/.*' OR name SIMILAR TO '[CEMW]ET|[EHM]ST'
),
zoned_cards AS (
    SELECT card_id, board_id, if(time_zone IN (FROM iana_zones), time_zone, 'UTC') AS zone
    FROM cards LEFT JOIN boards USING (board_id)
)"""

_NEW_EVENTS_CTE = """
new_events AS (
    SELECT * FROM decoded ANTI JOIN history USING (event_id) WHERE event_id IS NOT NULL
)"""

WITH_HISTORY = f"WITH RECURSIVE {_HISTORY_CTE}, log AS (FROM history), {_COMMON_CTES}"
WITH_TOPIC = f"WITH {_DECODED_CTES}, log AS (FROM decoded), {_COMMON_CTES}"
WITH_HISTORY_AND_TOPIC = f"""WITH {_HISTORY_CTE}, {_DECODED_CTES}, {_NEW_EVENTS_CTE},
log AS (
    SELECT *, false AS is_new FROM history
    UNION ALL BY NAME SELECT *, true AS is_new FROM new_events
), {_COMMON_CTES}"""

EVENT_COLUMNS = "event_id, event_type, card_id, from_status, to_status, ts"
HOUR_BOUNDS = "hour AS window_start, hour + INTERVAL 1 HOUR AS window_end"
PERCENTILES = """quantile_disc(minutes, 0.5) AS median_minutes,
       quantile_disc(minutes, 0.85) AS p85_minutes, quantile_disc(minutes, 0.95) AS p95_minutes"""
ROUNDED_SUMMARY = f"""
SELECT cards, round(COLUMNS('_minutes$')::DECIMAL(30, 9), 1)::DOUBLE
FROM (SELECT count(*) AS cards, avg(minutes) AS avg_minutes, {PERCENTILES},
             max(minutes) AS max_minutes
      FROM cycles)"""
