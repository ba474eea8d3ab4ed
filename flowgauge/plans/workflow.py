"""Query plans that analyse how cards move through workflow statuses."""

from pyspark.sql import DataFrame, SparkSession

from flowgauge.operators import occupancy, sketches, statuses
from flowgauge.plans.definitions import WITH_HISTORY
from flowgauge.sources import tables


def cumulative_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cards per board, status and day for a cumulative flow diagram."""
    return occupancy.cumulative_flow(*tables.read_events_and_cards(spark, data_dir))


CUMULATIVE_FLOW_SQL = f"""{WITH_HISTORY}
SELECT board_id, flow_date, to_status AS status, count(*) AS card_count
FROM ordered JOIN cards USING (card_id)
JOIN (SELECT DISTINCT day AS flow_date FROM ordered)
  ON day <= flow_date AND flow_date < coalesce(next_ts::DATE, 'infinity')
GROUP BY ALL
"""


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time cards spend in each status per board, to identify bottlenecks."""
    return statuses.time_in_status(*tables.read_events_and_cards(spark, data_dir))


TIME_IN_STATUS_SQL = f"""{WITH_HISTORY},
stays AS (
    SELECT card_id, to_status AS status,
           (lead(s) OVER (PARTITION BY card_id ORDER BY n) - s) / 60 AS minutes
    FROM ordered WHERE to_status IS DISTINCT FROM previous_status
)
SELECT board_id, status, count(minutes) AS closed_stays, count(*) - count(minutes) AS open_stays,
       coalesce(sum(minutes), 0) AS total_minutes, quantile_disc(minutes, 0.5) AS median_minutes,
       quantile_disc(minutes, 0.85) AS p85_minutes
FROM stays JOIN cards USING (card_id) GROUP BY ALL
"""


def flow_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each finished card's cycle time into waiting and working time."""
    return statuses.flow_efficiency(tables.events(spark, data_dir))


FLOW_EFFICIENCY_SQL = f"""{WITH_HISTORY},
spans AS (
    SELECT card_id, min(s) FILTER (event_type = 'card_created') AS created,
           min(s) FILTER (event_type = 'card_done') AS done
    FROM ordered GROUP BY ALL HAVING done > created
),
parts AS (
    SELECT card_id, to_status, greatest(least(next_s, done) - greatest(s, created), 0) AS held
    FROM ordered JOIN spans USING (card_id)
)
SELECT card_id, sum(held) / 60 AS cycle_minutes,
       sum(if(to_status = 'todo', held, 0)) / 60 AS todo_minutes,
       sum(if(to_status = 'doing', held, 0)) / 60 AS doing_minutes,
       sum(if(to_status IN ('todo', 'doing'), 0, held)) / 60 AS other_minutes,
       100 * doing_minutes / cycle_minutes AS efficiency_pct
FROM parts GROUP BY card_id
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions and how often `from_status` differs from the previous status."""
    return statuses.status_transitions(tables.events(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""{WITH_HISTORY},
moves AS (
    SELECT card_id, to_status, min(from_status) AS stated, lag(to_status) OVER w AS origin,
           s - lag(s) OVER w AS seconds
    FROM ordered GROUP BY card_id, ts, s, event_id, to_status
    WINDOW w AS (PARTITION BY card_id ORDER BY min(n))
)
SELECT origin AS previous_status, to_status, count(*) AS transitions,
       count(DISTINCT card_id) AS distinct_cards,
       count(*) FILTER (stated IS DISTINCT FROM origin) AS contradicted,
       avg(seconds) / 60 AS avg_minutes
FROM moves WHERE origin IS NOT NULL GROUP BY ALL
"""


def card_path_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status paths cards take towards done, with their frequency and mean duration."""
    return statuses.path_variants(tables.events(spark, data_dir))


CARD_PATH_VARIANTS_SQL = f"""{WITH_HISTORY},
on_the_way AS (
    FROM ordered
    QUALIFY n <= coalesce(min(n) FILTER (to_status = 'done') OVER (PARTITION BY card_id), n)
),
routes AS (
    SELECT string_agg(to_status, ' > ' ORDER BY n)
               FILTER (to_status IS DISTINCT FROM previous_status) AS route,
           bool_or(to_status = 'done') AS finished, max(s) - min(s) AS seconds
    FROM on_the_way GROUP BY card_id
)
SELECT route, finished, count(*) AS card_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(seconds) / 60 AS avg_minutes
FROM routes GROUP BY route, finished
"""


def rework_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each board's rework rate from cards moved back to todo or reopened after done."""
    return statuses.rework_rates(*tables.read_events_and_cards(spark, data_dir))


REWORK_RATES_SQL = """
WITH marked AS (
    SELECT board_id, card_id, from_status = 'doing' AND to_status = 'todo' AS back,
           from_status = 'done' AND to_status <> 'done' AS again
    FROM board_events JOIN cards USING (card_id)
)
SELECT board_id, count(DISTINCT card_id) AS active_cards,
       count(DISTINCT card_id) FILTER (back) AS sent_back,
       count(DISTINCT card_id) FILTER (again) AS reopened,
       count(DISTINCT card_id) FILTER (back OR again) AS reworked,
       100 * reworked / active_cards AS rework_pct
FROM marked GROUP BY board_id
"""


def wip_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the running WIP total with the actual number of cards in progress for each hour."""
    return occupancy.wip_drift(tables.events(spark, data_dir))


WIP_DRIFT_SQL = f"""{WITH_HISTORY},
hours AS (
    SELECT DISTINCT hour AS window_start FROM events WHERE ts IS NOT NULL AND to_status IS NOT NULL
),
actual AS (
    SELECT window_start, count(card_id) AS actual_wip
    FROM hours LEFT JOIN (FROM ordered WHERE to_status = 'doing')
      ON hour <= window_start AND window_start < coalesce(date_trunc('hour', next_ts), 'infinity')
    GROUP BY ALL
)
SELECT window_start, coalesce(wip, 0) AS running_wip, actual_wip, running_wip - actual_wip AS drift
FROM actual ASOF LEFT JOIN hourly_wip USING (window_start)
"""


def wip_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a board exceeded its WIP limit."""
    return occupancy.wip_limit_breaches(
        *tables.read_events_cards_boards(spark, data_dir)
    )


WIP_LIMIT_BREACHES_SQL = f"""{WITH_HISTORY},
changes AS (
    SELECT card_id, unnest([ts, next_ts]) AS ts, unnest([1, -1]) AS step
    FROM ordered WHERE to_status = 'doing'
),
levels AS (
    SELECT board_id, wip_limit, ts, sum(sum(step)) OVER (PARTITION BY board_id ORDER BY ts) AS level
    FROM changes JOIN cards USING (card_id) JOIN boards USING (board_id)
    WHERE wip_limit >= 0 AND ts IS NOT NULL GROUP BY board_id, wip_limit, ts
),
until_calm AS (
    SELECT *, min(ts) FILTER (level <= wip_limit) OVER (PARTITION BY board_id ORDER BY ts DESC)
              AS ended_at
    FROM levels
)
SELECT board_id, min(ts) AS started_at, ended_at, wip_limit, max(level)::BIGINT AS peak_wip
FROM until_calm WHERE level > wip_limit GROUP BY ALL
"""


def active_cards_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active cards per day and over trailing one-week and four-week windows."""
    return sketches.estimate_active_cards(tables.events(spark, data_dir))
