"""DuckDB SQL equivalents of the monitoring queries."""

from footfall.plans.common_sql import filter_not_null, json_object
from footfall.schemas import EVENT_COLUMNS, REQUIRED_COLUMNS

TOPIC_OFFSET_AUDIT = """
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (skipped > 0) AS gaps,
       count(*) FILTER (value IS NOT NULL AND sighting > 1) AS repeats
FROM (
    SELECT *,
        msg_offset - lag(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) - 1
            AS skipped,
        row_number() OVER (PARTITION BY value ORDER BY logged_at, msg_partition, msg_offset)
            AS sighting
    FROM event_topic
)
GROUP BY msg_partition
"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH members AS (
    SELECT received_at, unnest(json_keys(object)) AS field_name,
           unnest(json_type(object, '$.*')) AS kind
    FROM (SELECT received_at, {json_object("body")} AS object FROM track_requests)
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS requests, min(received_at) AS first_seen, max(received_at) AS last_seen,
       field_name IN {EVENT_COLUMNS} AS is_declared
FROM members GROUP BY ALL
"""

REQUEST_RETRIES = """
SELECT request_id, lag(request_id) OVER same_body AS previous_request_id,
       epoch_us(received_at) - epoch_us(lag(received_at) OVER same_body) AS gap_micros
FROM track_requests WHERE body IS NOT NULL
WINDOW same_body AS (PARTITION BY body ORDER BY received_at, request_id)
QUALIFY gap_micros <= 10000000
"""

ARRIVAL_DELAY_REPORT = """
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS p50_micros,
       delays[(99 * len(delays) + 99) // 100] AS p99_micros, delays[-1] AS max_micros
FROM (
    SELECT arrived_at::DATE AS arrival_date, count(*) AS events,
           count(*) FILTER (event_time IS NULL) AS untimed, count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (delay > 10800000000) AS late,
           count(*) FILTER (event_time::DATE < arrived_at::DATE) AS backdated,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (SELECT *, epoch_us(arrived_at) - epoch_us(event_time) AS delay FROM event_feed)
    GROUP BY ALL
)
"""

LAKE_QUALITY_PROFILE = "UNION ALL".join(f"""
SELECT event_time::DATE AS event_date, '{name}' AS column_name, count(*) AS events,
       count(*) - count({name}) AS null_count,
       count(*) FILTER ({name}::VARCHAR = '') AS empty_count,
       count(DISTINCT {name}) AS distinct_count,
       {name in REQUIRED_COLUMNS} AND null_count > 0 AS breaks_schema
FROM event_lake GROUP BY event_date
""" for name in EVENT_COLUMNS)

_APP_EVENTS = filter_not_null("event_lake", "app_name", "event_time")

TRACKING_OUTAGES = f"""
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (
    SELECT app_name,
           lag(event_time) OVER (PARTITION BY app_name ORDER BY event_time) AS silent_from,
           event_time AS silent_until
    FROM {_APP_EVENTS}
)
WHERE silent_until > silent_from + INTERVAL 3 HOUR
"""

TRAFFIC_ANOMALIES = f"""
WITH counts AS (
    SELECT app_name, event_time::DATE AS day, hour(event_time) AS hour, count(*) AS events
    FROM {_APP_EVENTS} GROUP BY ALL
), grid AS (
    SELECT app_name, day, hour, coalesce(events, 0) AS events
    FROM (SELECT DISTINCT app_name, day, unnest(range(24)) AS hour FROM counts)
    LEFT JOIN counts USING (app_name, day, hour)
)
SELECT app_name, scored.day::TIMESTAMPTZ + to_hours(hour) AS hour_start, scored.events,
       avg(baseline.events) AS expected, stddev_samp(baseline.events) AS spread,
       (scored.events - expected) / nullif(spread, 0) AS z_score
FROM grid AS scored JOIN grid AS baseline USING (app_name, hour)
WHERE scored.day - baseline.day BETWEEN 1 AND 14
GROUP BY app_name, scored.day, hour, scored.events HAVING count(*) >= 7
"""

ACTION_MIX_DRIFT = f"""
WITH shares AS (
    SELECT *, (sum(uses) OVER (PARTITION BY app_name, week))::BIGINT AS total, uses / total AS share
    FROM (SELECT app_name, date_trunc('week', event_time)::DATE AS week, event_action,
                 count(*) AS uses
          FROM {_APP_EVENTS} GROUP BY ALL)
)
SELECT coalesce(this.app_name, prior.app_name) AS app_name,
       coalesce(this.week, prior.week + 7) AS week_start,
       max(this.total) AS events, max(prior.total) AS previous_events,
       sum(abs(coalesce(this.share, 0) - coalesce(prior.share, 0))) / 2 AS drift
FROM shares AS this FULL JOIN shares AS prior
    ON this.app_name = prior.app_name AND this.week = prior.week + 7
    AND this.event_action IS NOT DISTINCT FROM prior.event_action
GROUP BY 1, 2 HAVING events > 0 AND previous_events > 0
"""

APPROX_HEAVY_HITTERS = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, {name}::VARCHAR AS item, count(*) AS events_estimate
FROM event_lake WHERE {name} IS NOT NULL GROUP BY {name}
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
""" for name in ("user_id", "event_category"))
