"""DuckDB SQL that computes the expected results of the enrichment queries."""

from footfall.plans.common_sql import (
    DATED_EVENT_SELECT_LIST,
    ISO_TIME_PATTERN,
    LAKE_AND_FEED,
    enriched,
    filter_not_null,
    select_top_actions,
)

_HOURS_AFTER = (
    "(floor(epoch(event_time)) - epoch(TIMESTAMP '2024-01-15 12:00:00')) / 3600"
)
_CUMULATIVE = f"{_HOURS_AFTER} <= 3"
_TRAILING = "event_time BETWEEN '2024-01-15 09:00:00' AND '2024-01-15 12:00:00'"

ENRICH_EVENTS = enriched("event_lake", _CUMULATIVE)

ENRICH_EVENTS_TRAILING = enriched("event_lake", _TRAILING)

ENRICH_NEXT_RUN = enriched(LAKE_AND_FEED, "event_time < '2024-01-22 03:00:01'")

INSPECT_SNAPSHOT = """
SELECT *, true AS is_nullable, (SELECT count(*) FROM event_lake) AS row_count
FROM (VALUES (1, 'event_time', 'timestamp'), (2, 'user_id', 'integer'), (3, 'app_name', 'string'),
             (4, 'event_action', 'string'), (5, 'event_category', 'string'),
             (6, 'event_value', 'integer'), (7, 'u_count', 'long'), (8, 'u_mp_ea', 'string')
) AS described(column_no, column_name, data_type)
"""

PREVIEW_SNAPSHOT = f"""
SELECT * FROM ({ENRICH_EVENTS})
ORDER BY event_time DESC NULLS LAST, user_id, app_name, event_action, event_category, event_value
LIMIT 50
"""

EXPORT_SNAPSHOT = (
    f"SELECT unnest(['csv', 'json']) AS export_format, * FROM ({ENRICH_EVENTS})"
)

AUDIT_SNAPSHOT = """
SELECT event_time::DATE AS event_date, count(*) AS lake_events,
       count(*) FILTER (published) AS snapshot_events, bool_and(published) AS is_current
FROM (
    SELECT event_time, true AS published FROM event_lake
    UNION ALL SELECT event_time, false FROM event_feed
)
GROUP BY ALL
"""

SNAPSHOT_SEGMENT_REPORT = f"""
SELECT app_name, u_mp_ea, count(*) AS events, count(DISTINCT user_id) AS users,
       avg(u_count) FILTER (place = 1) AS mean_u_count
FROM (SELECT *, row_number() OVER (PARTITION BY app_name, user_id) AS place FROM ({ENRICH_EVENTS}))
GROUP BY ALL
"""

LAKE_RECENT_EVENTS = (
    f"SELECT {DATED_EVENT_SELECT_LIST} FROM event_lake WHERE {_TRAILING}"
)

COUNTED_EVENTS = f"""
SELECT {DATED_EVENT_SELECT_LIST}, {_HOURS_AFTER} AS hours_after FROM event_lake WHERE {_CUMULATIVE}
"""

USER_EVENT_COUNTS = f"""
SELECT user_id, count(*) AS cumulative_count, count(*) FILTER ({_TRAILING}) AS trailing_count
FROM event_lake WHERE {_CUMULATIVE} GROUP BY user_id
"""

USER_ACTION_RANKS = """
SELECT user_id, event_action, count(event_action) AS event_count,
       row_number() OVER (PARTITION BY user_id ORDER BY event_count DESC, event_action)::INT
           AS action_rank
FROM event_lake GROUP BY user_id, event_action
"""

USER_TOP_ACTION = f"SELECT * FROM {select_top_actions('event_lake')}"

USER_PROFILE_CHANGES = f"""
WITH earlier AS (
    SELECT DISTINCT user_id, u_count AS old_count, u_mp_ea AS old_action, true AS known
    FROM ({enriched("event_lake", "event_time < '2024-01-16 03:00:01'")})
), later AS (
    SELECT DISTINCT user_id, u_count AS new_count, u_mp_ea AS new_action FROM ({ENRICH_NEXT_RUN})
)
SELECT user_id, CASE WHEN known THEN 'update' ELSE 'insert' END AS change_type,
       old_count, new_count, old_action, new_action
FROM later LEFT JOIN earlier USING (user_id)
WHERE user_id IS NOT NULL AND (
    known IS NULL OR old_count IS DISTINCT FROM new_count OR old_action IS DISTINCT FROM new_action)
"""

BACKFILL_TRAILING_COUNTS = f"""
WITH runs AS (
    SELECT run_id, CASE
        WHEN processing_tmstmp IS NULL THEN started_at
        WHEN regexp_full_match(processing_tmstmp, '[0-9]{{1,11}}')
            THEN to_timestamp(try_cast(processing_tmstmp AS BIGINT))
        WHEN regexp_full_match(processing_tmstmp, {ISO_TIME_PATTERN})
            THEN try_cast(processing_tmstmp AS TIMESTAMPTZ)
    END AS processing_time
    FROM enrich_runs
)
SELECT run_id, user_id, processing_time, count(*) AS u_count
FROM runs
JOIN event_lake ON event_time BETWEEN processing_time - INTERVAL 3 HOUR AND processing_time
WHERE user_id IS NOT NULL GROUP BY ALL
"""

ENRICH_POINT_IN_TIME = f"""
WITH moments AS (
    SELECT DISTINCT user_id, event_time, count(*) OVER (PARTITION BY user_id
        ORDER BY epoch_us(event_time) RANGE 10800000000 PRECEDING) AS u_count
    FROM {filter_not_null("event_lake", "user_id", "event_time")}
), votes AS (
    SELECT DISTINCT user_id, event_action, event_time,
           count(*) OVER (PARTITION BY user_id, event_action ORDER BY event_time) AS votes
    FROM {filter_not_null("event_lake", "user_id", "event_time", "event_action")}
), leaders AS (
    SELECT user_id, event_time, first(event_action ORDER BY votes DESC, event_action) AS u_mp_ea
    FROM (FROM moments JOIN (SELECT DISTINCT user_id, event_action FROM votes) USING (user_id))
    ASOF JOIN votes USING (user_id, event_action, event_time)
    GROUP BY ALL
)
SELECT event_lake.*, u_count, u_mp_ea
FROM event_lake
LEFT JOIN moments USING (user_id, event_time)
LEFT JOIN leaders USING (user_id, event_time)
"""

TOP_ACTION_HISTORY = f"""
WITH daily AS (
    SELECT user_id, event_action, event_time::DATE AS day, count(*) AS votes
    FROM {filter_not_null("event_lake", "user_id", "event_time", "event_action")} GROUP BY ALL
), leaders AS (
    SELECT user_id, valid_from, event_action AS u_mp_ea
    FROM (SELECT DISTINCT user_id, day AS valid_from FROM daily) JOIN daily USING (user_id)
    WHERE day <= valid_from
    GROUP BY user_id, valid_from, event_action
    QUALIFY row_number() OVER (
        PARTITION BY user_id, valid_from ORDER BY sum(votes) DESC, event_action) = 1
), changes AS (
    SELECT * FROM leaders
    QUALIFY u_mp_ea IS DISTINCT FROM lag(u_mp_ea) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT user_id, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to, u_mp_ea
FROM changes
"""
