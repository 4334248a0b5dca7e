"""DuckDB SQL that computes the streaming queries' final results in one batch over the full feed."""

from footfall.plans.common_sql import (
    DATED_EVENT_SELECT_LIST,
    enriched,
    filter_not_null,
    sessionize,
    select_top_actions,
)

_USER_EVENTS = filter_not_null("event_feed", "user_id", "event_time")

STREAM_USER_PROFILES = f"""
SELECT user_id, nullif(count(event_time), 0) AS u_count, u_mp_ea, max(event_time) AS last_seen
FROM event_feed JOIN {select_top_actions("event_feed")} USING (user_id) GROUP BY ALL
"""

STREAM_ENRICH_FROM_HISTORY = enriched(
    "event_feed", "event_time < '2024-01-16 03:00:01'", history="event_lake"
)

STREAM_SLIDING_USER_COUNTS = f"""
SELECT user_id, window_start, window_start + INTERVAL 3 HOUR AS window_end, count(*) AS u_count
FROM (
    SELECT user_id, date_trunc('hour', event_time) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM {_USER_EVENTS}
)
GROUP BY ALL
"""

STREAM_CLOSED_APP_WINDOWS = """
SELECT time_bucket(INTERVAL 3 HOUR, event_time) AS window_start, app_name, count(*) AS events,
       count(DISTINCT user_id) AS users, sum(event_value)::BIGINT AS value_sum
FROM event_feed WHERE abs(epoch_us(event_time) - epoch_us(arrived_at)) <= 3600000000
GROUP BY ALL
"""

STREAM_DEDUPLICATE = f"SELECT DISTINCT {DATED_EVENT_SELECT_LIST} FROM event_feed"

STREAM_SESSIONS = f"""
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events
FROM {sessionize(_USER_EVENTS)} GROUP BY user_id, session_no
"""

STREAM_ABANDONED_CHECKOUTS = f"""
SELECT DISTINCT user_id, app_name, event_time AS checkout_time
FROM {filter_not_null("event_feed", "user_id", "app_name", "event_time")} AS begun
WHERE event_action = 'checkout' AND NOT EXISTS (
    SELECT 1 FROM event_feed AS paid
    WHERE paid.event_action = 'order_paid'
        AND paid.user_id = begun.user_id AND paid.app_name = begun.app_name
        AND paid.event_time BETWEEN begun.event_time AND begun.event_time + INTERVAL 30 MINUTE
)
"""

STREAM_RATE_ALERTS = f"""
SELECT user_id, date_trunc('minute', event_time) AS minute_start, count(*) AS events,
       count(DISTINCT event_category) AS categories
FROM {_USER_EVENTS} GROUP BY ALL HAVING count(*) >= 20
"""
