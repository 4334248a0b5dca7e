"""DuckDB SQL that computes the expected results of the session and journey queries."""

from footfall.plans.common_sql import filter_not_null, sessionize, with_next_label

_APP_USER_EVENTS = filter_not_null("event_lake", "user_id", "app_name", "event_time")

USER_SESSIONS = f"""
SELECT user_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events,
       first(event_action ORDER BY event_time, event_action) FILTER (event_action IS NOT NULL)
           AS entry_action,
       last(event_action ORDER BY event_time, event_action) FILTER (event_action IS NOT NULL)
           AS exit_action
FROM {sessionize(filter_not_null("event_lake", "user_id", "event_time"))} GROUP BY ALL
"""

DAILY_SESSION_METRICS = f"""
SELECT session_start::DATE AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg((events = 1)::INT) AS bounce_rate, avg(events) AS mean_events,
       median((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS median_seconds
FROM ({USER_SESSIONS}) GROUP BY ALL
"""

PEAK_CONCURRENT_USERS = f"""
WITH instants AS (
    SELECT DISTINCT app_name, unnest([event_time, date_trunc('day', event_time)]) AS peak_at
    FROM {_APP_USER_EVENTS}
), nearby AS (
    SELECT *, epoch_us(event_time) // 300000000 + unnest([0, 1]) AS slice FROM {_APP_USER_EVENTS}
)
SELECT app_name, peak_at::DATE AS event_date, count(DISTINCT user_id) AS peak_users, peak_at
FROM (SELECT *, epoch_us(peak_at) // 300000000 AS slice FROM instants)
JOIN nearby USING (app_name, slice)
WHERE epoch_us(peak_at) - epoch_us(event_time) BETWEEN 0 AND 299999999
GROUP BY app_name, peak_at
QUALIFY row_number() OVER (PARTITION BY app_name, event_date ORDER BY peak_users DESC, peak_at) = 1
"""

CONVERSION_FUNNEL = f"""
WITH RECURSIVE steps(step_no, step_action) AS (
    VALUES (1, 'item_view'), (2, 'cart_add'), (3, 'checkout'), (4, 'order_paid')
), hits AS (
    SELECT DISTINCT app_name, user_id, step_no, epoch_us(event_time) AS instant
    FROM {_APP_USER_EVENTS} JOIN steps ON event_action = step_action
), chains AS (
    SELECT app_name, user_id, step_no, instant AS began, instant FROM hits WHERE step_no = 1
    UNION ALL
    SELECT app_name, user_id, hits.step_no, began, min(hits.instant)
    FROM chains JOIN hits USING (app_name, user_id)
    WHERE hits.step_no = chains.step_no + 1 AND hits.instant > chains.instant
        AND hits.instant - began <= 86400000000
    GROUP BY ALL
), reached AS (
    SELECT app_name, step_no, count(DISTINCT user_id) AS users FROM chains GROUP BY ALL
)
SELECT viewers.app_name, steps.step_no, step_action, coalesce(reached.users, 0) AS users,
       coalesce(reached.users, 0) / viewers.users AS conversion
FROM reached AS viewers JOIN steps ON viewers.step_no = 1
LEFT JOIN reached ON reached.app_name = viewers.app_name AND reached.step_no = steps.step_no
"""

ACTION_TRANSITIONS = f"""
SELECT event_action, next_label AS next_action, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY event_action) AS probability,
       avg(seconds) AS mean_seconds
FROM {with_next_label("event_action")} GROUP BY event_action, next_label
"""

_ACTION_EVENTS = filter_not_null("event_lake", "user_id", "event_time", "event_action")

TOP_ACTION_PATHS = f"""
WITH steps AS (
    SELECT * FROM {sessionize(_ACTION_EVENTS)}
    QUALIFY event_action IS DISTINCT FROM lag(event_action) OVER (
        PARTITION BY user_id, session_no ORDER BY event_time, event_action)
), paths AS (
    SELECT user_id, event_action AS step_1, lead(event_action, 1) OVER visit AS step_2,
           lead(event_action, 2) OVER visit AS step_3, lead(event_action, 3) OVER visit AS step_4
    FROM steps WINDOW visit AS (PARTITION BY user_id, session_no ORDER BY event_time, event_action)
)
SELECT row_number() OVER (ORDER BY count(*) DESC, step_1, step_2, step_3, step_4)::INT AS path_rank,
       step_1, step_2, step_3, step_4, count(*) AS occurrences, count(DISTINCT user_id) AS users
FROM paths WHERE step_4 IS NOT NULL GROUP BY step_1, step_2, step_3, step_4
QUALIFY path_rank <= 100
"""

LAST_TOUCH_ATTRIBUTION = """
SELECT promo_category, count(*) AS payments, count(DISTINCT user_id) AS buyers,
       sum(event_value)::BIGINT AS revenue
FROM (
    SELECT user_id, event_value, (
        SELECT first(touch.event_category ORDER BY touch.event_time DESC, touch.event_category)
        FROM event_lake AS touch
        WHERE touch.event_action = 'promo_open' AND touch.event_category IS NOT NULL
            AND touch.user_id = paid.user_id
            AND touch.event_time BETWEEN paid.event_time - INTERVAL 168 HOUR AND paid.event_time
    ) AS promo_category
    FROM event_lake AS paid WHERE event_action = 'order_paid'
)
GROUP BY ALL
"""
