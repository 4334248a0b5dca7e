"""DuckDB SQL that computes the expected results of the audience queries."""

from footfall.plans.common_sql import filter_not_null

_USER_EVENTS = filter_not_null("event_lake", "user_id", "event_time")
_APP_USER_EVENTS = filter_not_null("event_lake", "user_id", "app_name", "event_time")

ACTIVITY_ROLLUP = """
SELECT (3 - bit_count(grouping(event_date, app_name, event_action)))::INT AS depth,
       event_date, app_name, event_action, count(*) AS events, count(DISTINCT user_id) AS users,
       sum(event_value)::BIGINT AS value_sum
FROM (SELECT *, event_time::DATE AS event_date FROM event_lake)
GROUP BY ROLLUP (event_date, app_name, event_action) HAVING count(*) > 0
"""

EVENT_VALUE_STATS = """
SELECT app_name, event_action, count(*) AS events, count(event_value) AS valued,
       sum(event_value)::BIGINT AS value_sum, min(event_value) AS value_min,
       max(event_value) AS value_max, avg(event_value) AS value_mean,
       stddev_samp(event_value) AS value_stddev, median(event_value::DOUBLE) AS value_median
FROM event_lake GROUP BY ALL
"""

ROLLING_ACTIVE_USERS = f"""
WITH days AS (SELECT DISTINCT user_id, event_time::DATE AS day FROM {_USER_EVENTS})
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d, users_1d / users_28d AS stickiness
FROM (SELECT DISTINCT day AS event_date FROM days)
JOIN days ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
"""

WEEKLY_RETENTION = f"""
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', event_time)::DATE AS week FROM {_USER_EVENTS}
), cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_users,
       count(*) AS active_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (user_id) GROUP BY 1, 2, 3
"""

USER_GROWTH_ACCOUNTING = f"""
WITH weeks AS (
    SELECT DISTINCT app_name, user_id, date_trunc('week', event_time)::DATE AS week_start,
           min(week_start) OVER (PARTITION BY app_name, user_id) AS first_week
    FROM {_APP_USER_EVENTS}
), carried AS (
    SELECT app_name, user_id, week_start + 7 AS week_start, true AS was_active FROM weeks
)
SELECT app_name, week_start, count(first_week) AS active_users,
       count(*) FILTER (first_week = week_start) AS new_users,
       count(first_week) FILTER (was_active) AS retained_users,
       count(*) FILTER (first_week < week_start AND was_active IS NULL) AS returning_users,
       count(*) FILTER (first_week IS NULL) AS lapsed_users
FROM weeks FULL JOIN carried USING (app_name, user_id, week_start)
GROUP BY ALL HAVING active_users > 0
"""

APP_AUDIENCE_OVERLAP = f"""
WITH firsts AS (
    SELECT user_id, app_name, min(event_time) AS seen,
           count(*) OVER (PARTITION BY app_name) AS users
    FROM {_APP_USER_EVENTS} GROUP BY user_id, app_name
)
SELECT a.app_name AS app_a, b.app_name AS app_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard,
       count(*) FILTER (a.seen < b.seen) AS a_first, count(*) FILTER (b.seen < a.seen) AS b_first
FROM firsts AS a JOIN firsts AS b ON a.user_id = b.user_id AND a.app_name < b.app_name
GROUP BY 1, 2, 3, 4
"""

USER_ENGAGEMENT_RANKING = f"""
SELECT *, row_number() OVER ranked AS user_rank,
       ceil(10 * user_rank / count(*) OVER ())::INT AS decile,
       sum(events) OVER ranked / sum(events) OVER () AS cumulative_share
FROM (
    SELECT user_id, count(*) AS events, count(DISTINCT event_time::DATE) AS active_days,
           max(event_time) AS last_seen
    FROM {_USER_EVENTS} GROUP BY user_id
)
WINDOW ranked AS (ORDER BY events DESC, user_id)
"""
