"""DuckDB SQL that computes the expected results of the collection queries."""

from footfall.plans.common_sql import (
    EVENT_SELECT_LIST,
    ISO_TIME_PATTERN,
    enriched,
    with_json_fields,
)


def _is_invalid_int(column: str) -> str:
    return f"{column} IS NOT NULL AND try_cast(regexp_extract({column}, '^-?[0-9]+$') AS INT) IS NULL"


_CHECKED_REQUESTS = f"""(
    SELECT *, CASE
        WHEN object IS NULL THEN 'malformed'
        WHEN event_time_type NOT IN ('NULL', 'BIGINT', 'UBIGINT') AND NOT (
            regexp_full_match(event_time, {ISO_TIME_PATTERN})
            AND try_cast(event_time AS TIMESTAMPTZ) IS NOT NULL) THEN 'invalid:event_time'
        WHEN user_id IS NULL THEN 'missing:user_id'
        WHEN {_is_invalid_int("user_id")} THEN 'invalid:user_id'
        WHEN app_name IS NULL THEN 'missing:app_name'
        WHEN app_name_type IN ('OBJECT', 'ARRAY') THEN 'invalid:app_name'
        WHEN event_action_type IN ('OBJECT', 'ARRAY') THEN 'invalid:event_action'
        WHEN event_category IS NULL THEN 'missing:event_category'
        WHEN event_category_type IN ('OBJECT', 'ARRAY') THEN 'invalid:event_category'
        WHEN {_is_invalid_int("event_value")} THEN 'invalid:event_value'
        WHEN x_token IS DISTINCT FROM 'demo-token' THEN 'bad_token'
    END AS reason
    FROM {with_json_fields("track_requests", "body")}
)"""

ACCEPTED_WITH_BODY = f"""(
    SELECT received_at AS event_time, try_cast(user_id AS INT) AS user_id, app_name, event_action,
           event_category, try_cast(event_value AS INT) AS event_value, object
    FROM {_CHECKED_REQUESTS} WHERE reason IS NULL
)"""

_ACCEPTED = f"(SELECT {EVENT_SELECT_LIST} FROM {ACCEPTED_WITH_BODY})"

_MESSAGE = """json_object(
    'event_time', strftime(event_time::TIMESTAMP, '%Y-%m-%d %H:%M:%S.%f'), 'user_id', user_id,
    'app_name', app_name, 'event_action', event_action, 'event_category', event_category,
    'event_value', event_value
)::VARCHAR AS message"""

VALIDATE_REQUESTS = (
    f"SELECT request_id, reason IS NULL AS accepted, reason FROM {_CHECKED_REQUESTS}"
)

CLIENT_CLOCK_SKEW = f"""
SELECT app_name, count(*) AS requests, count(skew) AS stamped,
       count(*) FILTER (skew > 60000000) AS ahead, count(*) FILTER (skew < -60000000) AS behind,
       max(abs(skew)) AS worst_micros
FROM (
    SELECT app_name, CASE
        WHEN event_time_type = 'VARCHAR' THEN epoch_us(try_cast(event_time AS TIMESTAMPTZ))
        WHEN try_cast(event_time AS BIGINT) BETWEEN -62135596800 AND 253402300799
            THEN event_time::BIGINT * 1000000
    END - epoch_us(received_at) AS skew
    FROM {_CHECKED_REQUESTS} WHERE reason IS NULL
)
GROUP BY app_name
"""

COLLECT_EVENTS = f"SELECT {EVENT_SELECT_LIST}, {_MESSAGE} FROM {_ACCEPTED}"

COLLECT_EVENTS_STREAM = f"""
SELECT date_trunc('hour', received_at) AS hour_start, coalesce(reason, 'published') AS outcome,
       count(*) AS requests
FROM {_CHECKED_REQUESTS} GROUP BY ALL
"""

REPUBLISH_LAKE_EVENTS = f"SELECT {EVENT_SELECT_LIST}, {_MESSAGE} FROM event_lake"

REQUESTS_TO_SNAPSHOT = enriched(_ACCEPTED, "event_time < '2024-02-02 15:00:01'")
