"""DuckDB SQL that computes the expected results of the ingestion queries."""

from footfall.plans.common_sql import (
    DATED_EVENT_SELECT_LIST,
    EVENT_SELECT_LIST,
    ISO_TIME_PATTERN,
    enriched,
    with_json_fields,
)

_IS_INTEGER_TYPE = "IN ('BIGINT', 'UBIGINT')"

_DECODED = f"""(
    SELECT * REPLACE (
        CASE WHEN event_time_type {_IS_INTEGER_TYPE} THEN to_timestamp(try_cast(event_time AS BIGINT))
             WHEN regexp_full_match(event_time, {ISO_TIME_PATTERN}) THEN try_cast(event_time AS TIMESTAMPTZ)
        END AS event_time,
        CASE WHEN user_id_type {_IS_INTEGER_TYPE} THEN try_cast(user_id AS INT) END AS user_id,
        CASE WHEN event_value_type {_IS_INTEGER_TYPE} THEN try_cast(event_value AS INT) END AS event_value
    )
    FROM {with_json_fields("(SELECT *, try(decode(value)) AS text FROM event_topic)", "text")}
)"""

INGEST_EVENTS = f"SELECT {DATED_EVENT_SELECT_LIST} FROM {_DECODED}"

INGEST_RESTART = f"""
SELECT run_no, event_time::DATE AS event_date, count(*) AS events,
       count(DISTINCT user_id) AS users, sum(event_value)::BIGINT AS value_sum
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM {_DECODED})
WHERE run_no > 1 OR logged_at < '2024-01-25 00:00:00'
GROUP BY ALL
"""

INGEST_FROM_POSITION = f"""
SELECT msg_partition, msg_offset, {DATED_EVENT_SELECT_LIST}
FROM {_DECODED}
QUALIFY msg_offset >= min(msg_offset) FILTER (logged_at >= '2024-01-26 00:00:00')
    OVER (PARTITION BY msg_partition)
"""

ENRICH_DURING_INGEST = enriched(
    f"(SELECT {EVENT_SELECT_LIST} FROM {_DECODED})",
    "event_time <= now() + INTERVAL 3 HOUR",
)

_DEAD_LETTERS = f"""(
    SELECT *, CASE
        WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
        WHEN object IS NULL THEN 'malformed'
        WHEN event_time IS NULL THEN 'lost:event_time'
        WHEN user_id IS NULL THEN 'lost:user_id'
        WHEN app_name IS NULL THEN 'lost:app_name'
        WHEN event_category IS NULL THEN 'lost:event_category'
        WHEN event_value IS NULL AND event_value_type <> 'NULL' THEN 'lost:event_value'
    END AS reason
    FROM {_DECODED} WHERE reason IS NOT NULL
)"""

TOPIC_DEAD_LETTERS = f"""
SELECT msg_partition, msg_offset, reason, octet_length(value)::INT AS value_bytes
FROM {_DEAD_LETTERS}
"""

REPAIR_DEAD_LETTERS = f"""
SELECT msg_partition, msg_offset, reason, {EVENT_SELECT_LIST}
FROM (
    SELECT * REPLACE (
        coalesce(event_time, logged_at) AS event_time,
        try_cast(regexp_extract(object ->> '$.user_id', '^-?[0-9]+$') AS INT) AS user_id,
        try_cast(regexp_extract(object ->> '$.event_value', '^-?[0-9]+$') AS INT) AS event_value
    )
    FROM {_DEAD_LETTERS}
)
WHERE user_id IS NOT NULL AND app_name IS NOT NULL AND event_category IS NOT NULL
    AND (event_value IS NOT NULL OR coalesce(event_value_type, 'NULL') = 'NULL')
"""
