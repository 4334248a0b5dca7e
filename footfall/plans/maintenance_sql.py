"""DuckDB SQL equivalents of the maintenance queries."""

from footfall.plans.collection_sql import ACCEPTED_WITH_BODY
from footfall.plans.common_sql import (
    DATED_EVENT_SELECT_LIST,
    EVENT_SELECT_LIST,
    LAKE_AND_FEED,
    enriched,
    select_top_actions,
)
from footfall.plans.ingestion_sql import INGEST_EVENTS

MERGE_FEED_INTO_LAKE = f"""
SELECT {DATED_EVENT_SELECT_LIST} FROM (
    SELECT {EVENT_SELECT_LIST} FROM event_lake
    UNION ALL (SELECT {EVENT_SELECT_LIST} FROM event_feed EXCEPT SELECT {EVENT_SELECT_LIST} FROM event_lake)
)
"""

DEDUPLICATE_LAKE = (
    f"SELECT {DATED_EVENT_SELECT_LIST}, count(*) AS copies FROM event_lake GROUP BY ALL"
)

UPSERT_USER_PROFILES = f"""
SELECT user_id, nullif(count(event_time), 0) AS u_count, u_mp_ea,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM {LAKE_AND_FEED} JOIN {select_top_actions(LAKE_AND_FEED)} USING (user_id)
GROUP BY ALL
"""

EXPIRE_OLD_EVENTS = """
SELECT user_id, event_action, count(*) FILTER (event_time < '2023-12-17') AS archived_events,
       count(*) - archived_events AS kept_events
FROM event_lake GROUP BY user_id, event_action
"""

ERASE_DELETED_USERS = f"""
SELECT {DATED_EVENT_SELECT_LIST} FROM event_lake
ANTI JOIN (SELECT user_id FROM {LAKE_AND_FEED} WHERE event_action = 'account_delete')
    USING (user_id)
"""

HAND_OVER_LANDING_LAKE = enriched(
    f"(SELECT {EVENT_SELECT_LIST} FROM event_lake UNION ALL SELECT {EVENT_SELECT_LIST} FROM ({INGEST_EVENTS}))",
    "event_time < '2024-01-29 03:00:01'",
)


def _json_field_sql(path: str, json_types: str, sql_type: str) -> str:
    cast_expr = f"try_cast(object ->> '$.{path}' AS {sql_type})"
    return f"CASE WHEN json_type(object, '$.{path}') IN ({json_types}) THEN {cast_expr} END"


EVOLVE_LAKE_SCHEMA = f"""
SELECT *, event_time::DATE AS event_date FROM (
    SELECT {EVENT_SELECT_LIST} FROM event_lake
    UNION ALL BY NAME
    SELECT {EVENT_SELECT_LIST},
        {_json_field_sql("sdk", "'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'", "VARCHAR")} AS sdk,
        {_json_field_sql("consent", "'BOOLEAN'", "BOOLEAN")} AS consent,
        CASE WHEN json_type(object, '$.flags') = 'ARRAY'
            AND list_has_all(['VARCHAR'], json_type(object, '$.flags[*]'))
            THEN object ->> '$.flags[*]' END AS flags,
        {_json_field_sql("screen.w", "'BIGINT', 'UBIGINT'", "INT")} AS screen_w,
        {_json_field_sql("screen.h", "'BIGINT', 'UBIGINT'", "INT")} AS screen_h
    FROM {ACCEPTED_WITH_BODY}
)
"""
