"""Shared DuckDB SQL fragments. All assume that the session time zone is UTC."""

from footfall.schemas import EVENT_COLUMNS

EVENT_SELECT_LIST = ", ".join(EVENT_COLUMNS)
DATED_EVENT_SELECT_LIST = f"{EVENT_SELECT_LIST}, event_time::DATE AS event_date"
LAKE_AND_FEED = f"(SELECT {EVENT_SELECT_LIST} FROM event_lake UNION ALL SELECT {EVENT_SELECT_LIST} FROM event_feed)"

ISO_TIME_PATTERN = (
    r"'\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?'"
)


def filter_not_null(table: str, *columns: str) -> str:
    """Build a subquery that selects rows where all the given columns are non-null."""
    predicate = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"(SELECT * FROM {table} WHERE {predicate})"


def json_object(json_col: str) -> str:
    """Build an expression that returns `json_col` if it is a JSON object, otherwise null."""
    valid_json = f"CASE WHEN json_valid({json_col}) THEN {json_col} END"
    return f"CASE WHEN json_type({valid_json}) = 'OBJECT' THEN {json_col} END"


def with_json_fields(table: str, json_col: str) -> str:
    """Add `object`, plus each event field's text as `<field>` and JSON type as `<field>_type`."""
    field_exprs = ", ".join(
        f"object ->> '$.{field}' AS {field}, json_type(object, '$.{field}') AS {field}_type"
        for field in EVENT_COLUMNS
    )
    return f"(SELECT *, {field_exprs} FROM (SELECT *, {json_object(json_col)} AS object FROM {table}))"


def select_top_actions(events: str) -> str:
    return f"""(
    SELECT user_id, event_action AS u_mp_ea, count(event_action) AS event_count
    FROM {events} GROUP BY user_id, event_action
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_count DESC, event_action) = 1
)"""


def enriched(events: str, count_filter: str, history: str | None = None) -> str:
    """Join events to each user's top action and count of `count_filter` matches in `history`."""
    history = history or events
    return f"""
SELECT events.*, u_count, u_mp_ea
FROM {events} AS events
LEFT JOIN (SELECT user_id, count(*) AS u_count FROM {history} WHERE {count_filter} GROUP BY user_id)
    USING (user_id)
LEFT JOIN {select_top_actions(history)} USING (user_id)
"""


def sessionize(events: str, order_by: str = "event_time") -> str:
    """Add a per-user `session_no` that increments after more than 30 minutes of inactivity."""
    return f"""(
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY {order_by})::BIGINT AS session_no
    FROM (
        SELECT *, coalesce(epoch_us(event_time) - epoch_us(lag(event_time) OVER (
            PARTITION BY user_id ORDER BY {order_by})) > 1800000000, true) AS opens
        FROM {events}
    )
)"""


def with_next_label(label_col: str) -> str:
    """Select lake rows with the user's `next_label` and the gap in `seconds`, if within 30 minutes."""
    return f"""(
    SELECT *, CASE WHEN gap <= 1800000000 THEN following END AS next_label,
           CASE WHEN gap <= 1800000000 THEN gap / 1e6 END AS seconds
    FROM (
        SELECT *, lead({label_col}) OVER timeline AS following,
               epoch_us(lead(event_time) OVER timeline) - epoch_us(event_time) AS gap
        FROM {filter_not_null("event_lake", "user_id", "event_time", label_col)}
        WINDOW timeline AS (PARTITION BY user_id ORDER BY event_time, {label_col})
    )
)"""
