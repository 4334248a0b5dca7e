"""DuckDB SQL that computes the expected results of the content queries."""

from footfall.plans.common_sql import filter_not_null, with_next_label

_VISITS = filter_not_null("event_lake", "user_id", "event_time", "event_category")

TOP_CATEGORIES_PER_APP = f"""
SELECT event_date, app_name, row_number() OVER (PARTITION BY event_date, app_name
           ORDER BY users DESC, events DESC, event_category)::INT AS category_rank,
       event_category, users, events
FROM (
    SELECT event_time::DATE AS event_date, app_name, event_category,
           count(DISTINCT user_id) AS users, count(*) AS events
    FROM {filter_not_null("event_lake", "app_name", "event_category", "event_time")} GROUP BY ALL
)
QUALIFY category_rank <= 10
"""

CATEGORY_AFFINITY = f"""
WITH visits AS (
    SELECT user_id, event_category, count(*) OVER (PARTITION BY event_category) AS audience
    FROM {filter_not_null("event_lake", "user_id", "event_category")} GROUP BY user_id, event_category
)
SELECT a.event_category, row_number() OVER (PARTITION BY a.event_category
           ORDER BY count(*) DESC, b.event_category)::INT AS related_rank,
       b.event_category AS related_category, count(*) AS shared_users,
       count(*) / sqrt(max(a.audience) * max(b.audience)) AS cosine
FROM visits AS a JOIN visits AS b ON a.user_id = b.user_id AND a.event_category <> b.event_category
GROUP BY a.event_category, b.event_category HAVING count(*) >= 3
QUALIFY related_rank <= 5
"""

_ITEMSET_CTES = "".join(f""", sets_{size} AS MATERIALIZED (
    SELECT user_id, day, list_append(categories, item) AS categories
    FROM sets_{size - 1} JOIN items USING (user_id, day) WHERE item > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY categories, item) >= (SELECT enough FROM totals)
)""" for size in range(2, 6))

FREQUENT_CATEGORY_SETS = f"""
WITH items AS MATERIALIZED (
    SELECT DISTINCT user_id, event_time::DATE AS day, event_category AS item FROM {_VISITS}
), totals AS (
    SELECT count(DISTINCT (user_id, day)) AS total, greatest(5, (total + 199) // 200) AS enough
    FROM items
), sets_1 AS (
    SELECT user_id, day, [item] AS categories FROM items
){_ITEMSET_CTES}
SELECT categories, len(categories)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT total FROM totals) AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4 UNION ALL FROM sets_5)
GROUP BY categories
"""

_GRAPH_CTES = f"""nodes AS MATERIALIZED (
    SELECT event_category AS node, count(DISTINCT user_id) AS users, count(*) OVER () AS size
    FROM {_VISITS} GROUP BY event_category
), links AS MATERIALIZED (
    SELECT event_category AS node, next_label AS target, count(*) AS moves,
           sum(count(*)) OVER (PARTITION BY event_category) AS leaving
    FROM {with_next_label("event_category")} WHERE next_label <> event_category
    GROUP BY event_category, next_label
)"""

_PAGERANK_ITERATION_CTES = "".join(f""", scores_{iteration + 1} AS MATERIALIZED (
    SELECT node, 0.15 / size + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{iteration} ANTI JOIN links USING (node)
    ) / size) AS score
    FROM nodes LEFT JOIN (
        SELECT target AS node, sum(score * moves / leaving) AS received
        FROM scores_{iteration} JOIN links USING (node) GROUP BY target
    ) USING (node)
)""" for iteration in range(20))

CATEGORY_PAGERANK = f"""
WITH {_GRAPH_CTES}, scores_0 AS (SELECT node, 1 / size AS score FROM nodes){_PAGERANK_ITERATION_CTES}
SELECT node AS event_category, score FROM scores_20
"""

CATEGORY_CLUSTERS = f"""
WITH RECURSIVE {_GRAPH_CTES}, strong AS (
    SELECT unnest([node, target]) AS node, unnest([target, node]) AS target
    FROM links WHERE moves >= 2 AND 5 * moves >= leaving
), reached AS (
    SELECT node AS origin, node FROM nodes
    UNION SELECT origin, target FROM reached JOIN strong USING (node)
)
SELECT origin AS event_category, min(node) AS cluster_name, count(*) AS cluster_size
FROM reached GROUP BY origin
"""

CATEGORY_CLICK_DEPTH = f"""
WITH RECURSIVE {_GRAPH_CTES}, reached(node, depth) USING KEY (node) AS (
    (SELECT node, 0 FROM nodes ORDER BY users DESC, node LIMIT 1)
    UNION ALL
    SELECT DISTINCT target, depth + 1 FROM reached JOIN links USING (node)
    WHERE target NOT IN (SELECT node FROM recurring.reached)
)
SELECT node AS event_category, users, depth FROM nodes LEFT JOIN reached USING (node)
"""
