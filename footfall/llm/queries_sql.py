"""DuckDB queries for the reports that can be fully expressed in SQL."""

DOCUMENT_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(
        [{'first': first, 'phrase': array_to_string(words[first:first + size - 1], ' ')}
         FOR first IN range(1, len(words) - size + 2)],
        recursive := true
    )
    FROM worded JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT found.id, unnest(range(found.first, found.first + found.size)) AS word,
        item.id::VARCHAR AS item_id
    FROM (FROM windows WHERE NOT is_item) found
    JOIN (FROM windows WHERE is_item) item USING (phrase)
)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""
