-- The collection with the change log merged in.
WITH base AS (
    SELECT doc_id, title, url, text, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, title ASC NULLS LAST,
                                     url ASC NULLS LAST, text ASC NULLS LAST) AS r
        FROM articles ) WHERE r = 1
),
win AS (
    SELECT doc_id, op, title, url, text, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) AS r
        FROM (SELECT DISTINCT * FROM article_changes )) WHERE r = 1
),
applied AS (
    SELECT doc_id, title, url, text FROM base WHERE doc_id NOT IN (SELECT doc_id FROM win)
    UNION ALL
    SELECT doc_id, title, url, text FROM win WHERE op = 'upsert'
)
SELECT doc_id, title, url, text FROM applied
