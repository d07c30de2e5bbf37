-- The collection as it stood at 2026-04-15 00:00 UTC.
WITH base AS (
    SELECT doc_id, title, url, text, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY fetched_at DESC, title ASC NULLS LAST,
                                     url ASC NULLS LAST, text ASC NULLS LAST) AS r
        FROM articles WHERE fetched_at <= TIMESTAMPTZ '2026-04-15 00:00:00+00') WHERE r = 1
),
win AS (
    SELECT doc_id, op, title, url, text, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) AS r
        FROM (SELECT DISTINCT * FROM article_changes WHERE changed_at <= TIMESTAMPTZ '2026-04-15 00:00:00+00')) WHERE r = 1
),
merged AS (
    SELECT coalesce(b.doc_id, w.doc_id) AS doc_id, b.title AS b_title, b.url AS b_url, b.text AS b_text,
           b.fetched_at, w.op, w.title AS w_title, w.url AS w_url, w.text AS w_text, w.changed_at,
           w.changed_at IS NOT NULL AND (b.fetched_at IS NULL OR w.changed_at >= b.fetched_at) AS use_change
    FROM base b FULL OUTER JOIN win w ON b.doc_id = w.doc_id
)
SELECT doc_id,
       CASE WHEN use_change THEN w_title ELSE b_title END AS title,
       CASE WHEN use_change THEN w_url ELSE b_url END AS url,
       CASE WHEN use_change THEN w_text ELSE b_text END AS text
FROM merged WHERE CASE WHEN use_change THEN op <> 'delete' ELSE fetched_at IS NOT NULL END
