-- Size and changes of the index at the start of April, May and June 2026.
WITH cutoffs AS (
    SELECT row_number() OVER (ORDER BY as_of)::INTEGER AS version, as_of
    FROM (VALUES (TIMESTAMPTZ '2026-04-01 00:00:00+00'), (TIMESTAMPTZ '2026-05-01 00:00:00+00'), (TIMESTAMPTZ '2026-06-01 00:00:00+00')) t(as_of)
),
base AS (
    SELECT version, doc_id, text, fetched_at FROM (
        SELECT *, row_number() OVER (PARTITION BY version, doc_id ORDER BY fetched_at DESC, title ASC NULLS LAST,
                                     url ASC NULLS LAST, text ASC NULLS LAST) AS r
        FROM articles JOIN cutoffs ON fetched_at <= as_of) WHERE r = 1
),
win AS (
    SELECT version, doc_id, op, text, changed_at FROM (
        SELECT *, row_number() OVER (PARTITION BY version, doc_id ORDER BY changed_at DESC, change_id DESC) AS r
        FROM (SELECT DISTINCT * FROM article_changes) JOIN cutoffs ON changed_at <= as_of) WHERE r = 1
),
live AS (
    SELECT coalesce(b.version, w.version) AS version, coalesce(b.doc_id, w.doc_id) AS doc_id,
           CASE WHEN w.changed_at IS NULL OR w.changed_at < b.fetched_at THEN b.text WHEN op <> 'delete' THEN w.text END AS text
    FROM base b FULL OUTER JOIN win w ON b.version = w.version AND b.doc_id = w.doc_id
),
toks AS (
    SELECT version, doc_id, unnest(string_split(trim(regexp_replace(regexp_replace(text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ')) AS term
    FROM live WHERE text IS NOT NULL
),
tf AS (SELECT version, doc_id, term, count(*) AS tf FROM toks WHERE term <> '' GROUP BY ALL),
docs AS (SELECT version, doc_id, list((term, tf) ORDER BY term) AS content FROM tf GROUP BY ALL),
sizes AS (SELECT version, count(DISTINCT doc_id) AS n_docs, count(DISTINCT term) AS n_terms, count(*) AS n_postings FROM tf GROUP BY version),
moves AS (
    SELECT coalesce(n.version, o.version + 1) AS version, count(*) FILTER (WHERE o.doc_id IS NULL) AS n_added,
           count(*) FILTER (WHERE n.doc_id IS NULL) AS n_removed, count(*) FILTER (WHERE n.content <> o.content) AS n_changed
    FROM docs n FULL OUTER JOIN docs o ON o.version = n.version - 1 AND o.doc_id = n.doc_id GROUP BY 1
)
SELECT version, as_of, coalesce(n_docs, 0) AS n_docs, coalesce(n_terms, 0) AS n_terms, coalesce(n_postings, 0) AS n_postings,
       coalesce(n_added, 0) AS n_added, coalesce(n_removed, 0) AS n_removed, coalesce(n_changed, 0) AS n_changed
FROM cutoffs LEFT JOIN sizes USING (version) LEFT JOIN moves USING (version)
