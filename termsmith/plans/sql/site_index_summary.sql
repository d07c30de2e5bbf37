-- Rows, documents, tokens and empty rows per site.
WITH rows AS (SELECT DISTINCT * FROM articles),
sized AS (
    SELECT site, doc_id,
           CASE WHEN text IS NULL THEN 0
                ELSE len(list_filter(string_split(trim(regexp_replace(regexp_replace(text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' '), lambda x: x <> '')) END AS n
    FROM rows
)
SELECT site, count(*) AS n_rows, count(DISTINCT doc_id) AS n_docs, sum(n)::BIGINT AS n_tokens,
       count(*) FILTER (WHERE n = 0) AS n_empty
FROM sized GROUP BY site
