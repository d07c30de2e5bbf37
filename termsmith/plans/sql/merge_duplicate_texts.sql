-- One text per id: distinct cleaned texts sorted and joined by a space.
WITH cleaned AS (
    SELECT DISTINCT doc_id, trim(regexp_replace(regexp_replace(text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')) AS text FROM articles WHERE text IS NOT NULL
)
SELECT doc_id, string_agg(text, ' ' ORDER BY text) AS text, count(*) AS n_texts
FROM cleaned GROUP BY doc_id
