-- Cleaned logged queries by searches, sessions and first issue.
WITH searches AS (SELECT DISTINCT * FROM search_log),
keyed AS (SELECT query_id, session_id, issued_at, trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')) AS query_key FROM searches WHERE query_text IS NOT NULL)
SELECT query_key, count(DISTINCT query_id) AS n_searches, count(DISTINCT session_id) AS n_sessions,
       min(issued_at) AS first_issued
FROM keyed WHERE query_key <> '' GROUP BY query_key
