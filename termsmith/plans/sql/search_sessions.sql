-- Activity bursts of each session separated by more than thirty minutes.
WITH searches AS (SELECT DISTINCT * FROM search_log),
g AS (
    SELECT *, CASE WHEN lag(issued_at) OVER (PARTITION BY session_id ORDER BY issued_at, query_id) IS NULL
                     OR issued_at - lag(issued_at) OVER (PARTITION BY session_id ORDER BY issued_at, query_id) > INTERVAL 30 minute
                   THEN 1 ELSE 0 END AS new_burst
    FROM searches
),
b AS (SELECT *, sum(new_burst) OVER (PARTITION BY session_id ORDER BY issued_at, query_id) AS burst FROM g)
SELECT session_id, min(issued_at) AS burst_start, max(issued_at) + INTERVAL 30 minute AS burst_end,
       count(*) AS n_searches, count(DISTINCT trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g'))) AS n_distinct_queries
FROM b GROUP BY session_id, burst
