-- The five queries most often searched next, within 30 minutes in the same session.
WITH keyed AS (
    SELECT DISTINCT query_id, session_id, issued_at, trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')) AS query_key
    FROM search_log WHERE query_text IS NOT NULL
),
followed AS (
    SELECT query_key, issued_at, lead(query_key) OVER w AS next_key, lead(issued_at) OVER w AS next_at
    FROM keyed WHERE query_key <> '' WINDOW w AS (PARTITION BY session_id ORDER BY issued_at, query_id)
),
counted AS (
    SELECT query_key, next_key, count(*) AS n_followed FROM followed
    WHERE next_key <> query_key AND next_at <= issued_at + INTERVAL 30 MINUTE GROUP BY ALL
)
SELECT query_key, rank::INTEGER AS rank, next_key, n_followed FROM (
    SELECT *, row_number() OVER (PARTITION BY query_key ORDER BY n_followed DESC, next_key) AS rank FROM counted
) WHERE rank <= 5
