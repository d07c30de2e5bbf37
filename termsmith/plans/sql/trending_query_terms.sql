-- Ten most searched terms per one-day window sliding by six hours.
WITH searches AS (SELECT DISTINCT * FROM search_log),
st AS (
    SELECT DISTINCT query_id, issued_at, term FROM (
        SELECT query_id, issued_at, unnest(string_split(trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ')) AS term
        FROM searches WHERE query_text IS NOT NULL
    ) WHERE term <> ''
),
win AS (
    SELECT time_bucket(INTERVAL 6 hour, issued_at) - INTERVAL 6 hour * o AS window_start, term
    FROM st, range(0, 4) AS r(o)
),
counts AS (SELECT window_start, term, count(*) AS n FROM win GROUP BY ALL)
SELECT window_start, rank::INTEGER AS rank, term, n FROM (
    SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, term) AS rank FROM counts
) WHERE rank <= 10
