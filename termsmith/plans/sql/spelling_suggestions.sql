-- The nearest indexed term for every searched term that no article contains.
WITH vocabulary AS (
    SELECT term, count(DISTINCT doc_id) AS df FROM (
        SELECT doc_id, unnest(string_split(trim(regexp_replace(regexp_replace(text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ')) AS term FROM articles WHERE text IS NOT NULL)
    WHERE term <> '' GROUP BY term
),
searched AS (
    SELECT term, count(DISTINCT query_id) AS n_searches FROM (
        SELECT query_id, unnest(string_split(trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ')) AS term FROM search_log WHERE query_text IS NOT NULL)
    WHERE term <> '' GROUP BY term
),
unknown AS (SELECT * FROM searched WHERE term NOT IN (SELECT term FROM vocabulary)),
near AS (
    SELECT u.term, v.term AS suggestion, v.df, levenshtein(lower(u.term), lower(v.term)) AS distance
    FROM unknown u JOIN vocabulary v ON abs(length(u.term) - length(v.term)) <= 2
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY term ORDER BY distance, df DESC, suggestion) AS place
    FROM near WHERE distance <= CASE WHEN length(term) < 6 THEN 1 ELSE 2 END
)
SELECT u.term, u.n_searches, b.suggestion, b.distance::INTEGER AS distance, b.df
FROM unknown u LEFT JOIN best b ON u.term = b.term AND b.place = 1
