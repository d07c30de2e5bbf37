-- Terms of each benchmark query and their counts.
WITH qtoks AS (
    SELECT query_id, term FROM (
        SELECT query_id, unnest(string_split(trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ')) AS term FROM query_batch
    ) WHERE term <> ''
),
qt AS (SELECT query_id, term, count(*) AS qtf FROM qtoks GROUP BY query_id, term)
SELECT query_id, term, qtf FROM qt
