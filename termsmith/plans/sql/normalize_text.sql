-- Logged query texts with their cleaned form.
SELECT query_id, query_text, trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')) AS clean_text
FROM search_log WHERE query_text IS NOT NULL
