-- Cleaned body text of every article row with a text.
SELECT doc_id, trim(regexp_replace(regexp_replace(text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')) AS text FROM articles WHERE text IS NOT NULL
