-- Ids with several distinct (title, url) pairs and the smallest pair.
WITH pairs AS (
    SELECT DISTINCT doc_id, title, url FROM articles WHERE title IS NOT NULL AND url IS NOT NULL
)
SELECT doc_id, min({'t': title, 'u': url}).t AS title, min({'t': title, 'u': url}).u AS url,
       count(*) AS n_pairs
FROM pairs GROUP BY doc_id HAVING count(*) > 1
