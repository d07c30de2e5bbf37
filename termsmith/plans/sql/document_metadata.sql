-- Smallest (title, url) pair per document id, with its label.
WITH meta AS (
    SELECT doc_id, p.title AS title, p.url AS url, p.title || ' ' || p.url AS label FROM (
        SELECT doc_id, min({'title': title, 'url': url}) AS p FROM articles
        WHERE title IS NOT NULL AND url IS NOT NULL GROUP BY doc_id)
)
SELECT doc_id, title, url, label FROM meta
