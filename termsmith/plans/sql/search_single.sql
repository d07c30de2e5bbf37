-- The default query 'solar kettle descaling' with k = 3.
WITH cleaned AS (
    SELECT DISTINCT doc_id, trim(regexp_replace(regexp_replace(text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')) AS text
    FROM articles WHERE text IS NOT NULL
),
toks AS (
    SELECT doc_id, term FROM (
        SELECT doc_id, unnest(string_split(text, ' ')) AS term FROM cleaned
    ) WHERE term <> ''
),
tf AS (SELECT doc_id, term, count(*) AS tf FROM toks GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
vocab AS (SELECT term, row_number() OVER (ORDER BY term) AS term_id FROM df),
postings AS (
    SELECT tf.term, vocab.term_id, tf.doc_id, tf.tf, df.df, tf.tf::DOUBLE / df.df AS weight
    FROM tf JOIN df ON tf.term = df.term JOIN vocab ON tf.term = vocab.term
),
qt AS (
    SELECT term, count(*) AS qtf FROM (
        SELECT unnest(string_split(trim(regexp_replace(regexp_replace('solar kettle descaling', '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ')) AS term
    ) WHERE term <> '' GROUP BY term
),
scores AS (
    SELECT p.doc_id, sum(qt.qtf * p.weight ORDER BY qt.term) AS score
    FROM qt JOIN postings p ON qt.term = p.term GROUP BY p.doc_id
),
docs AS (SELECT DISTINCT doc_id FROM tf),
ranked AS (
    SELECT d.doc_id, coalesce(s.score, 0.0) AS score,
           row_number() OVER (ORDER BY coalesce(s.score, 0.0) DESC, d.doc_id) AS rank
    FROM docs d LEFT JOIN scores s ON s.doc_id = d.doc_id
),
meta AS (
    SELECT doc_id, p.title AS title, p.url AS url, p.title || ' ' || p.url AS label FROM (
        SELECT doc_id, min({'title': title, 'url': url}) AS p FROM articles
        WHERE title IS NOT NULL AND url IS NOT NULL GROUP BY doc_id)
)
SELECT r.rank::INTEGER AS rank, r.doc_id, r.score, m.title, m.url, m.label
FROM ranked r LEFT JOIN meta m ON r.doc_id = m.doc_id WHERE r.rank <= 3
