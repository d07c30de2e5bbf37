-- Known terms and reached documents of every benchmark query.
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
qtoks AS (
    SELECT query_id, term FROM (
        SELECT query_id, unnest(string_split(trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ')) AS term FROM query_batch
    ) WHERE term <> ''
),
qt AS (SELECT query_id, term, count(*) AS qtf FROM qtoks GROUP BY query_id, term),
per_query AS (
    SELECT qt.query_id, count(*) AS n_terms, count(df.df) AS n_known, max(df.df) AS max_df
    FROM qt LEFT JOIN df ON qt.term = df.term GROUP BY qt.query_id
),
reach AS (
    SELECT qt.query_id, count(DISTINCT tf.doc_id) AS n_matching_docs
    FROM qt JOIN tf ON qt.term = tf.term GROUP BY qt.query_id
)
SELECT q.query_id, coalesce(p.n_terms, 0) AS n_terms, coalesce(p.n_known, 0) AS n_known,
       coalesce(r.n_matching_docs, 0) AS n_matching_docs, p.max_df
FROM query_batch q LEFT JOIN per_query p ON q.query_id = p.query_id
LEFT JOIN reach r ON q.query_id = r.query_id
