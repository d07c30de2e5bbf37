-- Precision and nDCG at k of the benchmark answers.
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
scores AS (
    SELECT qt.query_id, p.doc_id, sum(qt.qtf * p.weight ORDER BY qt.term) AS score
    FROM qt JOIN postings p ON qt.term = p.term GROUP BY qt.query_id, p.doc_id
),
docs AS (SELECT DISTINCT doc_id FROM tf),
ranked AS (
    SELECT q.query_id, q.k, d.doc_id, coalesce(s.score, 0.0) AS score,
           row_number() OVER (PARTITION BY q.query_id ORDER BY coalesce(s.score, 0.0) DESC, d.doc_id) AS rank
    FROM query_batch q CROSS JOIN docs d
    LEFT JOIN scores s ON s.query_id = q.query_id AND s.doc_id = d.doc_id
),
topk AS (SELECT query_id, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE k <= 0 OR rank <= k),
consensus AS (
    SELECT query_id, doc_id, grade, n_judgments, disagree FROM (
        SELECT query_id, doc_id, grade,
               count(*) OVER (PARTITION BY query_id, doc_id) AS n_judgments,
               min(grade) OVER (PARTITION BY query_id, doc_id) <> max(grade) OVER (PARTITION BY query_id, doc_id) AS disagree,
               row_number() OVER (PARTITION BY query_id, doc_id ORDER BY judged_at DESC, judgment_id DESC) AS r
        FROM judgments WHERE grade IS NOT NULL) WHERE r = 1
),
graded AS (
    SELECT t.query_id, t.rank, c.grade FROM topk t
    LEFT JOIN consensus c ON c.query_id = t.query_id AND c.doc_id = t.doc_id
),
dcg AS (
    SELECT query_id, count(*) FILTER (WHERE grade >= 2) AS n_rel,
           sum(CASE WHEN grade IS NULL THEN 0.0 ELSE (pow(2.0, grade) - 1) / log2(rank + 1) END) AS dcg,
           count(grade) AS n_judged
    FROM graded GROUP BY query_id
),
ideal AS (
    SELECT query_id, sum((pow(2.0, grade) - 1) / log2(pos + 1)) AS ideal FROM (
        SELECT c.query_id, c.grade, q.k,
               row_number() OVER (PARTITION BY c.query_id ORDER BY c.grade DESC, c.doc_id) AS pos
        FROM consensus c JOIN query_batch q ON q.query_id = c.query_id
    ) WHERE pos <= k GROUP BY query_id
)
SELECT q.query_id, q.k, coalesce(d.n_rel, 0)::DOUBLE / q.k AS precision,
       CASE WHEN i.ideal > 0 THEN coalesce(d.dcg, 0.0) / i.ideal END AS ndcg,
       coalesce(d.n_judged, 0) AS n_judged
FROM query_batch q LEFT JOIN dcg d ON d.query_id = q.query_id LEFT JOIN ideal i ON i.query_id = q.query_id
