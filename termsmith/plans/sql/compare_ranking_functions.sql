-- nDCG of the benchmark queries ranked by tf / df and by BM25, and the documents both return.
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
qtoks AS (
    SELECT query_id, term FROM (
        SELECT query_id, unnest(string_split(trim(regexp_replace(regexp_replace(query_text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ')) AS term FROM query_batch
    ) WHERE term <> ''
),
qt AS (SELECT query_id, term, count(*) AS qtf FROM qtoks GROUP BY query_id, term),
docs AS (SELECT doc_id, sum(tf) AS len FROM tf GROUP BY doc_id),
size AS (SELECT count(*) AS n, avg(len) AS mean FROM docs),
scores AS (
    SELECT qt.query_id, tf.doc_id, sum(qt.qtf * (tf.tf::DOUBLE / df.df) ORDER BY qt.term) AS product,
           round(sum(qt.qtf * ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf.tf / (tf.tf + 1.2 * (0.25 + 0.75 * len / mean)) ORDER BY qt.term), 9) AS bm25
    FROM qt JOIN tf ON qt.term = tf.term JOIN df ON df.term = tf.term JOIN docs ON docs.doc_id = tf.doc_id CROSS JOIN size
    GROUP BY qt.query_id, tf.doc_id
),
consensus AS (
    SELECT query_id, doc_id, grade, n_judgments, disagree FROM (
        SELECT query_id, doc_id, grade,
               count(*) OVER (PARTITION BY query_id, doc_id) AS n_judgments,
               min(grade) OVER (PARTITION BY query_id, doc_id) <> max(grade) OVER (PARTITION BY query_id, doc_id) AS disagree,
               row_number() OVER (PARTITION BY query_id, doc_id ORDER BY judged_at DESC, judgment_id DESC) AS r
        FROM judgments WHERE grade IS NOT NULL) WHERE r = 1
),
ranked AS (
    SELECT q.query_id, q.k, d.doc_id, coalesce(c.grade, 0) AS grade,
           row_number() OVER (PARTITION BY q.query_id ORDER BY coalesce(product, 0.0) DESC, d.doc_id) AS by_product,
           row_number() OVER (PARTITION BY q.query_id ORDER BY coalesce(bm25, 0.0) DESC, d.doc_id) AS by_bm25
    FROM query_batch q CROSS JOIN docs d
    LEFT JOIN scores s ON s.query_id = q.query_id AND s.doc_id = d.doc_id
    LEFT JOIN consensus c ON c.query_id = q.query_id AND c.doc_id = d.doc_id
),
gained AS (
    SELECT query_id,
           coalesce(sum((pow(2.0, grade) - 1) / log2(by_product + 1)) FILTER (WHERE k <= 0 OR by_product <= k), 0) AS product,
           coalesce(sum((pow(2.0, grade) - 1) / log2(by_bm25 + 1)) FILTER (WHERE k <= 0 OR by_bm25 <= k), 0) AS bm25,
           count(*) FILTER (WHERE k <= 0 OR greatest(by_product, by_bm25) <= k) AS n_common
    FROM ranked GROUP BY query_id
),
ideal AS (
    SELECT query_id, sum((pow(2.0, grade) - 1) / log2(pos + 1)) AS ideal FROM (
        SELECT c.query_id, c.grade, q.k, row_number() OVER (PARTITION BY c.query_id ORDER BY c.grade DESC, c.doc_id) AS pos
        FROM consensus c JOIN query_batch q ON q.query_id = c.query_id
    ) WHERE k <= 0 OR pos <= k GROUP BY query_id
)
SELECT q.query_id, CASE WHEN ideal > 0 THEN g.product / ideal END AS ndcg_product,
       CASE WHEN ideal > 0 THEN g.bm25 / ideal END AS ndcg_bm25, coalesce(g.n_common, 0) AS n_common
FROM query_batch q LEFT JOIN gained g ON g.query_id = q.query_id LEFT JOIN ideal i ON i.query_id = q.query_id
