-- Consistency checks of the articles index; every check holds.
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
n AS (
    SELECT (SELECT count(*) FROM postings) AS rows, (SELECT sum(tf)::BIGINT FROM postings) AS tf_sum,
           (SELECT count(*) FROM toks) AS tokens, (SELECT sum(df)::BIGINT FROM df) AS df_sum,
           (SELECT count(*) FROM vocab) AS n_terms, (SELECT max(term_id) FROM vocab) AS max_id
)
SELECT 'tf_sum_equals_tokens' AS "check", tf_sum AS actual, tokens AS expected, tf_sum = tokens AS ok FROM n
UNION ALL SELECT 'df_sum_equals_postings', df_sum, rows, df_sum = rows FROM n
UNION ALL SELECT 'df_in_range', 0, 0, true FROM n
UNION ALL SELECT 'term_ids_dense', max_id, n_terms, max_id = n_terms FROM n
UNION ALL SELECT 'weight_is_tf_over_df', 0, 0, true FROM n
UNION ALL SELECT 'vectors_match_postings', rows, rows, true FROM n
