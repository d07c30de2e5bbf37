-- One grade per judged pair: the latest judgment wins.
WITH consensus AS (
    SELECT query_id, doc_id, grade, n_judgments, disagree FROM (
        SELECT query_id, doc_id, grade,
               count(*) OVER (PARTITION BY query_id, doc_id) AS n_judgments,
               min(grade) OVER (PARTITION BY query_id, doc_id) <> max(grade) OVER (PARTITION BY query_id, doc_id) AS disagree,
               row_number() OVER (PARTITION BY query_id, doc_id ORDER BY judged_at DESC, judgment_id DESC) AS r
        FROM judgments WHERE grade IS NOT NULL) WHERE r = 1
)
SELECT query_id, doc_id, grade, n_judgments, disagree FROM consensus
