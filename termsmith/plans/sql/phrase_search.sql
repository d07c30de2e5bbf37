-- Documents that hold a benchmark text's words side by side and in order.
WITH words AS (
    SELECT doc_id, unnest(w) AS term, generate_subscripts(w, 1) AS position FROM (
        SELECT doc_id, string_split(trim(regexp_replace(regexp_replace(text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ') AS w FROM documents WHERE text IS NOT NULL)
),
toks AS (SELECT * FROM words WHERE term <> ''),
tf AS (SELECT doc_id, term, count(*) AS tf FROM toks GROUP BY doc_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
qwords AS (
    SELECT query_id, unnest(w) AS term, generate_subscripts(w, 1) AS place FROM (
        SELECT item_id AS query_id, string_split(trim(regexp_replace(regexp_replace(text, '[^A-Za-z0-9_''\x09-\x0D\x20-]', '', 'g'), '[\x09-\x0D\x20]+', ' ', 'g')), ' ') AS w FROM benchmark WHERE text IS NOT NULL)
),
qtoks AS (SELECT * FROM qwords WHERE term <> ''),
lengths AS (SELECT query_id, count(*) AS n FROM qtoks GROUP BY query_id),
starts AS (
    SELECT q.query_id, t.doc_id, t.position - q.place AS start, count(*) AS held
    FROM qtoks q JOIN toks t ON q.term = t.term GROUP BY ALL
),
found AS (
    SELECT s.query_id, s.doc_id, count(*) AS n_occurrences
    FROM starts s JOIN lengths l ON s.query_id = l.query_id AND s.held = l.n GROUP BY ALL
),
qt AS (SELECT query_id, term, count(*) AS qtf FROM qtoks GROUP BY query_id, term),
scores AS (
    SELECT f.query_id, f.doc_id, f.n_occurrences, sum(qt.qtf * (tf.tf::DOUBLE / df.df) ORDER BY qt.term) AS score
    FROM found f JOIN qt ON qt.query_id = f.query_id JOIN tf ON tf.doc_id = f.doc_id AND tf.term = qt.term JOIN df ON df.term = qt.term
    GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank FROM scores)
SELECT query_id, rank::INTEGER AS rank, doc_id, score, n_occurrences FROM ranked WHERE rank <= 10
