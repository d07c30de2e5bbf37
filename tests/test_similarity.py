"""Near-duplicate clusters and query feedback against brute-force versions."""

import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from termsmith.operators import feedback, search
from termsmith.plans.common import LiveIndex


def brute_clusters(sets, threshold=0.8, min_terms=5):
    ids = sorted(d for d, s in sets.items() if len(s) >= min_terms)
    parent = {d: d for d in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in itertools.combinations(ids, 2):
        sa, sb = sets[a], sets[b]
        if len(sa & sb) / len(sa | sb) >= threshold:
            parent[find(a)] = find(b)
    groups = defaultdict(list)
    for d in ids:
        groups[find(d)].append(d)
    return {d: (min(g), len(g)) for g in groups.values() if len(g) > 1 for d in g}


def brute_feedback(postings, queries, rounds=2):
    by_term = defaultdict(dict)
    by_doc = defaultdict(dict)
    for t, d, w in postings:
        by_term[t][d] = w
        by_doc[d][t] = w
    docs = sorted(by_doc)
    out = {}
    for qid, qw, k in queries:
        qw = dict(qw)
        for _ in range(rounds):
            scores = defaultdict(float)
            for t in sorted(qw):
                for d, w in by_term.get(t, {}).items():
                    scores[d] += qw[t] * w
            top = sorted((d for d in scores if scores[d] > 0), key=lambda d: (-scores[d], d))[:5]
            sums = defaultdict(float)
            for d in sorted(top):
                for t, w in by_doc[d].items():
                    sums[t] += w
            fresh = sorted((t for t in sums if t not in qw), key=lambda t: (-sums[t], t))[:10]
            for t in list(qw) + fresh:
                qw[t] = qw.get(t, 0.0) + 0.5 * sums.get(t, 0.0) / 5
        scores = {d: 0.0 for d in docs}
        for t in sorted(qw):
            for d, w in by_term.get(t, {}).items():
                scores[d] += qw[t] * w
        out[qid] = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]
    return out


def test_feedback_matches_brute_force(spark, sf_small):
    live = LiveIndex(spark, sf_small)
    postings = [(r.term, r.doc_id, r.weight) for r in live.postings.select("term", "doc_id", "weight").collect()]
    q = spark.createDataFrame([(1, "the and of", 5), (2, "zzz unknown", 3), (3, "kettle kettle descaling", 4)],
                              "query_id long, query_text string, k int")
    qt = search.query_term_counts(q)
    queries = []
    for qid, _, k in q.collect():
        queries.append((qid, [(r.term, float(r.qtf)) for r in qt.filter(F.col("query_id") == qid).collect()], k))
    weights = qt.select("query_id", "term", F.col("qtf").cast("double").alias("qw"))
    expanded = feedback.expand(weights, live.postings, 2)
    ranked = search.top_k(search.relevance_scores(expanded, live.postings, "qw"), q.select("query_id", "k"), live.docs)
    got = defaultdict(list)
    for r in ranked.orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.doc_id, r.score))
    want = brute_feedback(postings, queries)
    for qid in want:
        assert [d for d, _ in got[qid]] == [d for d, _ in want[qid]]
        assert [s for _, s in got[qid]] == pytest.approx([s for _, s in want[qid]], rel=1e-9)
