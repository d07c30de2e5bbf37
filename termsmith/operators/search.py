"""Ranked retrieval: score documents against queries and keep the best k.

A query is cleaned and split like a document; ``qtf`` is how often a term
occurs in it, so a repeated word weighs more.  The score of a document is
the dot product ``sum(qtf * weight)`` over the terms the two share (any one
shared term suffices; unknown terms add nothing).  Every indexed document
takes part in the ranking, so documents sharing no term rank after all
matches with score 0.  Order is score descending, then doc_id ascending, so
ties (copies of a text tie in every ranking) are resolved the same way on
every run.

The general form of a query here is a weighted term list
``(query_id, term, qweight)``; plain text queries use ``qtf`` as the weight,
and query expansion or more-like-this searches use other weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsmith.functions.scoring import ordered_sum
from termsmith.functions.text import clean_text, query_key, tokens
from termsmith.operators import terms
from termsmith.operators.best_hits import best_scores
from termsmith.session import checkpoint_root

# Queries asking for at most this many results are padded with zero-score
# documents from a broadcast table of the smallest document ids; larger
# limits ("everything") join the full numbered document table.
PAD_LITERAL_LIMIT = 10_000
# Query-term tables known to hold at most this many rows are broadcast.
BROADCAST_TERMS_LIMIT = 1_000_000
# Hit-id sets known to hold at most this many rows are broadcast.
BROADCAST_HITS_LIMIT = 1_000_000
# Queries asking for at most this many results are trimmed per map task
# (2 * BOUNDED_K must stay within Spark's window group limit threshold, 1000).
BOUNDED_K = 500
# Matches of a query term and a document that one task scores, on average.
TASK_MATCHES = 2_000_000
# Widths of the fixed-column scoring tiers (queries with up to 4, then up to
# 16 distinct terms); longer queries gather their products in a list.
SLOT_TIERS = (4, 16)
POSITIONAL_TERMS = SLOT_TIERS[-1]


def query_term_counts(queries: DataFrame, id_col: str = "query_id",
                      text_col: str = "query_text") -> DataFrame:
    """(query_id, term, qtf): terms of each query and their counts."""
    return (queries.select(F.col(id_col).alias("query_id"),
                           F.explode(tokens(clean_text(text_col))).alias("term"))
            .groupBy("query_id", "term").agg(F.count("*").alias("qtf")))


def match_terms(query_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """(query_id, doc_id, term, qtf, weight): shared terms of queries and documents."""
    return (query_terms.join(postings.select("term", "doc_id", "weight"), "term")
            .select("query_id", "doc_id", "term", "qtf", "weight"))


def relevance_scores(weighted_terms: DataFrame, postings: DataFrame,
                     weight_col: str = "qtf", n_terms: int | None = None) -> DataFrame:
    """(query_id, doc_id, score) for every document sharing a term with a query.

    ``weighted_terms`` is (query_id, term, <weight_col>).  Products are summed
    in term order, so equal documents get bit-identical scores (see
    :mod:`termsmith.functions.scoring`).

    Queries are scored in tiers by their number of distinct terms, each tier
    joining only its own query terms with the postings:

    * one term: the score is the single product, no aggregation at all;
    * up to ``POSITIONAL_TERMS``: each term's rank within its query picks a
      column, one ``max`` per column gathers the products of a (query,
      document) pair, and a left fold adds them in rank order - plain hash
      aggregates with partial aggregation;
    * longer queries (documents used as queries, say) gather their products
      in a sorted list.

    When the caller knows the query terms number at most ``n_terms`` and
    that is within ``BROADCAST_TERMS_LIMIT``, the terms are broadcast and the
    postings are streamed in their own partitioning: with postings
    partitioned by document, the sums then need no shuffle at all.
    """
    w = weighted_terms.select("query_id", "term", F.col(weight_col).alias("_qw"))
    in_query = Window.partitionBy("query_id")
    ranked = w.withColumn("_pos", F.row_number().over(in_query.orderBy("term"))) \
              .withColumn("_n", F.count("*").over(in_query))
    weights = postings.select("term", "doc_id", "weight")

    def matched(lo: int, hi: int | None) -> DataFrame:
        tier = ranked.filter(F.col("_n") > lo)
        if hi is not None:
            tier = tier.filter(F.col("_n") <= hi)
        if n_terms is not None and n_terms <= BROADCAST_TERMS_LIMIT:
            tier = F.broadcast(tier)
        return tier.join(weights, "term").withColumn("_v", F.col("_qw") * F.col("weight"))

    parts = [matched(0, 1).select("query_id", "doc_id", (F.lit(0.0) + F.col("_v")).alias("score"))]
    lo = 1
    for width in SLOT_TIERS:
        slots = [F.max(F.when(F.col("_pos") == p, F.col("_v"))).alias(f"_v{p}") for p in range(1, width + 1)]
        fold = F.aggregate(F.array(*[F.col(f"_v{p}") for p in range(1, width + 1)]),
                           F.lit(0.0).cast("double"), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
        parts.append(matched(lo, width).groupBy("query_id", "doc_id").agg(*slots)
                     .select("query_id", "doc_id", fold.alias("score")))
        lo = width
    parts.append(matched(lo, None).groupBy("query_id", "doc_id")
                 .agg(ordered_sum("term", "_v").alias("score")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dealt_by_matches(weighted_terms: DataFrame, postings: DataFrame) -> DataFrame:
    """(term, doc_id, weight) of the terms asked for, in so many parts by document that no task scores many matches.

    The matches of queries and documents grow with both, so the size of the
    postings alone would leave ever more of them to each task.
    """
    asked = weighted_terms.groupBy("term").agg(F.count("*").alias("_n"))
    wanted = postings.select("term", "doc_id", "weight").join(asked, "term")
    n_matches = wanted.agg(F.sum("_n")).first()[0] or 0
    n_parts = max(int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_matches // TASK_MATCHES + 1)
    return wanted.drop("_n").repartition(n_parts, "doc_id")


def _by_shuffle(table: DataFrame) -> DataFrame:
    """A table with a row for each search or query, to be joined by shuffling.

    Spark takes stored tables for as small as their compressed files, and would
    gather such a table in the driver to send it to every task.
    """
    return table.hint("merge")


def effective_limits(limits: DataFrame, n_docs: int) -> DataFrame:
    """(query_id, k_eff): k, or every document when k <= 0 or k exceeds them."""
    return limits.select("query_id", _k_eff(F.col("k"), n_docs).alias("k_eff"))


def _k_eff(k: Column, n_docs: int) -> Column:
    return F.when((k <= 0) | (k > F.lit(n_docs)), F.lit(n_docs)).otherwise(k).cast("long")


def _ranked_whole(candidates: DataFrame) -> DataFrame:
    """Ranks 1..k_eff of padded candidates, each document once; for long rankings."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    unique = candidates.groupBy("query_id", "k_eff", "doc_id").agg(F.max("score").alias("score"))
    return (unique.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= F.col("k_eff"))
            .select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def _ranked_head(candidates: DataFrame, cap: int) -> DataFrame:
    """Rank padded candidates per query; keep each document once, then ranks 1..k_eff.

    The first ``row_number`` is capped (a literal 2 * max k), so Spark trims
    every query on the map side before the shuffle.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("doc_id"))
    numbered = candidates.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= F.lit(cap))
    head = numbered.filter(F.col("_r") <= 2 * F.col("k_eff"))
    best_of_doc = Window.partitionBy("query_id", "doc_id").orderBy(F.desc("score"))
    unique = head.withColumn("_d", F.row_number().over(best_of_doc)).filter(F.col("_d") == 1)
    ranked = unique.withColumn("rank", F.row_number().over(order))
    return (ranked.filter(F.col("rank") <= F.col("k_eff"))
            .select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def top_k(scores: DataFrame, limits: DataFrame, docs: DataFrame,
          n_docs: int | None = None, k_max: int | None = None) -> DataFrame:
    """(query_id, rank, doc_id, score): the first k of each query's ranking.

    ``limits`` is (query_id, k); ``docs`` is (doc_id) of all ranked
    documents.  A tie at the cut does not extend the list.  When fewer than k
    documents match, the ranking continues with the smallest unmatched ids
    at score 0: the k smallest document ids are added at score 0, which
    equals the head of the full ranking because every real score is positive.

    A matched document among those padding ids appears twice; it can push
    each row down by at most one place per better document, so the first
    2k rows of the padded list hold the first k documents, and duplicates
    are dropped within those few rows, in the same partitions.

    When every query asks for at most ``BOUNDED_K`` results, the per-query
    ``row_number`` is capped by a literal 2 * max(k): Spark then trims each
    query to that many rows on the map side, before the shuffle (window
    group limit), so a query matching most of the collection costs a
    partial top-k per task rather than one huge sort.  Batches mixing in
    larger limits should be split by the caller (as :func:`search` does);
    queries asking for more are ranked in full, their answer being that
    large anyway.
    """
    if n_docs is None:
        n_docs = docs.count()
    lim = effective_limits(limits, n_docs)
    if k_max is None:
        k_max = lim.agg(F.max("k_eff")).first()[0] or 0
    if k_max == 0:
        return scores.sparkSession.createDataFrame(
            [], "query_id long, rank int, doc_id long, score double")

    # Each query is padded with the documents at positions 1..k_eff of the
    # id order.  When k is bounded that is the first k_max ids (a sorted limit,
    # at most PAD_LITERAL_LIMIT rows), numbered and broadcast, and joined on
    # position.  For queries that want (nearly) every document the padding is
    # as large as the answer: the limits, one small row a query, are sent to the
    # numbered documents instead, so that no task or driver holds the padding.
    if k_max <= PAD_LITERAL_LIMIT:
        head = docs.select("doc_id").orderBy("doc_id").limit(k_max)
        numbered = F.broadcast(head.withColumn("_pos", F.row_number().over(Window.orderBy("doc_id"))))
        padding = (lim.select("query_id", "k_eff",
                              F.explode(F.sequence(F.lit(1), F.col("k_eff").cast("int"))).alias("_pos"))
                   .join(numbered, "_pos"))
    else:
        n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        numbered = terms.number_in_order(docs, "doc_id").repartition(n_parts, "doc_id")
        padding = numbered.join(F.broadcast(lim), F.col("_pos") <= F.col("k_eff"))

    scored = scores.join(lim, "query_id").select("query_id", "k_eff", "doc_id", "score")
    candidates = scored.unionByName(padding.select("query_id", "k_eff", "doc_id", F.lit(0.0).alias("score")))
    return _ranked_head(candidates, 2 * k_max) if k_max <= BOUNDED_K else _ranked_whole(candidates)


def rank_all(scores: DataFrame, queries: DataFrame, docs: DataFrame) -> DataFrame:
    """(query_id, rank, doc_id, score): the whole ranking of every query.

    The answer holds one row per (query, document); it is produced as the
    top-k with k = every document.
    """
    return top_k(scores, queries.select("query_id", F.lit(0).alias("k")), docs)


def score_groups(ranked: DataFrame) -> DataFrame:
    """(query_id, group_rank, score, doc_id, group_size): ties within a ranking.

    Documents of one query with bit-identical scores form a group; groups
    are numbered by descending score.
    """
    per_query = Window.partitionBy("query_id").orderBy(F.desc("score"))
    per_group = Window.partitionBy("query_id", "score")
    return ranked.select(
        "query_id",
        F.dense_rank().over(per_query).cast("int").alias("group_rank"),
        "score", "doc_id",
        F.count("*").over(per_group).alias("group_size"))


def attach_labels(hits: DataFrame, metadata: DataFrame, max_hits: int | None = None) -> DataFrame:
    """Hits with title, url and label; hits without metadata keep NULLs.

    The metadata table is as large as the collection while the hits are a
    few per query, so it is first cut down to the hit documents with a
    semi-join; the outer join then touches only those rows.  When the caller
    knows the hits are at most ``max_hits`` rows (queries times k) and that
    bound is small, the hit ids are broadcast so the metadata is filtered
    as it is scanned, without a shuffle; otherwise adaptive execution
    chooses at run time.  More hits than that can name every document, so
    the metadata is joined as it is, and the hits are worked out only once.
    """
    if max_hits is not None and max_hits > BROADCAST_HITS_LIMIT:
        return hits.join(metadata.select("doc_id", "title", "url", "label"), "doc_id", "left")
    hit_ids = hits.select("doc_id").distinct()
    if max_hits is not None:
        hit_ids = F.broadcast(hit_ids)
    needed = metadata.join(hit_ids, "doc_id", "left_semi")
    return hits.join(needed.select("doc_id", "title", "url", "label"), "doc_id", "left")


def key_term_counts(keys: DataFrame, key_col: str = "query_id") -> DataFrame:
    """(query_id, term, qtf) of cleaned query keys, computed row by row.

    ``keys`` holds ``query_id`` and the cleaned key text in ``key_col``.
    Each key's distinct terms are exploded and counted within the key, so
    no shuffle is needed.
    """
    toks = tokens(F.col(key_col))
    return (keys.select("query_id", toks.alias("_t"))
            .select("query_id", "_t", F.explode(F.array_distinct("_t")).alias("term"))
            .select("query_id", "term",
                    F.size(F.filter("_t", lambda t: t == F.col("term"))).cast("long").alias("qtf")))


def _ranked(weighted_terms: DataFrame, limits: DataFrame, postings: DataFrame, docs: DataFrame, n_docs: int, k_max: int,
            n_terms: int, weight_col: str = "qtf", decimals: int | None = None) -> DataFrame:
    """:func:`top_k` of queries that all ask for at most ``BOUNDED_K`` results, or all for more."""
    if k_max <= BOUNDED_K:
        limits = _by_shuffle(limits)
        tolerance = 0.0 if decimals is None else 2 * 10.0**-decimals
        scores = best_scores(weighted_terms.join(limits, "query_id"), postings, n_terms, weight_col, tolerance)
    else:
        scores = relevance_scores(weighted_terms, dealt_by_matches(weighted_terms, postings), weight_col, n_terms)
    if decimals is not None:
        scores = scores.withColumn("score", F.round("score", decimals))
    return top_k(scores, limits, docs, n_docs, k_max)


def rank_weighted(weighted_terms: DataFrame, limits: DataFrame, postings: DataFrame, docs: DataFrame,
                  weight_col: str) -> DataFrame:
    """(query_id, rank, doc_id, score): the first k documents of queries given as weighted terms.

    ``weighted_terms`` is (query_id, term, <weight_col>) with positive weights,
    ``limits`` is (query_id, k).
    """
    n_docs, n_terms = docs.count(), weighted_terms.count()
    limits = effective_limits(limits.dropna(), n_docs).groupBy("query_id").agg(F.max("k_eff").alias("k"))
    ranked = limits.sparkSession.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    for subset in (limits.filter(F.col("k") <= BOUNDED_K), limits.filter(F.col("k") > BOUNDED_K)):
        if k_max := subset.agg(F.max("k")).first()[0]:
            own = weighted_terms.join(subset.select("query_id"), "query_id", "left_semi")
            ranked = ranked.unionByName(_ranked(own, subset, postings, docs, n_docs, k_max, n_terms, weight_col))
    return ranked


def rank_keys(keys: DataFrame, postings: DataFrame, docs: DataFrame, n_docs: int,
              decimals: int | None = None) -> DataFrame:
    """(key, k, rank, doc_id, score): the first k documents of each query key.

    ``keys`` is (key, k) with distinct rows and k already bounded by the
    document count.  Keys are numbered once (the table is
    checkpointed, so the ids are stable) and ranked by number, which hashes
    and compares far faster than query strings.  Keys asking for at most
    ``BOUNDED_K`` results and keys asking for more are ranked separately,
    so that of the first group only the best matches leave a task
    (:mod:`termsmith.operators.best_hits`).  With ``decimals``, scores are
    rounded before they are compared.
    """
    short, long = _rank_keys(keys, postings, docs, n_docs, decimals)
    return short.unionByName(long)


def _rank_keys(keys: DataFrame, postings: DataFrame, docs: DataFrame, n_docs: int, decimals: int | None) -> list[DataFrame]:
    """:func:`rank_keys` of keys asking for at most ``BOUNDED_K`` results, and of those asking for more."""
    checkpoint_root(keys.sparkSession)
    keys = keys.withColumn("query_id", F.monotonically_increasing_id()).checkpoint()
    bounded = F.col("k") <= BOUNDED_K
    n_key_terms = F.size(F.array_distinct(tokens("key")))
    stats = keys.agg(F.max(F.when(bounded, F.col("k"))).alias("small"),
                     F.max(F.when(~bounded, F.col("k"))).alias("large"),
                     F.sum(n_key_terms).alias("terms")).first()
    parts = []
    for subset, k_max in ((keys.filter(bounded), stats.small), (keys.filter(~bounded), stats.large)):
        if k_max:
            limits = subset.select("query_id", "k")
            ranked = _ranked(key_term_counts(subset, "key"), limits, postings, docs, n_docs, k_max, stats.terms, decimals=decimals)
            ranked = ranked.join(_by_shuffle(subset.select("query_id", "key", "k")), "query_id")
            parts.append(ranked.select("key", "k", "rank", "doc_id", "score"))
        else:
            parts.append(keys.sparkSession.createDataFrame([], "key string, k long, rank int, doc_id long, score double"))
    return parts


def rank_queries(queries: DataFrame, postings: DataFrame, docs: DataFrame, n_docs: int | None = None,
                 decimals: int | None = None) -> DataFrame:
    """(query_id, rank, doc_id, score) of a table of (query_id, query_text, k) queries.

    Ranks run 1..k (every document when k <= 0); a query without a text gets no
    rows.  Any postings with a ``weight`` can be given.  Searches are ranked once per distinct
    query key (same terms, same counts; :func:`rank_keys`), so a query
    repeated by many users - common in search logs - is scored once; the
    ranking is then shared by all searches with that key.  Searches for more
    than ``BOUNDED_K`` results have a ranking of their own, so that one of them
    does not make all others of its text read the whole ranking.  The per-search
    keys are checkpointed: the query table is read once for the key table
    and the fan-out.
    """
    return _rank_queries(queries, postings, docs, n_docs, decimals)[0]


def _rank_queries(queries: DataFrame, postings: DataFrame, docs: DataFrame, n_docs: int | None,
                  decimals: int | None) -> tuple[DataFrame, int]:
    """The hits of :func:`rank_queries` and the most rows that they can have."""
    if n_docs is None:
        n_docs = docs.count()
    checkpoint_root(queries.sparkSession)
    per_search = queries.select("query_id", query_key("query_text").alias("key"),
                                _k_eff(F.col("k"), n_docs).alias("k_eff")).checkpoint()
    per_search = per_search.withColumn("deep", F.col("k_eff") > BOUNDED_K)
    keys = per_search.groupBy("key", "deep").agg(F.max("k_eff").alias("k")).select("key", "k")
    short, long = _rank_keys(keys, postings, docs, n_docs, decimals)
    stats = per_search.agg(F.sum("k_eff").alias("hits"), F.count_if("deep").alias("deep")).first()
    hits = _by_shuffle(per_search.filter("NOT deep")).join(short, "key")
    if stats.deep:
        # Long rankings are far larger than the few searches that ask for them, so they stay where they are.
        deep = per_search.filter("deep")
        deep = F.broadcast(deep) if stats.deep <= BROADCAST_HITS_LIMIT else _by_shuffle(deep)
        hits = hits.unionByName(deep.join(long, "key"))
    return hits.filter(F.col("rank") <= F.col("k_eff")).select("query_id", "rank", "doc_id", "score"), stats.hits or 0


def search(queries: DataFrame, postings: DataFrame, docs: DataFrame,
           metadata: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Answer a table of (query_id, query_text, k) queries.

    Result: (query_id, rank, doc_id, score, title, url, label), ranked by
    :func:`rank_queries`.
    """
    hits, max_hits = _rank_queries(queries, postings, docs, n_docs, None)
    return attach_labels(hits, metadata, max_hits=max_hits).select(
        "query_id", "rank", "doc_id", "score", "title", "url", "label")
