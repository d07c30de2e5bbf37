"""Physical plans: no Python in the hot path, pruning and pushdown reach the scan."""

import pytest
from pyspark.sql import functions as F

from termsmith.operators import search
from termsmith.plans import search_jobs
from termsmith.plans.common import LiveIndex
from termsmith.sources import index_store


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, sf_small, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("idx") / "index")
    search_jobs.build_index(spark, sf_small, folder)
    return folder


def test_term_lookup_reads_only_matching_row_groups(spark, stored):
    postings = index_store.read_index_table(spark, stored, "postings")
    text = plan(postings.filter(F.col("term").isin("solar", "the")).select("term", "doc_id"))
    assert "PushedFilters: [In(term" in text or "PushedFilters: [IsNotNull(term), In(term" in text
    assert "ReadSchema: struct<term:string,doc_id:bigint>" in text


def test_search_uses_no_python_and_limits_each_query_early(spark, stored):
    idx = index_store.load_index(spark, stored)
    q = spark.createDataFrame([(1, "the solar kettle", 5), (2, "and", 3)], "query_id long, query_text string, k int")
    res = search.search(q, idx.postings, idx.documents(), idx.metadata)
    res.collect()
    text = res._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    scores = search.relevance_scores(search.query_term_counts(q), idx.postings)
    top = search.top_k(scores, q.select("query_id", "k"), idx.documents())
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in top._jdf.queryExecution().optimizedPlan().toString()


def test_vocabulary_numbering_is_not_a_single_global_window(spark, sf_small):
    vocab = LiveIndex(spark, sf_small).vocabulary
    text = vocab._jdf.queryExecution().optimizedPlan().toString()
    assert "_b1" in text and "_b2" in text
