"""termsmith: full-text indexing and ranked retrieval as Spark DataFrame jobs.

The library turns a document collection into an inverted index of term
weights (term frequency divided by document frequency) and answers free-text
queries with the best-scoring documents.  Every step is a DataFrame
transformation made of built-in Spark expressions, so Catalyst plans it and
the work spreads over the cluster.

Subpackages:

* ``functions`` - column expressions: text cleaning, tokens, ordered sums.
* ``sources``   - readers and writers: typed tables, JSON-lines corpora,
  the stored index, result tables.
* ``operators`` - DataFrame-to-DataFrame building blocks (documents, terms,
  search, change logs, search-log analytics, judgments, similarity,
  sketches).
* ``plans``     - whole jobs over a folder of input tables, one per report.
* ``streaming`` - Structured Streaming versions of the ingest, search and
  counting jobs.
"""

__version__ = "0.1.0"
