"""A stored index that grows by segments, so that an update writes only what changed.

Each update adds one segment: the documents that are new, edited or gone, the
term counts of the new texts, and by how much each term's document frequency
rises or falls.  Readers put the segments together.  A document counts as its
newest segment has it, and weights are worked out from the summed frequencies,
so an update need not touch the postings of other documents.

A small ``segments`` table lists the segments in force, with the size of the
index after each.  It is published in one step once a new segment has passed
the checks of :func:`termsmith.operators.index.consistency_report` together
with the older ones.  A batch of a change log (:func:`apply_changes`) touches few
documents, so only its own segment is checked.  A job that stops before that, or an index that fails,
leaves readers with the index as it was.  :func:`merge_segments` turns many
segments into one when reading them all gets slow.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termsmith.functions.text import clean_text, tokens
from termsmith.operators import changes, terms
from termsmith.operators.index import Index, consistency_report
from termsmith.session import stored
from termsmith.sources.index_store import IndexValidationError, NewVersion, published_versions, table_path

SEGMENTS = "segments"
SEGMENTS_SCHEMA = ("segment int, version string, in_force boolean, as_of timestamp, n_docs long, n_terms long, "
                   "n_postings long, n_added long, n_removed long, n_changed long")
SCHEMAS = {
    "segment_documents": "doc_id long, title string, url string, text string, content string, removed boolean, "
                         "version_at timestamp, version_id long",
    "segment_counts": "doc_id long, term string, tf long",
    "segment_frequencies": "term string, change long",
}


@dataclass
class SegmentedIndex:
    """What the segments of an index say together.

    documents (doc_id, title, url, text, content, version_at, version_id)
              the cleaned text, a digest of the row as it came, and the last change applied to it
    removed   (doc_id, version_at, version_id)  documents that are gone
    counts    (doc_id, term, tf)
    doc_freq  (term, df)
    """

    documents: DataFrame
    removed: DataFrame
    counts: DataFrame
    doc_freq: DataFrame

    def postings(self) -> DataFrame:
        """(term, doc_id, tf, df, weight); a filter on terms reaches the stored segments."""
        return self.counts.join(self.doc_freq, "term").select("term", "doc_id", "tf", "df", (F.col("tf") / F.col("df")).alias("weight"))

    def metadata(self) -> DataFrame:
        """(doc_id, title, url, label) of documents with both a title and a URL."""
        named = self.documents.filter(F.col("title").isNotNull() & F.col("url").isNotNull())
        return named.select("doc_id", "title", "url", F.concat_ws(" ", "title", "url").alias("label"))

    def index(self) -> Index:
        """The same tables as a rebuilt index, term ids and vectors included."""
        vocabulary = terms.vocabulary(self.doc_freq)
        postings = terms.term_weights(self.counts, vocabulary)
        texts = self.documents.filter(F.col("text").isNotNull()).select("doc_id", "text")
        return Index(texts=texts, metadata=self.metadata(), doc_freq=self.doc_freq, vocabulary=vocabulary,
                     postings=postings, vectors=terms.document_vectors(postings))


def segment_history(spark: SparkSession, folder: str) -> list[Row]:
    """One row per segment ever published, oldest first; empty for a new folder."""
    versions = published_versions(spark, folder)
    if SEGMENTS not in versions:
        return []
    listed = spark.read.schema(SEGMENTS_SCHEMA).parquet(table_path(folder, versions[SEGMENTS][1], SEGMENTS))
    return listed.orderBy("segment").collect()


def open_segments(spark: SparkSession, folder: str) -> SegmentedIndex:
    """The published index of ``folder``; an empty one for a new folder."""
    return _together(spark, folder, segment_history(spark, folder))


def _together(spark: SparkSession, folder: str, history: list[Row]) -> SegmentedIndex:
    parts = [(r.segment, r.version) for r in history if r.in_force]

    def rows(name: str) -> DataFrame:
        columns = [column.split() for column in f"{SCHEMAS[name]}, _segment int".split(", ")]
        out = spark.range(0).select(*[F.lit(None).cast(kind).alias(column) for column, kind in columns])
        for segment, version in parts:
            stored_rows = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, version, name))
            out = out.unionByName(stored_rows.withColumn("_segment", F.lit(segment)))
        return out

    # Only later segments replace documents, so the large first one is not searched for newer versions.
    oldest = min((segment for segment, _ in parts), default=0)
    newer = (rows("segment_documents").filter(F.col("_segment") > oldest)
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max("_segment").alias("_newest")))

    def in_force(table: DataFrame) -> DataFrame:
        return table.join(newer, (F.col("doc_id") == F.col("_id")) & (F.col("_segment") < F.col("_newest")), "left_anti").drop("_segment")

    doc_freq = rows("segment_frequencies").groupBy("term").agg(F.sum("change").alias("df")).filter(F.col("df") != 0)
    held = in_force(rows("segment_documents"))
    return SegmentedIndex(documents=held.filter(~F.col("removed")).drop("removed"),
                          removed=held.filter("removed").select("doc_id", "version_at", "version_id"),
                          counts=in_force(rows("segment_counts")), doc_freq=doc_freq)


def _content() -> Column:
    return F.sha2(F.to_json(F.struct("title", "url", "text")), 256)


def differing_documents(before: SegmentedIndex, collection: DataFrame) -> DataFrame:
    """(doc_id, title, url, text, content, removed): what has to change for the index to hold ``collection``.

    Digests are compared, so stored texts are not read.
    """
    incoming = collection.select("doc_id", "title", "url", "text", _content().alias("content"))
    known = before.documents.select("doc_id", F.col("content").alias("_known"))
    return (incoming.join(known, "doc_id", "full_outer").filter(~F.col("content").eqNullSafe(F.col("_known")))
            .withColumn("removed", F.col("content").isNull()).drop("_known"))


def update_segments(spark: SparkSession, folder: str, collection: DataFrame, as_of: dt.datetime | None = None) -> Row:
    """Make the index of ``folder`` hold exactly ``collection``; returns the new segment's row.

    ``collection`` has doc_id, title, url and text, one row per document.  Only
    documents that differ are cleaned, counted and written.  Raises
    :class:`~termsmith.sources.index_store.IndexValidationError` and publishes
    nothing when the new index would fail a check.
    """
    history = segment_history(spark, folder)
    before = _together(spark, folder, history)
    new = NewVersion(spark, folder)
    unversioned = differing_documents(before, collection).withColumns({"version_at": F.lit(None).cast("timestamp"), "version_id": F.lit(None).cast("long")})
    return _publish(new, history, _write_segment(new, history, before, unversioned, as_of))


def apply_changes(spark: SparkSession, folder: str, change_log: DataFrame) -> Row | None:
    """Bring the index of ``folder`` up to date with a batch of changes; returns the new segment's row.

    The latest change of a document wins, however late or often it is
    delivered.  Work grows with the batch, apart from a scan of the stored
    counts; nothing is written when no change is news.
    """
    history = segment_history(spark, folder)
    before = _together(spark, folder, history)
    known = before.documents.select("doc_id", "version_at", "version_id").unionByName(before.removed).filter("version_at IS NOT NULL")
    known = known.select("doc_id", F.struct("version_at", "version_id").alias("_known"))
    news = (changes.winning_changes(change_log).join(known, "doc_id", "left")
            .filter(F.col("_known").isNull() | (F.struct("changed_at", "change_id") > F.col("_known"))))
    removed = F.col("op") == "delete"
    news = stored(news.select("doc_id", *[F.when(~removed, F.col(c)).alias(c) for c in ("title", "url", "text")], removed.alias("removed"),
                              F.col("changed_at").alias("version_at"), F.col("change_id").alias("version_id")), "changes")
    if news.isEmpty():
        return None
    new = NewVersion(spark, folder)
    row = _write_segment(new, history, before, news.withColumn("content", F.when(~F.col("removed"), _content())), None)
    return _publish_batch(new, history, row)


def _write_segment(new: NewVersion, history: list[Row], before: SegmentedIndex, differing: DataFrame, as_of: dt.datetime | None) -> dict:
    """Write the tables of a new segment; returns its row, still without the size of the index."""
    columns = [column.split()[0] for column in SCHEMAS["segment_documents"].split(", ")]
    changed = new.write("segment_documents", differing.withColumn("text", clean_text("text")).select(*columns))
    counts = new.write("segment_counts", _by_term(terms.term_counts(changed.filter(F.col("text").isNotNull()))))

    old = before.counts.join(changed.select("doc_id"), "doc_id", "left_semi")
    sides = counts.withColumn("old", F.lit(0)).unionByName(old.select("doc_id", "term", F.lit(0).alias("tf"), F.col("tf").alias("old")))
    pairs = stored(sides.groupBy("doc_id", "term").agg(F.sum("tf").alias("tf"), F.sum("old").alias("old")), "changed-counts")
    is_in, was_in = (F.col("tf") > 0).cast("long"), (F.col("old") > 0).cast("long")
    frequencies = pairs.groupBy("term").agg(F.sum(is_in - was_in).alias("change")).filter(F.col("change") != 0)
    new.write("segment_frequencies", _by_term(frequencies))

    per_doc = pairs.groupBy("doc_id").agg(F.max(is_in).alias("now"), F.max(was_in).alias("then"), F.max((F.col("tf") != F.col("old")).cast("int")).alias("differs"))
    moves = per_doc.agg(F.count_if(F.expr("now > then")).alias("added"), F.count_if(F.expr("now < then")).alias("removed"),
                        F.count_if(F.expr("now = then AND differs = 1")).alias("changed")).first()
    return {"segment": max((r.segment for r in history), default=0) + 1, "version": new.version, "in_force": True,
            "as_of": as_of, "n_added": moves.added, "n_removed": moves.removed, "n_changed": moves.changed}


def merge_segments(spark: SparkSession, folder: str) -> None:
    """Write all segments in force as a single one, which takes their place; the index stays the same."""
    history = segment_history(spark, folder)
    if sum(r.in_force for r in history) < 2:
        return
    now, new = _together(spark, folder, history), NewVersion(spark, folder)
    # Removed documents keep their versions, so that an older change that comes late does not bring them back.
    gone = now.removed.filter("version_at IS NOT NULL").withColumn("removed", F.lit(True))
    new.write("segment_documents", now.documents.withColumn("removed", F.lit(False)).unionByName(gone, allowMissingColumns=True))
    new.write("segment_counts", _by_term(now.counts))
    new.write("segment_frequencies", _by_term(now.doc_freq.withColumnRenamed("df", "change")))
    row = history[-1].asDict() | {"version": new.version}
    _publish(new, [Row(**(r.asDict() | {"in_force": False})) for r in history[:-1]], row)


def _by_term(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("term").sortWithinPartitions("term")


def _publish(new: NewVersion, history: list[Row], row: dict) -> Row:
    """Check the index that ``history`` and the new segment make together, then put it in force."""
    index = _together(new.spark, new.folder, [*history, Row(**row)]).index()
    # The checks read the combined postings several times, so they are kept until the checks are done.
    postings = index.postings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        index = replace(index, postings=postings, vectors=terms.document_vectors(postings))
        report = {r.check: r for r in consistency_report(index).collect()}
        n_docs = terms.indexed_documents(postings).count()
    finally:
        postings.unpersist()
    sizes = {"n_docs": n_docs, "n_terms": report["term_ids_dense"].expected, "n_postings": report["df_sum_equals_postings"].expected}
    return _put_in_force(new, history, row | sizes, [name for name, r in report.items() if not r.ok])


def _publish_batch(new: NewVersion, history: list[Row], row: dict) -> Row:
    """Check the new segment by itself and the summed document frequencies, then put it in force."""
    n_tokens = new.tables["segment_documents"].agg(F.coalesce(F.sum(F.size(tokens("text"))), F.lit(0))).first()[0]
    tf_sum = new.tables["segment_counts"].agg(F.coalesce(F.sum("tf"), F.lit(0))).first()[0]
    n_docs = (history[-1].n_docs if history else 0) + row["n_added"] - row["n_removed"]
    df = _together(new.spark, new.folder, [*history, Row(**row)]).doc_freq.agg(
        F.count("*").alias("terms"), F.coalesce(F.sum("df"), F.lit(0)).alias("sum"), F.count_if((F.col("df") < 1) | (F.col("df") > n_docs)).alias("wrong")).first()
    failed = [name for name, ok in (("tf_sum_equals_tokens", tf_sum == n_tokens), ("df_in_range", df.wrong == 0)) if not ok]
    return _put_in_force(new, history, row | {"n_docs": n_docs, "n_terms": df.terms, "n_postings": df["sum"]}, failed)


def _put_in_force(new: NewVersion, history: list[Row], new_row: dict, failed: list[str]) -> Row:
    if failed:
        raise IndexValidationError(f"the new index of {new.folder} failed checks: {', '.join(failed)}")
    row = Row(**new_row)
    columns = [part.split()[0] for part in SEGMENTS_SCHEMA.split(", ")]
    new.write(SEGMENTS, new.spark.createDataFrame([tuple(r[c] for c in columns) for r in [*history, row]], SEGMENTS_SCHEMA).coalesce(1))
    new.publish()
    return row
