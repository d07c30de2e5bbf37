"""Change logs over a collection: upserts, deletes, snapshots in time.

A change log row upserts (title, url, text) for a doc_id or deletes it.
Deliveries can repeat (same change_id, identical row) and arrive late, so
order is decided by content, never by arrival: per document the change
with the latest ``changed_at`` wins, ties by the largest ``change_id``.

The stored form of a collection under changes keeps, per document, the
version of its last applied change and a deletion marker; applying changes
only replaces a document with a newer version, so applying the same changes
again, or older ones late, leaves it as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORPUS_COLUMNS = ("doc_id", "title", "url", "text")


def _nulls_last(*cols: str) -> list[Column]:
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    return out


def latest_fetch(articles: DataFrame, as_of: Column | None = None) -> DataFrame:
    """(doc_id, title, url, text, fetched_at): each id's latest fetch.

    Ties in ``fetched_at`` go to the smallest (title, url, text), NULLs
    last.  With ``as_of``, fetches after it are ignored.  ``min`` over a
    struct sort key aggregates partially, so often-fetched ids stay cheap.
    """
    rows = articles if as_of is None else articles.filter(F.col("fetched_at") <= as_of)
    key = F.struct(F.negative(F.unix_micros("fetched_at")).alias("_t"),
                   *_nulls_last("title", "url", "text"), F.col("fetched_at").alias("_at"))
    best = rows.groupBy("doc_id").agg(F.min(key).alias("b"))
    return best.select("doc_id", F.col("b._title").alias("title"), F.col("b._url").alias("url"),
                       F.col("b._text").alias("text"), F.col("b._at").alias("fetched_at"))


def winning_changes(changes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """(doc_id, op, title, url, text, changed_at, change_id): the latest change per id.

    Repeated deliveries are identical, so taking the maximum over
    (changed_at, change_id) needs no prior deduplication.
    """
    rows = changes if as_of is None else changes.filter(F.col("changed_at") <= as_of)
    best = rows.groupBy("doc_id").agg(
        F.max(F.struct("changed_at", "change_id", "op", "title", "url", "text")).alias("c"))
    return best.select("doc_id", "c.op", "c.title", "c.url", "c.text", "c.changed_at", "c.change_id")


def versioned(base: DataFrame) -> DataFrame:
    """A base collection (doc_id, title, url, text) in stored, versioned form."""
    return base.select(*CORPUS_COLUMNS, F.lit(None).cast("timestamp").alias("version_at"),
                       F.lit(None).cast("long").alias("version_id"), F.lit(False).alias("deleted"))


def apply_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert a batch of changes into a versioned collection.

    ``current`` has (doc_id, title, url, text, version_at, version_id,
    deleted).  A document takes its winning change when that change is newer
    than the version it holds (base rows hold none); deletes are kept as
    markers so late or repeated older upserts cannot bring a document back.
    """
    win = winning_changes(changes).select(
        "doc_id", F.col("op").alias("_op"), F.col("title").alias("_title"), F.col("url").alias("_url"),
        F.col("text").alias("_text"), F.col("changed_at").alias("_at"), F.col("change_id").alias("_id"))
    merged = current.join(win, "doc_id", "full_outer")
    newer = F.col("_at").isNotNull() & (
        F.col("version_at").isNull()
        | (F.struct(F.col("_at"), F.col("_id")) > F.struct(F.col("version_at"), F.col("version_id"))))
    def pick(new: str, old: str) -> Column:
        return F.when(newer, F.col(new)).otherwise(F.col(old))

    return merged.select(
        "doc_id", pick("_title", "title").alias("title"), pick("_url", "url").alias("url"),
        pick("_text", "text").alias("text"), pick("_at", "version_at").alias("version_at"),
        pick("_id", "version_id").alias("version_id"),
        F.when(newer, F.col("_op") == "delete").otherwise(F.col("deleted")).alias("deleted"))


def live(collection: DataFrame) -> DataFrame:
    """(doc_id, title, url, text) of the documents not deleted."""
    return collection.filter(~F.col("deleted")).select(*CORPUS_COLUMNS)


def snapshot_as_of(articles: DataFrame, changes: DataFrame, as_of: Column) -> DataFrame:
    """The collection as it stood at ``as_of``.

    Base: each id's latest fetch not after ``as_of``.  The latest change not
    after ``as_of`` replaces it when it is not older than that fetch (a
    delete removes the document); ids never fetched by then exist only
    through an upsert.
    """
    base = latest_fetch(articles, as_of)
    win = winning_changes(changes, as_of).select(
        "doc_id", F.col("op").alias("_op"), F.col("title").alias("_title"), F.col("url").alias("_url"),
        F.col("text").alias("_text"), F.col("changed_at").alias("_at"))
    merged = base.join(win, "doc_id", "full_outer")
    use_change = F.col("_at").isNotNull() & (F.col("fetched_at").isNull() | (F.col("_at") >= F.col("fetched_at")))
    present = F.when(use_change, F.col("_op") != "delete").otherwise(F.col("fetched_at").isNotNull())
    return merged.filter(present).select(
        "doc_id",
        *[F.when(use_change, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in ("title", "url", "text")])
