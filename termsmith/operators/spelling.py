"""Known terms that nearly equal an unknown one.

Terms within two edits of each other share a variant, so the two sides meet in
an equi-join and are never compared all with all:

* Up to ``SHORT`` characters, the variants are the term with none, one or two
  of its characters deleted.
* Longer terms would have too many of these.  They are cut into three pieces;
  two edits leave one piece whole and move it by two places at most.  The known
  term gives its pieces, the unknown one all that could equal them: 75 at most,
  whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Searched terms below this length may differ in one edit only.
LENGTH_FOR_TWO_EDITS = 6
SHORT = 14


def _deletions(term: Column) -> Column:
    """The term without each one of its characters."""
    return F.transform(F.sequence(F.lit(1), F.length(term)), lambda i: F.concat(F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term))))


def _shortened(term: Column) -> Column:
    once = _deletions(term)
    twice = F.flatten(F.transform(F.filter(once, lambda t: t != ""), _deletions))
    return F.array_distinct(F.concat(F.array(term), once, twice))


def _pieces(term: Column, edits: int) -> Column:
    """Thirds of all terms this long or up to ``edits`` longer or shorter, as far as they could lie in this one."""

    def piece(length: Column, number: Column, moved: Column) -> Column:
        first, after = (F.floor(length * n / 3).cast("int") for n in (number, number + 1))
        start = first + moved + 1
        return F.concat_ws(" ", length.cast("string"), number.cast("string"), F.when(start > 0, F.substring(term, start, after - first)))

    moves, numbers = F.sequence(F.lit(-edits), F.lit(edits), F.lit(1)), F.sequence(F.lit(0), F.lit(2))
    found = F.transform(moves, lambda more: F.flatten(F.transform(numbers, lambda number: F.transform(moves, lambda moved: piece(F.length(term) + more, number, moved)))))
    return F.array_distinct(F.flatten(found))


def with_variants(rows: DataFrame, known: bool) -> DataFrame:
    """One row per variant of ``lowered``; the known side serves unknown terms of up to two characters more or less."""
    lowered = F.col("lowered")
    short = F.length(lowered) <= SHORT + MAX_EDITS * known
    long = F.length(lowered) > SHORT - MAX_EDITS * known
    return rows.where(short).withColumn("variant", F.explode(_shortened(lowered))).union(
        rows.where(long).withColumn("variant", F.explode(_pieces(lowered, 0 if known else MAX_EDITS))))


def suggest_terms(searched: DataFrame, doc_freq: DataFrame) -> DataFrame:
    """The nearest known term for each term of ``searched`` that is not in doc_freq (term, df).

    Adds suggestion, distance and df to the unknown rows of searched, whose
    terms must differ.  Distance counts inserted, deleted and replaced
    characters and ignores case.  Of equally near terms the one in most
    documents is taken, then the first.  Without a near term all three are null.
    """
    unknown = searched.join(doc_freq.select("term"), "term", "left_anti")
    ask = with_variants(unknown.select("term", F.lower("term").alias("lowered")), known=False)
    offer = with_variants(doc_freq.select(F.col("term").alias("suggestion"), "df", F.lower("term").alias("lowered")), known=True)
    offer = offer.withColumnRenamed("lowered", "offered")
    allowed = F.when(F.length("term") < LENGTH_FOR_TWO_EDITS, 1).otherwise(MAX_EDITS)
    near = ask.join(offer, "variant").withColumn("distance", F.levenshtein("lowered", "offered", MAX_EDITS)).where((F.col("distance") >= 0) & (F.col("distance") <= allowed))
    best = near.groupBy("term").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "suggestion")).alias("best"))
    return unknown.join(best, "term", "left").select(*searched.columns, "best.suggestion", "best.distance", (-F.col("best.rarity")).alias("df"))
