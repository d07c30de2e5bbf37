"""Near copies by a grouped prefix join on word shingles.

A document is the set of its distinct three-word shingles.  Two documents link
when their sets' Jaccard similarity reaches a threshold; linked documents, and
chains of them, form a component.

1. Documents with equal sets become one.
2. All sets are ordered alike: a fifth of all shingles, chosen by hash, comes
   first, rarest first; the others follow by hash.  Two linked sets share a
   shingle within their prefixes, of size - ceil(threshold * size) + 1
   shingles.  Texts with enough shingles of their own drop out here.
3. Sets of one size whose prefixes hold the same shared shingles form a group.
   Groups that share a shingle meet, once for all their members.
4. The groups that met are expanded, and their members linked by whole sets.

Each set also has 512 parity bits: a shingle flips the bit its hash names.  Two
sets differ in at least as many shingles as in bits, which rules out nearly all
pairs that are not similar before whole sets are compared.  Sets of more than 512
shingles have as many more bits as it takes to have one for each shingle.
Shingles of their own, known from step 2, count as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.set_links import Rule, families, likely_members, links
from termsmith.llm.shingles import equal_sets, lists, set_hashes, shingle_sets, small, whole_sets, with_components
from termsmith.session import stored

SHINGLE_WORDS = 3
#: Columns of 64 parity bits each.
PARITIES = [f"parity{k}" for k in range(8)]
#: The column of one parity bit or more for each shingle of larger sets.
MORE_PARITIES = "more_parities"


def prefix_size(size: int, percent: int) -> int:
    """Shingles of a set, of which any similar set has at least one in its own prefix."""
    return size - (size * percent + 99) // 100 + 1


def _parities(shingles: np.ndarray, bits: int = 64 * len(PARITIES)) -> np.ndarray:
    flips = np.bincount(shingles & (bits - 1), minlength=bits) & 1
    return np.packbits(flips.astype(bool)).view(np.int64)


def _more_parities(shingles: np.ndarray) -> bytes:
    if len(shingles) <= 64 * len(PARITIES):
        return b""
    return _parities(shingles, 1 << (len(shingles) - 1).bit_length()).tobytes()


def _ranked_below(ranked_percent: int) -> int:
    """Signed hashes below this are the share whose frequencies order the sets."""
    return min(-(1 << 63) + (1 << 64) * ranked_percent // 100, (1 << 63) - 1)


def _heads(percent: int, shingle_words: int, ranked_below: int):
    """Per text: size and hash of its set, and the first shingles by hash."""

    def heads(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(parts, shingle_words):
            first = [s[: max(prefix_size(len(s), percent), np.searchsorted(s, ranked_below))] if len(s) else s for s in sets]
            size = pa.array([len(s) for s in sets], pa.int64())
            parities = np.array([_parities(s) for s in sets]).reshape(-1, len(PARITIES))
            columns = [rows.column("doc_id"), size, set_hashes(sets), lists(first), *map(pa.array, parities.T.copy()), pa.array(map(_more_parities, sets), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "head", *PARITIES, MORE_PARITIES])

    return heads


def _prefixes(sets: DataFrame, percent: int, ranked_below: int) -> DataFrame:
    """Candidates: sets with, in their prefix, shingles that other sets have too."""
    postings = sets.select("node", F.explode("head").alias("shingle"))
    known = postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = F.struct((F.col("shingle") >= ranked_below).alias("late"), F.when(F.col("shingle") < ranked_below, F.col("sets")).alias("sets"), "shingle")
    shared = postings.join(known, "shingle").groupBy("node").agg(F.collect_list(ranked).alias("shared"))
    own = F.col("head_size") - F.size("shared")
    left = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1 - own
    candidates = sets.withColumn("head_size", F.size("head")).drop("head").join(shared, "node").withColumn("own", own).where(left > 0)
    return candidates.withColumn("prefix", F.expr("sort_array(shared)").getField("shingle")).withColumn("prefix", F.slice("prefix", 1, left.cast("int"))).drop("shared", "head_size")


def near_copies(documents: DataFrame, percent: int = 90, shingle_words: int = SHINGLE_WORDS, ranked_percent: int = 20) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of documents (doc_id, text).

    ``percent`` is the least Jaccard similarity of a link, in hundredths.
    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text of fewer words than a shingle has one shingle, all of it; a null or
    blank text has none and links with nothing.  component_id is the smallest
    doc_id that links reach.  Repeated rows count as copies of each other.
    ``ranked_percent`` of the shingles are ordered by frequency: single words,
    of which some are in most texts, need all of them to be.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranked_below = _ranked_below(ranked_percent)
    read = documents.mapInArrow(_heads(percent, shingle_words, ranked_below), "doc_id long, n_shingles long, set_hash binary, head array<long>, " + ", ".join(f"{bits} long" for bits in PARITIES) + f", {MORE_PARITIES} binary")
    rows = stored(read.withColumn("row_id", F.monotonically_increasing_id()), "shingle-heads")
    classes = equal_sets(rows)
    copies = stored(rows.where("n_shingles > 0").select("row_id").join(classes.select(F.col("node").alias("row_id")), "row_id", "left_anti"), "shingle-copies")
    sets = rows.where("n_shingles > 0").join(small(copies), "row_id", "left_anti").withColumnRenamed("row_id", "node")
    members = stored(_prefixes(sets, percent, ranked_below), "shingle-prefixes")
    groups = members.groupBy("n_shingles", "prefix").agg(F.min_by("node", F.struct("own", "node")).alias("group"))
    members = stored(members.join(groups, ["n_shingles", "prefix"]), "shingle-groups")

    met = families(members.where("node = group").select("node", F.explode("prefix").alias("key"))).withColumnRenamed("node", "group")
    within = members.where("node <> group").select(F.col("group").alias("centre"), "node")
    pairs = stored(met.join(members.select("group", "node"), "group").select("centre", "node").union(within).distinct(), "families")
    nodes = members.join(pairs.select("node").union(pairs.select("centre")).distinct(), "node", "left_semi")
    nodes = stored(nodes.select("node", "set_hash", F.col("doc_id").alias("first_doc"), F.col("n_shingles").alias("size"), (F.col("n_shingles") - F.col("own")).alias("known"), *PARITIES, MORE_PARITIES), "candidates")
    rule = Rule(percent, [PARITIES], lambda apart, a, b: apart * (100 + percent) <= (a + b) * (100 - percent), MORE_PARITIES)
    pairs = likely_members(pairs, nodes, rule)
    nodes = stored(nodes.join(pairs.select("node").union(pairs.select("centre")).distinct(), "node", "left_semi"), "likely-nodes")
    return with_components(rows, classes, links(pairs, nodes, whole_sets(documents, nodes, shingle_words), rule))
