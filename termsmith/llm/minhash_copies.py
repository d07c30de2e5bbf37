"""Near copies by b-bit MinHash.

A document is the set of its distinct word shingles.  128 hash functions each
find a smallest value, and two sets agree in one with a probability of their
Jaccard similarity.

1. Documents with equal sets become one.
2. Bands of four minima are the keys: sets that agree in all four of a band are
   candidates.  A pair with a similarity of 0.8 is missed once in 20 million times.
3. Only the two lowest bits of each minimum are kept, packed into 32 bytes.
   Values that differ agree in them by chance once in four; with that taken
   into account, the bits that agree estimate the similarity.  Candidates far
   below the threshold are ruled out so.
4. Whole sets confirm every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.set_links import Rule, families, links
from termsmith.llm.shingles import equal_sets, lists, set_hashes, shingle_sets, whole_sets, with_components
from termsmith.llm.textarrays import mixed
from termsmith.session import stored

BANDS, BAND_ROWS = 32, 4
MINIMA = BANDS * BAND_ROWS
KEPT_BITS = 2
#: One list of 64-bit columns for each kept bit.
PLANES = [[f"minima{k}_bit{bit}" for k in range(MINIMA // 64)] for bit in range(KEPT_BITS)]
#: Standard deviations below the threshold at which an estimate rules a pair out.
MARGIN = 5.5

_rng = np.random.default_rng(128)
_FACTORS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def most_apart(percent: int) -> int:
    """Kept minima that differ between sets of this similarity, but for very rare cases."""
    differ = (1 - 2.0**-KEPT_BITS) * (1 - percent / 100)
    return math.ceil(MINIMA * differ + MARGIN * math.sqrt(MINIMA * differ * (1 - differ)))


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of every hash function over each set, none of which is empty."""
    found = np.empty((len(sets), MINIMA), np.uint32)
    if sets:
        values = (np.concatenate(sets).view(np.uint64) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        for k in range(MINIMA):
            found[:, k] = np.minimum.reduceat(values * _FACTORS[k] + _OFFSETS[k], starts)
    return found


def band_keys(smallest: np.ndarray) -> np.ndarray:
    """One key a band from its four minima."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(smallest), BANDS))
    for row in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + smallest[:, row::BAND_ROWS])
    return keys.view(np.int64)


def kept_bits(smallest: np.ndarray) -> np.ndarray:
    """The lowest bits of all minima, as the columns of PLANES one after another."""
    low = mixed(smallest.astype(np.uint64))
    planes = [np.packbits((low >> np.uint64(bit)).astype(np.uint8) & 1, axis=1) for bit in range(KEPT_BITS)]
    return np.concatenate(planes, axis=1).view(np.int64)


def _signatures(shingle_words: int):
    def signatures(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, sets in shingle_sets(parts, shingle_words):
            filled = np.array([len(s) > 0 for s in sets], bool)
            smallest = np.zeros((len(sets), MINIMA), np.uint32)
            smallest[filled] = minima([s for s in sets if len(s)])
            size = pa.array([len(s) for s in sets], pa.int64())
            columns = [rows.column("doc_id"), size, set_hashes(sets), lists(list(band_keys(smallest))), *map(pa.array, kept_bits(smallest).T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_hash", "keys", *sum(PLANES, [])])

    return signatures


def minhash_copies(documents: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of documents (doc_id, text).

    Sets link from a Jaccard similarity of ``percent`` hundredths on, and
    component_id is the smallest doc_id that links reach; only that document is
    kept.  Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  A text of fewer words than a shingle has one shingle, all of
    it; a null or blank text has none and links with nothing.  Rows that repeat
    with their id are kept or not together.  Rows without an id are kept only if
    no row with an id has an equal set.  An empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rule = Rule(percent, PLANES, lambda apart, a, b: apart <= most_apart(percent))
    kinds = "doc_id long, n_shingles long, set_hash binary, keys array<long>, " + ", ".join(f"{c} long" for c in rule.columns)
    rows = stored(documents.mapInArrow(_signatures(shingle_words), kinds).withColumn("row_id", F.monotonically_increasing_id()), "signatures")
    classes = equal_sets(rows)
    nodes = rows.withColumnRenamed("row_id", "node").join(classes.select("node", "first_doc"), "node")
    members = stored(families(nodes.select("node", F.explode("keys").alias("key"))), "families")
    met = members.select("node").union(members.select("centre")).distinct()
    nodes = stored(nodes.join(met, "node", "left_semi").select("node", "set_hash", "first_doc", F.col("n_shingles").alias("size"), F.col("n_shingles").alias("known"), *rule.columns), "candidates")
    found = with_components(rows, classes, links(members, nodes, whole_sets(documents, nodes, shingle_words), rule))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
