"""Texts as sets of word shingles, and the groups that links between them form."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.textarrays import SequenceHash, batches
from termsmith.operators.components import connected_components
from termsmith.session import stored

#: Ids up to this number are sent to every task; beyond it they are joined by shuffling.
BROADCAST_IDS = 1_000_000


def shingle_sets(rows: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for batch, texts in batches(rows):
        words = texts.words(fold_case=True)
        firsts, hashes = words.windows(shingle_words)
        cuts = np.searchsorted(firsts, words.bounds)
        whole = SequenceHash(words.hashes).of(words.bounds[:-1], words.bounds[1:]).view(np.int64)
        short = (np.diff(cuts) == 0) & (np.diff(words.bounds) > 0)
        signed = hashes.view(np.int64)
        yield batch, [whole[i : i + 1] if short[i] else np.unique(signed[cuts[i] : cuts[i + 1]]) for i in range(batch.num_rows)]


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    cuts = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(arrays) if arrays else np.empty(0, np.int64)))


def set_hashes(arrays: list[np.ndarray]) -> pa.Array:
    """Sixteen bytes for each set; equal sets alone share them."""
    cuts = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate(arrays).view(np.uint64) if arrays else np.empty(0, np.uint64)
    halves = [SequenceHash(flat ^ np.uint64(salt)).of(cuts[:-1], cuts[1:]) for salt in (0, 0x5DEECE66D1234567)]
    return pa.array([bytes(row) for row in np.column_stack(halves).view(np.uint8).reshape(len(arrays), 16)], pa.binary())


def small(ids: DataFrame) -> DataFrame:
    """Stored ids, sent to every task while they are few."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def equal_sets(rows: DataFrame) -> DataFrame:
    """(set_hash, node, first_doc) of each distinct set in rows (row_id, doc_id, n_shingles, set_hash)."""
    found = rows.where("n_shingles > 0").groupBy("set_hash").agg(F.min("row_id").alias("node"), F.min("doc_id").alias("first_doc"))
    return stored(found, "shingle-classes")


def whole_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(node, elements) for the nodes of wanted (node, set_hash, first_doc), read from the texts again."""

    def whole(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in shingle_sets(parts, shingle_words):
            yield pa.RecordBatch.from_arrays([set_hashes(sets), lists(sets)], ["set_hash", "elements"])

    texts = documents.join(small(wanted.select(F.col("first_doc").alias("doc_id"))), "doc_id", "left_semi").select("text")
    found = texts.mapInArrow(whole, "set_hash binary, elements array<long>").join(small(wanted.select("node", "set_hash")), "set_hash")
    return stored(found.groupBy("node").agg(F.first("elements").alias("elements")), "shingle-sets")


def with_components(rows: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for all rows, from links (a, b) between the nodes of classes."""
    placed = classes.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    component = placed.join(named, "component").select("set_hash", "component_id")
    return rows.join(component, "set_hash", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
