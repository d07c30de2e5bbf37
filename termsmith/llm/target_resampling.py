"""Draw the documents that look most like a target collection.

Words and pairs of neighbouring words fall into buckets by checksum.  A bucket
that the target uses more than the corpus raises the weight of documents that
use it.  Random noise, fixed by seed and doc_id, is added to the weights; the
highest sums are a draw without replacement in proportion to the weights.

Checksums come from a vocabulary with a head and a tail.  The words and pairs
seen often are counted over all texts, and the most frequent go to every task:
words with their checksum, from which that of a pair goes on, and pairs with
their bucket.  All others are worked out from their bytes.  Both ways give the
same bucket, so the size of the head changes the speed alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsmith.llm.textarrays import Texts, Words, batches, totals
from termsmith.session import stored

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
#: The most words, and the most pairs, that are sent to every task.
HEAD_SIZE = 65_536
#: Occurrences within about 1 MB of text that make a word or pair worth counting.
OFTEN = 4

#: ASCII letters and digits, and all bytes of other characters.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Vocabulary:
    """Sorted hashes of frequent words and pairs, with their checksums or buckets."""

    words: np.ndarray
    checksums: np.ndarray
    pairs: np.ndarray
    buckets: np.ndarray


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted key, and where there is none."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.arange(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at], np.flatnonzero(keys[at] != wanted)


def _words(texts: Texts) -> tuple[Words, memoryview]:
    return texts.words(fold_case=True, inside=_IN_WORD), memoryview(_LOWER[texts.data])


def buckets_of(texts: Texts, head: Vocabulary, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bounds and buckets of the words, then of the pairs, of each text."""
    words, data = _words(texts)
    checksums, tail = _found(head.words, head.checksums, words.hashes)
    for i, start, end in zip(tail.tolist(), words.starts[tail].tolist(), words.ends[tail].tolist(), strict=True):
        checksums[i] = zlib.crc32(data[start:end])
    firsts, hashes = words.windows(2)
    pairs, tail = _found(head.pairs, head.buckets, hashes)
    second = firsts[tail] + 1
    for i, begun, start, end in zip(tail.tolist(), checksums[firsts[tail]].tolist(), words.starts[second].tolist(), words.ends[second].tolist(), strict=True):
        pairs[i] = zlib.crc32(data[start:end], zlib.crc32(b" ", begun)) % buckets
    return words.bounds, checksums % buckets, np.searchsorted(firsts, words.bounds), pairs


def _frequent(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (size 1) and pairs (size 2) that a stretch of text holds often."""
    for _, texts in batches(parts):
        words, data = _words(texts)
        for size in (1, 2):
            firsts, hashes = words.windows(size)
            values, at, counts = np.unique(hashes, return_index=True, return_counts=True)
            often = counts >= OFTEN
            first = firsts[at[often]]
            runs = ([data[words.starts[i + k] : words.ends[i + k]].tobytes() for k in range(size)] for i in first)
            checksums = np.fromiter((zlib.crc32(b" ".join(run)) for run in runs), np.int64, len(first))
            columns = [np.full(len(first), size), values[often].view(np.int64), checksums, counts[often]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["size", "hash", "checksum", "n"])


def learn_vocabulary(texts: DataFrame, size: int = HEAD_SIZE, buckets: int = BUCKETS) -> Vocabulary:
    """The ``size`` most frequent words and pairs of all texts, or all that are seen often if fewer."""
    seen = texts.select("text").mapInArrow(_frequent, "size long, hash long, checksum long, n long")
    counted = stored(seen.groupBy("size", "hash", "checksum").agg(F.sum("n").alias("n")), "frequent-words")
    tables = []
    for words in (1, 2):
        top = counted.where(F.col("size") == words).orderBy(F.desc("n"), "hash").limit(size).select("hash", "checksum").toPandas()
        keys, at = np.unique(top["hash"].to_numpy(np.int64).view(np.uint64), return_index=True)
        tables.append((keys, top["checksum"].to_numpy(np.int64)[at]))
    (words, checksums), (pairs, pair_checksums) = tables
    return Vocabulary(words, checksums, pairs, pair_checksums % buckets)


def bucket_totals(texts: DataFrame, head: Vocabulary, buckets: int = BUCKETS) -> np.ndarray:
    """Words and pairs of all texts in each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def summed(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for _, chunk in batches(parts):
            _, words, _, pairs = buckets_of(chunk, shared.value, buckets)
            sums += np.bincount(words, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(summed, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    sums = np.zeros(buckets, np.int64)
    sums[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return sums


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much likelier the target uses it."""
    buckets, s, t = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (s + buckets) / ((corpus + 1.0) * (t + buckets))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def weigh(documents: DataFrame, head: Vocabulary, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each text's words and pairs, rounded down."""
    shared = documents.sparkSession.sparkContext.broadcast((head, gain))

    def weighed(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gain = shared.value
        for rows, texts in batches(parts):
            word_bounds, words, pair_bounds, pairs = buckets_of(texts, head, len(gain))
            n_words = np.diff(word_bounds)
            n = n_words + np.diff(pair_bounds)
            weight = (totals(gain[words], word_bounds) + totals(gain[pairs], pair_bounds)) // np.maximum(n, 1)
            columns = [rows.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in (n_words, n, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, *order) -> DataFrame:
    """Add ``rank``, from 1 in the given order, without gathering the rows in one task."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ranked-rows")
    ordered = ordered.withColumn("part", F.shiftright("place", 33))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ordered.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    rank = F.col("offset") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.join(F.broadcast(offsets), "part").withColumn("rank", rank).drop("part", "place", "offset")


def draw_like(documents: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED,
              min_words: int = MIN_WORDS, buckets: int = BUCKETS, head_size: int = HEAD_SIZE) -> DataFrame:
    """Draw ``percent`` of the documents (doc_id, text), likelier those that resemble ``target`` (text).

    Returns every row's doc_id, n_words, n_features, weight, score, and rank:
    1, 2, 3... by falling score for those drawn, null for others.  Equal scores go by
    doc_id.  Texts of fewer than ``min_words`` words are never drawn; a null
    text has none.  Rows that repeat are drawn each by itself, next to each
    other.  Rows without an id share one noise.  Without a target text the
    weights favour rare buckets; an empty corpus gives no rows.
    """
    head = learn_vocabulary(documents.select("text").union(target.select("text")), head_size, buckets)
    gain = gains(bucket_totals(documents, head, buckets), bucket_totals(target, head, buckets))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = stored(weigh(documents, head, gain).withColumn("score", F.col("weight") + noise), "resampling-scores")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    places = ranked(able, F.desc("score"), F.asc("doc_id")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return places.unionByName(scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))
