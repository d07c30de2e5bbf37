"""Quality rules: word counts, repetition, and lines that many documents share.

A first pass measures every text and hashes its lines, lower-cased and with
white space collapsed.  A line that more than ``max_documents`` documents of
one source hold is boilerplate: it is taken away from all of them but the one
with the smallest id, and their texts are returned without it.  A document that loses
more than half of its words so, or that fails the base rules, is not kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from termsmith.session import stored
from termsmith.llm.textarrays import SequenceHash, Texts, Words, batches, mixed, totals

MAX_DOCUMENTS = 100
MAX_LOST_PERCENT = 50
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURED = ", ".join(f"{name} long" for name in _COUNTS) + ", line_hashes array<long>, line_words array<int>, line_places array<array<int>>, text string"


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words inside a window of eight that the text holds twice or more."""
    firsts, hashes = words.windows(WINDOW)
    keys = mixed(hashes ^ mixed(words.texts()[firsts].astype(np.uint64)))
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(words.starts) + 1, np.int64)
    if len(again):
        starts = firsts[again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + WINDOW, -1)
    return totals(np.cumsum(covered[:-1]) > 0, words.bounds)


def measured_lines(texts: Texts, words: Words) -> tuple[np.ndarray, pa.ListArray, pa.ListArray, pa.ListArray]:
    """Per text: repeated lines; the distinct normalised lines' hashes; their words; the numbers of the lines that each stands for."""
    starts, ends = texts.lines()
    first, last = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    filled = last > first
    starts, ends, first, last = starts[filled], ends[filled], first[filled], last[filled]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    own = mixed(text.astype(np.uint64))
    _, kept = np.unique(texts.byte_hashes(starts, ends) ^ own, return_index=True)
    n_texts = len(texts.offsets) - 1
    repeated = np.bincount(text, minlength=n_texts) - np.bincount(text[kept], minlength=n_texts)
    hashes = SequenceHash(words.hashes).of(first, last)
    _, kept, group = np.unique(hashes ^ own, return_index=True, return_inverse=True)
    n_words = np.bincount(group, weights=last - first, minlength=len(kept)).astype(np.int32)
    order = np.argsort(text[kept], kind="stable")
    cuts = pa.array(np.searchsorted(text[kept][order], np.arange(n_texts + 1)).astype(np.int32))
    feeds = np.concatenate([[0], np.cumsum(texts.data == 10)])
    number = (feeds[starts] - feeds[texts.offsets[text]]).astype(np.int32)
    rank = np.argsort(order)[group]
    ends_of_lines = np.concatenate([[0], np.cumsum(np.bincount(rank, minlength=len(kept)))]).astype(np.int32)
    places = pa.ListArray.from_arrays(pa.array(ends_of_lines), pa.array(number[np.argsort(rank, kind="stable")]))
    return repeated, *(pa.ListArray.from_arrays(cuts, values) for values in (pa.array(hashes[kept][order].view(np.int64)), pa.array(n_words[order]), places))


def _measure(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in batches(parts):
        words = texts.words(fold_case=True)
        repeated, *lines = measured_lines(texts, words)
        columns = [np.diff(words.bounds), texts.word_characters(), totals(_SYMBOL[texts.data], texts.offsets), repeated, repeated_words_of(texts)]
        arrays = [rows.column(0), rows.column(1), *(pa.array(c.astype(np.int64)) for c in columns)]
        arrays += [*lines, rows.column("text")]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "host", *_COUNTS, "line_hashes", "line_words", "line_places", "text"])


def repeated_words_of(texts: Texts) -> np.ndarray:
    """Repetition is counted on words as written, upper case apart from lower case."""
    return repeated_words(texts.words(fold_case=False))


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """The texts without the lines of these numbers, counted from 0."""

    def rest(text: str, numbers: np.ndarray) -> str:
        gone = set(numbers.tolist())
        return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)

    return pd.Series([text if numbers is None else rest(text, numbers) for text, numbers in zip(texts, removed, strict=True)], dtype=object)


def line_quality(documents: DataFrame, max_documents: int = MAX_DOCUMENTS, max_lost_percent: int = MAX_LOST_PERCENT) -> DataFrame:
    """Measure and judge every document.

    documents: doc_id, text, source; other columns are not read.  Returns per
    row doc_id, the counts, base_failed, n_lost_words (words in removed
    lines), kept, and text, without the removed lines.  A null text has no words and fails the base rules;
    documents without a source count as one source.  Every row is a document
    of its own, also where rows or ids repeat.  An empty table gives an empty
    result.
    """
    host = F.xxhash64(F.coalesce("source", F.lit("")))
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), host.alias("host"), "text")
    measured = chosen.mapInArrow(_measure, f"doc_id long, host long, {_MEASURED}")
    rows = stored(measured.withColumn("row_id", F.monotonically_increasing_id()), "line-quality")
    lines = rows.select("row_id", "doc_id", "host", F.explode(F.arrays_zip("line_hashes", "line_words", "line_places")).alias("line")).select(
        "row_id", "doc_id", F.xxhash64("host", "line.line_hashes").alias("line"), F.col("line.line_words").alias("words"), F.col("line.line_places").alias("places"))
    common = lines.groupBy("line").agg(F.count("*").alias("documents"), F.min(F.struct("doc_id", "row_id")).alias("first"))
    common = common.where(F.col("documents") > max_documents).select("line", F.col("first.row_id").alias("keeper"))
    lost = lines.join(common, "line").where(F.col("row_id") != F.col("keeper")).groupBy("row_id").agg(F.sum("words").alias("n_lost_words"), F.flatten(F.collect_list("places")).alias("removed"))
    judged = rows.select("row_id", "doc_id", *_COUNTS, "text").join(lost, "row_id", "left").withColumn("n_lost_words", F.coalesce("n_lost_words", F.lit(0)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    whole = 100 * F.col("n_lost_words") <= max_lost_percent * F.col("n_words")
    return judged.select("doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & whole).alias("kept"), "n_lost_words", without_lines("text", "removed").alias("text"))
