"""How corpus filters overlap: what each removes first, again, or alone.

Five filters judge every document; the audit counts, for every order in which
they could run, what each step removes.

The duplicate filter needs the smallest id that has a document's text.  Only
texts that may repeat are shuffled for that: every text marks a few counters,
and one that has a counter for itself is unique.  The counters are summed over
all documents, and a bit for each counter above one goes to every task.  That
sketch has a fixed greatest size; a corpus too large for it shuffles more
texts and gets the same result.

Each document's failures are bits of one number.  The rows of a part with equal
bits count alike in all orders, so only those counts are spread over the orders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsmith.llm.textarrays import Texts, batches, mixed, totals
from termsmith.session import stored

#: Too short, repetitive, upper case, symbols, duplicate: bit i of a document's failures is letter i.
FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_UPPER_PERCENT = 10

#: Counters of one row of the sketch, and the texts that share them.
ROW_COUNTERS, ROW_TEXTS = 32_768, 2_048
#: A row takes 4 KB as bits, so the sketch sent to the tasks takes 64 MB at most.
MAX_SKETCH_ROWS = 16_384
TEXT_COUNTERS = 4

_SYMBOL, _UPPER = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#$%&*|")] = True
_UPPER[65:91] = True


def failures(texts: Texts) -> np.ndarray:
    """Bits of the filters A to D that each text fails."""
    words = texts.words(fold_case=False)
    n_words, text = np.diff(words.bounds), words.texts()
    _, firsts = np.unique(mixed(words.hashes ^ mixed(text.astype(np.uint64))), return_index=True)
    distinct = np.bincount(text[firsts], minlength=len(n_words))
    characters = totals((texts.data & 0xC0) != 0x80, texts.offsets)
    failed = [
        n_words < MIN_WORDS,
        100 * distinct < MIN_DISTINCT_PERCENT * n_words,
        100 * totals(_UPPER[texts.data], texts.offsets) > MAX_UPPER_PERCENT * characters,
        totals(_SYMBOL[texts.data], texts.offsets) > 0,
    ]
    return sum(f.astype(np.int32) << bit for bit, f in enumerate(failed))


def _judge(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in batches(parts):
        columns = [*(rows.column(c) for c in ("doc_id", "part", "digest")), pa.array(failures(texts).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", "failed"])


def _counter(number: int) -> Column:
    """One of the counters, within its sketch row, that a text with this digest marks."""
    return F.pmod(F.xxhash64("digest", F.lit(number)), F.lit(ROW_COUNTERS))


def repeat_sketch(digests: DataFrame, rows: int) -> DataFrame:
    """(sketch_row, bits): the counters that more than one of ``digests`` marks."""
    counters = F.explode(F.array_distinct(F.array(*map(_counter, range(TEXT_COUNTERS))))).alias("counter")
    marks = digests.select(F.pmod("digest", F.lit(rows)).alias("sketch_row"), counters)
    counted = marks.groupBy("sketch_row", "counter").agg(F.count("*").alias("texts")).where("texts > 1")
    return counted.groupBy("sketch_row").agg(F.bitmap_construct_agg("counter").alias("bits"))


def may_repeat(texts: DataFrame, sketch: DataFrame, rows: int) -> DataFrame:
    """The rows of ``texts`` that have no counter for themselves."""

    def marked(counter: Column) -> Column:
        byte = F.conv(F.hex(F.substring("bits", (counter / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.getbit(byte, (counter % 8).cast("int")) == 1

    found = texts.withColumn("sketch_row", F.pmod("digest", F.lit(rows))).join(F.broadcast(sketch), "sketch_row")
    for number in range(TEXT_COUNTERS):
        found = found.where(marked(_counter(number)))
    return found.drop("sketch_row", "bits")


def judge_documents(documents: DataFrame, part: str = "lang", max_sketch_rows: int = MAX_SKETCH_ROWS) -> DataFrame:
    """(doc_id, part, failed) for every row: the bits of the filters that it fails.

    documents: doc_id, text and the column named by ``part``; others are not
    read.  A null text counts as empty, a null part as ''.  A document is a
    duplicate if a smaller doc_id has the same text: rows that repeat with
    their id are not, nor are rows without an id.
    """
    text = F.coalesce("text", F.lit(""))
    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    read = read.withColumn("digest", F.xxhash64("text"))
    judged = stored(read.mapInArrow(_judge, "doc_id long, part string, digest long, failed int"), "filter-failures")
    rows = min(max_sketch_rows, judged.count() // ROW_TEXTS + 1)
    sketch = stored(repeat_sketch(judged, rows), "repeat-sketch")
    firsts = may_repeat(read.select("doc_id", "text", "digest"), sketch, rows).groupBy("text", "digest").agg(F.min("doc_id").alias("doc_id"))
    later = may_repeat(judged.select("doc_id", "digest").where("doc_id is not null"), sketch, rows).distinct().join(firsts, ["doc_id", "digest"], "left_anti")
    found = judged.join(later.withColumn("again", F.lit(DUPLICATE)), ["doc_id", "digest"], "left")
    return found.select("doc_id", "part", F.col("failed").bitwiseOR(F.coalesce("again", F.lit(0))).alias("failed"))


def audit_orders(judged: DataFrame, labels: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter removes in every part, for every order of the filters.

    judged: doc_id, part, failed (bit i set: fails filter i).  labels: doc_id,
    quality, toxic; ids without labels, or with nulls, are neither good nor
    toxic, and one that repeats is if any of its rows is.  Returns per part,
    filter_order and step: kept, removed, redundant (fails this filter, but was
    removed before), unique_fails (fails only this filter), good_lost and
    toxic_lost among the removed, and shapley: the filter's removed documents
    summed over all orders.  An empty table has no parts and gives no rows.
    """
    marks = [F.max(F.when(F.col(column) == 1, 1).otherwise(0)).alias(name) for column, name in (("quality", "good"), ("toxic", "toxic"))]
    labelled = judged.join(labels.groupBy("doc_id").agg(*marks), "doc_id", "left")
    counts = labelled.groupBy("part", "failed").agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))

    orders = F.explode(F.lit(["".join(order) for order in permutations(filters)])).alias("filter_order")
    spread = counts.select("*", orders).select("*", F.explode(F.lit(list(range(1, len(filters) + 1)))).alias("step"))
    place = f"shiftleft(1, instr('{filters}', substring(filter_order, {{}}, 1)) - 1)"
    spread = spread.withColumn("own", F.expr(place.format("step")))
    spread = spread.withColumn("before", F.expr(f"aggregate(sequence(1, {len(filters)}), 0, (bits, i) -> if(i < step, bits | {place.format('i')}, bits))"))
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, column: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast("long").alias(name)

    steps = spread.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, "n", "kept"), total(fails & ~gone, "n", "removed"), total(fails & gone, "n", "redundant"),
        total(F.col("failed") == F.col("own"), "n", "unique_fails"),
        total(fails & ~gone, "good", "good_lost"), total(fails & ~gone, "toxic", "toxic_lost"))
    filter_of_step = F.substring("filter_order", F.col("step"), F.lit(1))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", filter_of_step)))
