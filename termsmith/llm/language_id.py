"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, holds how
often each byte followed.  The code length of a text is the sum, over its
bytes, of minus the logarithm of the byte's probability: the longest known
context predicts it, or escapes to the next shorter one with a probability
that grows with the number of different bytes seen there (escape method C),
down to a uniform choice among all bytes.  The statistics are frozen after
training, so the cost of a byte depends on its last three neighbours alone and
each four-byte window is worked out once a task.  The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from termsmith.llm.textarrays import Texts, batches, totals

ORDER = 3
UNDETERMINED = "und"
MAX_TEXTS = 2000
#: Counted beside a text's own bytes, so that a few rare letters do not decide over a short text.
SPARE_BYTES = 16

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_NO_WORD = np.zeros(256, bool)
_NO_WORD[list(b"0123456789@")] = True


def windows(texts: Texts) -> np.ndarray:
    """Each byte with the three before it, as one integer; line feeds stand before a text."""
    padded = np.concatenate([np.full(ORDER, 10, np.uint8), texts.data]).astype(np.uint32)
    found = padded[ORDER:] | padded[2:-1] << np.uint32(8) | padded[1:-2] << np.uint32(16) | padded[:-3] << np.uint32(24)
    for place in range(ORDER):
        heads = texts.offsets[:-1][np.diff(texts.offsets) > place] + place
        own = np.uint32((1 << 8 * (place + 1)) - 1)
        found[heads] = found[heads] & own | np.uint32(0x0A0A0A0A) & ~own
    return found


def _lower(batch: pa.RecordBatch) -> pa.RecordBatch:
    at = batch.schema.get_field_index("text")
    return batch.set_column(at, "text", pc.utf8_lower(batch.column(at)))


def _count_windows(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns lang and text in; how often each window occurs in each language out."""
    for batch in parts:
        for lang in batch.column("lang").unique().to_pylist():
            own = batch.filter(pc.equal(batch.column("lang"), lang))
            for _, texts in batches([_lower(own)]):
                found, n = np.unique(windows(texts), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "window": found.astype(np.int64), "n": n})


@dataclass
class ContextTrees:
    """Counts by context length: sorted keys (language, context, byte) and their counts."""

    languages: list[str]
    symbols: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of_counts(cls, languages: list[str], language: np.ndarray, window: np.ndarray, n: np.ndarray) -> ContextTrees:
        symbols, contexts = [], []
        for order in range(ORDER + 1):
            keys = language.astype(np.uint64) << np.uint64(32) | window.astype(np.uint64) & np.uint64((1 << 8 * (order + 1)) - 1)
            keys, group = np.unique(keys, return_inverse=True)
            counts = np.bincount(group, weights=n, minlength=len(keys))
            symbols.append((keys, counts))
            above, group, different = np.unique(keys >> np.uint64(8), return_inverse=True, return_counts=True)
            contexts.append((above, np.bincount(group, weights=counts, minlength=len(above)), different))
        return cls(languages, symbols, contexts)

    def bits(self, window: np.ndarray) -> np.ndarray:
        """Cost of each window's last byte, one column a language."""
        cost = np.empty((len(window), len(self.languages)), np.float32)
        for language in range(len(self.languages)):
            own = np.full(len(window), 8.0)
            escaped = np.zeros(len(window))
            best = np.full(len(window), -1.0)
            for order in range(ORDER, -1, -1):
                keys = np.uint64(language << 32) | window.astype(np.uint64) & np.uint64((1 << 8 * (order + 1)) - 1)
                known, counts = self.symbols[order]
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                seen = known[at] == keys
                above, total, different = self.contexts[order]
                place = np.minimum(np.searchsorted(above, keys >> np.uint64(8)), len(above) - 1)
                context = above[place] == keys >> np.uint64(8)
                whole = total[place] + different[place]
                first = (best < 0) & seen
                best[first] = escaped[first] + np.log2(whole[first] / counts[at[first]])
                escaped += np.where(context, np.log2(whole / different[place]), 0)
            cost[:, language] = np.where(best >= 0, best, own + escaped)
        return cost


class CodeLengths:
    """Code lengths of texts; remembers the cost of windows seen before."""

    def __init__(self, trees: ContextTrees):
        self.trees = trees
        self.shift = np.uint32(10 + len(trees.languages).bit_length())
        slots = 1 << 32 - int(self.shift)
        self.known = np.full(slots, -1, np.int64)
        self.cost = np.zeros((slots, len(trees.languages)), np.float32)

    def of_bytes(self, texts: Texts) -> np.ndarray:
        """The cost of every byte, one column a language."""
        window = windows(texts)
        slot = window * np.uint32(2654435761) >> self.shift
        new = np.flatnonzero(self.known[slot] != window)
        cost = self.cost[slot]
        if len(new):
            found, group = np.unique(window[new], return_inverse=True)
            bits = self.trees.bits(found)
            cost[new] = bits[group]
            at = found * np.uint32(2654435761) >> self.shift
            _, one = np.unique(at, return_index=True)
            self.known[at[one]], self.cost[at[one]] = found[one], bits[one]
        return cost


def totals_of(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def in_plain_words(texts: Texts) -> np.ndarray:
    """Marks the bytes of words without a digit or @; keys, numbers and addresses belong to no language."""
    starts, ends = texts.spans(texts.data > 32)
    odd = np.concatenate([[0], np.cumsum(_NO_WORD[texts.data])])
    plain = odd[starts] == odd[ends]
    change = np.zeros(len(texts.data) + 1, np.int8)
    change[starts[plain]] += 1
    change[ends[plain]] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) > 0


def has_letter(texts: Texts) -> np.ndarray:
    found = totals(_LETTER[texts.data], texts.offsets) > 0
    for i in np.flatnonzero(~found & (totals(texts.data > 127, texts.offsets) > 0)):
        text = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode("utf-8", "ignore")
        found[i] = any(map(str.isalpha, text))
    return found


def learn_languages(labelled: DataFrame, max_texts: int = MAX_TEXTS) -> ContextTrees:
    """Learn the context trees from rows of (doc_id, text, lang).

    About ``max_texts`` texts of each language are taken, chosen by a hash of
    doc_id, and used whole; that bounds the trees.  Rows without text or
    language teach nothing.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return ContextTrees([], [], [])
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, max_texts / n))))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])
    counts = chosen.select("lang", "text").mapInArrow(_count_windows, "lang string, window long, n long").groupBy("lang", "window").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    return ContextTrees.of_counts(languages, np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["window"].to_numpy(), counts["n"].to_numpy())


def identify_languages(documents: DataFrame, trees: ContextTrees, with_text: bool = False, with_bits: bool = False) -> DataFrame:
    """Add lang_pred and score to rows that have a ``text``, which is handed on only if asked for.

    score is the winner's share of the probability that all languages' codes
    give to the text.  A text that is null or has no letter, and any text when
    no language was learned, is ``und`` with score 0; equally short codes go
    to the language first in the alphabet.  With ``with_bits``, bits_per_byte is
    the winner's code length for each byte of the words without digits and
    for SPARE_BYTES more: it is far greater for texts in a language that was not learned.  Columns of
    these names are replaced; all others are handed on.
    """
    added = ["lang_pred", "score", *["bits_per_byte"] * with_bits]
    documents = documents.drop(*added)

    def identify(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = CodeLengths(trees)
        names = np.array([*trees.languages, UNDETERMINED], object)
        for batch in parts:
            lowered = _lower(batch)
            at = 0
            for rows, texts in batches([lowered]):
                cost = lengths.of_bytes(texts) if trees.languages else np.zeros((len(texts.data), 1))
                bits = np.stack([totals_of(cost[:, k], texts.offsets) for k in range(cost.shape[1])], axis=1)
                best = bits.argmin(axis=1)
                more = []
                if with_bits:
                    plain = in_plain_words(texts)
                    own_cost = cost[np.arange(len(cost)), np.repeat(best, np.diff(texts.offsets))]
                    more = [pa.array(totals_of(own_cost * plain, texts.offsets) / (totals(plain, texts.offsets) + SPARE_BYTES))]
                score = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
                none = ~has_letter(texts) | (not trees.languages)
                best[none], score[none] = len(names) - 1, 0
                own = batch.slice(at, rows.num_rows)
                own = own if with_text else own.drop_columns(["text"])
                at += rows.num_rows
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(names[best], pa.string()), pa.array(score), *more], [*own.schema.names, *added])

    fields = [field for field in documents.schema if with_text or field.name != "text"]
    return documents.mapInArrow(identify, StructType([*fields, StructField("lang_pred", StringType()), *(StructField(name, DoubleType()) for name in added[1:])]))
