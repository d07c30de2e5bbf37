"""Find e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns find the well-formed ones.  A character tagger that learned from
labelled spans adds those that the patterns miss.  It reads overlapping
windows; the spans of all windows of a text compete, and the set of spans that
do not overlap and have the greatest total certainty is kept.  A span must hold
a digit or an @ outside the patterns' finds, so only windows around such
characters are read.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from termsmith.llm.span_tagger import SpanTagger, classes
from termsmith.llm.textarrays import Texts, batches, totals
from termsmith.session import stored

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
MIN_CERTAINTY = 0.95
MIN_LENGTH = 7
#: Most texts with, and as many without, a well-formed span that are labelled for training.
MAX_TEXTS = 1_500
#: Most training windows that hold a part of a labelled span, and most that hold none.
MAX_SPAN_WINDOWS = 1_500
MAX_OTHER_WINDOWS = 1_500

Span = tuple[int, int, int]  # start, kind, end

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TRIGGER = re.compile("[0-9@]")
_TRIGGER_BYTE = np.zeros(256, bool)
_TRIGGER_BYTE[list(b"0123456789@")] = True


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ with a domain outwards, so that long runs of letters cost nothing."""
    end = 0
    for domain in _DOMAIN.finditer(text):
        start = max(end, text.rfind("@", end, domain.start()) + 1)
        if local := _LOCAL.match(text[start : domain.start()][::-1]):
            end = domain.end()
            yield domain.start() - local.end(), end


def _passes_luhn(digits: str) -> bool:
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The well-formed spans, by start and kind."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def free_triggers(text: str, spans: list[Span]) -> list[int]:
    """Places of digits and @ outside the spans."""
    taken = np.zeros(len(text) + 1, int)
    for start, _, end in spans:
        taken[start] += 1
        taken[end] -= 1
    taken = np.cumsum(taken)
    return [m.start() for m in _TRIGGER.finditer(text) if not taken[m.start()]]


def windows_at(text: str, places: Iterable[int]) -> tuple[list[int], np.ndarray]:
    """The overlapping windows that hold these places: their starts and character classes."""
    starts = sorted({max(0, place // STRIDE - back) * STRIDE for place in places for back in (0, 1)})
    padded = np.concatenate([classes(text), np.zeros(WINDOW, int)])
    return starts, np.array([padded[start : start + WINDOW] for start in starts], int).reshape(-1, WINDOW)


def reconciled(found: dict[Span, float]) -> list[Span]:
    """Of competing spans, those without overlap whose certainty times length is greatest in all."""
    spans = sorted(found, key=lambda s: (s[2], s))
    ends = [span[2] for span in spans]
    best: list[tuple[float, list | None]] = [(0.0, None)]
    for i, span in enumerate(spans):
        before = bisect_right(ends, span[0], hi=i)
        gain = best[before][0] + found[span] * (span[2] - span[0])
        best.append((gain, [span, best[before][1]]) if gain > best[-1][0] else best[-1])
    chosen, rest = [], best[-1][1]
    while rest:
        chosen.append(rest[0])
        rest = rest[1]
    return chosen


def tagged_spans(tagger: SpanTagger, text: str, spans: list[Span], places: list[int]) -> list[Span]:
    """Spans that the tagger adds to those given."""
    starts, windows = windows_at(text, places)
    taken = sorted((start, end) for start, _, end in spans)
    found: dict[Span, float] = {}
    for at in range(0, len(starts), 512):
        tags, certainty = tagger.tag(windows[at : at + 512])
        for row in np.flatnonzero(tags.any(1)):
            own, offset = tags[row], starts[at + row]
            first = np.flatnonzero((own > 0) & ((own % 2 == 1) | (np.concatenate([[0], own[:-1]]) == 0)))
            for start in first:
                kind, end = (own[start] - 1) // 2, start + 1
                while end < WINDOW and own[end] == 2 * kind + 2:
                    end += 1
                low, high = int(offset + start), min(int(offset + end), len(text))
                cut = start == 0 and offset > 0 or end == WINDOW and high < len(text)
                sure = float(certainty[row, start:end].min())
                if cut or high - low < MIN_LENGTH or sure < MIN_CERTAINTY or not _TRIGGER.search(text, low, high):
                    continue
                near = taken[max(0, bisect_right(taken, (low, -1)) - 4) : bisect_right(taken, (high, -1))]
                if all(e <= low or s >= high for s, e in near):
                    found[low, int(kind), high] = max(sure, found.get((low, int(kind), high), 0))
    return reconciled(found)


def _examples(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around digits and @, with the tags of the labelled spans."""
    for batch in parts:
        for text, starts, kinds, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "kinds", "ends")), strict=True):
            tags = np.zeros(len(text) + WINDOW, int)
            for start, kind, end in zip(starts, kinds, ends, strict=True):
                tags[start:end] = 2 * kind + 2
                tags[start] = 2 * kind + 1
            at, windows = windows_at(text, (m.start() for m in _TRIGGER.finditer(text)))
            if at:
                yield pa.RecordBatch.from_pydict({"window": windows.tolist(), "tags": [tags[a : a + WINDOW].tolist() for a in at]})


def learn_spans(labelled: DataFrame, max_span_windows: int = MAX_SPAN_WINDOWS, max_other_windows: int = MAX_OTHER_WINDOWS) -> SpanTagger | None:
    """Train on rows (text, starts, kinds, ends), one list entry for each labelled span.

    Windows with and without a labelled span are drawn apart, by a hash of what
    they hold and up to a bound of their own, so that neither kind crowds out
    the other.  None if there is no labelled span.
    """
    rows = labelled.select("text", "starts", "kinds", "ends").where("text is not null").mapInArrow(_examples, "window array<long>, tags array<long>").distinct()
    in_span = F.exists("tags", lambda tag: tag > 0)
    drawn = [rows.where(kind).orderBy(F.xxhash64("window"), "tags").limit(most).toPandas() for kind, most in ((in_span, max_span_windows), (~in_span, max_other_windows))]
    if not len(drawn[0]):
        return None
    windows, tags = (np.stack([row for part in drawn for row in part[column]]) for column in ("window", "tags"))
    return SpanTagger(len(KINDS)).train(windows, tags)


def _label(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in parts:
        texts = batch.column("text").to_pylist()
        spans = [pattern_spans(text) for text in texts]
        columns = [[[span[i] for span in own] for own in spans] for i in range(3)]
        yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("draw"), *(pa.array(c, pa.list_(pa.int32())) for c in columns)], ["text", "draw", "starts", "kinds", "ends"])


def labelled_by_patterns(documents: DataFrame, max_texts: int = MAX_TEXTS) -> DataFrame:
    """Texts with their well-formed spans as labels, chosen by a hash of doc_id.

    About ``max_texts`` are texts with a span, and as many are others with a
    digit or @, so that rare personal data is not missed.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit("spans")), F.lit(1_000_000)).alias("draw")
    held = documents.where(F.col("text").rlike("[0-9@]")).select("text", draw)
    label = lambda rows: rows.mapInArrow(_label, "text string, draw long, starts array<int>, kinds array<int>, ends array<int>").withColumn("has_span", F.size("starts") > 0)
    counts = {row.has_span: row["count"] for row in label(held).groupBy("has_span").count().collect()}
    below = {kind: 1_000_000 * max_texts / max(max_texts, counts.get(kind, 0)) for kind in (True, False)}
    chosen = label(held.where(F.col("draw") < max(below[kind] for kind in counts or below)))
    chosen = chosen.where(F.col("draw") < F.when(F.col("has_span"), below[True]).otherwise(below[False]))
    return stored(chosen.select("text", "starts", "kinds", "ends"), "labelled-texts")


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with the name of its kind in place of each span; overlapping ones become one."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def searched(rows: pa.RecordBatch, texts: Texts, tagger: SpanTagger | None) -> tuple[list[list[Span]], list[list[Span]], list[str | None]]:
    """Per row: the patterns' spans; these and the tagger's; the text without them, or None if there are none."""
    base: list[list[Span]] = [[] for _ in range(rows.num_rows)]
    every, clean = list(base), [None] * rows.num_rows
    for i in np.flatnonzero(totals(_TRIGGER_BYTE[texts.data], texts.offsets)):
        text = rows.column("text")[int(i)].as_py()
        base[i] = every[i] = pattern_spans(text)
        if tagger and (places := free_triggers(text, base[i])):
            every[i] = sorted(base[i] + tagged_spans(tagger, text, base[i], places))
        clean[i] = masked(text, every[i]) if every[i] else None
    return base, every, clean


def with_masked(documents: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """Add masked, as find_private_data gives it, to rows of any columns that have a text."""

    def mask(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in batches(parts):
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(searched(rows, texts, tagger)[2], pa.string())], [*rows.schema.names, "masked"])

    return documents.mapInArrow(mask, StructType([*documents.schema, StructField("masked", StringType())]))


def find_private_data(documents: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """Spans of personal data in documents (doc_id, text), one row for each.

    n_email, n_ip, n_card and n_phone count the patterns' finds, and
    base_sha256 is the digest of their list; spans lists these and the
    tagger's as kind:start:end in code points, end exclusive.  masked is the
    text with all of them replaced, or null if there are none.  A null text
    holds nothing; repeated rows are searched each.
    """

    def find(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in batches(parts):
            base, every, clean = searched(rows, texts, tagger)
            counts = [pa.array([sum(span[1] == kind for span in own) for own in base], pa.int64()) for kind in range(len(KINDS))]
            digests = [hashlib.sha256(_joined(own).encode()).hexdigest() for own in base]
            columns = [rows.column("doc_id"), *counts, pa.array(digests), pa.array(map(_joined, every), pa.string()), pa.array(clean, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "masked"])

    kinds = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, f"doc_id long, {kinds}, base_sha256 string, spans string, masked string")
