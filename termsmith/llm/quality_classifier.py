"""A text-quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: only texts known to be good carry a label.  The
share of good texts among the unlabelled ones is estimated first, as the least
ratio between the two groups' shares above any score of a plain classifier.
A small network then minimises the non-negative unbiased risk: the expected
loss on bad texts is the loss on unlabelled texts less the good texts' part of
it, and steps that drive this difference below zero are undone.

A text is described by how often each pair of character classes follows one
another, by word lengths and by immediate repetition, so that the scores work
in any language and for words never seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from termsmith.llm.textarrays import Texts, batches, totals

MAX_POSITIVE = 5_000
MAX_UNLABELLED = 10_000

#: Classes of bytes, in order; the last holds all others.
_GROUPS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", b".", b",;:", b"!?", b"*#$%&@~^=+", b"|<>[]{}\\/_", bytes(range(128, 256)))
_CLASSES = len(_GROUPS) + 1
_CLASS = np.full(256, _CLASSES - 1, np.int64)
for _k, _group in enumerate(_GROUPS):
    _CLASS[list(_group)] = _k


def features(texts: Texts) -> np.ndarray:
    """One row of shares and averages for each text; all zero for an empty one."""
    n_texts, size = len(texts.offsets) - 1, np.diff(texts.offsets)[:, None]
    kind = _CLASS[texts.data]
    before = np.concatenate([[4], kind[:-1]])
    before[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = 4
    text = np.repeat(np.arange(n_texts), np.diff(texts.offsets))
    pairs = np.bincount((text * _CLASSES + before) * _CLASSES + kind, minlength=n_texts * _CLASSES**2)
    words = texts.words(fold_case=True)
    count = np.diff(words.bounds) + 4
    repeats = []
    for back in (1, 2, 3):
        same = np.zeros(len(words.hashes), bool)
        same[back:] = words.hashes[back:] == words.hashes[:-back]
        repeats.append(totals(same, words.bounds) / count)
    length = totals(words.ends - words.starts, words.bounds) / count
    return np.column_stack([np.sqrt(pairs.reshape(n_texts, -1) / (size + 64)), *repeats, np.log1p(length)]).astype(np.float32)


@dataclass
class Network:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.weights[0] + self.weights[1])

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Likeliness, from 0 to 1, that a text is good."""
        return logistic(self.hidden(self.standard(x)) @ self.weights[2] + self.weights[3])


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _train(good: np.ndarray, unlabelled: np.ndarray, prior: float | None, hidden: int = 16, epochs: int = 40) -> Network:
    """Non-negative unbiased risk with the given prior, or good against unlabelled if None."""
    rng = np.random.default_rng(7)
    both = np.concatenate([good, unlabelled])
    shape = both.shape[1], hidden
    net = Network(both.mean(0), both.std(0) + 1e-2, [rng.normal(0, shape[0] ** -0.5, shape), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    good, unlabelled = net.standard(good), net.standard(unlabelled)
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order_g, order_u = rng.permutation(len(good)), rng.permutation(len(unlabelled))
        parts = max(1, len(unlabelled) // 512)
        for g, u in zip(np.array_split(order_g, parts), np.array_split(order_u, parts), strict=True):
            if not len(g) or not len(u):
                continue
            x = np.concatenate([good[g], unlabelled[u]])
            h = net.hidden(x)
            p = logistic(h @ net.weights[2] + net.weights[3])
            slope = p * (1 - p)  # of the loss "taken for good", and minus that of "taken for bad"
            is_good = np.arange(len(x)) < len(g)
            if prior is None:
                pull = np.where(is_good, (p - 1) / len(g), p / len(u))
            else:
                taken = np.where(is_good, -prior / len(g), 1 / len(u))
                pull = taken * slope if taken @ p >= 0 else -taken * slope
                if taken @ p >= 0:
                    pull = pull - np.where(is_good, prior / len(g) * slope, 0)
            back = np.outer(pull, net.weights[2]) * (1 - h * h)
            slopes = [x.T @ back, back.sum(0), h.T @ pull, pull.sum(keepdims=True)]
            step += 1
            for w, m, v, d in zip(net.weights, first, second, slopes, strict=True):
                d = d + 1e-4 * w
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def estimated_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from both groups' scores.

    Above a score that no bad text reaches, the unlabelled group's share is the
    prior times the good group's; elsewhere it is more.  Scores that fewer than
    a third of the good texts reach are left out, as too few to tell.
    """
    cuts = np.quantile(good, np.linspace(0, 2 / 3, 60))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), cuts) / len(scores)
    return float(np.clip((above(unlabelled) / above(good)).min(), 0.01, 0.99))


def _describe(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in batches(parts):
        yield pa.RecordBatch.from_arrays([rows.column("good"), pa.array(list(features(texts)), pa.list_(pa.float32()))], ["good", "features"])


def learn_quality(documents: DataFrame, good_ids: DataFrame, max_positive: int = MAX_POSITIVE, max_unlabelled: int = MAX_UNLABELLED) -> Network | None:
    """Learn from documents (doc_id, text), of which those in good_ids (doc_id) are good.

    About ``max_positive`` of the good documents and ``max_unlabelled`` of all
    documents are taken by a hash of doc_id; that bounds the driver's work.
    None if either group is empty.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000))
    good_ids = good_ids.select("doc_id").distinct()
    share = min(1.0, max_positive / max(1, good_ids.count()))
    trusted = F.broadcast(good_ids.where(part < int(1_000_000 * share)).withColumn("good", F.lit(True)))
    share = min(1.0, max_unlabelled / max(1, documents.count()))
    both = documents.select("doc_id", "text").join(trusted, "doc_id", "left")
    unlabelled = both.where(part < int(1_000_000 * share)).withColumn("good", F.lit(False))
    sample = both.where("good").unionByName(unlabelled).select("good", "text").mapInArrow(_describe, "good boolean, features array<float>").toPandas()
    is_good = sample["good"].to_numpy(bool)
    if not is_good.any() or is_good.all():
        return None
    x = np.stack(sample["features"])
    x = x[np.lexsort([*x.T[:8], is_good])]  # the order of collected rows must not matter
    good, unlabelled_x = x[np.sort(is_good).searchsorted(True) :], x[: np.sort(is_good).searchsorted(True)]
    plain = _train(good, unlabelled_x, None, epochs=15)
    return _train(good, unlabelled_x, estimated_prior(plain.score(good), plain.score(unlabelled_x)))


def score_quality(documents: DataFrame, network: Network | None, with_text: bool = False) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to rows that have a ``text``.

    A null text scores as an empty one; without a network every score is 0.5.
    Columns named score or predicted are replaced, all others handed on, the
    text only if asked for.
    """
    documents = documents.drop("score", "predicted")

    def scored(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in batches(parts):
            score = np.full(rows.num_rows, 0.5) if network is None else network.score(features(texts)).astype(float)
            rows = rows if with_text else rows.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], [*rows.schema.names, "score"])

    fields = [field for field in documents.schema if with_text or field.name != "text"]
    found = documents.mapInArrow(scored, StructType([*fields, StructField("score", DoubleType())]))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
