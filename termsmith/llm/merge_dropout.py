"""Subword segmentation that varies from seed to seed, for SentencePiece BPE models.

Segmentation starts from single characters and merges neighbours, the best
scored piece first.  With dropout each candidate merge is skipped when a hash
of the seed, the word, the place and the piece falls below the rate, so a word
is cut differently under another seed but always alike under one.  Documents
are dealt to a few variants, each with its own key, so that a corpus shows
several cuts of the same word.  Characters without a piece become bytes, and
every segmentation decodes to exactly the text it came from.

The distinct words of some texts are merged side by side: each step takes the
best merge from every word's agenda at once.  Very long words go one by one,
with a heap as their agenda; both give the same pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.textarrays import SequenceHash, batches, mixed

SPACE = "▁"
RATE = 0.1
VARIANTS = 8
#: Words are merged side by side with others of up to so many characters; longer ones alone.
WIDTHS = (4, 8, 12, 16, 24, 32, 64)
NEVER = np.iinfo(np.int32).max
MERGED, NO_PIECE = -1, -2
#: Size of the table of mergeable pairs; a vocabulary has some tens of thousands of them.
TABLE_BITS = 20
TABLE_CELLS = 1 << TABLE_BITS
_PLACE, _PIECE, _SPREAD = (np.uint64(odd) for odd in (0xC2B2AE3D27D4EB4F, 0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD))


def _cells(pairs: np.ndarray) -> np.ndarray:
    """Where in a hash table to look first for pairs of symbols."""
    return (pairs.astype(np.uint64) * _PIECE >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class DropoutEncoder:
    """Encodes texts with one model, rate and seed.

    Pieces, and characters that occur in pieces, are numbered as symbols;
    symbol 0 stands for any other character and never merges.
    """

    def __init__(self, model: bytes, rate: float, seed: int):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        byte_ids = {int(pieces.id_to_piece(i)[1:-1], 16): i for i in ids if pieces.is_byte(i)}
        whole = [i for i in ids if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        piece_ids = {pieces.id_to_piece(i).replace(SPACE, " "): i for i in whole}
        written = {i: text.encode() for text, i in piece_ids.items()} | {i: bytes([value]) for value, i in byte_ids.items()}
        self.written = np.frombuffer(b"".join(written.get(i, b"") for i in ids), np.uint8)
        self.written_ends = np.cumsum([len(written.get(i, b"")) for i in ids])
        self.written_sizes = np.diff(self.written_ends, prepend=0)
        self.byte_ids = np.array([byte_ids[value] for value in range(256)], np.int32)
        self.limit, self.seed = np.uint64(min(int(rate * 2**64), 2**64 - 1)), seed

        symbols = {text: n for n, text in enumerate([*piece_ids, *sorted(set("".join(piece_ids)) - piece_ids.keys())], 1)}
        self.ids = np.array([NO_PIECE, *(piece_ids.get(text, NO_PIECE) for text in symbols)], np.int32)
        scores = [pieces.get_score(piece_ids[text]) if text in piece_ids else 0.0 for text in symbols]
        self.order = np.concatenate([[NEVER], np.unique(-np.array(scores), return_inverse=True)[1]]).astype(np.int32)
        self.symbol_of = np.zeros(0x110000, np.int32)
        for text, n in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = n
        cuts = ((symbols.get(text[:at]), symbols.get(text[at:]), symbols[text]) for text in piece_ids for at in range(1, len(text)))
        joins = {left * len(self.ids) + right: n for left, right, n in cuts if left and right}
        self.pairs, self.joined = np.zeros(TABLE_CELLS, np.int64), np.zeros(TABLE_CELLS, np.int32)
        for cell, (pair, n) in zip(_cells(np.array([*joins])).tolist(), joins.items(), strict=True):
            while self.pairs[cell]:
                cell = (cell + 1) % TABLE_CELLS
            self.pairs[cell], self.joined[cell] = pair, n

    def candidates(self, left: np.ndarray, right: np.ndarray, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that neighbours merge into and their place in the agenda, or NEVER."""
        pairs = left.astype(np.int64) * len(self.ids) + right
        merged, cells = np.zeros(len(pairs), np.int32), _cells(pairs)
        rows = np.flatnonzero(self.pairs[cells])
        while len(rows):  # go on from each taken cell to the next one, up to the pair or an empty cell
            at, wanted = cells[rows], pairs[rows]
            hit = self.pairs[at] == wanted
            merged[rows[hit]] = self.joined[at[hit]]
            rows = rows[~hit]
            cells[rows] = (cells[rows] + 1) % TABLE_CELLS
            rows = rows[self.pairs[cells[rows]] != 0]
        if not self.limit:
            return merged, self.order[merged]
        keyed = (salts ^ merged.astype(np.uint64) * _PIECE) * _SPREAD
        skipped = (keyed ^ keyed >> np.uint64(32)) * _PIECE < self.limit
        return merged, np.where(skipped, NEVER, self.order[merged])

    def merge_side_by_side(self, symbols: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Merge words given as rows that end in an empty cell; merged-away cells become MERGED."""
        shape, stride = symbols.shape, symbols.shape[1]
        symbols, salts = symbols.ravel(), salts.ravel()
        cells = np.arange(len(symbols))
        after, before = cells + 1, cells - 1
        after[stride - 1 :: stride] = before[::stride] = cells[stride - 1 :: stride]
        merged, order = self.candidates(symbols, symbols[after], salts)
        agenda, rows = order.reshape(shape), np.arange(shape[0])
        while len(rows):
            best = rows * stride + agenda[rows].argmin(1)
            going = order[best] < NEVER
            rows, best = rows[going], best[going]
            gone = after[best]
            then, prior = after[gone], before[best]
            symbols[best], symbols[gone] = merged[best], MERGED
            after[best], before[then], order[gone] = then, best, NEVER
            for left, right in ((best, then), (prior, best)):
                merged[left], order[left] = self.candidates(symbols[left], symbols[right], salts[left])
        return symbols.reshape(shape)

    def merge_alone(self, symbols: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Merge one word of any length, with its agenda in a heap."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        merged, order = self.candidates(symbols[:-1], symbols[1:], salts[:-1])
        made = [0] * len(symbols)  # merges so far at each place; tells outdated candidates
        agenda = [(rank, at, at + 1, new, 0, 0) for at, (rank, new) in enumerate(zip(order.tolist(), merged.tolist(), strict=True)) if rank < NEVER]
        heapify(agenda)
        while agenda:
            _, left, right, new, left_made, right_made = heappop(agenda)
            if after[left] != right or (made[left], made[right]) != (left_made, right_made):
                continue
            symbols[left], symbols[right] = new, MERGED
            made[left] += 1
            made[right] = -1
            after[left] = after[right]
            if after[left] >= 0:
                before[after[left]] = left
            for a, b in ((left, after[left]), (before[left], left)):
                if a >= 0 and b >= 0:
                    merged, order = self.candidates(symbols[a : a + 1], symbols[b : b + 1], salts[a : a + 1])
                    if order[0] < NEVER:
                        heappush(agenda, (int(order[0]), a, b, int(merged[0]), made[a], made[b]))
        return symbols

    def encode(self, texts: list[str], variants: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end.

        A word is a run of spaces and what follows up to the next.  A space
        mark in the text itself is kept as bytes.
        """
        marked = [f" {text}" if text else "" for text in texts]
        bounds = np.cumsum([0, *map(len, marked)])
        chars = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        if not len(chars):
            return np.empty(0, np.int32), bounds
        space, mark = chars == ord(" "), chars == ord(SPACE)
        first = mark | space
        first[1:] &= mark[1:] | ~space[:-1]
        first[1:] |= mark[:-1]
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(chars)))
        keys = SequenceHash(mixed(chars.astype(np.uint64) + _PLACE)).of(starts, starts + sizes)
        salts = mixed(variants.astype(np.uint64) + np.uint64((self.seed << 8) & 0xFFFFFFFFFFFFFFFF))
        keys = mixed(keys ^ salts[np.searchsorted(bounds, starts, "right") - 1])
        keys, chosen, word = np.unique(keys, return_index=True, return_inverse=True)

        found = self._pieces(chars, starts[chosen], sizes[chosen], keys)
        shift = starts[chosen][word] - starts
        values = found[np.arange(len(chars)) + np.repeat(shift, sizes)]
        kept = values != MERGED
        values, plain = values[kept], chars[kept]
        cuts = np.concatenate([[0], np.cumsum(kept)])[bounds]
        unknown = values == NO_PIECE
        if unknown.any():
            lengths = np.where(unknown, 1 + (plain > 0x7F) + (plain > 0x7FF) + (plain > 0xFFFF), 1)
            written = np.frombuffer(plain[unknown].tobytes().decode("utf-32-le").encode(), np.uint8)
            values = np.repeat(values, lengths)
            values[np.repeat(unknown, lengths)] = self.byte_ids[written]
            cuts = np.concatenate([[0], np.cumsum(lengths)])[cuts]
        return values, cuts

    def _pieces(self, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """For the characters of the given words: the id of the piece that begins there, MERGED or NO_PIECE."""
        found = np.full(len(chars), MERGED, np.int32)
        least = 0
        for width in WIDTHS:
            words = np.flatnonzero((sizes > least) & (sizes <= width))
            least = width
            places = np.arange(width + 1)
            inside = places < sizes[words, None]
            cells = np.where(inside, starts[words, None] + places, 0)
            symbols = np.where(inside, self.symbol_of[chars[cells]], 0)
            symbols = self.merge_side_by_side(symbols, keys[words, None] + places.astype(np.uint64) * _PLACE)[inside]
            found[cells[inside]] = np.where(symbols == MERGED, MERGED, self.ids[symbols])
        for word in np.flatnonzero(sizes > least):
            cells = slice(starts[word], starts[word] + sizes[word])
            symbols = self.merge_alone(self.symbol_of[chars[cells]], keys[word] + np.arange(sizes[word], dtype=np.uint64) * _PLACE)
            found[cells] = np.where(symbols == MERGED, MERGED, self.ids[symbols])
        return found

    def decode(self, ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
        """The texts, in UTF-8, that the ids between cuts stand for."""
        sizes = self.written_sizes[ids]
        ends = np.cumsum(np.append(0, sizes))
        data = self.written[np.repeat(self.written_ends[ids] - ends[1:], sizes) + np.arange(ends[-1])].tobytes()
        bounds = ends[cuts].tolist()
        return [data[at + 1 : to] for at, to in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(1)
def dropout_encoder(model: bytes, rate: float, seed: int) -> DropoutEncoder:
    """One encoder a worker process."""
    return DropoutEncoder(model, rate, seed)


def encode_with_dropout(documents: DataFrame, model: bytes, rate: float = RATE, seed: int = 0, variants: int = VARIANTS) -> DataFrame:
    """(doc_id, ids, lossless) for documents (doc_id, text).

    model: the bytes of a SentencePiece BPE model that falls back to bytes.
    lossless tells that decoding the ids gave the text back.  A null text is
    an empty one and has no ids.  With rate 0 the ids are the model's own.
    """

    def encode(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = dropout_encoder(model, rate, seed)
        for rows, _ in batches(part.sort_by("variant") for part in parts):  # a variant's texts share words
            texts = rows.column("text").fill_null("").to_pylist()
            ids, cuts = encoder.encode(texts, rows.column("variant").to_numpy())
            same = [found == text.encode() for found, text in zip(encoder.decode(ids, cuts), texts, strict=True)]
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists, pa.array(same)], ["doc_id", "ids", "lossless"])

    variant = F.pmod(F.xxhash64("doc_id"), F.lit(variants))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", variant.alias("variant")).mapInArrow(encode, "doc_id long, ids array<int>, lossless boolean")
