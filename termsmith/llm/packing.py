"""Pack documents into training sequences of one length, best fit first.

Pieces are dealt at random into lots of some thousands, each packed alone,
largest piece first.  The open sequences of a lot are ordered by the room
left in them, and each carries one bit for every source and every cluster of
duplicates it holds.  A document goes into the fullest sequence that has room
and neither its source nor its cluster: the search moves on to ever emptier
sequences until one fits, and a tree of the bits that all sequences of a range
share lets it pass over whole ranges that cannot.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
LOT_PIECES = 10_000
#: Stands for "there is no sequence": set in empty ranges, never in a sequence.
NONE = 1


class OpenSequences:
    """Sequences by room left, with the bits common to each range of rooms."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.sources = [-1] * (2 * self.leaves)
        self.clusters = [-1] * (2 * self.leaves)
        self.at: dict[int, dict[int, tuple[int, int]]] = {}

    def _set(self, node: int, sources: int, clusters: int) -> None:
        while node and (self.sources[node], self.clusters[node]) != (sources, clusters):
            self.sources[node], self.clusters[node] = sources, clusters
            node >>= 1
            sources = self.sources[2 * node] & self.sources[2 * node + 1] if node else 0
            clusters = self.clusters[2 * node] & self.clusters[2 * node + 1] if node else 0

    def add(self, sequence: int, room: int, sources: int, clusters: int) -> None:
        self.at.setdefault(room, {})[sequence] = sources, clusters
        node = self.leaves + room
        self._set(node, self.sources[node] & sources, self.clusters[node] & clusters)

    def _take_from(self, room: int, source: int, cluster: int) -> tuple[int, int, int, int] | None:
        """A fitting sequence with exactly this room; if none fits, note the bits that all share."""
        shared_sources = shared_clusters = -1
        for sequence, (sources, clusters) in self.at[room].items():
            if not (sources & source or clusters & cluster):
                del self.at[room][sequence]
                if not self.at[room]:
                    self._set(self.leaves + room, -1, -1)
                return sequence, room, sources, clusters
            shared_sources &= sources
            shared_clusters &= clusters
        self._set(self.leaves + room, shared_sources, shared_clusters)
        return None

    def take(self, size: int, source: int, cluster: int) -> tuple[int, int, int, int] | None:
        """Remove and return the fullest sequence that has room and no conflict."""
        top = self.leaves + size
        while top:
            ranges = [top]
            while ranges:
                node = ranges.pop()
                if self.sources[node] & (source | NONE) or self.clusters[node] & cluster:
                    continue
                if node < self.leaves:
                    ranges += (2 * node + 1, 2 * node)
                elif found := self._take_from(node - self.leaves, source, cluster):
                    return found
            while top & 1:
                top >>= 1
            top += bool(top)
        return None


def _bits(values: list) -> list[int]:
    """One bit for each value that occurs twice or more; none for others and for nulls."""
    seen: dict = {}
    for value in values:
        seen[value] = seen.get(value, 0) + 1
    bit = {value: 2 << place for place, value in enumerate(v for v, n in seen.items() if n > 1 and v is not None)}
    return [bit.get(value, 0) for value in values]


def pack_lot(sizes: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Sequence and place in it for each piece; pieces must come largest first."""
    open_sequences, sequences, places, count = OpenSequences(capacity), [], [], 0
    for size, source, cluster in zip(sizes, _bits(sources), _bits(clusters), strict=True):
        found = open_sequences.take(size, source, cluster)
        if not found:
            found, count = (count, capacity, 0, 0), count + 1
        sequence, room, held_sources, held_clusters = found
        sequences.append(sequence)
        places.append(capacity - room)
        open_sequences.add(sequence, room - size, held_sources | source, held_clusters | cluster)
    return sequences, places


def pack(documents: DataFrame, capacity: int = CAPACITY, with_text: bool = False) -> DataFrame:
    """Place documents (doc_id, size, source, cluster) into sequences of ``capacity``.

    Returns a row for each piece of a document: doc_id, piece (from 0), first
    (the piece's place in the document), size, sequence, and place (where it
    starts in the sequence).  A document larger than a sequence fills whole
    ones and leaves a last, smaller piece; others are one piece.  No sequence
    holds two pieces of one source or cluster; a null source or cluster
    conflicts with nothing, and a null size counts as 0.  Repeated rows are
    documents of their own.

    With ``with_text``, documents also have a text, and ``bytes`` holds the
    piece's own part of its UTF-8 form, so that the pieces of a sequence in
    order of place are its content.  Where size counts an end mark, the last
    piece has one byte less than its size.
    """
    size = F.greatest(F.coalesce(F.col("size").cast("long"), F.lit(0)), F.lit(0))
    count = F.greatest(F.ceil(size / capacity), F.lit(1))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary") if with_text else None

    def part(piece: Column) -> Column:
        own = [F.substring(text, (piece * capacity + 1).cast("int"), F.lit(capacity)).alias("bytes")] if with_text else []
        return F.struct(piece.alias("piece"), *own)

    parts = F.explode(F.transform(F.sequence(F.lit(0), count - 1), part)).alias("part")
    pieces = documents.select("doc_id", F.col("source").cast("string").alias("source"), F.col("cluster").cast("string").alias("cluster"), size.alias("whole"), parts)
    pieces = pieces.select("doc_id", "source", "cluster", "whole", "part.*")
    first = F.col("piece").cast("long") * capacity
    carried = ["bytes"] if with_text else []
    pieces = pieces.select("doc_id", "piece", first.alias("first"), F.least(F.col("whole") - first, F.lit(capacity)).alias("size"), "source", "cluster", *carried)
    lots = (documents.agg(F.sum(count)).first()[0] or 0) // LOT_PIECES + 1
    kinds = "doc_id long, piece long, first long, size long, sequence long, place long" + ", bytes binary" * with_text

    def packed(lot: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        # Only the small columns are put in order; the pieces' bytes stay where they are.
        keys = rows.select(["size", "doc_id", "piece", "source", "cluster"])
        order = pc.sort_indices(keys, [("size", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        keys = keys.take(order)
        placed = np.empty((2, rows.num_rows), np.int64)
        placed[:, order.to_numpy()] = pack_lot(*(keys.column(c).to_pylist() for c in ("size", "source", "cluster")), capacity)
        own = pa.array((lot[0].as_py() << 32) + placed[0])
        columns = [*(rows.column(c).cast(pa.int64()) for c in ("doc_id", "piece", "first", "size")), own, pa.array(placed[1]), *map(rows.column, carried)]
        return pa.table(columns, ["doc_id", "piece", "first", "size", "sequence", "place", *carried])

    return pieces.withColumn("lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(lots))).groupBy("lot").applyInArrow(packed, kinds)
