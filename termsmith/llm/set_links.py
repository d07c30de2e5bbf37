"""Link sets that are similar, among those that share a key.

A method of finding near copies gives every set some keys, such that similar
sets share one.  A key shared by a large family of copies would make a pair of
every two members.  Instead each key has a centre, the member that meets most
others, and all members are compared with it.  Members like the centre belong
together whatever else holds.  The others, few in most families, are compared
with every member: the members are cut into blocks of a bounded size, so that
no task holds a whole family, and a block names only as many links as it needs
to join its members.

Every set also has signature bits, with a rule for how many may differ between
similar sets, and the number of its elements that other sets may have too.  Both
spare most comparisons of whole sets.  A fixed number of bits says little about
large sets, so these may have more of them, in a column of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsmith.llm.shingles import small
from termsmith.session import stored

#: Elements of all sets in a block; a larger set is a block of its own.
BLOCK_ELEMENTS = 1_000_000
#: Members of small families whose signatures one task compares at a time.
LOT_MEMBERS = 10_000


@dataclass
class Rule:
    """When two sets are linked, and when their sizes or signatures rule that out.

    percent: least Jaccard similarity of a link, in hundredths.
    planes: lists of signature columns; a bit differs if it does in any plane.
    fits: from the number of differing bits and both sizes, whether a link is possible.
    more_bits: a binary column with the bits of large sets, empty for others.  Their
        number is a power of two, and the halves of a longer signature, one
        XOR the other, are the signature of half the length.
    """

    percent: int
    planes: list[list[str]]
    fits: Callable
    more_bits: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column for plane in self.planes for column in plane]

    @property
    def signature(self) -> list[str]:
        return self.columns + ([self.more_bits] if self.more_bits else [])

    def may_link(self, apart, a, b, known_a, known_b):
        """For differing bits, sizes, and the elements of each that other sets have too, as columns or as arrays."""
        least = self.percent * (a + b)  # in common, times 100 + percent
        return ((100 + self.percent) * known_a >= least) & ((100 + self.percent) * known_b >= least) & self.fits(apart, a, b)

    def differing(self, a: Callable, b: Callable, count: Callable, xor: Callable, either: Callable):
        """Differing bits of two signatures, given how to get a column of each."""
        total = 0
        for words in zip(*self.planes, strict=True):
            changed = xor(a(words[0]), b(words[0]))
            for word in words[1:]:
                changed = either(changed, xor(a(word), b(word)))
            total = total + count(changed)
        return total


def families(keys: DataFrame) -> DataFrame:
    """(centre, node): each node of keys (node, key) with the centres of the keys that it shares."""
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(keys.join(shared, "key").groupBy("node").agg(F.sum("n").alias("met"), F.collect_list("key").alias("keys")), "shared-keys")
    rows = met.select("node", "met", F.explode("keys").alias("key"))
    centres = rows.groupBy("key").agg(F.max_by("node", F.struct("met", "node")).alias("centre"))
    return rows.join(centres, "key").where("node <> centre").select("centre", "node").distinct()


def _narrowed(bits: np.ndarray, words: int) -> np.ndarray:
    """Rows of signature bits, folded to this many words if they are longer."""
    while bits.shape[1] > words:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


class LargeSets:
    """The longer signatures of some sets, compared at the length of the shorter one."""

    def __init__(self, signatures: pa.ChunkedArray | pa.Array):
        self.words = pc.binary_length(signatures).to_numpy(zero_copy_only=False) // 8
        self.place = np.zeros(len(self.words), np.int64)
        self.rows = {}
        for words in np.unique(self.words[self.words > 0]).tolist():
            own = np.flatnonzero(self.words == words)
            self.place[own] = np.arange(len(own))
            self.rows[words] = np.frombuffer(b"".join(signatures.take(pa.array(own)).to_pylist()), np.uint64).reshape(-1, words)

    def differing(self, one: int, others: np.ndarray) -> np.ndarray:
        """Bits in which a set differs from others; 0 where either has no longer signature."""
        apart = np.zeros(len(others), np.int64)
        if self.words[one]:
            own = self.rows[int(self.words[one])][self.place[one]][None]
            for words, rows in self.rows.items():
                at = np.flatnonzero(self.words[others] == words)
                if len(at):
                    least = min(words, own.shape[1])
                    changed = _narrowed(rows[self.place[others[at]]], least) ^ _narrowed(own, least)
                    apart[at] = np.bitwise_count(changed).sum(axis=1, dtype=np.int64)
        return apart


def _large_alike(rule: Rule):
    """Of pairs with both sizes and longer signatures, those that the latter let be linked."""

    def alike(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in parts:
            n = rows.num_rows
            both = LargeSets(pa.concat_arrays([rows.column("centre_bits"), rows.column("node_bits")]))
            apart = np.array([both.differing(i, np.array([n + i]))[0] for i in range(n)], np.int64)
            fits = rule.fits(apart, rows.column("centre_size").to_numpy(), rows.column("node_size").to_numpy())
            yield rows.select(["centre", "node"]).filter(pa.array(fits, pa.bool_()))

    return alike


def _like_centre(pairs: DataFrame, nodes: DataFrame, rule: Rule) -> DataFrame:
    """(centre, node) of the pairs that sizes and signatures let be linked."""
    joined = pairs
    for side in ("centre", "node"):
        joined = joined.join(nodes.select(F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("size", "known", *rule.signature))), side)
    apart = rule.differing(lambda c: F.col(f"centre_{c}"), lambda c: F.col(f"node_{c}"), F.bit_count, lambda a, b: a.bitwiseXOR(b), lambda a, b: a.bitwiseOR(b))
    likely = joined.where(rule.may_link(apart, F.col("centre_size"), F.col("node_size"), F.col("centre_known"), F.col("node_known")))
    if rule.more_bits:
        bits = [F.col(f"{side}_{rule.more_bits}").alias(f"{side}_bits") for side in ("centre", "node")]
        likely = likely.select("centre", "node", "centre_size", "node_size", *bits).mapInArrow(_large_alike(rule), "centre long, node long")
    return stored(likely.select("centre", "node"), "likely-links")


def _near_centre(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """(centre, node) of the pairs that are linked."""
    likely = _like_centre(pairs, nodes, rule)
    centres = sets.join(small(stored(likely.select(F.col("centre").alias("node")).distinct(), "likely-centres")), "node", "left_semi")
    with_sets = sets.withColumnRenamed("elements", "a").join(small(likely), "node").join(centres.select(F.col("node").alias("centre"), F.col("elements").alias("b")), "centre")
    common = F.size(F.array_intersect("a", "b"))
    return with_sets.where(100 * common >= rule.percent * (F.size("a") + F.size("b") - common)).select("centre", "node")


def _block_links(rule: Rule):
    """Within a block: enough links to join all members that its ``outside`` ones link to."""

    def links(rows: pa.Table) -> pa.Table:
        node, size, known = (rows.column(c).to_numpy() for c in ("node", "size", "known"))
        group = np.where(rows.column("stray").to_numpy(), node, -1)  # members like the centre are joined already
        bits = {c: rows.column(c).to_numpy().view(np.uint64) for c in rule.columns}
        elements = rows.column("elements").combine_chunks()
        cuts, flat = elements.offsets.to_numpy(), elements.values.to_numpy()
        order = np.argsort(flat, kind="stable")
        ordered, owner = flat[order], np.repeat(np.arange(len(node)), np.diff(cuts))[order]
        member = rows.column("member").to_numpy()
        found = []
        for q in np.flatnonzero(rows.column("outside").to_numpy()):
            apart = rule.differing(lambda c: bits[c][q], lambda c: bits[c], np.bitwise_count, np.bitwise_xor, np.bitwise_or)
            possible = member & (group != group[q]) & rule.may_link(np.asarray(apart).astype(np.int64), size[q], size, known[q], known)
            if not possible.any():
                continue
            own = flat[cuts[q] : cuts[q + 1]]
            first, last = np.searchsorted(ordered, own), np.searchsorted(ordered, own, "right")
            counts = last - first
            places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(owner[places], minlength=len(node))
            linked = np.flatnonzero(possible & (100 * common >= rule.percent * (size[q] + size - common)))
            groups, at = np.unique(group[linked], return_index=True)
            found += [(node[q], node[m]) for m in linked[at]]
            group[np.isin(group, groups)] = group[q]
        a, b = zip(*found) if found else ((), ())
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return links


def _blocks(members: DataFrame, near: DataFrame, nodes: DataFrame, rule: Rule, block: int) -> DataFrame:
    """The families' members in blocks, in which each one not in ``near`` is ``outside`` and meets every ``member`` once."""
    sized = members.join(near.withColumn("near", F.lit(True)), ["centre", "node"], "left").join(nodes.select("node", "size"), "node")
    sized = sized.select("centre", "node", "size", F.col("near").isNull().alias("stray"))
    blocks = [F.ceil(F.sum(size) / block).cast("int").alias(name) for size, name in ((F.col("size"), "rows"), (F.when(F.col("stray"), F.col("size")), "columns"))]
    families = sized.groupBy("centre").agg(F.count("*").alias("n"), *blocks).where("n > 1 and columns > 0").drop("n")
    placed = sized.join(families, "centre").withColumn("row", F.expr("int(pmod(xxhash64(node), rows))")).withColumn("column", F.expr("int(pmod(xxhash64(node, 1), columns))"))
    across = "transform(sequence(0, columns - 1), c -> row * columns + c)"
    down = "transform(sequence(0, rows - 1), r -> r * columns + column)"
    cells = placed.withColumn("cell", F.explode(F.expr(f"if(stray, array_union({across}, {down}), {across})")))
    cells = cells.select("centre", "cell", "node", "stray", F.expr("cell div columns = row").alias("member"), F.expr("stray and cell % columns = column").alias("outside"), F.expr("rows * columns = 1").alias("single"))
    return cells.join(nodes.select("node", "size", "known", *rule.signature), "node")


def _with_partner(rule: Rule):
    """Of the outside ones of some blocks, those that signatures let be linked with a member of theirs."""

    def found(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("centre")
        centre, node, size, known, member, outside = (rows.column(c).to_numpy() for c in ("centre", "node", "size", "known", "member", "outside"))
        bits = np.array([[rows.column(c).to_numpy().view(np.uint64) for c in plane] for plane in rule.planes]).transpose(2, 0, 1).copy()
        large = LargeSets(rows.column(rule.more_bits).combine_chunks()) if rule.more_bits else None
        kept = []
        cuts = [0, *(np.flatnonzero(np.diff(centre)) + 1).tolist(), len(centre)]
        for at, to in zip(cuts[:-1], cuts[1:], strict=True):
            for q in at + np.flatnonzero(outside[at:to]):
                apart = np.bitwise_count(np.bitwise_or.reduce(bits[at:to] ^ bits[q], axis=1)).sum(axis=1, dtype=np.int64)
                others = at + np.flatnonzero(member[at:to] & (node[at:to] != node[q]) & rule.may_link(apart, size[q], size[at:to], known[q], known[at:to]))
                if len(others) and (large is None or rule.fits(large.differing(q, others), size[q], size[others]).any()):
                    kept.append(q)
        return rows.select(["centre", "node"]).take(pa.array(kept, pa.int64()))

    return found


def likely_members(members: DataFrame, nodes: DataFrame, rule: Rule, block: int = BLOCK_ELEMENTS) -> DataFrame:
    """The members (centre, node) that signatures let be linked with anyone in their family.

    Texts that merely share a passage drop out here, before whole sets are
    read.  Most families are small, so those of a single block go to tasks in
    lots.
    """
    near = _like_centre(members, nodes, rule)
    blocks = _blocks(members, near, nodes, rule, block)
    lots = members.count() // LOT_MEMBERS + 1
    lot = F.when(F.col("single"), F.pmod(F.xxhash64("centre"), F.lit(lots))).otherwise(F.col("centre"))
    others = blocks.withColumn("lot", lot).groupBy("lot", "single", "cell").applyInArrow(_with_partner(rule), "centre long, node long")
    return stored(near.union(others.distinct()), "likely-members")


def links(members: DataFrame, nodes: DataFrame, sets: DataFrame, rule: Rule, block: int = BLOCK_ELEMENTS) -> DataFrame:
    """(a, b): links that join all similar sets among the families' members.

    members: (centre, node) without repeats; nodes: (node, size, known and
    the signature columns), where known counts the elements that other sets may have; sets: (node, elements) of every node and centre in
    members.  All three are read more than once.
    """
    near = stored(_near_centre(members, nodes, sets, rule), "centre-links")
    blocks = stored(_blocks(members, near, nodes, rule, block).select("centre", "cell", "node", "stray", "member", "outside", "size", "known", *rule.columns), "set-blocks")
    needed = sets.join(small(stored(blocks.select("node").distinct(), "block-nodes")), "node", "left_semi")
    found = blocks.join(needed, "node").groupBy("centre", "cell").applyInArrow(_block_links(rule), "a long, b long")
    return stored(near.select(F.col("centre").alias("a"), F.col("node").alias("b")).union(found), "set-links")
