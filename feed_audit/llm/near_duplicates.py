"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are compared through pivot tables. Each has a known Hamming distance to a set
of reference fingerprints; by the triangle inequality two fingerprints within ``bits`` of
each other differ by at most ``bits`` in every such distance. Pairs that differ by more in
any coordinate are discarded, and the rest are verified bit by bit.

Which fingerprints meet at all is decided by equality joins: with the 64 bits cut into
blocks, two close fingerprints agree on all but ``bits`` blocks, so they share a bucket for
some choice of blocks. Large buckets are dealt out as pairs of bounded parts, so no task
holds a whole hot bucket and no pair is left out. A task reports a spanning forest of its
links, never all pairs, and the groups come from contracting those links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feed_audit.llm import words as W
from feed_audit.llm.storage import stored

BITS = 3
SHINGLE = 3
# Reference fingerprints in the pivot table.
PIVOTS = 12
# Fingerprints of one bucket that a task compares with each other.
PART = 4096


def reference_fingerprints(n: int = PIVOTS) -> np.ndarray:
    """``n`` fixed 64-bit values with evenly spread bits."""
    return W.mix(np.arange(1, n + 1, dtype=np.uint64))


def _fingerprints(column: pa.Array, shingle: int) -> pa.Array:
    gaps, low, out = W.space_table(), W.lower_table(), []
    digest = xxhash.xxh64_intdigest
    for _, _, data, offsets in W.slices(column):
        starts, ends, first = W.word_bounds(data, offsets, gaps)
        text, at = W.joined_words(data, starts, ends, gaps, low)
        # Shingles of each text: one per word that has enough words after it, or one in all.
        words = np.diff(first)
        shingles = np.where(words >= shingle, words - shingle + 1, np.minimum(words, 1))
        begin = _spread(first[:-1], shingles)
        end = np.minimum(begin + shingle, np.repeat(first[1:], shingles))
        hashes = np.array([digest(text[a:b], 42) for a, b in zip(at[begin].tolist(), (at[end] - 1).tolist())], np.uint64)
        out.append(_majority(hashes, shingles))
    return pa.array(np.concatenate(out).view(np.int64) if out else [], pa.int64())


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each run of ``sizes`` hashes, the bits set in more than half of them."""
    ends = np.cumsum(sizes)
    out = np.zeros(len(sizes), np.uint64)
    sums = np.zeros(len(hashes) + 1, np.int64)
    for bit in range(64):
        np.cumsum((hashes >> np.uint64(bit)) & np.uint64(1), out=sums[1:])
        votes = sums[ends] - sums[ends - sizes]
        out |= (2 * votes > sizes).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprint(text: Column | str, shingle: int = SHINGLE) -> Column:
    """64-bit SimHash over the word shingles of each whole text, repeats included.

    Texts are lower-cased in A-Z. A text of fewer words is one shingle; a null text or one
    without words has fingerprint zero.
    """

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield _fingerprints(column, shingle)

    return F.arrow_udf(run, "bigint").asNondeterministic()(text)


def block_masks(n: int, bits: int) -> list[int]:
    """Masks of which any two fingerprints within ``bits`` agree on at least one.

    There are enough blocks for a mask to have two bits more than needed to tell ``n``
    fingerprints apart, so buckets stay small as ``n`` grows.
    """
    blocks = bits + 1
    while 64 * (blocks - bits) / blocks < log2(max(n, 2)) + 2 and blocks < 16:
        blocks += 1
    cuts = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(parts, blocks - bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(group: np.ndarray, prints: np.ndarray, pivots: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, one that it is linked with) as a spanning forest of the links within each group.

    Rows come sorted by group and then by distance to the first pivot, so a row is done
    with as soon as a later one is too far in that coordinate.
    """
    n = len(prints)
    table = np.bitwise_count(prints[:, None] ^ pivots[None, :]).astype(np.int8)
    root = np.arange(n)
    left, step = np.arange(n), 1
    while True:
        left = left[left + step < n]
        right = left + step
        open_ = (group[left] == group[right]) & (table[right, 0] - table[left, 0] <= bits)
        left, right = left[open_], right[open_]
        if not len(left):
            break
        apart = root[left] != root[right]
        a, b = left[apart], right[apart]
        near = (np.abs(table[a] - table[b]).max(axis=1, initial=0) <= bits)
        a, b = a[near], b[near]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= bits
        a, b = a[near], b[near]
        while len(a):
            a, b = root[a], root[b]
            differ = a != b
            a, b = a[differ], b[differ]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while True:
                up = root[root]
                if (up == root).all():
                    break
                root = up
        step += 1
    tied = np.flatnonzero(root != np.arange(n))
    return prints[tied], prints[root[tied]]


def links(prints: DataFrame, bits: int = BITS, part: int = PART) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``bits`` of each other, directly or through others.

    ``prints`` has the distinct fingerprints in its column ``fingerprint``.
    """
    masks = block_masks(prints.count(), bits)
    pivots = reference_fingerprints()
    f = F.col("fingerprint")
    rows = prints.select(f, F.explode(F.array(*[
        F.xxhash64(F.lit(k), f.bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])).alias("bucket"))
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / part).alias("parts"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(sizes.where("n > 1").drop("n"), "bucket")
    own = F.pmod(F.xxhash64(f), F.col("parts"))
    rows = rows.select(f, "bucket", "parts", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other"))
    rows = rows.select(
        f,
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        F.bit_count(f.bitwiseXOR(F.lit(int(pivots.view(np.int64)[0])))).alias("distance"),
    )
    rows = rows.repartition("cell").sortWithinPartitions("cell", "distance")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column("cell").to_numpy()])
            values = np.concatenate([values, batch.column("fingerprint").to_numpy().view(np.uint64)])
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            if whole:
                yield _pairs(*_links(cells[:whole], values[:whole], pivots, bits))
                cells, values = cells[whole:], values[whole:]
        yield _pairs(*_links(cells, values, pivots, bits))

    return rows.select("cell", f).mapInArrow(compare, "a bigint, b bigint").distinct()


def _pairs(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def contract(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): nodes have the same root if a path joins them.

    Each round lets every node move to the neighbour (or itself) that comes first in a new
    random order, and rewrites the links between the nodes that are left. Their number falls
    by a constant share per round, whatever the shape of the graph.
    """
    edges = stored(edges.where("a <> b"), "links")
    place = stored(edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().select("node", F.col("node").alias("root")), "roots")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c), F.col(c).alias("to"))
        both = edges.select("a", "b").union(edges.select("b", "a")).toDF("root", "next")
        best = both.groupBy("root").agg(F.min(rank("next")).alias("best"))
        best = best.select("root", F.least("best", rank("root"))["to"].alias("to"))
        best = stored(best, "moves")
        place = stored(place.join(best, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots")
        moved = edges.join(best.select(F.col("root").alias("a"), F.col("to").alias("x")), "a")
        moved = moved.join(best.select(F.col("root").alias("b"), F.col("to").alias("y")), "b")
        edges = stored(moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return place


def near_duplicate_groups(prints: DataFrame, bits: int = BITS) -> DataFrame:
    """``prints`` (doc_id, fingerprint) with component_id, the smallest doc_id linked to each row.

    Rows are linked if their fingerprints differ in at most ``bits`` bits, and groups are
    closed over links. A null doc_id never names a group unless it is alone in it.
    """
    prints = stored(prints.select("doc_id", "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = contract(links(distinct.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
