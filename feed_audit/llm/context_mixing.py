"""Logistic mixing of context predictors for the words of texts, one binary decision at a time.

A word is a path through a Huffman tree over word counts, so frequent words take few decisions.
Each decision is predicted from the word counts below its two branches and from what followed
hashed contexts before: the latest very frequent word, the previous word, and the previous two.
Weights that a gate picks by how often each context was seen add up the predictors' logits, and a
table of outcomes per gate and sum turns that into the probability.

Each partition of the training texts learns online: it predicts every decision from what it has
counted so far, corrects the weights, then counts the decision. Counts and outcomes of all
partitions are added, and weights averaged by the decisions behind them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feed_audit.llm import words as W

CONTEXTS = 3
# log2 of the most entries in a context's table; smaller corpora have smaller tables.
MOST_BITS = 20
# Leaves that count as very frequent words for the first context.
LANDMARKS = 256
# Most words whose decisions are predicted before their outcomes are counted; fewer at a partition's start.
STRIDE = 4096
BLOCK = 1 << 16

_TURN = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
_NODE = np.uint64(0xBF58476D1CE4E5B9)
_GATES = 4**CONTEXTS
_STEPS = 96
# Logits are kept in steps of 1/256, with two bits for how often their context was seen.
_SCALE = 256


@dataclass
class WordTree:
    """Huffman tree: the decisions (2 * node + branch) of each leaf, and each node's logit by counts."""

    start: np.ndarray
    path: np.ndarray
    logit: np.ndarray
    end: int

    @classmethod
    def build(cls, counts: np.ndarray, end: int) -> WordTree:
        """Tree over leaves with positive ``counts``; leaf ``end`` closes every text."""
        n = len(counts)
        heap = [(float(c), i) for i, c in enumerate(counts)]
        heapq.heapify(heap)
        above, logit = np.zeros(2 * n, np.int64), np.zeros(n, np.float32)
        for node in range(n - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            above[left], above[right] = 2 * node, 2 * node + 1
            logit[node] = np.log(b / a)
            heapq.heappush(heap, (a + b, n + node))
        paths = []
        for leaf in range(n):
            steps, at = [], leaf
            while at != 2 * n - 2:
                steps.append(above[at])
                at = n + (above[at] >> 1)
            paths.append(steps[::-1])
        return cls(np.cumsum([0, *map(len, paths)]), np.concatenate(paths).astype(np.int64), logit, end)

    def contexts(self, leaves: np.ndarray) -> list[np.ndarray]:
        """Hashed contexts of each word in texts that each close with the end leaf; none reaches across texts."""
        before = np.append(self.end, leaves[:-1])
        earlier = np.where(before == self.end, self.end, np.append(self.end, before[:-1]))
        marks = np.where((before < LANDMARKS) | (before == self.end), np.arange(len(before)), 0)
        latest = before[np.maximum.accumulate(marks)]
        return [W.mix(x.astype(np.uint64) + t) for x, t in zip((latest, before, before + (earlier << 32)), _TURN)]

    def decisions(self, leaves: np.ndarray, contexts: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """(first decision of each word, node, branch, table entry per context) for a run of words."""
        begin = self.start[leaves]
        sizes = self.start[leaves + 1] - begin
        upto = np.cumsum(sizes)
        steps = self.path[np.arange(upto[-1]) + np.repeat(begin - upto + sizes, sizes)]
        node = steps >> 1
        key = node.astype(np.uint64) * _NODE
        shift = np.uint64(64 - bits)
        return upto - sizes, node, steps & 1, [((np.repeat(c, sizes) ^ key) * t >> shift).astype(np.int64) for c, t in zip(contexts, _TURN)]


@dataclass
class Leaves:
    """Which leaf each word has: sorted hashes of the words with a leaf of their own, and those leaves."""

    hashes: np.ndarray
    ids: np.ndarray
    end: int
    other: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Leaf of each word hash; ``other`` where the word has none of its own."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.ids[at], self.other)

    def texts(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(leaves of all texts, each closed by the end leaf; text of each) from where each text's words begin."""
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first) + 1)
        out = np.full(len(owner), self.end)
        out[np.arange(len(hashes)) + np.repeat(np.arange(len(first) - 1), np.diff(first))] = self.of(hashes)
        return out, owner


def _levels(seen: np.ndarray) -> np.ndarray:
    """How well a context is known, 0 to 3, by the decisions counted in it."""
    return (seen > 0).astype(np.int64) + (seen > 3) + (seen > 30)


def _logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))


def _steps(total: np.ndarray) -> np.ndarray:
    """Place of a summed logit in the outcome table, in quarters from -12 to 12."""
    return np.clip(total * 4 + _STEPS / 2, 0, _STEPS - 1).astype(np.int64)


class Learner:
    """What one partition has counted and learnt so far."""

    def __init__(self, tree: WordTree, bits: int) -> None:
        self.tree, self.bits = tree, bits
        self.counts = np.zeros((CONTEXTS, 2 << bits), "<i4")
        self.weights = np.full((CONTEXTS + 1, _GATES), 0.3)
        self.outcomes = np.zeros(_GATES * _STEPS * 2)
        self.met = np.zeros(_GATES)
        self.words = 0

    def learn(self, leaves: np.ndarray) -> None:
        """Predict, correct and count the decisions of whole texts, each with its end leaf."""
        contexts = self.tree.contexts(leaves)
        after = 0
        while after < len(leaves):
            here = slice(after, after + min(STRIDE, 64 + self.words // 8))
            after = here.stop
            self.words += here.stop - here.start
            _, node, branch, slots = self.tree.decisions(leaves[here], [c[here] for c in contexts], self.bits)
            inputs, gate = [self.tree.logit[node]], 0
            for table, slot in zip(self.counts, slots):
                pair = table.view(np.int64)[slot]
                zeros, ones = (pair & 0xFFFFFFFF).astype(np.float32), (pair >> 32).astype(np.float32)
                inputs.append(_logits(zeros, ones))
                gate = 4 * gate + _levels(zeros + ones)
                np.add.at(table, 2 * slot + branch, np.int32(1))
            total = sum(w[gate] * x for w, x in zip(self.weights.astype(np.float32), inputs))
            self.outcomes += np.bincount((gate * _STEPS + _steps(total)) * 2 + branch, minlength=len(self.outcomes))
            error = branch - 1 / (1 + np.exp(-np.clip(total, -12, 12)))
            times = np.bincount(gate, minlength=_GATES)
            self.met += times
            rate = 0.02 / np.sqrt(np.maximum(times, 1))
            for w, x in zip(self.weights, inputs):
                w += rate * np.bincount(gate, error * x, _GATES)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """Non-empty blocks of the count tables, then the weights and outcomes as block -1."""
        flat = self.counts.reshape(-1)
        for block, a in enumerate(range(0, len(flat), BLOCK)):
            if flat[a : a + BLOCK].any():
                yield _row(block, flat[a : a + BLOCK])
        yield _row(-1, np.concatenate([(self.weights * self.met).reshape(-1), self.met, self.outcomes]))


def _row(block: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["block", "counts"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of all rows of each block; counts become the logits and levels that the mixer reads."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, values in zip(batch.column("block").to_pylist(), batch.column("counts")):
            values = np.frombuffer(values.as_buffer(), np.float64 if block < 0 else np.int32)
            sums[block] = sums[block] + values if block in sums else values.astype(np.float64)
    for block, values in sums.items():
        yield _row(block, values if block < 0 else _packed(values[::2], values[1::2]))


def _packed(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    logits = np.clip(np.rint(_logits(zeros, ones) * _SCALE), -8191, 8191).astype(np.int16)
    return logits * 4 + _levels(zeros + ones).astype(np.int16)


@dataclass
class Mixer:
    """A learnt model: logits and levels per context and entry, weights per gate, log10 of the outcomes."""

    tree: WordTree
    bits: int
    tables: np.ndarray
    weights: np.ndarray
    outcomes: np.ndarray

    def log10(self, leaves: np.ndarray) -> np.ndarray:
        """log10 probability of each leaf in whole texts, given the words before it in its text."""
        out = np.zeros(len(leaves))
        contexts = self.tree.contexts(leaves)
        for a in range(0, len(leaves), STRIDE):
            first, node, branch, slots = self.tree.decisions(leaves[a : a + STRIDE], [c[a : a + STRIDE] for c in contexts], self.bits)
            known = [table[slot] for table, slot in zip(self.tables, slots)]
            gate = np.zeros(len(node), np.int64)
            for x in known:
                gate = 4 * gate + (x & 3)
            total = self.weights[0][gate] * self.tree.logit[node]
            for w, x in zip(self.weights[1:], known):
                total += w[gate] * (x >> 2)
            out[a : a + STRIDE] = np.add.reduceat(self.outcomes[(gate * _STEPS + _steps(total)) * 2 + branch], first)
        return out


def mixer_of(tree: WordTree, bits: int, blocks: dict[int, bytes]) -> Mixer:
    """The model that the added blocks of all partitions describe."""
    tables = np.zeros(CONTEXTS << bits, np.int16)
    for block, values in blocks.items():
        if block >= 0:
            part = np.frombuffer(values, np.int16)
            tables[block * BLOCK // 2 : block * BLOCK // 2 + len(part)] = part
    learnt = np.frombuffer(blocks[-1]) if -1 in blocks else np.zeros(_GATES * (CONTEXTS + 2 + 2 * _STEPS))
    weights, met, outcomes = np.split(learnt, [_GATES * (CONTEXTS + 1), _GATES * (CONTEXTS + 2)])
    # A gate that was never met trusts the word counts alone.
    plain = np.eye(CONTEXTS + 1)[0][:, None]
    weights = np.where(met > 0, weights.reshape(-1, _GATES) / np.maximum(met, 1), plain)
    weights[1:] /= _SCALE
    weights = weights.astype(np.float32)
    ones = 1 / (1 + np.exp(-(np.arange(_STEPS) - _STEPS / 2 + 0.5) / 4))
    seen = outcomes.reshape(_GATES, _STEPS, 2) + 20 * np.stack([1 - ones, ones], axis=1)
    return Mixer(tree, bits, tables.reshape(CONTEXTS, -1), weights, np.log10(seen / seen.sum(axis=2, keepdims=True)).reshape(-1))


def add_up(learnt: DataFrame, tree: WordTree, bits: int) -> Mixer:
    """Combine the blocks (block, counts) that the partitions' learners gave."""
    added = learnt.repartition("block").mapInArrow(_add_blocks, "block int, counts binary").toArrow()
    return mixer_of(tree, bits, dict(zip(added["block"].to_pylist(), added["counts"].to_pylist())))
