"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of each word in both directions and gives every byte position a
probability for each language; a document's probabilities are the mean over its positions.
A word is read on its own, so within a batch of texts each distinct word is computed once.
The weights are learnt in NumPy by backpropagation through time: ``train`` learns from words at
hand, and ``learn`` goes on from there through all words of all labelled documents, in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feed_audit.llm import words as W
from feed_audit.llm.storage import stored

UNKNOWN = "und"
# Bytes read in one go; longer words are read in several stretches.
STRETCH = 24
HIDDEN = 12
# The training sample: documents of each language, and their most frequent words.
SAMPLE_DOCS = 300
SAMPLE_WORDS = 15_000
STEPS = 700
BATCH = 512
# Rate of the corrections while all words are gone through.
RATE = 0.002
# Text bytes that are identified at once; more would repeat fewer words, but take more memory.
SLICE = 2_000_000


@dataclass
class Network:
    """Weights by name; ``x`` is a table of input weights per byte, ``u`` recurrent, ``v`` output, for either direction."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(w: dict[str, np.ndarray], way: str, data: np.ndarray, sizes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """State after each byte, in the order of reading. Words come sorted from long to short."""
    n, longest = data.shape
    size = w["u" + way].shape[0]
    states = np.zeros((longest, n, size), np.float32)
    h, trace = np.zeros((n, size), np.float32), []
    for t in range(longest):
        m = int(np.searchsorted(-sizes, -t, "left"))  # words with more than t bytes
        own = h[:m]
        into, back = w["x" + way][data[:m, t]], own @ w["u" + way]
        gates = _sigmoid(into[:, : 2 * size] + back[:, : 2 * size])
        fresh = np.tanh(into[:, 2 * size :] + gates[:, size:] * back[:, 2 * size :])
        if keep:
            trace.append((own.copy(), gates, fresh, back[:, 2 * size :]))
        own += gates[:, :size] * (fresh - own)
        states[t, :m] = own
    return states, trace


def _turned(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each row's first ``sizes`` entries in reverse order."""
    at = sizes[:, None] - 1 - np.arange(data.shape[1])
    return np.take_along_axis(data, np.maximum(at, 0), 1)


def _label(w: dict[str, np.ndarray], data: np.ndarray, sizes: np.ndarray, keep: bool = False):
    """Probabilities (word, position, language), zero past a word's end; with ``keep`` also what training needs."""
    ahead, trace_f = _read(w, "f", data, sizes, keep)
    behind, trace_b = _read(w, "b", _turned(data, sizes), sizes, keep)
    at = np.maximum(sizes[:, None] - 1 - np.arange(data.shape[1]), 0)
    ahead = ahead.transpose(1, 0, 2)
    behind = np.take_along_axis(behind.transpose(1, 0, 2), at[:, :, None], 1)
    scores = ahead @ w["vf"] + behind @ w["vb"] + w["c"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    scores /= scores.sum(axis=2, keepdims=True)
    inside = np.arange(data.shape[1]) < sizes[:, None]
    scores *= inside[:, :, None]
    return (scores, ahead, behind, at, inside, trace_f, trace_b) if keep else scores


def _gradients(w: dict[str, np.ndarray], data: np.ndarray, sizes: np.ndarray, truth: np.ndarray, weight: np.ndarray | None = None) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time.

    With ``weight``, which has an entry for each word, it is the weighted mean.
    """
    scores, ahead, behind, at, inside, *traces = _label(w, data, sizes, keep=True)
    error = scores
    error[np.arange(len(data))[:, None], np.arange(data.shape[1])[None, :], truth[:, None]] -= inside
    if weight is None:
        error /= inside.sum()
    else:
        error *= (weight / (weight * sizes).sum()).astype(np.float32)[:, None, None]
    flat = error.reshape(-1, error.shape[2])
    out = {
        "vf": ahead.reshape(len(flat), -1).T @ flat,
        "vb": behind.reshape(len(flat), -1).T @ flat,
        "c": flat.sum(axis=0),
    }
    for way, trace in zip("fb", traces):
        given = error @ w["v" + way].T
        order = data
        if way == "b":
            given, order = np.take_along_axis(given, at[:, :, None], 1), _turned(data, sizes)
            given *= inside[:, :, None]
        u = w["u" + way]
        size = u.shape[0]
        out["u" + way], out["x" + way] = np.zeros_like(u), np.zeros_like(w["x" + way])
        later = np.zeros((len(data), size), np.float32)
        for t in range(len(trace) - 1, -1, -1):
            before, gates, fresh, back = trace[t]
            m = len(before)
            dh = later[:m] + given[:m, t]
            update, reset = gates[:, :size], gates[:, size:]
            d_fresh = dh * update * (1 - fresh**2)
            d_update = dh * (fresh - before) * update * (1 - update)
            d_reset = d_fresh * back * reset * (1 - reset)
            into = np.concatenate([d_update, d_reset, d_fresh], 1)
            through = np.concatenate([d_update, d_reset, d_fresh * reset], 1)
            out["u" + way] += before.T @ through
            np.add.at(out["x" + way], order[:m, t], into)
            later[:m] = dh * (1 - update) + through @ u.T
    return out


def _stretches(word: str) -> list[bytes]:
    """A word's bytes as prediction reads them: in stretches of ``STRETCH``."""
    data = word.encode()
    return [data[a : a + STRETCH] for a in range(0, len(data), STRETCH)]


def _padded(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(size of each stretch, their bytes in rows of ``STRETCH``)."""
    data = np.frombuffer(b"".join(p.ljust(STRETCH, b"\0") for p in parts), np.uint8)
    return np.array([len(p) for p in parts]), data.reshape(-1, STRETCH)


class _Adam:
    """Corrects weights in place by gradients."""

    def __init__(self, w: dict[str, np.ndarray]) -> None:
        self.w, self.step = w, 0
        self.mean, self.square = ({n: np.zeros_like(x) for n, x in w.items()} for _ in range(2))

    def correct(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.step += 1
        for n, g in gradients.items():
            self.mean[n] = 0.9 * self.mean[n] + 0.1 * g
            self.square[n] = 0.99 * self.square[n] + 0.01 * g * g
            self.w[n] -= (rate * self.mean[n] / (1 - 0.9**self.step) / (np.sqrt(self.square[n] / (1 - 0.99**self.step)) + 1e-7)).astype(np.float32)


def train(samples: list[tuple[str, str, int]], hidden: int = HIDDEN, steps: int = STEPS, seed: int = 7) -> Network:
    """A network from (language, word, count) rows. Languages are drawn evenly, words by the root of their count."""
    languages = sorted({s[0] for s in samples})
    if not languages:
        return Network([], {})
    random = np.random.default_rng(seed)
    parts = [(part, languages.index(lang), n) for lang, word, n in samples for part in _stretches(word)]
    sizes, data = _padded([p[0] for p in parts])
    truth = np.array([p[1] for p in parts])
    weight = np.sqrt([p[2] for p in parts])
    weight /= np.bincount(truth, weight)[truth] * len(languages)
    k = len(languages)
    shapes = {"xf": (256, 3 * hidden), "xb": (256, 3 * hidden), "uf": (hidden, 3 * hidden), "ub": (hidden, 3 * hidden), "vf": (hidden, k), "vb": (hidden, k), "c": (k,)}
    w = {n: (random.normal(0, 0.3, s) if n != "c" else np.zeros(s)).astype(np.float32) for n, s in shapes.items()}
    adam = _Adam(w)
    for step in range(1, steps + 1):
        pick = random.choice(len(parts), BATCH, p=weight)
        pick = pick[np.argsort(-sizes[pick], kind="stable")]
        got = _gradients(w, data[pick][:, : sizes[pick[0]]], sizes[pick], truth[pick])
        adam.correct(got, 0.02 * (1 - step / (steps + 1)))
    return Network(languages, w)


def sample_texts(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_DOCS, turn: int = 0) -> DataFrame:
    """(lang, text) of at most ``per_language`` distinct labelled texts of each language, picked by hash.

    Another ``turn`` picks others.
    """
    docs = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text, F.lit(turn)).alias("pick")).where("lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy("pick")
    picked = docs.select("lang", "pick").distinct().withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language)
    # At most per_language short rows for each language.
    return docs.join(F.broadcast(picked.drop("n")), ["lang", "pick"]).dropDuplicates(["lang", "pick"]).select("lang", "text")


def training_words(docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = SAMPLE_DOCS, words: int = SAMPLE_WORDS) -> list[tuple[str, str, int]]:
    """(language, word, count) from a bounded sample of labelled documents, chosen by hash.

    At most ``words`` words of ``docs_per_language`` documents of each language reach the driver.
    """
    sample = sample_texts(docs, text, lang, docs_per_language)
    counts = sample.select("lang", F.explode(F.split("text", r"[ \t\n\x0B\f\r]+")).alias("word")).where(r"word rlike '\\p{L}'").groupBy("lang", "word").count()
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    kept = counts.withColumn("n", F.row_number().over(by_count)).where(F.col("n") <= words).select("lang", "word", "count")
    return sorted(tuple(r) for r in kept.collect())


def word_counts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, word, count) of all words with a letter in all labelled documents."""
    words = docs.where(F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.explode(F.split(text, r"[ \t\n\x0B\f\r]+")).alias("word"))
    return words.groupBy("lang", "word").count().where(r"word rlike '\\p{L}'")


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", steps: int = STEPS) -> Network:
    """A network that has learnt from every word of every labelled document.

    It starts from the most frequent words of each language. Then each partition of all words
    corrects the weights by its own words, which count by the root of their frequency within
    their language, and the mean of what the partitions have learnt is taken.
    """
    counts = stored(word_counts(docs, text, lang).sortWithinPartitions(F.xxhash64("word", "lang")), "word-counts")
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = counts.withColumn("n", F.row_number().over(by_count)).where(F.col("n") <= SAMPLE_WORDS).select("lang", "word", "count")
    network = train(sorted(tuple(r) for r in top.collect()), steps=steps)
    if not network.languages:
        return network
    whole = dict(counts.groupBy("lang").agg(F.sum(F.sqrt("count"))).collect())
    names = list(network.weights)

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = {n: x.copy() for n, x in network.weights.items()}
        adam, met = _Adam(w), 0
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("lang", "word", "count")))
            parts = [(part, network.languages.index(k), n**0.5 / whole[k]) for k, word, n in rows for part in _stretches(word)]
            for a in range(0, len(parts), BATCH):
                some, truth, weight = zip(*sorted(parts[a : a + BATCH], key=lambda p: -len(p[0])))
                sizes, data = _padded(some)
                adam.correct(_gradients(w, data[:, : sizes[0]], sizes, np.array(truth), np.array(weight)), RATE)
            met += len(parts)
        if met:
            yield pa.RecordBatch.from_arrays([pa.array([met]), *(pa.array([w[n].tobytes()], pa.binary()) for n in names)], ["met", *names])

    # One small row for each partition.
    learnt = counts.mapInArrow(correct, "met bigint, " + ", ".join(f"{n} binary" for n in names)).collect()
    total = sum(r.met for r in learnt)
    return Network(network.languages, {
        n: sum(np.frombuffer(r[n], np.float32).reshape(x.shape) * (r.met / total) for r in learnt).astype(np.float32)
        for n, x in network.weights.items()})


def least_sure(docs: DataFrame, found: str, lang: str = "lang") -> float:
    """The lowest score with which any labelled document got its own language; 0 without any.

    Column ``found`` holds what ``identify`` gave. A text below the bound is less like any learnt
    language than all of these documents.
    """
    return docs.where(F.col(f"{found}.lang") == F.col(lang)).agg(F.min(f"{found}.score")).first()[0] or 0.0


def _letters() -> np.ndarray:
    table = np.zeros(256, bool)
    table[65:91] = table[97:123] = table[128:] = True
    return table


def _identify(network: Network, column: pa.Array) -> pa.Array:
    gaps, letters = W.space_table(), _letters()
    k = len(network.languages)
    names, scores = [], []
    for _, _, data, offsets in W.slices(column, SLICE):
        starts, ends, first = W.word_bounds(data, offsets, gaps)
        # Long words in stretches; only words with a letter take part.
        count = np.concatenate([[0], np.cumsum(letters[data], dtype=np.int32)])
        use = count[ends] > count[starts]
        parts = np.where(use, -(-(ends - starts) // STRETCH), 0)
        upto = np.cumsum(parts)
        nth = np.arange(int(parts.sum())) - np.repeat(upto - parts, parts)
        begin = np.repeat(starts, parts) + nth * STRETCH
        stop = np.minimum(begin + STRETCH, np.repeat(ends, parts))
        borders = np.concatenate([[0], upto])[first]
        votes = np.zeros((len(offsets) - 1, max(k, 1)))
        if len(begin) and k:
            _, one, same = np.unique(W.word_hashes(data, begin, stop), return_index=True, return_inverse=True)
            sums = np.zeros((len(one), k))
            sizes = (stop - begin)[one]
            order = np.argsort(-sizes, kind="stable")
            padded = np.concatenate([data, np.zeros(STRETCH, np.uint8)])
            for a in range(0, len(order), 8192):
                part = order[a : a + 8192]
                longest = sizes[part[0]]
                sums[part] = _label(network.weights, padded[begin[one[part]][:, None] + np.arange(longest)], sizes[part]).sum(axis=1)
            total = np.zeros(len(same) + 1)
            for j in range(k):
                np.cumsum(sums[same, j], out=total[1:])
                votes[:, j] = np.diff(total[borders])
        for row in range(len(offsets) - 1):
            whole = votes[row].sum()
            text = data[offsets[row] : offsets[row + 1]]
            if whole <= 0 or not (letters[:128][text[text < 128]].any() or any(map(str.isalpha, text.tobytes().decode()))):
                names.append(UNKNOWN)
                scores.append(0.0)
            else:
                best = int(votes[row].argmax())
                names.append(network.languages[best])
                scores.append(float(min(1.0, votes[row, best] / whole)))
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def identify(docs: DataFrame, network: Network, text: str = "text") -> Column:
    """struct<lang,score> of each whole text: the most likely language and its mean probability.

    A null text, one without a letter, and every text under a network without languages get
    ``und`` and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield _identify(shared.value, column)

    return F.arrow_udf(run, "lang string, score double").asNondeterministic()(text)
