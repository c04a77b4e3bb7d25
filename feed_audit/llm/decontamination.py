"""Find benchmark passages in documents with one Aho-Corasick automaton.

Test questions and answers are normalised to lower-case words. A run of ten consecutive
item words (or a whole shorter item) found anywhere in a document marks those document
words. Any ten item words contain a five-word block that starts at a multiple of five,
so the automaton holds only those blocks: its size follows the benchmark's text, not ten
times that. Each text is scanned once; a block that is met is extended over the words
around it, which finds exactly the runs of ten or more, and the word numbers lead back to
offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feed_audit.llm import words as W

WINDOW = 10
BLOCK = 5
# Most benchmark text in one automaton; a larger benchmark is searched in several scans.
AUTOMATON_BYTES = 32_000_000

RESULT = (
    "n_words bigint, n_hit bigint, spans array<struct<start:bigint,stop:bigint>>, items array<bigint>"
)
_ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
    ("items", pa.list_(pa.int64())),
])


def gap_table() -> np.ndarray:
    """True for every byte that is no digit, ASCII letter or part of a non-ASCII character."""
    table = np.ones(256, bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = False
    return table


def normalise(text: str) -> list[str]:
    """Lower-case words of one text, by the same rule as the document scan."""
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, _ = W.word_bounds(data, np.array([0, len(data)]), gap_table())
    low = W.lower_table()[data].tobytes()
    return [low[s:e].decode() for s, e in zip(starts, ends)]


class Passages:
    """The benchmark's words and the automaton over their blocks, built once per Python worker."""

    def __init__(self, items: list[tuple[int, str]], window: int = WINDOW, block: int = BLOCK) -> None:
        if window < 2 * block:
            raise ValueError("a window must hold two blocks, so that one of them is aligned")
        self.items, self.window, self.block = items, window, block
        self.automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"automaton": None}

    def build(self) -> None:
        self.words = [normalise(text) for _, text in self.items]
        places: dict[str, list[tuple[int, int, int]]] = {}
        for i, words in enumerate(self.words):
            size = self.block if len(words) >= self.window else len(words)
            for at in range(0, len(words) - size + 1, size) if size else ():
                places.setdefault(f" {' '.join(words[at:at + size])} ", []).append((i, at, size))
        self.automaton = ahocorasick.Automaton()
        for key, where in places.items():
            self.automaton.add_word(key, where)
        if places:
            self.automaton.make_automaton()

    def runs(self, text: str) -> list[tuple[int, int, int]]:
        """(first word, word after the last, item number) of each maximal run found.

        ``text`` holds a document's normalised words with one space before and after each.
        """
        if not len(self.automaton):
            return []
        found, done, words, counted, at = [], {}, None, 0, 0
        for end, places in self.automaton.iter(text):
            counted += text.count(" ", at, end)  # the spaces before the closing one: words that have ended, plus one
            at = end
            if words is None:
                words = text[1:-1].split(" ")
            for i, first, size in places:
                p = counted - size  # document word at which the block starts
                item, shift = self.words[i], p - first
                if done.get((i, shift), 0) > p:
                    continue
                a, b = p, p + size
                while a > 0 and a > shift and words[a - 1] == item[a - 1 - shift]:
                    a -= 1
                while b < len(words) and b - shift < len(item) and words[b] == item[b - shift]:
                    b += 1
                done[(i, shift)] = b
                if b - a >= min(self.window, len(item)):
                    found.append((a, b, i))
        return found


def _scan(passages: Passages, column: pa.Array) -> pa.Array:
    if passages.automaton is None:
        passages.build()
    gaps, low, out = gap_table(), W.lower_table(), []
    for _, _, data, offsets in W.slices(column):
        starts, ends, first = W.word_bounds(data, offsets, gaps)
        joined, at = W.joined_words(data, starts, ends, gaps, low)
        for k in range(len(offsets) - 1):
            a, b = first[k], first[k + 1]
            runs = passages.runs(" " + joined[at[a] : at[b]].decode()) if b > a else []
            covered, spans = 0, []
            text = data[offsets[k] : offsets[k + 1]] if runs else None
            merged: list[list[int]] = []
            for s, e, _ in sorted(runs):
                if merged and s <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], e)
                else:
                    merged.append([s, e])
            for s, e in merged:
                covered += e - s
                start, stop = starts[a + s] - offsets[k], ends[a + e - 1] - offsets[k]
                # Bytes that continue a character do not count as characters.
                before = int((text[:start] & 0xC0 != 0x80).sum())
                spans.append({"start": before, "stop": before + int((text[start:stop] & 0xC0 != 0x80).sum())})
            ids = sorted({passages.items[i][0] for _, _, i in runs} - {None})
            out.append({"n_words": int(b - a), "n_hit": int(covered), "spans": spans, "items": ids})
    return pa.array(out, _ARROW_RESULT)


def _scanner(spark: SparkSession, items: list[tuple[int, str]], window: int):
    shared = spark.sparkContext.broadcast(Passages(items, window))

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield _scan(shared.value, column)

    return F.arrow_udf(scan, RESULT).asNondeterministic()


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "passages", window: int = WINDOW,
    most_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``into``: words, hit words, hit spans and the items found.

    ``benchmark`` has the columns item_id and text. ``spans`` are character offsets in the
    original text, merged and in order. A null or empty text has no words and no hits; an
    empty benchmark hits nothing; repeated items count once by item_id. Rows and all other
    columns of ``docs`` are kept; a column already named ``into`` is replaced.

    One automaton holds the whole benchmark up to ``most_bytes``. Beyond that, its items
    are dealt to several automata by hash and every text is scanned by each.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // most_bytes) or 1
    if parts == 1:
        rows = [tuple(r) for r in items.collect()]
        return docs.withColumn(into, _scanner(spark, rows, window)(F.col(text)))
    found = []
    for k in range(parts):
        rows = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()]
        docs = docs.withColumn(f"{into}_{k}", _scanner(spark, rows, window)(F.col(text)))
        found.append(f"{into}_{k}")
    return _merge(docs, found, text, into)


def _merge(docs: DataFrame, found: list[str], text: str, into: str) -> DataFrame:
    """One result from those of several automata: overlapping spans are joined and hit words counted anew."""
    spans = F.array_sort(F.flatten(F.array(*[f"{c}.spans" for c in found])))
    empty = F.slice(spans, 1, 0)
    joined = F.aggregate(spans, empty, lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["stop"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"),
            F.greatest(F.element_at(done, -1)["stop"], s["stop"]).alias("stop")))),
    ).otherwise(F.concat(done, F.array(s))))
    docs = docs.withColumn(into, F.struct(
        F.col(f"{found[0]}.n_words").alias("n_words"), joined.alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[f"{c}.items" for c in found])))).alias("items")))
    hit = F.aggregate(F.col(f"{into}.spans"), F.lit(0).cast("bigint"), lambda n, s: n + F.size(F.regexp_extract_all(
        F.substring(F.col(text), (s["start"] + 1).cast("int"), (s["stop"] - s["start"]).cast("int")),
        F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"))))
    return docs.withColumn(into, F.struct(
        f"{into}.n_words", hit.alias("n_hit"), f"{into}.spans", f"{into}.items")).drop(*found)
