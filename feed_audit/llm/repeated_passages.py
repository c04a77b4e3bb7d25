"""Remove long word passages that occur more than once, with a De Bruijn graph of the text.

Token k-mers are the edges of the graph. Only some are kept: of the k-mers in each window of
``window`` words, the one with the least hash. Equal windows keep equal edges, so a repeated
window always holds a repeated edge, and the graph is a tenth as large as the text.

The stretch of text for which an edge is the least is its path. Where all occurrences of an
edge have the same path around them, the graph does not branch: the whole path is repeated,
and neighbouring ones join into one long passage. Where paths differ, the graph branches
inside them, and the windows are compared one by one, read again from their documents at
the positions that the edge was found at. Equality always rests on two independent 64-bit
hashes of the words.

The paths are shuffled once, by edge. A window function then counts the occurrences of each
edge and compares their paths where they meet, and spills where an edge has many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feed_audit.llm import words as W

WINDOW = 35
EDGE = 8

_PATHS = "array<struct<edge:bigint,path:bigint,start:int,windows:int>>"
_CUT = "n_words bigint, n_removed bigint, spans array<struct<start:int,stop:int>>, kept string"


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours, by doubling."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        out = np.minimum(out[:-step], out[step:])
        reach += step
    return out


def _numbers(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(rows, word hashes, first word of each row) for each slice of a text column."""
    gaps = W.space_table()
    for _, _, data, offsets in W.slices(column):
        starts, ends, first = W.word_bounds(data, offsets, gaps)
        yield len(offsets) - 1, W.word_hashes(data, starts, ends), first


def _paths(column: pa.Array, window: int, edge: int) -> pa.Array:
    fields = [("edge", pa.int64()), ("path", pa.int64()), ("start", pa.int32()), ("windows", pa.int32())]
    out = []
    for rows, hashes, first in _numbers(column):
        n = len(hashes)
        counts = np.zeros(rows + 1, np.int64)
        begin = size = np.zeros(0, np.int64)
        least = text = np.zeros(0, np.uint64)
        if n >= window:
            at = np.arange(n - edge + 1)
            edges = W.SpanHasher(hashes)(at, at + edge)
            ahead = _least_ahead(edges, window - edge + 1)
            owner = np.repeat(np.arange(rows), np.diff(first))
            windows = np.arange(n - window + 1)
            inside = owner[windows] == owner[windows + window - 1]
            # A path ends where another edge becomes the least: a smaller one comes in or this one goes out.
            new = inside.copy()
            new[1:] &= ~inside[:-1] | (ahead[1:] != ahead[:-1]) | (edges[: len(ahead) - 1] == ahead[:-1])
            begin = np.flatnonzero(new)
            stops = np.flatnonzero(inside & ~np.append(inside[1:] & ~new[1:], False)) + 1
            size = stops - begin
            least = ahead[begin]
            text = W.SpanHasher(hashes, 1)(begin, stops + window - 1)
            np.add.at(counts, owner[begin] + 1, 1)
            begin = begin - first[owner[begin]]
        values = pa.StructArray.from_arrays(
            [pa.array(least.view(np.int64)), pa.array(text.view(np.int64)), pa.array(begin, pa.int32()), pa.array(size, pa.int32())],
            fields=[pa.field(*f) for f in fields])
        out.append(pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), values))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct(fields)))


def _windows(column: pa.Array, paths: pa.Array, window: int) -> pa.Array:
    """The hash of each single window of the given paths (edge, start, windows) of each text."""
    fields = [("edge", pa.int64()), ("text", pa.int64()), ("start", pa.int32())]
    lengths = np.diff(paths.offsets.to_numpy())
    flat = paths.flatten()
    edge, start, size = (flat.field(f).to_numpy() for f in ("edge", "start", "windows"))
    out, row, done = [], 0, 0
    for rows, hashes, first in _numbers(column):
        own = lengths[row : row + rows]
        part = slice(done, done + int(own.sum()))
        repeat = size[part].astype(np.int64)
        ends = np.cumsum(repeat)
        total = int(ends[-1]) if len(ends) else 0
        local = np.arange(total) + np.repeat(start[part] - ends + repeat, repeat)
        at = local + np.repeat(np.repeat(first[:-1], own), repeat)
        values = pa.StructArray.from_arrays(
            [pa.array(np.repeat(edge[part], repeat)), pa.array(W.SpanHasher(hashes, 1)(at, at + window).view(np.int64)), pa.array(local, pa.int32())],
            fields=[pa.field(*f) for f in fields])
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(own)])]
        out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values))
        row, done = row + rows, part.stop
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.struct(fields)))


def _cut(column: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without the words in its spans (start, stop)."""
    gaps, out, row = W.space_table(), [], 0
    every = np.arange(256, dtype=np.uint8)
    spans = spans.to_pylist()
    for _, _, data, offsets in W.slices(column):
        starts, ends, first = W.word_bounds(data, offsets, gaps)
        text, at = W.joined_words(data, starts, ends, gaps, every)
        for k in range(len(offsets) - 1):
            merged: list[dict] = []
            for s in sorted(spans[row] or (), key=lambda s: s["start"]):
                if merged and s["start"] <= merged[-1]["stop"]:
                    merged[-1]["stop"] = max(merged[-1]["stop"], s["stop"])
                else:
                    merged.append(dict(s))
            a, b = int(first[k]), int(first[k + 1])
            edges = [0, *(x for s in merged for x in (s["start"], s["stop"])), b - a]
            kept = b"".join(text[at[a + s] : at[a + e]] for s, e in zip(edges[::2], edges[1::2]))
            removed = sum(s["stop"] - s["start"] for s in merged)
            out.append({"n_words": b - a, "n_removed": removed, "spans": merged, "kept": kept[:-1].decode()})
            row += 1
    return pa.array(out, pa.struct([
        ("n_words", pa.int64()), ("n_removed", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), ("kept", pa.string())]))


def cut_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW, edge: int = EDGE) -> DataFrame:
    """Every row of ``docs`` as a struct column ``doc``, with ``cut``: what is left of its text.

    A window of ``window`` consecutive words is repeated if the same words start anywhere
    else, in the same text or another; all words in repeated windows go, at every place.
    ``cut`` has n_words, n_removed, spans (word numbers, the stop not included) and kept, the
    words left, joined by one space. Repeated rows are copies of each other. A null text has
    no words, and a text shorter than a window loses none.
    """
    paths_of = F.arrow_udf(lambda texts: _paths(texts, window, edge), _PATHS).asNondeterministic()
    windows_of = F.arrow_udf(
        lambda rows, paths: _windows(rows.field(text), paths, window), "array<struct<edge:bigint,text:bigint,start:int>>").asNondeterministic()
    cut_of = F.arrow_udf(lambda rows, spans: _cut(rows.field(text), spans), _CUT).asNondeterministic()

    # Rows are told apart by two hashes, which also serve where an id repeats or is null.
    keyed = docs.select(F.struct("*").alias("doc")).select(
        F.xxhash64("doc").alias("key"), F.hash(f"doc.{text}").alias("check"), "doc")
    row = ["key", "check"]
    paths = keyed.select(*row, F.inline(paths_of(f"doc.{text}")))
    same = Window.partitionBy("edge")
    found = paths.withColumns({
        "n": F.count(F.lit(1)).over(same), "alone": F.min("path").over(same) == F.max("path").over(same)}).where("n > 1")
    whole = found.where("alone").select(*row, "start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop"))

    branching = found.where("not alone").groupBy(*row).agg(F.collect_list(F.struct("edge", "start", "windows")).alias("paths"))
    # Both joins of the texts hand on whole rows: if one left out a column, Spark would shuffle the texts for each.
    windows = keyed.join(branching, row).select(*row, F.inline(windows_of("doc", "paths")))
    twice = windows.groupBy("edge", "text").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    single = windows.join(twice, ["edge", "text"]).select(*row, "start", (F.col("start") + window).alias("stop"))

    spans = whole.union(single).groupBy(*row).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return keyed.join(spans, row, "left").select("doc", cut_of("doc", "spans").alias("cut"))
