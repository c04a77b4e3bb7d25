"""Pack tokenized documents into training sequences of one length: concatenate and cut.

All documents stand in one long row of tokens, and windows of a fixed length are cut from it.
The first pass encodes the texts and writes each document's tokens with the number of tokens
before it in its task. The tasks' totals, one number each, give every task its place in the
long row by a prefix sum. The second pass then knows where each document lies and cuts it at
the window borders, without a shuffle. Each piece is a boundary record: it says which part of
which document fills which place of which sequence.

What is left after the last full window is cut into sequences whose lengths are powers of
two, so no sequence needs padding.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from feed_audit.llm import words as W
from feed_audit.llm.bpe import byte_characters, spread
from feed_audit.llm.storage import stored

LENGTH = 4096
# Stretches of text that a worker remembers with their tokens; at most half of them outlast a clearing.
REMEMBERED = 700_000
# A word of Latin letters that have no other form, and the marks after it.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@]*)")
# Stands for the end of a text among its stretches, none of which has a space.
_END = " "
_CHARACTERS = {b: c for c, b in byte_characters().items()}


class _Numbers(dict):
    """A number for each stretch, in the order in which they come up."""

    def __missing__(self, stretch: str) -> int:
        self[stretch] = n = len(self)
        return n


class WordTokenizer:
    """Token ids by a public tokenizer that drops white space and joins nothing across it.

    What stands between two spaces then has the same tokens everywhere, so a worker encodes
    each such stretch once and remembers it.
    """

    def __init__(self, source: str, end: int | None = None) -> None:
        """``source`` is the JSON text of a tokenizer file; ``end`` is put after each text."""
        self.source, self.end = source, end
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return {"source": self.source, "end": self.end, "tokenizer": None}

    @staticmethod
    def visible(word: str) -> str:
        """The word as byte-level vocabularies spell it: a character for each byte."""
        return "".join(map(_CHARACTERS.__getitem__, word.encode()))

    def clear(self) -> None:
        self.number = _Numbers()
        self.ids, self.sizes, self.uses = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep the stretches that came up most, so that few have to be encoded again."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: REMEMBERED // 2])
        stretches = list(self.number)
        self.number = _Numbers((stretches[k], n) for n, k in enumerate(kept.tolist()))
        self.ids = self.ids[spread((np.cumsum(self.sizes) - self.sizes)[kept], self.sizes[kept])]
        self.sizes, self.uses = self.sizes[kept], self.uses[kept] // 2

    def learn(self, stretches: list[str]) -> None:
        """Remember the tokens of new stretches. Plain words go straight to the tokenizer's merges."""
        merged, found, rest = self.tokenizer.model.tokenize, [], []
        endings: dict[str, list[int]] = {"": []}
        for k, stretch in enumerate(stretches):
            if stretch == _END:
                found.append([self.end])
                continue
            plain = _PLAIN.fullmatch(stretch)
            if plain:
                word, marks = plain.groups()
                word = word.lower()
                ids = [t.id for t in merged(word if word.isascii() else self.visible(word))]
                if marks not in endings:
                    endings[marks] = [t.id for t in merged(marks)]
                found.append(ids + endings[marks])
            else:
                rest.append(k)
                found.append([])
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([stretches[k] for k in rest], add_special_tokens=False)):
            found[k] = e.ids
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def encode(self, column: pa.Array) -> Iterator[pa.ListArray]:
        """Token ids of each text, in pieces of a few hundred rows or one long text; a null text is empty."""
        if self.tokenizer is None:
            from tokenizers import Tokenizer

            self.tokenizer = Tokenizer.from_str(self.source)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
            self.clear()
        for first, last, data, offsets in W.slices(column, 1_000_000):
            if len(self.sizes) > REMEMBERED:
                self.forget()
            raw = data.tobytes()
            for white in b"\t\n\v\f\r":
                raw = raw.replace(bytes([white]), b" ")
            texts = [raw[offsets[k] : offsets[k + 1]].decode().split(" ") for k in range(last - first)]
            after = [] if self.end is None else [_END]
            which = np.fromiter(map(self.number.__getitem__, chain.from_iterable(t + after for t in texts)), np.int64)
            self.learn(list(islice(self.number, len(self.sizes), None)))
            uses = np.bincount(which, minlength=len(self.sizes))
            uses[: len(self.uses)] += self.uses
            self.uses = uses
            borders = np.cumsum([0, *(len(t) + len(after) for t in texts)])
            ids = self.ids[spread((np.cumsum(self.sizes) - self.sizes)[which], self.sizes[which])]
            upto = np.concatenate([[0], np.cumsum(self.sizes[which])])
            yield pa.ListArray.from_arrays(pa.array(upto[borders], pa.int32()), pa.array(ids, pa.int32()))


def pack(docs: DataFrame, tokenizer: WordTokenizer, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every document in pieces, each with its place in a sequence of at most ``length`` tokens.

    Columns: ``doc``, a struct of the document's other columns; start and n_tokens, the
    piece's place in its document and its size; doc_tokens, the document's size; sequence_id
    and offset, its place in a sequence; tokens, its ids as little-endian unsigned 32-bit
    numbers. Sequences are filled without gaps. Each row counts as a document of its own,
    repeated ones too; a null or empty text only has the tokenizer's end token, and without
    one it has no piece. An empty table has no sequences.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    doc = F.struct(*[c for c in docs.columns if c != text])
    rows = docs.select(doc.alias("doc"), F.col(text).alias("text"))
    kind = rows.schema["doc"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for ids in shared.value.encode(batch.column("text")):
                ends = before + np.cumsum(ids.value_lengths().to_numpy())
                starts = np.concatenate([[before], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(row, len(ids)), pa.array(np.full(len(ids), task, np.int32)), pa.array(starts), ids],
                    ["doc", "task", "before", "ids"])
                row, before = row + len(ids), int(ends[-1])

    encoded = stored(rows.mapInArrow(encode, StructType([
        kind, StructField("task", IntegerType()), StructField("before", LongType()), StructField("ids", ArrayType(IntegerType()))])), "encoded")
    # One number for each task of the first pass.
    totals = encoded.groupBy("task").agg(F.max(F.col("before") + F.size("ids")).alias("n")).orderBy("task").collect()
    ends = np.cumsum([0, *(t.n for t in totals)], dtype=np.int64)
    places = spark.sparkContext.broadcast({t.task: int(at) for t, at in zip(totals, ends)})
    borders = tail_borders(int(ends[-1]), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at, sizes = ids.offsets.to_numpy(), ids.value_lengths().to_numpy()
            raw = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
            pieces = []
            for row, (task, before) in enumerate(zip(batch.column("task").to_pylist(), batch.column("before").to_pylist())):
                begin, size = places.value[task] + before, int(sizes[row])
                for start, stop, sequence, offset in cuts(begin, begin + size, length, borders):
                    tokens = raw[at[row] + start - begin : at[row] + stop - begin].tobytes()
                    pieces.append((row, start - begin, stop - start, size, sequence, offset, tokens))
            which, *fields = zip(*pieces) if pieces else [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(which, pa.int32())), *(pa.array(f, pa.int64()) for f in fields[:-1]), pa.array(fields[-1], pa.binary())],
                ["doc", *_PIECE, "tokens"])

    return encoded.mapInArrow(cut, StructType([kind, *(StructField(c, LongType()) for c in _PIECE), StructField("tokens", BinaryType())]))


_PIECE = ("start", "n_tokens", "doc_tokens", "sequence_id", "offset")


def tail_borders(total: int, length: int) -> list[int]:
    """Where sequences begin after the last full window of ``total`` tokens: their lengths are powers of two."""
    borders, left = [total - total % length], total % length
    while left:
        size = 1 << (left.bit_length() - 1)
        borders.append(borders[-1] + size)
        left -= size
    return borders


def cuts(begin: int, end: int, length: int, borders: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """(start, stop, sequence, offset in it) for the parts of ``begin`` .. ``end`` in each sequence."""
    while begin < end:
        if begin < borders[0]:
            sequence, first, last = begin // length, begin - begin % length, begin - begin % length + length
        else:
            k = bisect_right(borders, begin)
            sequence, first, last = borders[0] // length + k - 1, borders[k - 1], borders[k]
        stop = min(end, last)
        yield begin, stop, sequence, begin - first
        begin = stop


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: sequence_id, its ``tokens``, and ``documents``, which says what they are from.

    ``documents`` lists offset, n_tokens, start and doc for each piece, in order.
    A sequence has at most as many pieces as tokens, so no group is large.
    """
    piece = F.struct("offset", "n_tokens", "start", "doc", "tokens")
    whole = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
    return whole.select(
        "sequence_id",
        F.unhex(F.array_join(F.transform("pieces", lambda p: F.hex(p["tokens"])), "")).alias("tokens"),
        F.transform("pieces", lambda p: F.struct(p["offset"].alias("offset"), p["n_tokens"].alias("n_tokens"), p["start"].alias("start"), p["doc"].alias("doc"))).alias("documents"))
