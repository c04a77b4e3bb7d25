"""Exact byte-pair encoding by backtracking over longest matches, and table decoding.

The encoder never replays merges. It takes the longest vocabulary entry at each position
(found with an Aho-Corasick automaton) and keeps it only if the token before it and the
new one would stay apart under the merge rules; otherwise it tries a shorter entry or
steps back. Each position is given up at most once, so the time is linear in the text.
The result equals that of applying the merges in order.

Texts are first split into words by the tokenizer's pattern, and a word's tokens are
remembered within a task. Decoding looks up every id in one byte table with offsets.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from feed_audit.llm import words as W

# The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Stretches of text remembered within a task before the rare ones are forgotten.
REMEMBERED = 600_000
# Answers of the pair test that a worker remembers; others are worked out again.
COMPATIBLE = 300_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """A byte-level BPE vocabulary read from a tokenizer file's JSON text."""

    def __init__(self, source: str) -> None:
        self.source = source
        self.ready, self.bytes = False, None

    def __getstate__(self) -> dict:
        return {"source": self.source, "ready": False, "bytes": None}

    def load_table(self) -> Vocabulary:
        """Only what decoding needs: the bytes of every id, special ones included, one after another, with offsets."""
        if self.bytes is None:
            spec, chars = json.loads(self.source), byte_characters()
            table = {i: bytes(chars[c] for c in t) for t, i in spec["model"]["vocab"].items()}
            table |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
            entries = [table.get(i, b"") for i in range(max(table) + 1)]
            self.offsets = np.concatenate([[0], np.cumsum([len(e) for e in entries])])
            self.bytes = np.frombuffer(b"".join(entries), np.uint8)
        return self

    def load(self) -> Vocabulary:
        if self.ready:
            return self
        self.load_table()
        spec = json.loads(self.source)
        model, chars = spec["model"], byte_characters()
        ids = model["vocab"]
        to_bytes = {t: bytes(chars[c] for c in t) for t in ids}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.id_of = {b: ids[t] for t, b in to_bytes.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # Work with ranks: single bytes first, then the merges in order.
        single = sorted((b for b in self.id_of if len(b) == 1))
        self.entries = [*single, *(to_bytes[a] + to_bytes[b] for a, b in merges)]
        rank = {b: r for r, b in reversed(list(enumerate(self.entries)))}
        self.rank = rank
        self.ids = np.array([self.id_of[b] for b in self.entries], np.int32)
        self.parts = [(r, r) for r in range(len(single))]
        self.pairs: dict[tuple[int, int], int] = {}
        for r, (a, b) in enumerate(merges, len(single)):
            pair = rank[to_bytes[a]], rank[to_bytes[b]]
            self.parts.append(pair)
            self.pairs.setdefault(pair, r)
        self.sizes = [len(b) for b in self.entries]
        self.automaton = ahocorasick.Automaton()
        for b, r in rank.items():
            self.automaton.add_word(b.decode("latin-1"), r)
        self.automaton.make_automaton()
        # The longest entry that is a proper prefix of each entry.
        self.shorter = [next((rank[b[:k]] for k in range(len(b) - 1, 0, -1) if b[:k] in rank), -1) for b in self.entries]
        self.compatible: dict[tuple[int, int], bool] = {}
        self.ready = True
        return self

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge joins bytes across the border between two neighbouring tokens.

        Undoes the later of the two tokens' last merges, again and again; a pair that faces
        each other across the border and would have merged earlier than what is undone
        shows that the two could not both have come about.
        """
        known = self.compatible.get((left, right))
        if known is not None:
            return known
        a, b, before, apart = left, right, len(self.parts), True
        while True:
            joined = self.pairs.get((a, b))
            if joined is not None and joined < before:
                apart = False
                break
            # Tokens made later are undone first; on equal ranks the right one is.
            undo_left = a > b
            if undo_left and self.parts[a][1] == a or not undo_left and self.parts[b][0] == b:
                undo_left = not undo_left
                if undo_left and self.parts[a][1] == a or not undo_left and self.parts[b][0] == b:
                    break
            if undo_left:
                before, a = a, self.parts[a][1]
            else:
                before, b = b + 1, self.parts[b][0]
        if len(self.compatible) < COMPATIBLE:
            self.compatible[(left, right)] = apart
        return apart

    def encode_word(self, word: bytes) -> list[int]:
        """Ranks of the tokens of one word."""
        whole = self.rank.get(word)
        if whole is not None:
            return [whole]
        text = word.decode("latin-1")
        tokens = [r for _, r in self.automaton.iter_long(text)]
        known = self.compatible
        for k, pair in enumerate(zip(tokens, tokens[1:])):
            if not (known[pair] if pair in known else self.stay_apart(*pair)):
                return self.backtrack(text, tokens[: k + 1], tokens[k + 1])
        return tokens

    def backtrack(self, word: str, tokens: list[int], token: int) -> list[int]:
        """Finish a word from ``tokens`` on, where ``token``, the longest next entry, does not fit."""
        sizes, shorter, known, longest = self.sizes, self.shorter, self.compatible, self.automaton.iter_long
        n, at = len(word), sum(sizes[t] for t in tokens)
        shut = set()
        while at < n:
            while token >= 0:
                if at + sizes[token] not in shut:
                    pair = (tokens[-1], token) if tokens else None
                    if pair is None or (known[pair] if pair in known else self.stay_apart(*pair)):
                        break
                token = shorter[token]
            if token >= 0:
                tokens.append(token)
                at += sizes[token]
                if at < n:
                    token = next(longest(word, at))[1]
            else:
                shut.add(at)
                last = tokens.pop()
                at -= sizes[last]
                token = shorter[last]
        return tokens


class Encoder:
    """Encodes columns of texts, remembering the words that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary.load()
        self.find = regex.compile(PATTERN).findall
        self.wide = re.compile(r"\s \s|  ")
        self.number: dict[str, int] = {}
        self.ranks = array("i")
        self.starts = array("q")
        self.sizes = array("i")
        self.uses = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Keep only the stretches that came up more than twice as often as remembered ones do."""
        sizes = np.array(self.sizes, np.int64)
        starts, ranks = np.cumsum(sizes) - sizes, np.array(self.ranks, np.int32)
        bound = 2 * np.median(self.uses)
        kept = [(s, n) for s, n in self.number.items() if self.uses[n] > bound][: REMEMBERED // 2]
        old = np.array([n for _, n in kept], np.int64)
        self.number = {s: k for k, (s, _) in enumerate(kept)}
        self.ranks = array("i", ranks[spread(starts[old], sizes[old])].tobytes())
        self.sizes = array("i", sizes[old].astype(np.int32).tobytes())
        self.starts = array("q", (np.cumsum(sizes[old]) - sizes[old]).tobytes())
        self.uses = np.zeros(len(old), np.int64)

    def numbers(self, text: str) -> list[int]:
        """A number for each stretch of a text; ``ranks`` and ``sizes`` hold the tokens behind it.

        A stretch is what stands between two spaces, with the space before it. The pattern
        never joins words across such a border, unless white space stands on both sides of
        a space; a text with that is one stretch.
        """
        v = self.vocabulary
        if v.special_split and v.special_split.search(text):
            parts = v.special_split.split(text)
            return [n for k, part in enumerate(parts) for n in ([self.learn(None, [len(v.ids) + v.special[part]])] if k % 2 else self.numbers(part))]
        if self.wide.search(text):
            return [self.learn(None, self.ranks_of(text))]
        first, *rest = text.split(" ")
        number = self.number
        out = [self.learn(None, self.ranks_of(first))] if first else []
        try:
            return out + [number[s] for s in rest]
        except KeyError:
            return out + [number[s] if s in number else self.learn(s, self.ranks_of(" " + s)) for s in rest]

    def ranks_of(self, text: str) -> list[int]:
        out: list[int] = []
        for word in self.find(text):
            # A word with its space is a stretch of its own, shared by all that only add marks to it.
            key = word[1:] if word[0] == " " else ""
            n = self.number.get(key, -1) if key else -1
            if n < 0:
                ranks = self.vocabulary.encode_word(word.encode())
                if key and word != text:
                    self.learn(key, ranks)
                out += ranks
            else:
                out += self.ranks[self.starts[n] : self.starts[n] + self.sizes[n]]
        return out

    def learn(self, stretch: str | None, ranks: list[int]) -> int:
        """Keep the tokens of a stretch under a new number; special tokens follow the ranks, by id."""
        self.starts.append(len(self.ranks))
        self.ranks.extend(ranks)
        self.sizes.append(len(ranks))
        if stretch is not None:
            self.number[stretch] = len(self.sizes) - 1
        return len(self.sizes) - 1

    def encode(self, column: pa.Array) -> Iterator[pa.Array]:
        """Token ids of each text, in pieces of a few hundred rows or one long text; a null text has none."""
        v = self.vocabulary
        id_of = np.concatenate([v.ids, np.arange(len(v.offsets) - 1, dtype=np.int32)])
        for first, last, data, offsets in W.slices(column, 1_000_000):
            if len(self.sizes) > REMEMBERED:
                self.forget()
            raw = data.tobytes()
            numbers, ends = [], [0]
            for k in range(last - first):
                numbers += self.numbers(raw[offsets[k] : offsets[k + 1]].decode())
                ends.append(len(numbers))
            which = np.array(numbers, np.int64)
            uses = np.bincount(which, minlength=len(self.sizes))
            uses[: len(self.uses)] += self.uses
            self.uses = uses
            sizes = np.array(self.sizes, np.int64)
            ids = id_of[np.array(self.ranks, np.int32)]
            after = np.concatenate([[0], np.cumsum(sizes[which])])
            ids = ids[spread((np.cumsum(sizes) - sizes)[which], sizes[which])]
            yield pa.ListArray.from_arrays(pa.array(after[ends], pa.int32()), pa.array(ids, pa.int32()))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (sizes[0] of them), then the same from starts[1], and so on."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def decode(vocabulary: Vocabulary, column: pa.Array) -> Iterator[pa.Array]:
    """Texts of token ids, in pieces; bytes that are no UTF-8 become replacement characters."""
    v = vocabulary.load_table()
    column = column.fill_null([]) if column.null_count else column
    lengths = np.diff(column.offsets.to_numpy())
    ids = column.flatten().to_numpy(zero_copy_only=False)
    row, done = 0, 0
    ends = np.cumsum(lengths)
    while row < len(lengths):
        last = max(row + 1, int(np.searchsorted(ends, done + 1_000_000, "right")))
        part = ids[done : ends[last - 1]].astype(np.int64)
        sizes = v.offsets[part + 1] - v.offsets[part]
        raw = v.bytes[spread(v.offsets[part], sizes)].tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], ends[row:last] - done])]
        texts = pa.Array.from_buffers(pa.string(), last - row, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(raw)])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array([raw[at[k] : at[k + 1]].decode(errors="replace") for k in range(last - row)], pa.string())
        yield texts
        row, done = last, int(ends[last - 1])


class BytePairCoder:
    """Spark column functions that encode and decode with one vocabulary file."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """``path`` is a tokenizer's JSON file on the driver; executors get it by broadcast."""
        self.shared = spark.sparkContext.broadcast(Vocabulary(Path(path).read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """array<int> of token ids of each whole text; null and empty texts give an empty array."""
        shared = self.shared

        def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(shared.value)
            for column in texts:
                yield from encoder.encode(column)

        return F.arrow_udf(run, "array<int>").asNondeterministic()(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of each array of token ids; null gives an empty text."""
        shared = self.shared

        def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in columns:
                yield from decode(shared.value, column)

        return F.arrow_udf(run, "string").asNondeterministic()(ids)

    def encode_and_decode(self, text: Column | str) -> Column:
        """struct<token_ids,decoded>: the token ids of each whole text, and the text that they decode to.

        Gives what ``encode`` and ``decode`` give in turn, with one Python worker for both.
        """
        shared = self.shared

        def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(shared.value)
            for column in texts:
                for ids in encoder.encode(column):
                    decoded = pa.concat_arrays(decode(shared.value, ids))
                    yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        return F.arrow_udf(run, "token_ids array<int>, decoded string").asNondeterministic()(text)
