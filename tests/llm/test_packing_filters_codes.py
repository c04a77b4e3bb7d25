"""Packing, filter audits and vector codes against plain brute-force versions, on small made-up rows."""

import os
import re
from itertools import permutations

import numpy as np
import pytest
from feed_audit.llm.filter_audit import audit_filters, quality_failures
from feed_audit.llm.packing import WordTokenizer, pack, sequences
from feed_audit.llm.vector_codes import compress
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, task string, good boolean, toxic boolean"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, empty and very long ones, copies, control strings, and columns with clashing names."""
    prose = " ".join(f"Wort{i}, c'est l'été; naïve" for i in range(90))
    texts = [None, "", " \n\t ", "a", "Don't STOP me! 12 x́", "<|endoftext|> tail<|startoftext|>", prose, prose, prose.upper(),
             "same again " * 300, f"{prose} #tag", "ΑΣ ΑΣ, İx ß", "z" * 9000, prose * 30]
    return [(i, t, "x", i % 2 == 0, None if i % 3 else True) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_packed_pieces_hold_every_token_once(docs, rows, vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    whole = tokenizers.Tokenizer.from_str(vocabulary)
    want = {r[0]: [*whole.encode(r[1] or "", add_special_tokens=False).ids, 2] for r in rows}
    pieces = pack(docs.repartition(5), WordTokenizer(vocabulary, end=2), length=256)
    got: dict[int, list[int]] = {k: [] for k in want}
    for r in sorted(pieces.collect(), key=lambda r: r.start):
        assert r.start == len(got[r.doc.doc_id]) and r.doc_tokens == len(want[r.doc.doc_id]) and r.doc.task == "x"
        got[r.doc.doc_id] += np.frombuffer(r.tokens, "<u4").tolist()
    assert got == want
    packed = sorted(sequences(pieces).collect(), key=lambda r: r.sequence_id)
    sizes = [len(r.tokens) // 4 for r in packed]
    assert sum(sizes) == sum(map(len, want.values())) and [r.sequence_id for r in packed] == list(range(len(packed)))
    assert all(n == 256 or n.bit_count() == 1 for n in sizes) and sizes == sorted(sizes, reverse=True)
    for r in packed:
        assert [d.offset for d in r.documents] == np.cumsum([0, *(d.n_tokens for d in r.documents)]).tolist()[:-1]
        first = r.documents[0]
        assert np.frombuffer(r.tokens, "<u4").tolist()[:first.n_tokens] == want[first.doc.doc_id][first.start:first.start + first.n_tokens]


def test_nothing_to_pack(docs, vocabulary):
    assert pack(docs.where("doc_id < 0"), WordTokenizer(vocabulary, end=2)).count() == 0
    assert pack(docs.where("doc_id < 3"), WordTokenizer(vocabulary)).count() == 0


def test_forgetting_changes_no_token(vocabulary):
    import pyarrow as pa
    from feed_audit.llm import packing

    texts = pa.array([f"some word{i} and theré" * 3 for i in range(50)])
    tokenizer = WordTokenizer(vocabulary)
    want = [x for part in tokenizer.encode(texts) for x in part.to_pylist()]
    kept, packing.REMEMBERED = packing.REMEMBERED, 10
    assert [x for part in tokenizer.encode(texts) for x in part.to_pylist()] == want
    packing.REMEMBERED = kept


def test_frequent_words_are_remembered_within_bounds(vocabulary, monkeypatch):
    import pyarrow as pa
    from feed_audit.llm import packing

    monkeypatch.setattr(packing, "REMEMBERED", 40)
    tokenizer, learnt = WordTokenizer(vocabulary), []
    learn = tokenizer.learn
    monkeypatch.setattr(tokenizer, "learn", lambda new: (learnt.extend(new), learn(new)))
    for i in range(50):
        list(tokenizer.encode(pa.array([f"often often rare{i}a rare{i}b rare{i}c"])))
        assert len(tokenizer.number) == len(tokenizer.sizes) <= 40 + 4
    assert learnt.count("often") == 1 and len(learnt) == 151


def test_filter_steps_in_every_order(docs, rows):
    failures = {}
    for k, t, *_ in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
                 "D": bool(set(t) & set("#$%&*|")), "E": any((o or "") == t for i, o, *_ in rows if i < k)}
        failures[k] = {f for f, bad in fails.items() if bad}
    got = {(r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(quality_failures(docs), "ABCDE", "task").collect()}
    assert len(got) == 600 and set.union(*failures.values()) == set("ABCDE")
    removed_in_all = dict.fromkeys("ABCDE", 0)
    want = {}
    for order in permutations("ABCDE"):
        left = set(failures)
        for step, f in enumerate(order, 1):
            gone = {k for k in left if f in failures[k]}
            left -= gone
            removed_in_all[f] += len(gone)
            want["".join(order), step] = (
                len(left), len(gone), sum(f in x for x in failures.values()) - len(gone), sum(x == {f} for x in failures.values()),
                sum(rows[k][3] for k in gone), sum(bool(rows[k][4]) for k in gone))
    assert got == {k: (*v, removed_in_all[k[0][k[1] - 1]]) for k, v in want.items()}


def test_filters_with_repeated_rows_and_none(spark, docs):
    twice = quality_failures(docs.where("doc_id = 3").union(docs.where("doc_id = 3")).union(spark.createDataFrame([(None, "a", "x", None, None)], SCHEMA)))
    assert [r.E for r in twice.collect()] == [False] * 3
    assert audit_filters(quality_failures(docs.where("doc_id < 0")), "ABCDE", "task").count() == 0


def coded(points, parts, entries, rounds):
    """Codes and errors by comparing all parts with all entries in every round."""
    x = np.array(points)
    wide = x.shape[1] // parts
    books = [x[:entries, p * wide:(p + 1) * wide].copy() for p in range(parts)]
    for left in range(rounds, -1, -1):
        far = [((x[:, None, p * wide:(p + 1) * wide] - b) ** 2).sum(2) for p, b in enumerate(books)]
        own = [d.argmin(1) for d in far]
        for p, b in enumerate(books if left else ()):
            for k in range(len(b)):
                if (own[p] == k).any():
                    b[k] = x[own[p] == k, p * wide:(p + 1) * wide].sum(0) // (own[p] == k).sum()
    return [([int(o[i]) for o in own], int(sum(d[i].min() for d in far))) for i in range(len(x))], books


@pytest.mark.parametrize("entries", [3, 40, 5000])
def test_vector_codes(spark, entries):
    """Made-up vectors in clumps, with ties, copies and rows that can't be coded."""
    random = np.random.default_rng(3)
    points = (random.integers(-3, 4, (1200, 8)) + random.integers(0, 2, (1200, 8)) / 64).tolist()
    points[7] = points[900] = points[3]
    bad = [None, [], [None] * 8, [float("nan")] * 8, [1.0] * 7 + [float("inf")]]
    rows = [(k, p, "clash") for k, p in enumerate([*points, *bad])]
    got, books = compress(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, x string").repartition(7), entries=entries)
    want, own = coded([[int(np.floor(1024 * c)) for c in p] for p in points], 4, entries, 4)
    assert {r.row.vec_id: (r.codes, r.error) for r in got.collect()} == dict(enumerate(want))
    assert all((a == b).all() for a, b in zip(books, own))


def test_vectors_that_cannot_be_compared(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert compress(spark.createDataFrame([(1, None)], schema))[0].count() == 0
    for odd in ([1.0] * 6, [1e30] * 4):
        with pytest.raises(ValueError):
            compress(spark.createDataFrame([(1, [1.0] * 4), (2, odd)], schema))
