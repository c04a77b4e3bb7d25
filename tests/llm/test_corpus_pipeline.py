"""Every stage of the corpus pipeline, alone and in turn, on small made-up documents with odd ones among them."""

import os

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, extra int"


def prose(k, n=60):
    """Made-up words in one of two invented languages, with different letters."""
    return " ".join(("tha" if k % 2 else "zuo") + "eiou"[(k * i) % 4] + "rnst"[(k // 2 + i) % 4] + f"{chr(97 + (k * i * i) % 23)}{chr(97 + (k + i) % 19)}" for i in range(1, n))


PASSAGE = " ".join(f"thapassage{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(50))
LEAK = " ".join(f"zuoleak{chr(97 + i)}" for i in range(12))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(k) for k in range(40)]
    texts[4] += " " + PASSAGE
    texts[8] = PASSAGE + " " + texts[8]
    texts[12] += " " + LEAK
    texts += [texts[3], None, "", "12 ! 7"]
    return [(k, t, "ab"[k % 2] if k < 40 else None, "site", len(t or ""), 5) for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, LEAK), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def run(spark, source, rows, upto=5):
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in pipeline.STAGES[:upto]:
        docs = stage(spark, docs, source).checkpoint()
    return docs


def test_languages_are_filled_in_and_texts_without_any_go(spark, source, rows):
    kept = {r.doc_id: r for r in run(spark, source, rows, 1).collect()}
    assert set(kept) == set(range(41)) and kept[40].lang == "b"
    assert all(tuple(kept[r[0]]) == r for r in rows[:40])


def test_every_labelled_document_teaches_its_language(spark):
    """Made-up texts, far more of them than the most frequent words could stand for."""
    from feed_audit.llm.language import identify, learn, least_sure, word_counts

    texts = [(k, f"{'tha' if k % 2 else 'zuo'} {prose(k, 9)}", "ab"[k % 2]) for k in range(1500)]
    docs = spark.createDataFrame([*texts, (-1, "tha", None), (-2, None, "a")], "doc_id int, text string, lang string")
    assert {(r.lang, r.word): r["count"] for r in word_counts(docs).where("word in ('tha', 'zuo')").collect()} == {("a", "zuo"): 750, ("b", "tha"): 750}
    found = docs.withColumn("found", identify(docs, learn(docs, steps=60))).checkpoint()
    rows = [r for r in found.collect() if r.doc_id >= 0]
    assert all(r.found.lang == r.lang for r in rows)
    assert least_sure(found, "found") == min(r.found.score for r in rows)


def test_an_unlabelled_corpus_keeps_its_texts(spark, source, rows):
    bare = [(k, t, None, *rest) for k, t, _, *rest in rows]
    assert sorted(tuple(r) for r in run(spark, source, bare, 1).collect()) == sorted(bare[:41])


def test_one_document_of_a_group_stays_once(spark, source, rows):
    copies = [rows[5], rows[5], (None, prose(77), *rows[7][2:])]
    kept = [r.doc_id for r in run(spark, source, [*rows, *copies], 2).collect()]
    assert len(kept) == len(set(kept)) and set(kept) == {*range(40), None}


def test_repeated_documents_lose_no_text(spark, source, rows):
    once = {r.doc_id: r.text for r in run(spark, source, rows, 3).collect()}
    twice = run(spark, source, rows + rows, 3).collect()
    assert len(twice) == len(once) and {r.doc_id: r.text for r in twice} == once
    assert once[0] == rows[0][1] and once[4] == prose(4) and once[8] == prose(8)
    assert all(r.n_chars == len(r.text) and r.extra == 5 for r in twice)


def test_leaks_go_and_tokens_give_the_text_back(spark, source, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    done = {r.doc_id: r for r in run(spark, source, rows).collect()}
    assert 12 not in done and {0, 1, 2, 4, 39} <= set(done)
    assert all(r.intact and r.n_tokens == len(r.token_ids) > 0 for r in done.values())


def test_empty_tables_pass_every_stage(spark, source):
    assert run(spark, source, []).count() == 0
