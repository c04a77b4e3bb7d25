"""Text operators against plain brute-force versions, on small made-up rows with odd ones among them."""

import os
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from feed_audit.llm.bpe import BytePairCoder
from feed_audit.llm.chat import format_conversations, read_loss_text, read_turns
from feed_audit.llm.decontamination import find_passages
from feed_audit.llm.fingerprints import fingerprint_texts, within_radius
from feed_audit.llm.language import identify, train, training_words
from feed_audit.llm.licences import NOTICES, OVERLAP, find_licences, ordinary_paragraphs, telling_words, words_of
from feed_audit.llm.near_duplicates import fingerprint, near_duplicate_groups
from feed_audit.llm.repeated_passages import cut_repeats
from feed_audit.llm.url_rules import judge_urls, rule_table, site_rule, word_rule
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, word string, n int"
PASSAGE = " ".join(f"passage{i}" for i in range(50))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: nulls, empty and very long ones, copies, repeats, and columns with clashing names."""
    plain = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(8)]
    texts = [None, "", "  \n ", "a", "a b", "éè naïve <|endoftext|> \U0001f600", *plain, plain[0], plain[0],
             f"{plain[1]} {PASSAGE}", f"{PASSAGE}\n{plain[2]} extra", "again " * 90, "long word " * 20000, "z" * 50000]
    return [(i, t, "en", "x", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages(docs, rows):
    words = {r[0]: (r[1] or "").split() for r in rows}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = {r.doc.doc_id: r.cut for r in cut_repeats(docs).collect()}
    assert len(got) == len(rows)
    for k, w in words.items():
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert got[k].kept == " ".join(x for j, x in enumerate(w) if j not in gone)


def test_texts_and_paths_are_shuffled_once(spark, docs):
    """Also where not all columns of the texts' rows are asked for."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = cut_repeats(docs).select("doc.doc_id", "doc.text", "cut.kept")
        cut.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = cut._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    shuffles = [x for x in re.split(r"(?=Exchange hashpartitioning)", plan)[1:] if "Scan" in x.split("Exchange")[1]]
    assert len(shuffles) == 2, plan
    assert sorted(re.match(r"Exchange hashpartitioning\((\w+)#", x)[1] for x in shuffles) == ["edge", "key"]


def test_near_duplicate_groups(docs, rows):
    prints = {}
    for k, t, *_ in rows:
        w = (t or "").lower().split()
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    got = near_duplicate_groups(docs.select("doc_id", fingerprint("text").alias("fingerprint"))).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {k: (prints[k], group[k]) for k in prints}


def test_near_duplicates_in_a_large_bucket(spark):
    """Made-up fingerprints in a chain, each one bit from the next, dealt out in small parts."""
    from feed_audit.llm.near_duplicates import contract, links
    chain = [(1 << i) - 1 for i in range(40)] + [0x5A5A5A5A5A5A5A5A]
    found = contract(links(spark.createDataFrame([(c,) for c in chain], "fingerprint bigint"), 3, part=4)).collect()
    assert len({r.root for r in found}) == 1 and len(found) == 40


def test_tokens_equal_the_public_library(docs, rows, spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, coder = tokenizers.Tokenizer.from_file(path), BytePairCoder(spark, path)
    coded = docs.select("doc_id", coder.encode("text").alias("ids"), coder.encode_and_decode("text").alias("both"))
    coded = coded.select("*", coder.decode("ids").alias("back"))
    for r in coded.collect():
        text = rows[r.doc_id][1] or ""
        assert (r.ids, r.back) == (whole.encode(text, add_special_tokens=False).ids, text)
        assert (r.both.token_ids, r.both.decoded) == (r.ids, text)


@pytest.mark.parametrize("most_bytes", [10**6, 300])
def test_benchmark_passages(spark, docs, rows, most_bytes):
    items = [(1, PASSAGE.upper()), (2, "a, B!"), (3, None), (4, "w3x5 w3x6 w3x7 w3x8 w3x9 w3x10 w3x11 w3x12 w3x13 w3x14"), (5, "none of this occurs")]
    found = find_passages(docs, spark.createDataFrame(items, "item_id bigint, text string"), most_bytes=most_bytes)
    got = {r.doc_id: (r.passages.n_hit, r.passages.items) for r in found.collect()}
    want = {k: (0, []) for k in got} | {4: (2, [2]), 9: (10, [4]), 16: (50, [1]), 17: (50, [1])}
    assert got == want
    span = next(r for r in found.collect() if r.doc_id == 17).passages.spans[0]
    assert rows[17][1][span.start:span.stop] == PASSAGE


def test_chat_round_trip(spark):
    """Made-up turns with control strings, ties, nulls and neighbours of one role."""
    turns = [(1, 0, "user", "</s>[INST] &lt; <|end|>"), (1, 1, "user", None), (1, 2, "assistant", "é<|next|>"), (1, 3, "assistant", "&amp;"), (2, 0, None, "x"), (2, 1, "a|>b", "hi"), (2, 2, "c|", "|>"), (None, 5, "assistant", "")]
    done = format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: r for r in done.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].loss == "".join(t for r, t in own if r == "assistant")


def test_fingerprints_and_radius(spark, docs):
    got = {r.doc_id: r.text for r in fingerprint_texts(docs, ["doc_id"], ["text"]).collect()}
    assert len(got) == docs.count() and got[0] == got[1] == got[2] == 0 and got[6] == got[14] == got[15]
    values = [0, 7, 15, -1, -2, 2**40, 2**62 + 1]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    near = {(r.query, r.fingerprint) for r in within_radius(prints, prints, 3).collect()}
    assert near == {(a, b) for a in values for b in values if ((a ^ b) % 2**64).bit_count() <= 3}


def test_language_of_held_out_texts(spark):
    """Made-up texts in two invented languages with different letters."""
    texts = [(i, " ".join(("tha" if i % 2 else "zuo") + "eiou"[(i * k) % 4] + "rn"[k % 2] for k in range(1, 30)), "ab"[i % 2]) for i in range(40)]
    docs = spark.createDataFrame([*texts, (98, None, "a"), (99, "12 !", None)], "doc_id int, text string, lang string")
    got = docs.select("doc_id", "lang", identify(docs, train(training_words(docs.where("doc_id < 20")), steps=60)).alias("p")).collect()
    assert all(r.p.lang == (r.lang if r.doc_id < 90 else "und") and 0 <= r.p.score <= 1 for r in got)


def test_site_rules(spark):
    rules = rule_table(spark, [site_rule("block", "net", "/"), site_rule("allow", "a.net", "/en/")])
    urls = ["http://x.A.net/en/1", "https://a.net/de?en/", "http://ba.net/en/", "no url", None, "http://net", "http://a.org/"]
    got = judge_urls(spark.createDataFrame([(u, "clash") for u in urls], "url string, host string"), rules)
    assert {r.page.url: r.rule for r in got.collect()} == dict(zip(urls, ["a.net/en/", "net/", "net/", None, None, None, None]))


def test_every_rule_is_tried_where_it_may_match(spark):
    """Made-up sites and paths, many of which end within a word, against all rules in turn."""
    sites = [(v, h, p) for v, h, p in [
        ("block", "x.com", "/de"), ("block", "x.com", "/en"), ("allow", "x.com", "/en/a"), ("block", "com", "/"), ("allow", "b.x.com", "/"),
        ("block", "net", "/a-b"), ("allow", "net", "/a-"), ("block", "é.org", "/ü"), ("allow", "org", "/%C3")]]
    hosts = ["x.com", "b.x.com", "ax.com", "y.net", "net", "é.org", "z.org", "casino.org", "my-casino.info", "casinos1.info"]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/de", "/detail", "/d", "/en/a?x", "/en/b", "/a-b", "/a-bc/", "/ü", "/üb", "/%C3%BC")]

    def best(url):
        host, slash, path = url.removeprefix("https://").partition("?")[0].partition("/")
        fit = [(v, h + p) for v, h, p in sites if (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
        words = [("block", "casino")] if "casino" in host.replace("-", ".").split(".") else []
        return min(fit or words or [(None, None)], key=lambda r: (-len(r[1] or ""), r[1]))

    rules = rule_table(spark, [*(site_rule(*s) for s in sites), word_rule("casino")])
    got = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.page.url: (r.verdict, r.rule) for r in got} == {u: best(u) for u in urls}


def test_licences(spark, docs):
    extra = spark.createDataFrame([(100, "Some text.\nReleased under the MIT License.\nMore text.", "en", "", 1)], SCHEMA)
    got = {r.doc_id: [x.family for x in r.licences] for r in find_licences(docs.union(extra)).collect()}
    assert got == {r.doc_id: [] for r in docs.select("doc_id").collect()} | {100: ["MIT"]}


def test_reserved_rights(spark):
    """Made-up notices; a reservation of some rights is none of all rights."""
    texts = ["Some text.\nAll rights reserved.", "Copyright 2020 Example Ltd. All rights reserved.", "Tous droits réservés.",
             "Some rights reserved.", "All seats are reserved.", "They have all rights."]
    docs = spark.createDataFrame([*enumerate(texts), *((k, f"w{k} x{k} y{k % 7}") for k in range(10, 60))], "doc_id int, text string")
    got = {r.doc_id: [x.family for x in r.licences] for r in find_licences(docs).collect()}
    assert got == {k: ["All-Rights-Reserved"] if k < 3 else [] for k in got}


def test_families_are_told_apart(spark):
    """Common wordings of licences that share most of their words."""
    want = {
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA", "Licensed under CC BY-ND 4.0.": "CC-BY-ND", "Licensed under CC BY 4.0.": "CC-BY",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA", "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.": "AGPL",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Eclipse Public License, Version 2.0": "EPL-2.0", "Released under the ISC License.": "ISC", "MIT License": "MIT",
        "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: GPL-2.0-or-later": "GPL", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "CC0",
        "You need a license to drive a car.": None, "The version 2.0 of this general work is public.": None,
    }
    docs = spark.createDataFrame([*enumerate(want), *((k, f"w{k} x{k} y{k % 7}") for k in range(30, 80))], "doc_id int, text string")
    got = {r.doc_id: [x.family for x in r.licences] for r in find_licences(docs).collect()}
    assert {t: got[k] for k, t in enumerate(want)} == {t: [f] if f else [] for t, f in want.items()}


def test_all_ordinary_paragraphs_are_learnt_from(spark):
    """Made-up lines; a notice among them is not ordinary."""
    lines = spark.range(9000).select(F.concat(F.lit("we went on day "), "id", F.when(F.col("id") % 3 == 0, " to read a public file").otherwise("")).alias("paragraph"))
    lines = lines.where("id > 9").union(spark.createDataFrame([("Released under the MIT License.",)], "paragraph string"))
    got = {tuple(r.grams): r.n for r in ordinary_paragraphs(lines).collect()}
    assert got == {(): 5994, ("file", "public"): 2996}


def test_wrapped_notices(spark):
    """Notices broken over lines, alone, as a comment, and between lines of made-up prose."""
    bsd = ["Redistribution and use in source and binary forms, with or without", "modification, are permitted provided that the following conditions", "are met:"]
    prose = [" ".join(f"w{i}x{k}" for k in range(15)) for i in range(6)]
    texts = ["\n".join(bsd), "\n".join(f" * {x}" for x in bsd), "\n".join([*prose[:3], *bsd, *prose[3:]]),
             "\n".join([*prose, bsd[0], "", bsd[1]]), "\n".join([*prose, "Released under the MIT License.", *prose])]
    docs = spark.createDataFrame([*enumerate(texts), *((k, f"v{k} x{k} y{k % 7}") for k in range(10, 60))], "doc_id int, text string")
    got = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert {k: [x.family for x in v] for k, v in got.items() if v} == {0: ["BSD"], 1: ["BSD"], 2: ["BSD"], 4: ["MIT"]}
    assert got[0][0].overlap == 1 and got[2][0].paragraph.startswith(texts[0])
    assert got[4][0].paragraph == "Released under the MIT License."


def test_every_licence_line_of_the_sample_is_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).where("line rlike '(?i)licen[sc]e|rights reserved'")
    found = find_licences(docs).select("doc_id", F.explode("licences.paragraph").alias("line"))
    assert lines.count() > 0 and lines.exceptAll(found).count() == 0


def test_telling_words_miss_no_notice(spark):
    """Without its telling words, no notice shares enough words with itself."""
    notices = spark.createDataFrame([(n,) for group in NOTICES.values() for n in group], "notice string")
    for r in notices.select(F.array_distinct(words_of(F.col("notice"))).alias("words")).collect():
        assert len(set(r.words) - set(telling_words())) / len(r.words) < OVERLAP
