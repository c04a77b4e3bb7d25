"""Licence notices in documents, found by a trained paragraph classifier and confirmed by templates.

A sparse logistic regression over the words and word pairs of known notices gives each
paragraph a probability for every licence family and for "unknown", which is learnt from all
ordinary paragraphs of the collection. A notice needs a probability against "unknown" that at
most one in a thousand of them reaches, and most words of a known notice. Families share most of their
wording, so the comparison with known notices confirms the family by the words that tell
families apart: a word weighs less the more families use it.

Paragraphs without any of the words that this takes are passed over before they are
classified, which changes no result. A paragraph is a line, or a run of neighbouring lines long
enough for a notice that is wrapped over them. Only DataFrame expressions and Spark's own
learning library are used.
"""

from __future__ import annotations

import json
import re
from collections import Counter

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feed_audit.llm.storage import stored

# Creative Commons licences and the GNU licences, by family; each is stated in the same few ways.
COMMONS = {
    "CC-BY": "Attribution",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-SA": "Attribution-ShareAlike",
}
GNU = {"AGPL": "Affero General", "GPL": "General", "LGPL": "Lesser General"}

# How software and texts commonly state their licence, by family.
NOTICES = {
    "All-Rights-Reserved": [
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
        "Tous droits réservés.",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by any means without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "Released under the 3-clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC0": [
        "Released under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "EPL-2.0": [
        "Eclipse Public License, Version 2.0",
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
    ],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC",
    ],
    "MIT": [
        "MIT License",
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-2.0": [
        "This source code form is subject to the terms of the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
} | {
    family: [
        f"Licensed under CC {family[3:]} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"SPDX-License-Identifier: {family}-4.0",
    ] for family, name in COMMONS.items()
} | {
    family: [
        f"This work is licensed under the GNU {name} Public License, version 3.",
        f"You can redistribute it and/or modify it under the terms of the GNU {name} Public License.",
        f"SPDX-License-Identifier: {family}-3.0-only",
    ] for family, name in GNU.items()
}
UNKNOWN = "unknown"
FEATURES = 1 << 14
# Words of notices that ordinary text is full of; alone or side by side they say nothing of licences.
COMMON = frozenset("""a all and any are as be by can for from has in is it made may no not of on or that the this
    to under use via with without work you""".split())
# Share of a notice's words that a paragraph must hold.
OVERLAP = 0.6
# Notices of up to so many words must stand in a paragraph word for word: "some rights reserved" is no reservation.
SHORT = 4


def _words(notice: str) -> list[str]:
    """What ``words_of`` gives for a notice."""
    return re.findall(r"[^\W\d_]+|\d+", notice.lower())


def words_of(paragraph: Column) -> Column:
    """Lower-case words and numbers of a paragraph, in order."""
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"(\p{L}+|\p{N}+)"))


def grams_of(words: Column) -> Column:
    """The words and all pairs of neighbours."""
    return F.concat(words, F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda a, b: F.concat_ws(" ", a, b)))


def telling_grams() -> list[str]:
    """The words of all notices and their pairs of neighbours, but for those of ``COMMON`` words alone."""
    texts = [_words(n) for notices in NOTICES.values() for n in notices]
    grams = {(w,) for words in texts for w in words} | {pair for words in texts for pair in zip(words, words[1:])}
    return sorted(" ".join(g) for g in grams if not COMMON.issuperset(g))


def notice_words(spark: SparkSession) -> DataFrame:
    """(notice, family, size, phrase, word, weight): the distinct words of every known notice.

    A word weighs one over the number of families that use it. ``phrase`` is set for notices
    of up to ``SHORT`` words, which must stand in a paragraph word for word.
    """
    used = Counter(w for notices in NOTICES.values() for w in {w for n in notices for w in _words(n)})
    rows, number = [], 0
    for family, notices in NOTICES.items():
        for words in map(_words, notices):
            number, phrase = number + 1, " ".join(words) if len(words) <= SHORT else ""
            rows += [(number, family, len(set(words)), phrase, w, 1 / used[w]) for w in sorted(set(words))]
    # One literal for all rows keeps the plan small.
    fields = ("notice", "family", "size", "phrase", "word", "weight")
    kind = "array<struct<notice:int,family:string,size:int,phrase:string,word:string,weight:double>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([dict(zip(fields, r)) for r in rows])), kind)))


def confirmed(judged: DataFrame, place: list[str]) -> DataFrame:
    """``judged`` paragraphs that hold most words of a known notice, with its ``family`` and ``overlap``.

    Of the notices that they hold so far, the one whose held words outweigh its missing ones
    most names the family.
    """
    own = judged.distinct().select(*place, "probability", F.explode(F.array_distinct(words_of(F.col("paragraph")))).alias("word"))
    # A few hundred short rows.
    known = stored(notice_words(judged.sparkSession), "notice-words")
    held = own.join(F.broadcast(known), "word").groupBy(*place, "probability", "notice").agg(
        F.count(F.lit(1)).alias("n"), F.sum("weight").alias("held"))
    notices = known.groupBy("notice", "family", "size", "phrase").agg(F.sum("weight").alias("all"))
    spaced = F.concat(F.lit(" "), F.array_join(words_of(F.col("paragraph")), " "), F.lit(" "))
    fit = held.where("n > 0").join(F.broadcast(notices), "notice").where(F.col("n") >= OVERLAP * F.col("size")).where(
        (F.col("phrase") == "") | F.contains(spaced, F.concat(F.lit(" "), F.col("phrase"), F.lit(" "))))
    best = F.max(F.struct(F.round(2 * F.col("held") - F.col("all"), 9).alias("speaks"), (F.col("n") / F.col("size")).alias("overlap"), "family"))
    return fit.groupBy(*place, "probability").agg(best.alias("best")).where("best.speaks > 0").select(
        *place, "best.family", "probability", "best.overlap")


def telling_words() -> list[str]:
    """Words of which a paragraph holds at least one if its overlap with any notice reaches ``OVERLAP``.

    They are the longest words of each notice, ``COMMON`` ones last, so many that the others are too few to reach it.
    """
    telling = set()
    for notice in (n for notices in NOTICES.values() for n in notices):
        words = sorted(set(_words(notice)), key=lambda w: (w in COMMON, -len(w), w))
        telling.update(words[:next(k for k in range(len(words) + 1) if (len(words) - k) / len(words) < OVERLAP)])
    return sorted(telling)


def tells(words: Column) -> Column:
    """Whether a telling word is among the words."""
    telling = telling_words()
    return F.exists(words, lambda w: w.isin(telling))


def paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, paragraph) for each line that has a letter."""
    lines = docs.select("doc_id", F.explode(F.split(text, r"\n")).alias("paragraph"))
    return lines.where(r"paragraph rlike '\\p{L}'")


def telling_paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, text_id, first, last, paragraph) for lines, and runs of neighbouring lines, that may hold a notice.

    From each line on, a run takes in the next lines until these have as many words as the
    longest notice, or up to a line without words. So a notice that begins in a line lies
    within that line's run. Only what has a telling word is given.
    """
    longest = max(len(_words(n)) for notices in NOTICES.values() for n in notices)
    line = F.transform(F.split(text, r"\n"), lambda x: F.struct(x.alias("text"), words_of(x).alias("words")))
    line = F.transform(line, lambda x: F.struct(
        x["text"].alias("text"), F.size(x["words"]).alias("n"), tells(x["words"]).alias("tells")))
    # inline() keeps Spark from working out the lines anew for each use.
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_id"), F.inline(F.array(F.struct(line.alias("lines")))))
    rows = rows.where(F.exists("lines", lambda x: x["tells"]))

    def run(x: Column, at: Column) -> Column:
        after = F.slice("lines", at + 2, F.lit(longest))
        start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"), F.lit(True).alias("open"))
        more = F.aggregate(after, start, lambda a, y: F.when(
            a["open"] & (y["n"] > 0) & (a["words"] < longest),
            F.struct((a["lines"] + 1).alias("lines"), (a["words"] + y["n"]).alias("words"), F.lit(True).alias("open")),
        ).otherwise(F.struct(a["lines"].alias("lines"), a["words"].alias("words"), F.lit(False).alias("open"))), lambda a: a["lines"])
        return F.struct(at.alias("first"), (at + F.when(x["n"] > 0, more).otherwise(0)).alias("last"))

    single = F.transform("lines", lambda x, at: F.struct(at.alias("first"), at.alias("last")))
    runs = F.concat(single, F.filter(F.transform("lines", run), lambda r: r["last"] > r["first"]))
    rows = rows.select("doc_id", "text_id", "lines", F.inline(F.array(F.struct(runs.alias("runs")))))
    part = lambda r: F.slice("lines", r["first"] + 1, r["last"] - r["first"] + 1)
    told = F.filter("runs", lambda r: F.exists(part(r), lambda x: x["tells"]))
    return rows.select("doc_id", "text_id", F.inline(F.transform(told, lambda r: F.struct(
        r["first"].alias("first"), r["last"].alias("last"), F.array_join(F.transform(part(r), lambda x: x["text"]), "\n").alias("paragraph")))))


def _once(**columns: Column) -> Column:
    """``columns`` worked out once a row: Spark copies a column's expression into every use of it, but not across inline()."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def _grams(words: Column) -> Column:
    """What the classifier sees of a paragraph: its telling grams, each once and in order."""
    telling = telling_grams()
    return F.array_sort(F.array_distinct(F.filter(grams_of(words), lambda g: g.isin(telling))))


def _featured(df: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(df)


def ordinary_paragraphs(lines: DataFrame) -> DataFrame:
    """(grams, n): how many of all ``lines`` that resemble no notice show the classifier the same grams.

    A line resembles a notice if it holds most of its words or, like a line of a wrapped one, is mostly made of them.
    """
    notices = [sorted(set(_words(n))) for group in NOTICES.values() for n in group]
    used = sorted({w for words in notices for w in words})
    said = lines.select(_once(words=words_of(F.col("paragraph"))))
    said = said.select("words", _once(grams=_grams(F.col("words")))).select("words", "grams", _once(
        held=F.when(F.size("grams") > 0, F.array_distinct(F.filter("words", lambda w: w.isin(used)))),
        own=F.when(F.size("grams") > 0, F.size(F.array_distinct("words")))))

    def alike(notice: Column) -> Column:
        return F.size(F.array_intersect(notice, F.col("held"))) >= OVERLAP * F.least(F.size(notice), F.col("own"))

    # Only these can resemble a notice, so the others are not compared.
    near = (F.size("grams") > 0) & (tells(F.col("words")) | (F.size("held") >= OVERLAP * F.col("own")))
    notices = F.array(*[F.array(*map(F.lit, words)) for words in notices])
    return said.where(~(near & F.exists(notices, alike))).groupBy("grams").agg(F.count(F.lit(1)).alias("n"))


def train(spark: SparkSession, lines: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """(model, probability against "unknown", its first class, that a notice needs).

    The licence classes learn from the notices and from each notice with one word left out.
    The unknown class learns from all ordinary ``lines``, which together weigh as much as the
    notices, and the bound is set on all of them. Lines with the same grams are learnt as one row.
    """
    classes = [UNKNOWN, *NOTICES]
    rows = [{"label": k, "notice": n} for k, c in enumerate(classes) for n in NOTICES.get(c, ())]
    notices = spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), "array<struct<label:double,notice:string>>")))
    parts = F.split("notice", " ")
    notices = notices.select("label", F.explode(F.sequence(F.lit(-1), F.size(parts) - 1)).alias("gone"), parts.alias("parts"))
    notices = notices.select("label", F.array_join(F.filter("parts", lambda p, i: i != F.col("gone")), " ").alias("paragraph"))
    notices = notices.select("label", _grams(words_of(F.col("paragraph"))).alias("grams"), F.lit(1.0).alias("weight"))
    ordinary = stored(ordinary_paragraphs(lines), "ordinary-paragraphs")
    total = ordinary.agg(F.sum("n")).first()[0] or 1
    learn = notices.union(ordinary.select(F.lit(0.0), "grams", F.col("n") * (notices.count() / total)))
    model = LogisticRegression(regParam=1e-3, maxIter=60, family="multinomial", weightCol="weight").fit(
        _featured(learn).select("label", "features", "weight"))
    # Only the probabilities are asked for, so that each paragraph is scored once.
    model.setRawPredictionCol("").setPredictionCol("")
    unsure = model.transform(_featured(ordinary)).select("n", (1 - F.get(vector_to_array("probability"), F.lit(0))).alias("p"))
    # Rounded up, so that few values are left to count.
    bound = unsure.agg(F.percentile(F.ceil("p", F.lit(4)).cast("double"), 0.999, F.col("n"))).first()[0]
    return model, max(0.5, bound or 0.0)


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs`` (doc_id and ``text``): doc_id and ``licences``.

    ``licences`` lists (family, probability, overlap, paragraph), in order of family; it is
    empty where no paragraph is a licence notice, as in null and empty texts. A notice wrapped
    over lines comes with all lines of its run. Rows with the
    same doc_id share their list.
    """
    lines = paragraphs(docs, text)
    model, bound = train(docs.sparkSession, lines)
    # Template comparison could confirm no other paragraph, so only these are classified.
    place = ["doc_id", "text_id", "first", "last", "paragraph"]
    lines = telling_paragraphs(docs, text)
    lines = lines.select(*place, _once(words=words_of(F.col("paragraph")))).select(*place, _grams(F.col("words")).alias("grams"))
    judged = model.transform(_featured(lines)).select(*place, _once(p=vector_to_array("probability")))
    judged = judged.select(*place, (1 - F.col("p")[0]).alias("probability")).where(F.col("probability") >= bound)
    judged = confirmed(judged, place)
    # Runs overlap, so a notice shows in several, where words around it can turn it into a sibling licence.
    # A line that suffices wins, then the run with most of the notice and least else.
    kin = F.when(F.col("family").isin(*COMMONS), "CC-BY").when(F.col("family").isin(*GNU), "GPL").otherwise(F.col("family"))
    rank = F.struct(F.col("first") == F.col("last"), "overlap", -F.length("paragraph"), "first")
    found = judged.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set(F.struct("family", "probability", "overlap", "paragraph", "text_id", "first", "last", rank.alias("rank"), kin.alias("kin"))).alias("all"))
    beaten = lambda x: F.exists("all", lambda y: (
        (y["kin"] == x["kin"]) & (y["text_id"] == x["text_id"]) & (y["first"] <= x["last"]) & (x["first"] <= y["last"]) & (y["rank"] > x["rank"])))
    shown = F.transform(F.filter("all", lambda x: ~beaten(x)), lambda x: F.struct(
        *[x[c].alias(c) for c in ("family", "probability", "overlap", "paragraph")]))
    found = found.select("id", F.array_sort(F.array_distinct(shown)).alias("licences"))
    joined = docs.select("doc_id").join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    return joined.select("doc_id", F.coalesce("licences", F.expr(
        "cast(array() as array<struct<family:string,probability:double,overlap:double,paragraph:string>>)")).alias("licences"))
