"""Prepares a document collection for training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns documents; the last returns tokens.
``run`` writes what a stage returns and reads it back for the next, so a lost executor or a
restart never reaches further back than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feed_audit.llm.bpe import BytePairCoder
from feed_audit.llm.decontamination import find_passages
from feed_audit.llm.language import UNKNOWN, identify, learn, least_sure
from feed_audit.llm.near_duplicates import fingerprint, near_duplicate_groups
from feed_audit.llm.queries import read, vocabulary_path
from feed_audit.llm.repeated_passages import cut_repeats
from feed_audit.llm.storage import stored


def language_id(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, with their language where ``lang`` was null.

    Texts without a letter go, null and empty ones included. So do texts less sure of their
    language than any labelled document, unless their label agrees with what was found. Where
    no document has a label nothing can be learnt, and all texts with a letter stay.
    """
    network = learn(docs)
    if not network.languages:
        return docs.where(r"text rlike '\\p{L}'")
    found = stored(docs.withColumn("_found", identify(docs, network)), "found-languages")
    sure = (F.col("_found.score") >= least_sure(found, "_found")) | (F.col("_found.lang") == F.coalesce("lang", F.lit("")))
    return found.where((F.col("_found.lang") != UNKNOWN) & sure).select(*[
        F.coalesce("lang", "_found.lang").alias(c) if c == "lang" else F.col(c) for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id.

    Rows that repeat it, in id and text, go as well: later stages would take them for copies
    of each other. Documents without an id stay, each text once, if one of them does.
    """
    groups = near_duplicate_groups(docs.select("doc_id", fingerprint("text").alias("fingerprint")))
    # Structs compare null ids as equal, and rows that met by id need no further shuffle to drop repeats.
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.struct("doc_id").alias("_id"))
    kept = docs.withColumns({"_id": F.struct("doc_id"), "_text": F.xxhash64("text", F.length("text"))}).join(first, "_id", "left_semi")
    return kept.dropDuplicates(["_id", "_text"]).select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, without the long passages that occur more than once; other texts stay as they are."""
    cut = cut_repeats(docs)
    text = F.when(F.col("cut.n_removed") > 0, F.col("cut.kept")).otherwise(F.col("doc.text"))
    return cut.select(*[
        text.alias(c) if c == "text" else F.length(text).cast("bigint").alias(c) if c == "n_chars" else F.col("doc")[c].alias(c)
        for c in docs.columns])


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_passages(docs, read(spark, source_dir, "benchmark"), into="_passages")
    return found.where("_passages.n_hit = 0").select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and whether decoding gives its text back."""
    coder = BytePairCoder(spark, vocabulary_path())
    coded = docs.select("doc_id", "lang", "source", "text", coder.encode_and_decode("text").alias("coded"))
    return coded.select(
        "doc_id", "lang", "source", "coded.token_ids", F.size("coded.token_ids").cast("bigint").alias("n_tokens"),
        (F.col("coded.decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES = [
    ("language ID", language_id),
    ("SimHash near-dedup", near_duplicates),
    ("substring dedup", repeated_passages),
    ("benchmark decontamination", decontamination),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tokens of all documents that the stages keep."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.lower().replace(" ", "-"))
    return docs
