"""Ready-made jobs over a folder of tables: each takes (spark, source_dir) and returns one row per document or page."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feed_audit.llm.bpe import BytePairCoder
from feed_audit.llm.decontamination import find_passages
from feed_audit.llm.filter_audit import audit_filters, quality_failures
from feed_audit.llm.language import identify, train, training_words
from feed_audit.llm.licences import find_licences
from feed_audit.llm.near_duplicates import fingerprint, near_duplicate_groups
from feed_audit.llm.packing import WordTokenizer, pack
from feed_audit.llm.repeated_passages import cut_repeats
from feed_audit.llm.storage import stored
from feed_audit.llm.url_rules import UNWANTED_SITES, judge_urls, rule_table, site_rule, word_rule
from feed_audit.llm.vector_codes import compress


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names, by default the byte-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    coder = BytePairCoder(spark, vocabulary_path())
    docs = read(spark, source_dir, "documents").select("doc_id", coder.encode_and_decode("text").alias("coded"))
    return docs.select(
        "doc_id",
        F.size("coded.token_ids").cast("bigint").alias("n_tokens"),
        digest(F.array_join(F.col("coded.token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
        digest(F.col("coded.decoded")).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that repeat ten consecutive words of a benchmark item, and which items."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "passages.n_words",
        "passages.n_hit",
        F.size("passages.items").cast("bigint").alias("n_items"),
        digest(F.array_join(F.array_sort(F.col("passages.items").cast("array<string>")), ",")).alias("items_sha256"),
        (F.col("passages.n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash of each document and the smallest doc_id of its group of near-duplicates."""
    docs = read(spark, source_dir, "documents").select("doc_id", fingerprint("text").alias("fingerprint"))
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's site may be used: by the longest site rule, else by words in its host name."""
    rules = rule_table(spark, [
        site_rule("block", "net", "/"),
        site_rule("allow", "example.net", "/en/"),
        site_rule("block", "example.com", "/de/"),
        site_rule("allow", "org", "/fr/"),
        *map(word_rule, UNWANTED_SITES),
    ])
    judged = judge_urls(read(spark, source_dir, "pages").select("page_id", "url"), rules)
    return judged.select(
        "page.page_id", "host", "path",
        F.when(F.col("rank") == 1, F.col("rule")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 35-word windows that occur more than once."""
    cut = cut_repeats(read(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc.doc_id", "cut.n_words", "cut.n_removed", digest(F.col("cut.kept")).alias("kept_sha256"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the documents is held out from learning."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    network = train(training_words(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), identify(docs, network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices of each document: family, probability, likeness to known notices, and the paragraph."""
    return find_licences(read(spark, source_dir, "documents").select("doc_id", "text"))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens, with a checksum of each piece."""
    with open(vocabulary_path("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = WordTokenizer(file.read(), end=2)
    pieces = pack(read(spark, source_dir, "documents").select("doc_id", "text"), tokenizer)
    return pieces.select(
        "doc.doc_id", "start", F.col("n_tokens").alias("length"), F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five quality filters removes per language, at every step of every order they can run in."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    labels = read(spark, source_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    return audit_filters(quality_failures(docs).join(labels, "doc_id", "left"), "ABCDE")


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte code of each vector, its coding error, and the error summed over all vectors with its label."""
    coded, books = compress(read(spark, source_dir, "embeddings").select("vec_id", "embedding", "label"))
    coded = stored(coded.select("row.*", "codes", "error"), "vector-codes")
    numbers = ",".join(str(int(x)) for book in books for entry in book for x in entry)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
