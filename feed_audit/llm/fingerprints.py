"""Document fingerprints with Spark expressions only: weighted SimHash and a radius search.

Each word votes with its weight on the 64 bits of its hash; a fingerprint bit is set if more
than half the weight voted for it. Longer words say more about a text and weigh more. Votes
are summed by Spark's aggregation, two counters to a column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feed_audit.llm.near_duplicates import block_masks

# Bits i and i + 32 of a hash, once it is shifted right by i.
_PAIR = (1 << 32) + 1


def fingerprint_texts(docs: DataFrame, key: list[str], texts: list[str]) -> DataFrame:
    """``key`` columns and, for each column in ``texts``, its 64-bit fingerprint under the same name.

    Equal texts have equal fingerprints. Null texts, and those without words, have zero.
    ``key`` tells rows apart; rows that share it count as one text. Null keys are keys too.
    """
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(t).alias("text")) for k, t in enumerate(texts)])
    rows = docs.select(F.struct(*key).alias("key"), F.explode(kinds).alias("part"))
    words = rows.select("key", "part.kind", F.explode(F.split(F.lower(F.coalesce("part.text", F.lit(""))), r"[ \t\n\x0B\f\r]+")).alias("word"))
    weight = F.when(F.col("word") == "", 0).otherwise(1 + 2 * F.greatest(F.least(F.length("word"), F.lit(12)) - 3, F.lit(0))).cast("bigint")
    votes = words.select("key", "kind", F.xxhash64("word").alias("h"), weight.alias("w"))
    sums = votes.groupBy("key", "kind").agg(
        F.sum("w").alias("all"), *[F.sum(F.shiftright("h", i).bitwiseAND(F.lit(_PAIR)) * F.col("w")).alias(f"v{i}") for i in range(32)])
    bits = []
    for i in range(32):
        low, high = F.col(f"v{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftright(f"v{i}", 32)
        bits += [F.when(2 * low > F.col("all"), F.lit(1 << i)).otherwise(F.lit(0).cast("bigint")),
                 F.when(2 * high > F.col("all"), F.lit((1 << (i + 32)) - (1 << 64 if i == 31 else 0))).otherwise(F.lit(0).cast("bigint"))]
    prints = sums.select("key", "kind", reduce(lambda a, b: a.bitwiseOR(b), bits).alias("fingerprint"))
    wide = prints.groupBy("key").agg(*[F.max(F.when(F.col("kind") == k, F.col("fingerprint"))).alias(t) for k, t in enumerate(texts)])
    return wide.select("key.*", *texts)


def likeness(a: Column, b: Column) -> Column:
    """0 to 1 from the share of differing bits: the cosine that SimHash estimates, not below 0."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * (3.141592653589793 / 64)))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int) -> DataFrame:
    """Distinct (query, fingerprint, bits) for all fingerprints that differ from a query in at most ``radius`` bits.

    Both inputs have a column ``fingerprint``. It is copied into block tables, each of which
    keeps some of the bits; two fingerprints within the radius agree in at least one table,
    and pairs that meet are verified.
    """
    masks = block_masks(prints.count(), radius)

    def tables(df: DataFrame, name: str) -> DataFrame:
        f = F.col("fingerprint")
        parts = F.array(*[F.struct(F.lit(k).alias("table"), f.bitwiseAND(F.lit(m)).alias("block")) for k, m in enumerate(masks)])
        return df.select("fingerprint").where(f.isNotNull()).distinct().select(f.alias(name), F.inline(parts))

    met = tables(queries, "query").join(tables(prints, "fingerprint"), ["table", "block"])
    return met.select("query", "fingerprint", F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint"))).alias("bits")).where(F.col("bits") <= radius).distinct()
