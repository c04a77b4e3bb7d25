"""How document filters overlap, and what each removes in every order that they can run in.

A document's failures are bits of a mask, so documents fall into at most 2^n cells, and only
the cells' counts leave the cluster's aggregation. A walk in Gray-code order then visits every
set of filters by switching one filter at a time: each cell keeps the number of active filters
that it fails, and the running survivors change only where that number leaves or reaches zero.
With the survivors of every set stored, a step of any order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_STEPS = ("array<struct<filter_order:string,step:int,kept:bigint,removed:bigint,redundant:bigint,"
          "unique_fails:bigint,good_lost:bigint,toxic_lost:bigint,shapley:bigint>>")


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def quality_failures(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with a boolean column for each of five common quality filters, true where it fails.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % of the characters
    are capitals A-Z. D: holds one of ``#$%&*|``. E: a document with a smaller id has the same
    text. A null text is an empty one. A row without an id repeats no other, and repeated rows
    don't repeat each other, as neither has the smaller id.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select("*", words_of(whole).alias("_words"))
    rows = rows.select(
        *docs.columns,
        (F.size("_words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words")).alias("B"),
        (100 * (F.length(whole) - F.length(F.translate(whole, UPPER, ""))) > 3 * F.length(whole)).alias("C"),
        whole.rlike(r"[#$%&*|]").alias("D"),
        F.sha2(whole, 256).alias("_text_id"),
    ).drop(text)
    # One short row for each repeated text. Where one text has very many copies, the join splits them.
    first = rows.groupBy("_text_id").agg(F.min(doc_id).alias("_first"), F.max(doc_id).alias("_last")).where("_first < _last")
    joined = rows.join(first.drop("_last"), "_text_id", "left")
    return joined.withColumn("E", F.coalesce(F.col(doc_id) > F.col("_first"), F.lit(False))).drop("_text_id", "_first")


def survivors(cells: list[Row], n: int) -> list[tuple[int, int, int]]:
    """(documents, good ones, toxic ones) that pass every filter of each set, by the set's bits."""
    active = [0] * len(cells)
    now = [sum(c[k] for c in cells) for k in ("n", "good", "toxic")]
    states = [(0, 0, 0)] * (1 << n)
    states[0] = tuple(now)
    for visit in range(1, 1 << n):
        chosen = visit ^ (visit >> 1)
        switched = chosen ^ ((visit - 1) ^ ((visit - 1) >> 1))
        change = 1 if chosen & switched else -1
        for k, cell in enumerate(cells):
            if cell["mask"] & switched:
                before, active[k] = active[k], active[k] + change
                if not before or not active[k]:
                    now = [a - change * cell[x] for a, x in zip(now, ("n", "good", "toxic"))]
        states[chosen] = tuple(now)
    return states


def order_steps(cells: list[Row], names: str) -> Iterator[tuple]:
    """What each step of each order of the filters does; see ``audit_filters``."""
    n = len(names)
    states = survivors(cells, n)
    fails = [sum(c["n"] for c in cells if c["mask"] >> f & 1) for f in range(n)]
    alone = [sum(c["n"] for c in cells if c["mask"] == 1 << f) for f in range(n)]
    # A filter removes the same after the same set of filters, whatever their order.
    shapley = [sum(
        factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * (states[s][0] - states[s | 1 << f][0])
        for s in range(1 << n) if not s >> f & 1) for f in range(n)]
    for order in permutations(range(n)):
        done = 0
        for step, f in enumerate(order, 1):
            before, after = states[done], states[done | 1 << f]
            removed, good, toxic = (a - b for a, b in zip(before, after))
            yield ("".join(names[k] for k in order), step, after[0], removed, fails[f] - removed, alone[f], good, toxic, shapley[f])
            done |= 1 << f


def audit_filters(rows: DataFrame, names: str, part: str = "part") -> DataFrame:
    """For each part, order of the filters and step: what the step's filter does there.

    ``rows`` has a boolean column for each letter of ``names``, true where that filter fails,
    and booleans ``good`` and ``toxic``; nulls are false. Columns: part, filter_order, step
    (from 1), kept after the step, removed by it, redundant (failing its filter but removed
    before), unique_fails (failing its filter only), good_lost, toxic_lost, and shapley, what
    its filter removes summed over all orders. An empty table gives no rows.
    """
    mask = reduce(lambda a, b: a + b, [F.when(F.col(c), 1 << k).otherwise(0) for k, c in enumerate(names)])
    counts = rows.groupBy(part, mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # At most one entry for each set of failures.
    cells = counts.groupBy(part).agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    steps = F.udf(lambda found: list(order_steps(found, names)), _STEPS)
    return cells.select(part, F.inline(steps("cells")))
