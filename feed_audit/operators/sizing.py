"""Broadcast a join side only after proving it is small, and narrow the large side to its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side shipped whole to every task. A selected-run row is four short
# columns, so this bound keeps a broadcast under about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000


def key_range(df: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[bool, object, object]:
    """(small, lowest, highest) of ``key`` over ``df``, from one aggregate job.

    ``small`` says whether ``df`` has at most ``max_rows`` rows. The range lets a large
    table be filtered on ``key`` before a join with ``df``; Parquet then skips row
    groups whose statistics fall outside it. It is computed afresh on every call, so a
    source rewritten in place is never judged by an earlier reading.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["n"] <= max_rows, row["lo"], row["hi"]


def reduce_to(big: DataFrame, small_side: DataFrame, key: str, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, DataFrame]:
    """Prepare ``big`` and ``small_side`` for a join that includes ``key``.

    ``big`` gets a range filter on ``key`` taken from ``small_side``, which the scan
    can push down; ``small_side`` is broadcast when its size allows. The join itself
    still decides which rows match, so the filter only removes rows that could not.
    """
    small, lo, hi = key_range(small_side, key, max_rows)
    big = big.where(F.lit(False)) if lo is None else big.where(F.col(key).between(F.lit(lo), F.lit(hi)))
    return big, (F.broadcast(small_side) if small else small_side)
