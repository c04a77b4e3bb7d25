"""Compress vectors to short codes: one codebook for each part of a vector, learnt with bounds.

Each part of a vector is coded by its nearest codebook entry, and the codebooks come from
rounds of assigning all parts and moving each entry to the mean of its parts. Most parts keep
their entry from round to round, and bounds prove that without comparing all entries. For each
part the table written by a round holds its own entry, the next ``near`` closest entries in
order, a lower bound on the distance to each of these and all after it, and one outer bound for
the rest. When entries move, the bounds shrink by as much. The distance to the own entry is
worked out anew; where it lies below the first bound nothing else is looked at, else only the
entries whose bounds it reaches, and only where it reaches the outer bound all of them. How
many near entries are kept follows from how many the last round needed.

All components are integers, and so are the distances that decide: bounds are rounded down
and moves up, so ties and near ties are always compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from feed_audit.llm.storage import stored

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
# Near entries kept at first, and the most that a round may keep.
NEAR, MOST_NEAR = 16, 32
# Share of parts whose search should end among the near entries.
COVERED = 0.99
# Vectors worked on at once.
BATCH = 4096


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` with components as integers floor(1024 * x), without rows that have none or odd ones.

    Dropped are null and empty vectors and those that hold a null, a NaN or an infinity.
    """
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & F.coalesce(finite, F.lit(False))).withColumn(vector, whole)


def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every entry; exact, as all values are integers below 2^53."""
    return (x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)


def _root(squares: np.ndarray) -> np.ndarray:
    """Square roots rounded down."""
    out = np.floor(np.sqrt(squares))
    return out - (out * out > squares)


def search_all(x: np.ndarray, book: np.ndarray, near: int) -> tuple[np.ndarray, np.ndarray]:
    """(own entry and the next ``near`` ones, their bounds and the outer bound) for each row."""
    squares = _squares(x, book)
    k = len(book)
    take = min(near + 2, k)
    some = np.argpartition(squares, take - 1, axis=1)[:, :take] if take < k else np.tile(np.arange(k), (len(x), 1))
    # On equal distances the lower entry comes first; the own entry is the lowest of all at that distance.
    own = squares.argmin(1)
    some = np.sort(some, axis=1)
    far = np.take_along_axis(squares, some, 1)
    order = np.argsort(np.where(some == own[:, None], -1.0, far), axis=1, kind="stable")
    some, far = np.take_along_axis(some, order, 1), np.take_along_axis(far, order, 1)
    some[:, 0] = own
    entries = np.repeat(own[:, None], near + 1, 1)
    entries[:, : min(take, near + 1)] = some[:, : near + 1]
    # With fewer entries than asked for, the rest of the list is beyond reach.
    bounds = np.full((len(x), near + 1), float(2**31 - 1))
    bounds[:, : take - 1] = np.minimum(_root(far[:, 1:]), 2**31 - 1)
    return entries, bounds


def search_bounded(x: np.ndarray, book: np.ndarray, moved: np.ndarray, entries: np.ndarray, bounds: np.ndarray, near: int):
    """(entries, bounds, squared distance, how many near entries were needed) after the entries ``moved``."""
    bounds = bounds.copy()
    bounds[:, :-1] -= moved[entries[:, 1:]]
    bounds[:, -1] -= moved.max()
    bounds = np.maximum(np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1], 0)
    own = ((x - book[entries[:, 0]]) ** 2).sum(1)
    needed = (own[:, None] >= bounds * bounds).sum(1)
    width = entries.shape[1] - 1
    some = np.flatnonzero((needed > 0) & (needed <= width))
    if len(some):
        reach = int(needed[some].max())
        who = entries[some, : reach + 1]
        far = ((x[some][:, None, :] - book[who]) ** 2).sum(2)
        order = np.lexsort((who, far), axis=1)
        who, far = np.take_along_axis(who, order, 1), np.take_along_axis(far, order, 1)
        entries[some, : reach + 1] = who
        own[some] = far[:, 0]
        fresh = bounds[some]
        fresh[:, :reach] = np.minimum(_root(far[:, 1:]), 2**31 - 1)
        bounds[some] = np.minimum.accumulate(fresh[:, ::-1], axis=1)[:, ::-1]
    # A shorter list gives its first left-out bound to the rest; a longer one is filled up with it.
    if near <= width:
        entries, bounds = entries[:, : near + 1], bounds[:, : near + 1]
    else:
        entries = np.concatenate([entries, np.repeat(entries[:, :1], near - width, 1)], 1)
        bounds = np.concatenate([bounds, np.repeat(bounds[:, -1:], near - width, 1)], 1)
    lost = np.flatnonzero(needed > width)
    if len(lost):
        entries[lost], bounds[lost] = search_all(x[lost], book, near)
        own[lost] = ((x[lost] - book[entries[lost, 0]]) ** 2).sum(1)
    return entries, bounds, own, needed


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.reshape(-1).astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), flat)


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """(coded rows, codebooks): each kept row's nearest entry for every part of its vector.

    Rows are those of ``whole_vectors``, as a struct ``row`` of their other columns, with
    ``codes`` (the entry for each part, from 0) and ``error`` (squared distance, all parts).
    The codebooks start as the vectors with the smallest keys and have ``rounds`` rounds.
    Entries that no part uses stay. With fewer vectors than entries, each vector is an
    entry. Repeated rows all count; rows without a key are no first entries while others
    are left. All vectors must have one length, which ``parts`` divides, and components
    small enough for exact distances; else an error is raised.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, vector)
    rows = rows.select(F.struct(*[c for c in vectors.columns if c != vector]).alias("row"), F.col(vector).alias("x"))
    low, high, most = rows.agg(F.min(F.size("x")), F.max(F.size("x")), F.max(F.greatest(F.abs(F.array_min("x")), F.abs(F.array_max("x"))))).first()
    if low is None:
        return rows.select("row", F.expr("cast(array() as array<int>)").alias("codes"), F.lit(0).cast("bigint").alias("error")), []
    if low != high or low % parts:
        raise ValueError(f"vectors have {low} to {high} components; all must have the same number, in {parts} equal parts")
    wide = low // parts
    if most * most * 4 * wide >= 2**53:
        raise ValueError("components are too large for exact distances")
    first = rows.orderBy(F.col(f"row.{key}").asc_nulls_last(), "x").limit(entries).select("x").collect()
    books = list(np.array([r.x for r in first], np.float64).reshape(len(first), parts, wide).transpose(1, 0, 2))
    state, moved, near = rows.withColumn("x", F.col("x").cast("array<int>")), None, NEAR
    for step in range(rounds + 1):
        last = step == rounds
        shared = spark.sparkContext.broadcast((books, moved, near))

        def assign(batches: Iterator[pa.RecordBatch], last=last, shared=shared) -> Iterator[pa.RecordBatch]:
            books, moved, near = shared.value
            sums = [np.zeros((len(books[0]), wide + 1)) for _ in books]
            needed = np.zeros(MOST_NEAR + 2, np.int64)
            kind = None
            for whole in batches:
                kind = whole.schema.field("row").type
                for a in range(0, len(whole), BATCH):
                    batch = whole.slice(a, BATCH)
                    x = _matrix(batch.column("x"), np.float64)
                    held = None if moved is None else [_matrix(batch.column(c), np.int64).reshape(len(x), parts, -1) for c in ("entries", "bounds")]
                    lists, limits, error = [], [], np.zeros(len(x))
                    for p, book in enumerate(books):
                        own = x[:, p * wide : (p + 1) * wide]
                        if held is None:
                            who, bound = search_all(own, book, near)
                            far = ((own - book[who[:, 0]]) ** 2).sum(1)
                        else:
                            who, bound, far, need = search_bounded(own, book, moved[p], held[0][:, p], held[1][:, p].astype(np.float64), near)
                            needed += np.bincount(need, minlength=len(needed))
                        error += far
                        lists.append(who[:, :1] if last else who)
                        limits.append(bound)
                        if not last:
                            sums[p] += np.stack([np.bincount(who[:, 0], v, len(book)) for v in (*own.T, np.ones(len(own)))], 1)
                    if last:
                        yield pa.RecordBatch.from_arrays([batch.column("row"), _lists(np.concatenate(lists, 1)), pa.array(error.astype(np.int64))], ["row", "codes", "error"])
                    else:
                        yield pa.RecordBatch.from_arrays(
                            [batch.column("row"), batch.column("x"), _lists(np.concatenate(lists, 1)), _lists(np.concatenate(limits, 1)), pa.nulls(len(x), pa.list_(pa.int64()))],
                            ["row", "x", "entries", "bounds", "sums"])
            if kind is not None and not last:
                # The task's sums follow as a row of their own.
                total = np.concatenate([needed, *(s.astype(np.int64).reshape(-1) for s in sums)])
                empty = pa.nulls(1, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.nulls(1, kind), empty, empty, empty, pa.array([total], pa.list_(pa.int64()))], ["row", "x", "entries", "bounds", "sums"])

        row = StructField("row", rows.schema["row"].dataType)
        if last:
            return state.mapInArrow(assign, StructType([row, StructField("codes", ArrayType(IntegerType())), StructField("error", LongType())])), books
        lists = [StructField(c, ArrayType(IntegerType())) for c in ("x", "entries", "bounds")]
        written = stored(state.mapInArrow(assign, StructType([row, *lists, StructField("sums", ArrayType(LongType()))])), "vector-bounds")
        state = written.where("sums is null").drop("sums")
        places = written.where("sums is not null").select(F.posexplode("sums").alias("place", "n"))
        # As many rows as the codebooks have components.
        total = np.array([r.n for r in places.groupBy("place").agg(F.sum("n").alias("n")).orderBy("place").collect()], np.int64)
        needed, total = total[: MOST_NEAR + 2], total[MOST_NEAR + 2 :].reshape(parts, -1, wide + 1)
        count = total[:, :, wide:]
        fresh = np.where(count > 0, total[:, :, :wide] // np.maximum(count, 1), np.array(books, np.int64))
        moved = [np.ceil(np.sqrt(((new - old) ** 2).sum(1))) for new, old in zip(fresh, books)]
        if needed.any():
            near = min(max(1, int(np.searchsorted(np.cumsum(needed), COVERED * needed.sum()))), MOST_NEAR)
        books = list(fresh.astype(np.float64))
