"""Exploring a raw export away from the source databases: preview, daily sums, profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feed_audit.functions.expressions import day_label, parse_day


def preview_raw(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a repeatable order: every column ascending, nulls first.

    Text compares by code point, so labels with leading white space sort before digits.
    ``orderBy(...).limit(n)`` is planned as a per-task top-n, so no task sorts the
    whole export.
    """
    cols = raw.columns
    top = raw.orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(n)
    order = Window.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
    return top.select(F.row_number().over(order).cast("int").alias("position"), *cols)


def raw_daily_totals(raw: DataFrame, measures: Sequence[str] = ("scrapper_pos_qty", "scrapper_pos_sales")) -> DataFrame:
    """Per valid day, the sums of each measure over every raw row, 0 when all are null.

    Days are stripped ``yyyy/MM/dd`` labels of real dates; other rows count nowhere.
    """
    return (
        raw.withColumn("_day", parse_day("daily"))
        .where(F.col("_day").isNotNull())
        .groupBy("_day")
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).cast("double").alias(m) for m in measures])
        .select(day_label("_day").alias("daily"), *measures)
    )


def profile_daily_totals(totals: DataFrame, measures: Sequence[str] = ("scrapper_pos_qty", "scrapper_pos_sales")) -> DataFrame:
    """Per measure: n, mean, sample standard deviation, min, exact quartiles and max.

    Quartiles interpolate linearly between order statistics (``percentile``), unlike
    ``DataFrame.summary`` which picks approximate order statistics.
    """
    long = totals.unpivot(["daily"], list(measures), "measure", "value")
    return long.groupBy("measure").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("value").alias("max"),
    ).select(
        "measure", "n", "mean", "std", "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max",
    )
