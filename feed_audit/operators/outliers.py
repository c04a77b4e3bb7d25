"""Interquartile-range fences over each series of daily totals.

A series is (report_type, client, provider). Each tested metric has its own fences:

    upper = Q3 + k * (Q3 - Q1)
    lower = Q1 - k * (Q3 - Q1) if that is above 0, else 1

with exact, linearly interpolated quartiles and k = 3. A day is an outlier in a metric
when its value is strictly below ``lower`` or strictly above ``upper``. Because a
non-positive lower fence becomes 1, totals of 0 or less are always outliers; a lower
fence between 0 and 1 is kept. Fences may cross, making a day both low and high.

A series is reported only when one of its business measures has an outlier on some day
(the KPI gate); its row-count outliers are then reported too, on any day.

All statistics are window aggregates partitioned by series, without ordering, so the
whole detector is one shuffle of the daily totals, whatever the number of series or
metrics. A series holds one row per day, so every window partition is small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feed_audit.reports import ReportDefinition

SERIES = ["report_type", "client", "provider"]
FENCE_K = 3.0


def fence_columns(q1: F.Column, q3: F.Column, k: float = FENCE_K) -> tuple[F.Column, F.Column]:
    """(lower, upper) fences from the quartiles."""
    iqr = q3 - q1
    low = q1 - F.lit(k) * iqr
    return F.when(low > 0, low).otherwise(F.lit(1.0)), q3 + F.lit(k) * iqr


def to_long(totals: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per series, day and metric: (…series, daily, metric, value)."""
    return totals.unpivot(
        [*SERIES, "daily"], list(metrics), "metric", "value"
    ).select(*SERIES, "metric", "daily", F.col("value").cast("double").alias("value"))


def with_fences(long: DataFrame, k: float = FENCE_K) -> DataFrame:
    """Adds n_days, q1, q3, lower and upper of each (series, metric) to every row."""
    w = Window.partitionBy(*SERIES, "metric")
    qs = F.percentile("value", [0.25, 0.75]).over(w)
    out = long.withColumn("_q", qs).withColumn("n_days", F.count(F.lit(1)).over(w))
    out = out.withColumn("q1", F.col("_q")[0]).withColumn("q3", F.col("_q")[1]).drop("_q")
    lower, upper = fence_columns(F.col("q1"), F.col("q3"), k)
    return out.withColumn("lower", lower).withColumn("upper", upper)


def series_quartiles(long: DataFrame) -> DataFrame:
    """Exact Q1 and Q3 of each (series, metric) with its number of days."""
    return long.groupBy(*SERIES, "metric").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile("value", [0.25, 0.75]).alias("_q"),
    ).select(*SERIES, "metric", "n_days", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))


def approx_series_quartiles(long: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate Q1 and Q3 per (series, metric) for very long series.

    ``percentile_approx`` with ``accuracy`` A keeps the rank error within n / A, i.e.
    1% of the series length at A = 100; the default is tighter. These are not fit for
    the fences, which need the exact quartiles.
    """
    return long.groupBy(*SERIES, "metric").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"),
    ).select(
        *SERIES, "metric", "n_days",
        F.col("_q")[0].cast("double").alias("q1_approx"),
        F.col("_q")[1].cast("double").alias("q3_approx"),
    )


def iqr_fences(long: DataFrame, k: float = FENCE_K) -> DataFrame:
    """Per (series, metric): q1, q3, lower, upper and the number of days below and above."""
    fenced = with_fences(long, k)
    return fenced.groupBy(*SERIES, "metric").agg(
        *[F.first(c).alias(c) for c in ("q1", "q3", "lower", "upper")],
        F.count_if(F.col("value") < F.col("lower")).alias("n_low"),
        F.count_if(F.col("value") > F.col("upper")).alias("n_high"),
    )


def metric_outliers(long: DataFrame, k: float = FENCE_K) -> DataFrame:
    """Every (series, metric, day) outside its fences, with which side, before any gate."""
    fenced = with_fences(long, k)
    below, above = F.col("value") < F.col("lower"), F.col("value") > F.col("upper")
    return fenced.where(below | above).select(
        *SERIES, "metric", "daily", "value", below.alias("below"), above.alias("above")
    )


def _any(names) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(n) for n in names])


def _outlier(metric: str, w: Window, k: float) -> F.Column:
    q = F.percentile(metric, [0.25, 0.75]).over(w)
    lower, upper = fence_columns(q[0], q[1], k)
    value = F.col(metric).cast("double")
    return (value < lower) | (value > upper)


def flag_days(totals: DataFrame, report: ReportDefinition, k: float = FENCE_K,
              by: tuple[str, ...] = ()) -> DataFrame:
    """Adds ``out_<metric>`` flags, ``kpi_outlier``, ``rows_outlier`` and ``passes``.

    ``kpi_outlier``/``rows_outlier`` say whether the series has such an outlier on any
    day; ``passes`` is the KPI gate. ``by`` names extra columns that split series
    further, such as the run time when several runs are flagged at once.
    """
    w = Window.partitionBy(*by, *SERIES)
    flagged = totals.select("*", *[_outlier(m, w, k).alias(f"out_{m}") for m in report.metrics])
    kpi = F.bool_or(_any(f"out_{m}" for m in report.kpis)).over(w)
    return flagged.select(
        "*", kpi.alias("kpi_outlier"), F.bool_or(F.col(f"out_{report.metrics[-1]}")).over(w).alias("rows_outlier"),
        kpi.alias("passes"),
    )


def kpi_gate(totals: DataFrame, report: ReportDefinition, k: float = FENCE_K) -> DataFrame:
    """One row per series: whether a business measure and the row count have outliers,
    and whether the series passes the gate."""
    return (
        flag_days(totals, report, k)
        .select(*SERIES, "kpi_outlier", "rows_outlier", "passes")
        .dropDuplicates(SERIES)
    )


def days_to_rescrape(totals: DataFrame, report: ReportDefinition, k: float = FENCE_K,
                     require_kpi_outlier: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Days that are an outlier in at least one metric, in series passing the KPI gate,
    with their totals. ``require_kpi_outlier=False`` drops the gate, so row-count
    outliers alone are reported too. ``by`` as in ``flag_days``; those columns lead
    the output."""
    flagged = flag_days(totals, report, k, by)
    any_day = _any(f"out_{m}" for m in report.metrics)
    keep = any_day & F.col("passes") if require_kpi_outlier else any_day
    return flagged.where(keep).select(*by, *SERIES, "daily", *report.metrics)
