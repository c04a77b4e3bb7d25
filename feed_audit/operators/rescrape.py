"""What to do about suspicious days: which ranges to scrape again, and what is wrong with them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feed_audit.functions.expressions import day_label, parse_day
from feed_audit.operators.extract import RUN_KEY, runs_of
from feed_audit.operators.outliers import fence_columns
from feed_audit.operators.sizing import reduce_to
from feed_audit.operators.totals import SERIES
from feed_audit.reports import ReportDefinition

SOURCE = ["client", "report_type", "config_report_id"]


def rescrape_orders(suspicious: DataFrame, missing: DataFrame, config: DataFrame) -> DataFrame:
    """Scrape orders: each source's days to scrape again, joined into unbroken ranges.

    ``suspicious`` and ``missing`` name days by report_type, client, provider and daily;
    ``config`` gives the source of each provider. Providers that share a source share its
    orders, where a day counts once; one that is suspicious for some provider counts as
    flagged. Days next to each other belong to one order, whatever the reason. Columns: the
    source, start_date, end_date, n_days, n_flagged, n_missing.
    """
    days = suspicious.select(*SERIES, "daily", F.lit(True).alias("flagged")).union(
        missing.select(*SERIES, "daily", F.lit(False)))
    once = (
        days.join(config.select(*SERIES, "config_report_id").distinct(), SERIES)
        .groupBy(*SOURCE, parse_day("daily").alias("day")).agg(F.bool_or("flagged").alias("flagged"))
    )
    # Within an unbroken range, the day and its position differ by the same date. A source has one row per day.
    position = F.row_number().over(Window.partitionBy(*SOURCE).orderBy("day"))
    return once.withColumn("range", F.date_sub("day", position)).groupBy(*SOURCE, "range").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).alias("n_days"),
        F.count_if("flagged").alias("n_flagged"), F.count_if(~F.col("flagged")).alias("n_missing"),
    ).drop("range")


def flagged_day_evidence(facts: DataFrame, runs: DataFrame, flagged: DataFrame, outliers: DataFrame,
                         report: ReportDefinition) -> DataFrame:
    """Why each flagged day of ``report`` looks wrong, from its own rows.

    ``runs`` are the selected runs with their providers, ``flagged`` the flagged days and
    ``outliers`` the outlying days of each metric. Columns after the day: too_low, too_high
    (some metric is), n_runs and n_rows behind the day, n_empty (rows without a measure),
    n_zero (no measure but zeros), and n_repeats: rows that repeat another row of the day in
    store, product and all measures, whichever run it is from; nulls are equal.

    Only the flagged days' rows are taken from the feed. Equal rows are counted together
    before they meet per day, so neither a hot run nor a hot day gathers in one task.
    """
    measures = [m for m, _ in report.measures]
    day = ["client", "provider", "_day"]
    wanted = flagged.where(F.col("report_type") == report.report_type).select(
        "client", "provider", parse_day("daily").alias("_day")).distinct()
    asked = runs_of(runs, report).join(wanted, ["client", "provider"])
    rows, asked = reduce_to(
        facts.select(*RUN_KEY, "store_code", "sku", *measures, parse_day("daily").alias("_day")), asked, "scrape_id")
    alike = rows.join(asked, [*RUN_KEY, "_day"]).groupBy(*day, "scrape_id", "store_code", "sku", *measures).agg(F.count(F.lit(1)).alias("n"))
    whole = alike.groupBy(*day, "store_code", "sku", *measures).agg(F.sum("n").alias("n"))
    empty = F.coalesce(*measures).isNull()
    zero = ~empty & (F.greatest(*[F.abs(F.coalesce(m, F.lit(0))) for m in measures], F.lit(0)) == 0)
    counts = whole.groupBy(*day).agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(empty, F.col("n"))), F.lit(0)).alias("n_empty"),
        F.coalesce(F.sum(F.when(zero, F.col("n"))), F.lit(0)).alias("n_zero"), F.sum(F.col("n") - 1).alias("n_repeats"))
    n_runs = alike.select(*day, "scrape_id").distinct().groupBy(*day).agg(F.count(F.lit(1)).alias("n_runs"))
    sides = outliers.where(F.col("report_type") == report.report_type).groupBy("client", "provider", parse_day("daily").alias("_day")).agg(
        F.bool_or("below").alias("too_low"), F.bool_or("above").alias("too_high"))
    return counts.join(n_runs, day).join(sides, day).select(
        F.lit(report.report_type).alias("report_type"), "client", "provider", day_label("_day").alias("daily"),
        "too_low", "too_high", "n_runs", "n_rows", "n_empty", "n_zero", "n_repeats")


def oversized_scrape_days(facts: DataFrame, scrapes: DataFrame, config: DataFrame, sizes: DataFrame, report: ReportDefinition) -> DataFrame:
    """Runs of ``report`` that hold more rows for a day than the provider's site can return.

    Sources whose site size is unknown are not judged.
    """
    per_run = (
        facts.select(*RUN_KEY, parse_day("daily").alias("_day")).where(F.col("_day").isNotNull())
        .groupBy(*RUN_KEY, "_day").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    limits = config.where(F.col("report_type") == report.report_type).join(sizes.distinct(), ["client", "report_type", "provider"])
    runs = scrapes.select(*RUN_KEY, "config_report_id").distinct().join(limits, ["client", "config_report_id"])
    return per_run.join(runs, RUN_KEY).where("n_rows > max_daily_rows").select(
        "report_type", "client", "provider", "scrape_id", day_label("_day").alias("daily"), "n_rows", "max_daily_rows").distinct()


def unchecked_rows(facts: DataFrame, scrapes: DataFrame, config: DataFrame, attached: DataFrame, lo: date, hi: date,
                   report: ReportDefinition) -> DataFrame:
    """Rows of ``report`` dated in ``[lo, hi]`` that the daily runs never read, per run and day, and why.

    ``reason`` is 'no run' where the scrape log has no such run, else 'no configuration' where
    no provider is configured for it, else 'not selected': it neither starts nor ends in the window.
    """
    per_run = (
        facts.select(*RUN_KEY, parse_day("daily").alias("_day")).where(F.col("_day").between(F.lit(lo), F.lit(hi)))
        .groupBy(*RUN_KEY, "_day").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    configured = config.where(F.col("report_type") == report.report_type).select("client", "config_report_id", F.lit(True).alias("configured")).distinct()
    known = scrapes.select(*RUN_KEY, "config_report_id").distinct().join(configured, ["client", "config_report_id"], "left").groupBy(*RUN_KEY).agg(
        F.bool_or(F.coalesce("configured", F.lit(False))).alias("configured"))
    reason = F.when(F.col("configured").isNull(), "no run").when(~F.col("configured"), "no configuration").otherwise("not selected")
    left = per_run.join(runs_of(attached, report), RUN_KEY, "left_anti").join(known, RUN_KEY, "left")
    return left.select(
        F.lit(report.report_type).alias("report_type"), "client", "scrape_id", day_label("_day").alias("daily"), "n_rows", reason.alias("reason"))


def suspicious_products(rows: DataFrame, measure: str = "pos_qty") -> DataFrame:
    """Products whose units on a day lie outside the fences over their own days.

    ``rows`` are the selected runs' rows with provider and sku. A product is a provider's sku;
    it has a value for each valid day on which it has a row. Units are summed before the
    shuffle by product, where each product has one row per day.
    """
    units = (
        rows.withColumn("_day", parse_day("daily")).where("_day is not null and sku is not null")
        .groupBy("client", "provider", "sku", "_day").agg(F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias("units"))
    )
    quartiles = F.percentile("units", [0.25, 0.75]).over(Window.partitionBy("client", "provider", "sku"))
    fenced = units.withColumn("_q", quartiles)
    lower, upper = fence_columns(F.col("_q")[0], F.col("_q")[1])
    return fenced.select("client", "provider", "sku", day_label("_day").alias("daily"), "units", lower.alias("lower"), upper.alias("upper")).where(
        "units < lower or units > upper")
