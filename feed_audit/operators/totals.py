"""Daily totals per series, and row-level views of where those totals come from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feed_audit.functions.expressions import day_label, day_problem, parse_day
from feed_audit.operators.extract import RUN_KEY
from feed_audit.operators.sizing import reduce_to
from feed_audit.reports import ROWS, ReportDefinition

SERIES = ["report_type", "client", "provider"]


def daily_totals(rows: DataFrame, report: ReportDefinition, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum of each business measure and count of rows per (client, provider, valid day).

    ``rows`` are the fact rows of the selected runs with a provider (see
    ``rows_with_provider``), measures in their source types. A day is the stripped
    ``yyyy/MM/dd`` label of a real date; rows with any other label count nowhere.
    Integer and decimal measures are summed exactly and only the total is widened to
    double; a day whose values are all null sums to 0 and still counts its rows.
    Repeated rows all count. Partial sums are taken before the shuffle, so a run that
    holds a large share of all rows sends one partial row per task and key. ``by``
    names extra grouping columns of ``rows`` (such as a run time), kept first.
    """
    day = parse_day("daily")
    sums = [
        F.coalesce(F.sum(src), F.lit(0)).cast("double").alias(dst)
        for src, dst in report.measures
    ]
    return (
        rows.withColumn("_day", day)
        .where(F.col("_day").isNotNull())
        .groupBy(*by, "client", "provider", "_day")
        .agg(*sums, F.count(F.lit(1)).cast("double").alias(ROWS))
        .select(
            *by,
            F.lit(report.report_type).alias("report_type"),
            "client",
            "provider",
            day_label("_day").alias("daily"),
            *report.metrics,
        )
    )


def run_day_totals(rows: DataFrame, report: ReportDefinition, by: tuple[str, ...] = ("client", "provider")) -> DataFrame:
    """Sums and row count per ``by``, valid day and run, in the source types.

    Summing these again per (client, provider, day) gives exactly ``daily_totals``, so
    one pass over the feed serves both the totals and the per-run breakdown. ``rows`` may
    already have the parsed day, as ``_day``.
    """
    dated = rows if "_day" in rows.columns else rows.withColumn("_day", parse_day("daily"))
    return (
        dated.where(F.col("_day").isNotNull())
        .groupBy(*by, "_day", "scrape_id")
        .agg(*[F.sum(src).alias(src) for src, _ in report.measures], F.count(F.lit(1)).alias("n_rows"))
    )


def daily_totals_from_runs(per_run: DataFrame, report: ReportDefinition, by: tuple[str, ...] = ()) -> DataFrame:
    """``daily_totals`` from the per-run sums of ``run_day_totals``; ``by`` as there, kept first."""
    sums = [
        F.coalesce(F.sum(src), F.lit(0)).cast("double").alias(dst)
        for src, dst in report.measures
    ]
    return (
        per_run.groupBy(*by, "client", "provider", "_day")
        .agg(*sums, F.sum("n_rows").cast("double").alias(ROWS))
        .select(
            *by, F.lit(report.report_type).alias("report_type"), "client", "provider",
            day_label("_day").alias("daily"), *report.metrics,
        )
    )


def validate_day_labels(facts: DataFrame, report: ReportDefinition) -> DataFrame:
    """Rows whose day label is missing, blank, malformed or impossible, with the reason.

    Output: source (table name), row_id, client, scrape_id, daily as stored, reason.
    """
    return (
        facts.select(
            F.lit(report.source_table).alias("source"),
            F.col(report.row_id).cast("long").alias("row_id"),
            "client",
            "scrape_id",
            "daily",
            day_problem("daily").alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def repeated_rows(facts: DataFrame, report: ReportDefinition) -> DataFrame:
    """Per run and valid day: its rows, and how many repeat an earlier one.

    ``n_repeats`` counts repeats of store, product and all measures, ``n_same_item`` those of
    store and product alone; nulls are equal. Rows are counted per product before they meet
    per run, so a run with a large share of all rows stays spread over tasks.
    """
    day = ["client", "scrape_id", "_day"]
    item = [*day, "store_code", "sku"]
    rows = facts.withColumn("_day", parse_day("daily")).where(F.col("_day").isNotNull())
    distinct = rows.groupBy(*item, *[src for src, _ in report.measures]).agg(F.count(F.lit(1)).alias("n"))
    items = distinct.groupBy(*item).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"))
    return items.groupBy(*day).agg(
        F.sum("n").alias("n_rows"),
        (F.sum("n") - F.sum("n_distinct")).alias("n_repeats"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_same_item"),
    ).select(F.lit(report.source_table).alias("source"), "client", "scrape_id", day_label("_day").alias("daily"),
             "n_rows", "n_repeats", "n_same_item")


def missing_days(totals: DataFrame, scrapes: DataFrame, config: DataFrame, lo: date, hi: date) -> DataFrame:
    """Days in ``[lo, hi]`` for which a configured source has no daily total.

    ``n_runs`` counts the robot runs that cover the day, whatever their status; 0 means that
    none was sent. A run covers the days between its two dates, in either order, or its start
    day alone while it has no end.
    """
    start = F.col("report_start_date")
    end = F.coalesce("report_end_date", start)
    first, last = F.greatest(F.least(start, end), F.lit(lo)), F.least(F.greatest(start, end), F.lit(hi))
    covered = (
        scrapes.select("client", "config_report_id", first.alias("first"), last.alias("last")).where("first <= last")
        .select("client", "config_report_id", F.explode(F.sequence("first", "last")).alias("_day"))
        .groupBy("client", "config_report_id", "_day").agg(F.count(F.lit(1)).alias("n_runs"))
    )
    days = config.distinct().withColumn("_day", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    return (
        days.withColumn("daily", day_label("_day"))
        .join(totals, [*SERIES, "daily"], "left_anti")
        .join(covered, ["client", "config_report_id", "_day"], "left")
        .select(*SERIES, "daily", F.coalesce("n_runs", F.lit(0)).cast("long").alias("n_runs"))
    )


def scrape_row_counts(facts: DataFrame, attached: DataFrame, report: ReportDefinition) -> DataFrame:
    """Row volume, bad-label count and valid day span of each selected run of ``report``.

    Providers are collapsed, so a run shared by two providers is counted once. A run
    with no rows appears with ``n_rows`` 0. Counts are partial-aggregated per task
    before the shuffle, so a very large run does not skew it.
    """
    runs = (
        attached.where(F.col("report_type") == report.report_type)
        .select(*RUN_KEY, "report_type")
        .distinct()
    )
    day = parse_day("daily")
    scan, run_keys = reduce_to(facts.select(*RUN_KEY, "daily"), runs.select(*RUN_KEY), "scrape_id")
    per_run = (
        scan.join(run_keys, RUN_KEY, "left_semi")
        .groupBy(*RUN_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(day.isNull()).alias("n_bad_day"),
            F.min(day).alias("_first"),
            F.max(day).alias("_last"),
        )
    )
    return runs.join(per_run, RUN_KEY, "left").select(
        "client",
        "scrape_id",
        "report_type",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_bad_day", F.lit(0)).cast("long").alias("n_bad_day"),
        day_label("_first").alias("first_day"),
        day_label("_last").alias("last_day"),
    )


def flagged_day_sources(per_run: DataFrame, flagged: DataFrame, report: ReportDefinition) -> DataFrame:
    """For each flagged day of ``report``, the runs whose rows make up its totals.

    ``per_run`` is ``run_day_totals`` of the selected runs' rows; ``flagged`` holds
    report_type, client, provider and daily. One row per flagged day and contributing
    run with its row count; the counts of one day sum to its ``scrapper_rows``. Both
    sides are small (runs times days), so the feed is not read again.
    """
    keys = (
        flagged.where(F.col("report_type") == report.report_type)
        .select("report_type", "client", "provider", parse_day("daily").alias("_day"))
        .distinct()
    )
    return (
        per_run.join(keys, ["client", "provider", "_day"])
        .select("report_type", "client", "provider", day_label("_day").alias("daily"), "scrape_id",
                F.col("n_rows").cast("long").alias("n_rows"))
    )
