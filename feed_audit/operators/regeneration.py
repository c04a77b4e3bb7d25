"""Newer scrapes replace older ones: which run's rows stand for a source's day.

A source is a client's configuration id. Sites are scraped again when a day looked wrong, so
several runs can hold the same day. The run created last stands for it, if it covers the day
and has a row on it; the rows of all others are superseded. Runs and days decide this, so it is
worked out on one row per run and day, and the feed is only filtered by the result.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feed_audit.functions.expressions import day_label, parse_day
from feed_audit.operators.extract import RUN_KEY
from feed_audit.operators.outliers import days_to_rescrape
from feed_audit.operators.sizing import reduce_to
from feed_audit.operators.totals import daily_totals_from_runs
from feed_audit.reports import ROWS, ReportDefinition


def covered_days() -> tuple[F.Column, F.Column]:
    """(first, last) day that a run of the scrape log covers: its dates in either order, or its start day alone."""
    end = F.coalesce("report_end_date", "report_start_date")
    return F.least("report_start_date", end), F.greatest("report_start_date", end)


def newest_runs(run_days: DataFrame, scrapes: DataFrame) -> DataFrame:
    """(client, scrape_id, _day) of the run that stands for each source and day.

    ``run_days`` has a row for each run and valid day ``_day`` on which the run has rows. Runs
    that the scrape log lacks, and days that a run does not cover, stand for nothing. Of runs
    created at the same time the one with the greatest id wins; their status plays no part.
    """
    first, last = covered_days()
    runs = scrapes.select(*RUN_KEY, "config_report_id", "created_at", first.alias("_first"), last.alias("_last")).distinct()
    held = run_days.select(*RUN_KEY, "_day").distinct().join(runs, RUN_KEY).where(F.col("_day").between(F.col("_first"), F.col("_last")))
    newest = held.groupBy("client", "config_report_id", "_day").agg(F.max(F.struct("created_at", "scrape_id")).alias("run"))
    return newest.select("client", F.col("run.scrape_id").alias("scrape_id"), "_day").distinct()


def regenerate(facts: DataFrame, scrapes: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``facts`` that stand for their source's day, with ``columns`` and ``daily`` as a plain label.

    The feed is read twice: three columns of it to see which runs have which days, then the
    rows to keep. The standing run days are sent to every task if they are few enough.
    """
    day = parse_day("daily")
    days = facts.select(*RUN_KEY, day.alias("_day")).where(F.col("_day").isNotNull()).distinct()
    rows, standing = reduce_to(facts.withColumn("_day", day), newest_runs(days, scrapes), "scrape_id")
    kept = rows.join(standing, [*RUN_KEY, "_day"], "left_semi")
    return kept.select(*[day_label("_day").alias(c) if c == "daily" else F.col(c) for c in columns])


def regeneration_check(per_run: DataFrame, runs: DataFrame, scrapes: DataFrame, report: ReportDefinition) -> DataFrame:
    """Days of ``report`` that are suspicious before newer scrapes replace older ones, after it, or both.

    ``per_run`` holds the sums of the selected runs by day (``run_day_totals`` by client) and
    ``runs`` their providers. One row per client, provider and daily: flagged_before,
    flagged_after, and the day's rows and first measure before and after. A day that is left
    without rows has 0 of both and is not flagged.
    """
    measure = report.kpis[0]
    standing = per_run.join(newest_runs(per_run, scrapes), [*RUN_KEY, "_day"], "left_semi")
    sides = []
    for side, sums in (("before", per_run), ("after", standing)):
        totals = daily_totals_from_runs(sums.join(runs, RUN_KEY), report)
        flags = days_to_rescrape(totals, report).select("client", "provider", "daily", F.lit(True).alias("_flag"))
        sides.append(totals.join(flags, ["client", "provider", "daily"], "left").select(
            "client", "provider", "daily", F.coalesce("_flag", F.lit(False)).alias(f"flagged_{side}"),
            F.col(ROWS).cast("long").alias(f"rows_{side}"), F.col(measure).cast("long").alias(f"qty_{side}")))
    # Every day with rows after has rows before.
    both = sides[0].join(sides[1], ["client", "provider", "daily"], "left").na.fill(False).na.fill(0)
    return both.where("flagged_before or flagged_after").select(
        "client", "provider", "daily", "flagged_before", "flagged_after", "rows_before", "rows_after", "qty_before", "qty_after")


def landed_by(column: str, when: datetime) -> F.Column:
    """Whether a row had landed at ``when``."""
    return F.col(column) <= F.lit(when).cast("timestamp_ntz")
