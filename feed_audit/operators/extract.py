"""Selecting the window's scrape runs and the feed rows they wrote.

The scrape log is small and is filtered first; the large fact table is then reduced by
one join on (client, scrape_id), never by its own day label: a run selected by its
start or end date brings every row it wrote.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feed_audit.operators.sizing import reduce_to
from feed_audit.reports import ReportDefinition

RUN_KEY = ["client", "scrape_id"]


def select_report_config(config: DataFrame, clients: DataFrame | None = None, report_type: str | None = None) -> DataFrame:
    """Providers and configuration ids of the listed clients, per report type.

    ``clients`` holds a ``client`` column (for example the client registry); names
    compare exactly. ``None`` lists every configured client.
    """
    out = config
    if report_type is not None:
        out = out.where(F.col("report_type") == report_type)
    if clients is not None:
        out = out.join(clients.select("client"), "client", "left_semi")
    return out.select("report_type", "client", "provider", "config_report_id").distinct()


def filter_scrapes_in_window(scrapes: DataFrame, lo: date, hi: date) -> DataFrame:
    """Runs whose start or whose end date lies in ``[lo, hi]``, dates as stored.

    A null date fails its test and swapped start/end dates are not reordered, so a run
    that starts before and ends after the window is not selected. Status is ignored.
    """
    lo_c, hi_c = F.lit(lo), F.lit(hi)
    start, end = F.col("report_start_date"), F.col("report_end_date")
    return (
        scrapes.where(start.between(lo_c, hi_c) | end.between(lo_c, hi_c))
        .select("client", "scrape_id", "config_report_id", "report_start_date", "report_end_date")
        .distinct()
    )


def attach_provider(runs: DataFrame, config: DataFrame) -> DataFrame:
    """Each selected run with the report type and provider of its configuration id.

    Ids are matched within one client. A config id shared by two providers gives a row
    for each; a run whose config id is not configured drops out.
    """
    return (
        runs.select("client", "scrape_id", "config_report_id")
        .join(config.select("client", "config_report_id", "report_type", "provider"), ["client", "config_report_id"])
        .select("client", "scrape_id", "report_type", "provider", "config_report_id")
        .distinct()
    )


def runs_of(attached: DataFrame, report: ReportDefinition, by: tuple[str, ...] = ()) -> DataFrame:
    """(client, scrape_id, provider) of the runs that write ``report``'s feed, once each
    (per value of the extra columns ``by``, when given)."""
    return (
        attached.where(F.col("report_type") == report.report_type)
        .select(*by, "client", "scrape_id", "provider")
        .distinct()
    )


def semi_join_scrapes(facts: DataFrame, attached: DataFrame, report: ReportDefinition) -> DataFrame:
    """Fact rows written by a selected run of ``report``, each once however many providers claim it."""
    runs = runs_of(attached, report).select(*RUN_KEY).distinct()
    facts, runs = reduce_to(facts, runs, "scrape_id")
    return facts.join(runs, RUN_KEY, "left_semi")


def rows_with_provider(facts: DataFrame, attached: DataFrame, report: ReportDefinition,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of the selected runs, one copy per provider serving the run.

    Measures keep their source types so that daily sums stay exact. The selected runs
    are a bounded lookup (one row per run in the window) and are broadcast after a
    size check, so the large side is never shuffled for this join and a run holding a
    large share of all rows causes no skew here. The scan is first limited to the
    selected runs' id range, so files clustered by run skip other runs' row groups.
    With ``by`` (columns of ``attached`` such as a run time), a row appears once per
    value whose selection includes its run.
    """
    measures = [src for src, _ in report.measures]
    cols = [report.row_id, *RUN_KEY, "daily", *measures]
    facts, runs = reduce_to(facts.select(*cols), runs_of(attached, report, by), "scrape_id")
    return facts.join(runs, RUN_KEY)


def extract(facts: DataFrame, attached: DataFrame, report: ReportDefinition) -> DataFrame:
    """Raw rows of the window's runs, tagged with client and provider, measures renamed to
    ``scrapper_*`` and widened to double; day labels and nulls as stored."""
    rows = rows_with_provider(facts, attached, report)
    return rows.select(
        report.row_id, "client", "provider", "scrape_id", "daily",
        *[F.col(src).cast("double").alias(dst) for src, dst in report.measures],
    )
