"""The daily quality run: extract, total, flag, load, reconcile and report.

Everything up to the flagged days is one lazy plan for all clients, providers and
series at once:

    scrape log -> window filter -> join configuration -> broadcast (size-checked) --+
    feed rows (needed columns only) ------------------------------------------- join
        -> partial sums -> shuffle by (client, provider, day) -> final sums
        -> shuffle by series -> exact quartiles, fences, flags, gate -> flagged days

A whole run reads the feed once: it writes the selected runs' rows, with the few columns it
needs, and takes the quarantine, the raw export and the totals from there. Rows are summed per
run and day before they meet providers or, when several mornings are replayed, the mornings
that select their run.

The flagged days are few (at most one row per series and day) and are checkpointed
once, so loading, checking and reporting never re-read the feeds.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feed_audit.functions.expressions import execution_id, parse_day, trailing_window
from feed_audit.operators import extract as X
from feed_audit.operators import outliers as O
from feed_audit.operators import reconcile as R
from feed_audit.operators import star as ST
from feed_audit.operators.sizing import reduce_to
from feed_audit.operators.totals import daily_totals, daily_totals_from_runs, run_day_totals, validate_day_labels
from feed_audit.operators.warehouse import Warehouse, run_concurrently
from feed_audit.reports import INVENTORY, SELLOUT, ReportDefinition
from feed_audit.session import run_clock, written_once
from feed_audit.sources import csv_io
from feed_audit.sources import readers as RD
from feed_audit.sources import schemas as S

LOOKBACK_DAYS = 20


class Sources:
    """The feeds, scrape log, configuration and registries of one source folder.

    Each table is read (and its stored schema checked) once per instance.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._tables: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = RD.read_source(self.spark, self.source_dir, name)
        return self._tables[name]

    def facts(self, report: ReportDefinition) -> DataFrame:
        return self._read(report.source_table)

    def scrape_log(self) -> DataFrame:
        return self._read("scrape_log").select(
            "client", "scrape_id", "config_report_id", "report_start_date", "report_end_date", "status")

    def report_config(self) -> DataFrame:
        return self._read("report_config")

    def registries(self) -> dict[str, DataFrame]:
        return {name: self._read(name) for name in ("client_ids", "provider_ids", "report_ids")}


def selected_runs(src: Sources, run_ts: datetime, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Runs starting or ending in the run's trailing window, with report type and provider."""
    lo, hi = trailing_window(run_ts, lookback_days)
    runs = X.filter_scrapes_in_window(src.scrape_log(), lo, hi)
    # Every configured client is audited; one missing from the client registry then
    # fails at key lookup instead of silently dropping out here.
    return X.attach_provider(runs, src.report_config())


def report_rows(src: Sources, report: ReportDefinition, run_ts: datetime,
                lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Feed rows of the window's runs with their provider, measures in source types."""
    return X.rows_with_provider(src.facts(report), selected_runs(src, run_ts, lookback_days), report)


def report_totals(src: Sources, report: ReportDefinition, run_ts: datetime,
                  lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Daily totals per (client, provider, valid day) of one report type."""
    return daily_totals(report_rows(src, report, run_ts, lookback_days), report)


def days_to_rescrape(src: Sources, report: ReportDefinition, run_ts: datetime,
                     lookback_days: int = LOOKBACK_DAYS, require_kpi_outlier: bool = True) -> DataFrame:
    """Flagged days of one report type: client, provider, daily and the report's totals."""
    totals = report_totals(src, report, run_ts, lookback_days)
    return O.days_to_rescrape(totals, report, require_kpi_outlier=require_kpi_outlier).drop("report_type")


def as_load_rows(flagged: DataFrame, report: ReportDefinition) -> DataFrame:
    """Flagged days of ``report`` with report_type and all four measures (missing ones 0)."""
    return flagged.select(
        F.lit(report.report_type).alias("report_type"), "client", "provider", "daily",
        *[F.col(m) if m in report.metrics else F.lit(0.0).alias(m) for m in S.MEASURES],
    )


def suspicious_days(src: Sources, run_ts: datetime, reports: tuple[ReportDefinition, ...] = (SELLOUT, INVENTORY),
                    lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Flagged days of every report type in one table, each with all four totals."""
    parts = [as_load_rows(days_to_rescrape(src, r, run_ts, lookback_days), r) for r in reports]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def window_rows(src: Sources, report: ReportDefinition, attached: DataFrame) -> DataFrame:
    """The selected runs' feed rows, each once, with the columns a run uses and the parsed day ``_day``.

    The feed is read here, in one pass, and never again: the rows are written to the scratch folder.
    """
    rows = X.semi_join_scrapes(src.facts(report), attached, report)
    return written_once(
        rows.select(report.row_id, *X.RUN_KEY, "daily", *[m for m, _ in report.measures], parse_day("daily").alias("_day")),
        "window-rows")


def totals_of_window(rows: DataFrame, attached: DataFrame, report: ReportDefinition, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily totals per ``by``, client and provider from ``window_rows``."""
    per_run = run_day_totals(rows, report, by=("client",))
    return daily_totals_from_runs(per_run.join(X.runs_of(attached, report, by), X.RUN_KEY), report, by)


def raw_export(rows: DataFrame, attached: DataFrame, report: ReportDefinition, by: tuple[str, ...] = ()) -> DataFrame:
    """Day label and measures of ``window_rows``, one row per provider that the run serves."""
    _, runs = reduce_to(rows, X.runs_of(attached, report, by), "scrape_id")
    return rows.join(runs, X.RUN_KEY).select(
        *by, "daily", *[F.col(s).cast("double").alias(d) for s, d in report.measures])


def load_star_schema(spark: SparkSession, wh: Warehouse, flagged: DataFrame, registries: dict[str, DataFrame],
                     run_ts: datetime, load_facts: bool = True, check_registries: bool = True) -> DataFrame:
    """Load one run's flagged days (with all four measures) into the star schema.

    Missing tables are created, registries are checked to be one to one, then the
    five dimensions get their new keys (existing keys are never updated) and the facts
    are appended last, once per natural key. The execution is recorded even when
    nothing is flagged. ``load_facts=False`` stops after the dimensions, as a run
    interrupted there would. Any error propagates. Returns the flagged days with their
    keys (see ``star.assign_keys``).
    """
    run_ts = run_clock(run_ts)
    if check_registries:
        ST.require_valid_registries(registries)
    wh.create()
    keyed = ST.assign_keys(flagged, registries, run_ts)
    wh.insert_dimensions({
        "daily": ST.dim_daily(keyed),
        "clients": ST.dim_clients(keyed),
        "reports": ST.dim_reports(keyed),
        "providers": ST.dim_providers(keyed),
        "executions": ST.dim_executions(spark, run_ts),
    })
    if load_facts:
        wh.append_facts(ST.fact_indicators(keyed), [execution_id(run_ts)])
    return keyed


@dataclass
class RunResult:
    report: DataFrame | None
    checks: list
    flagged: DataFrame
    execution_id: int
    report_id: int
    raw_csv: str
    results_csv: str | None
    quarantine: str


def run_report(spark: SparkSession, source_dir: str, warehouse_root: str, output_dir: str,
               report: ReportDefinition, run_ts: datetime | str | None = None,
               lookback_days: int = LOOKBACK_DAYS, tolerance: float = 0.2,
               load_facts: bool = True) -> RunResult:
    """One whole quality run of ``report`` at ``run_ts`` (now when not given).

    Each report type has fixed places under ``output_dir``, where a run replaces what the
    run before published (see ``csv_io.publish``): ``<report>/raw_extract.csv`` (daily and
    the measures) and ``<report>/results.csv`` (the sorted results report). Rows with an
    invalid day label go to a new folder in ``<report>/quarantine`` (Parquet). Loads the
    warehouse at ``warehouse_root``, then reconciles the load and raises
    ``LoadCheckFailed`` before any report is written if a check fails. Returns the results report of this
    execution and report type. ``load_facts=False`` stops after the dimensions, as a
    run interrupted there would, leaving the checks and the report to the run that
    resumes it.

    The window's selected runs are checkpointed first (one row per run), then their rows
    are written (see ``window_rows``). The quarantine, the raw export and the flagged days
    are independent jobs on these, submitted together with the registry check and the
    table creation.
    """
    run_ts = run_clock(run_ts)
    exec_id = execution_id(run_ts)
    src = Sources(spark, source_dir)
    registries = src.registries()
    wh = Warehouse(spark, warehouse_root)

    attached = selected_runs(src, run_ts, lookback_days).checkpoint()
    rows = window_rows(src, report, attached)
    places = f"{output_dir.rstrip('/')}/{report.report_type.lower()}"
    quarantine = f"{places}/quarantine/{exec_id}-{uuid.uuid4().hex[:8]}"
    flagged_plan = as_load_rows(
        O.days_to_rescrape(totals_of_window(rows, attached, report), report).drop("report_type"), report)
    found: dict[str, object] = {}

    def flag() -> None:
        found["flagged"] = flagged_plan.checkpoint()

    def export() -> None:
        found["raw_csv"] = csv_io.publish(spark, f"{places}/raw_extract.csv", lambda path: csv_io.export_raw_csv(
            raw_export(rows, attached, report), path, report.raw_export_schema))

    def identify() -> None:
        found["report_id"] = report_id_of(registries, report)

    run_concurrently([
        lambda: validate_day_labels(rows.where("_day is null"), report).write.parquet(quarantine),
        export,
        flag,
        identify,
        lambda: ST.require_valid_registries(registries),
        wh.create,
    ])
    flagged, report_id, raw_csv = found["flagged"], found["report_id"], found["raw_csv"]

    keyed = load_star_schema(spark, wh, flagged, registries, run_ts, load_facts=load_facts,
                             check_registries=False)
    if not load_facts:
        return RunResult(None, [], flagged, exec_id, report_id, raw_csv, None, quarantine)
    checks = R.require_passed(R.reconcile_load(keyed, wh, exec_id, report_id, tolerance))
    result = run_results(wh, exec_id, report_id)
    results_csv = csv_io.publish(spark, f"{places}/results.csv", lambda path: csv_io.export_results_csv(result, path))
    return RunResult(result, checks, flagged, exec_id, report_id, raw_csv, results_csv, quarantine)


def backfill(spark: SparkSession, source_dir: str, warehouse_root: str, report: ReportDefinition,
             run_times: list[datetime | str], lookback_days: int = LOOKBACK_DAYS, tolerance: float = 0.2,
             output_dir: str | None = None) -> Warehouse:
    """Replay the run of ``report`` for several run times into one warehouse.

    Each run keeps its own window and execution id, but the flags of all of them come
    from one pass over the feed: its rows are summed per run and day, each run is tagged
    with the execution ids whose window selects it, and the execution id joins the
    grouping and series keys of these sums.
    The executions are then loaded oldest first, each with its dimensions, facts and
    load checks, exactly as separate runs would load them. With ``output_dir``, each
    run's raw extract, quarantined rows and results report are written there too, in
    folders ``raw_extract.csv``, ``quarantine`` and ``results.csv`` that are new and hold one
    ``execution_id=<id>`` folder per run.
    """
    times = sorted(run_clock(t) for t in run_times)
    src = Sources(spark, source_dir)
    registries = src.registries()
    ST.require_valid_registries(registries)
    tagged = [
        selected_runs(src, ts, lookback_days).withColumn("execution_id", F.lit(execution_id(ts)).cast("long"))
        for ts in times
    ]
    attached = tagged[0]
    for part in tagged[1:]:
        attached = attached.unionByName(part)
    attached = attached.checkpoint()
    by = ("execution_id",)
    rows = window_rows(src, report, attached)
    if output_dir:
        runs = X.runs_of(attached, report, by).drop("provider").distinct()
        run_concurrently([
            lambda: csv_io.write_csv(raw_export(rows, attached, report, by), f"{output_dir}/raw_extract.csv", parts=by),
            lambda: validate_day_labels(rows.where("_day is null"), report).join(runs, X.RUN_KEY)
            .write.partitionBy(*by).parquet(f"{output_dir}/quarantine"),
        ])
    totals = totals_of_window(rows, attached, report, by)
    flagged_all = O.days_to_rescrape(totals, report, by=by).drop("report_type").checkpoint()
    report_id = report_id_of(registries, report)
    wh = Warehouse(spark, warehouse_root)
    for ts in times:
        exec_id = execution_id(ts)
        flagged = as_load_rows(flagged_all.where(F.col("execution_id") == exec_id).drop("execution_id"), report)
        keyed = load_star_schema(spark, wh, flagged, registries, ts, check_registries=False)
        R.require_passed(R.reconcile_load(keyed, wh, exec_id, report_id, tolerance))
        if output_dir:
            csv_io.export_results_csv(run_results(wh, exec_id, report_id), f"{output_dir}/results.csv/execution_id={exec_id}")
    return wh


def run_per_client(spark: SparkSession, source_dir: str, root: str, run_ts: datetime | str | None = None,
                   reports: tuple[ReportDefinition, ...] = (SELLOUT, INVENTORY), lookback_days: int = LOOKBACK_DAYS,
                   tolerance: float = 0.2) -> dict[str, Warehouse]:
    """Load each registered client's flagged days into a warehouse of its own under ``root``.

    A client's folder ``client_id=<id>`` holds its ``warehouse`` and, per report type, the place
    ``<report>/results.csv`` of its results report. Each load is reconciled by itself. Series
    never span clients, so one pass over each feed flags the days of all of them. A flagged
    client that the registry lacks fails the job before anything is loaded. Clients are loaded
    side by side, the report types of one client in order.
    """
    run_ts = run_clock(run_ts)
    src = Sources(spark, source_dir)
    registries = src.registries()
    ST.require_valid_registries(registries)
    flagged = {r: as_load_rows(days_to_rescrape(src, r, run_ts, lookback_days), r).checkpoint() for r in reports}
    for days in flagged.values():
        ST.lookup_names(days, registries["client_ids"], "client", "client_id").collect()
    report_ids = {r: report_id_of(registries, r) for r in reports}
    clients = {c.client: f"{root.rstrip('/')}/client_id={c.client_id}" for c in registries["client_ids"].collect()}
    warehouses = {client: Warehouse(spark, f"{folder}/warehouse") for client, folder in clients.items()}

    def load(client: str) -> None:
        wh = warehouses[client]
        for report, days in flagged.items():
            keyed = load_star_schema(spark, wh, days.where(F.col("client") == client), registries, run_ts, check_registries=False)
            R.require_passed(R.reconcile_load(keyed, wh, execution_id(run_ts), report_ids[report], tolerance))
            result = run_results(wh, execution_id(run_ts), report_ids[report])
            csv_io.publish(spark, f"{clients[client]}/{report.report_type.lower()}/results.csv",
                           lambda path: csv_io.export_results_csv(result, path))

    run_concurrently([partial(load, client) for client in clients])
    return warehouses


def run_results(wh: Warehouse, exec_id: int, report_id: int) -> DataFrame:
    """Results report restricted to one execution and report type."""
    return R.star_report(wh.facts(exec_id, report_id), wh)


def report_id_of(registries: dict[str, DataFrame], report: ReportDefinition) -> int:
    row = registries["report_ids"].where(F.col("report_type") == report.report_type).select("report_id").first()
    if row is None:
        raise KeyError(f"report type {report.report_type} is not in the report registry")
    return int(row[0])
