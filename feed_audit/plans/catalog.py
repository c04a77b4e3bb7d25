"""Ready-made jobs over a folder of source tables.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the source tables
as ``<name>.parquet``, and returns a DataFrame. Jobs audit the feeds as of
``AUDIT_RUN_TS`` unless given ``run_ts``. Jobs that need a warehouse or write files
build them in new folders under the session's scratch root (``spark.checkpoint.dir``),
so a job never touches an earlier job's output.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feed_audit.functions.expressions import trailing_window
from feed_audit.operators import extract as X
from feed_audit.operators import outliers as O
from feed_audit.operators import profiling as PF
from feed_audit.operators import reconcile as R
from feed_audit.operators import star as ST
from feed_audit.operators import totals as T
from feed_audit.operators.warehouse import Warehouse, run_concurrently
from feed_audit.plans import pipeline as P
from feed_audit.reports import INVENTORY, SELLOUT, ReportDefinition
from feed_audit.session import fresh_dir, run_clock
from feed_audit.sources import csv_io
from feed_audit.sources import readers as RD
from feed_audit.sources import schemas as S

# Audit instant of the ready-made jobs: the 09:30 morning run closing the December 2026
# feed period. Pass ``run_ts`` to audit any other instant.
AUDIT_RUN_TS = datetime(2026, 12, 30, 9, 30)
# Morning run of the day before, used where a warehouse needs an earlier execution.
PREVIOUS_RUN_TS = datetime(2026, 12, 29, 9, 30)

REPORTS = (SELLOUT, INVENTORY)


def _src(spark: SparkSession, source_dir: str) -> P.Sources:
    return P.Sources(spark, source_dir)


# ---- sources ---------------------------------------------------------------------------

def scan_sellout(spark: SparkSession, source_dir: str) -> DataFrame:
    return RD.scan_sellout(spark, source_dir)


def scan_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return RD.scan_inventory(spark, source_dir)


def scan_scrape_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return RD.scan_scrape_log(spark, source_dir)


def select_report_config(spark: SparkSession, source_dir: str) -> DataFrame:
    """Configuration of every client in the client registry, per report type."""
    src = _src(spark, source_dir)
    return X.select_report_config(src.report_config(), src.registries()["client_ids"])


# ---- extraction ------------------------------------------------------------------------

def filter_scrapes_in_window(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    lo, hi = trailing_window(run_clock(run_ts), P.LOOKBACK_DAYS)
    return X.filter_scrapes_in_window(_src(spark, source_dir).scrape_log(), lo, hi)


def attach_provider(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return P.selected_runs(_src(spark, source_dir), run_clock(run_ts))


def semi_join_scrapes(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Sell-out rows written by a selected sell-out run, each once."""
    src = _src(spark, source_dir)
    rows = X.semi_join_scrapes(src.facts(SELLOUT), P.selected_runs(src, run_clock(run_ts)), SELLOUT)
    return rows.select("sellout_id", "client", "scrape_id")


def _extract(spark: SparkSession, source_dir: str, report: ReportDefinition, run_ts: datetime) -> DataFrame:
    src = _src(spark, source_dir)
    return X.extract(src.facts(report), P.selected_runs(src, run_clock(run_ts)), report)


def extract_sellout(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return _extract(spark, source_dir, SELLOUT, run_ts)


def extract_inventory(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return _extract(spark, source_dir, INVENTORY, run_ts)


def export_raw_csv(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Publish the raw sell-out extract as CSV and read back what is found at its place."""
    place = fresh_dir(spark, "raw-export") + "/raw_sellout.csv"
    extracted = _extract(spark, source_dir, SELLOUT, run_ts)
    csv_io.publish(spark, place, lambda path: csv_io.export_raw_csv(extracted, path, SELLOUT.raw_export_schema))
    return csv_io.scan_raw_csv(spark, place, SELLOUT.raw_export_schema)


def scan_raw_csv(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """The raw sell-out export read back with its declared schema."""
    return export_raw_csv(spark, source_dir, run_ts)


def preview_raw(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return PF.preview_raw(export_raw_csv(spark, source_dir, run_ts))


def raw_daily_totals(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return PF.raw_daily_totals(export_raw_csv(spark, source_dir, run_ts))


def profile_daily_totals(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return PF.profile_daily_totals(raw_daily_totals(spark, source_dir, run_ts))


# ---- totals and flags ------------------------------------------------------------------

def daily_totals_sellout(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return P.report_totals(_src(spark, source_dir), SELLOUT, run_clock(run_ts))


def daily_totals_inventory(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return P.report_totals(_src(spark, source_dir), INVENTORY, run_clock(run_ts))


def long_metrics(spark: SparkSession, source_dir: str, run_ts: datetime) -> DataFrame:
    src = _src(spark, source_dir)
    ts = run_clock(run_ts)
    parts = [O.to_long(P.report_totals(src, r, ts), r.metrics) for r in REPORTS]
    return parts[0].unionByName(parts[1])


def series_quartiles(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return O.series_quartiles(long_metrics(spark, source_dir, run_ts))


def approx_series_quartiles(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return O.approx_series_quartiles(long_metrics(spark, source_dir, run_ts))


def iqr_fences(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return O.iqr_fences(long_metrics(spark, source_dir, run_ts))


def metric_outliers(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return O.metric_outliers(long_metrics(spark, source_dir, run_ts))


def kpi_gate(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    src = _src(spark, source_dir)
    ts = run_clock(run_ts)
    parts = [O.kpi_gate(P.report_totals(src, r, ts), r) for r in REPORTS]
    return parts[0].unionByName(parts[1])


def sellout_days_to_rescrape(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return P.days_to_rescrape(_src(spark, source_dir), SELLOUT, run_clock(run_ts))


def inventory_days_to_rescrape(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return P.days_to_rescrape(_src(spark, source_dir), INVENTORY, run_clock(run_ts))


def suspicious_days(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return P.suspicious_days(_src(spark, source_dir), run_clock(run_ts))


def validate_day_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of both feeds whose day label is unusable, with the reason, written to a new quarantine table."""
    src = _src(spark, source_dir)
    failing = T.validate_day_labels(src.facts(SELLOUT), SELLOUT).unionByName(
        T.validate_day_labels(src.facts(INVENTORY), INVENTORY))
    path = fresh_dir(spark, "quarantine") + "/day_labels"
    failing.write.parquet(path)
    return spark.read.schema(failing.schema).parquet(path)


def source_row_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each scrape and day that repeat an earlier one, which shows pages scraped twice."""
    src = _src(spark, source_dir)
    return T.repeated_rows(src.facts(SELLOUT), SELLOUT).unionByName(T.repeated_rows(src.facts(INVENTORY), INVENTORY))


def missing_days(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Days of the window on which a configured source delivered no row, which no outlier test sees."""
    src = _src(spark, source_dir)
    ts = run_clock(run_ts)
    config = src.report_config().where(F.col("report_type").isin([r.report_type for r in REPORTS]))
    totals = [P.report_totals(src, r, ts).select(*T.SERIES, "daily") for r in REPORTS]
    return T.missing_days(totals[0].union(totals[1]), src.scrape_log(), config, *trailing_window(ts, P.LOOKBACK_DAYS))


def scrape_row_counts(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    src = _src(spark, source_dir)
    attached = P.selected_runs(src, run_clock(run_ts))
    return T.scrape_row_counts(src.facts(SELLOUT), attached, SELLOUT).unionByName(
        T.scrape_row_counts(src.facts(INVENTORY), attached, INVENTORY))


def flagged_day_sources(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Runs behind each flagged day, from one pass over each feed."""
    src = _src(spark, source_dir)
    ts = run_clock(run_ts)
    attached = P.selected_runs(src, ts)
    parts = []
    for r in REPORTS:
        per_run = T.run_day_totals(X.rows_with_provider(src.facts(r), attached, r), r).checkpoint()
        flagged = O.days_to_rescrape(T.daily_totals_from_runs(per_run, r), r)
        parts.append(T.flagged_day_sources(per_run, flagged, r))
    return parts[0].unionByName(parts[1])


# ---- star schema -----------------------------------------------------------------------

def _flagged_and_registries(spark: SparkSession, source_dir: str, run_ts: datetime):
    src = _src(spark, source_dir)
    return P.suspicious_days(src, run_clock(run_ts)), src.registries()


def lookup_client_id(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    flagged, reg = _flagged_and_registries(spark, source_dir, run_ts)
    ST.require_valid_registries(reg)
    return ST.lookup_names(flagged, reg["client_ids"], "client", "client_id")


def lookup_provider_id(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    flagged, reg = _flagged_and_registries(spark, source_dir, run_ts)
    ST.require_valid_registries(reg)
    return ST.lookup_names(flagged, reg["provider_ids"], "provider", "provider_id")


def lookup_report_id(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    flagged, reg = _flagged_and_registries(spark, source_dir, run_ts)
    ST.require_valid_registries(reg)
    return ST.lookup_names(flagged, reg["report_ids"], "report_type", "report_id")


def validate_registries(spark: SparkSession, source_dir: str) -> DataFrame:
    return ST.validate_registries(RD.read_registries(spark, source_dir))


def assign_keys(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    flagged, reg = _flagged_and_registries(spark, source_dir, run_ts)
    ST.require_valid_registries(reg)
    return ST.assign_keys(flagged, reg, run_clock(run_ts))


def dim_daily(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return ST.dim_daily(suspicious_days(spark, source_dir, run_ts))


def dim_reports(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return ST.dim_reports(assign_keys(spark, source_dir, run_ts))


def dim_clients(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return ST.dim_clients(assign_keys(spark, source_dir, run_ts))


def dim_providers(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return ST.dim_providers(assign_keys(spark, source_dir, run_ts))


def fact_indicators(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    return ST.fact_indicators(assign_keys(spark, source_dir, run_ts))


# ---- warehouse ---------------------------------------------------------------------------

def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, "warehouse"))


def run_into(spark: SparkSession, source_dir: str, wh: Warehouse, report: ReportDefinition,
             run_ts: datetime, load_facts: bool = True) -> P.RunResult:
    """One whole run of ``report`` into ``wh``, outputs in a new folder."""
    return P.run_report(spark, source_dir, wh.root, fresh_dir(spark, "runs"), report, run_ts,
                        load_facts=load_facts)


def warehouse_after(spark: SparkSession, source_dir: str, runs: list[tuple[ReportDefinition, datetime]]) -> Warehouse:
    """A new warehouse after the given runs, in order."""
    wh = new_warehouse(spark)
    for report, ts in runs:
        run_into(spark, source_dir, wh, report, ts)
    return wh


def facts_without_id(wh: Warehouse) -> DataFrame:
    return wh.table("indicators").select(*S.FACT_COLUMNS)


def sellout_run(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Whole sell-out run on a new warehouse; the results report of this execution."""
    return run_into(spark, source_dir, new_warehouse(spark), SELLOUT, run_ts).report


def inventory_run(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Whole inventory run on a new warehouse; the results report of this execution."""
    return run_into(spark, source_dir, new_warehouse(spark), INVENTORY, run_ts).report


def sellout_run_quiet_window(spark: SparkSession, source_dir: str,
                             run_ts: datetime = datetime(2027, 3, 1, 9, 30)) -> DataFrame:
    """Sell-out run at an instant whose window selects no scrape run."""
    return sellout_run(spark, source_dir, run_ts)


def load_star_schema(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Both report types' flagged days loaded into a new warehouse; its facts without id."""
    flagged, reg = _flagged_and_registries(spark, source_dir, run_ts)
    wh = new_warehouse(spark)
    P.load_star_schema(spark, wh, flagged.checkpoint(), reg, run_clock(run_ts))
    return facts_without_id(wh)


def results_report(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Stand-alone report after a sell-out and an inventory run in the same minute, also written as CSV."""
    wh = warehouse_after(spark, source_dir, [(SELLOUT, run_ts), (INVENTORY, run_ts)])
    report = R.results_report(wh)
    csv_io.export_results_csv(report, fresh_dir(spark, "results-export") + "/results.csv")
    return report


def export_results_csv(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """The stand-alone report published as CSV, read back from its place with line numbers."""
    place = fresh_dir(spark, "results-export") + "/results.csv"
    wh = warehouse_after(spark, source_dir, [(SELLOUT, run_ts), (INVENTORY, run_ts)])
    csv_io.publish(spark, place, lambda path: csv_io.export_results_csv(R.results_report(wh), path))
    return csv_io.read_results_csv(spark, place)


def published_results(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS,
                      previous_ts: datetime = PREVIOUS_RUN_TS) -> DataFrame:
    """What readers find at each report type's fixed place after two mornings of runs: the newest results only."""
    wh, output = new_warehouse(spark), fresh_dir(spark, "runs")
    for ts in (previous_ts, run_ts):
        for report in REPORTS:
            P.run_report(spark, source_dir, wh.root, output, report, ts)
    found = [
        csv_io.read_results_csv(spark, f"{output}/{r.report_type.lower()}/results.csv")
        .select(F.lit(r.report_type).alias("report_type"), "line", *S.RESULTS_REPORT.names) for r in REPORTS]
    return found[0].unionByName(found[1])


def join_star(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    wh = warehouse_after(spark, source_dir, [(SELLOUT, run_ts), (INVENTORY, run_ts)])
    return R.join_star(wh)


def simultaneous_morning_runs(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Sell-out and inventory runs started together on one empty warehouse; its latest facts with ids and names."""
    wh = new_warehouse(spark)
    run_concurrently([lambda r=r: run_into(spark, source_dir, wh, r, run_ts) for r in REPORTS])
    return R.join_star_with_ids(wh)


def query_warehouse(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Flagged days per client and report type of the latest execution, by SQL on the warehouse."""
    wh = warehouse_after(spark, source_dir, [(SELLOUT, run_ts), (INVENTORY, run_ts)])
    return wh.query(FLAGGED_DAYS_PER_CLIENT_SQL, ["client", "report_type", "flagged_days", "rows"])


# Read-only SQL over the warehouse: flagged days and scraped rows per client and
# report type in the latest execution.
FLAGGED_DAYS_PER_CLIENT_SQL = """
SELECT c.client, r.report_type, COUNT(*) AS flagged_days, SUM(i.scrapper_rows) AS rows
FROM indicators i
JOIN clients c ON c.client_id = i.client_id
JOIN reports r ON r.report_id = i.report_id
WHERE i.execution_id = (SELECT MAX(execution_id) FROM indicators)
GROUP BY c.client, r.report_type
"""


def _three_runs(spark: SparkSession, source_dir: str, run_ts: datetime, previous_ts: datetime) -> Warehouse:
    return warehouse_after(spark, source_dir, [(SELLOUT, previous_ts), (SELLOUT, run_ts), (INVENTORY, run_ts)])


def latest_execution_id(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS,
                        previous_ts: datetime = PREVIOUS_RUN_TS) -> DataFrame:
    return R.latest_execution_id(_three_runs(spark, source_dir, run_ts, previous_ts))


def filter_latest_execution(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS,
                            previous_ts: datetime = PREVIOUS_RUN_TS) -> DataFrame:
    return R.filter_latest_execution(_three_runs(spark, source_dir, run_ts, previous_ts))


def loaded_daily_totals(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS,
                        previous_ts: datetime = PREVIOUS_RUN_TS) -> DataFrame:
    return R.loaded_daily_totals(_three_runs(spark, source_dir, run_ts, previous_ts))


def _sellout_sides(spark: SparkSession, source_dir: str, run_ts: datetime):
    wh = new_warehouse(spark)
    result = run_into(spark, source_dir, wh, SELLOUT, run_ts)
    reg = RD.read_registries(spark, source_dir)
    keyed = ST.assign_keys(result.flagged, reg, run_clock(run_ts))
    return wh, result, keyed


def grand_totals(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    wh, result, keyed = _sellout_sides(spark, source_dir, run_ts)
    loaded = wh.facts(result.execution_id, result.report_id)
    return R.grand_totals(ST.fact_indicators(keyed), loaded)


def reconcile_load(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    wh, result, keyed = _sellout_sides(spark, source_dir, run_ts)
    return R.reconcile_load(keyed, wh, result.execution_id, result.report_id)


def append_facts(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS,
                 previous_ts: datetime = PREVIOUS_RUN_TS) -> DataFrame:
    """Facts of a second day's sell-out run appended twice to the first day's warehouse."""
    wh = warehouse_after(spark, source_dir, [(SELLOUT, previous_ts)])
    src = _src(spark, source_dir)
    reg = src.registries()
    flagged = P.as_load_rows(P.days_to_rescrape(src, SELLOUT, run_clock(run_ts)), SELLOUT).checkpoint()
    facts = ST.fact_indicators(ST.assign_keys(flagged, reg, run_clock(run_ts))).checkpoint()
    wh.append_facts(facts)
    wh.append_facts(facts)
    return wh.table("indicators").select("id", *S.FACT_COLUMNS)


def rerun_same_execution(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """A sell-out run stopped after its dimensions, then run again to the end, twice."""
    wh = new_warehouse(spark)
    run_into(spark, source_dir, wh, SELLOUT, run_ts, load_facts=False)
    run_into(spark, source_dir, wh, SELLOUT, run_ts)
    run_into(spark, source_dir, wh, SELLOUT, run_ts)
    return facts_without_id(wh)


def backfill_daily_runs(spark: SparkSession, source_dir: str, first_day: datetime = datetime(2026, 12, 20, 9, 30),
                        last_day: datetime = AUDIT_RUN_TS) -> DataFrame:
    """The 09:30 sell-out run replayed for each morning from ``first_day`` to ``last_day``."""
    times, ts = [], run_clock(first_day)
    while ts <= run_clock(last_day):
        times.append(ts)
        ts += timedelta(days=1)
    wh = P.backfill(spark, source_dir, fresh_dir(spark, "warehouse"), SELLOUT, times,
                    output_dir=fresh_dir(spark, "runs"))
    return facts_without_id(wh)


def flag_history(spark: SparkSession, source_dir: str, first_day: datetime = datetime(2026, 12, 20, 9, 30),
                 last_day: datetime = AUDIT_RUN_TS) -> DataFrame:
    """How many of the replayed mornings flagged each sell-out day, first and last."""
    times, ts = [], run_clock(first_day)
    while ts <= run_clock(last_day):
        times.append(ts)
        ts += timedelta(days=1)
    return R.flag_history(P.backfill(spark, source_dir, fresh_dir(spark, "warehouse"), SELLOUT, times))


def client_warehouses(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Rows of each table and sums of the facts in every client's own warehouse after both runs."""
    tables = None
    for client, wh in P.run_per_client(spark, source_dir, fresh_dir(spark, "client-warehouses"), run_ts).items():
        for name in S.WAREHOUSE_TABLES:
            measures = [F.col(m) if name == "indicators" else F.lit(0.0).alias(m) for m in S.MEASURES]
            rows = wh.table(name).select(F.lit(client).alias("client"), F.lit(name).alias("table"), *measures)
            tables = rows if tables is None else tables.unionByName(rows)
    names = ["indicators", "daily", "clients", "reports", "providers", "executions"]
    return tables.groupBy("client").agg(
        *[F.count_if(F.col("table") == name).alias(f"n_{name}") for name in names], *[F.sum(m).alias(m) for m in S.MEASURES])


# ---- streams -----------------------------------------------------------------------------

def sellout_totals_stream(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    from feed_audit.streaming import totals_stream as TS

    return TS.run_to_completion(spark, source_dir, SELLOUT, run_clock(run_ts), flags=False)


def inventory_totals_stream(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    from feed_audit.streaming import totals_stream as TS

    return TS.run_to_completion(spark, source_dir, INVENTORY, run_clock(run_ts), flags=False)


def sellout_flags_stream(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    from feed_audit.streaming import totals_stream as TS

    return TS.run_to_completion(spark, source_dir, SELLOUT, run_clock(run_ts), flags=True)

