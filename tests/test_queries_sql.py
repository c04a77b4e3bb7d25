"""Each ready-made job against its plain-SQL statement, evaluated by DuckDB."""

import pytest

from compare import duck_rows, same_bag
from feed_audit.operators import reconcile as R
from feed_audit.plans import catalog as C
from feed_audit.plans import sql_checks as Q
from feed_audit.reports import INVENTORY, SELLOUT

# Jobs that read the sources only; each builds its own plan.
SOURCE_JOBS = [
    "scan_sellout", "scan_inventory", "scan_scrape_log", "select_report_config", "filter_scrapes_in_window",
    "attach_provider", "semi_join_scrapes", "extract_sellout", "extract_inventory", "export_raw_csv",
    "daily_totals_sellout", "daily_totals_inventory", "series_quartiles", "iqr_fences", "metric_outliers",
    "kpi_gate", "sellout_days_to_rescrape", "inventory_days_to_rescrape", "suspicious_days",
    "validate_day_labels", "scrape_row_counts", "flagged_day_sources", "lookup_client_id",
    "lookup_provider_id", "lookup_report_id", "validate_registries", "assign_keys", "dim_daily", "dim_reports",
    "dim_clients", "dim_providers", "fact_indicators", "raw_daily_totals", "profile_daily_totals", "preview_raw",
    "source_row_dedup_report", "missing_days",
]


def _check(df, sql, source_dir):
    rows = [tuple(r) for r in df.collect()]
    cols, want = duck_rows(source_dir, sql)
    assert list(df.columns) == cols
    ok, diff = same_bag(rows, want)
    assert ok, diff


@pytest.mark.parametrize("name", SOURCE_JOBS)
def test_source_job_matches_sql(spark, sf001, name):
    _check(getattr(C, name)(spark, sf001), Q.BY_QUERY[name], sf001)


@pytest.fixture(scope="module")
def both_runs(spark, sf001):
    """A warehouse after a sell-out and an inventory run in the same minute."""
    wh = C.new_warehouse(spark)
    sell = C.run_into(spark, sf001, wh, SELLOUT, C.AUDIT_RUN_TS)
    inv = C.run_into(spark, sf001, wh, INVENTORY, C.AUDIT_RUN_TS)
    return wh, sell, inv


def test_runs_match_sql(spark, sf001, both_runs):
    wh, sell, inv = both_runs
    _check(sell.report, Q.SELLOUT_RUN, sf001)
    _check(inv.report, Q.INVENTORY_RUN, sf001)


def test_warehouse_readers_match_sql(spark, sf001, both_runs):
    wh, _, _ = both_runs
    _check(R.results_report(wh), Q.RESULTS_REPORT, sf001)
    _check(R.join_star(wh), Q.JOIN_STAR, sf001)
    _check(R.filter_latest_execution(wh), Q.FILTER_LATEST_EXECUTION, sf001)
    _check(R.latest_execution_id(wh), Q.LATEST_EXECUTION_ID, sf001)
    _check(R.loaded_daily_totals(wh), Q.LOADED_DAILY_TOTALS, sf001)
    _check(wh.query(C.FLAGGED_DAYS_PER_CLIENT_SQL, ["client", "report_type", "flagged_days", "rows"]),
           Q.QUERY_WAREHOUSE, sf001)


def test_warehouse_rejects_writing_sql(spark, both_runs):
    wh, _, _ = both_runs
    for statement in ["INSERT INTO clients VALUES (5, 'X')", "WITH x AS (SELECT 1) INSERT INTO clients SELECT * FROM x",
                      "SELECT 1; DROP TABLE clients"]:
        with pytest.raises(ValueError):
            wh.query(statement)
    assert wh.query("SELECT 'drop' AS word FROM clients LIMIT 1").columns == ["word"]


@pytest.mark.parametrize("name", ["sellout_totals_stream", "sellout_flags_stream"])
def test_streams_end_equal_to_batch(spark, sf001, name):
    _check(getattr(C, name)(spark, sf001), Q.BY_QUERY[name], sf001)


def test_fixed_places_show_the_newest_results_only(spark, sf001):
    _check(C.published_results(spark, sf001), Q.PUBLISHED_RESULTS, sf001)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_each_client_has_a_warehouse_of_its_own(request, spark, folder):
    source_dir = request.getfixturevalue(folder)
    _check(C.client_warehouses(spark, source_dir), Q.CLIENT_WAREHOUSES, source_dir)


ODD_JOBS = ["filter_scrapes_in_window", "extract_sellout", "daily_totals_sellout", "daily_totals_inventory",
            "iqr_fences", "suspicious_days", "validate_day_labels", "scrape_row_counts", "assign_keys",
            "source_row_dedup_report"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_odd_rows_match_sql(spark, odd, name):
    _check(getattr(C, name)(spark, odd), Q.BY_QUERY[name], odd)
