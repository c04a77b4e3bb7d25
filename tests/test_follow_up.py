"""The follow-up jobs against plain SQL on the sample data, and their rules on small made-up rows."""

from datetime import date, datetime

import pytest

from compare import duck_rows, same_bag
from feed_audit.operators import regeneration as G
from feed_audit.operators import rescrape as C
from feed_audit.plans import follow_up as U
from feed_audit.plans import follow_up_sql as Q
from feed_audit.reports import SELLOUT
from feed_audit.sources import schemas as S

JOBS = ["rescrape_orders", "flagged_day_evidence", "regenerated_sellout", "regeneration_check", "oversized_scrape_days",
        "unchecked_rows", "suspicious_products", "bi_release", "warning_timeliness"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(request, spark, sf001, odd, name, folder):
    source = sf001 if folder == "sf0.01" else odd
    got = getattr(U, name)(spark, source)
    cols, want = duck_rows(source, getattr(Q, name.upper()))
    assert got.columns == cols and want
    ok, diff = same_bag([tuple(r) for r in got.collect()], want)
    assert ok, diff


def test_orders_join_neighbouring_days(spark):
    """Made-up days of two providers that share a source, across a year's end, and of another source."""
    day = "report_type string, client string, provider string, daily string"
    suspicious = spark.createDataFrame([("SELLOUT", "A", "P", d) for d in ("2026/12/30", "2027/01/01", "2026/12/10")]
                                       + [("SELLOUT", "A", "Q", "2026/12/30"), ("INVENTORY", "A", "P", "2026/12/11")], day)
    missing = spark.createDataFrame([("SELLOUT", "A", "Q", "2026/12/31"), ("SELLOUT", "A", "Q", "2026/12/12")], day)
    config = spark.createDataFrame([("A", "SELLOUT", "P", 1), ("A", "SELLOUT", "Q", 1), ("A", "INVENTORY", "P", 2)], S.REPORT_CONFIG)
    got = {tuple(r) for r in C.rescrape_orders(suspicious, missing, config).collect()}
    assert got == {
        ("A", "SELLOUT", 1, date(2026, 12, 30), date(2027, 1, 1), 3, 2, 1),
        ("A", "SELLOUT", 1, date(2026, 12, 10), date(2026, 12, 10), 1, 1, 0),
        ("A", "SELLOUT", 1, date(2026, 12, 12), date(2026, 12, 12), 1, 0, 1),
        ("A", "INVENTORY", 2, date(2026, 12, 11), date(2026, 12, 11), 1, 1, 0),
    }


def _row(k, run, daily, sku="1", qty=1):
    return (k, "A", run, daily, "store", sku, None, qty, None, None)


def test_the_newest_covering_run_with_rows_stands(spark):
    """Made-up runs of one source: swapped dates, no end date, a tie, and one that brought no row for the day."""
    at = lambda h: datetime(2026, 12, 9, h)
    runs = [(1, "A", 7, date(2026, 12, 5), date(2026, 12, 1), at(1), "success"),
            (2, "A", 7, date(2026, 12, 3), None, at(2), "failed"),
            (3, "A", 7, date(2026, 12, 2), date(2026, 12, 2), at(3), "success"),
            (4, "A", 7, date(2026, 12, 2), date(2026, 12, 2), at(3), "success"),
            (5, "A", 7, date(2026, 12, 1), date(2026, 12, 5), at(9), "success"),
            (6, "A", 8, date(2026, 12, 1), date(2026, 12, 5), at(1), "success")]
    rows = [_row(1, 1, "2026/12/01"), _row(2, 1, "2026/12/02"), _row(3, 1, "2026/12/03"), _row(4, 1, "2026/12/04"),
            _row(5, 2, " 2026/12/03\n"), _row(6, 2, "2026/12/03"), _row(7, 2, "2026/12/04"), _row(8, 3, "2026/12/02"),
            _row(9, 4, "2026/12/02"), _row(10, 6, "2026/12/02"), _row(11, 5, "N/A"), _row(12, 99, "2026/12/01"), _row(13, 5, None)]
    kept = G.regenerate(spark.createDataFrame(rows, S.SELLOUT_ROWS), spark.createDataFrame(runs, S.SCRAPE_LOG), S.SELLOUT_ROWS.names)
    assert {r.sellout_id: r.daily for r in kept.collect()} == {
        1: "2026/12/01", 4: "2026/12/04", 5: "2026/12/03", 6: "2026/12/03", 9: "2026/12/02", 10: "2026/12/02"}


def test_evidence_counts_repeats_across_runs(spark):
    """Made-up rows of one flagged day from two runs, and of a day that is not flagged."""
    rows = [_row(1, 1, "2026/12/01"), _row(2, 2, "2026/12/01"), _row(3, 2, "2026/12/01"), _row(4, 1, "2026/12/01", None),
            _row(5, 2, "2026/12/01", None), _row(6, 1, "2026/12/01", "2", 0), _row(7, 1, "2026/12/01", "3", None), _row(8, 1, "2026/12/02")]
    runs = spark.createDataFrame([("A", k, "SELLOUT", "P", 7) for k in (1, 2)],
                                 "client string, scrape_id long, report_type string, provider string, config_report_id int")
    day = "report_type string, client string, provider string, daily string"
    flagged = spark.createDataFrame([("SELLOUT", "A", "P", "2026/12/01")], day)
    outliers = spark.createDataFrame([("SELLOUT", "A", "P", "2026/12/01", b, not b) for b in (True, False)], day + ", below boolean, above boolean")
    got = C.flagged_day_evidence(spark.createDataFrame(rows, S.SELLOUT_ROWS), runs, flagged, outliers, SELLOUT).collect()
    assert [tuple(r) for r in got] == [("SELLOUT", "A", "P", "2026/12/01", True, True, 2, 7, 1, 1, 3)]
