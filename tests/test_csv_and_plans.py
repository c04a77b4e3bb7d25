import re

from pyspark.sql import functions as F

from feed_audit.operators import profiling as PF
from feed_audit.plans import pipeline as P
from feed_audit.operators import extract as X
from feed_audit.reports import INVENTORY, SELLOUT
from feed_audit.sources import csv_io, readers
from feed_audit.sources import schemas as S
from datetime import datetime

import pytest

RUN = datetime(2026, 12, 30, 9, 30)


def test_raw_export_round_trip_keeps_odd_labels(spark, scratch):
    rows = [(" 2026/12/01", 1.0, 2.5), ("2026/12/01\t", None, 3.0), ("\n2026/12/02\r\n", 4.0, None),
            ("", 0.0, 0.0), (None, None, None), ('a"b,c', 1.5, -2.25), ("  ", 1e10, 123456789.01),
            (" 2026/12/01", 1.0, 2.5)]
    df = spark.createDataFrame(rows, S.RAW_SELLOUT_CSV)
    csv_io.export_raw_csv(df, f"{scratch}/raw")
    back = [tuple(r) for r in csv_io.scan_raw_csv(spark, f"{scratch}/raw").collect()]
    assert sorted(back, key=repr) == sorted(rows, key=repr)
    with pytest.raises(Exception):
        csv_io.export_raw_csv(df, f"{scratch}/raw")  # an export never replaces an earlier one
    with pytest.raises(readers.SchemaMismatch):
        csv_io.read_csv(spark, f"{scratch}/raw", S.RAW_INVENTORY_CSV)


def test_preview_and_profile(spark):
    rows = [("2026/12/02", 3.0, 1.0), (" 2026/12/01", 1.0, 1.0), (None, 5.0, 5.0), ("2026/12/01", None, 2.0),
            ("2026/12/03", 10.0, 4.0)]
    raw = spark.createDataFrame(rows, S.RAW_SELLOUT_CSV)
    preview = [tuple(r) for r in PF.preview_raw(raw, 3).collect()]
    assert preview == [(1, None, 5.0, 5.0), (2, " 2026/12/01", 1.0, 1.0), (3, "2026/12/01", None, 2.0)]
    totals = {r.daily: (r.scrapper_pos_qty, r.scrapper_pos_sales) for r in PF.raw_daily_totals(raw).collect()}
    assert totals == {"2026/12/01": (1.0, 3.0), "2026/12/02": (3.0, 1.0), "2026/12/03": (10.0, 4.0)}
    prof = {r.measure: r for r in PF.profile_daily_totals(PF.raw_daily_totals(raw)).collect()}
    q = prof["scrapper_pos_qty"]
    assert (q.n, q.min, q.q25, q.q50, q.q75, q.max) == (3, 1.0, 2.0, 3.0, 6.5, 10.0)
    assert q.std == pytest.approx(4.7258, abs=1e-4)


def test_scan_rejects_drifted_schema(spark, scratch):
    spark.createDataFrame([(1, "A")], "sellout_id int, client string").write.parquet(f"{scratch}/sellout_rows.parquet")
    with pytest.raises(readers.SchemaMismatch, match="sellout_id is int"):
        readers.scan_sellout(spark, scratch)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_detector_plan_is_two_shuffles_without_python(spark, sf001):
    src = P.Sources(spark, sf001)
    flagged = P.days_to_rescrape(src, SELLOUT, RUN)
    plan = _plan(flagged)
    assert "Python" not in plan and "ArrowEval" not in plan
    # the feed rows are shuffled twice: for the daily sums and for the series
    # statistics; the other exchanges belong to the small broadcast side
    small_side = _plan(X.runs_of(P.selected_runs(src, RUN), SELLOUT))
    shuffles = len(re.findall(r"Exchange hashpartitioning", plan))
    assert shuffles - len(re.findall(r"Exchange hashpartitioning", small_side)) == 2
    inventory = _plan(P.days_to_rescrape(src, INVENTORY, RUN))
    assert len(re.findall(r"Exchange hashpartitioning", inventory)) == shuffles
    scan = [line for line in plan.splitlines() if "sellout_rows" in line][0]
    assert "product_name" not in scan and "store_code" not in scan
    assert "BroadcastHashJoin" in plan


def test_run_output_is_read_with_pushed_partition_filter(spark, sf0001, scratch):
    result = P.run_report(spark, sf0001, f"{scratch}/wh", f"{scratch}/out", SELLOUT, RUN)
    plan = _plan(result.report)
    assert "PartitionFilters: [isnotnull(execution_id" in plan
    assert result.report.where(F.col("client_id").isNull()).count() == 0


def test_per_client_sources_are_tagged_and_unioned(spark, scratch):
    per_client = "sellout_id long, scrape_id long, daily string, store_code string, sku string, " \
                 "product_name string, pos_qty int, pos_sales decimal(18,2), loaded_at timestamp_ntz"
    spark.createDataFrame([(1, 7, "2026/12/01", None, None, None, 3, None, None)], per_client).write.parquet(f"{scratch}/a")
    spark.createDataFrame([(2, 7, " 2026/12/02", None, None, None, None, None, None)], per_client).write.parquet(f"{scratch}/b")
    spark.createDataFrame([], per_client).write.parquet(f"{scratch}/empty")
    got = readers.scan_clients(spark, {"A": f"{scratch}/a", "B": f"{scratch}/b", "E": f"{scratch}/empty"})
    assert got.columns == ["sellout_id", "client", "scrape_id", "daily", "pos_qty", "pos_sales"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, "A", 7, "2026/12/01", 3, None), (2, "B", 7, " 2026/12/02", None, None)]
    assert readers.scan_clients(spark, {}).count() == 0
