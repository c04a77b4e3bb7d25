import glob
import os
import shutil

import pytest
from compare import same_bag
from feed_audit.operators.outliers import days_to_rescrape
from feed_audit.plans import pipeline as P
from feed_audit.reports import INVENTORY, SELLOUT
from feed_audit.streaming import totals_stream as TS
from datetime import datetime

RUN = datetime(2026, 12, 30, 9, 30)


def _parts(spark, source_dir, report, scratch, n=4):
    staged = f"{scratch}/staged"
    spark.read.parquet(f"{source_dir}/{report.source_table}.parquet").repartition(n).write.parquet(staged)
    return sorted(glob.glob(f"{staged}/part-*.parquet"))


def _drop(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def _run(spark, landing, src, report, base, flags=False):
    q = TS.start(spark, landing, src, report, RUN, f"{base}/result", f"{base}/checkpoint", flags=flags,
                 max_files_per_trigger=1)
    q.awaitTermination()
    schema = TS.flags_schema(report) if flags else TS.totals_schema(report)
    return [tuple(r) for r in TS.latest(spark, f"{base}/result", schema).collect()]


def test_totals_survive_restarts_and_late_files(spark, sf0001, scratch):
    src = P.Sources(spark, sf0001)
    files = _parts(spark, sf0001, SELLOUT, scratch)
    landing, base = f"{scratch}/landing", f"{scratch}/stream"
    batch_all = [tuple(r) for r in P.report_totals(src, SELLOUT, RUN).collect()]

    _drop(files[:2], landing)
    partial = _run(spark, landing, src, SELLOUT, base)
    _drop(files[2:], landing)  # the later files carry rows of days already totalled
    full = _run(spark, landing, src, SELLOUT, base)
    again = _run(spark, landing, src, SELLOUT, base)  # restart with nothing new

    assert partial != full
    ok, diff = same_bag(full, batch_all)
    assert ok, diff
    assert again == full


def test_flags_stream_ends_at_the_batch_flags(spark, sf0001, scratch):
    src = P.Sources(spark, sf0001)
    files = _parts(spark, sf0001, SELLOUT, scratch, n=3)
    landing, base = f"{scratch}/landing", f"{scratch}/stream"
    _drop(files[:1], landing)
    _run(spark, landing, src, SELLOUT, base, flags=True)
    _drop(files[1:], landing)
    final = _run(spark, landing, src, SELLOUT, base, flags=True)
    want = [tuple(r) for r in days_to_rescrape(P.report_totals(src, SELLOUT, RUN), SELLOUT).drop("report_type").collect()]
    ok, diff = same_bag(final, want)
    assert ok, diff


def test_inventory_stream_before_any_file_is_empty(spark, sf0001, scratch):
    assert TS.latest(spark, f"{scratch}/nothing", TS.totals_schema(INVENTORY)).count() == 0


@pytest.mark.parametrize("report", [SELLOUT, INVENTORY])
def test_tables_as_files_and_as_folders_give_the_batch_totals(spark, sf0001, scratch, report):
    want = [tuple(r) for r in P.report_totals(P.Sources(spark, sf0001), report, RUN).collect()]
    os.makedirs(f"{scratch}/tables")
    for table in ("sellout_rows", "inventory_rows", "scrape_log", "report_config", "client_ids", "provider_ids", "report_ids"):
        if table != report.source_table:
            shutil.copy(f"{sf0001}/{table}.parquet", f"{scratch}/tables")
    spark.read.parquet(f"{sf0001}/{report.source_table}.parquet").repartition(2).write.parquet(f"{scratch}/tables/{report.source_table}.parquet")
    for source in (sf0001, f"{scratch}/tables"):
        got = [tuple(r) for r in TS.run_to_completion(spark, source, report, RUN).collect()]
        ok, diff = same_bag(got, want)
        assert want and ok, diff
