import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feed_audit.operators import reconcile as R
from feed_audit.operators import star as ST
from feed_audit.operators.warehouse import Warehouse, run_concurrently
from feed_audit.plans import catalog as C
from feed_audit.plans import pipeline as P
from feed_audit.reports import SELLOUT
from feed_audit.sources import csv_io
from feed_audit.sources import schemas as S

RUN = datetime(2026, 12, 30, 9, 30)


def _snapshot(wh: Warehouse):
    return {t: sorted(tuple(r) for r in wh.table(t).collect()) for t in S.WAREHOUSE_TABLES}


def test_repeated_run_changes_nothing_and_checks_pass(spark, sf0001, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    first = P.run_report(spark, sf0001, wh.root, f"{scratch}/out", SELLOUT, RUN)
    before = _snapshot(wh)
    assert all(r["passed"] for r in first.checks)
    assert len(before["executions"]) == 1 and before["executions"][0][:2] == (202612300930, "2026/12/30-09:30")
    second = P.run_report(spark, sf0001, wh.root, f"{scratch}/out", SELLOUT, RUN)
    assert _snapshot(wh) == before
    report = [tuple(r) for r in second.report.collect()]
    assert report == sorted(report, key=lambda r: (r[0], r[1], r[2]))
    assert all(r[5] == 0.0 for r in report)  # sell-out facts carry on-hand 0
    back = csv_io.read_results_csv(spark, second.results_csv).collect()
    assert [tuple(r)[1:] for r in back] == report
    assert [r.line for r in back] == list(range(1, len(report) + 1))
    ids = [r.id for r in wh.table("indicators").collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    keys = wh.table("indicators").groupBy(*S.FACT_KEY).count().where("count > 1").count()
    assert keys == 0


def test_quiet_window_records_the_execution_only(spark, sf0001, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    result = P.run_report(spark, sf0001, wh.root, f"{scratch}/out", SELLOUT, datetime(2027, 3, 1, 9, 30))
    snap = _snapshot(wh)
    assert [r[:2] for r in snap["executions"]] == [(202703010930, "2027/03/01-09:30")]
    assert all(not snap[t] for t in ("indicators", "daily", "clients", "reports", "providers"))
    assert result.report.count() == 0
    assert [(r["check"], r["computed"], r["loaded"], r["passed"]) for r in result.checks] == [
        ("pos_qty", 0.0, 0.0, True), ("pos_sales", 0.0, 0.0, True), ("curr_on_hand_qty", 0.0, 0.0, True),
        ("rows", 0.0, 0.0, True), ("days", 0.0, 0.0, True)]
    with open(_one_csv(result.results_csv)) as fh:
        assert fh.read().strip().splitlines() == [",".join(S.RESULTS_REPORT.names)]


def _one_csv(folder: str) -> str:
    import glob

    files = glob.glob(f"{folder.replace('file:', '')}/*.csv")
    assert len(files) == 1
    return files[0]


def test_damaged_load_fails_reconciliation(spark, sf0001, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    result = P.run_report(spark, sf0001, wh.root, f"{scratch}/out", SELLOUT, RUN)
    computed = ST.assign_keys(result.flagged, P.Sources(spark, sf0001).registries(), RUN)
    # made-up damage: a fact for a day that was never computed
    wh.insert_if_absent("daily", spark.createDataFrame([(20270201, "2027/02/01", 2027, 2, 1)], S.DAILY))
    extra = spark.createDataFrame([(202612300930, 1, 1, 1, 20270201, 0.0, 0.0, 0.0, 1.0)],
                                  S.schema(*[(n, S.INDICATORS[n].dataType) for n in S.FACT_COLUMNS]))
    wh.append_facts(extra)
    checks = {r["check"]: r for r in R.reconcile_load(computed, wh, 202612300930, 1).collect()}
    assert checks["days"]["passed"] is False
    assert [r.daily for r in R.unexpected_days(R.loaded_days(wh), result.flagged.select("daily")).collect()] == ["2027/02/01"]
    with pytest.raises(R.LoadCheckFailed):
        R.require_passed(R.reconcile_load(computed, wh, 202612300930, 1))
    # loaded totals 25% above the computed ones fail; the other direction within 20% passes
    scaled = computed.withColumns({m: F.col(m) * 0.8 for m in S.MEASURES})
    bad = {r["check"]: r["passed"] for r in R.reconcile_load(scaled, wh, 202612300930, 1).collect()}
    assert bad["pos_qty"] is False and bad["rows"] is False


def _flagged(spark, client="ARBOLEDA", provider="MERCALIA"):
    return spark.createDataFrame(
        [("SELLOUT", client, provider, "2026/12/14", 10.0, 20.0, 0.0, 3.0)],
        "report_type string, client string, provider string, daily string, scrapper_pos_qty double, "
        "scrapper_pos_sales double, scrapper_curr_on_hand_qty double, scrapper_rows double")


def test_unknown_name_fails_the_load(spark, sf0001, scratch):
    reg = P.Sources(spark, sf0001).registries()
    with pytest.raises(Exception, match="unknown client"):
        P.load_star_schema(spark, Warehouse(spark, f"{scratch}/wh"), _flagged(spark, client="NOT A CLIENT"), reg, RUN)
    with pytest.raises(Exception, match="unknown provider"):
        ST.lookup_names(_flagged(spark, provider="mercalia"), reg["provider_ids"], "provider", "provider_id").collect()


def test_registries_must_be_one_to_one(spark):
    reg = {
        "client_ids": spark.createDataFrame([("A", 1), ("B", 1), ("C", 3), ("C", 4)], S.CLIENT_IDS),
        "provider_ids": spark.createDataFrame([("P", 1)], S.PROVIDER_IDS),
        "report_ids": spark.createDataFrame([("SELLOUT", 1), ("INVENTORY", 2)], S.REPORT_IDS),
    }
    got = sorted(tuple(r) for r in ST.validate_registries(reg).collect())
    assert got == [("client_ids", "A", 1, "id_repeated"), ("client_ids", "B", 1, "id_repeated"),
                   ("client_ids", "C", 3, "name_repeated"), ("client_ids", "C", 4, "name_repeated")]
    with pytest.raises(ST.RegistryError):
        ST.require_valid_registries(reg)


def test_existing_dimension_keys_are_never_updated(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    wh.insert_if_absent("clients", spark.createDataFrame([(1, "OLD NAME"), (99, "RETIRED")], S.CLIENTS))
    wh.insert_if_absent("clients", spark.createDataFrame([(1, "NEW NAME"), (2, "B"), (2, "B")], S.CLIENTS))
    assert sorted(tuple(r) for r in wh.table("clients").collect()) == [(1, "OLD NAME"), (2, "B"), (99, "RETIRED")]


def test_appended_ids_exceed_earlier_ones(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    schema = S.schema(*[(n, S.INDICATORS[n].dataType) for n in S.FACT_COLUMNS])
    first = spark.createDataFrame([(1, 1, c, p, 20261201, 1.0, 1.0, 0.0, 1.0) for c in (1, 2) for p in (1, 2, 3)], schema)
    wh.append_facts(first)
    top = wh.table("indicators").agg(F.max("id")).first()[0]
    second = spark.createDataFrame([(2, 1, c, p, 20261202, 1.0, 1.0, 0.0, 1.0) for c in (1, 2, 3) for p in (1, 2)], schema)
    wh.append_facts(second.union(first))  # the old keys are offered again
    wh.append_facts(second)
    rows = wh.table("indicators").collect()
    assert len(rows) == 12
    new_ids = [r.id for r in rows if r.execution_id == 2]
    assert min(new_ids) > top and len(set(r.id for r in rows)) == 12


def test_overlapping_loads_share_no_key_and_no_id(spark, scratch):
    """Two writers that saw the same warehouse: made-up rows, partly with the same keys."""
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    schema = S.schema(*[(n, S.INDICATORS[n].dataType) for n in S.FACT_COLUMNS])
    facts = [spark.createDataFrame([(1, k, 1, p, 20261201, 1.0, 1.0, 0.0, 1.0) for p in range(5)], schema) for k in (1, 2)]
    names = [spark.createDataFrame([(1, f"name {k}"), (k, f"own {k}")], S.CLIENTS) for k in (2, 3)]
    run_concurrently([*[lambda f=f: wh.append_facts(f) for f in facts], *[lambda n=n: wh.insert_if_absent("clients", n) for n in names]])
    # Both loads of one key in place, as when neither saw the other.
    wh.write_load("clients", names[0])
    rows = wh.table("indicators").collect()
    assert len(rows) == 10 and len({r.id for r in rows}) == 10
    assert sorted(r.client_id for r in wh.table("clients").collect()) == [1, 2, 3]


def test_simultaneous_runs_equal_runs_in_turn(spark, sf0001):
    together = C.simultaneous_morning_runs(spark, sf0001, RUN)
    rows = together.collect()
    assert len({r.id for r in rows}) == len(rows) > 0
    in_turn = C.join_star(spark, sf0001, RUN)
    assert sorted(map(tuple, together.drop("id").collect())) == sorted(map(tuple, in_turn.collect()))


def test_backfill_equals_separate_runs(spark, sf0001, scratch):
    mornings = [datetime(2026, 12, d, 9, 30) for d in (28, 29, 30)]
    batch = P.backfill(spark, sf0001, f"{scratch}/batch", SELLOUT, list(reversed(mornings)), output_dir=f"{scratch}/mornings")
    single = Warehouse(spark, f"{scratch}/single")
    for ts in mornings:
        own = P.run_report(spark, sf0001, single.root, f"{scratch}/out", SELLOUT, ts)
        part = f"execution_id={own.execution_id}"
        for name, path in (("raw_extract.csv", own.raw_csv), ("results.csv", own.results_csv)):
            declared = SELLOUT.raw_export_schema if name == "raw_extract.csv" else S.RESULTS_REPORT
            got, want = csv_io.read_csv(spark, f"{scratch}/mornings/{name}/{part}", declared), csv_io.read_csv(spark, path, declared)
            assert want.count() == got.count() > 0 and want.exceptAll(got).isEmpty()
        bad, want = spark.read.parquet(f"{scratch}/mornings/quarantine/{part}"), spark.read.parquet(own.quarantine)
        assert sorted(r.row_id for r in bad.collect()) == sorted(r.row_id for r in want.collect())
    def facts(wh):
        return sorted(tuple(r) for r in wh.table("indicators").select(*S.FACT_COLUMNS).collect())

    assert facts(batch) == facts(single)
    assert [r.execution_id for r in batch.table("executions").orderBy("execution_id").collect()] == [
        202612280930, 202612290930, 202612300930]
    for table, (_, key, _) in S.WAREHOUSE_TABLES.items():
        assert batch.table(table).groupBy(key).count().where("count > 1").count() == 0
    ids = batch.table("indicators").select("execution_id", "id").collect()
    by_exec = {}
    for r in ids:
        by_exec.setdefault(r.execution_id, []).append(r.id)
    order = sorted(by_exec)
    for older, newer in zip(order, order[1:]):
        assert max(by_exec[older]) < min(by_exec[newer])
    history = R.flag_history(batch).collect()
    assert sum(r.n_executions for r in history) == len(facts(batch))
    assert all(r.first_execution_id <= r.last_execution_id for r in history)


def test_run_with_an_unregistered_flagged_client_fails_without_a_report(spark, sf0001, scratch):
    import glob

    src = f"{scratch}/src"
    for t in ("sellout_rows", "inventory_rows", "scrape_log", "report_config", "provider_ids", "report_ids"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{src}/{t}.parquet")
    flagged = {r.client for r in P.days_to_rescrape(P.Sources(spark, sf0001), SELLOUT, RUN).collect()}
    assert flagged
    spark.read.parquet(f"{sf0001}/client_ids.parquet").where(~F.col("client").isin(sorted(flagged))) \
        .write.parquet(f"{src}/client_ids.parquet")
    with pytest.raises(Exception, match="unknown client"):
        P.run_report(spark, src, f"{scratch}/wh", f"{scratch}/out", SELLOUT, RUN)
    assert glob.glob(f"{scratch}/out/*/results.csv") == []


def test_a_flagged_client_without_an_id_stops_all_client_warehouses(spark, sf0001, scratch):
    """The sample tables with a client registry that lacks one flagged client."""
    for table in os.listdir(sf0001):
        if table != "client_ids.parquet":
            os.symlink(f"{sf0001}/{table}", f"{scratch}/{table}")
    flagged = C.suspicious_days(spark, sf0001).select("client").first()[0]
    registry = spark.read.parquet(f"{sf0001}/client_ids.parquet")
    registry.where(F.col("client") != flagged).write.parquet(f"{scratch}/client_ids.parquet")
    with pytest.raises(Exception, match="unknown client"):
        P.run_per_client(spark, scratch, f"{scratch}/warehouses", C.AUDIT_RUN_TS)
    assert not os.path.exists(f"{scratch}/warehouses")
