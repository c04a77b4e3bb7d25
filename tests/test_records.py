"""Records that jobs share, what a warehouse makes of them, and exports at fixed places."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feed_audit.operators.warehouse import Warehouse, WarehouseDropped, run_concurrently
from feed_audit.plans import pipeline as P
from feed_audit.reports import SELLOUT
from feed_audit.sources import csv_io
from feed_audit.sources import schemas as S
from feed_audit.sources.records import RecordLog

FACTS = S.schema(*[(n, S.INDICATORS[n].dataType) for n in S.FACT_COLUMNS])


def _facts(spark, run, n, report=1):
    """Made-up facts of one execution, one per provider."""
    return spark.createDataFrame([(run, report, 1, p, 20261201, 1.0, 2.0, 0.0, 3.0) for p in range(n)], FACTS)


def test_writers_that_saw_the_same_records_never_share_a_number(spark, scratch):
    both = threading.Barrier(2)

    def claim(writer):
        met = []

        def decide(seen):
            if not met:  # the first time, both have read the log before either adds to it
                met.append(both.wait(timeout=60))
            return {"writer": str(writer), "value": str(len(seen)), "text": "a b/c,=ü"}

        return RecordLog(spark, f"{scratch}/log").add(decide)

    for round_ in range(6):
        with ThreadPoolExecutor(2) as pool:
            values = [f.result()["value"] for f in [pool.submit(claim, w) for w in range(2)]]
        assert sorted(map(int, values)) == [2 * round_, 2 * round_ + 1]
    seen = RecordLog(spark, f"{scratch}/log").read()
    assert [r["value"] for r in seen] == [str(k) for k in range(12)] and seen[0]["text"] == "a b/c,=ü"


def test_loads_that_start_together_get_ids_of_their_own(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    both, add = threading.Barrier(2), RecordLog.add

    class Together(RecordLog):
        def add(self, decide):
            both.wait(timeout=60)
            return add(self, decide)

    writers = [Warehouse(spark, wh.root) for _ in range(2)]
    for w in writers:
        w.records = Together(spark, w.records.folder)
    run_concurrently([lambda w=w, k=k: w.append_facts(_facts(spark, 5, 4, report=k), [5]) for k, w in enumerate(writers)])
    assert sorted(r.id for r in wh.table("indicators").collect()) == list(range(1, 9))


def test_a_dropped_warehouse_starts_afresh(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.drop()
    assert not wh.exists("daily") and wh.create() == list(S.WAREHOUSE_TABLES) and wh.create() == []
    spark.range(1).write.parquet(f"{wh.root}/notes")
    wh.append_facts(_facts(spark, 7, 3))
    wh.insert_if_absent("clients", spark.createDataFrame([(1, "A")], S.CLIENTS))
    old = wh.state().generation
    wh.drop()
    wh.drop()
    assert not any(map(wh.exists, S.WAREHOUSE_TABLES)) and wh.table("notes").count() == 1
    wh.create()
    with pytest.raises(WarehouseDropped):
        wh.write_load("clients", spark.createDataFrame([(2, "LATE")], S.CLIENTS), old)
    assert wh.latest_run() is None and wh.table("indicators").count() == wh.table("clients").count() == 0
    wh.append_facts(_facts(spark, 6, 2))
    assert sorted(r.id for r in wh.table("indicators").collect()) == [1, 2] and wh.latest_run() == 6


def test_the_latest_execution_reads_no_older_load(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    for run in (1, 3, 2):
        wh.append_facts(_facts(spark, run, run))
    assert wh.latest_run() == 3 and wh.facts().count() == 3
    assert all("execution_id=3" in f for f in wh.facts().inputFiles())
    assert wh.facts(2, report_id=1).count() == 2 and wh.facts(9).count() == 0


def test_compacting_changes_no_row(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    for k in range(3):
        wh.append_facts(_facts(spark, k + 1, k + 2))
        wh.write_load("clients", spark.createDataFrame([(1, f"name {k}"), (10 + k, "own")], S.CLIENTS))
    before = {t: sorted(map(tuple, wh.table(t).collect())) for t in ("indicators", "clients", "daily")}
    for table in before:
        wh.compact(table)
    assert len(wh.state().loads["indicators"]) == len(wh.state().loads["clients"]) == 1
    assert {t: sorted(map(tuple, wh.table(t).collect())) for t in before} == before
    wh.write_load("clients", spark.createDataFrame([(1, "later name")], S.CLIENTS))
    assert sorted(map(tuple, wh.table("clients").collect())) == before["clients"]
    assert wh.facts().count() == 4 and wh.latest_run() == 3


def test_queries_see_their_own_warehouse(spark, scratch):
    first, second = (Warehouse(spark, f"{scratch}/{k}") for k in "ab")
    for k, wh in enumerate((first, second), 1):
        wh.create()
        wh.insert_if_absent("clients", spark.createDataFrame([(i, "X") for i in range(k)], S.CLIENTS))
    asked = [wh.query("WITH c AS (SELECT * FROM clients) SELECT count(*) FROM c", ["n"]) for wh in (first, second)]
    assert [q.first().n for q in asked] == [1, 2]
    assert not spark.catalog.tableExists("clients") and not [t for t in spark.catalog.listTables() if "clients" in t.name]


def test_a_place_shows_the_newest_export_only(spark, scratch):
    place = f"{scratch}/report.csv"
    rows = lambda n: spark.createDataFrame([(k, 1, "2026/12/01", 1.0, 2.0, 0.0, 1.0) for k in range(n)], S.RESULTS_REPORT)
    for n in (9, 2):
        csv_io.publish(spark, place, lambda path: csv_io.export_results_csv(rows(n), path))
    assert [(r.line, r.client_id) for r in csv_io.read_results_csv(spark, place).collect()] == [(1, 0), (2, 1)]

    def broken(path):
        csv_io.export_results_csv(rows(5), path)
        raise OSError("made up: the disk is full")

    with pytest.raises(OSError):
        csv_io.publish(spark, place, broken)
    assert csv_io.read_results_csv(spark, place).count() == 2


def test_a_run_reads_the_feed_once(spark, sf0001, scratch, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    whole = P.Sources.facts

    def counted(self, report):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        rows = whole(self, report)
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(P.Sources, "facts", counted)
    n = spark.read.parquet(f"{sf0001}/sellout_rows.parquet").count()
    run = datetime(2026, 12, 30, 9, 30)
    assert P.run_report(spark, sf0001, f"{scratch}/wh", f"{scratch}/out", SELLOUT, run).report.count() > 0
    assert seen.value == n
    P.backfill(spark, sf0001, f"{scratch}/wh2", SELLOUT, [run, datetime(2026, 12, 29, 9, 30)], output_dir=f"{scratch}/out2")
    assert seen.value == 2 * n
