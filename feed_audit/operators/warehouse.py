"""The results warehouse: six Parquet tables under one root folder.

Tables are folders readable by any Spark job (``<root>/<table>``), with declared schemas. Each
load writes a folder of its own inside the table (``load=<name>``), and only then a record of
it under ``<root>/_records``. Readers take what the records name: never a load that is
unfinished or retired, and for one execution only the loads that hold it, however long the
history is. The records also hand out fact ids and tell a warehouse that was dropped and
started anew from the one before.

Parquet has no keys: an anti-join before each append skips keys that are loaded, and readers
keep the first load's row where two overlapping runs wrote the same key.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feed_audit.sources import schemas as S
from feed_audit.sources.records import Record, RecordLog


class WarehouseDropped(RuntimeError):
    """The warehouse was dropped while a load was under way; nothing of the load shows."""


@dataclass
class State:
    """What the records say: the number of this warehouse since the first drop (0: there is none now),
    its loads per table, oldest first, and the highest fact id handed out."""

    generation: int = 0
    started: int = 0
    loads: dict[str, list[Record]] = field(default_factory=dict)
    last_id: int = 0


def state_of(records: list[Record]) -> State:
    now = State()
    for r in records:
        if r["event"] == "create":
            now = State(generation=now.started + 1, started=now.started + 1)
        elif r["event"] == "drop":
            now = State(started=now.started)
        elif r["event"] == "ids":
            now.last_id = int(r["last"])
        elif r["event"] == "load":
            now.loads.setdefault(r["table"], []).append(r)
        elif r["event"] == "compact":
            merged = int(r["merged"])
            now.loads[r["table"]] = [r, *now.loads[r["table"]][merged:]]
    return now


class Warehouse:
    """Star schema of flagged days: ``indicators`` facts and five dimensions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.records = RecordLog(spark, f"{self.root}/_records")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def state(self) -> State:
        return state_of(self.records.read())

    def exists(self, table: str) -> bool:
        """Whether a reader finds the table; other tables may stand beside the six."""
        if table in S.WAREHOUSE_TABLES:
            return self.state().generation > 0
        try:
            self.spark.read.parquet(self.path(table))
        except AnalysisException:
            return False
        return True

    def table(self, table: str, runs: list[int] | None = None) -> DataFrame:
        """A warehouse table with one row per key, columns in declared order.

        ``runs`` limits the facts to these executions and reads only the loads that hold them.
        """
        if table not in S.WAREHOUSE_TABLES:
            return self.spark.read.parquet(self.path(table))
        schema, key, _ = S.WAREHOUSE_TABLES[table]
        loads = self.state().loads.get(table, [])
        if runs is not None:
            loads = [x for x in loads if any(int(x["first_run"]) <= run <= int(x["last_run"]) for run in runs)]
        if not loads:
            return self.spark.createDataFrame([], schema)
        stored = StructType([*schema.fields, StructField("load", StringType())])
        rows = self.spark.read.schema(stored).option("basePath", self.path(table)).parquet(
            *[f"{self.path(table)}/load={x['load']}" for x in loads])
        if runs is not None:
            rows = rows.where(F.col("execution_id").isin(runs))
        if len(loads) == 1:
            return rows.select(*schema.names)  # a load holds each key once
        keys = S.FACT_KEY if table == "indicators" else (key,)
        rest = [c for c in schema.names if c not in keys]
        # Load names ascend with time.
        first = rows.groupBy(*keys).agg(F.min_by(F.struct(*rest), "load").alias("_first"))
        return first.select(*[F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in schema.names])

    def latest_run(self) -> int | None:
        """The highest execution id among all facts, from the records alone; None when there are no facts."""
        return max((int(x["last_run"]) for x in self.state().loads.get("indicators", [])), default=None)

    def facts(self, execution_id: int | None = None, report_id: int | None = None) -> DataFrame:
        """Facts of one execution, or of the latest one when not given, and of one report type or all.

        Execution ids have minute resolution, so two report types run in the same minute are
        both "latest".
        """
        run = self.latest_run() if execution_id is None else execution_id
        facts = self.table("indicators", runs=[] if run is None else [run])
        return facts if report_id is None else facts.where(F.col("report_id") == report_id)

    # ---- definition ------------------------------------------------------------------

    def create(self) -> list[str]:
        """Create the six tables, empty, where there are none; return the names of those created."""
        made = self.records.add(lambda seen: None if state_of(seen).generation else {"event": "create"})
        return list(S.WAREHOUSE_TABLES) if made else []

    def drop(self) -> None:
        """Retire the six tables: readers no longer find them, and the next load starts afresh.

        Nothing else under the root is touched, and no file is removed. Dropping a warehouse
        that is not there changes nothing.
        """
        self.records.add(lambda seen: {"event": "drop"} if state_of(seen).generation else None)

    # ---- loading ---------------------------------------------------------------------

    def _write(self, table: str, rows: DataFrame, since: str | None = None) -> tuple[str, DataFrame]:
        """(name, rows read back) of a new load folder; names ascend with time, here from ``since`` on."""
        load = f"{since or f'{time.time_ns():020d}'}-{uuid.uuid4().hex[:8]}"
        writer, schema, parts = rows.write.mode("errorifexists"), S.WAREHOUSE_TABLES[table][0], S.WAREHOUSE_TABLES[table][2]
        if parts:
            writer = writer.partitionBy(*parts)
        path = f"{self.path(table)}/load={load}"
        writer.parquet(path)
        return load, self.spark.read.schema(schema).parquet(path)

    def write_load(self, table: str, rows: DataFrame, generation: int | None = None) -> None:
        """Add ``rows`` to a table as a load of its own, visible once it is complete.

        ``generation`` is that of the warehouse the rows were made for, by default the present one.
        """
        generation = self.state().generation if generation is None else generation
        load, written = self._write(table, rows)
        run = F.col("execution_id") if table == "indicators" else F.lit(0)
        n, first, last = written.agg(F.count(F.lit(1)), F.min(run), F.max(run)).first()
        if not n:
            return

        def record(seen: list[Record]) -> Record:
            if not generation or state_of(seen).generation != generation:
                raise WarehouseDropped(f"{self.root} was dropped during a load of {table}")
            return {"event": "load", "table": table, "load": load, "first_run": str(first), "last_run": str(last)}

        self.records.add(record)

    def insert_if_absent(self, table: str, rows: DataFrame) -> None:
        """Append the rows whose key is new; an existing key is never updated.

        Among offered rows sharing a key one is kept.
        """
        generation = self.state().generation
        schema, key, _ = S.WAREHOUSE_TABLES[table]
        offered = rows.select(*schema.names).dropDuplicates([key])
        self.write_load(table, offered.join(self.table(table).select(key), key, "left_anti"), generation)

    def insert_dimensions(self, rows: dict[str, DataFrame]) -> None:
        """``insert_if_absent`` for several dimensions, as concurrent jobs."""
        run_concurrently([lambda t=t, r=r: self.insert_if_absent(t, r) for t, r in rows.items()])

    def append_facts(self, facts: DataFrame, execution_ids: list[int] | None = None) -> None:
        """Append fact rows whose natural key is not yet loaded, each with a new id.

        ``facts`` has the columns of ``schemas.FACT_COLUMNS``. Keys already in the table
        are skipped, so a retried load adds nothing. New ids exceed every id present before:
        each load takes as many as it has rows, right after those taken last, and writes that
        down before it uses them, so loads that overlap never share an id.
        ``execution_ids`` (those of ``facts``, when known) save a job that finds them.
        """
        generation = self.state().generation
        facts = facts.select(*S.FACT_COLUMNS).dropDuplicates(list(S.FACT_KEY))
        if execution_ids is None:
            execution_ids = [r[0] for r in facts.select("execution_id").distinct().collect()]
        loaded = self.table("indicators", runs=execution_ids).select(*S.FACT_KEY)
        new = facts.join(loaded, list(S.FACT_KEY), "left_anti").checkpoint()
        n = new.count()
        if n:
            taken = self.records.add(lambda seen: {"event": "ids", "last": str(state_of(seen).last_id + n)})
            self.write_load("indicators", number_rows(new, int(taken["last"]) - n).select(*S.INDICATORS.names), generation)

    def compact(self, table: str) -> None:
        """Put all loads of a table into one, so that a long history stays quick to read.

        Readers see the same rows before and after. Loads that finish meanwhile stay as they are.
        """
        now = self.state()
        merged = len(now.loads.get(table, []))
        if merged < 2:
            return
        load, _ = self._write(table, self.table(table), since=now.loads[table][0]["load"].split("-")[0])
        runs = [int(x[k]) for x in now.loads[table] for k in ("first_run", "last_run")]

        def record(seen: list[Record]) -> Record | None:
            then = state_of(seen)
            same = then.generation == now.generation and then.loads[table][:merged] == now.loads[table]
            return {"event": "compact", "table": table, "load": load, "merged": str(merged),
                    "first_run": str(min(runs)), "last_run": str(max(runs))} if same else None

        self.records.add(record)

    # ---- querying --------------------------------------------------------------------

    def query(self, sql: str, columns: list[str] | None = None) -> DataFrame:
        """Run any one reading query over the warehouse tables, naming the result columns.

        The text is parsed as a subquery, where only a query can stand, so a statement that
        writes is refused before anything runs. The six names mean this warehouse's tables
        within the query and nothing outside it, whatever else the session has under them.
        """
        views = {t: f"_{t}_{uuid.uuid4().hex}" for t in S.WAREHOUSE_TABLES}
        for table, view in views.items():
            self.table(table).createOrReplaceTempView(view)
        names = ", ".join(f"{table} AS (SELECT * FROM {view})" for table, view in views.items())
        try:
            out = self.spark.sql(f"WITH {names} SELECT * FROM (\n{sql.strip().rstrip(';')}\n)")
        except ParseException as error:
            raise ValueError("only one reading query is allowed") from error
        finally:
            for view in views.values():
                self.spark.catalog.dropTempView(view)
        return out.toDF(*columns) if columns else out


def run_concurrently(actions) -> None:
    """Run independent Spark actions as concurrent jobs; the first error propagates."""
    actions = list(actions)
    if len(actions) <= 1:
        for act in actions:
            act()
        return
    with ThreadPoolExecutor(max_workers=min(8, len(actions))) as pool:
        for fut in [pool.submit(act) for act in actions]:
            fut.result()


def number_rows(new: DataFrame, start: int) -> DataFrame:
    """Give each new fact row an id: ``start`` + 1 and on, without gaps.

    Rows are numbered within their (execution, report, client) group, ordered by
    provider and day, and each group is offset by the sizes of the groups before it.
    Only the per-group sizes, one row per client and report type, meet in one window;
    the fact rows themselves stay spread over tasks.
    """
    group = ["execution_id", "report_id", "client_id"]
    within = Window.partitionBy(*group).orderBy("provider_id", "daily_id")
    ranked = new.withColumn("_rn", F.row_number().over(within))
    sizes = new.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return ranked.join(offsets, group).withColumn(
        "id", (F.lit(start) + F.col("_off") + F.col("_rn")).cast("long")
    ).drop("_rn", "_off")
