"""Daily totals and suspicious days kept current while feed files keep arriving.

New feed files are read as a Structured Streaming file source. Each row meets the
window's selected runs (a static, size-checked broadcast) and is folded into a stateful
aggregation per (client, provider, day). Progress and aggregation state live in the
stream's checkpoint folder, so a stopped stream resumes where it left off without
losing or double-counting a row, and a late file still changes the totals of its days.

After every micro-batch the complete totals table (small: one row per series and day)
is handed to ``foreachBatch``, which writes it, or the suspicious days computed from
it, as a new snapshot folder and then appends a commit record. Readers take the
snapshot of the newest committed batch, so the result table is replaced atomically
and a batch replayed after a failure just writes another, identical snapshot.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from feed_audit.operators import outliers as O
from feed_audit.operators.extract import rows_with_provider
from feed_audit.operators.totals import daily_totals
from feed_audit.plans.pipeline import Sources, selected_runs
from feed_audit.reports import ReportDefinition
from feed_audit.session import fresh_dir
from feed_audit.sources import schemas as S

COMMITS = "_commits"
SNAPSHOTS = "snapshots"
_COMMIT_SCHEMA = S.schema(("batch_id", LongType()), ("folder", StringType()))


def totals_schema(report: ReportDefinition) -> StructType:
    return S.schema(
        ("report_type", StringType()), ("client", StringType()), ("provider", StringType()),
        ("daily", StringType()), *[(m, DoubleType()) for m in report.metrics],
    )


def flags_schema(report: ReportDefinition) -> StructType:
    return S.schema(
        ("client", StringType()), ("provider", StringType()), ("daily", StringType()),
        *[(m, DoubleType()) for m in report.metrics],
    )


def streaming_totals(spark: SparkSession, landing_dir: str, src: Sources, report: ReportDefinition,
                     run_ts: datetime, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming daily totals of ``report`` over feed files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(report.declared)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    facts = reader.parquet(landing_dir)
    rows = rows_with_provider(facts, selected_runs(src, run_ts), report)
    return daily_totals(rows, report)


def _snapshot_writer(result_dir: str, report: ReportDefinition, flags: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = O.days_to_rescrape(batch, report).drop("report_type") if flags else batch
        folder = f"{result_dir}/{SNAPSHOTS}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        out.write.mode("errorifexists").parquet(folder)
        spark = batch.sparkSession
        spark.createDataFrame([(batch_id, folder)], _COMMIT_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{result_dir}/{COMMITS}")

    return write


def start(spark: SparkSession, landing_dir: str, src: Sources, report: ReportDefinition, run_ts: datetime,
          result_dir: str, checkpoint_dir: str, flags: bool = False, file_glob: str | None = None,
          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``flags`` keeps the suspicious days instead of the totals.

    ``available_now`` processes what has arrived and stops; otherwise the stream runs
    until stopped, one micro-batch per trigger.
    """
    totals = streaming_totals(spark, landing_dir, src, report, run_ts, file_glob, max_files_per_trigger)
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_snapshot_writer(result_dir, report, flags))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest(spark: SparkSession, result_dir: str, schema: StructType) -> DataFrame:
    """The result table as of the newest committed batch (empty before the first)."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{result_dir}/{COMMITS}")
        newest = commits.orderBy(F.col("batch_id").desc(), F.col("folder")).limit(1).collect()
    except AnalysisException:  # nothing committed yet
        newest = []
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(newest[0]["folder"])


def run_to_completion(spark: SparkSession, source_dir: str, report: ReportDefinition, run_ts: datetime,
                      flags: bool = False) -> DataFrame:
    """Stream the feed table of ``source_dir`` through to the end in a new result folder.

    A table that is a folder is the landing folder, and every file in it is picked up as
    if it had just arrived. A table that is one file is read from ``source_dir`` by its name.
    """
    name = f"{report.source_table}.parquet"
    single = any(f.endswith(f"/{name}") for f in spark.read.parquet(f"{source_dir}/{name}").inputFiles())
    landing = source_dir if single else f"{source_dir}/{name}"
    base = fresh_dir(spark, f"stream-{report.report_type.lower()}")
    result_dir, checkpoint_dir = f"{base}/result", f"{base}/checkpoint"
    query = start(spark, landing, Sources(spark, source_dir), report, run_ts, result_dir, checkpoint_dir,
                  flags=flags, file_glob=name if single else None)
    query.awaitTermination()
    return latest(spark, result_dir, flags_schema(report) if flags else totals_schema(report))
