"""Session-level settings the jobs rely on: a shared scratch folder and the run clock."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

# Zone whose wall clock names the business day of a run.
DEFAULT_ZONE = "America/Mexico_City"


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, warehouses of one-off jobs and stream state.

    It is the folder the cluster names in ``spark.checkpoint.dir``. When that setting is
    missing (a local session, as in tests) a private temporary folder is made and set as
    the checkpoint folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints and scratch tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feed-audit-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the scratch root, one per call."""
    return f"{scratch_root(spark)}/feed_audit/{purpose}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the scratch root and read back, so that its sources are read once."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_clock(run_ts: datetime | str | None = None, zone: str = DEFAULT_ZONE) -> datetime:
    """The single instant a run is evaluated at, to the minute, without zone.

    ``None`` means now on the wall clock of ``zone``; text is read as
    ``yyyy-MM-dd HH:mm``. Fixing the instant once keeps every step of a run on the same
    window and execution id.
    """
    if run_ts is None:
        ts = datetime.now(ZoneInfo(zone)).replace(tzinfo=None)
    elif isinstance(run_ts, str):
        ts = datetime.fromisoformat(run_ts.strip().replace("/", "-"))
    else:
        ts = run_ts.replace(tzinfo=None) if run_ts.tzinfo is None else run_ts.astimezone(
            ZoneInfo(zone)).replace(tzinfo=None)
    return ts.replace(second=0, microsecond=0)

