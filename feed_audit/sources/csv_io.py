"""CSV exports of the raw extract and of the results report, and reading them back.

Options are fixed for an exact round trip: leading and trailing white space is kept,
an empty text is written quoted (``""``) and read back as empty text while a null is
written as nothing and read back as null, and quoted values may span lines (day labels
can carry CR or LF). Files are read with a declared schema, never inferred.

Exports that readers look for at one fixed place are published there: each is written to a
folder of its own inside the place, and one record then makes it the current one. Readers
find the newest export and never a mix of two. Earlier ones are superseded, not deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feed_audit.sources import schemas as S
from feed_audit.sources.readers import SchemaMismatch
from feed_audit.sources.records import RecordLog

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}
# An empty text is written as a quoted empty field (a null as no field at all). The
# reader turns a quoted empty field into a NUL marker, which no label holds, and maps it
# back to empty text, because it would otherwise read both as null.
_EMPTY_MARK = "\u0000"
_WRITE_OPTIONS = {**_OPTIONS, "emptyValue": '""'}
_READ_OPTIONS = {**_OPTIONS, "emptyValue": _EMPTY_MARK, "multiLine": "true"}


def publish(spark: SparkSession, place: str, write: Callable[[str], None]) -> str:
    """Replace the export at ``place`` by what ``write`` puts into the new folder it is given; return that folder.

    Until ``write`` has ended, and if it fails, readers find the export before.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(f"{place}/{name}")
    RecordLog(spark, f"{place}/_published").add(lambda seen: {"export": name})
    return f"{place}/{name}"


def current(spark: SparkSession, place: str) -> str:
    """The folder of the newest export published at ``place``; ``place`` itself where none was published."""
    records = RecordLog(spark, f"{place}/_published").read()
    return f"{place}/{records[-1]['export']}" if records else place


def write_csv(df: DataFrame, path: str, single_file: bool = False, order: tuple[str, ...] = (),
              parts: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a CSV folder with a header line.

    ``single_file`` writes one file, for small reports. Its lines follow ``order``.
    ``parts`` names columns whose values become folders instead of fields.
    """
    out = df.repartition(1).sortWithinPartitions(*order) if single_file else df
    out.write.mode("errorifexists").partitionBy(*parts).options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, declared: StructType) -> DataFrame:
    """Read the CSV export at ``path``, or the newest one published there, with ``declared``.

    The header must name exactly the declared columns, in order.
    """
    path = current(spark, path)
    header = spark.read.options(**_READ_OPTIONS).csv(path).columns
    if header != declared.names:
        raise SchemaMismatch(f"{path}: header {header} differs from declared {declared.names}")
    raw = (
        spark.read.schema(declared)
        .options(**_READ_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType == StringType() else F.col(f.name)
        for f in declared.fields
    ])


def export_raw_csv(extracted: DataFrame, path: str, declared: StructType = S.RAW_SELLOUT_CSV) -> None:
    """Write the raw extract's day label and measures, one line per extracted row."""
    write_csv(extracted.select(*declared.names), path)


def scan_raw_csv(spark: SparkSession, path: str, declared: StructType = S.RAW_SELLOUT_CSV) -> DataFrame:
    """Read a raw export back with its declared schema."""
    return read_csv(spark, path, declared)


def export_results_csv(report: DataFrame, path: str) -> None:
    """Write the sorted results report as one CSV file, in the report's order."""
    write_csv(report.select(*S.RESULTS_REPORT.names), path, single_file=True,
              order=("client_id", "provider_id", "daily"))


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """The results CSV with ``line``, the position of each data line from 1.

    The report is one file, read as one split, so row order is file order.
    """
    df = read_csv(spark, path, S.RESULTS_REPORT)
    in_file_order = Window.orderBy(F.monotonically_increasing_id())
    return df.select(F.row_number().over(in_file_order).cast("int").alias("line"), *S.RESULTS_REPORT.names)
