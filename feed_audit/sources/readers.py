"""Readers for the scraped feeds, the scrape log and the lookup registries.

Every reader checks the stored schema against the declared one before touching data,
then reads with the declared schema so nothing is inferred. Only the columns a quality
job uses are returned; Parquet then reads just those columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feed_audit.sources import schemas as S


class SchemaMismatch(ValueError):
    """The stored columns or types differ from the declared schema."""


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    """Fail when a declared column is missing or stored with another type.

    Extra stored columns are allowed; nullability is not compared because Parquet
    writers mark every column nullable.
    """
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: StructType, what: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` with ``declared``, after validating the stored schema.

    Only the footer of the data is read for the check.
    """
    check_schema(spark.read.parquet(path).schema, declared, what or path)
    return spark.read.schema(declared).parquet(path)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the declared source tables from a folder of ``<name>.parquet`` tables."""
    return read_declared(spark, table_path(source_dir, name), S.SOURCE_SCHEMAS[name], name)


def scan_sellout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sell-out rows with the columns the quality jobs use, values as stored."""
    return read_source(spark, source_dir, "sellout_rows").select(
        "sellout_id", "client", "scrape_id", "daily", "pos_qty", "pos_sales"
    )


def scan_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inventory rows with the columns the quality jobs use, values as stored."""
    return read_source(spark, source_dir, "inventory_rows").select(
        "inventory_id", "client", "scrape_id", "daily", "curr_on_hand_qty"
    )


def scan_scrape_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robot runs with client, configuration id, covered range and status.

    A run is named by (client, scrape_id); the same scrape_id under two clients is two
    different runs.
    """
    return read_source(spark, source_dir, "scrape_log").select(
        "client", "scrape_id", "config_report_id", "report_start_date", "report_end_date", "status"
    )


def read_report_config(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "report_config")


def read_registries(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three name -> id registries, keyed by their table names."""
    return {name: read_source(spark, source_dir, name) for name in ("client_ids", "provider_ids", "report_ids")}


def scan_clients(
    spark: SparkSession,
    locations: Mapping[str, str],
    declared: StructType = S.SELLOUT_ROWS,
    columns: tuple[str, ...] = ("sellout_id", "client", "scrape_id", "daily", "pos_qty", "pos_sales"),
) -> DataFrame:
    """Read one source per client and tag each row with its client.

    ``locations`` maps a client name to the Parquet folder of that client's own rows,
    stored without a client column (as when each client keeps its own database). Each
    location is read with ``declared`` minus ``client``; an empty folder adds nothing.
    A client absent from ``locations`` is simply not read.
    """
    per_client = StructType([f for f in declared.fields if f.name != "client"])
    parts = []
    for client, path in sorted(locations.items()):
        part = read_declared(spark, path, per_client, f"{client} at {path}")
        parts.append(part.withColumn("client", F.lit(client)))
    if not parts:
        return spark.createDataFrame([], declared).select(*columns)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*columns)
