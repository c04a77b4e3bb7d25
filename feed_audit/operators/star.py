"""Turning flagged days into star-schema rows: keys, dimensions and facts.

Names resolve through the three registries. A flagged name missing from its registry
fails the job (an inner join would silently drop the day), and a registry that is not
one-to-one is rejected before any key is assigned, which also makes every dimension
deterministic.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feed_audit.functions.expressions import (
    daily_id_of_label,
    date_parts,
    execution_id,
    execution_label,
    parse_day,
    timestamp_parts,
)
from feed_audit.sources import schemas as S

# registry table -> (name column, id column)
REGISTRIES = {
    "client_ids": ("client", "client_id"),
    "provider_ids": ("provider", "provider_id"),
    "report_ids": ("report_type", "report_id"),
}


class RegistryError(ValueError):
    """A registry maps names and ids other than one to one."""


def validate_registries(registries: dict[str, DataFrame]) -> DataFrame:
    """Registry rows that break the one-to-one rule.

    One row per offending registry row: registry, name, id and problem, which is
    ``name_repeated`` when its name occurs in several rows, else ``id_repeated`` when
    its id does. The three registries are checked in one plan.
    """
    regs = [
        registries[table].select(F.lit(table).alias("registry"), F.col(name_col).alias("name"),
                                 F.col(id_col).cast("int").alias("id"))
        for table, (name_col, id_col) in REGISTRIES.items()
    ]
    reg = regs[0].unionByName(regs[1]).unionByName(regs[2])
    n_name = F.count(F.lit(1)).over(Window.partitionBy("registry", "name"))
    n_id = F.count(F.lit(1)).over(Window.partitionBy("registry", "id"))
    return (
        reg.select("registry", "name", "id", n_name.alias("_n"), n_id.alias("_i"))
        .where((F.col("_n") > 1) | (F.col("_i") > 1))
        .select("registry", "name", "id",
                F.when(F.col("_n") > 1, F.lit("name_repeated")).otherwise(F.lit("id_repeated")).alias("problem"))
    )


def require_valid_registries(registries: dict[str, DataFrame]) -> None:
    """Raise ``RegistryError`` listing the first offending rows, if any."""
    bad = validate_registries(registries).limit(20).collect()
    if bad:
        detail = ", ".join(f"{r.registry}:{r.name}={r.id} ({r.problem})" for r in bad)
        raise RegistryError(f"registries are not one to one: {detail}")


def lookup_id(names: DataFrame, registry: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Adds ``id_col`` to each row of ``names`` by exact name match.

    A name the registry lacks raises an error when the result is computed. Spark
    broadcasts the registry while its file stays under the broadcast size threshold.
    """
    reg = registry.select(name_col, F.col(id_col).cast("int").alias(id_col))
    joined = names.join(reg, name_col, "left")
    message = F.concat(F.lit(f"unknown {name_col} in {id_col} registry: "), F.coalesce(F.col(name_col), F.lit("<null>")))
    return joined.withColumn(id_col, F.coalesce(F.col(id_col), F.raise_error(message).cast("int")))


def lookup_names(flagged: DataFrame, registry: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Distinct ``name_col`` values of the flagged days with their registry id."""
    return lookup_id(flagged.select(name_col).distinct(), registry, name_col, id_col).select(name_col, id_col)


def assign_keys(flagged: DataFrame, registries: dict[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Flagged days with daily_id, client_id, provider_id, report_id and execution_id.

    ``flagged`` has report_type, client, provider, daily and the four measures.
    """
    out = flagged.withColumn("daily_id", daily_id_of_label("daily").cast("long"))
    for table, (name_col, id_col) in REGISTRIES.items():
        out = lookup_id(out, registries[table], name_col, id_col)
    return out.withColumn("execution_id", F.lit(execution_id(run_ts)).cast("long")).select(
        "report_type", "client", "provider", "daily", "daily_id", "client_id", "provider_id",
        "report_id", "execution_id", *S.MEASURES,
    )


def dim_daily(flagged: DataFrame) -> DataFrame:
    """One row per distinct flagged day: daily_id, daily and its calendar parts."""
    days = flagged.select("daily").distinct()
    return days.select(
        daily_id_of_label("daily").alias("daily_id"),
        F.date_format(parse_day("daily"), "yyyy/MM/dd").alias("daily"),
        *[c.cast("int").alias(n) for n, c in date_parts("daily").items()],
    )


def dim_from_keys(keyed: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """(id, name) pairs present among keyed flagged days, one per id."""
    return keyed.select(id_col, name_col).dropDuplicates([id_col])


def dim_reports(keyed: DataFrame) -> DataFrame:
    return dim_from_keys(keyed, "report_id", "report_type")


def dim_clients(keyed: DataFrame) -> DataFrame:
    return dim_from_keys(keyed, "client_id", "client")


def dim_providers(keyed: DataFrame) -> DataFrame:
    return dim_from_keys(keyed, "provider_id", "provider")


def dim_executions(spark, run_ts: datetime) -> DataFrame:
    """The single execution row of a run: id, label and its parts."""
    label = execution_label(run_ts)
    row = spark.createDataFrame([(execution_id(run_ts), label)], "execution_id long, execution_date string")
    return row.select(
        "execution_id", "execution_date",
        *[c.cast("int").alias(n) for n, c in timestamp_parts("execution_date").items()],
    )


def fact_indicators(keyed: DataFrame) -> DataFrame:
    """Five keys and four measures per flagged day; measures a report lacks are 0."""
    return keyed.select(
        *S.FACT_KEY,
        *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in S.MEASURES],
    )
