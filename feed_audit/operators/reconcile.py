"""Reading the warehouse back: latest execution, load checks and the results report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feed_audit.functions.expressions import within_tolerance
from feed_audit.operators.warehouse import Warehouse
from feed_audit.sources import schemas as S

CHECKED = {
    "pos_qty": "scrapper_pos_qty",
    "pos_sales": "scrapper_pos_sales",
    "curr_on_hand_qty": "scrapper_curr_on_hand_qty",
    "rows": "scrapper_rows",
}


class LoadCheckFailed(RuntimeError):
    """A reconciliation check of a load did not pass."""


def _daily_labels(wh: Warehouse) -> DataFrame:
    return wh.table("daily").select(F.col("daily_id").cast("long").alias("daily_id"), "daily")


def latest_execution_id(wh: Warehouse) -> DataFrame:
    """One row: the highest execution_id among the facts, null when there are none."""
    return wh.spark.createDataFrame([(wh.latest_run(),)], "execution_id long")


def filter_latest_execution(wh: Warehouse) -> DataFrame:
    """Facts of the highest execution id, whatever their report type; no older ones are read."""
    return wh.facts().select(*S.FACT_COLUMNS)


def loaded_daily_totals(wh: Warehouse, execution_id: int | None = None, report_id: int | None = None) -> DataFrame:
    """Per day, the four measures summed over one execution's loaded facts.

    Facts without a day row drop out. Names are ``database_*``.
    """
    facts = wh.facts(execution_id, report_id)
    daily = _daily_labels(wh)
    return facts.join(daily, "daily_id").groupBy("daily").agg(
        *[F.coalesce(F.sum(src), F.lit(0.0)).alias(f"database_{name}") for name, src in CHECKED.items()]
    )


def grand_totals(computed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Two rows, ``computed`` and ``loaded``: sums of the four measures, 0 when empty."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.agg(
            *[F.coalesce(F.sum(src), F.lit(0.0)).cast("double").alias(key) for key, src in CHECKED.items()]
        ).select(F.lit(name).alias("side"), *CHECKED)

    return side(computed, "computed").unionByName(side(loaded, "loaded"))


def loaded_days(wh: Warehouse, execution_id: int | None = None, report_id: int | None = None) -> DataFrame:
    """Distinct day labels of one execution's facts (latest when not given)."""
    facts = wh.facts(execution_id, report_id)
    daily = _daily_labels(wh)
    return facts.join(daily, "daily_id").select("daily").distinct()


def unexpected_days(loaded: DataFrame, computed_days: DataFrame) -> DataFrame:
    """Loaded days that were never computed; any row means a damaged load.

    Computed days never loaded are not reported.
    """
    return loaded.select("daily").distinct().join(computed_days.select("daily").distinct(), "daily", "left_anti")


def reconcile_load(computed: DataFrame, wh: Warehouse, execution_id: int, report_id: int,
                   tolerance: float = 0.2) -> DataFrame:
    """Five checks of one run's load: four measure totals and day containment.

    ``computed`` holds the run's flagged days as computed, with ``daily`` and the four
    measures. Each measure passes when the loaded total is within ``tolerance`` of the
    computed one, relative to the computed side; ``days`` compares the numbers of
    distinct days and passes when every loaded day was computed (a computed day never
    loaded passes). Both sides meet in one union, summed per day and then overall.
    """
    loaded = wh.facts(execution_id, report_id).join(_daily_labels(wh), "daily_id")
    both = computed.select("daily", *S.MEASURES, F.lit(True).alias("_c")).unionByName(
        loaded.select("daily", *S.MEASURES, F.lit(False).alias("_c")))
    per_day = both.groupBy("daily").agg(
        *[F.sum(F.when(F.col("_c"), F.col(src))).alias(f"c_{key}") for key, src in CHECKED.items()],
        *[F.sum(F.when(~F.col("_c"), F.col(src))).alias(f"l_{key}") for key, src in CHECKED.items()],
        F.bool_or("_c").alias("c"),
        F.bool_or(~F.col("_c")).alias("l"),
    )
    overall = per_day.agg(
        *[F.coalesce(F.sum(f"{side}_{key}"), F.lit(0.0)).cast("double").alias(f"{side}_{key}")
          for key in CHECKED for side in ("c", "l")],
        F.count_if("c").cast("double").alias("c_days"),
        F.count_if("l").cast("double").alias("l_days"),
        (F.count_if(F.col("l") & ~F.col("c")) == 0).alias("days_ok"),
    )
    checks = [
        F.struct(F.lit(key).alias("check"), F.col(f"c_{key}").alias("computed"), F.col(f"l_{key}").alias("loaded"),
                 within_tolerance(f"l_{key}", f"c_{key}", tolerance).alias("passed"))
        for key in CHECKED
    ]
    checks.append(F.struct(F.lit("days").alias("check"), F.col("c_days").alias("computed"),
                           F.col("l_days").alias("loaded"), F.col("days_ok").alias("passed")))
    return overall.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def require_passed(checks: DataFrame) -> list:
    """Collect the (five) check rows and raise ``LoadCheckFailed`` if one failed."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(f"{r['check']}: computed {r['computed']}, loaded {r['loaded']}" for r in failed)
        raise LoadCheckFailed(f"load check failed: {detail}")
    return rows


def with_names(facts: DataFrame, wh: Warehouse) -> DataFrame:
    """Facts joined to their day, provider and client rows; a fact missing any drops out.

    The dimensions hold only flagged members; Spark broadcasts them while their files
    stay under its broadcast size threshold and shuffles otherwise.
    """
    daily = _daily_labels(wh)
    return facts.join(daily, "daily_id").join(wh.table("providers"), "provider_id").join(wh.table("clients"), "client_id")


def join_star(wh: Warehouse) -> DataFrame:
    """Latest execution's facts with day, provider and client names beside their ids."""
    return with_names(filter_latest_execution(wh), wh).select(
        "execution_id", "report_id", "client_id", "client", "provider_id", "provider", "daily", *S.MEASURES
    )


def join_star_with_ids(wh: Warehouse) -> DataFrame:
    """``join_star`` with the generated id of each fact in front."""
    return with_names(wh.facts(), wh).select(
        "id", "execution_id", "report_id", "client_id", "client", "provider_id", "provider", "daily", *S.MEASURES)


def star_report(facts: DataFrame, wh: Warehouse) -> DataFrame:
    """Facts summed per client id, provider id and day over report types, ids only,
    sorted by client id, provider id and day."""
    return (
        with_names(facts, wh)
        .groupBy("client_id", "provider_id", "daily")
        .agg(*[F.sum(m).cast("double").alias(m) for m in S.MEASURES])
        .orderBy("client_id", "provider_id", "daily")
    )


def results_report(wh: Warehouse) -> DataFrame:
    """The latest execution's flagged days summed over both report types, ids only."""
    return star_report(filter_latest_execution(wh), wh)


def flag_history(wh: Warehouse) -> DataFrame:
    """Per report type, client, provider and day: how many executions flagged it, and
    the first and last of them, over the warehouse's whole history.

    A day flagged morning after morning points at a lasting problem with a site rather
    than one bad scrape. Day, client and provider names come from the dimensions.
    """
    facts = wh.table("indicators").select("execution_id", "report_id", "client_id", "provider_id", "daily_id")
    return (
        with_names(facts, wh)
        .join(wh.table("reports"), "report_id")
        .groupBy("report_type", "client", "provider", "daily")
        .agg(
            F.count_distinct("execution_id").alias("n_executions"),
            F.min("execution_id").alias("first_execution_id"),
            F.max("execution_id").alias("last_execution_id"),
        )
    )
