"""Ready-made jobs on what follows from suspicious days: scrape orders, evidence, and data fit for release.

Like those of ``catalog``, each takes ``(spark, source_dir)`` and returns a DataFrame, as of
``AUDIT_RUN_TS`` unless given ``run_ts``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feed_audit.functions.expressions import day_label, parse_day, trailing_window
from feed_audit.operators import extract as X
from feed_audit.operators import outliers as O
from feed_audit.operators import regeneration as G
from feed_audit.operators import rescrape as C
from feed_audit.operators import totals as T
from feed_audit.operators.sizing import reduce_to
from feed_audit.plans import pipeline as P
from feed_audit.plans.catalog import AUDIT_RUN_TS, REPORTS
from feed_audit.reports import SELLOUT, ReportDefinition
from feed_audit.session import fresh_dir, run_clock, written_once
from feed_audit.sources import readers as RD


def _scrapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scrape log with the time each run was created."""
    return RD.read_source(spark, source_dir, "scrape_log")


def _selected_sums(src: P.Sources, attached: DataFrame, report: ReportDefinition) -> DataFrame:
    """Sums of the selected runs by client, day and run, written once."""
    rows = X.semi_join_scrapes(src.facts(report), attached, report)
    return written_once(T.run_day_totals(rows, report, by=("client",)), "run-days")


def rescrape_orders(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Date ranges to delete and scrape again: each source's suspicious and missing days, joined where they touch."""
    src, ts = P.Sources(spark, source_dir), run_clock(run_ts)
    lo, hi = trailing_window(ts, P.LOOKBACK_DAYS)
    config = src.report_config().where(F.col("report_type").isin([r.report_type for r in REPORTS]))
    attached = P.selected_runs(src, ts).checkpoint()
    # Totals serve both the flags and the days without any.
    totals = [T.daily_totals_from_runs(_selected_sums(src, attached, r).join(X.runs_of(attached, r), X.RUN_KEY), r) for r in REPORTS]
    flagged = reduce(DataFrame.union, [O.days_to_rescrape(t, r).select(*T.SERIES, "daily") for t, r in zip(totals, REPORTS)])
    missing = T.missing_days(reduce(DataFrame.union, [t.select(*T.SERIES, "daily") for t in totals]), src.scrape_log(), config, lo, hi)
    return C.rescrape_orders(flagged, missing, config)


def flagged_day_evidence(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Why each suspicious day looks wrong: too low or high, and its repeated, empty and zero rows."""
    src, ts = P.Sources(spark, source_dir), run_clock(run_ts)
    attached = P.selected_runs(src, ts).checkpoint()
    found = []
    for r in REPORTS:
        totals = T.daily_totals_from_runs(_selected_sums(src, attached, r).join(X.runs_of(attached, r), X.RUN_KEY), r).checkpoint()
        flagged = O.days_to_rescrape(totals, r).checkpoint()
        outliers = O.metric_outliers(O.to_long(totals, r.metrics))
        found.append(C.flagged_day_evidence(src.facts(r), attached, flagged, outliers, r))
    return reduce(DataFrame.unionByName, found)


def regenerated_sellout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sell-out feed after regeneration: the newest scrape of a source's day replaces every earlier one."""
    facts = RD.read_source(spark, source_dir, SELLOUT.source_table)
    return G.regenerate(facts, _scrapes(spark, source_dir), SELLOUT.declared.names)


def regeneration_check(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Which suspicious sell-out days newer scrapes have cured, which remain and which are new."""
    src = P.Sources(spark, source_dir)
    attached = P.selected_runs(src, run_clock(run_ts)).checkpoint()
    per_run = _selected_sums(src, attached, SELLOUT)
    return G.regeneration_check(per_run, X.runs_of(attached, SELLOUT), _scrapes(spark, source_dir), SELLOUT)


def oversized_scrape_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs that hold more rows for a day than the provider's site can return."""
    src = P.Sources(spark, source_dir)
    sizes = RD.read_source(spark, source_dir, "site_sizes")
    return reduce(DataFrame.unionByName, [
        C.oversized_scrape_days(src.facts(r), src.scrape_log(), src.report_config(), sizes, r) for r in REPORTS])


def unchecked_rows(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Rows dated in the window that no daily run reads, and why."""
    src, ts = P.Sources(spark, source_dir), run_clock(run_ts)
    attached = P.selected_runs(src, ts).checkpoint()
    return reduce(DataFrame.unionByName, [
        C.unchecked_rows(src.facts(r), src.scrape_log(), src.report_config(), attached, *trailing_window(ts, P.LOOKBACK_DAYS), r)
        for r in REPORTS])


def suspicious_products(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """Products whose own daily units look doubled or collapsed, even where the day's total looks normal."""
    src = P.Sources(spark, source_dir)
    runs = X.runs_of(P.selected_runs(src, run_clock(run_ts)), SELLOUT)
    rows, runs = reduce_to(src.facts(SELLOUT).select(*X.RUN_KEY, "daily", "sku", "pos_qty"), runs, "scrape_id")
    return C.suspicious_products(rows.join(runs, X.RUN_KEY))


def bi_release(spark: SparkSession, source_dir: str, run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """The window's rows fit for the clients' reports: newest scrapes only, without days that still look wrong.

    Released rows are written with a folder for each client, days held back with their totals
    beside them; the released rows are returned.
    """
    src, place = P.Sources(spark, source_dir), fresh_dir(spark, "release")
    attached = P.selected_runs(src, run_clock(run_ts)).checkpoint()
    measures = [m for r in REPORTS for m, _ in r.measures]
    types = {f.name: f.dataType for r in REPORTS for f in r.declared}
    released, held_days = [], []
    for r in REPORTS:
        per_run, runs = _selected_sums(src, attached, r), X.runs_of(attached, r)
        standing = G.newest_runs(per_run, _scrapes(spark, source_dir)).checkpoint()
        sums = per_run.join(standing, [*X.RUN_KEY, "_day"], "left_semi").join(runs, X.RUN_KEY)
        held = P.as_load_rows(O.days_to_rescrape(T.daily_totals_from_runs(sums, r), r), r).checkpoint()
        open_days = standing.join(runs, X.RUN_KEY).withColumn("daily", day_label("_day")).join(held, ["client", "provider", "daily"], "left_anti")
        rows, open_days = reduce_to(src.facts(r).withColumn("_day", parse_day("daily")).drop("daily"), open_days, "scrape_id")
        own = [m for m, _ in r.measures]
        released.append(rows.join(open_days, [*X.RUN_KEY, "_day"]).select(
            F.lit(r.report_type).alias("report_type"), F.col(r.row_id).alias("row_id"), "client", "provider", "daily", "scrape_id", "store_code", "sku",
            *[F.col(m) if m in own else F.lit(None).cast(types[m]).alias(m) for m in measures]))
        held_days.append(held)
    rows = released[0].unionByName(released[1])
    rows.write.partitionBy("client").parquet(f"{place}/rows")
    held_days[0].unionByName(held_days[1]).write.parquet(f"{place}/held_days")
    return spark.read.schema(rows.schema).parquet(f"{place}/rows").select(*rows.columns)


def warning_timeliness(spark: SparkSession, source_dir: str, first_day: datetime = datetime(2026, 12, 10, 9, 30),
                       run_ts: datetime = AUDIT_RUN_TS) -> DataFrame:
    """When each suspicious sell-out day was first seen and first warned of, by what had landed on each morning.

    The feed is summed once, by run, day and the first morning that could see a row; every
    morning's test then adds up the sums it could see.
    """
    src, last = P.Sources(spark, source_dir), run_clock(run_ts)
    mornings = [run_clock(first_day) + timedelta(days=k) for k in range((last - run_clock(first_day)).days + 1)]
    scrapes, config = _scrapes(spark, source_dir), src.report_config()
    tagged = []
    for k, ts in enumerate(mornings):
        known = scrapes.where(G.landed_by("created_at", ts)).drop("created_at")
        runs = X.attach_provider(X.filter_scrapes_in_window(known, *trailing_window(ts, P.LOOKBACK_DAYS)), config)
        tagged.append(runs.withColumn("morning", F.lit(k)))
    by_morning = reduce(DataFrame.unionByName, tagged).checkpoint()
    # The complete tables, whenever rows landed, count as one more morning.
    final = P.selected_runs(src, last).withColumn("morning", F.lit(len(mornings)))
    attached = by_morning.unionByName(final).checkpoint()
    seen = reduce(lambda later, k: F.when(G.landed_by("loaded_at", mornings[k]), F.lit(k)).otherwise(later),
                  reversed(range(len(mornings))), F.lit(len(mornings)))
    rows = X.semi_join_scrapes(src.facts(SELLOUT), attached, SELLOUT).withColumn("seen", seen)
    sums = written_once(T.run_day_totals(rows, SELLOUT, by=("client", "seen")), "landed-days")
    visible = sums.join(X.runs_of(attached, SELLOUT, ("morning",)), X.RUN_KEY).where("seen <= morning")
    totals = T.daily_totals_from_runs(visible, SELLOUT, ("morning",)).checkpoint()
    day = ["client", "provider", "daily"]
    warned = O.days_to_rescrape(totals, SELLOUT, by=("morning",)).select("morning", *day, F.lit(True).alias("warned"))
    on = lambda c: F.date_add(F.lit(mornings[0].date()), F.min(F.when(c, F.col("morning"))))
    live = F.col("morning") < len(mornings)
    return (
        totals.select("morning", *day).join(warned, ["morning", *day], "left").groupBy(*day)
        .agg(on(live).alias("first_data"), on(live & F.col("warned")).alias("first_warning"),
             F.coalesce(F.bool_or(~live & F.col("warned")), F.lit(False)).alias("suspicious"))
        .where("first_warning is not null or suspicious")
    )
