"""Declared schemas of every table the jobs read or write.

Sources are read against these schemas rather than inferred, so a feed whose columns or
types drift fails at the scan instead of producing quietly wrong totals.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# ---- sources -------------------------------------------------------------------------

SELLOUT_ROWS = schema(
    ("sellout_id", LongType()),
    ("client", StringType()),
    ("scrape_id", LongType()),
    ("daily", StringType()),
    ("store_code", StringType()),
    ("sku", StringType()),
    ("product_name", StringType()),
    ("pos_qty", IntegerType()),
    ("pos_sales", DecimalType(18, 2)),
    ("loaded_at", TimestampNTZType()),
)

INVENTORY_ROWS = schema(
    ("inventory_id", LongType()),
    ("client", StringType()),
    ("scrape_id", LongType()),
    ("daily", StringType()),
    ("store_code", StringType()),
    ("sku", StringType()),
    ("curr_on_hand_qty", IntegerType()),
    ("loaded_at", TimestampNTZType()),
)

SCRAPE_LOG = schema(
    ("scrape_id", LongType()),
    ("client", StringType()),
    ("config_report_id", IntegerType()),
    ("report_start_date", DateType()),
    ("report_end_date", DateType()),
    ("created_at", TimestampNTZType()),
    ("status", StringType()),
)

REPORT_CONFIG = schema(
    ("client", StringType()),
    ("report_type", StringType()),
    ("provider", StringType()),
    ("config_report_id", IntegerType()),
)

SITE_SIZES = schema(
    ("client", StringType()),
    ("report_type", StringType()),
    ("provider", StringType()),
    ("max_daily_rows", LongType()),
)

CLIENT_IDS = schema(("client", StringType()), ("client_id", IntegerType()))
PROVIDER_IDS = schema(("provider", StringType()), ("provider_id", IntegerType()))
REPORT_IDS = schema(("report_type", StringType()), ("report_id", IntegerType()))

SOURCE_SCHEMAS = {
    "sellout_rows": SELLOUT_ROWS,
    "inventory_rows": INVENTORY_ROWS,
    "scrape_log": SCRAPE_LOG,
    "report_config": REPORT_CONFIG,
    "site_sizes": SITE_SIZES,
    "client_ids": CLIENT_IDS,
    "provider_ids": PROVIDER_IDS,
    "report_ids": REPORT_IDS,
}

# ---- exports -------------------------------------------------------------------------

RAW_SELLOUT_CSV = schema(
    ("daily", StringType()),
    ("scrapper_pos_qty", DoubleType()),
    ("scrapper_pos_sales", DoubleType()),
)

RAW_INVENTORY_CSV = schema(
    ("daily", StringType()),
    ("scrapper_curr_on_hand_qty", DoubleType()),
)

RESULTS_REPORT = schema(
    ("client_id", IntegerType()),
    ("provider_id", IntegerType()),
    ("daily", StringType()),
    ("scrapper_pos_qty", DoubleType()),
    ("scrapper_pos_sales", DoubleType()),
    ("scrapper_curr_on_hand_qty", DoubleType()),
    ("scrapper_rows", DoubleType()),
)

# ---- warehouse (star schema) ---------------------------------------------------------

MEASURES = ("scrapper_pos_qty", "scrapper_pos_sales", "scrapper_curr_on_hand_qty", "scrapper_rows")

INDICATORS = schema(
    ("id", LongType()),
    ("client_id", IntegerType()),
    ("report_id", IntegerType()),
    ("provider_id", IntegerType()),
    ("execution_id", LongType()),
    ("daily_id", LongType()),
    *[(m, DoubleType()) for m in MEASURES],
)

DAILY = schema(
    ("daily_id", IntegerType()),
    ("daily", StringType()),
    ("daily_year", IntegerType()),
    ("daily_month", IntegerType()),
    ("daily_day", IntegerType()),
)

CLIENTS = schema(("client_id", IntegerType()), ("client", StringType()))
REPORTS = schema(("report_id", IntegerType()), ("report_type", StringType()))
PROVIDERS = schema(("provider_id", IntegerType()), ("provider", StringType()))

EXECUTIONS = schema(
    ("execution_id", LongType()),
    ("execution_date", StringType()),
    ("execution_year", IntegerType()),
    ("execution_month", IntegerType()),
    ("execution_day", IntegerType()),
    ("execution_hour", IntegerType()),
    ("execution_minute", IntegerType()),
)

# Table name -> (schema, key column, partition columns). The fact table is partitioned
# by execution so that "latest execution" reads prune to one folder.
WAREHOUSE_TABLES = {
    "daily": (DAILY, "daily_id", ()),
    "clients": (CLIENTS, "client_id", ()),
    "reports": (REPORTS, "report_id", ()),
    "providers": (PROVIDERS, "provider_id", ()),
    "executions": (EXECUTIONS, "execution_id", ()),
    "indicators": (INDICATORS, "id", ("execution_id",)),
}

DIMENSIONS = ("daily", "clients", "reports", "providers", "executions")

FACT_COLUMNS = (
    "execution_id", "report_id", "client_id", "provider_id", "daily_id", *MEASURES,
)
FACT_KEY = ("execution_id", "report_id", "client_id", "provider_id", "daily_id")

CHECKS = schema(
    ("check", StringType()),
    ("computed", DoubleType()),
    ("loaded", DoubleType()),
    ("passed", BooleanType()),
)
