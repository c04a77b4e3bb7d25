from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from feed_audit.functions import expressions as E


def test_day_labels_are_stripped_parsed_and_classified(spark):
    labels = [
        ("2026/12/14", "2026/12/14", None),
        ("  2026/12/14\t", "2026/12/14", None),
        ("\r\n2026/12/01\n", "2026/12/01", None),
        (None, None, "missing"),
        ("", None, "blank"),
        (" \t ", None, "blank"),
        ("N/A", None, "format"),
        ("2026-12-14", None, "format"),
        ("12/15/2026", None, "format"),
        ("2026/1/05", None, "format"),
        ("2026/11/31", None, "impossible"),
        ("2026/12/1d4", None, "format"),
        ("2026/12/14d", None, "format"),
        ("dddd/dd/dd", None, "format"),
        ("2026/13/01", None, "impossible"),
        ("2024/02/29", "2024/02/29", None),
        ("2026/02/29", None, "impossible"),
    ]
    df = spark.createDataFrame([(raw,) for raw, _, _ in labels], "daily string")
    got = df.select(
        E.day_label(E.parse_day("daily")).alias("day"), E.day_problem("daily").alias("why")
    ).collect()
    assert [(r.day, r.why) for r in got] == [(d, w) for _, d, w in labels]


def test_keys_and_run_labels():
    ts = datetime(2026, 12, 30, 9, 30)
    assert E.execution_id(ts) == 202612300930
    assert E.execution_label(ts) == "2026/12/30-09:30"
    assert E.trailing_window(ts) == (date(2026, 12, 9), date(2026, 12, 29))
    assert E.trailing_window(ts, 30) == (date(2026, 11, 29), date(2026, 12, 29))


def test_daily_id_and_parts(spark):
    df = spark.createDataFrame([("2026/12/14",), ("2027/01/02",), ("bad",)], "daily string")
    rows = df.select(E.daily_id_of_label("daily").alias("id"), *[c.alias(n) for n, c in E.date_parts("daily").items()]).collect()
    assert [tuple(r) for r in rows] == [(20261214, 2026, 12, 14), (20270102, 2027, 1, 2), (None, None, None, None)]


def test_timestamp_parts(spark):
    df = spark.createDataFrame([("2026/12/30-09:30",)], "label string")
    row = df.select(*[c.alias(n) for n, c in E.timestamp_parts("label").items()]).first()
    assert tuple(row) == (2026, 12, 30, 9, 30)


@pytest.mark.parametrize("computed,loaded,ok", [
    (100.0, 80.0, True), (100.0, 120.0, True), (80.0, 100.0, False), (0.0, 1e-9, False),
    (0.0, 0.0, True), (-100.0, -119.0, True), (100.0, 79.99, False),
])
def test_tolerance_is_relative_to_computed(spark, computed, loaded, ok):
    df = spark.createDataFrame([(computed, loaded)], "c double, l double")
    assert df.select(E.within_tolerance("l", "c")).first()[0] is ok


def test_cast_column(spark):
    df = spark.createDataFrame([("12", 3.9, None)], "s string, d double, n string")
    row = df.select(E.cast_column("s", "int"), E.cast_column("d", "int"), E.cast_column("n", "int"), E.cast_column("d", "str")).first()
    assert tuple(row) == (12, 3, None, "3.9")
    with pytest.raises(ValueError):
        E.cast_column("s", "decimal")
    with pytest.raises(Exception):
        spark.createDataFrame([("abc",)], "s string").select(E.cast_column("s", "float")).collect()
