"""Column expressions shared by the jobs: day labels, keys, windows and tolerances.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a day label: space, tab, carriage return, line feed.
LABEL_SPACE = " \t\r\n"
DAY_FORMAT = "yyyy/MM/dd"
RUN_LABEL_FORMAT = "yyyy/MM/dd-HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_label(c: Column | str) -> Column:
    """Remove surrounding spaces, tabs, CR and LF (plain ``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(LABEL_SPACE))


def has_day_shape(label: Column) -> Column:
    """True when ``label`` is four ASCII digits, slash, two digits, slash, two digits.

    Every digit is mapped to one letter (and that letter itself to another) and the result
    compared with the pattern, which costs far less per row than a regular expression.
    """
    return F.translate(label, "0123456789d", "ddddddddddx") == F.lit("dddd/dd/dd")


def parse_day(c: Column | str) -> Column:
    """DATE of a ``yyyy/MM/dd`` label after stripping, null for anything else.

    Other layouts (``2026-12-14``, ``12/15/2026``, ``2026/1/5``) and impossible dates
    (``2026/11/31``) give null rather than an error.
    """
    label = strip_label(c)
    return F.when(has_day_shape(label), F.try_to_date(label, DAY_FORMAT))


def day_problem(c: Column | str) -> Column:
    """Why a stored day label is unusable, or null when it is a valid day.

    ``missing`` (null), ``blank`` (only white space), ``format`` (not four digits,
    slash, two digits, slash, two digits) or ``impossible`` (that shape, no such date).
    """
    raw = _col(c)
    label = strip_label(raw)
    return (
        F.when(raw.isNull(), F.lit("missing"))
        .when(label == "", F.lit("blank"))
        .when(~has_day_shape(label), F.lit("format"))
        .when(F.try_to_date(label, DAY_FORMAT).isNull(), F.lit("impossible"))
    )


def day_label(d: Column | str) -> Column:
    """``yyyy/MM/dd`` text of a DATE."""
    return F.date_format(_col(d), DAY_FORMAT)


def daily_id(d: Column | str) -> Column:
    """Integer key ``yyyyMMdd`` of a DATE (2026-12-14 -> 20261214)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def daily_id_of_label(c: Column | str) -> Column:
    """Integer key of a ``yyyy/MM/dd`` label; null when the label is not a valid day."""
    return daily_id(parse_day(c))


def execution_id(run_ts: datetime) -> int:
    """Run time to the minute as the integer ``yyyyMMddHHmm``; needs 64 bits."""
    return int(run_ts.strftime("%Y%m%d%H%M"))


def execution_label(run_ts: datetime) -> str:
    """Run time as ``yyyy/MM/dd-HH:mm`` text."""
    return run_ts.strftime("%Y/%m/%d-%H:%M")


def trailing_window(run_ts: datetime, lookback_days: int = 20) -> tuple[date, date]:
    """Inclusive window of a run: yesterday and the ``lookback_days`` days before it.

    The default covers 21 days, from run day minus 21 to run day minus 1.
    """
    hi = run_ts.date() - timedelta(days=1)
    return hi - timedelta(days=lookback_days), hi


def timestamp_parts(label: Column | str) -> dict[str, Column]:
    """Integer year, month, day, hour and minute of a ``yyyy/MM/dd-HH:mm`` label."""
    ts = F.to_timestamp_ntz(strip_label(label), F.lit(RUN_LABEL_FORMAT))
    return {
        "execution_year": F.year(ts),
        "execution_month": F.month(ts),
        "execution_day": F.dayofmonth(ts),
        "execution_hour": F.hour(ts),
        "execution_minute": F.minute(ts),
    }


def date_parts(label: Column | str) -> dict[str, Column]:
    """Integer year, month and day of a ``yyyy/MM/dd`` label."""
    d = parse_day(label)
    return {"daily_year": F.year(d), "daily_month": F.month(d), "daily_day": F.dayofmonth(d)}


def within_tolerance(loaded: Column | str, computed: Column | str, rel: float = 0.2) -> Column:
    """``|loaded - computed| <= max(rel * |computed|, 1e-12)``.

    The tolerance is relative to the computed side only, so computed 100 accepts loaded
    80..120 while computed 80 rejects loaded 100.
    """
    loaded, computed = _col(loaded), _col(computed)
    return F.abs(loaded - computed) <= F.greatest(F.lit(rel) * F.abs(computed), F.lit(1e-12))


_CASTS = {"string": "string", "str": "string", "float": "double", "double": "double", "int": "long", "long": "long"}


def cast_column(c: Column | str, type_name: str) -> Column:
    """Cast to string, double or 64-bit integer under ANSI rules.

    Malformed text fails the query and double -> integer truncates; nulls stay null.
    An unknown type name is an error.
    """
    key = type_name.strip().lower()
    if key not in _CASTS:
        raise ValueError(f"unknown type name {type_name!r}; use string, float or int")
    return _col(c).cast(_CASTS[key])
