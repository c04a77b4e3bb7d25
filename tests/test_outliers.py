import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feed_audit.operators import outliers as O
from feed_audit.reports import INVENTORY, SELLOUT

# name, daily values, q1, q3, lower, upper, flagged values
FENCE_CASES = [
    ("doubled day", [48, 49, 50, 50, 50, 50, 51, 52, 100], 50, 51, 47, 54, [100]),
    ("collapsed day", [1, 98, 99, 100, 100, 100, 100, 101, 102], 99, 100, 96, 103, [1]),
    ("negative fence becomes 1", [0, 1, 10, 20, 30, 40, 50, 60, 70], 10, 50, 1, 170, [0]),
    ("fence of exactly 0 becomes 1", [0.5, 2, 3, 3, 4, 4, 4, 5, 6], 3, 4, 1, 7, [0.5]),
    ("fence below 1 stays", [0.4, 0.5, 0.5, 0.5, 0.5], 0.5, 0.5, 0.5, 0.5, [0.4]),
    ("negative total", [-5, 10, 20, 30, 40], 10, 30, 1, 90, [-5]),
    ("on the fence", [10, 10, 10, 11, 12, 12, 12, 12, 18], 10, 12, 4, 18, []),
    ("just past it", [10, 10, 10, 11, 12, 12, 12, 12, 19], 10, 12, 4, 18, [19]),
    ("iqr of 0", [5, 5, 5, 5, 5, 5, 5, 5, 6], 5, 5, 5, 5, [6]),
    ("crossed fences", [0, 0, 0, 0, 0.5], 0, 0, 1, 0, [0, 0, 0, 0, 0.5]),
    ("one day", [7], 7, 7, 7, 7, []),
    ("four days hide a spike", [1, 2, 3, 1000], 1.75, 252.25, 1, 1003.75, []),
    ("five days show it", [1, 2, 3, 4, 1000], 2, 4, 1, 10, [1000]),
]


def _totals(spark, series):
    """series: {client: [values]} as sell-out quantity, one day per value."""
    rows = []
    for client, values in series.items():
        for i, v in enumerate(values):
            rows.append(("SELLOUT", client, "P", f"2026/12/{i + 1:02d}", float(v), float(v), 1.0))
    return spark.createDataFrame(
        rows, "report_type string, client string, provider string, daily string, "
              "scrapper_pos_qty double, scrapper_pos_sales double, scrapper_rows double")


def test_fence_cases(spark):
    totals = _totals(spark, {name: values for name, values, *_ in FENCE_CASES})
    long = O.to_long(totals, ["scrapper_pos_qty"])
    fences = {r.client: r for r in O.iqr_fences(long).collect()}
    flagged = {}
    for r in O.metric_outliers(long).collect():
        flagged.setdefault(r.client, []).append(r.value)
    for name, values, q1, q3, lower, upper, hits in FENCE_CASES:
        f = fences[name]
        assert (f.q1, f.q3, f.lower, f.upper) == pytest.approx((q1, q3, lower, upper)), name
        assert sorted(flagged.get(name, [])) == sorted(float(h) for h in hits), name
        assert f.n_low + f.n_high >= len(hits), name


def test_crossed_fences_report_each_day_once(spark):
    totals = _totals(spark, {"c": [0, 0, 0, 0, 0.5]})
    out = O.metric_outliers(O.to_long(totals, ["scrapper_pos_qty"])).collect()
    assert len(out) == 5
    assert all(r.below and not r.above for r in out if r.value == 0.0)
    assert [(r.below, r.above) for r in out if r.value == 0.5] == [(True, True)]


def test_gate_needs_a_business_outlier(spark):
    rows = []
    # made-up series: a row-count spike on day 9 and a quantity spike on day 3
    for i in range(10):
        qty = 1000.0 if i == 2 else 100.0 + i % 2
        cnt = 500.0 if i == 8 else 50.0 + i % 3
        rows.append(("SELLOUT", "A", "P", f"2026/12/{i + 1:02d}", qty, qty, cnt))
    # made-up series: only a row-count spike
    for i in range(10):
        cnt = 500.0 if i == 4 else 50.0 + i % 3
        rows.append(("SELLOUT", "B", "P", f"2026/12/{i + 1:02d}", 100.0 + i % 2, 100.0 + i % 2, cnt))
    totals = spark.createDataFrame(
        rows, "report_type string, client string, provider string, daily string, "
              "scrapper_pos_qty double, scrapper_pos_sales double, scrapper_rows double")
    days = {(r.client, r.daily) for r in O.days_to_rescrape(totals, SELLOUT).collect()}
    assert days == {("A", "2026/12/03"), ("A", "2026/12/09")}
    ungated = {(r.client, r.daily) for r in O.days_to_rescrape(totals, SELLOUT, require_kpi_outlier=False).collect()}
    assert ("B", "2026/12/05") in ungated
    gate = {r.client: (r.kpi_outlier, r.rows_outlier, r.passes) for r in O.kpi_gate(totals, SELLOUT).collect()}
    assert gate == {"A": (True, True, True), "B": (False, True, False)}


def _model(series):
    """Flagged (client, day index) of sell-out-like series by NumPy, the same rules."""
    out = set()
    for client, days in series.items():
        metrics = list(zip(*days))  # qty, sales, rows
        flags = []
        for values in metrics:
            v = np.array(values, dtype=float)
            q1, q3 = np.percentile(v, [25, 75])
            low = q1 - 3 * (q3 - q1)
            lower = low if low > 0 else 1.0
            upper = q3 + 3 * (q3 - q1)
            flags.append((v < lower) | (v > upper))
        if (flags[0] | flags[1]).any():
            for i in np.nonzero(flags[0] | flags[1] | flags[2])[0]:
                out.add((client, int(i)))
    return out


value = st.integers(min_value=-3, max_value=60).map(float)
series_strategy = st.dictionaries(
    st.sampled_from(["A", "B", "C", "D"]),
    st.lists(st.tuples(value, value, st.integers(1, 40).map(float)), min_size=1, max_size=25),
    min_size=1, max_size=4,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=series_strategy, parts=st.integers(1, 5))
def test_flags_match_numpy_model(spark, series, parts):
    rows = [
        ("SELLOUT", client, "P", f"2026/{1 + i // 28:02d}/{1 + i % 28:02d}", q, s, n)
        for client, days in series.items() for i, (q, s, n) in enumerate(days)
    ]
    totals = spark.createDataFrame(
        rows, "report_type string, client string, provider string, daily string, "
              "scrapper_pos_qty double, scrapper_pos_sales double, scrapper_rows double").repartition(parts)
    got = {(r.client, r.daily) for r in O.days_to_rescrape(totals, SELLOUT).collect()}
    want = {(c, f"2026/{1 + i // 28:02d}/{1 + i % 28:02d}") for c, i in _model(series)}
    assert got == want


def test_adding_a_series_leaves_others_unchanged(spark):
    base = {"A": [10, 11, 10, 12, 11, 60, 10, 11], "B": [5, 5, 5, 6, 5, 5, 0, 5]}
    more = dict(base, C=[1, 2, 3, 4, 1000])
    first = {(r.client, r.daily) for r in O.days_to_rescrape(_totals(spark, base), SELLOUT).collect()}
    second = {(r.client, r.daily) for r in O.days_to_rescrape(_totals(spark, more), SELLOUT).collect()}
    assert {d for d in second if d[0] != "C"} == first


def test_inventory_uses_on_hand_as_its_only_business_measure(spark):
    rows = [("INVENTORY", "A", "P", f"2026/12/{i + 1:02d}", 100.0 + i % 2, 50.0) for i in range(8)]
    rows.append(("INVENTORY", "A", "P", "2026/12/20", 0.0, 50.0))
    totals = spark.createDataFrame(
        rows, "report_type string, client string, provider string, daily string, "
              "scrapper_curr_on_hand_qty double, scrapper_rows double")
    out = O.days_to_rescrape(totals, INVENTORY).collect()
    assert [(r.daily, r.scrapper_curr_on_hand_qty) for r in out] == [("2026/12/20", 0.0)]
