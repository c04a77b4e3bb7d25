"""Jobs whose exact output SQL cannot state, checked against brute force."""

import math

from pyspark.sql import functions as F

from feed_audit.plans import catalog as C
from feed_audit.sources import schemas as S


def test_approx_quartiles_stay_within_one_percent_of_rank(spark, sf001):
    approx = {(r.report_type, r.client, r.provider, r.metric): r for r in C.approx_series_quartiles(spark, sf001).collect()}
    long = C.long_metrics(spark, sf001, C.AUDIT_RUN_TS)
    values = {}
    for r in long.collect():
        values.setdefault((r.report_type, r.client, r.provider, r.metric), []).append(r.value)
    assert set(approx) == set(values)
    for key, vs in values.items():
        v = sorted(vs)
        n = len(v)
        row = approx[key]
        assert row.n_days == n
        for p, got in ((0.25, row.q1_approx), (0.75, row.q3_approx)):
            h, e = (n - 1) * p, 0.01 * n
            lo, hi = v[max(0, math.floor(h - e))], v[min(n - 1, math.ceil(h + e))]
            assert lo <= got <= hi, (key, p, got, lo, hi)


def test_appending_the_same_facts_twice_adds_each_key_once(spark, sf001):
    table = C.append_facts(spark, sf001)
    rows = table.collect()
    ids = [r.id for r in rows]
    assert None not in ids and len(ids) == len(set(ids))
    keys = [tuple(getattr(r, k) for k in S.FACT_KEY) for r in rows]
    assert len(keys) == len(set(keys))
    before = [r for r in rows if r.execution_id == 202612290930]
    after = [r for r in rows if r.execution_id == 202612300930]
    assert before and after
    assert min(r.id for r in after) > max(r.id for r in before)
    want = C.fact_indicators(spark, sf001).where(F.col("report_id") == 1).count()
    assert len(after) == want
