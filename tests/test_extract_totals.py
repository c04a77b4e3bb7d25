from datetime import date


from feed_audit.operators import extract as X
from feed_audit.operators.totals import (
    daily_totals,
    daily_totals_from_runs,
    flagged_day_sources,
    run_day_totals,
    scrape_row_counts,
    validate_day_labels,
)
from feed_audit.reports import SELLOUT
from feed_audit.sources import schemas as S

LO, HI = date(2026, 12, 9), date(2026, 12, 29)


def _log(spark, rows):
    return spark.createDataFrame(
        [(sid, client, cfg, s, e, None, "success") for client, sid, cfg, s, e in rows], S.SCRAPE_LOG)


def test_window_selects_runs_by_start_or_end(spark):
    d = date
    log = _log(spark, [
        ("A", 1, 10, d(2026, 12, 1), d(2026, 12, 9)),    # ends on the first day
        ("A", 2, 10, d(2026, 12, 29), d(2027, 1, 5)),    # starts on the last day
        ("A", 3, 10, d(2026, 12, 1), d(2026, 12, 8)),    # ends the day before
        ("A", 4, 10, d(2026, 12, 1), d(2026, 12, 31)),   # spans the window
        ("A", 5, 10, d(2026, 12, 10), None),             # never closed, start inside
        ("A", 6, 10, d(2026, 12, 31), d(2026, 12, 10)),  # swapped, end inside
        ("A", 7, 10, d(2026, 12, 31), d(2026, 12, 1)),   # swapped, neither inside
        ("A", 1, 10, d(2026, 12, 1), d(2026, 12, 9)),    # repeated log row
    ])
    got = sorted(r.scrape_id for r in X.filter_scrapes_in_window(log, LO, HI).collect())
    assert got == [1, 2, 5, 6]


def test_runs_match_config_within_their_client(spark):
    d = date(2026, 12, 10)
    log = _log(spark, [("A", 1, 10, d, d), ("B", 1, 10, d, d), ("A", 2, 99, d, d)])
    config = spark.createDataFrame([
        ("A", "SELLOUT", "P1", 10), ("A", "SELLOUT", "P2", 10),  # two providers share an id
        ("B", "INVENTORY", "P3", 10),
    ], S.REPORT_CONFIG)
    got = sorted(tuple(r) for r in X.attach_provider(X.filter_scrapes_in_window(log, LO, HI), config).collect())
    assert got == [("A", 1, "SELLOUT", "P1", 10), ("A", 1, "SELLOUT", "P2", 10), ("B", 1, "INVENTORY", "P3", 10)]


def _facts(spark, rows):
    return spark.createDataFrame(
        [(i, c, sid, day, q, s, None, None, None, None) for i, (c, sid, day, q, s) in enumerate(rows)],
        "sellout_id long, client string, scrape_id long, daily string, pos_qty int, pos_sales decimal(18,2), "
        "store_code string, sku string, product_name string, loaded_at timestamp_ntz")


def test_daily_totals_rules(spark):
    from decimal import Decimal as D
    attached = spark.createDataFrame(
        [("A", 1, "SELLOUT", "P", 10), ("B", 1, "SELLOUT", "Q", 10)],
        "client string, scrape_id long, report_type string, provider string, config_report_id int")
    facts = _facts(spark, [
        ("A", 1, "2026/12/10", 5, D("1.10")),
        ("A", 1, " 2026/12/10\t", 5, D("1.10")),   # same day with white space, repeated row
        ("A", 1, "2026/12/10", None, D("2.00")),   # null quantity still counts as a row
        ("A", 1, "2026/12/11", None, None),        # all-null day sums to 0
        ("A", 1, "2026/12/31", 1, D("0.01")),      # outside the window: still counted
        ("A", 1, "2026-12-12", 7, D("7.00")),      # bad layout: counts nowhere
        ("A", 1, None, 7, D("7.00")),              # missing: counts nowhere
        ("A", 1, "2026/11/31", 7, D("7.00")),      # impossible: counts nowhere
        ("A", 2, "2026/12/10", 100, D("100.00")),  # run not selected
        ("C", 1, "2026/12/10", 100, D("100.00")),  # same scrape id, other client
    ])
    rows = X.rows_with_provider(facts, attached, SELLOUT)
    got = sorted(tuple(r) for r in daily_totals(rows, SELLOUT).collect())
    assert got == [
        ("SELLOUT", "A", "P", "2026/12/10", 10.0, 4.2, 3.0),
        ("SELLOUT", "A", "P", "2026/12/11", 0.0, 0.0, 1.0),
        ("SELLOUT", "A", "P", "2026/12/31", 1.0, 0.01, 1.0),
    ]
    bad = {r.daily: r.reason for r in validate_day_labels(facts, SELLOUT).collect()}
    assert bad == {"2026-12-12": "format", None: "missing", "2026/11/31": "impossible"}
    counts = {(r.client, r.scrape_id): (r.n_rows, r.n_bad_day, r.first_day, r.last_day)
              for r in scrape_row_counts(facts, attached, SELLOUT).collect()}
    assert counts == {("A", 1): (8, 3, "2026/12/10", "2026/12/31"), ("B", 1): (0, 0, None, None)}
    flagged = spark.createDataFrame([("SELLOUT", "A", "P", "2026/12/10")], "report_type string, client string, provider string, daily string")
    per_run = run_day_totals(rows, SELLOUT)
    src = [tuple(r) for r in flagged_day_sources(per_run, flagged, SELLOUT).collect()]
    same = sorted(tuple(r) for r in daily_totals_from_runs(per_run, SELLOUT).collect())
    assert same == got
    assert src == [("SELLOUT", "A", "P", "2026/12/10", 1, 3)]


def test_shared_config_id_gives_rows_to_both_providers(spark):
    from decimal import Decimal as D
    attached = spark.createDataFrame(
        [("A", 1, "SELLOUT", "P1", 10), ("A", 1, "SELLOUT", "P2", 10), ("A", 1, "INVENTORY", "P3", 11)],
        "client string, scrape_id long, report_type string, provider string, config_report_id int")
    facts = _facts(spark, [("A", 1, "2026/12/10", 5, D("1.00"))])
    ext = X.extract(facts, attached, SELLOUT).collect()
    assert sorted(r.provider for r in ext) == ["P1", "P2"]
    assert X.semi_join_scrapes(facts, attached, SELLOUT).count() == 1


def test_config_for_listed_clients(spark):
    config = spark.createDataFrame([("A", "SELLOUT", "P", 1), ("a", "SELLOUT", "P", 2)], S.REPORT_CONFIG)
    clients = spark.createDataFrame([("A", 1), ("Z", 9)], S.CLIENT_IDS)
    got = [tuple(r) for r in X.select_report_config(config, clients).collect()]
    assert got == [("SELLOUT", "A", "P", 1)]
    assert X.select_report_config(config, clients, "INVENTORY").count() == 0


def test_range_filter_keeps_every_match_when_the_side_is_not_small(spark):
    from feed_audit.operators.sizing import reduce_to

    big = spark.createDataFrame([(i, f"r{i}") for i in range(100)], "scrape_id long, v string")
    small = spark.createDataFrame([(5,), (50,), (95,)], "scrape_id long")
    narrowed, side = reduce_to(big, small, "scrape_id", max_rows=1)
    assert sorted(r.scrape_id for r in narrowed.join(side, "scrape_id").collect()) == [5, 50, 95]
    empty, _ = reduce_to(big, small.where("scrape_id < 0"), "scrape_id")
    assert empty.count() == 0
