"""The source project's demo scenarios, as small DataFrames built here."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tempora.functions.dates import OPEN_END
from tempora.operators import history, ingest, islands, snapshots, spans, windows
from tempora.session import new_location

d = dt.date
t = dt.datetime


def test_snapshot_resolution_keeps_dropped_and_corrected_spans(spark):
    rows = [
        (d(2024, 2, 1), 1, d(2024, 1, 1), OPEN_END, "GOLD"),
        (d(2024, 2, 1), 2, d(2023, 6, 1), OPEN_END, "SILVER"),
        (d(2024, 5, 1), 1, d(2024, 1, 1), OPEN_END, "GOLD"),
        (d(2024, 5, 1), 2, d(2023, 6, 1), d(2024, 4, 15), "SILVER"),
        (d(2024, 8, 1), 1, d(2024, 1, 1), d(2024, 7, 31), "GOLD"),
        (d(2024, 8, 1), 3, d(2024, 7, 15), OPEN_END, "BRONZE"),
    ]
    df = spark.createDataFrame(
        rows, "file_received_date date, member_id int, enrollment_start date, enrollment_end date, plan_code string"
    )
    keys = ["member_id", "enrollment_start"]
    got = snapshots.resolve_snapshots(df, keys, "file_received_date", ["enrollment_end", "plan_code"])
    assert sorted(tuple(r) for r in got.collect()) == sorted([
        (d(2024, 8, 1), 1, d(2024, 1, 1), d(2024, 7, 31), "GOLD"),
        (d(2024, 5, 1), 2, d(2023, 6, 1), d(2024, 4, 15), "SILVER"),
        (d(2024, 8, 1), 3, d(2024, 7, 15), OPEN_END, "BRONZE"),
    ])
    # Folding the files one at a time, in any order, gives the same table.
    files = [df.where(F.col("file_received_date") == f) for f in (d(2024, 8, 1), d(2024, 2, 1), d(2024, 5, 1))]
    folded = snapshots.resolve_snapshots(files[0], keys, "file_received_date")
    for f in files[1:]:
        folded = snapshots.merge_snapshot(folded, f, keys, "file_received_date")
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, got.collect()))


def test_member_month_expansion_omits_gap_months(spark):
    rows = [
        (1, d(2024, 1, 15), d(2024, 4, 15)),
        (1, d(2024, 8, 1), d(2024, 12, 31)),
        (2, d(2024, 3, 1), OPEN_END),
        (3, d(2024, 6, 15), d(2024, 6, 20)),
    ]
    df = spark.createDataFrame(rows, "member_id int, enrollment_start date, enrollment_end date")
    got = spans.expand_months(df, "enrollment_start", "enrollment_end", d(2024, 1, 1), d(2024, 12, 31))
    months = sorted((r.member_id, r.yearmonth) for r in got.collect())
    want = (
        [(1, 202400 + m) for m in (1, 2, 3, 4, 8, 9, 10, 11, 12)]
        + [(2, 202400 + m) for m in range(3, 13)]
        + [(3, 202406)]
    )
    assert months == sorted(want) and len(months) == 20
    row = got.where("member_id = 3").first()
    assert (row.month_start, row.month_end) == (d(2024, 6, 1), d(2024, 6, 30))


def _ingest_rows(spark, rows):
    return spark.createDataFrame(
        rows, "event_id string, user_id int, event_type string, occurred_at timestamp_ntz, payload string"
    )


def test_idempotent_ingest_adds_only_new_rows(spark):
    cols = ["event_id", "user_id", "event_type", "occurred_at", "payload"]
    e1 = ("evt_001", 42, "page_view", t(2024, 9, 1, 10, 0, 0), '{"path":"/home"}')
    e2 = ("evt_002", 42, "click", t(2024, 9, 1, 10, 0, 30), '{"button":"signup"}')
    e3 = ("evt_003", 17, "page_view", t(2024, 9, 1, 10, 1, 0), '{"path":"/pricing"}')
    e4 = ("evt_004", 17, "click", t(2024, 9, 1, 10, 1, 20), '{"button":"buy"}')
    log = new_location(spark, "test_log")
    seen = t(2024, 9, 1, 11, 0)
    ingest.ingest_batch(_ingest_rows(spark, [e1, e2, e3]), log, cols, "occurred_at", seen_at=seen)
    ingest.ingest_batch(_ingest_rows(spark, [e1, e2, e3, e4]), log, cols, "occurred_at", seen_at=t(2024, 9, 1, 12, 0))
    stored = spark.read.parquet(log)
    assert stored.count() == 4
    assert stored.where("event_id = 'evt_004'").first().first_seen_at == t(2024, 9, 1, 12, 0)
    assert stored.where("event_id = 'evt_001'").first().first_seen_at == seen
    # A replay changes nothing, timestamps included.
    ingest.ingest_batch(_ingest_rows(spark, [e1, e2, e3, e4]), log, cols, "occurred_at", seen_at=t(2024, 9, 2))
    assert spark.read.parquet(log).count() == 4
    assert ingest.key_violations(spark.read.parquet(log), ["event_hash"]).count() == 0


def test_login_sessions_with_a_30_minute_gap(spark):
    times = {1: ["09:00", "09:15", "09:35", "11:50", "12:05"], 2: ["10:00", "10:08", "10:22", "10:45"]}
    rows = [(u, t(2024, 9, 1, int(h[:2]), int(h[3:]))) for u, hs in times.items() for h in hs]
    df = spark.createDataFrame(rows, "user_id int, logged_in_at timestamp_ntz")
    got = islands.summarize_sessions(df, ["user_id"], "logged_in_at", dt.timedelta(minutes=30))
    res = sorted((r.user_id, r.session_num, r.event_count, r.duration_minutes) for r in got.collect())
    assert res == [(1, 1, 3, 35.0), (1, 2, 2, 15.0), (2, 1, 4, 45.0)]


def _plan_history(spark):
    rows = [
        (1, "STARTER", d(2023, 1, 15), d(2023, 9, 30), False),
        (1, "PRO", d(2023, 10, 1), d(2024, 5, 15), False),
        (1, "ENTERPRISE", d(2024, 5, 16), OPEN_END, True),
        (2, "PRO", d(2024, 2, 1), OPEN_END, True),
    ]
    return spark.createDataFrame(
        rows, "customer_id int, plan_code string, valid_from date, valid_to date, is_current boolean"
    )


def test_scd2_lookup_change_and_point_in_time_join(spark):
    hist = _plan_history(spark)
    assert sorted((r.customer_id, r.plan_code) for r in history.current_rows(hist).collect()) == [
        (1, "ENTERPRISE"),
        (2, "PRO"),
    ]
    assert sorted((r.customer_id, r.plan_code) for r in history.as_of(hist, d(2024, 3, 15)).collect()) == [
        (1, "PRO"),
        (2, "PRO"),
    ]
    changes = spark.createDataFrame([(2, "ENTERPRISE", d(2024, 9, 15))], "customer_id int, plan_code string, effective_date date")
    new, rejected = history.apply_changes(hist, changes, ["customer_id"], "effective_date", ["plan_code"])
    assert rejected.count() == 0
    rows = sorted(tuple(r) for r in new.where("customer_id = 2").collect())
    assert rows == [
        (2, "ENTERPRISE", d(2024, 9, 15), OPEN_END, True),
        (2, "PRO", d(2024, 2, 1), d(2024, 9, 14), False),
    ]
    assert new.count() == 5
    facts = spark.createDataFrame(
        [(1, 1, d(2023, 6, 1), D("49.00")), (2, 1, d(2024, 1, 15), D("99.00")),
         (3, 1, d(2024, 8, 1), D("499.00")), (4, 2, d(2024, 9, 20), D("499.00"))],
        "event_id int, customer_id int, occurred_at date, amount_usd decimal(10,2)",
    )
    joined = history.join_point_in_time(facts, new, ["customer_id"], "occurred_at")
    assert sorted((r.event_id, r.plan_code) for r in joined.collect()) == [
        (1, "STARTER"), (2, "PRO"), (3, "ENTERPRISE"), (4, "ENTERPRISE")
    ]


def test_window_essentials_on_two_regions(spark):
    us = [1200, 1500, 1100, 1800, 1700, 2100, 1900]
    eu = [900, 950, 1050, 1100, 1150, 1300, 1250]
    rows = [(reg, d(2024, 9, i + 1), D(v)) for reg, vals in (("US", us), ("EU", eu)) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "region string, revenue_date date, revenue_usd decimal(10,2)")
    keys, order = ["region"], ["revenue_date"]
    out = windows.running_total(df, keys, order, "revenue_usd")
    out = windows.rolling_average(out, keys, order, "revenue_usd", 2, 0, out="avg3")
    out = windows.rank_rows(out, keys, [F.col("revenue_usd").desc()])
    out = windows.period_delta(out, keys, order, "revenue_usd")
    got = {(r.region, r.revenue_date.day): r for r in out.collect()}
    assert [float(got[("US", i)].running_total) for i in range(1, 8)] == [1200, 2700, 3800, 5600, 7300, 9400, 11300]
    assert [str(got[("US", i)].avg3) for i in range(1, 8)] == [
        "1200.00", "1350.00", "1266.67", "1466.67", "1533.33", "1866.67", "1900.00"
    ]
    assert [str(got[("EU", i)].avg3) for i in range(1, 8)] == [
        "900.00", "925.00", "966.67", "1033.33", "1100.00", "1183.33", "1233.33"
    ]
    assert [got[("US", i)].rnk for i in range(1, 8)] == [6, 5, 7, 3, 4, 1, 2]
    assert [got[("EU", i)].dense_rnk for i in range(1, 8)] == [7, 6, 5, 4, 3, 1, 2]
    changes = [got[("US", i)].change for i in range(1, 8)]
    assert changes[0] is None and [float(c) for c in changes[1:]] == [300, -400, 700, -100, 400, -200]
