"""Edge cases: ties, NULLs, exact thresholds, reversed spans, back-dated changes."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tempora.functions.dates import OPEN_END
from tempora.functions.hashing import content_hash
from tempora.operators import history, ingest, islands, snapshots, spans, windows
from tempora.session import new_location
from tempora.sources import csv, tables

d = dt.date
t = dt.datetime
YEAR = (d(2024, 1, 1), d(2024, 12, 31))


def test_tie_break_picks_the_same_winner_under_any_partitioning(spark):
    rows = [(1, d(2024, 1, 1), d(2024, 1, 2), p) for p in ("B", "A", "C", None)]
    df = spark.createDataFrame(rows, "k int, v date, e date, p string")
    winners = {
        tuple(snapshots.resolve_snapshots(df.repartition(n), ["k"], "v", ["p"]).first()) for n in (1, 3, 7)
    }
    assert winners == {(1, d(2024, 1, 1), d(2024, 1, 2), "C")}


def test_shifted_start_is_a_new_record_and_a_null_plan_wins(spark):
    rows = [
        (d(2024, 1, 1), 1, d(2024, 1, 1), OPEN_END, "GOLD"),
        (d(2024, 2, 1), 1, d(2024, 1, 3), OPEN_END, "GOLD"),
        (d(2024, 3, 1), 1, d(2024, 1, 1), OPEN_END, None),
    ]
    df = spark.createDataFrame(rows, "f date, m int, s date, e date, p string")
    got = sorted(tuple(r) for r in snapshots.resolve_snapshots(df, ["m", "s"], "f", ["e", "p"]).collect())
    assert got == sorted([(d(2024, 3, 1), 1, d(2024, 1, 1), OPEN_END, None), (d(2024, 2, 1), 1, d(2024, 1, 3), OPEN_END, "GOLD")])


def _spans(spark, rows):
    return spark.createDataFrame(rows, "m int, s date, e date")


def test_two_spans_in_one_month_give_two_span_months_and_one_member_month(spark):
    df = _spans(spark, [(1, d(2024, 3, 1), d(2024, 3, 5)), (1, d(2024, 3, 20), d(2024, 3, 25))])
    assert spans.expand_months(df, "s", "e", *YEAR).count() == 2
    assert spans.member_months(df, ["m"], "s", "e", *YEAR).count() == 1


def test_open_span_stops_at_horizon_and_outside_span_gives_nothing(spark):
    df = _spans(spark, [(1, d(2024, 11, 5), OPEN_END), (2, d(2019, 1, 1), d(2019, 6, 1)), (3, d(2026, 1, 1), OPEN_END)])
    got = sorted((r.m, r.yearmonth) for r in spans.expand_months(df, "s", "e", *YEAR).collect())
    assert got == [(1, 202411), (1, 202412)]


def test_null_and_reversed_spans(spark):
    df = _spans(
        spark,
        [(1, d(2024, 6, 1), None), (2, d(2024, 6, 20), d(2024, 6, 15)), (3, d(2024, 8, 20), d(2024, 6, 15))],
    )
    got = sorted((r.m, r.yearmonth) for r in spans.expand_months(df, "s", "e", *YEAR).collect())
    assert got == [(2, 202406)]
    weights = spans.prorate_months(df, "s", "e", *YEAR).first()
    assert (weights.weight_half, weights.weight_days) == (0.5, 0.0)


def test_join_overlaps_bounds_open_ends(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(300):
        a = d(2023, 6, 1) + dt.timedelta(days=rnd.randrange(900))
        b = a + dt.timedelta(days=rnd.randrange(-20, 200))
        rows.append((i, a, rnd.choice([b, OPEN_END, None])))
    df = _spans(spark, rows)
    periods = spark.createDataFrame(
        [(q, d(2024, 3 * q - 2, 1), d(2024, 3 * q, 28)) for q in range(1, 5)], "q int, ps date, pe date"
    )
    joined = spans.join_overlaps(df, periods, ("s", "e"), ("ps", "pe"))
    ever = periods.withColumn("pe", F.lit(OPEN_END))
    assert spans.join_overlaps(df, ever, ("s", "e"), ("ps", "pe")).count() > len(rows)
    brute = {
        (i, q)
        for i, a, b in rows
        if a is not None and b is not None
        for q, ps, pe in [(q, d(2024, 3 * q - 2, 1), d(2024, 3 * q, 28)) for q in range(1, 5)]
        if a <= pe and b >= ps
    }
    assert sorted((r.m, r.q) for r in joined.collect()) == sorted(brute)


CONTENT = ["event_id", "user_id", "event_type", "occurred_at", "payload"]


def _events(spark, rows):
    return spark.createDataFrame(
        rows, "event_id string, user_id bigint, event_type string, occurred_at timestamp_ntz, payload string"
    )


def test_repeat_inside_one_batch_is_stored_once(spark):
    row = ("e1", 1, "click", t(2024, 9, 1, 10), "{}")
    log = new_location(spark, "test_log")
    ingest.ingest_batch(_events(spark, [row, row]), log, CONTENT, "occurred_at", seen_at=t(2024, 9, 2))
    assert spark.read.parquet(log).count() == 1


def test_null_payload_breaks_the_pipe_hash_but_not_the_json_hash(spark):
    df = _events(spark, [("e1", 1, "click", t(2024, 9, 1, 10), None)])
    assert df.select(content_hash(CONTENT).alias("h")).first().h is None
    log = new_location(spark, "test_log")
    with pytest.raises(PySparkException):
        ingest.ingest_batch(df, log, CONTENT, "occurred_at", seen_at=t(2024, 9, 2), algorithm="md5", encoding="pipe")
    assert ingest.read_log(spark, log) is None or spark.read.parquet(log).count() == 0
    ingest.ingest_batch(df, log, CONTENT, "occurred_at", seen_at=t(2024, 9, 2))
    assert spark.read.parquet(log).count() == 1


def test_moving_a_pipe_keeps_the_md5_hash_and_changes_the_sha256_hash(spark):
    df = spark.createDataFrame([("a|", "b"), ("a", "|b")], "x string, y string")
    md5 = {r.h for r in df.select(content_hash(["x", "y"]).alias("h")).collect()}
    sha = {r.h for r in df.select(content_hash(["x", "y"], "sha256", "json").alias("h")).collect()}
    assert len(md5) == 1 and len(sha) == 2
    nulls = _events(spark, [("a", None, "b", t(2024, 9, 1), "null"), ("a", None, "b", t(2024, 9, 1), None)])
    assert nulls.select(content_hash(CONTENT, "sha256", "json").alias("h")).distinct().count() == 2


def test_known_id_with_new_payload_is_new_content_but_not_a_new_key(spark):
    first = _events(spark, [("e1", 1, "click", t(2024, 9, 1, 10), "{}")])
    second = _events(spark, [("e1", 1, "click", t(2024, 9, 1, 10), '{"fixed":1}')])
    log = new_location(spark, "test_log")
    for batch in (first, second):
        ingest.ingest_batch(batch, log, CONTENT, "occurred_at", seen_at=t(2024, 9, 2))
    assert spark.read.parquet(log).count() == 2
    keyed = ingest.insert_if_absent(None, first, ["event_id"], ["occurred_at"])
    keyed = ingest.insert_if_absent(keyed, second, ["event_id"], ["occurred_at"])
    assert [r.payload for r in keyed.collect()] == ["{}"]


def _logins(spark, rows):
    return spark.createDataFrame(rows, "u int, ts timestamp_ntz")


def test_gap_of_exactly_30_minutes_stays_and_one_microsecond_more_breaks(spark):
    base = t(2024, 9, 1, 9)
    rows = [(1, base), (1, base + dt.timedelta(minutes=30)), (2, base), (2, base + dt.timedelta(minutes=30, microseconds=1))]
    got = islands.summarize_sessions(_logins(spark, rows), ["u"], "ts", dt.timedelta(minutes=30))
    assert sorted((r.u, r.session_num) for r in got.collect()) == [(1, 1), (2, 1), (2, 2)]


def test_same_instant_and_null_time(spark):
    base = t(2024, 9, 1, 9)
    got = islands.summarize_sessions(_logins(spark, [(1, base), (1, base), (1, None)]), ["u"], "ts", dt.timedelta(minutes=30))
    assert [(r.session_num, r.event_count, r.duration_minutes) for r in got.collect()] == [(1, 2, 0.0)]
    gaps = islands.event_gaps(_logins(spark, [(1, base), (1, base)]), ["u"], "ts")
    assert sorted((r.minutes_since_prev is None, r.minutes_since_prev) for r in gaps.collect()) == [
        (False, 0.0),
        (True, None),
    ]


def _brute_sessions(rows, gap_us):
    by_user = {}
    for u, ts in rows:
        if ts is not None:
            by_user.setdefault(u, []).append(ts)
    out = []
    for u, tss in by_user.items():
        tss.sort()
        num, prev = 0, None
        for ts in tss:
            if prev is None or (ts - prev) / dt.timedelta(microseconds=1) > gap_us:
                num += 1
            out.append((u, ts, num))
            prev = ts
    return sorted(out)


@pytest.mark.parametrize("width", [dt.timedelta(microseconds=1), dt.timedelta(minutes=7), dt.timedelta(days=400)])
def test_sessions_equal_brute_force_for_any_bucket_width(spark, width):
    rnd = random.Random(11)
    base = t(2024, 9, 1)
    rows = []
    for _ in range(600):
        u = rnd.choice([1, 1, 1, 1, 2, 3, 4])  # user 1 is hot
        ts = base + dt.timedelta(minutes=rnd.choice([0, 30, 31, 5, 120]) * rnd.randrange(50))
        rows.append((u, rnd.choice([ts, ts, ts, ts + dt.timedelta(microseconds=1), None])))
    df = _logins(spark, rows)
    got = islands.assign_sessions(df, ["u"], "ts", dt.timedelta(minutes=30), bucket_width=width)
    assert sorted((r.u, r.ts, r.session_num) for r in got.collect()) == _brute_sessions(rows, 30 * 60 * 1_000_000)
    gaps = islands.event_gaps(df, ["u"], "ts", bucket_width=width)
    brute = _brute_sessions(rows, 0)
    assert gaps.where(F.col("minutes_since_prev").isNull()).count() == len({u for u, _, _ in brute})


@pytest.mark.parametrize("width", [dt.timedelta(microseconds=1), dt.timedelta(hours=1), dt.timedelta(days=400)])
def test_state_runs_equal_brute_force_for_any_bucket_width(spark, width):
    rnd = random.Random(5)
    base = t(2024, 9, 1)
    rows = [(rnd.choice([1, 1, 2]), base + dt.timedelta(minutes=rnd.randrange(3000)), rnd.choice(["web", "ios", None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "u int, ts timestamp_ntz, ch string")
    got = islands.state_runs(df, ["u"], "ts", "ch", bucket_width=width)
    brute = []
    for u in {r[0] for r in rows}:
        ordered = sorted(((ts, ch) for uu, ts, ch in rows if uu == u), key=lambda x: (x[0], x[1] is not None, x[1] or ""))
        runs, prev = [], object()
        for ts, ch in ordered:
            if not runs or ch != prev:
                runs.append([ch, ts, ts, 0])
            runs[-1][2] = ts
            runs[-1][3] += 1
            prev = ch
        brute += [(u, i + 1, ch, a, b, n) for i, (ch, a, b, n) in enumerate(runs)]
    assert sorted(tuple(r) for r in got.select("u", "run_num", "ch", "run_start", "run_end", "row_count").collect()) == sorted(brute)


def test_single_event_session_lasts_zero_minutes(spark):
    got = islands.summarize_sessions(_logins(spark, [(1, t(2024, 9, 1))]), ["u"], "ts", dt.timedelta(minutes=30)).first()
    assert (got.session_start, got.session_end, got.duration_minutes) == (t(2024, 9, 1), t(2024, 9, 1), 0.0)


def _history(spark, rows):
    return spark.createDataFrame(rows, "c int, plan string, valid_from date, valid_to date, is_current boolean")


def _changes(spark, rows):
    return spark.createDataFrame(rows, "c int, plan string, eff date")


def test_changes_chain_open_first_versions_and_keep_no_ops(spark):
    hist = _history(spark, [(1, "A", d(2024, 1, 1), OPEN_END, True)])
    changes = _changes(spark, [(1, "B", d(2024, 3, 1)), (1, "B", d(2024, 5, 1)), (9, "X", d(2024, 2, 1))])
    new, rejected = history.apply_changes(hist, changes, ["c"], "eff", ["plan"])
    assert rejected.count() == 0
    assert sorted(tuple(r) for r in new.collect()) == [
        (1, "A", d(2024, 1, 1), d(2024, 2, 29), False),
        (1, "B", d(2024, 3, 1), d(2024, 4, 30), False),
        (1, "B", d(2024, 5, 1), OPEN_END, True),
        (9, "X", d(2024, 2, 1), OPEN_END, True),
    ]
    built = history.build_history(changes, ["c"], "eff", ["plan"], skip_unchanged=True)
    assert sorted((r.c, r.plan, r.valid_from, r.valid_to) for r in built.collect()) == [
        (1, "B", d(2024, 3, 1), OPEN_END),
        (9, "X", d(2024, 2, 1), OPEN_END),
    ]


def test_same_day_change_replaces_and_back_dated_change_is_rejected(spark):
    hist = _history(spark, [(1, "A", d(2024, 1, 1), d(2024, 5, 31), False), (1, "B", d(2024, 6, 1), OPEN_END, True)])
    changes = _changes(spark, [(1, "C", d(2024, 6, 1)), (1, "Z", d(2024, 2, 1))])
    new, rejected = history.apply_changes(hist, changes, ["c"], "eff", ["plan"])
    assert [(r.plan, r.eff) for r in rejected.collect()] == [("Z", d(2024, 2, 1))]
    assert sorted(tuple(r) for r in new.collect()) == [
        (1, "A", d(2024, 1, 1), d(2024, 5, 31), False),
        (1, "C", d(2024, 6, 1), OPEN_END, True),
    ]


def test_half_open_versions_end_where_the_next_begins(spark):
    changes = _changes(spark, [(1, "A", d(2024, 1, 1)), (1, "B", d(2024, 3, 1))])
    built = history.build_history(changes, ["c"], "eff", ["plan"], bounds="half_open")
    assert sorted((r.plan, r.valid_to) for r in built.collect()) == [("A", d(2024, 3, 1)), ("B", OPEN_END)]
    assert history.as_of(built, d(2024, 3, 1), bounds="half_open").first().plan == "B"


def test_point_in_time_join_bounds_and_unmatched_facts(spark):
    hist = _history(spark, [(1, "A", d(2024, 1, 1), d(2024, 1, 31), False), (1, "B", d(2024, 2, 1), OPEN_END, True)])
    facts = spark.createDataFrame(
        [(1, 1, d(2023, 12, 31)), (2, 1, d(2024, 1, 31)), (3, 1, d(2024, 2, 1)), (4, None, d(2024, 2, 1))],
        "id int, c int, at date",
    )
    inner = history.join_point_in_time(facts, hist, ["c"], "at")
    assert sorted((r.id, r.plan) for r in inner.collect()) == [(2, "A"), (3, "B")]
    left = history.join_point_in_time(facts, hist, ["c"], "at", how="left")
    assert sorted((r.id, r.plan is None) for r in left.collect()) == [(1, True), (2, False), (3, False), (4, True)]


def test_overlap_pairs_are_counted_without_listing_them(spark):
    rows = [
        (1, "A", d(2024, 1, 1), d(2024, 1, 31), False),
        (1, "A", d(2024, 1, 1), d(2024, 1, 31), False),
        (1, "B", d(2024, 1, 31), d(2024, 2, 5), False),
        (1, "C", d(2024, 3, 1), d(2024, 2, 1), False),
        (2, "A", d(2024, 1, 1), d(2024, 1, 1), True),
        (2, "B", d(2024, 1, 2), OPEN_END, True),
    ]
    got = dict(history.overlap_pair_counts(_history(spark, rows), ["c"]).collect())
    assert got == {1: 3, 2: 0}


def test_rows_and_range_frames_differ_across_a_missing_day(spark):
    rows = [("m", d(2024, 1, 1), D("1")), ("m", d(2024, 1, 2), D("2")), ("m", d(2024, 1, 4), D("4"))]
    df = spark.createDataFrame(rows, "k string, day date, v decimal(10,2)").withColumn("n", F.unix_date("day"))
    by_rows = windows.frame_aggregate(df, ["k"], "n", "v", "sum", "rows", -1, 0, "s")
    by_range = windows.frame_aggregate(df, ["k"], "n", "v", "sum", "range", -1, 0, "s")
    assert [float(r.s) for r in by_rows.orderBy("day").collect()] == [1, 3, 6]
    assert [float(r.s) for r in by_range.orderBy("day").collect()] == [1, 3, 4]


def test_ranks_of_9_9_4(spark):
    df = spark.createDataFrame([("m", d(2024, 1, i), D(v)) for i, v in ((1, 9), (2, 9), (3, 4))], "k string, day date, v decimal(10,2)")
    got = windows.rank_rows(df, ["k"], [F.col("v").desc()], tie_break=["day"])
    assert sorted((r.row_num, r.rnk, r.dense_rnk) for r in got.collect()) == [(1, 1, 1), (2, 1, 1), (3, 3, 2)]


def test_daily_streaks_and_merged_spans(spark):
    days = [t(2024, 9, 1, 8), t(2024, 9, 1, 23), t(2024, 9, 2, 1), t(2024, 9, 3), t(2024, 9, 5)]
    streaks = islands.daily_streaks(_logins(spark, [(1, x) for x in days]), ["u"], "ts")
    assert sorted((r.streak_start, r.streak_days) for r in streaks.collect()) == [(d(2024, 9, 1), 3), (d(2024, 9, 5), 1)]
    df = _spans(spark, [(1, d(2024, 1, 1), d(2024, 1, 10)), (1, d(2024, 1, 11), d(2024, 1, 12)),
                        (1, d(2024, 1, 2), d(2024, 1, 3)), (1, d(2024, 1, 14), OPEN_END), (1, d(2024, 2, 1), d(2024, 1, 1))])
    merged = islands.merge_spans(df, ["m"], "s", "e")
    assert sorted((r.window_start, r.window_end, r.span_count) for r in merged.collect()) == [
        (d(2024, 1, 1), d(2024, 1, 12), 3),
        (d(2024, 1, 14), OPEN_END, 1),
    ]
    gaps = islands.span_gaps(merged, ["m"]).first()
    assert (gaps.gap_start, gaps.gap_end, gaps.gap_days) == (d(2024, 1, 13), d(2024, 1, 13), 1)


def test_empty_inputs_give_empty_results(spark):
    empty = _logins(spark, [])
    assert islands.summarize_sessions(empty, ["u"], "ts", dt.timedelta(minutes=30)).count() == 0
    assert islands.daily_streaks(empty, ["u"], "ts").count() == 0
    assert spans.expand_months(_spans(spark, []), "s", "e", *YEAR).count() == 0
    assert snapshots.resolve_snapshots(_spans(spark, []), ["m"], "s").count() == 0


def test_merged_spans_equal_brute_force(spark):
    rnd = random.Random(17)
    rows = []
    for _ in range(400):
        m = rnd.choice([1, 1, 1, 2, 3])  # member 1 is hot
        a = d(2020, 1, 1) + dt.timedelta(days=rnd.randrange(1500))
        b = rnd.choice([a + dt.timedelta(days=rnd.randrange(-5, 60)), OPEN_END, None])
        rows.append((m, a, b))
    got = islands.merge_spans(_spans(spark, rows), ["m"], "s", "e")
    brute = []
    for m in {r[0] for r in rows}:
        ok = sorted((a, b) for mm, a, b in rows if mm == m and b is not None and a <= b)
        windows_ = []
        for a, b in ok:
            if windows_ and (a - windows_[-1][1]).days <= 1:
                windows_[-1][1] = max(windows_[-1][1], b)
                windows_[-1][2] += 1
            else:
                windows_.append([a, b, 1])
        brute += [(m, a, b, n) for a, b, n in windows_]
    assert sorted((r.m, r.window_start, r.window_end, r.span_count) for r in got.collect()) == sorted(brute)


def test_skip_unchanged_drops_no_op_changes_only(spark):
    hist = _history(spark, [(1, "A", d(2024, 1, 1), OPEN_END, True)])
    changes = _changes(spark, [(1, "A", d(2024, 2, 1)), (1, "B", d(2024, 3, 1)), (1, "B", d(2024, 4, 1)), (1, "A", d(2024, 5, 1))])
    new, _ = history.apply_changes(hist, changes, ["c"], "eff", ["plan"], skip_unchanged=True)
    assert sorted(tuple(r) for r in new.collect()) == [
        (1, "A", d(2024, 1, 1), d(2024, 2, 29), False),
        (1, "A", d(2024, 5, 1), OPEN_END, True),
        (1, "B", d(2024, 3, 1), d(2024, 4, 30), False),
    ]


def test_unseen_rows_reads_only_the_target_hashes(spark):
    target = ingest.with_hash(_events(spark, [("e1", 1, "click", t(2024, 9, 1), None)]), CONTENT)
    batch = _events(spark, [("e1", 1, "click", t(2024, 9, 1), None), ("e2", 1, "click", t(2024, 9, 1), None)])
    fresh = ingest.unseen_rows(batch, target, CONTENT)
    assert [r.event_id for r in fresh.collect()] == ["e2"]


def test_rolling_means_round_half_away_from_zero_exactly(spark):
    from decimal import ROUND_HALF_UP

    rnd = random.Random(23)
    values = [D(rnd.randrange(-500, 500)) / 100 for _ in range(300)] + [D("1.00"), D("1.01"), D("-1.00"), D("-1.01")]
    rows = [("m", d(2024, 1, 1) + dt.timedelta(days=i), v if i % 17 else None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, day date, v decimal(10,2)")
    got = windows.rolling_average(df, ["k"], ["day"], "v", 1, 1, out="avg").orderBy("day").collect()
    for i, row in enumerate(got):
        frame = [r[2] for r in rows[max(0, i - 1) : i + 2] if r[2] is not None]
        want = (sum(frame) / len(frame)).quantize(D("0.01"), rounding=ROUND_HALF_UP) if frame else None
        assert row.avg == want, (i, frame, row.avg, want)


def test_skip_unchanged_also_applies_to_unknown_keys(spark):
    hist = _history(spark, [(1, "A", d(2024, 1, 1), OPEN_END, True)])
    changes = _changes(spark, [(9, "X", d(2024, 2, 1)), (9, "X", d(2024, 3, 1)), (9, "Y", d(2024, 4, 1))])
    new, _ = history.apply_changes(hist, changes, ["c"], "eff", ["plan"], skip_unchanged=True)
    assert sorted(tuple(r) for r in new.where("c = 9").collect()) == [
        (9, "X", d(2024, 2, 1), d(2024, 3, 31), False),
        (9, "Y", d(2024, 4, 1), OPEN_END, True),
    ]


def _apply_by_hand(hist_rows, change_rows, skip):
    """The change rules written out in plain Python for one set of rows."""
    out, rejected = [], []
    by_key = {}
    for c, plan, eff in change_rows:
        by_key.setdefault(c, {})[eff] = plan
    keys = {r[0] for r in hist_rows} | set(by_key)
    for c in keys:
        rows = [list(r) for r in hist_rows if r[0] == c]
        changes = sorted(by_key.get(c, {}).items())
        latest = max((r[2] for r in rows), default=None)
        rejected += [(c, eff, plan) for eff, plan in changes if latest is not None and eff < latest]
        applied = [(eff, plan) for eff, plan in changes if latest is None or eff >= latest]
        cur_at_l = [r for r in rows if r[4] and r[2] == latest]
        replace = applied and applied[0][0] == latest and cur_at_l
        if skip:
            kept, before = [], (cur_at_l[0][1] if cur_at_l else None)
            has_before = bool(cur_at_l)
            for i, (eff, plan) in enumerate(applied):
                if has_before and plan == before and not (i == 0 and replace):
                    continue
                kept.append((eff, plan))
                before, has_before = plan, True
            applied = kept
        opening = applied[1:] if replace else applied
        first_open = opening[0][0] if opening else None
        for r in rows:
            if r[4]:
                if replace and r[2] == latest:
                    r[1] = applied[0][1]
                if first_open is not None:
                    r[3], r[4] = first_open - dt.timedelta(days=1), False
            out.append(tuple(r))
        for i, (eff, plan) in enumerate(applied):
            if replace and i == 0:
                continue
            nxt = applied[i + 1][0] if i + 1 < len(applied) else None
            out.append((c, plan, eff, nxt - dt.timedelta(days=1) if nxt else OPEN_END, nxt is None))
    return sorted(out), sorted(rejected)


@pytest.mark.parametrize("skip", [False, True])
def test_apply_changes_follows_the_rules_on_random_rows(spark, skip):
    rnd = random.Random(31 if skip else 29)
    hist_rows, change_rows = [], []
    for c in range(1, 40):
        start = d(2024, 1, 1) + dt.timedelta(days=rnd.randrange(60))
        plan = rnd.choice("ABC")
        if rnd.random() < 0.3:
            hist_rows.append((c, rnd.choice("ABC"), start - dt.timedelta(days=40), start - dt.timedelta(days=1), False))
        hist_rows.append((c, plan, start, OPEN_END, rnd.random() < 0.85))
        for _ in range(rnd.randrange(4)):
            eff = start + dt.timedelta(days=rnd.choice([-10, 0, 0, 5, 20, 40, 41, 70]))
            change_rows.append((c, rnd.choice("ABC"), eff))
    for c in range(100, 104):
        for k in range(3):
            change_rows.append((c, rnd.choice("AB"), d(2024, 5, 1) + dt.timedelta(days=10 * k)))
    # One survivor per key and day, as the operator's deduplication keeps.
    change_rows = list({(c, eff): (c, plan, eff) for c, plan, eff in change_rows}.values())
    hist = _history(spark, hist_rows)
    changes = _changes(spark, change_rows)
    new, rejected = history.apply_changes(hist, changes, ["c"], "eff", ["plan"], skip_unchanged=skip)
    want_rows, want_rejected = _apply_by_hand(hist_rows, change_rows, skip)
    assert sorted(tuple(r) for r in new.collect()) == want_rows
    assert sorted((r.c, r.eff, r.plan) for r in rejected.collect()) == want_rejected


def test_replayed_contents_without_a_date_are_stored_once(spark, tmp_path):
    rows = [("a", 1, "click", None, "x"), ("b", 1, "click", dt.datetime(2024, 9, 1), None)]
    batch = _events(spark, rows).withColumn("poll_id", F.lit(1).cast("long"))
    for _ in range(3):
        ingest.ingest_batch(batch, str(tmp_path / "log"), CONTENT, "occurred_at", batch_col="poll_id")
    assert ingest.read_log(spark, str(tmp_path / "log")).count() == 2


def test_a_lower_poll_that_lands_later_is_the_first(spark, tmp_path):
    log = str(tmp_path / "log")
    for poll in (2, 1, 3, 1):
        batch = _events(spark, [("a", 1, "click", dt.datetime(2024, 9, 1), "x")]).withColumn("poll_id", F.lit(poll).cast("long"))
        ingest.ingest_batch(batch, log, CONTENT, "occurred_at", batch_col="poll_id")
    assert [r.first_poll_id for r in ingest.read_first_sightings(spark, log).collect()] == [1]


def test_a_table_can_replace_itself(spark, tmp_path):
    folder = str(tmp_path / "with space")
    spark.range(5).coalesce(1).write.parquet(folder)
    (file,) = (p for p in os.listdir(folder) if p.endswith(".parquet"))
    os.rename(f"{folder}/{file}", tmp_path / "single.parquet")
    spark.range(5).write.mode("overwrite").parquet(folder)
    home = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    for path, rows in ((folder, 6), (f"file:{folder}", 7), (os.path.relpath(folder, home), 8), (str(tmp_path / "single.parquet"), 6)):
        stored = spark.read.parquet(path)
        tables.write_table(stored.union(stored.limit(1)), path, mode="overwrite")
        assert spark.read.parquet(path).count() == rows


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(5).write.parquet(path)
    with pytest.raises(Exception, match="made to fail"):
        tables.write_table(spark.range(9).selectExpr("assert_true(id < 8, 'made to fail') AS x"), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5


def test_csv_keeps_spaces_around_text(spark, tmp_path):
    csv.write_csv(spark.createDataFrame([(" a ", 1)], "t string, n int"), str(tmp_path / "c"))
    assert csv.read_csv(spark, str(tmp_path / "c"), "t string, n int").first().t == " a "
