"""Stored tables that take small changes."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tempora.operators import ingest, spans
from tempora.operators.snapshots import resolve_snapshots
from tempora.plans import activity, events, membership
from tempora.sources.growing import DerivedTable, GrowingTable
from tempora.sources.tables import load, save_and_reload

d = dt.date


def newest(rows):
    return resolve_snapshots(rows, ["id"], "version", ["value"])


def test_small_changes_do_not_rewrite_the_table(spark, tmp_path):
    table = GrowingTable(spark, str(tmp_path), newest)
    assert table.read() is None and table.last() == -1
    rows = spark.range(3000).selectExpr("id", "5 AS version", "cast(id AS string) AS value")
    table.add(rows)
    (full,) = os.listdir(tmp_path)
    for version in (9, 1):  # an older version changes nothing
        table.add(spark.createDataFrame([(1, version, "x"), (4000 + version, version, "y")], "id long, version int, value string"))
    kinds = sorted(name.rsplit("-", 1)[1] for name in os.listdir(tmp_path))
    assert kinds == ["changes", "changes", "full"] and full in os.listdir(tmp_path)
    assert table.read().count() == 3002 and table.read().where("value = 'x'").count() == 1
    table.add(rows.withColumn("version", F.lit(7)))
    assert sum(name.endswith("-full") for name in os.listdir(tmp_path)) == 2
    assert table.read().groupBy("version").count().count() == 3 and table.read(before=1).count() == 3000


def test_any_order_and_repetition_of_loads_gives_the_newest_versions(spark, tmp_path):
    rng = random.Random(2)
    files = [[(rng.randint(1, 30), version, rng.choice("ab")) for _ in range(12)] for version in range(6)]
    schema = "id long, version int, value string"
    expected = newest(spark.createDataFrame(sum(files, []), schema))
    for order in range(2):
        rng.shuffle(files)
        table = GrowingTable(spark, str(tmp_path / str(order)), newest)
        for number, rows in enumerate(files):
            for _ in range(1 + number % 2):  # every other load is repeated
                table.add(spark.createDataFrame(rows, schema), number)
        assert sorted(table.read().collect()) == sorted(expected.collect())


def test_derived_rows_follow_their_source(spark, tmp_path):
    source = GrowingTable(spark, str(tmp_path / "s"), newest)
    big = DerivedTable(source, str(tmp_path / "d"), ["value"], lambda rows: rows.groupBy("value").count().where("count > 1"))
    schema = "id long, version int, value string"
    big.add(spark.createDataFrame([(1, 1, None), (2, 1, None), (3, 1, "a")], schema))
    assert [tuple(r) for r in big.read().collect()] == [(None, 2)]
    moved = spark.createDataFrame([(1, 2, "a")], schema)
    big.add(moved, touched=moved.unionByName(spark.createDataFrame([(1, 1, None)], schema)))
    assert [tuple(r) for r in big.read().collect()] == [("a", 2)]


def test_derived_rows_are_stored_once_for_a_large_load(spark, tmp_path):
    source = GrowingTable(spark, str(tmp_path / "s"), newest)
    table = DerivedTable(source, str(tmp_path / "d"), ["value"], lambda rows: rows.groupBy("value").count())
    rows = spark.range(6000).selectExpr("id", "1 AS version", "cast(id div 2 AS string) AS value")
    small = spark.createDataFrame([(0, 2, "1"), (1, 2, "1")], "id long, version int, value string")
    large = rows.where("id >= 2").withColumns({"version": F.lit(3), "value": F.lit("all")})
    kinds = []
    for changes, counts in ((rows, {2: 3000}), (small, {2: 2998, 4: 1}), (large, {2: 1, 5998: 1})):
        left = changes.select("id").join(source.read(), "id") if kinds else changes
        table.add(changes, touched=left.select("value").union(changes.select("value")))
        assert {r[0]: r[1] for r in table.read().groupBy("count").count().collect()} == counts
        kinds.append(sorted(name.rsplit("-", 1)[1] for name in os.listdir(tmp_path / "d")))
    assert kinds == [["full"], ["changes", "full"], ["changes", "full", "full"]]


def test_refreshing_again_changes_nothing_and_late_files_correct(spark, odd_dir, tmp_path):
    snapshots, staged = load(spark, odd_dir, "enrollment_snapshots"), load(spark, odd_dir, "staged_events")
    members = sorted(map(str, membership.refresh_member_plans(spark, odd_dir).collect()))
    days = sorted(map(str, activity.refresh_daily_activity(spark, odd_dir).collect()))
    store = str(tmp_path / "members")
    membership.load_member_files(spark, snapshots.where("month(file_received_date) > 6"), store, 12)
    assert sorted(map(str, membership.refresh_member_plans(spark, odd_dir, store, 12).collect())) == members
    before = os.listdir(f"{store}/plans")
    assert sorted(map(str, membership.refresh_member_plans(spark, odd_dir, store).collect())) == members
    assert os.listdir(f"{store}/plans") == before
    middle = staged.agg(F.percentile_approx("poll_id", 0.5)).first()[0]
    activity.load_activity(spark, staged.where(F.col("poll_id") > middle), str(tmp_path / "days"), 1)
    assert sorted(map(str, activity.refresh_daily_activity(spark, odd_dir, str(tmp_path / "days"), 1).collect())) == days


def test_a_lower_poll_that_arrives_later_is_reported_first(spark, odd_dir, tmp_path):
    staged, log = load(spark, odd_dir, "staged_events"), str(tmp_path / "log")
    middle = staged.agg(F.percentile_approx("poll_id", 0.5)).first()[0]
    events.load_polls(staged.where(F.col("poll_id") > middle), log, 1)
    columns = [*events.CONTENT, "first_poll_id", "first_seen_at"]
    found = events.ingest_event_polls(spark, odd_dir, log, 1).select(*columns)
    assert sorted(map(str, found.collect())) == sorted(map(str, events.ingest_event_polls(spark, odd_dir).select(*columns).collect()))


def test_a_batch_is_computed_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        seen.add(1)
        return value

    rows = spark.createDataFrame([(i, str(i), dt.datetime(2024, 1, 1)) for i in range(20)], "poll_id long, value string, at timestamp_ntz")
    for _ in range(3):
        before = seen.value
        batch = rows.withColumn("value", counted.asNondeterministic()("value"))
        ingest.ingest_batch(batch, str(tmp_path / "log"), ["value", "at"], "at", batch_col="poll_id")
        assert seen.value == before + 20
    assert ingest.read_log(spark, str(tmp_path / "log")).count() == 20


def test_long_spans_need_few_blocks_and_no_job_before_the_join(spark):
    rows = [(d(1974, 2, 3), d(2024, 3, 31)), (d(2024, 1, 1), d(9999, 12, 31)), (d(2024, 1, 31), d(2024, 1, 1)), (d(2024, 3, 1), d(2024, 1, 1))]
    frame = spark.createDataFrame(rows, "a date, b date")
    sizes = [r[0] for r in frame.select(F.size(spans._cover("a", "b"))).collect()]
    assert max(sizes) < 50 and sizes[2:] == [1, 0]
    spark.sparkContext.setJobGroup("overlaps", "planning")
    joined = spans.join_overlaps(frame, frame.toDF("c", "d"), ("a", "b"), ("c", "d"))
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("overlaps")
    spark.sparkContext.setJobGroup("", "")
    expected = [(a, b, c, e) for a, b in rows for c, e in rows if a <= e and b >= c]
    assert sorted(map(tuple, joined.collect())) == sorted(expected)


def test_a_load_keeps_digests_out_of_what_it_sets_aside(spark, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(ingest, "save_and_reload", lambda df, target: kept.append(df.columns) or save_and_reload(df, target))
    for poll in (1, 2):
        batch = spark.range(poll * 10).selectExpr("id AS value", "timestamp_ntz'2024-09-01' AS at", f"{poll}L AS poll_id")
        ingest.ingest_batch(batch, str(tmp_path / "log"), ["value", "at"], "at", batch_col="poll_id")
    assert len(kept) == 1 and ingest.HASH not in kept[0]
    log = ingest.read_log(spark, str(tmp_path / "log"))
    assert log.count() == 20 and log.exceptAll(ingest.with_hash(log, ["value", "at"]).select(log.columns)).isEmpty()


def test_the_audit_finds_repeated_and_missing_hashes(spark):
    for hashes in (["a", "b", "a"], ["a", None]):
        with pytest.raises(ValueError):
            events.audit_log(spark.createDataFrame([(h,) for h in hashes], "event_hash string"))
    events.audit_log(spark.createDataFrame([("a",), ("b",)], "event_hash string"))
