"""Sinks, CSV delivery, and the streaming forms of ingest and sessions."""

import datetime as dt
import os

from tempora.functions.dates import OPEN_END
from tempora.session import new_location
from tempora.sources.csv import load_csv_table, write_csv
from tempora.sources.tables import read_table, write_table
from tempora.streaming import history_stream, ingest_stream, read_file_stream, read_history, read_sessions, resolve_stream
from tempora.streaming import resolved_table, sessionize_stream
from tempora.streaming.sessions import add_events, session_table

d = dt.date
t = dt.datetime


def test_write_modes(spark):
    target = new_location(spark, "test_table")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    write_table(df, target)
    write_table(df, target, mode="append")
    assert read_table(spark, target).count() == 4
    write_table(df.limit(1), target, mode="overwrite")
    assert read_table(spark, target).count() == 1
    write_table(read_table(spark, target).unionByName(df), target, mode="overwrite")
    assert read_table(spark, target).count() == 3
    write_table(df.limit(0), target, mode="truncate")
    assert read_table(spark, target).count() == 0
    assert read_table(spark, target).columns == ["id", "v"]


def test_csv_round_trip_keeps_awkward_text_nulls_and_open_ends(spark):
    schema = "file_received_date date, member_id bigint, enrollment_start date, enrollment_end date, plan_code string"
    # Made-up plan codes that need quoting.
    rows = [
        (d(2024, 1, 1), 1, d(2024, 1, 1), OPEN_END, 'PPO, "gold"'),
        (d(2024, 1, 1), 2, d(2023, 5, 1), None, "line\nbreak"),
        (d(2024, 2, 1), 3, d(2023, 5, 1), d(2024, 1, 31), None),
        (d(2024, 2, 1), 3, d(2023, 5, 1), d(2024, 1, 31), None),
    ]
    df = spark.createDataFrame(rows, schema)
    work = new_location(spark, "test_csv")
    write_csv(df, f"{work}/csv")
    typed = load_csv_table(spark, f"{work}/csv", schema, f"{work}/parquet")
    assert sorted(map(tuple, typed.collect()), key=repr) == sorted(rows, key=repr)


def _land(spark, rows, path, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


LOGIN_SCHEMA = "user_id bigint, logged_in_at timestamp_ntz, channel string"


def test_late_login_bridges_two_sessions_in_the_exact_stream(spark):
    work = new_location(spark, "test_stream_sessions")
    gap = dt.timedelta(minutes=30)
    _land(spark, [(1, t(2024, 9, 1, 9, 0), "web"), (1, t(2024, 9, 1, 10, 0), "web")], f"{work}/in/a", LOGIN_SCHEMA)
    for i in range(2):
        stream = read_file_stream(spark, f"{work}/in/*", LOGIN_SCHEMA, max_files_per_trigger=1)
        sessionize_stream(stream, ["user_id"], "logged_in_at", gap, f"{work}/out", f"{work}/ck").awaitTermination()
        if i == 0:
            assert read_sessions(spark, f"{work}/out", ["user_id"]).count() == 2
            _land(spark, [(1, t(2024, 9, 1, 9, 30), "ios"), (1, None, "ios")], f"{work}/in/b", LOGIN_SCHEMA)
    final = read_sessions(spark, f"{work}/out", ["user_id"]).collect()
    assert [(r.session_start, r.session_end, r.event_count, r.duration_minutes) for r in final] == [
        (t(2024, 9, 1, 9, 0), t(2024, 9, 1, 10, 0), 3, 60.0)
    ]


def test_watermarked_stream_appends_closed_sessions_once(spark):
    work = new_location(spark, "test_stream_sessions")
    gap = dt.timedelta(minutes=30)
    _land(spark, [(1, t(2024, 9, 1, 9, 0), "web"), (1, t(2024, 9, 1, 9, 10), "web")], f"{work}/in/a", LOGIN_SCHEMA)
    _land(spark, [(2, t(2024, 9, 1, 12, 0), "web")], f"{work}/in/b", LOGIN_SCHEMA)
    stream = read_file_stream(spark, f"{work}/in/*", LOGIN_SCHEMA, max_files_per_trigger=1)
    q = sessionize_stream(
        stream, ["user_id"], "logged_in_at", gap, f"{work}/out", f"{work}/ck", lateness=dt.timedelta(minutes=5)
    )
    q.awaitTermination()
    closed = spark.read.parquet(f"{work}/out").collect()
    assert [(r.user_id, r.session_start, r.event_count, r.duration_minutes) for r in closed] == [
        (1, t(2024, 9, 1, 9, 0), 2, 10.0)
    ]


EVENT_SCHEMA = (
    "poll_id bigint, polled_at timestamp_ntz, event_id string, user_id bigint, event_type string, "
    "occurred_at timestamp_ntz, payload string"
)
CONTENT = ["event_id", "user_id", "event_type", "occurred_at", "payload"]


def test_stream_ingest_survives_restart_and_redelivery(spark):
    work = new_location(spark, "test_stream_ingest")
    p1 = [(1, t(2024, 9, 1, 12), "e1", 5, "click", t(2024, 9, 1, 10), None),
          (1, t(2024, 9, 1, 12), "e2", 5, "click", t(2024, 9, 1, 11), "{}")]
    p2 = [(2, t(2024, 9, 2, 12), "e1", 5, "click", t(2024, 9, 1, 10), None),
          (2, t(2024, 9, 2, 12), "e3", 6, "view", t(2024, 8, 30, 1), "{}")]
    log, ck = f"{work}/log", f"{work}/ck"
    for name, rows in (("p1", p1), ("p2", p2), ("p1-again", p1)):
        _land(spark, rows, f"{work}/in/{name}", EVENT_SCHEMA)
        stream = read_file_stream(spark, f"{work}/in/*", EVENT_SCHEMA)
        ingest_stream(stream, log, CONTENT, "occurred_at", ck, batch_col="poll_id", seen_col="polled_at").awaitTermination()
    stored = spark.read.parquet(log)
    got = sorted((r.event_id, r.first_poll_id, r.first_seen_at) for r in stored.collect())
    assert got == [("e1", 1, t(2024, 9, 1, 12)), ("e2", 1, t(2024, 9, 1, 12)), ("e3", 2, t(2024, 9, 2, 12))]
    assert stored.select("event_hash").distinct().count() == 3


def test_a_trigger_writes_only_the_sessions_it_touches(spark):
    work, gap = new_location(spark, "test_stream_sessions"), dt.timedelta(minutes=30)
    many = [(user, t(2024, 9, day, 9), "web") for user in range(40) for day in (1, 2, 3)]
    late = [(7, t(2024, 9, 2, 9, 20), "web"), (7, t(2024, 9, 2, 8, 40), "web"), (99, t(2024, 9, 5), "web")]
    for name, rows in (("a", many), ("b", late)):
        _land(spark, rows, f"{work}/in/{name}", LOGIN_SCHEMA)
        stream = read_file_stream(spark, f"{work}/in/*", LOGIN_SCHEMA)
        sessionize_stream(stream, ["user_id"], "logged_in_at", gap, f"{work}/out", f"{work}/ck").awaitTermination()
    changes = spark.read.parquet(f"{work}/out/*-changes").collect()
    # The session of user 7 starts earlier now, so its old start is marked as absorbed.
    assert sorted((r.user_id, r.session_start, r.event_count, r.absorbed) for r in changes) == [
        (7, t(2024, 9, 2, 8, 40), 3, False), (7, t(2024, 9, 2, 9), 1, True), (99, t(2024, 9, 5), 1, False)
    ]
    assert read_sessions(spark, f"{work}/out", ["user_id"]).count() == 121
    closed = read_sessions(spark, f"{work}/out", ["user_id"], gap)
    assert closed.count() == 120 and closed.where("user_id = 99").count() == 0


def test_many_new_events_write_the_sessions_once(spark, tmp_path):
    gap, noon = dt.timedelta(minutes=30), t(2024, 9, 1, 12)
    table = session_table(spark, str(tmp_path), ["user_id"])
    # Made-up logins: some minutes of each user come in each load, and the last load joins sessions of the first two.
    loads = [[0, 70, 200], [45, 71, 300], [20, 95, 200]]
    for number, minutes in enumerate(loads):
        rows = [(user, noon + dt.timedelta(minutes=m), "web") for user in range(50) for m in minutes]
        for _ in range(2):  # a load that is repeated after a failure changes nothing
            add_events(table, spark.createDataFrame(rows, LOGIN_SCHEMA), number, ["user_id"], "logged_in_at", gap)
    assert not [name for name in os.listdir(tmp_path) if name.endswith("-changes")]
    found = read_sessions(spark, str(tmp_path), ["user_id"]).where("user_id = 7").orderBy("session_start").collect()
    assert [((r.session_start - noon).seconds // 60, r.duration_minutes, r.event_count) for r in found] == [(0, 95, 6), (200, 0, 2), (300, 0, 1)]
    assert table.read().count() == 150


def test_history_stream_takes_changes_in_any_order(spark):
    work, schema = new_location(spark, "test_stream_history"), "id long, plan string, day date, noted timestamp_ntz"
    files = {
        "a": [(1, "B", d(2024, 5, 1), t(2024, 5, 1)), (2, "A", d(2024, 1, 1), t(2024, 1, 1))],
        "b": [(1, "A", d(2024, 3, 1), t(2024, 6, 1)), (1, "C", d(2024, 5, 1), t(2024, 4, 1))],
        "again": [(1, "B", d(2024, 5, 1), t(2024, 5, 1))],
    }
    how = (["id"], "day", ["plan"], ["noted"])
    for name, rows in files.items():
        _land(spark, rows, f"{work}/in/{name}", schema)
        history_stream(read_file_stream(spark, f"{work}/in/*", schema), f"{work}/out", *how, f"{work}/ck").awaitTermination()
    assert sorted(map(tuple, read_history(spark, f"{work}/out", *how).collect())) == [
        (1, "A", d(2024, 3, 1), d(2024, 4, 30), False), (1, "B", d(2024, 5, 1), OPEN_END, True), (2, "A", d(2024, 1, 1), OPEN_END, True)
    ]


def test_resolved_stream_keeps_the_newest_version_in_any_order(spark):
    work, schema = new_location(spark, "test_stream_snapshots"), "file_date date, id long, plan string"
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    for name, rows in (("b", [(june, 1, None)]), ("a", [(may, 1, "old"), (may, 2, "kept")]), ("again", [(june, 1, None)])):
        _land(spark, rows, f"{work}/in/{name}", schema)
        stream = read_file_stream(spark, f"{work}/in/*", schema)
        resolve_stream(stream, f"{work}/out", ["id"], "file_date", ["plan"], f"{work}/ck").awaitTermination()
    assert sorted(map(tuple, resolved_table(spark, f"{work}/out", ["id"], "file_date", ["plan"]).read().collect())) == [(may, 2, "kept"), (june, 1, None)]
