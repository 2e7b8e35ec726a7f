"""Laws the jobs must keep, checked on the stored tables."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tempora.functions.dates import month_calendar
from tempora.operators import snapshots, spans
from tempora.plans import enrollment, events, subscriptions
from tempora.session import new_location
from tempora.sources.tables import load

YEAR = (dt.date(2024, 1, 1), dt.date(2024, 12, 31))


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_month_expansion_equals_the_calendar_join(spark, sf01):
    member_spans = load(spark, sf01, "member_spans")
    exploded = spans.expand_months(member_spans, "enrollment_start", "enrollment_end", *YEAR)
    joined = spans.join_overlaps(
        member_spans, month_calendar(spark, *YEAR), ("enrollment_start", "enrollment_end"), ("month_start", "month_end")
    )
    cols = ["member_id", "enrollment_start", "enrollment_end", "yearmonth"]
    assert _same(exploded.select(cols), joined.select(cols))


def test_built_history_has_no_gaps_or_overlaps_and_one_current_row(spark, sf01):
    hist = subscriptions.build_plan_history(spark, sf01)
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    chained = hist.withColumn("next_from", F.lead("valid_from").over(w))
    broken = chained.where(F.col("next_from").isNotNull() & (F.date_add("valid_to", 1) != F.col("next_from")))
    assert broken.count() == 0
    currents = hist.groupBy("customer_id").agg(F.count(F.when(F.col("is_current"), 1)).alias("n"))
    assert currents.where("n != 1").count() == 0
    assert chained.where(F.col("next_from").isNull() & ~F.col("is_current")).count() == 0


def test_resolution_is_the_same_for_any_file_order_and_partitioning(spark, sf01):
    rows = load(spark, sf01, "enrollment_snapshots")
    keys, version, ties = ["member_id", "enrollment_start"], "file_received_date", ["enrollment_end", "plan_code"]
    once = snapshots.resolve_snapshots(rows, keys, version, ties)
    files = [r[0] for r in rows.select(version).distinct().collect()]
    random.Random(2).shuffle(files)
    folded = None
    for f in files[:6]:
        batch = rows.where(F.col(version) == f)
        folded = batch if folded is None else snapshots.merge_snapshot(folded, batch, keys, version, ties)
    rest = rows.where(~F.col(version).isin(files[:6]))
    folded = snapshots.merge_snapshot(folded, rest, keys, version, ties)
    assert _same(once, folded)
    assert _same(once, snapshots.resolve_snapshots(rows.repartition(5, "plan_code"), keys, version, ties))


def test_fold_report_ends_at_the_one_pass_resolution(spark, sf01):
    report = enrollment.fold_snapshot_files(spark, sf01).orderBy("file_received_date").collect()
    resolved = enrollment.resolve_enrollment_snapshots(spark, sf01)
    assert report[-1].resolved_records == resolved.count()
    assert sum(r.new_records for r in report) == resolved.count()


def test_loading_polls_one_by_one_equals_loading_them_at_once_and_twice(spark, sf01):
    staged = load(spark, sf01, "staged_events")
    one_by_one, at_once = new_location(spark, "log_a"), new_location(spark, "log_b")
    events.load_polls(staged, one_by_one, loads=1000)
    events.load_polls(staged, at_once)
    events.load_polls(staged, at_once)
    a, b = spark.read.parquet(one_by_one), spark.read.parquet(at_once)
    assert _same(a, b)
    events.audit_log(b)


def test_concurrent_loaders_converge_on_the_single_loader_log(spark, sf01):
    cols = ["event_hash", *events.CONTENT, "first_poll_id", "first_seen_at"]
    shared = events.concurrent_event_loaders(spark, sf01).select(cols)
    single = events.ingest_event_polls(spark, sf01).select(cols)
    assert _same(shared, single)


def test_session_summaries_equal_spark_session_windows(spark, sf01):
    from tempora.operators import islands

    logins_df = load(spark, sf01, "user_logins").where(F.col("logged_in_at").isNotNull())
    ours = islands.summarize_sessions(logins_df, ["user_id"], "logged_in_at", dt.timedelta(minutes=30))
    native = logins_df.groupBy("user_id", F.session_window("logged_in_at", "30 minutes")).agg(
        F.min("logged_in_at").alias("session_start"),
        F.max("logged_in_at").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    )
    cols = ["user_id", "session_start", "session_end", "event_count"]
    assert _same(ours.select(cols), native.select(cols))


def test_applying_changes_in_order_equals_building_from_all_of_them(spark, sf01):
    from tempora.operators import history

    changes = load(spark, sf01, "plan_changes").distinct()
    keys, attrs = ["customer_id"], ["plan_code"]
    survivors = history.latest_changes(changes, keys, "effective_date", ["recorded_at"], attrs)
    first_day = survivors.groupBy(*keys).agg(F.min("effective_date").alias("effective_date"))
    firsts = survivors.join(first_day, [*keys, "effective_date"])
    later = survivors.join(first_day, [*keys, "effective_date"], "left_anti")
    base = history.build_history(firsts, keys, "effective_date", attrs, skip_unchanged=False)
    applied, rejected = history.apply_changes(base, later, keys, "effective_date", attrs)
    built = history.build_history(survivors, keys, "effective_date", attrs, skip_unchanged=False)
    cols = [*keys, *attrs, "valid_from", "valid_to", "is_current"]
    assert rejected.count() == 0
    assert _same(applied.select(cols), built.select(cols))
