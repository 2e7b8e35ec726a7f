"""Physical plans: built-in expressions only, partitioned windows, pushed filters."""

import datetime as dt

import pytest

from tempora.operators import islands, spans
from tempora.__main__ import jobs
from tempora.plans import enrollment, logins, subscriptions
from tempora.sources.tables import load

JOBS = sorted(jobs().items())


def _plan(df) -> str:
    """The executed plan; after an action, only its final adaptive form."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_and_no_single_partition_window(spark, sf01, name, job):
    plan = _plan(job(spark, sf01))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    # A single-partition exchange may only gather the partial results of a
    # global aggregate (one row per task), never rows for a window or sort.
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate(keys=[]" in lines[i + 1], lines[i + 1]


def test_month_expansion_plans_no_join(spark, sf01):
    spans_df = load(spark, sf01, "member_spans")
    plan = _plan(spans.expand_months(spans_df, "enrollment_start", "enrollment_end", dt.date(2024, 1, 1), dt.date(2024, 12, 31)))
    assert "Join" not in plan and "Generate" in plan


def test_as_of_bounds_reach_the_scan(spark, sf01):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(subscriptions.plans_as_of(spark, sf01))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThanOrEqual(valid_from,2024-03-15)" in plan
    assert "GreaterThanOrEqual(valid_to,2024-03-15)" in plan
    assert "is_current" not in plan.split("ReadSchema:")[1]


def test_sequence_scan_shares_one_shuffle_of_the_rows(spark, sf01):
    df = logins.login_gaps(spark, sf01)
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 1


def test_session_summary_groups_after_the_scan_without_resorting_the_data_twice(spark, sf01):
    logins_df = load(spark, sf01, "user_logins")
    df = islands.summarize_sessions(logins_df, ["user_id"], "logged_in_at", dt.timedelta(minutes=30))
    df.collect()
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1
    assert "HashAggregate" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_session_numbers_take_one_scan(spark, sf01):
    df = logins.assign_login_sessions(spark, sf01)
    df.collect()
    assert _plan(df).count("FileScan parquet") == 1


def test_each_fold_step_reads_only_its_own_file(spark, sf01, monkeypatch):
    steps = []
    resolve = enrollment.merge_snapshot
    monkeypatch.setattr(enrollment, "merge_snapshot", lambda old, new, *a, **k: steps.append(new) or resolve(old, new, *a, **k))
    enrollment.fold_snapshot_files(spark, sf01)
    assert steps and all("PartitionFilters: [isnotnull(file_received_date" in _plan(s) for s in steps)
