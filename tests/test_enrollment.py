import pytest

from tempora.plans import enrollment as e
from conftest_shared import assert_matches_sql

JOBS = [
    (e.resolve_enrollment_snapshots, e.RESOLVE_ENROLLMENT_SNAPSHOTS_SQL),
    (e.merge_latest_snapshot_file, e.MERGE_LATEST_SNAPSHOT_FILE_SQL),
    (e.fold_snapshot_files, e.FOLD_SNAPSHOT_FILES_SQL),
    (e.snapshot_dropped_spans, e.SNAPSHOT_DROPPED_SPANS_SQL),
    (e.snapshot_span_revisions, e.SNAPSHOT_SPAN_REVISIONS_SQL),
    (e.snapshot_span_history, e.SNAPSHOT_SPAN_HISTORY_SQL),
    (e.snapshot_key_conflicts, e.SNAPSHOT_KEY_CONFLICTS_SQL),
    (e.resolved_member_months, e.RESOLVED_MEMBER_MONTHS_SQL),
    (e.expand_member_months, e.EXPAND_MEMBER_MONTHS_SQL),
    (e.distinct_member_months, e.DISTINCT_MEMBER_MONTHS_SQL),
    (e.prorate_member_months, e.PRORATE_MEMBER_MONTHS_SQL),
    (e.span_quarter_overlaps, e.SPAN_QUARTER_OVERLAPS_SQL),
    (e.merge_coverage_spans, e.MERGE_COVERAGE_SPANS_SQL),
    (e.coverage_gaps, e.COVERAGE_GAPS_SQL),
    (e.member_month_gaps, e.MEMBER_MONTH_GAPS_SQL),
    (e.monthly_enrolled_counts, e.MONTHLY_ENROLLED_COUNTS_SQL),
    (e.fully_enrolled_members, e.FULLY_ENROLLED_MEMBERS_SQL),
    (e.retroactive_member_months, e.RETROACTIVE_MEMBER_MONTHS_SQL),
    (e.snapshot_file_changes, e.SNAPSHOT_FILE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_enrollment_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
