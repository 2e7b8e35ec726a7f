"""DataFrame operators, one module per family.

* ``snapshots``  latest version per record across stacked files
* ``spans``      month expansion, member months, proration, interval joins
* ``ingest``     content-keyed append-only loads and key audits
* ``islands``    gaps, sessions, streaks, state runs and merged spans
* ``history``    Type 2 dimensions: lookups, change application, as-of joins
* ``windows``    running totals, moving averages, ranks, deltas, shares, frames
* ``segments``   the two-level scans the islands and history operators use
"""

from tempora.operators.history import (
    apply_changes,
    apply_late_changes,
    as_of,
    build_history,
    current_rows,
    join_point_in_time,
    join_versions,
    latest_changes,
    overlap_pair_counts,
    untangle_versions,
)
from tempora.operators.ingest import (
    first_deliveries,
    ingest_batch,
    insert_if_absent,
    key_violations,
    read_log,
    unseen_rows,
    with_hash,
)
from tempora.operators.islands import (
    assign_sessions,
    daily_streaks,
    event_gaps,
    merge_spans,
    span_gaps,
    state_runs,
    summarize_sessions,
)
from tempora.operators.segments import (
    prefix_aggregate,
    segment_summaries,
    sequence_scan,
    time_bucket,
)
from tempora.operators.snapshots import (
    merge_snapshot,
    reported_versions,
    resolve_snapshots,
    snapshot_history,
    snapshot_revisions,
)
from tempora.operators.spans import expand_months, join_overlaps, member_months, prorate_months
from tempora.operators.windows import (
    frame_aggregate,
    period_delta,
    rank_rows,
    rolling_average,
    running_total,
    share_of_total,
    top_n,
)

__all__ = [
    "apply_changes",
    "apply_late_changes",
    "as_of",
    "assign_sessions",
    "build_history",
    "current_rows",
    "daily_streaks",
    "event_gaps",
    "expand_months",
    "first_deliveries",
    "frame_aggregate",
    "ingest_batch",
    "insert_if_absent",
    "join_overlaps",
    "join_point_in_time",
    "join_versions",
    "key_violations",
    "latest_changes",
    "member_months",
    "merge_snapshot",
    "merge_spans",
    "overlap_pair_counts",
    "untangle_versions",
    "period_delta",
    "prefix_aggregate",
    "prorate_months",
    "rank_rows",
    "read_log",
    "reported_versions",
    "resolve_snapshots",
    "rolling_average",
    "running_total",
    "segment_summaries",
    "sequence_scan",
    "share_of_total",
    "snapshot_history",
    "snapshot_revisions",
    "span_gaps",
    "state_runs",
    "summarize_sessions",
    "time_bucket",
    "top_n",
    "unseen_rows",
    "with_hash",
]
