"""Eligibility jobs: stacked snapshot files and coverage spans.

``enrollment_snapshots`` stacks monthly eligibility files; a record is a
(member_id, enrollment_start). ``member_spans`` holds coverage spans as
supplied. Month rosters cover calendar 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import month_calendar, quarter_calendar, yearmonth
from tempora.operators.islands import merge_spans, span_gaps
from tempora.operators.snapshots import (
    merge_snapshot,
    reported_versions,
    resolve_snapshots,
    snapshot_history,
    snapshot_revisions,
)
from tempora.operators.spans import expand_months, join_overlaps, member_months, prorate_months
from tempora.plans._output import keep
from tempora.session import new_location
from tempora.sources.tables import conform, load, save_and_reload

RECORD = ["member_id", "enrollment_start"]
FILE = "file_received_date"
REPORTED = ["enrollment_end", "plan_code"]
YEAR_FIRST = dt.date(2024, 1, 1)
YEAR_LAST = dt.date(2024, 12, 31)

RESOLVED_COLUMNS = (
    "member_id bigint, enrollment_start date, enrollment_end date, plan_code string, "
    "resolved_from_file date"
)
FOLD_COLUMNS = "file_received_date date, records_in_file bigint, resolved_records bigint, new_records bigint"
REVISION_COLUMNS = (
    "member_id bigint, enrollment_start date, file_received_date date, prev_file_date date, "
    "prev_end date, new_end date, prev_plan string, new_plan string"
)
SPAN_HISTORY_COLUMNS = (
    "member_id bigint, enrollment_start date, enrollment_end date, plan_code string, "
    "valid_from date, valid_to date, is_current boolean"
)
CONFLICT_COLUMNS = (
    "file_received_date date, member_id bigint, enrollment_start date, row_count bigint, "
    "distinct_versions bigint"
)
MONTH_COLUMNS = "member_id bigint, yearmonth int, month_start date, month_end date"
PRORATE_COLUMNS = (
    "member_id bigint, enrollment_start date, enrollment_end date, yearmonth int, "
    "weight_full double, weight_half double, weight_days double"
)
QUARTER_COLUMNS = (
    "member_id bigint, enrollment_start date, enrollment_end date, quarter int, "
    "quarter_start date, quarter_end date"
)
WINDOW_COLUMNS = "member_id bigint, window_start date, window_end date, span_count bigint"
GAP_COLUMNS = "member_id bigint, gap_start date, gap_end date, gap_days int"
ENROLLED_COLUMNS = "yearmonth int, month_start date, members bigint"
FULL_YEAR_COLUMNS = "member_id bigint, first_covered_start date"
FILE_CHANGE_COLUMNS = (
    "file_received_date date, records bigint, added bigint, changed bigint, unchanged bigint, dropped bigint"
)


def _resolve(snapshots: DataFrame) -> DataFrame:
    """Resolve snapshot rows; output columns of the resolved table."""
    won = resolve_snapshots(snapshots, RECORD, FILE, tie_break=REPORTED)
    return won.withColumnRenamed(FILE, "resolved_from_file")


def _as_snapshot(resolved: DataFrame) -> DataFrame:
    return resolved.withColumnRenamed("resolved_from_file", FILE)


def resolve_enrollment_snapshots(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The latest reported version of every member span, keeping dropped spans.

    Winner per record: newest file, then latest end (NULL earliest), then
    greatest plan (NULL lowest). The resolved table is written and returned.
    """
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    return keep(spark, _resolve(snapshots), "resolved_enrollment", RESOLVED_COLUMNS, out)


def _newest_file(snapshots: DataFrame) -> dt.date | None:
    return snapshots.agg(F.max(FILE)).first()[0]


def merge_latest_snapshot_file(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Incremental load: fold the newest file into the table resolved from all earlier files.

    The earlier state is built and stored first; the merge is written to a
    new location and equals a one-pass resolution of every file.
    """
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    newest = _newest_file(snapshots)
    earlier = save_and_reload(
        conform(_resolve(snapshots.where(F.col(FILE) < F.lit(newest))), RESOLVED_COLUMNS),
        new_location(spark, "resolved_before_newest"),
    )
    merged = merge_snapshot(
        _as_snapshot(earlier).select(*snapshots.columns),
        snapshots.where(F.col(FILE) == F.lit(newest)),
        RECORD,
        FILE,
        tie_break=REPORTED,
    )
    return keep(spark, merged.withColumnRenamed(FILE, "resolved_from_file"), "resolved_merged", RESOLVED_COLUMNS, out)


def fold_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files one at a time in date order and report the resolved size after each.

    Every intermediate resolved table is written, so each step starts from
    stored data. The input is stored by file date first, so that a step reads
    its own file only. The file list is one date per delivered file.
    """
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    by_file = snapshots.hint("rebalance", F.col(FILE))
    snapshots = save_and_reload(by_file, new_location(spark, "snapshot_files"), [FILE]).select(snapshots.columns)
    files = [r[0] for r in snapshots.select(FILE).distinct().orderBy(FILE).collect()]
    resolved = None
    sizes = []
    for f in files:
        batch = snapshots.where(F.col(FILE) == F.lit(f))
        merged = (
            resolve_snapshots(batch, RECORD, FILE, tie_break=REPORTED)
            if resolved is None
            else merge_snapshot(resolved, batch, RECORD, FILE, tie_break=REPORTED)
        )
        resolved = save_and_reload(merged, new_location(spark, "resolved_fold"))
        sizes.append(resolved.groupBy().count().select(F.lit(f).alias(FILE), F.col("count").alias("resolved_records")))
    report = sizes[0]
    for s in sizes[1:]:
        report = report.unionByName(s)
    per_file = snapshots.select(FILE, *RECORD).distinct().groupBy(FILE).agg(F.count(F.lit(1)).alias("records_in_file"))
    first_seen = snapshots.groupBy(*RECORD).agg(F.min(FILE).alias(FILE)).groupBy(FILE).agg(
        F.count(F.lit(1)).alias("new_records")
    )
    result = report.join(per_file, FILE).join(first_seen, FILE, "left").fillna(0, ["new_records"])
    return conform(result, FOLD_COLUMNS)


def snapshot_dropped_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved spans that the newest file no longer reports."""
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    newest = _newest_file(snapshots)
    in_newest = snapshots.where(F.col(FILE) == F.lit(newest)).select(*RECORD)
    return conform(_resolve(snapshots).join(in_newest, RECORD, "left_anti"), RESOLVED_COLUMNS)


def snapshot_span_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file that reports a different end or plan for a span than the previous file."""
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    rev = snapshot_revisions(snapshots, RECORD, FILE, REPORTED)
    return conform(
        rev.select(
            *RECORD,
            FILE,
            F.col("prev_" + FILE).alias("prev_file_date"),
            F.col("prev_enrollment_end").alias("prev_end"),
            F.col("enrollment_end").alias("new_end"),
            F.col("prev_plan_code").alias("prev_plan"),
            F.col("plan_code").alias("new_plan"),
        ),
        REVISION_COLUMNS,
    )


def snapshot_span_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Type 2 history of each span's reported end and plan across files; written and returned."""
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    hist = snapshot_history(snapshots, RECORD, FILE, REPORTED)
    return keep(spark, hist, "snapshot_span_history", SPAN_HISTORY_COLUMNS, out)


def snapshot_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records one file reports more than once, with how many distinct versions."""
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    groups = snapshots.groupBy(FILE, *RECORD).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*REPORTED)).alias("distinct_versions"),
    )
    return conform(groups.where(F.col("row_count") > 1), CONFLICT_COLUMNS)


def resolved_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024 member-month roster from the resolved spans."""
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    roster = member_months(_resolve(snapshots), ["member_id"], "enrollment_start", "enrollment_end", YEAR_FIRST, YEAR_LAST)
    return conform(roster, MONTH_COLUMNS)


def expand_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per span row and 2024 month it touches."""
    spans = load(spark, data_dir, "member_spans")
    return conform(expand_months(spans, "enrollment_start", "enrollment_end", YEAR_FIRST, YEAR_LAST), MONTH_COLUMNS)


def distinct_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one row per member and covered 2024 month."""
    spans = load(spark, data_dir, "member_spans")
    roster = member_months(spans, ["member_id"], "enrollment_start", "enrollment_end", YEAR_FIRST, YEAR_LAST)
    return conform(roster, MONTH_COLUMNS)


def prorate_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span-months weighted by the half-month rule and by the share of days covered."""
    spans = load(spark, data_dir, "member_spans")
    return conform(prorate_months(spans, "enrollment_start", "enrollment_end", YEAR_FIRST, YEAR_LAST), PRORATE_COLUMNS)


def span_quarter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each span row paired with every 2024 quarter it shares a day with."""
    spans = load(spark, data_dir, "member_spans")
    pairs = join_overlaps(
        spans,
        quarter_calendar(spark, 2024),
        ("enrollment_start", "enrollment_end"),
        ("quarter_start", "quarter_end"),
    )
    return conform(pairs, QUARTER_COLUMNS)


def merge_coverage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's overlapping or touching spans merged into coverage windows."""
    spans = load(spark, data_dir, "member_spans")
    return conform(merge_spans(spans, ["member_id"], "enrollment_start", "enrollment_end"), WINDOW_COLUMNS)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between each member's consecutive coverage windows."""
    spans = load(spark, data_dir, "member_spans")
    windows = merge_spans(spans, ["member_id"], "enrollment_start", "enrollment_end")
    return conform(span_gaps(windows, ["member_id"]), GAP_COLUMNS)


def monthly_enrolled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct covered members per 2024 month, months without members included."""
    spans = load(spark, data_dir, "member_spans")
    roster = member_months(spans, ["member_id"], "enrollment_start", "enrollment_end", YEAR_FIRST, YEAR_LAST)
    counts = roster.groupBy("yearmonth").agg(F.count(F.lit(1)).alias("members"))
    # The calendar has exactly 12 rows, so broadcasting it is safe.
    cal = F.broadcast(month_calendar(spark, YEAR_FIRST, YEAR_LAST))
    result = cal.join(counts, "yearmonth", "left").fillna(0, ["members"])
    return conform(result, ENROLLED_COLUMNS)


def fully_enrolled_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members covered in all 12 months of 2024, with their earliest January-covering start."""
    spans = load(spark, data_dir, "member_spans")
    exp = expand_months(spans, "enrollment_start", "enrollment_end", YEAR_FIRST, YEAR_LAST)
    per_member = exp.groupBy("member_id").agg(
        F.count_distinct("yearmonth").alias("_months"),
        F.min(F.when(F.col("yearmonth") == 202401, F.col("enrollment_start"))).alias("first_covered_start"),
    )
    return conform(per_member.where(F.col("_months") == 12), FULL_YEAR_COLUMNS)


def snapshot_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, how it moves the records against the files before it.

    Each record's report in a file is its latest end, then greatest plan.
    ``added``: records no earlier file reported. ``changed`` and
    ``unchanged``: records whose end or plan differs from, or equals, their
    previous report (NULL equal to NULL). ``dropped``: records the previous
    file reported that this file does not. The file list holds one date per
    delivered file and is joined as a small table.
    """
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    files = [r[0] for r in snapshots.select(FILE).distinct().orderBy(FILE).collect()]
    following = spark.createDataFrame(list(zip(files[:-1], files[1:])), f"{FILE} date, _next_file date")
    reports = _reports_with_neighbours(snapshots)
    per_record = reports.withColumn(
        "_kind",
        F.when(F.col("prev_" + FILE).isNull(), "added")
        .when(~F.col("enrollment_end").eqNullSafe(F.col("prev_enrollment_end")), "changed")
        .when(~F.col("plan_code").eqNullSafe(F.col("prev_plan_code")), "changed")
        .otherwise("unchanged"),
    )
    counts = per_record.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_kind") == "added", 1)).alias("added"),
        F.count(F.when(F.col("_kind") == "changed", 1)).alias("changed"),
        F.count(F.when(F.col("_kind") == "unchanged", 1)).alias("unchanged"),
    )
    # A record is dropped by the file after one that reports it, unless that
    # next file reports it too. The file list is one row per file.
    nexts = per_record.join(F.broadcast(following), FILE)
    dropped = (
        nexts.where(F.col("next_" + FILE).isNull() | (F.col("next_" + FILE) != F.col("_next_file")))
        .groupBy(F.col("_next_file").alias(FILE))
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    result = counts.join(dropped, FILE, "left").fillna(0, ["dropped"])
    return conform(result, FILE_CHANGE_COLUMNS)


def _reports_with_neighbours(snapshots: DataFrame) -> DataFrame:
    """One report per record and file with the previous and next reporting file."""
    rows = reported_versions(snapshots, RECORD, FILE, REPORTED)
    w = Window.partitionBy(*RECORD).orderBy(FILE)
    for c in [FILE, *REPORTED]:
        rows = rows.withColumn("prev_" + c, F.lag(c).over(w))
    return rows.withColumn("next_" + FILE, F.lead(FILE).over(w))


# Expected-result SQL (DuckDB) stating what each job returns.
_RESOLVED_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY member_id, enrollment_start
      ORDER BY file_received_date DESC, enrollment_end DESC NULLS LAST, plan_code DESC NULLS LAST) AS rn
  FROM enrollment_snapshots
), resolved AS (
  SELECT member_id, enrollment_start, enrollment_end, plan_code, file_received_date AS resolved_from_file
  FROM ranked WHERE rn = 1
)
"""

RESOLVE_ENROLLMENT_SNAPSHOTS_SQL = _RESOLVED_SQL + "SELECT * FROM resolved"
MERGE_LATEST_SNAPSHOT_FILE_SQL = RESOLVE_ENROLLMENT_SNAPSHOTS_SQL

SNAPSHOT_DROPPED_SPANS_SQL = _RESOLVED_SQL + """
SELECT r.* FROM resolved r
WHERE NOT EXISTS (SELECT 1 FROM enrollment_snapshots s
                  WHERE s.file_received_date = (SELECT max(file_received_date) FROM enrollment_snapshots)
                    AND s.member_id = r.member_id AND s.enrollment_start = r.enrollment_start)
"""

FOLD_SNAPSHOT_FILES_SQL = """
WITH files AS (SELECT DISTINCT file_received_date FROM enrollment_snapshots),
recs AS (SELECT DISTINCT file_received_date, member_id, enrollment_start FROM enrollment_snapshots),
first_seen AS (SELECT member_id, enrollment_start, min(file_received_date) AS f FROM recs GROUP BY ALL)
SELECT files.file_received_date,
       (SELECT count(*) FROM recs WHERE recs.file_received_date = files.file_received_date) AS records_in_file,
       (SELECT count(*) FROM first_seen WHERE f <= files.file_received_date) AS resolved_records,
       (SELECT count(*) FROM first_seen WHERE f = files.file_received_date) AS new_records
FROM files
"""

_PER_FILE_SQL = """
WITH per_file AS (
  SELECT member_id, enrollment_start, file_received_date, enrollment_end, plan_code FROM (
    SELECT *, row_number() OVER (
        PARTITION BY member_id, enrollment_start, file_received_date
        ORDER BY enrollment_end DESC NULLS LAST, plan_code DESC NULLS LAST) AS rn
    FROM enrollment_snapshots) WHERE rn = 1
), lagged AS (
  SELECT *, lag(file_received_date) OVER w AS prev_file_date, lag(enrollment_end) OVER w AS prev_end,
         lag(plan_code) OVER w AS prev_plan, lead(file_received_date) OVER w AS next_file
  FROM per_file WINDOW w AS (PARTITION BY member_id, enrollment_start ORDER BY file_received_date)
)
"""

SNAPSHOT_SPAN_REVISIONS_SQL = _PER_FILE_SQL + """
SELECT member_id, enrollment_start, file_received_date, prev_file_date, prev_end,
       enrollment_end AS new_end, prev_plan, plan_code AS new_plan
FROM lagged
WHERE prev_file_date IS NOT NULL
  AND (prev_end IS DISTINCT FROM enrollment_end OR prev_plan IS DISTINCT FROM plan_code)
"""

SNAPSHOT_SPAN_HISTORY_SQL = _PER_FILE_SQL + """
, starts AS (
  SELECT * FROM lagged
  WHERE prev_file_date IS NULL OR prev_end IS DISTINCT FROM enrollment_end
        OR prev_plan IS DISTINCT FROM plan_code
)
SELECT member_id, enrollment_start, enrollment_end, plan_code, file_received_date AS valid_from,
       coalesce(CAST(lead(file_received_date) OVER w - 1 AS DATE), DATE '9999-12-31') AS valid_to,
       lead(file_received_date) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY member_id, enrollment_start ORDER BY file_received_date)
"""

SNAPSHOT_KEY_CONFLICTS_SQL = """
SELECT file_received_date, member_id, enrollment_start, count(*) AS row_count,
       count(DISTINCT (enrollment_end, plan_code)) AS distinct_versions
FROM enrollment_snapshots GROUP BY ALL HAVING count(*) > 1
"""

_MONTHS_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS month_start, CAST(last_day(m) AS DATE) AS month_end,
         CAST(year(m) * 100 + month(m) AS INTEGER) AS yearmonth
  FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
)
"""

RESOLVED_MEMBER_MONTHS_SQL = _RESOLVED_SQL + """
, months AS (
  SELECT CAST(m AS DATE) AS month_start, CAST(last_day(m) AS DATE) AS month_end,
         CAST(year(m) * 100 + month(m) AS INTEGER) AS yearmonth
  FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT DISTINCT member_id, yearmonth, month_start, month_end
FROM resolved JOIN months ON enrollment_start <= month_end AND enrollment_end >= month_start
"""

EXPAND_MEMBER_MONTHS_SQL = _MONTHS_SQL + """
SELECT member_id, yearmonth, month_start, month_end
FROM member_spans JOIN months ON enrollment_start <= month_end AND enrollment_end >= month_start
"""

DISTINCT_MEMBER_MONTHS_SQL = _MONTHS_SQL + """
SELECT DISTINCT member_id, yearmonth, month_start, month_end
FROM member_spans JOIN months ON enrollment_start <= month_end AND enrollment_end >= month_start
"""

PRORATE_MEMBER_MONTHS_SQL = _MONTHS_SQL + """
SELECT member_id, enrollment_start, enrollment_end, yearmonth, 1.0 AS weight_full,
       CASE WHEN enrollment_start > month_start AND enrollment_start <= month_end THEN 0.5 ELSE 1.0 END
         AS weight_half,
       greatest(date_diff('day', greatest(enrollment_start, month_start),
                          least(enrollment_end, month_end)) + 1, 0) / day(month_end)::DOUBLE AS weight_days
FROM member_spans JOIN months ON enrollment_start <= month_end AND enrollment_end >= month_start
"""

SPAN_QUARTER_OVERLAPS_SQL = """
WITH q AS (
  SELECT CAST(q AS INTEGER) AS quarter, make_date(2024, (q - 1) * 3 + 1, 1) AS quarter_start,
         CAST(last_day(make_date(2024, q * 3, 1)) AS DATE) AS quarter_end
  FROM range(1, 5) t(q)
)
SELECT member_id, enrollment_start, enrollment_end, quarter, quarter_start, quarter_end
FROM member_spans JOIN q ON enrollment_start <= quarter_end AND enrollment_end >= quarter_start
"""

_WINDOWS_SQL = """
WITH s AS (
  SELECT * FROM member_spans
  WHERE enrollment_start IS NOT NULL AND enrollment_end IS NOT NULL AND enrollment_start <= enrollment_end
), r AS (
  SELECT *, max(enrollment_end) OVER (PARTITION BY member_id ORDER BY enrollment_start, enrollment_end
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM s
), g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR date_diff('day', reach, enrollment_start) > 1 THEN 1 ELSE 0 END)
            OVER (PARTITION BY member_id ORDER BY enrollment_start, enrollment_end
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM r
), windows AS (
  SELECT member_id, min(enrollment_start) AS window_start, max(enrollment_end) AS window_end,
         count(*) AS span_count
  FROM g GROUP BY member_id, grp
)
"""

MERGE_COVERAGE_SPANS_SQL = _WINDOWS_SQL + "SELECT * FROM windows"

COVERAGE_GAPS_SQL = _WINDOWS_SQL + """
SELECT member_id, CAST(prev_end + 1 AS DATE) AS gap_start, CAST(window_start - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev_end, window_start) - 1 AS INTEGER) AS gap_days
FROM (SELECT *, lag(window_end) OVER (PARTITION BY member_id ORDER BY window_start) AS prev_end FROM windows)
WHERE prev_end IS NOT NULL
"""

MONTHLY_ENROLLED_COUNTS_SQL = _MONTHS_SQL + """
SELECT yearmonth, month_start, count(DISTINCT member_id) AS members
FROM months LEFT JOIN member_spans ON enrollment_start <= month_end AND enrollment_end >= month_start
GROUP BY yearmonth, month_start
"""

FULLY_ENROLLED_MEMBERS_SQL = _MONTHS_SQL + """
SELECT member_id, min(CASE WHEN yearmonth = 202401 THEN enrollment_start END) AS first_covered_start
FROM member_spans JOIN months ON enrollment_start <= month_end AND enrollment_end >= month_start
GROUP BY member_id HAVING count(DISTINCT yearmonth) = 12
"""

SNAPSHOT_FILE_CHANGES_SQL = _PER_FILE_SQL + """
, files AS (SELECT file_received_date, lead(file_received_date) OVER (ORDER BY file_received_date) AS next_file
            FROM (SELECT DISTINCT file_received_date FROM enrollment_snapshots)),
kinds AS (
  SELECT l.*, CASE WHEN prev_file_date IS NULL THEN 'added'
                   WHEN prev_end IS DISTINCT FROM enrollment_end OR prev_plan IS DISTINCT FROM plan_code THEN 'changed'
                   ELSE 'unchanged' END AS kind,
         f.next_file AS global_next
  FROM lagged l JOIN files f USING (file_received_date)
), counts AS (
  SELECT file_received_date, count(*) AS records, count(*) FILTER (WHERE kind = 'added') AS added,
         count(*) FILTER (WHERE kind = 'changed') AS changed, count(*) FILTER (WHERE kind = 'unchanged') AS unchanged
  FROM kinds GROUP BY file_received_date
), drops AS (
  SELECT global_next AS file_received_date, count(*) AS dropped FROM kinds
  WHERE global_next IS NOT NULL AND (next_file IS NULL OR next_file <> global_next)
  GROUP BY global_next
)
SELECT c.*, coalesce(d.dropped, 0) AS dropped FROM counts c LEFT JOIN drops d USING (file_received_date)
"""


MONTH_GAP_COLUMNS = "member_id bigint, yearmonth int, month_start date, month_end date"


def member_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without coverage between each member's first and last covered month."""
    spans = load(spark, data_dir, "member_spans")
    # Widened to whole months, spans leave only whole months as gaps.
    months = spans.select(
        "member_id", F.trunc("enrollment_start", "month").alias("_from"), F.last_day("enrollment_end").alias("_to")
    )
    gaps = span_gaps(merge_spans(months, ["member_id"], "_from", "_to"), ["member_id"])
    each = gaps.withColumn("month_start", F.explode(F.expr("sequence(gap_start, gap_end, INTERVAL 1 MONTH)")))
    dated = each.withColumns({"yearmonth": yearmonth("month_start"), "month_end": F.last_day("month_start")})
    return conform(dated, MONTH_GAP_COLUMNS)


MEMBER_MONTH_GAPS_SQL = """
WITH covered AS (
  SELECT member_id, year(enrollment_start) * 12 + month(enrollment_start) - 1 AS a,
         year(enrollment_end) * 12 + month(enrollment_end) - 1 AS b
  FROM member_spans WHERE enrollment_start IS NOT NULL AND enrollment_end IS NOT NULL
), reached AS (
  SELECT member_id, a, max(b) OVER (PARTITION BY member_id ORDER BY a, b
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS r
  FROM covered WHERE a <= b
), gaps AS (
  SELECT member_id, unnest(range(r + 1, a)) AS m FROM reached WHERE a > r + 1
)
SELECT member_id, m // 12 * 100 + m % 12 + 1 AS yearmonth, make_date(m // 12, m % 12 + 1, 1) AS month_start,
       last_day(make_date(m // 12, m % 12 + 1, 1)) AS month_end
FROM gaps
"""


RETROACTIVE_COLUMNS = "file_received_date date, member_id bigint, yearmonth int, change string"


def retroactive_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past member-months that each eligibility file adds to or takes from what was known before it.

    A record that a file restates moves only the months between its old and
    its new end. Adding these moves up per member and month tells when the
    month gains its first covering record or loses its last.
    """
    snapshots = load(spark, data_dir, "enrollment_snapshots").where("enrollment_start IS NOT NULL")
    oldest, newest = load(spark, data_dir, "enrollment_snapshots").agg(F.min(FILE), F.max(FILE)).first()

    def month(d) -> F.Column:
        return F.year(d) * 12 + F.month(d) - 1

    # Months from the newest file's own on are never in the past.
    before = month("enrollment_start") - 1
    upto = F.greatest(F.least(month("enrollment_end"), month(F.lit(newest)) - 1), before)
    upto = F.when(F.col("enrollment_end").isNull(), before).otherwise(upto)
    reports = reported_versions(snapshots, RECORD, FILE, REPORTED).withColumns({"_before": before, "_upto": upto})
    was = F.coalesce(F.lag("_upto").over(Window.partitionBy(*RECORD).orderBy(FILE)), F.col("_before"))
    moved = reports.withColumn("_was", was).where("_was <> _upto").select(
        FILE, "member_id", F.signum(F.col("_upto") - F.col("_was")).cast("int").alias("_step"),
        F.explode(F.sequence(F.least("_was", "_upto") + 1, F.greatest("_was", "_upto"))).alias("_month"),
    )
    moved = moved.groupBy("member_id", "_month", FILE).agg(F.sum("_step").alias("_step"))
    so_far = Window.partitionBy("member_id", "_month").orderBy(FILE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moved.withColumn("_now", F.sum("_step").over(so_far)).withColumn("_old", F.col("_now") - F.col("_step"))
    changed = counted.where((F.col("_now") == 0) != (F.col("_old") == 0))
    changed = changed.where((F.col(FILE) > F.lit(oldest)) & (F.col("_month") < month(FILE)))
    return conform(
        changed.withColumn("yearmonth", F.expr("_month div 12 * 100 + _month % 12 + 1"))
        .withColumn("change", F.when(F.col("_now") > 0, "added").otherwise("removed")),
        RETROACTIVE_COLUMNS,
    )


RETROACTIVE_MEMBER_MONTHS_SQL = """
WITH files AS (
  SELECT file_received_date AS f, lag(file_received_date) OVER (ORDER BY file_received_date) AS p
  FROM (SELECT DISTINCT file_received_date FROM enrollment_snapshots)
), resolved AS (
  SELECT f, member_id, enrollment_start, enrollment_end
  FROM files JOIN enrollment_snapshots ON file_received_date <= f
  QUALIFY row_number() OVER (PARTITION BY f, member_id, enrollment_start
                             ORDER BY file_received_date DESC, enrollment_end DESC NULLS LAST) = 1
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(enrollment_start)), max(file_received_date), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM enrollment_snapshots
), roster AS (
  SELECT DISTINCT f, member_id, m FROM resolved JOIN months ON enrollment_start <= last_day(m) AND enrollment_end >= m
), compared AS (
  SELECT f, member_id, m, true AS now, false AS old FROM roster
  UNION ALL SELECT files.f, member_id, m, false, true FROM files JOIN roster ON roster.f = files.p
)
SELECT f AS file_received_date, member_id, year(m) * 100 + month(m) AS yearmonth,
       CASE WHEN bool_or(now) THEN 'added' ELSE 'removed' END AS change
FROM compared JOIN files USING (f)
WHERE p IS NOT NULL AND m < date_trunc('month', f)
GROUP BY f, member_id, m HAVING bool_or(now) <> bool_or(old)
"""
