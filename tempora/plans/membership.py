"""Membership jobs: the plan each member held on each day, and what follows from it.

The eligibility files may overlap and correct each other. After resolution, a day
belongs to the record that the latest file reports, then to the one that
started last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import yearmonth
from tempora.operators.history import join_versions, untangle_versions
from tempora.operators.snapshots import resolve_snapshots
from tempora.operators.spans import expand_months
from tempora.plans.enrollment import _RESOLVED_SQL, FILE, RECORD, REPORTED
from tempora.session import new_location
from tempora.sources.growing import DerivedTable, GrowingTable
from tempora.sources.tables import conform, load

MEMBER = ["member_id"]
MEMBER_PLAN_COLUMNS = "member_id bigint, plan_code string, valid_from date, valid_to date, is_current boolean"
COUNTS = [
    "opening_members", "new_members", "returned_members", "moved_in", "moved_out", "left_members", "closing_members",
]
MOVEMENT_COLUMNS = "yearmonth int, plan_code string, " + ", ".join(f"{c} bigint" for c in COUNTS)
RECONCILED_COLUMNS = "member_id bigint, yearmonth int, found_in string"


def _plans(records: DataFrame) -> DataFrame:
    """Each member's runs of days with one plan, from resolved records."""
    days = untangle_versions(records, MEMBER, ["plan_code"], "enrollment_start", "enrollment_end", priority=[FILE])
    days = days.withColumnsRenamed({"enrollment_start": "valid_from", "enrollment_end": "valid_to"})
    return join_versions(days, MEMBER, ["plan_code"])


def _resolve(rows: DataFrame) -> DataFrame:
    return resolve_snapshots(rows, RECORD, FILE, REPORTED)


def load_member_files(spark: SparkSession, snapshots: DataFrame, store: str, files_per_run: int = 8) -> DerivedTable:
    """Bring the plan history at ``store`` up to date with the files in ``snapshots``, and return it.

    Files that were loaded before are left out. The others load in date order,
    some at a time; each run merges them into the stored records and rebuilds the
    history of the members they mention. A run that stopped can be repeated.
    """
    history = DerivedTable(GrowingTable(spark, f"{store}/records", _resolve), f"{store}/plans", MEMBER, _plans)
    loaded = GrowingTable(spark, f"{store}/files", DataFrame.distinct)
    files = snapshots.select(FILE).distinct()
    known = loaded.read()
    new = [r[0] for r in (files if known is None else files.join(known, FILE, "left_anti")).orderBy(FILE).collect()]
    for first in range(0, len(new), files_per_run):
        some = new[first : first + files_per_run]
        history.add(snapshots.where(F.col(FILE).isin(some)))
        loaded.add(spark.createDataFrame([(f,) for f in some], f"{FILE} date"))
    return history


def refresh_member_plans(spark: SparkSession, data_dir: str, store: str | None = None, files_per_run: int = 8) -> DataFrame:
    """The plan each member held on each day, from a stored history refreshed with new eligibility files.

    With the same ``store``, a later call loads only the files that are new.
    """
    store = store or new_location(spark, "member_plans")
    plans = load_member_files(spark, load(spark, data_dir, "enrollment_snapshots"), store, files_per_run).read()
    if plans is None:
        return spark.createDataFrame([], MEMBER_PLAN_COLUMNS)
    return conform(plans, MEMBER_PLAN_COLUMNS)


def _file_months(snapshots: DataFrame) -> tuple[dt.date, dt.date] | None:
    """The first day of the first file's month, and the date of the last file."""
    first, last = snapshots.agg(F.min(FILE), F.max(FILE)).first()
    return None if first is None else (first.replace(day=1), last)


def monthly_membership_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in members per plan: new, returned, moved between plans and left.

    A month is compared with the one before by the plans held on their last days.
    """
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    months = _file_months(snapshots)
    if months is None:
        return spark.createDataFrame([], MOVEMENT_COLUMNS)
    first, last = months
    plans = _plans(_resolve(snapshots)).withColumn("since", F.min("valid_from").over(Window.partitionBy(*MEMBER)))
    ends = expand_months(plans, "valid_from", "valid_to", first - dt.timedelta(days=1), last)
    held = ends.where(F.col("valid_to") >= F.col("month_end")).select(*MEMBER, "since", "month_start", F.struct("plan_code").alias("plan"))
    # A month's last day closes it and opens the next one.
    both = held.withColumnRenamed("plan", "closing").unionByName(
        held.withColumn("month_start", F.add_months("month_start", 1)).withColumnRenamed("plan", "opening"), allowMissingColumns=True
    ).where(F.col("month_start").between(F.lit(first), F.lit(last)))
    moved = both.groupBy(*MEMBER, "month_start").agg(
        F.max("opening").alias("opening"), F.max("closing").alias("closing"), F.min("since").alias("since"))
    was, now = F.col("opening").isNotNull(), F.col("closing").isNotNull()
    changed = was & now & (F.col("opening") != F.col("closing"))
    back = F.col("since") < F.col("month_start")
    sides = {
        "opening": {"opening_members": was, "moved_out": changed, "left_members": ~now},
        "closing": {"closing_members": now, "moved_in": changed, "new_members": ~was & ~back, "returned_members": ~was & back},
    }
    parts = [
        moved.where(F.col(side).isNotNull()).groupBy(yearmonth("month_start").alias("yearmonth"), F.col(f"{side}.plan_code").alias("plan_code"))
        .agg(*[F.count(F.when(flag, 1)).alias(name) for name, flag in flags.items()])
        for side, flags in sides.items()
    ]
    counted = parts[0].unionByName(parts[1], allowMissingColumns=True).groupBy("yearmonth", "plan_code")
    return conform(counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]), MOVEMENT_COLUMNS)


def reconcile_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-months that only the eligibility files or only the coverage spans have, within the files' months."""
    snapshots = load(spark, data_dir, "enrollment_snapshots")
    months = _file_months(snapshots)
    if months is None:
        return spark.createDataFrame([], RECONCILED_COLUMNS)
    tables = {"enrollment_snapshots": _resolve(snapshots), "member_spans": load(spark, data_dir, "member_spans")}
    rosters = [
        expand_months(rows.select(*MEMBER, "enrollment_start", "enrollment_end"), "enrollment_start", "enrollment_end", *months)
        .select(*MEMBER, "yearmonth", F.lit(name).alias("found_in"))
        for name, rows in tables.items()
    ]
    found = rosters[0].unionByName(rosters[1]).groupBy(*MEMBER, "yearmonth").agg(
        F.min("found_in").alias("found_in"), F.max("found_in").alias("_other"))
    return conform(found.where(F.col("found_in") == F.col("_other")), RECONCILED_COLUMNS)


REFRESH_MEMBER_PLANS_SQL = _RESOLVED_SQL + """
, h AS (
  SELECT member_id, plan_code, enrollment_start AS s, enrollment_end AS e, resolved_from_file AS f
  FROM resolved WHERE enrollment_start <= enrollment_end
), days AS (
  SELECT member_id, date_diff('day', DATE '1970-01-01', s) AS d FROM h
  UNION SELECT member_id, date_diff('day', DATE '1970-01-01', e) + 1 FROM h
), won AS (
  SELECT days.member_id, d, plan_code, s IS NOT NULL AS covered
  FROM days LEFT JOIN h ON h.member_id = days.member_id
   AND d BETWEEN date_diff('day', DATE '1970-01-01', s) AND date_diff('day', DATE '1970-01-01', e)
  QUALIFY row_number() OVER (PARTITION BY days.member_id, d ORDER BY f DESC, s DESC) = 1
), starts AS (
  SELECT * FROM won
  QUALIFY (covered, plan_code) IS DISTINCT FROM lag((covered, plan_code)) OVER (PARTITION BY member_id ORDER BY d)
), runs AS (
  SELECT *, lead(d) OVER (PARTITION BY member_id ORDER BY d) AS next FROM starts
)
SELECT member_id, plan_code, DATE '1970-01-01' + CAST(d AS INTEGER) AS valid_from,
       DATE '1970-01-01' + CAST(next - 1 AS INTEGER) AS valid_to,
       next - 1 = date_diff('day', DATE '1970-01-01', DATE '9999-12-31') AS is_current
FROM runs WHERE covered
"""

MONTHLY_MEMBERSHIP_MOVEMENTS_SQL = _RESOLVED_SQL + """
, months AS (
  SELECT CAST(m AS DATE) AS m FROM (
    SELECT unnest(generate_series(date_trunc('month', min(file_received_date)), max(file_received_date), INTERVAL 1 MONTH)) AS m
    FROM enrollment_snapshots)
), ends AS (
  SELECT CAST(m - 1 AS DATE) AS day FROM months UNION SELECT last_day(m) FROM months
), held AS (
  SELECT day, member_id, plan_code FROM ends JOIN resolved ON day BETWEEN enrollment_start AND enrollment_end
  QUALIFY row_number() OVER (PARTITION BY day, member_id ORDER BY resolved_from_file DESC, enrollment_start DESC) = 1
), firsts AS (
  SELECT member_id, min(enrollment_start) AS since FROM resolved WHERE enrollment_start <= enrollment_end GROUP BY member_id
), pairs AS (
  SELECT m, coalesce(a.member_id, b.member_id) AS member_id, a.member_id IS NOT NULL AS was, b.member_id IS NOT NULL AS now,
         a.plan_code AS opening, b.plan_code AS closing
  FROM (SELECT m, member_id, plan_code FROM held JOIN months ON day = m - 1) a
  FULL JOIN (SELECT m, member_id, plan_code FROM held JOIN months ON day = last_day(m)) b USING (m, member_id)
), sides AS (
  SELECT m, opening AS plan_code, 1 AS o, 0 AS n, 0 AS r, 0 AS i, CAST(now AND opening IS DISTINCT FROM closing AS INT) AS x,
         CAST(NOT now AS INT) AS l, 0 AS c FROM pairs WHERE was
  UNION ALL
  SELECT m, closing, 0, CAST(NOT was AND since >= m AS INT), CAST(NOT was AND since < m AS INT),
         CAST(was AND opening IS DISTINCT FROM closing AS INT), 0, 0, 1 FROM pairs JOIN firsts USING (member_id) WHERE now
)
SELECT year(m) * 100 + month(m) AS yearmonth, plan_code, sum(o), sum(n), sum(r), sum(i), sum(x), sum(l), sum(c)
FROM sides GROUP BY m, plan_code
"""

RECONCILE_MEMBER_MONTHS_SQL = _RESOLVED_SQL + """
, months AS (
  SELECT CAST(m AS DATE) AS m FROM (
    SELECT unnest(generate_series(date_trunc('month', min(file_received_date)), max(file_received_date), INTERVAL 1 MONTH)) AS m
    FROM enrollment_snapshots)
), a AS (
  SELECT DISTINCT member_id, m FROM months JOIN resolved ON enrollment_start <= last_day(m) AND enrollment_end >= m
), b AS (
  SELECT DISTINCT member_id, m FROM months JOIN member_spans ON enrollment_start <= last_day(m) AND enrollment_end >= m
)
SELECT member_id, year(m) * 100 + month(m) AS yearmonth, found_in FROM (
  SELECT *, 'enrollment_snapshots' AS found_in FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
  UNION ALL SELECT *, 'member_spans' FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
"""
