"""Subscription plan jobs over a Type 2 plan history and revenue facts.

``plan_history`` holds one row per plan version (closed bounds, 9999-12-31
for the open end). ``plan_changes`` is the log of plan changes with the time
each was recorded. ``revenue_events`` are revenue facts dated by day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import OPEN_END, month_calendar, yearmonth
from tempora.operators.history import (
    HALF_OPEN,
    apply_changes,
    apply_late_changes,
    as_of,
    build_history,
    current_rows,
    join_point_in_time,
    overlap_pair_counts,
    untangle_versions,
)
from tempora.plans._output import keep
from tempora.session import new_location
from tempora.sources.tables import conform, load, save_and_reload

KEY = ["customer_id"]
AS_OF_DATE = dt.date(2024, 3, 15)

HISTORY_COLUMNS = "customer_id bigint, plan_code string, valid_from date, valid_to date, is_current boolean"
LOOKUP_COLUMNS = "customer_id bigint, plan_code string, valid_from date, valid_to date"
ATTRIBUTED_COLUMNS = (
    "event_id bigint, customer_id bigint, occurred_at date, amount_usd decimal(10,2), "
    "plan_at_event_time string"
)
ATTRIBUTED_LEFT_COLUMNS = ATTRIBUTED_COLUMNS + ", has_version boolean"
INTEGRITY_COLUMNS = (
    "customer_id bigint, versions bigint, current_rows bigint, overlapping_pairs bigint, "
    "inverted_rows bigint, flag_mismatches bigint"
)
TRANSITION_COLUMNS = "from_plan string, to_plan string, transitions bigint, customers bigint"
MONTHLY_PLAN_COLUMNS = "month_end date, plan_code string, customers bigint"
PLAN_MONTH_REVENUE_COLUMNS = "yearmonth int, plan_code string, facts bigint, revenue_usd decimal(20,2)"
UNATTRIBUTED_COLUMNS = (
    "event_id bigint, customer_id bigint, occurred_at date, amount_usd decimal(10,2), reason string"
)
TENURE_COLUMNS = "customer_id bigint, plan_code string, versions bigint, days_in_force bigint"
TENURE_AS_OF = dt.date(2024, 12, 31)
REJECTED_COLUMNS = "customer_id bigint, effective_date date, plan_code string"


def current_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plan version flagged current, as stored."""
    return conform(current_rows(load(spark, data_dir, "plan_history")), LOOKUP_COLUMNS)


def plans_as_of(spark: SparkSession, data_dir: str, when: dt.date = AS_OF_DATE) -> DataFrame:
    """Plan versions in force on ``when`` (both bounds inclusive), whatever the flag."""
    return conform(as_of(load(spark, data_dir, "plan_history"), when), LOOKUP_COLUMNS)


def apply_plan_changes(
    spark: SparkSession, data_dir: str, out: str | None = None, rejected_out: str | None = None
) -> DataFrame:
    """Apply the pending plan changes to the plan history.

    Back-dated changes go to a side table; the closed and opened versions
    are written together with the untouched rows to a new history location.
    """
    history = load(spark, data_dir, "plan_history")
    changes = load(spark, data_dir, "plan_changes").distinct()
    new_history, rejected = apply_changes(
        history, changes, KEY, "effective_date", ["plan_code"], order=["recorded_at"]
    )
    save_and_reload(conform(rejected, REJECTED_COLUMNS), rejected_out or new_location(spark, "rejected_plan_changes"))
    return keep(spark, new_history, "plan_history_applied", HISTORY_COLUMNS, out)


def _built(spark: SparkSession, data_dir: str, bounds: str) -> DataFrame:
    changes = load(spark, data_dir, "plan_changes").distinct()
    return build_history(
        changes, KEY, "effective_date", ["plan_code"], order=["recorded_at"], skip_unchanged=True, bounds=bounds
    )


def build_plan_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The whole plan dimension derived from the change log; written and returned."""
    return keep(spark, _built(spark, data_dir, "closed"), "plan_history_built", HISTORY_COLUMNS, out)


def build_plan_history_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan dimension with half-open validity: a version ends when the next begins."""
    return conform(_built(spark, data_dir, HALF_OPEN), HISTORY_COLUMNS)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "revenue_events")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    history = load(spark, data_dir, "plan_history")
    return history.select(*KEY, "valid_from", "valid_to", F.col("plan_code").alias("plan_at_event_time"))


def attribute_revenue_to_plan(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each revenue fact with every plan version in force on its date; written and returned."""
    joined = join_point_in_time(_facts(spark, data_dir), _versions(spark, data_dir), KEY, "occurred_at")
    return keep(spark, joined, "attributed_revenue", ATTRIBUTED_COLUMNS, out)


def attribute_revenue_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The point-in-time join keeping every fact; unmatched facts get a NULL plan."""
    joined = join_point_in_time(_facts(spark, data_dir), _versions(spark, data_dir), KEY, "occurred_at", how="left")
    return conform(joined.withColumn("has_version", F.col("valid_from").isNotNull()), ATTRIBUTED_LEFT_COLUMNS)


def plan_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose history has several current rows, overlaps, inverted rows or wrong flags."""
    history = load(spark, data_dir, "plan_history")
    open_end = F.col("valid_to") == F.lit(OPEN_END)
    counts = history.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current"), 1)).alias("current_rows"),
        F.count(F.when(F.col("valid_to") < F.col("valid_from"), 1)).alias("inverted_rows"),
        F.count(F.when(F.col("is_current") != open_end, 1)).alias("flag_mismatches"),
    )
    audit = counts.join(overlap_pair_counts(history, KEY), KEY, "left").fillna(0, ["overlapping_pairs"])
    issues = (
        (F.col("current_rows") > 1)
        | (F.col("overlapping_pairs") > 0)
        | (F.col("inverted_rows") > 0)
        | (F.col("flag_mismatches") > 0)
    )
    return conform(audit.where(issues), INTEGRITY_COLUMNS)


def plan_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of moves between consecutive versions, by from and to plan."""
    history = load(spark, data_dir, "plan_history").distinct()
    # valid_from is never NULL, so a NULL previous one marks a customer's first version.
    before = Window.partitionBy(*KEY).orderBy("valid_from", "valid_to", "plan_code")
    scanned = history.withColumns({f"prev_{c}": F.lag(c).over(before) for c in ("plan_code", "valid_from")})
    pairs = scanned.where(F.col("prev_valid_from").isNotNull()).select(
        *KEY, F.col("prev_plan_code").alias("from_plan"), F.col("plan_code").alias("to_plan")
    )
    counts = pairs.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )
    return conform(counts, TRANSITION_COLUMNS)


def monthly_plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per plan in force at each 2024 month end."""
    history = load(spark, data_dir, "plan_history")
    # Twelve month ends: a calendar of known size, safe to broadcast.
    ends = F.broadcast(month_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 1)).select("month_end"))
    in_force = history.join(ends, (F.col("valid_from") <= F.col("month_end")) & (F.col("month_end") <= F.col("valid_to")))
    counts = in_force.groupBy("month_end", "plan_code").agg(F.count_distinct("customer_id").alias("customers"))
    return conform(counts, MONTHLY_PLAN_COLUMNS)


def _distinct_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir).distinct()


def revenue_by_plan_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by the plan held on each fact's day, each fact counted once."""
    facts = _distinct_facts(spark, data_dir)
    joined = join_point_in_time(facts, _versions(spark, data_dir), KEY, "occurred_at", how="left")
    # One plan per fact: the matching version with the latest start, then the greatest plan.
    per_fact = joined.groupBy("event_id", "occurred_at", "amount_usd").agg(
        F.max(F.struct("valid_from", "plan_at_event_time")).alias("_v")
    )
    monthly = per_fact.groupBy(yearmonth("occurred_at").alias("yearmonth"), F.col("_v.plan_at_event_time").alias("plan_code")).agg(
        F.count(F.lit(1)).alias("facts"), F.sum("amount_usd").alias("revenue_usd")
    )
    return conform(monthly, PLAN_MONTH_REVENUE_COLUMNS)


def unattributed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue facts no plan version covers, with the reason."""
    facts = _distinct_facts(spark, data_dir)
    versions = _versions(spark, data_dir)
    named = facts.where(F.col("customer_id").isNotNull())
    in_force = versions.select(F.col("customer_id").alias("_customer"), "valid_from", "valid_to")
    covered = (F.col("customer_id") == F.col("_customer")) & F.col("occurred_at").between(F.col("valid_from"), F.col("valid_to"))
    firsts = versions.groupBy(*KEY).agg(F.min("valid_from").alias("_first"))
    # Facts without a customer need no lookup; keeping them out of the join
    # keeps a large NULL group out of one join task.
    known = named.join(in_force, covered, "left_anti").join(firsts, KEY, "left")
    nameless = facts.where(F.col("customer_id").isNull()).withColumn("_first", F.lit(None).cast("date"))
    tagged = known.unionByName(nameless)
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("_first").isNull(), "unknown_customer")
        .when(F.col("occurred_at") < F.col("_first"), "before_first_version")
        .otherwise("no_version_in_force")
    )
    return conform(tagged.withColumn("reason", reason), UNATTRIBUTED_COLUMNS)


def plan_tenure_days(spark: SparkSession, data_dir: str, as_of_date: dt.date = TENURE_AS_OF) -> DataFrame:
    """Days each customer held each plan up to ``as_of_date``, from the plan history.

    Every version starting on or before the date counts from its
    ``valid_from`` to the earlier of its ``valid_to`` and the date, both
    inclusive; inverted versions count nothing. Overlapping versions each
    count their own days. A NULL plan is its own group.
    """
    history = load(spark, data_dir, "plan_history")
    upto = F.least(F.col("valid_to"), F.lit(as_of_date))
    valid = history.where((F.col("valid_from") <= F.lit(as_of_date)) & (F.col("valid_from") <= F.col("valid_to")))
    tenure = valid.groupBy("customer_id", "plan_code").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.datediff(upto, F.col("valid_from")) + 1).alias("days_in_force"),
    )
    return conform(tenure, TENURE_COLUMNS)


# Expected-result SQL (DuckDB) stating what each job returns.
CURRENT_PLANS_SQL = "SELECT customer_id, plan_code, valid_from, valid_to FROM plan_history WHERE is_current"

PLANS_AS_OF_SQL = """
SELECT customer_id, plan_code, valid_from, valid_to FROM plan_history
WHERE valid_from <= DATE '2024-03-15' AND DATE '2024-03-15' <= valid_to
"""

_SURVIVORS_SQL = """
WITH survivors AS (
  SELECT customer_id, effective_date, plan_code FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, effective_date
                                 ORDER BY recorded_at DESC, plan_code DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM plan_changes)) WHERE rn = 1
)
"""

_BUILT_SQL = _SURVIVORS_SQL + """
, starts AS (
  SELECT * FROM (
    SELECT *, lag(effective_date) OVER w AS prev_date, lag(plan_code) OVER w AS prev_plan
    FROM survivors WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date))
  WHERE prev_date IS NULL OR prev_plan IS DISTINCT FROM plan_code
)
SELECT customer_id, plan_code, effective_date AS valid_from,
       coalesce({end_expr}, DATE '9999-12-31') AS valid_to,
       lead(effective_date) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)
"""

BUILD_PLAN_HISTORY_SQL = _BUILT_SQL.format(end_expr="CAST(lead(effective_date) OVER w - 1 AS DATE)")
BUILD_PLAN_HISTORY_HALF_OPEN_SQL = _BUILT_SQL.format(end_expr="lead(effective_date) OVER w")

APPLY_PLAN_CHANGES_SQL = _SURVIVORS_SQL + """
, latest AS (
  SELECT customer_id, max(valid_from) AS l FROM plan_history GROUP BY customer_id
), l_current AS (
  SELECT DISTINCT h.customer_id FROM plan_history h JOIN latest USING (customer_id)
  WHERE h.is_current AND h.valid_from = latest.l
), applied AS (
  SELECT s.*, latest.l,
         (s.effective_date = latest.l AND c.customer_id IS NOT NULL) AS replacing,
         lead(s.effective_date) OVER (PARTITION BY s.customer_id ORDER BY s.effective_date) AS next_date
  FROM survivors s LEFT JOIN latest USING (customer_id) LEFT JOIN l_current c USING (customer_id)
  WHERE latest.l IS NULL OR s.effective_date >= latest.l
), summary AS (
  SELECT customer_id, min(CASE WHEN NOT replacing THEN effective_date END) AS first_open,
         max(CASE WHEN replacing THEN plan_code END) AS repl_plan, bool_or(replacing) AS has_repl,
         any_value(l) AS l
  FROM applied GROUP BY customer_id
)
SELECT customer_id, plan_code, valid_from, valid_to, is_current FROM plan_history WHERE NOT is_current
UNION ALL
SELECT h.customer_id,
       CASE WHEN s.has_repl AND h.valid_from = s.l THEN s.repl_plan ELSE h.plan_code END,
       h.valid_from,
       CASE WHEN s.first_open IS NOT NULL THEN CAST(s.first_open - 1 AS DATE) ELSE h.valid_to END,
       CASE WHEN s.first_open IS NOT NULL THEN false ELSE h.is_current END
FROM plan_history h LEFT JOIN summary s USING (customer_id) WHERE h.is_current
UNION ALL
SELECT customer_id, plan_code, effective_date,
       coalesce(CAST(next_date - 1 AS DATE), DATE '9999-12-31'), next_date IS NULL
FROM applied WHERE NOT replacing
"""

_ATTRIBUTED_SQL = """
SELECT f.event_id, f.customer_id, f.occurred_at, f.amount_usd, h.plan_code AS plan_at_event_time{extra}
FROM revenue_events f {how} JOIN plan_history h
  ON f.customer_id = h.customer_id AND h.valid_from <= f.occurred_at AND f.occurred_at <= h.valid_to
"""

ATTRIBUTE_REVENUE_TO_PLAN_SQL = _ATTRIBUTED_SQL.format(extra="", how="")
ATTRIBUTE_REVENUE_LEFT_SQL = _ATTRIBUTED_SQL.format(extra=", h.customer_id IS NOT NULL AS has_version", how="LEFT")

PLAN_HISTORY_INTEGRITY_SQL = """
WITH numbered AS (SELECT *, row_number() OVER () AS rid FROM plan_history),
pairs AS (
  SELECT a.customer_id, count(*) AS overlapping_pairs
  FROM numbered a JOIN numbered b ON a.customer_id = b.customer_id AND a.rid < b.rid
   AND greatest(a.valid_from, b.valid_from) <= least(a.valid_to, b.valid_to)
   AND a.valid_from <= a.valid_to AND b.valid_from <= b.valid_to
  GROUP BY a.customer_id
), counts AS (
  SELECT customer_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_rows,
         count(*) FILTER (WHERE valid_to < valid_from) AS inverted_rows,
         count(*) FILTER (WHERE is_current <> (valid_to = DATE '9999-12-31')) AS flag_mismatches
  FROM plan_history GROUP BY customer_id
)
SELECT c.customer_id, versions, current_rows, coalesce(overlapping_pairs, 0) AS overlapping_pairs,
       inverted_rows, flag_mismatches
FROM counts c LEFT JOIN pairs p USING (customer_id)
WHERE current_rows > 1 OR coalesce(overlapping_pairs, 0) > 0 OR inverted_rows > 0 OR flag_mismatches > 0
"""

PLAN_TRANSITION_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM plan_history),
p AS (
  SELECT customer_id, lag(plan_code) OVER w AS from_plan, plan_code AS to_plan, lag(valid_from) OVER w AS prev
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, valid_to, plan_code NULLS FIRST)
)
SELECT from_plan, to_plan, count(*) AS transitions, count(DISTINCT customer_id) AS customers
FROM p WHERE prev IS NOT NULL GROUP BY from_plan, to_plan
"""

MONTHLY_PLAN_COUNTS_SQL = """
WITH ends AS (
  SELECT CAST(last_day(m) AS DATE) AS month_end
  FROM generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)
)
SELECT month_end, plan_code, count(DISTINCT customer_id) AS customers
FROM ends JOIN plan_history ON valid_from <= month_end AND month_end <= valid_to
GROUP BY month_end, plan_code
"""

REVENUE_BY_PLAN_MONTH_SQL = """
WITH f AS (SELECT DISTINCT * FROM revenue_events),
j AS (
  SELECT f.*, h.plan_code, row_number() OVER (
      PARTITION BY f.event_id ORDER BY h.valid_from DESC NULLS LAST, h.plan_code DESC NULLS LAST) AS rn
  FROM f LEFT JOIN plan_history h
    ON f.customer_id = h.customer_id AND h.valid_from <= f.occurred_at AND f.occurred_at <= h.valid_to
)
SELECT CAST(year(occurred_at) * 100 + month(occurred_at) AS INTEGER) AS yearmonth, plan_code,
       count(*) AS facts, sum(amount_usd) AS revenue_usd
FROM j WHERE rn = 1 GROUP BY ALL
"""

UNATTRIBUTED_REVENUE_SQL = """
WITH f AS (SELECT DISTINCT * FROM revenue_events),
firsts AS (SELECT customer_id, min(valid_from) AS first_from FROM plan_history GROUP BY customer_id)
SELECT f.event_id, f.customer_id, f.occurred_at, f.amount_usd,
       CASE WHEN f.customer_id IS NULL THEN 'no_customer'
            WHEN firsts.first_from IS NULL THEN 'unknown_customer'
            WHEN f.occurred_at < firsts.first_from THEN 'before_first_version'
            ELSE 'no_version_in_force' END AS reason
FROM f LEFT JOIN firsts USING (customer_id)
WHERE NOT EXISTS (SELECT 1 FROM plan_history h WHERE h.customer_id = f.customer_id
                  AND h.valid_from <= f.occurred_at AND f.occurred_at <= h.valid_to)
"""

PLAN_TENURE_DAYS_SQL = """
SELECT customer_id, plan_code, count(*) AS versions,
       CAST(sum(date_diff('day', valid_from, least(valid_to, DATE '2024-12-31')) + 1) AS BIGINT) AS days_in_force
FROM plan_history WHERE valid_from <= DATE '2024-12-31' AND valid_from <= valid_to
GROUP BY customer_id, plan_code
"""


CHURN_COLUMNS = "yearmonth int, plan_code string, customers bigint"


def plan_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who left in each month, by the plan they left."""
    history = load(spark, data_dir, "plan_history")
    customers = history.groupBy(*KEY).agg(
        F.max(F.col("is_current") | (F.col("valid_to") == F.lit(OPEN_END))).alias("_stays"),
        F.max(F.struct("valid_to", "valid_from", "plan_code")).alias("_last"),
    )
    left = customers.where(~F.col("_stays")).groupBy(
        yearmonth("_last.valid_to").alias("yearmonth"), F.col("_last.plan_code").alias("plan_code")
    )
    return conform(left.agg(F.count(F.lit(1)).alias("customers")), CHURN_COLUMNS)


PLAN_CHURN_BY_MONTH_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY valid_to DESC, valid_from DESC, plan_code DESC NULLS LAST) AS n
  FROM plan_history
)
SELECT year(valid_to) * 100 + month(valid_to) AS yearmonth, plan_code, count(*) AS customers
FROM ranked
WHERE n = 1 AND customer_id NOT IN (
  SELECT customer_id FROM plan_history WHERE is_current OR valid_to = DATE '9999-12-31')
GROUP BY ALL
"""


def repair_plan_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The plan history as versions that never overlap; written to a new location and returned.

    Every covered day goes to the version that started last, then to the
    greatest plan, then to the latest end.
    """
    repaired = untangle_versions(load(spark, data_dir, "plan_history"), KEY, ["plan_code"])
    return keep(spark, repaired, "plan_history_repaired", HISTORY_COLUMNS, out)


REPAIR_PLAN_HISTORY_SQL = """
WITH h AS (
  SELECT DISTINCT customer_id, plan_code, valid_from, valid_to FROM plan_history WHERE valid_from <= valid_to
), days AS (
  SELECT customer_id, date_diff('day', DATE '1970-01-01', valid_from) AS d FROM h
  UNION SELECT customer_id, date_diff('day', DATE '1970-01-01', valid_to) + 1 FROM h
), won AS (
  SELECT days.customer_id, d, plan_code, valid_from, valid_to
  FROM days LEFT JOIN h ON h.customer_id = days.customer_id
   AND d BETWEEN date_diff('day', DATE '1970-01-01', valid_from) AND date_diff('day', DATE '1970-01-01', valid_to)
  QUALIFY row_number() OVER (PARTITION BY days.customer_id, d
                             ORDER BY valid_from DESC, plan_code DESC NULLS LAST, valid_to DESC) = 1
), starts AS (
  SELECT * FROM won
  QUALIFY (plan_code, valid_from, valid_to) IS DISTINCT FROM lag((plan_code, valid_from, valid_to)) OVER (
      PARTITION BY customer_id ORDER BY d)
), runs AS (
  SELECT *, lead(d) OVER (PARTITION BY customer_id ORDER BY d) AS next FROM starts
)
SELECT customer_id, plan_code, DATE '1970-01-01' + CAST(d AS INTEGER) AS valid_from,
       DATE '1970-01-01' + CAST(next - 1 AS INTEGER) AS valid_to, next - 1 = date_diff('day', DATE '1970-01-01', DATE '9999-12-31') AS is_current
FROM runs WHERE valid_from IS NOT NULL
"""


RESTATED_COLUMNS = (
    "event_id bigint, customer_id bigint, occurred_at date, amount_usd decimal(10,2), old_plan string, new_plan string"
)


def _with_late_changes(repaired: DataFrame, changes: DataFrame) -> DataFrame:
    return apply_late_changes(repaired, changes, KEY, "effective_date", ["plan_code"], ["recorded_at"])


def apply_late_plan_changes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The repaired plan history with all pending changes, back-dated ones included; written to a new location and returned."""
    repaired = untangle_versions(load(spark, data_dir, "plan_history"), KEY, ["plan_code"])
    applied = _with_late_changes(repaired, load(spark, data_dir, "plan_changes"))
    return keep(spark, applied, "plan_history_restated", HISTORY_COLUMNS, out)


def restate_revenue_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue facts whose plan changes once all pending plan changes are applied.

    Only facts dated on or after their customer's first pending change can
    change, so only those meet the two histories.
    """
    changes = load(spark, data_dir, "plan_changes")
    firsts = changes.groupBy(*KEY).agg(F.min("effective_date").alias("_first"))
    repaired = untangle_versions(load(spark, data_dir, "plan_history").join(firsts.select(*KEY), KEY, "left_semi"), KEY, ["plan_code"])
    repaired = save_and_reload(repaired, new_location(spark, "changed_customers"))
    facts = _facts(spark, data_dir).join(firsts, KEY).where(F.col("occurred_at") >= F.col("_first")).drop("_first").distinct()
    for name, history in (("old_plan", repaired), ("new_plan", _with_late_changes(repaired, changes))):
        versions = history.select(*KEY, "valid_from", "valid_to", F.col("plan_code").alias(name))
        facts = join_point_in_time(facts, versions, KEY, "occurred_at", how="left").drop("valid_from", "valid_to")
    return conform(facts.where(~F.col("old_plan").eqNullSafe(F.col("new_plan"))), RESTATED_COLUMNS)


# Per customer and day, the plan of the repaired history; a change holds until the next boundary.
_LATE_SQL = "WITH repaired AS (" + REPAIR_PLAN_HISTORY_SQL + """), s AS (
  SELECT customer_id, effective_date AS day, plan_code FROM plan_changes
  QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY recorded_at DESC, plan_code DESC NULLS LAST) = 1
), ends AS (
  SELECT *, least(
      coalesce((SELECT CAST(min(x) - 1 AS DATE) FROM (
          SELECT valid_from AS x, customer_id AS c FROM repaired UNION ALL SELECT day, customer_id FROM s) b
        WHERE b.c = s.customer_id AND b.x > s.day), DATE '9999-12-31'),
      coalesce((SELECT valid_to FROM repaired r WHERE r.customer_id = s.customer_id AND s.day BETWEEN valid_from AND valid_to),
               DATE '9999-12-31')) AS last_day
  FROM s
), parts AS (
  SELECT customer_id, plan_code, day AS valid_from, last_day AS valid_to FROM ends
  UNION ALL
  SELECT customer_id, plan_code, valid_from,
         least(valid_to, coalesce((SELECT CAST(min(day) - 1 AS DATE) FROM s
                                   WHERE s.customer_id = r.customer_id AND day BETWEEN valid_from AND valid_to), valid_to))
  FROM repaired r
), valid AS (SELECT * FROM parts WHERE valid_from <= valid_to),
marked AS (
  SELECT *, CASE WHEN date_diff('day', lag(valid_to) OVER w, valid_from) = 1 AND plan_code IS NOT DISTINCT FROM lag(plan_code) OVER w
                 THEN 0 ELSE 1 END AS opens
  FROM valid WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
), runs AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY valid_from) AS run FROM marked
), restated AS (
  SELECT customer_id, plan_code, min(valid_from) AS valid_from, max(valid_to) AS valid_to,
         max(valid_to) = DATE '9999-12-31' AS is_current
  FROM runs GROUP BY customer_id, run, plan_code
)
"""

APPLY_LATE_PLAN_CHANGES_SQL = _LATE_SQL + "SELECT * FROM restated"

RESTATE_REVENUE_PLANS_SQL = _LATE_SQL + """
SELECT event_id, f.customer_id, occurred_at, amount_usd, o.plan_code AS old_plan, n.plan_code AS new_plan
FROM (SELECT DISTINCT * FROM revenue_events WHERE customer_id IS NOT NULL) f
LEFT JOIN repaired o ON o.customer_id = f.customer_id AND occurred_at BETWEEN o.valid_from AND o.valid_to
LEFT JOIN restated n ON n.customer_id = f.customer_id AND occurred_at BETWEEN n.valid_from AND n.valid_to
WHERE o.plan_code IS DISTINCT FROM n.plan_code
"""
