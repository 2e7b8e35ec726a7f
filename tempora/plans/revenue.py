"""Revenue reports: daily series per market and rollups of revenue facts.

``daily_revenue`` holds revenue per market and day; missing days are not
filled, and a market-day can appear twice. Series are ordered per market by
date, then value with NULL first, so tied rows are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import OPEN_END, month_calendar, yearmonth
from tempora.operators.windows import (
    SUM,
    frame_aggregate,
    period_delta,
    rank_rows,
    rolling_average,
    running_total,
    share_of_total,
    top_n,
)
from tempora.plans._output import keep
from tempora.session import new_location
from tempora.sources.tables import conform, load, save_and_reload

MARKET = ["market"]


def _series_order():
    """Per market: by date, then value ascending with NULL first."""
    return [F.col("revenue_date").asc(), F.col("revenue_usd").asc_nulls_first()]

RUNNING_COLUMNS = "market string, revenue_date date, revenue_usd decimal(10,2), running_total decimal(20,2)"
ROLLING_COLUMNS = "market string, revenue_date date, revenue_usd decimal(10,2), rolling_3_avg decimal(10,2)"
CENTERED_COLUMNS = "market string, revenue_date date, revenue_usd decimal(10,2), centered_3_avg decimal(10,2)"
RANK_COLUMNS = (
    "market string, revenue_date date, revenue_usd decimal(10,2), row_num bigint, rnk bigint, dense_rnk bigint"
)
DOD_COLUMNS = (
    "market string, revenue_date date, revenue_usd decimal(10,2), prev_day decimal(10,2), "
    "day_over_day_change decimal(11,2)"
)
NEXT_COLUMNS = (
    "market string, revenue_date date, revenue_usd decimal(10,2), next_day decimal(10,2), "
    "change_to_next decimal(11,2)"
)
SHARE_COLUMNS = "market string, revenue_date date, revenue_usd decimal(10,2), market_total decimal(20,2), share double"
CALENDAR_7D_COLUMNS = (
    "market string, revenue_date date, revenue_usd decimal(10,2), sum_7d decimal(20,2), rows_7d bigint"
)
TOP_COLUMNS = "market string, revenue_date date, revenue_usd decimal(10,2), rnk bigint"
MONTHLY_COLUMNS = (
    "market string, yearmonth int, revenue_usd decimal(20,2), prev_revenue_usd decimal(20,2), "
    "change_usd decimal(21,2), pct_change double"
)
CUSTOMER_COLUMNS = (
    "customer_id bigint, occurred_at date, facts bigint, daily_amount decimal(20,2), running_total decimal(20,2)"
)
ROLLUP_COLUMNS = (
    "market string, occurred_at date, facts bigint, gross_usd decimal(20,2), refunds_usd decimal(20,2), "
    "net_usd decimal(20,2), running_net_usd decimal(20,2)"
)


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "daily_revenue")


def revenue_running_total(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running total of daily revenue per market; written and returned."""
    result = running_total(_daily(spark, data_dir), MARKET, _series_order(), "revenue_usd")
    return keep(spark, result, "revenue_running_total", RUNNING_COLUMNS, out)


def revenue_rolling_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-row mean of daily revenue per market, rounded to cents."""
    result = rolling_average(_daily(spark, data_dir), MARKET, _series_order(), "revenue_usd", 2, 0, out="rolling_3_avg")
    return conform(result, ROLLING_COLUMNS)


def revenue_centered_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred three-row mean of daily revenue per market, rounded to cents."""
    result = rolling_average(_daily(spark, data_dir), MARKET, _series_order(), "revenue_usd", 1, 1, out="centered_3_avg")
    return conform(result, CENTERED_COLUMNS)


def revenue_day_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's days ranked by revenue, highest first: row number, rank, dense rank."""
    ranked = rank_rows(
        _daily(spark, data_dir), MARKET, [F.col("revenue_usd").desc_nulls_last()], tie_break=[F.col("revenue_date").asc()]
    )
    return conform(ranked, RANK_COLUMNS)


def revenue_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change from the previous reported row per market."""
    result = period_delta(
        _daily(spark, data_dir), MARKET, _series_order(), "revenue_usd", neighbour="prev_day", change="day_over_day_change"
    )
    return conform(result, DOD_COLUMNS)


def revenue_next_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change to the next reported row per market; 0 stands in after the last row."""
    result = period_delta(
        _daily(spark, data_dir),
        MARKET,
        _series_order(),
        "revenue_usd",
        direction="lead",
        fill=0,
        neighbour="next_day",
        change="change_to_next",
    )
    return conform(result, NEXT_COLUMNS)


def revenue_share_of_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's share of its market's total revenue."""
    result = share_of_total(_daily(spark, data_dir), MARKET, "revenue_usd", total="market_total")
    return conform(result, SHARE_COLUMNS)


def revenue_7day_calendar_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day sum and row count per market."""
    daily = _daily(spark, data_dir).withColumn("_day", F.unix_date("revenue_date"))
    summed = frame_aggregate(daily, MARKET, "_day", "revenue_usd", SUM, "range", -6, 0, "sum_7d")
    counted = frame_aggregate(summed, MARKET, "_day", "revenue_usd", "count", "range", -6, 0, "rows_7d")
    return conform(counted, CALENDAR_7D_COLUMNS)


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best days of each market, ties at the cut kept."""
    daily = _daily(spark, data_dir).where(F.col("revenue_usd").isNotNull())
    return conform(top_n(daily, MARKET, [F.col("revenue_usd").desc()], 3), TOP_COLUMNS)


def monthly_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per market with the change and percent change from the previous month."""
    monthly = _daily(spark, data_dir).groupBy("market", yearmonth("revenue_date").alias("yearmonth")).agg(
        F.sum("revenue_usd").alias("revenue_usd")
    )
    delta = period_delta(monthly, MARKET, ["yearmonth"], "revenue_usd", neighbour="prev_revenue_usd", change="change_usd")
    pct = F.when(
        F.col("prev_revenue_usd") != 0, F.col("change_usd").cast("double") / F.col("prev_revenue_usd").cast("double")
    )
    return conform(delta.withColumn("pct_change", pct), MONTHLY_COLUMNS)


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "revenue_events").distinct()


def customer_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's daily revenue and lifetime running total."""
    facts = _facts(spark, data_dir).where(F.col("customer_id").isNotNull())
    daily = facts.groupBy("customer_id", "occurred_at").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("amount_usd").alias("daily_amount")
    )
    return conform(running_total(daily, ["customer_id"], ["occurred_at"], "daily_amount"), CUSTOMER_COLUMNS)


def market_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue facts rolled up to market and day, refunds apart, with a running net."""
    facts = _facts(spark, data_dir)
    zero = F.lit(0).cast("decimal(20,2)")
    amount = F.col("amount_usd")
    daily = facts.groupBy("market", "occurred_at").agg(
        F.count(F.lit(1)).alias("facts"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), zero).alias("gross_usd"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), zero).alias("refunds_usd"),
        F.coalesce(F.sum(amount), zero).alias("net_usd"),
    )
    w = Window.partitionBy("market").orderBy("occurred_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return conform(daily.withColumn("running_net_usd", F.sum("net_usd").over(w)), ROLLUP_COLUMNS)


# Expected-result SQL (DuckDB) stating what each job returns.
_W = "PARTITION BY market ORDER BY revenue_date, revenue_usd NULLS FIRST"

REVENUE_RUNNING_TOTAL_SQL = f"""
SELECT market, revenue_date, revenue_usd,
       sum(revenue_usd) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM daily_revenue
"""

_MEAN_SQL = """
SELECT market, revenue_date, revenue_usd,
       CASE WHEN c = 0 THEN NULL
            ELSE sign(s) * floor((2 * abs(s) + c) / (2 * c)) / 100 END AS {name}
FROM (SELECT *, CAST(sum(revenue_usd * 100) OVER (""" + _W + """ ROWS BETWEEN {lo} PRECEDING AND {hi} FOLLOWING) AS HUGEINT) AS s,
             count(revenue_usd) OVER (""" + _W + """ ROWS BETWEEN {lo} PRECEDING AND {hi} FOLLOWING) AS c
      FROM daily_revenue)
"""

REVENUE_ROLLING_AVG_SQL = _MEAN_SQL.format(name="rolling_3_avg", lo=2, hi=0)
REVENUE_CENTERED_AVG_SQL = _MEAN_SQL.format(name="centered_3_avg", lo=1, hi=1)

REVENUE_DAY_RANKS_SQL = """
SELECT market, revenue_date, revenue_usd,
       row_number() OVER (PARTITION BY market ORDER BY revenue_usd DESC NULLS LAST, revenue_date) AS row_num,
       rank() OVER (PARTITION BY market ORDER BY revenue_usd DESC NULLS LAST) AS rnk,
       dense_rank() OVER (PARTITION BY market ORDER BY revenue_usd DESC NULLS LAST) AS dense_rnk
FROM daily_revenue
"""

REVENUE_DAY_OVER_DAY_SQL = f"""
SELECT market, revenue_date, revenue_usd, lag(revenue_usd) OVER ({_W}) AS prev_day,
       revenue_usd - lag(revenue_usd) OVER ({_W}) AS day_over_day_change
FROM daily_revenue
"""

REVENUE_NEXT_DAY_CHANGE_SQL = f"""
SELECT market, revenue_date, revenue_usd, lead(revenue_usd, 1, 0) OVER ({_W}) AS next_day,
       lead(revenue_usd, 1, 0) OVER ({_W}) - revenue_usd AS change_to_next
FROM daily_revenue
"""

REVENUE_SHARE_OF_MARKET_SQL = """
SELECT market, revenue_date, revenue_usd, t AS market_total,
       CASE WHEN t <> 0 THEN revenue_usd::DOUBLE / t::DOUBLE END AS share
FROM (SELECT *, sum(revenue_usd) OVER (PARTITION BY market) AS t FROM daily_revenue)
"""

REVENUE_7DAY_CALENDAR_SUM_SQL = """
SELECT market, revenue_date, revenue_usd,
       sum(revenue_usd) OVER w AS sum_7d, count(revenue_usd) OVER w AS rows_7d
FROM daily_revenue
WINDOW w AS (PARTITION BY market ORDER BY revenue_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

TOP_REVENUE_DAYS_SQL = """
SELECT market, revenue_date, revenue_usd, rnk FROM (
  SELECT *, rank() OVER (PARTITION BY market ORDER BY revenue_usd DESC) AS rnk
  FROM daily_revenue WHERE revenue_usd IS NOT NULL) WHERE rnk <= 3
"""

MONTHLY_REVENUE_CHANGE_SQL = """
WITH m AS (
  SELECT market, CAST(year(revenue_date) * 100 + month(revenue_date) AS INTEGER) AS yearmonth,
         sum(revenue_usd) AS revenue_usd
  FROM daily_revenue GROUP BY ALL
), l AS (SELECT *, lag(revenue_usd) OVER (PARTITION BY market ORDER BY yearmonth) AS prev_revenue_usd FROM m)
SELECT market, yearmonth, revenue_usd, prev_revenue_usd, revenue_usd - prev_revenue_usd AS change_usd,
       CASE WHEN prev_revenue_usd <> 0
            THEN (revenue_usd - prev_revenue_usd)::DOUBLE / prev_revenue_usd::DOUBLE END AS pct_change
FROM l
"""

CUSTOMER_RUNNING_REVENUE_SQL = """
WITH d AS (
  SELECT customer_id, occurred_at, count(*) AS facts, sum(amount_usd) AS daily_amount
  FROM (SELECT DISTINCT * FROM revenue_events) WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT *, sum(daily_amount) OVER (PARTITION BY customer_id ORDER BY occurred_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM d
"""

MARKET_REVENUE_ROLLUP_SQL = """
WITH d AS (
  SELECT market, occurred_at, count(*) AS facts,
         coalesce(sum(amount_usd) FILTER (WHERE amount_usd > 0), 0) AS gross_usd,
         coalesce(sum(amount_usd) FILTER (WHERE amount_usd < 0), 0) AS refunds_usd,
         coalesce(sum(amount_usd), 0) AS net_usd
  FROM (SELECT DISTINCT * FROM revenue_events) GROUP BY ALL
)
SELECT *, sum(net_usd) OVER (PARTITION BY market ORDER BY occurred_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net_usd
FROM d
"""


WEEKLY_COLUMNS = (
    "market string, week_start date, revenue_usd decimal(20,2), prev_revenue_usd decimal(20,2), change_usd decimal(21,2)"
)


def revenue_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per market and ISO week, with the change from the market's previous reported week."""
    daily = load(spark, data_dir, "daily_revenue")
    weekly = daily.groupBy(*MARKET, F.trunc("revenue_date", "week").alias("week_start")).agg(
        F.sum("revenue_usd").alias("revenue_usd")
    )
    before = F.lag("revenue_usd").over(Window.partitionBy(*MARKET).orderBy("week_start"))
    weekly = weekly.withColumn("prev_revenue_usd", before)
    return conform(weekly.withColumn("change_usd", F.col("revenue_usd") - F.col("prev_revenue_usd")), WEEKLY_COLUMNS)


REVENUE_WEEKLY_ROLLUP_SQL = """
WITH weekly AS (
  SELECT market, CAST(date_trunc('week', revenue_date) AS DATE) AS week_start, sum(revenue_usd) AS revenue_usd
  FROM daily_revenue GROUP BY ALL
)
SELECT *, lag(revenue_usd) OVER w AS prev_revenue_usd, revenue_usd - lag(revenue_usd) OVER w AS change_usd
FROM weekly WINDOW w AS (PARTITION BY market ORDER BY week_start)
"""


MOVEMENTS = ["opening_usd", "new_usd", "reactivated_usd", "expansion_usd", "contraction_usd", "churned_usd", "closing_usd"]
MOVEMENT_COLUMNS = "yearmonth int, " + ", ".join(f"{c} decimal(20,2)" for c in MOVEMENTS)


def monthly_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in revenue by customer movement: new, reactivated, expanded, contracted, churned.

    Only a customer's months with revenue are listed. Each adds to its own
    month and, as opening or churned revenue, to the next. Repeated facts
    count once; facts without a customer don't count.
    """
    facts = load(spark, data_dir, "revenue_events").distinct().where("customer_id IS NOT NULL AND occurred_at IS NOT NULL")
    first, last = facts.agg(F.min("occurred_at"), F.max("occurred_at")).first()
    months = month_calendar(spark, first or OPEN_END, last or OPEN_END).where(F.lit(first is not None)).select("yearmonth")

    month = F.trunc("occurred_at", "month")
    paid = facts.groupBy("customer_id", month.alias("month")).agg(F.sum("amount_usd").alias("usd")).where("usd <> 0")
    own = Window.partitionBy("customer_id").orderBy("month")
    paid = paid.withColumns({
        "before": F.lag("month").over(own), "before_usd": F.lag("usd").over(own), "after": F.lead("month").over(own),
        "next": F.add_months("month", 1),
    })
    stayed = F.add_months("before", 1) == F.col("month")
    change = F.col("usd") - F.col("before_usd")
    parts = {
        "new_usd": F.when(F.col("before").isNull(), F.col("usd")),
        "reactivated_usd": F.when(~stayed, F.col("usd")),
        "expansion_usd": F.when(stayed & (change > 0), change),
        "contraction_usd": F.when(stayed & (change < 0), change),
        "closing_usd": F.col("usd"),
    }
    now = paid.select(yearmonth("month").alias("yearmonth"), *[c.alias(name) for name, c in parts.items()])
    churned = F.when(F.col("after").isNull() | (F.col("after") > F.col("next")), -F.col("usd"))
    later = paid.select(yearmonth("next").alias("yearmonth"), F.col("usd").alias("opening_usd"), churned.alias("churned_usd"))
    sums = now.unionByName(later, allowMissingColumns=True).groupBy("yearmonth").agg(*[F.sum(c).alias(c) for c in MOVEMENTS])
    return conform(months.join(sums, "yearmonth", "left").fillna(0, MOVEMENTS), MOVEMENT_COLUMNS)


MONTHLY_REVENUE_MOVEMENTS_SQL = """
WITH facts AS (SELECT DISTINCT * FROM revenue_events WHERE customer_id IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(occurred_at)), max(occurred_at), INTERVAL 1 MONTH)) AS m FROM facts
), paid AS (
  SELECT customer_id, date_trunc('month', occurred_at) AS m, sum(amount_usd) AS usd FROM facts GROUP BY ALL
), every AS (
  SELECT c.customer_id, months.m, coalesce(usd, 0) AS usd
  FROM (SELECT DISTINCT customer_id FROM facts) c CROSS JOIN months
  LEFT JOIN paid ON paid.customer_id = c.customer_id AND paid.m = months.m
), moved AS (
  SELECT m, usd, coalesce(lag(usd) OVER (PARTITION BY customer_id ORDER BY m), 0) AS was,
         coalesce(bool_or(usd <> 0) OVER (PARTITION BY customer_id ORDER BY m
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS known
  FROM every
)
SELECT year(m) * 100 + month(m) AS yearmonth, sum(was) AS opening_usd,
       sum(CASE WHEN NOT known THEN usd ELSE 0 END) AS new_usd,
       sum(CASE WHEN known AND was = 0 THEN usd ELSE 0 END) AS reactivated_usd,
       sum(CASE WHEN was <> 0 AND usd <> 0 AND usd > was THEN usd - was ELSE 0 END) AS expansion_usd,
       sum(CASE WHEN was <> 0 AND usd <> 0 AND usd < was THEN usd - was ELSE 0 END) AS contraction_usd,
       sum(CASE WHEN was <> 0 AND usd = 0 THEN -was ELSE 0 END) AS churned_usd, sum(usd) AS closing_usd
FROM moved GROUP BY m
"""


COHORT_COLUMNS = (
    "cohort_month int, yearmonth int, months_since int, cohort_size bigint, active_customers bigint, retention double, "
    "revenue_usd decimal(20,2)"
)


def revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first revenue: how many are active in each later month, and their revenue.

    Facts first sum up per customer and month, so a customer has few rows when
    months are compared. Repeated facts count once; facts without a customer don't count.
    """
    facts = load(spark, data_dir, "revenue_events").distinct().where("customer_id IS NOT NULL AND occurred_at IS NOT NULL")
    months = facts.groupBy("customer_id", F.trunc("occurred_at", "month").alias("month")).agg(
        F.sum("amount_usd").alias("usd"), F.max(F.coalesce(F.col("amount_usd") > 0, F.lit(False))).alias("active"))
    months = save_and_reload(months, new_location(spark, "customer_months"))
    first = F.min(F.when(F.col("active"), F.col("month"))).over(Window.partitionBy("customer_id"))
    known = months.withColumn("cohort", first).where(F.col("month") >= F.col("cohort"))
    sums = known.groupBy("cohort", "month").agg(F.count(F.when(F.col("active"), 1)).alias("active_customers"), F.sum("usd").alias("revenue_usd"))
    # One row per cohort and month from here on.
    sizes = sums.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active_customers").alias("cohort_size"))
    last = months.agg(F.max("month").alias("last"))
    every = sizes.join(F.broadcast(last)).withColumn("month", F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))))
    found = every.join(sums, ["cohort", "month"], "left").fillna(0, ["active_customers", "revenue_usd"])
    return conform(found.select(
        yearmonth("cohort").alias("cohort_month"), yearmonth("month").alias("yearmonth"),
        F.months_between("month", "cohort").alias("months_since"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue_usd",
    ), COHORT_COLUMNS)


REVENUE_COHORTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM revenue_events WHERE customer_id IS NOT NULL),
m AS (SELECT *, CAST(date_trunc('month', occurred_at) AS DATE) AS month FROM f),
c AS (SELECT customer_id, min(month) AS cohort FROM m WHERE amount_usd > 0 GROUP BY customer_id),
every AS (
  SELECT cohort, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM (SELECT DISTINCT cohort FROM c)
), sizes AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort)
SELECT year(cohort) * 100 + month(cohort) AS cohort_month, year(month) * 100 + month(month) AS yearmonth,
       date_diff('month', cohort, month) AS months_since, any_value(size) AS cohort_size,
       count(DISTINCT customer_id) FILTER (WHERE amount_usd > 0) AS active_customers,
       count(DISTINCT customer_id) FILTER (WHERE amount_usd > 0) / any_value(size) AS retention,
       coalesce(sum(amount_usd), 0) AS revenue_usd
FROM every JOIN sizes USING (cohort) LEFT JOIN (SELECT * FROM m JOIN c USING (customer_id)) f USING (cohort, month)
GROUP BY cohort, month
"""
