"""Login activity jobs: gaps, sessions, streaks and channel runs.

All jobs read ``user_logins`` (user_id, logged_in_at, channel). Logins with a
NULL time are dropped; repeated rows count as separate logins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.functions.dates import OPEN_END, micros_between
from tempora.operators.islands import (
    assign_sessions,
    daily_streaks,
    event_gaps,
    state_runs,
    summarize_sessions,
)
from tempora.plans._output import keep
from tempora.sources.tables import conform, load

SESSION_GAP = dt.timedelta(minutes=30)
VISIT_GAP = dt.timedelta(hours=12)

GAP_COLUMNS = "user_id bigint, logged_in_at timestamp_ntz, minutes_since_prev double"
ASSIGNED_COLUMNS = "user_id bigint, logged_in_at timestamp_ntz, channel string, session_num bigint"
SESSION_COLUMNS = (
    "user_id bigint, session_num bigint, session_start timestamp_ntz, "
    "session_end timestamp_ntz, event_count bigint, duration_minutes double"
)
STATS_COLUMNS = (
    "user_id bigint, sessions bigint, logins bigint, avg_session_minutes double, "
    "longest_session_minutes double, active_days bigint"
)
STREAK_COLUMNS = "user_id bigint, streak_start date, streak_end date, streak_days int"
LONGEST_COLUMNS = STREAK_COLUMNS + ", streaks bigint"
CHANNEL_MIX_COLUMNS = "user_id bigint, yearmonth int, channel string, logins bigint, share double"
RUN_COLUMNS = (
    "user_id bigint, run_num bigint, channel string, run_start timestamp_ntz, "
    "run_end timestamp_ntz, login_count bigint"
)


def login_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes between each login and the same user's previous login."""
    logins = load(spark, data_dir, "user_logins")
    return conform(event_gaps(logins, ["user_id"], "logged_in_at"), GAP_COLUMNS)


def assign_login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login with its session number; a gap over 30 minutes starts a session."""
    logins = load(spark, data_dir, "user_logins")
    return conform(assign_sessions(logins, ["user_id"], "logged_in_at", SESSION_GAP), ASSIGNED_COLUMNS)


def _sessions(spark: SparkSession, data_dir: str, gap: dt.timedelta) -> DataFrame:
    logins = load(spark, data_dir, "user_logins")
    return summarize_sessions(logins, ["user_id"], "logged_in_at", gap)


def login_sessions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sessions with a 30-minute inactivity gap: start, end, logins, duration.

    The session table is written and the stored table returned.
    """
    return keep(spark, _sessions(spark, data_dir, SESSION_GAP), "login_sessions", SESSION_COLUMNS, out)


def sessions_gap_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse visits: the session job with a 12-hour inactivity gap."""
    return conform(_sessions(spark, data_dir, VISIT_GAP), SESSION_COLUMNS)


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: sessions, logins, mean and longest session minutes, active days."""
    logins = load(spark, data_dir, "user_logins").where(F.col("logged_in_at").isNotNull())
    sessions = summarize_sessions(logins, ["user_id"], "logged_in_at", SESSION_GAP)
    # The mean is the exact integer sum of session microseconds divided once,
    # so it does not depend on the order in which doubles are added.
    length_us = micros_between("session_start", "session_end")
    per_user = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("event_count").alias("logins"),
        (F.sum(length_us).cast("double") / (F.count(F.lit(1)) * F.lit(60_000_000.0))).alias("avg_session_minutes"),
        F.max("duration_minutes").alias("longest_session_minutes"),
    )
    days = logins.groupBy("user_id").agg(F.countDistinct(F.to_date("logged_in_at")).alias("active_days"))
    return conform(per_user.join(days, "user_id"), STATS_COLUMNS)


def daily_login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's streaks of consecutive calendar days with a login."""
    logins = load(spark, data_dir, "user_logins")
    return conform(daily_streaks(logins, ["user_id"], "logged_in_at"), STREAK_COLUMNS)


def longest_login_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's longest login streak (earliest among equals) and streak count."""
    logins = load(spark, data_dir, "user_logins")
    streaks = daily_streaks(logins, ["user_id"], "logged_in_at")
    # Longest first, then earliest: maximise (days, days before the open end).
    rank = F.struct(
        F.col("streak_days"),
        F.datediff(F.lit(OPEN_END), F.col("streak_start")).alias("earliness"),
        F.col("streak_start"),
        F.col("streak_end"),
    )
    best = streaks.groupBy("user_id").agg(F.max(rank).alias("best"), F.count(F.lit(1)).alias("streaks"))
    return conform(
        best.select(
            "user_id",
            F.col("best.streak_start").alias("streak_start"),
            F.col("best.streak_end").alias("streak_end"),
            F.col("best.streak_days").alias("streak_days"),
            "streaks",
        ),
        LONGEST_COLUMNS,
    )


def channel_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length compression of each user's login channels."""
    logins = load(spark, data_dir, "user_logins")
    runs = state_runs(logins, ["user_id"], "logged_in_at", "channel", count_col="login_count")
    return conform(runs, RUN_COLUMNS)


def login_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and calendar month: logins per channel and their share of the month.

    NULL times are dropped, repeated rows count, and a NULL channel is its
    own group. Counts are aggregated first, so the share's window holds at
    most one row per channel.
    """
    logins = load(spark, data_dir, "user_logins").where(F.col("logged_in_at").isNotNull())
    ym = (F.year("logged_in_at") * 100 + F.month("logged_in_at")).cast("int").alias("yearmonth")
    counts = logins.groupBy("user_id", ym, "channel").agg(F.count(F.lit(1)).alias("logins"))
    month_total = F.sum("logins").over(Window.partitionBy("user_id", "yearmonth"))
    return conform(counts.withColumn("share", F.col("logins") / month_total), CHANNEL_MIX_COLUMNS)


# Expected-result SQL (DuckDB) stating what each job returns, over tables registered
# as views under their own names.
LOGIN_GAPS_SQL = """
SELECT user_id, logged_in_at,
       date_diff('microsecond',
                 lag(logged_in_at) OVER (PARTITION BY user_id ORDER BY logged_in_at),
                 logged_in_at) / 60000000.0 AS minutes_since_prev
FROM user_logins WHERE logged_in_at IS NOT NULL
"""

_SESSIONED_SQL = """
WITH g AS (
  SELECT user_id, logged_in_at, channel,
         lag(logged_in_at) OVER (PARTITION BY user_id ORDER BY logged_in_at) AS prev
  FROM user_logins WHERE logged_in_at IS NOT NULL
), s AS (
  SELECT user_id, logged_in_at, channel,
         CAST(sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, logged_in_at) > {gap_us}
                       THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY logged_in_at
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_num
  FROM g
)
"""

ASSIGN_LOGIN_SESSIONS_SQL = _SESSIONED_SQL.format(gap_us=30 * 60 * 1_000_000) + """
SELECT user_id, logged_in_at, channel, session_num FROM s
"""

_SESSION_SUMMARY_SQL = """
SELECT user_id, session_num, min(logged_in_at) AS session_start, max(logged_in_at) AS session_end,
       count(*) AS event_count,
       date_diff('microsecond', min(logged_in_at), max(logged_in_at)) / 60000000.0 AS duration_minutes
FROM s GROUP BY user_id, session_num
"""

LOGIN_SESSIONS_SQL = _SESSIONED_SQL.format(gap_us=30 * 60 * 1_000_000) + _SESSION_SUMMARY_SQL
SESSIONS_GAP_12H_SQL = _SESSIONED_SQL.format(gap_us=12 * 3600 * 1_000_000) + _SESSION_SUMMARY_SQL

USER_SESSION_STATS_SQL = _SESSIONED_SQL.format(gap_us=30 * 60 * 1_000_000) + """
, t AS (""" + _SESSION_SUMMARY_SQL + """)
SELECT t.user_id, count(*) AS sessions, CAST(sum(event_count) AS BIGINT) AS logins,
       CAST(sum(date_diff('microsecond', session_start, session_end)) AS DOUBLE) / (count(*) * 60000000.0)
         AS avg_session_minutes,
       max(duration_minutes) AS longest_session_minutes,
       any_value(d.active_days) AS active_days
FROM t JOIN (SELECT user_id, count(DISTINCT CAST(logged_in_at AS DATE)) AS active_days
             FROM user_logins WHERE logged_in_at IS NOT NULL GROUP BY user_id) d
  ON t.user_id = d.user_id
GROUP BY t.user_id
"""

_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(logged_in_at AS DATE) AS day
           FROM user_logins WHERE logged_in_at IS NOT NULL),
f AS (SELECT user_id, day,
             CASE WHEN lag(day) OVER (PARTITION BY user_id ORDER BY day) = day - 1 THEN 0 ELSE 1 END AS st
      FROM d),
g AS (SELECT user_id, day, sum(st) OVER (PARTITION BY user_id ORDER BY day
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM f),
streaks AS (SELECT user_id, min(day) AS streak_start, max(day) AS streak_end,
                   CAST(count(*) AS INTEGER) AS streak_days
            FROM g GROUP BY user_id, grp)
"""

DAILY_LOGIN_STREAKS_SQL = _STREAKS_SQL + "SELECT * FROM streaks"

LONGEST_LOGIN_STREAKS_SQL = _STREAKS_SQL + """
SELECT user_id, streak_start, streak_end, streak_days, streaks FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY streak_days DESC, streak_start) AS rn,
         count(*) OVER (PARTITION BY user_id) AS streaks
  FROM streaks) WHERE rn = 1
"""

CHANNEL_RUNS_SQL = """
WITH o AS (
  SELECT user_id, logged_in_at, channel,
         lag(channel) OVER w AS prev_channel, row_number() OVER w AS rn
  FROM user_logins WHERE logged_in_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY logged_in_at, channel NULLS FIRST)
), r AS (
  SELECT *, sum(CASE WHEN rn = 1 OR prev_channel IS DISTINCT FROM channel THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY logged_in_at, channel NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_num
  FROM o
)
SELECT user_id, CAST(run_num AS BIGINT) AS run_num, any_value(channel) AS channel,
       min(logged_in_at) AS run_start, max(logged_in_at) AS run_end, count(*) AS login_count
FROM r GROUP BY user_id, run_num
"""

LOGIN_CHANNEL_MIX_SQL = """
SELECT user_id, yearmonth, channel, logins, logins / sum(logins) OVER (PARTITION BY user_id, yearmonth) AS share
FROM (SELECT user_id, CAST(year(logged_in_at) * 100 + month(logged_in_at) AS INTEGER) AS yearmonth, channel,
             count(*) AS logins
      FROM user_logins WHERE logged_in_at IS NOT NULL GROUP BY ALL)
"""
