"""User activity jobs over the events of a replaying source.

An event counts once, as first delivered: replays and later corrections of a
known event id change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tempora.plans._output import keep
from tempora.plans.events import CONTENT, first_by_id, poll_ranges
from tempora.session import new_location
from tempora.sources.growing import DerivedTable, GrowingTable
from tempora.sources.tables import conform, load

USER = ["user_id"]
DAILY_COLUMNS = "activity_date date, events bigint, active_users bigint, new_users bigint, active_users_7d bigint"
FUNNEL_COLUMNS = "entry_date date, entered_users bigint, cart_users bigint, purchase_users bigint"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _user_days(events: DataFrame) -> DataFrame:
    """Each user's active days: events, whether it is the first, and the last day it counts for the week's users."""
    days = events.where("occurred_at IS NOT NULL").groupBy(*USER, F.to_date("occurred_at").alias("activity_date")).agg(
        F.count("*").alias("events"))
    along = Window.partitionBy(*USER).orderBy("activity_date")
    return days.withColumns({
        "is_first": F.lag("activity_date").over(along).isNull(),
        # The next active day takes over, so a user counts once on each day.
        "until": F.least(F.date_add("activity_date", 6), F.date_sub(F.lead("activity_date").over(along), 1)),
    })


def load_activity(spark: SparkSession, staged: DataFrame, store: str, runs: int = 3) -> DerivedTable:
    """Bring the users' active days at ``store`` up to date with the polls in ``staged``, and return them.

    Polls that were loaded before are left out. The others load in poll order in
    up to ``runs`` parts; each refreshes the users whose events it holds. A late
    or lower poll corrects the days already stored.
    """
    events = GrowingTable(spark, f"{store}/events", first_by_id)
    days = DerivedTable(events, f"{store}/user-days", USER, _user_days)
    loaded = GrowingTable(spark, f"{store}/polls", DataFrame.distinct)
    known = loaded.read()
    new = staged if known is None else staged.join(known, "poll_id", "left_anti")
    for polls in poll_ranges(new, runs):
        polls, stored = polls.select("poll_id", *CONTENT), events.versions()
        touched = polls.select(*USER)
        if stored is not None:  # the user of an event that a lower poll gives to another one
            touched = touched.unionByName(stored.join(polls.select("event_id").distinct(), "event_id", "left_semi").select(*USER))
        days.add(polls, touched=touched)
        loaded.add(polls.select("poll_id"))
    return days


def refresh_daily_activity(spark: SparkSession, data_dir: str, store: str | None = None, runs: int = 3) -> DataFrame:
    """Events, active, new and weekly active users per day, from stored tables refreshed with new polls.

    With the same ``store``, a later call loads only the polls that are new.
    """
    store = store or new_location(spark, "activity")
    days = load_activity(spark, load(spark, data_dir, "staged_events"), store, runs).read()
    if days is None:
        return spark.createDataFrame([], DAILY_COLUMNS)
    user = F.col("user_id").isNotNull()
    daily = days.groupBy("activity_date").agg(
        F.sum("events").alias("events"), F.count("user_id").alias("active_users"), F.count(F.when(user & F.col("is_first"), 1)).alias("new_users"))
    week = days.where(user).select(F.explode(F.sequence("activity_date", "until")).alias("activity_date"))
    week = week.groupBy("activity_date").agg(F.count("*").alias("active_users_7d"))
    return keep(spark, daily.join(week, "activity_date", "left").fillna(0, ["active_users_7d"]), "daily_activity", DAILY_COLUMNS)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entry day, the users who viewed a page first, those who then filled a cart, and those who then purchased.

    Each step keeps one time per user, so a busy user costs no more than one row after it.
    """
    events = first_by_id(load(spark, data_dir, "staged_events")).where("user_id IS NOT NULL AND occurred_at IS NOT NULL")
    kind = F.translate(F.trim("event_type"), _LETTERS, _LETTERS.lower())
    reached = None
    for step in ("page_view", "add_to_cart", "purchase"):
        times = events.where(kind == step).select(*USER, "occurred_at")
        if reached is None:
            reached = times.groupBy(*USER).agg(F.min("occurred_at").alias(step))
        else:
            after = times.join(reached, USER).where(F.col("occurred_at") >= F.col(previous))
            reached = reached.join(after.groupBy(*USER).agg(F.min("occurred_at").alias(step)), USER, "left")
        previous = step
    counts = reached.groupBy(F.to_date("page_view").alias("entry_date")).agg(
        F.count("*").alias("entered_users"), F.count("add_to_cart").alias("cart_users"), F.count("purchase").alias("purchase_users"))
    return conform(counts, FUNNEL_COLUMNS)


_FIRST_SQL = """
WITH first AS (
  SELECT event_id, user_id, event_type, occurred_at FROM staged_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY poll_id, occurred_at NULLS FIRST, event_type NULLS FIRST,
                                                            user_id NULLS FIRST, payload NULLS FIRST) = 1
)
"""

REFRESH_DAILY_ACTIVITY_SQL = _FIRST_SQL + """
, e AS (SELECT *, CAST(occurred_at AS DATE) AS day FROM first),
users AS (SELECT DISTINCT user_id, day FROM e WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS day FROM users GROUP BY user_id),
days AS (SELECT day, count(*) AS events FROM e GROUP BY day)
SELECT day AS activity_date, events, (SELECT count(*) FROM users u WHERE u.day = days.day) AS active_users,
       (SELECT count(*) FROM firsts f WHERE f.day = days.day) AS new_users,
       (SELECT count(DISTINCT user_id) FROM users u WHERE u.day BETWEEN days.day - 6 AND days.day) AS active_users_7d
FROM days
"""

PURCHASE_FUNNEL_SQL = _FIRST_SQL + """
, e AS (SELECT user_id, lower(trim(event_type)) AS kind, occurred_at AS t FROM first WHERE user_id IS NOT NULL),
a AS (SELECT user_id, min(t) AS a FROM e WHERE kind = 'page_view' GROUP BY user_id),
b AS (SELECT user_id, a, (SELECT min(t) FROM e WHERE e.user_id = a.user_id AND kind = 'add_to_cart' AND t >= a) AS b FROM a),
c AS (SELECT *, (SELECT min(t) FROM e WHERE e.user_id = b.user_id AND kind = 'purchase' AND t >= b) AS c FROM b)
SELECT CAST(a AS DATE) AS entry_date, count(*) AS entered_users, count(b) AS cart_users, count(c) AS purchase_users
FROM c GROUP BY 1
"""
