"""Event ingest jobs over ``staged_events``: every row each poll of a
replaying source returned.

Content is (event_id, user_id, event_type, occurred_at, payload), compared
exactly: case, spaces and Unicode matter and NULL equals NULL. Equal content
is recognised by its SHA-256 hash over a JSON encoding that writes NULLs out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.functions.dates import micros_between, minutes_between
from tempora.functions.hashing import content_hash
from tempora.operators.ingest import (
    FIRST_BATCH,
    HASH,
    first_deliveries,
    ingest_batch,
    insert_if_absent,
    key_violations,
    read_first_sightings,
    read_log,
    with_hash,
)
from tempora.operators.islands import summarize_sessions
from tempora.operators.segments import DEFAULT_BUCKET, prefix_aggregate, time_bucket
from tempora.plans._output import keep
from tempora.session import new_location
from tempora.sources.tables import conform, load

CONTENT = ["event_id", "user_id", "event_type", "occurred_at", "payload"]
SESSION_GAP = dt.timedelta(minutes=30)
LATE_AFTER_US = 3600 * 1_000_000

HASH_COLUMNS = "poll_id bigint, event_id string, event_hash string"
LOG_COLUMNS = (
    "event_hash string, event_id string, user_id bigint, event_type string, occurred_at timestamp_ntz, "
    "payload string, first_poll_id bigint, first_seen_at timestamp_ntz"
)
UNSEEN_COLUMNS = (
    "poll_id bigint, event_id string, user_id bigint, event_type string, occurred_at timestamp_ntz, payload string"
)
KEYED_COLUMNS = (
    "event_id string, user_id bigint, event_type string, occurred_at timestamp_ntz, payload string, "
    "first_poll_id bigint"
)
VIOLATION_COLUMNS = "poll_id bigint, event_id string, row_count bigint, distinct_contents bigint"
REVISION_COLUMNS = (
    "event_id string, versions bigint, first_poll_id bigint, last_poll_id bigint, deliveries bigint"
)
REPLAY_COLUMNS = (
    "poll_id bigint, polled_at timestamp_ntz, row_count bigint, distinct_rows bigint, new_rows bigint, "
    "replayed_rows bigint, repeat_rows bigint, late_rows bigint"
)
LOGIN_COLUMNS = (
    "event_id string, user_id bigint, event_type string, occurred_at timestamp_ntz, logged_in_at timestamp_ntz, "
    "channel string, minutes_since_login double"
)
SESSION_COLUMNS = (
    "user_id bigint, session_num bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    "event_count bigint, duration_minutes double"
)


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "staged_events")


def event_content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pipe-joined MD5 content hash of every staged row (NULL if a field is NULL)."""
    staged = _staged(spark, data_dir)
    return conform(staged.withColumn(HASH, content_hash(CONTENT, "md5", "pipe")), HASH_COLUMNS)


def event_content_hash_sha256(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unambiguous, NULL-safe SHA-256 content hash of every staged row."""
    staged = _staged(spark, data_dir)
    return conform(with_hash(staged, CONTENT, "sha256", "json"), HASH_COLUMNS)


def poll_ranges(staged: DataFrame, count: int) -> list[DataFrame]:
    """``staged`` in up to ``count`` consecutive ranges of poll_id, of about equal size."""
    stats = staged.agg(
        F.min("poll_id"), F.max("poll_id"), F.percentile_approx("poll_id", [i / count for i in range(1, count + 1)])
    ).first()
    if stats[0] is None:
        return []
    bounds = sorted({stats[0] - 1, *stats[2], stats[1]})
    return [staged.where((F.col("poll_id") > a) & (F.col("poll_id") <= b)) for a, b in zip(bounds[:-1], bounds[1:])]


def load_polls(staged: DataFrame, log_path: str, loads: int = 3) -> None:
    """Append the polls to the event log at ``log_path`` in ascending poll_id order.

    They are taken in up to ``loads`` consecutive ranges, and each load sees
    the log that the earlier ones left. The log doesn't depend on their number.
    A run that stopped half-way can be repeated.
    """
    for polls in poll_ranges(staged, loads):
        ingest_batch(polls, log_path, CONTENT, "occurred_at", batch_col="poll_id", seen_col="polled_at")


def audit_log(log: DataFrame) -> None:
    """Raise if any content hash occurs twice in the log.

    Equal hashes have equal 64-bit digests, so the long hashes are only compared if two of these are equal.
    """
    short = log.select(F.when(F.col(HASH).isNotNull(), F.xxhash64(HASH)).alias("_short"))
    if key_violations(short, ["_short"]).isEmpty():
        return
    dup = key_violations(log, [HASH]).limit(1).collect()
    if dup:
        raise ValueError(f"event log holds hash {dup[0][HASH]} {dup[0]['row_count']} times")


def ingest_event_polls(
    spark: SparkSession, data_dir: str, log_path: str | None = None, loads: int = 3
) -> DataFrame:
    """Load every poll into an append-only event log, each content stored once.

    The staged rows are read with their declared schema and loaded in poll
    order; the log is audited for repeated hashes and returned with the lowest
    poll that delivered each content. With an existing ``log_path`` only what is
    new is added.
    """
    log_path = log_path or new_location(spark, "event_log")
    load_polls(_staged(spark, data_dir), log_path, loads)
    log = read_log(spark, log_path)
    audit_log(log)
    return conform(read_first_sightings(spark, log_path), LOG_COLUMNS)


def load_polls_concurrently(staged: DataFrame, log_path: str, loaders: int = 3) -> None:
    """Several loaders append polls to one log at the same time.

    The polls are split into up to ``loaders`` consecutive poll ranges, each loaded
    by its own thread into its own folder ``log_path/loader=<i>``, so no two
    writers share files or commit folders. A loader checks only its own
    rows; a content delivered to several loaders is stored by each, and
    :func:`converged_log` keeps one row per content.
    """
    import threading

    errors: list[BaseException] = []

    def run(i: int, batch: DataFrame) -> None:
        try:
            ingest_batch(batch, f"{log_path}/loader={i}", CONTENT, "occurred_at", batch_col="poll_id", seen_col="polled_at")
        except BaseException as exc:
            errors.append(exc)

    threads = [threading.Thread(target=run, args=(i, g)) for i, g in enumerate(poll_ranges(staged, loaders))]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]


def converged_log(spark: SparkSession, log_path: str) -> DataFrame:
    """One row per content over all loaders' folders: the lowest first poll wins."""
    rows = spark.read.parquet(log_path)
    first = F.min(F.struct(FIRST_BATCH, "first_seen_at", *CONTENT)).alias("_f")
    won = rows.groupBy(HASH).agg(first)
    return won.select(HASH, *[F.col(f"_f.{c}").alias(c) for c in [FIRST_BATCH, "first_seen_at", *CONTENT]])


def concurrent_event_loaders(spark: SparkSession, data_dir: str, loaders: int = 3) -> DataFrame:
    """Load the polls with several concurrent loaders and return the converged log."""
    log_path = new_location(spark, "event_log_shared")
    load_polls_concurrently(_staged(spark, data_dir), log_path, loaders)
    return conform(converged_log(spark, log_path), LOG_COLUMNS)


def unseen_poll_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct contents of the newest poll that no earlier poll delivered.

    A content is unseen before the newest poll exactly when the lowest poll
    holding it is the newest one. Only events of the newest poll are compared.
    """
    staged = _staged(spark, data_dir)
    newest = staged.agg(F.max("poll_id")).first()[0]
    events = staged.where(F.col("poll_id") == F.lit(newest)).select("event_id").distinct()
    firsts = first_deliveries(staged.join(events, "event_id", "left_semi"), CONTENT, "poll_id", None)
    return conform(firsts.where(F.col("poll_id") == F.lit(newest)), UNSEEN_COLUMNS)


def first_by_id(staged: DataFrame) -> DataFrame:
    """One row per event_id, with the content of its first delivery and that ``poll_id``."""
    order = ["poll_id", "occurred_at", "event_type", "user_id", "payload"]
    return insert_if_absent(None, staged.select("poll_id", *CONTENT), ["event_id"], order)


def insert_events_if_absent(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per event_id from its first delivery; later corrections never overwrite it.

    The keyed table is written to a new location and returned.
    """
    return keep(spark, first_by_id(_staged(spark, data_dir)).withColumnRenamed("poll_id", FIRST_BATCH), "events_by_id", KEYED_COLUMNS, out)


def attribute_events_to_login(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each event, once, with its user's latest login at that moment; written and returned.

    Logins and events form one timeline per user, along which the latest login
    is carried forward. So no event meets more than one login, and a busy
    user's timeline is split by the hour. Events without a user, a time or an
    earlier login keep NULLs.
    """
    events = first_by_id(_staged(spark, data_dir)).select("event_id", "user_id", "event_type", "occurred_at")
    logins = load(spark, data_dir, "user_logins").where("user_id IS NOT NULL AND logged_in_at IS NOT NULL")
    # A login comes before the events of its own instant.
    logins = logins.select(
        "user_id", F.col("logged_in_at").alias("_at"), F.lit(0).alias("_kind"), F.struct("logged_in_at", "channel").alias("_login")
    )
    placed = F.col("user_id").isNotNull() & F.col("occurred_at").isNotNull()
    timeline = events.where(placed).withColumns({"_at": F.col("occurred_at"), "_kind": F.lit(1)})
    timeline = timeline.unionByName(logins, allowMissingColumns=True)
    latest = prefix_aggregate(
        timeline, ["user_id"], ["_at", "_kind"], "_login", time_bucket("_at", DEFAULT_BUCKET), "_latest"
    ).where("_kind = 1")
    found = latest.select(*events.columns, "_latest.logged_in_at", "_latest.channel")
    found = found.unionByName(events.where(~placed), allowMissingColumns=True)
    found = found.withColumn("minutes_since_login", minutes_between("logged_in_at", "occurred_at"))
    return keep(spark, found, "events_with_login", LOGIN_COLUMNS, out)


def staged_event_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered more than once within one poll."""
    staged = _staged(spark, data_dir)
    groups = staged.groupBy("poll_id", "event_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.struct(*CONTENT[1:])).alias("distinct_contents"),
    )
    return conform(groups.where(F.col("row_count") > 1), VIOLATION_COLUMNS)


def event_payload_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids delivered with more than one content across polls."""
    staged = _staged(spark, data_dir)
    per_id = staged.groupBy("event_id").agg(
        F.count_distinct(F.struct(*CONTENT[1:])).alias("versions"),
        F.min("poll_id").alias("first_poll_id"),
        F.max("poll_id").alias("last_poll_id"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return conform(per_id.where(F.col("versions") > 1), REVISION_COLUMNS)


def poll_replay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll: rows, distinct contents, new, replayed and repeated rows, late rows.

    ``polled_at`` is the poll's earliest poll time, and a row is late by that time.
    """
    staged = _staged(spark, data_dir)
    polled = staged.groupBy("poll_id").agg(F.min("polled_at").alias("polled_at"))
    late = micros_between("occurred_at", "polled_at") > F.lit(LATE_AFTER_US)
    per_poll = staged.drop("polled_at").join(polled, "poll_id").groupBy("poll_id", "polled_at").agg(
        F.count(F.lit(1)).alias("row_count"), F.count(F.when(late, 1)).alias("late_rows")
    )
    distinct = staged.select("poll_id", *CONTENT).distinct().groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    new = first_deliveries(staged, CONTENT, "poll_id", None).groupBy("poll_id").agg(F.count(F.lit(1)).alias("new_rows"))
    stats = per_poll.join(distinct, "poll_id").join(new, "poll_id", "left").fillna(0, ["new_rows"])
    stats = stats.withColumn("replayed_rows", F.col("distinct_rows") - F.col("new_rows")).withColumn(
        "repeat_rows", F.col("row_count") - F.col("distinct_rows")
    )
    return conform(stats, REPLAY_COLUMNS)


def event_log_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the deduplicated event log by user, with a 30-minute gap."""
    contents = _staged(spark, data_dir).select(*CONTENT).distinct().where(F.col("user_id").isNotNull())
    sessions = summarize_sessions(contents, ["user_id"], "occurred_at", SESSION_GAP)
    return conform(sessions, SESSION_COLUMNS)


# Expected-result SQL (DuckDB) stating what each job returns.
EVENT_CONTENT_HASH_SQL = """
SELECT poll_id, event_id,
       md5(event_id || '|' || CAST(user_id AS VARCHAR) || '|' || event_type || '|' ||
           CAST(occurred_at AS VARCHAR) || '|' || payload) AS event_hash
FROM staged_events
"""

_DISTINCT_CONTENT_SQL = "SELECT DISTINCT event_id, user_id, event_type, occurred_at, payload FROM staged_events"

INGEST_EVENT_POLLS_CONTENT_SQL = """
WITH f AS (SELECT event_id, user_id, event_type, occurred_at, payload, min(poll_id) AS first_poll_id
           FROM staged_events GROUP BY ALL),
p AS (SELECT poll_id, min(polled_at) AS polled_at FROM staged_events GROUP BY poll_id)
SELECT f.*, p.polled_at AS first_seen_at FROM f JOIN p ON f.first_poll_id = p.poll_id
"""

UNSEEN_POLL_ROWS_SQL = """
SELECT DISTINCT poll_id, event_id, user_id, event_type, occurred_at, payload FROM staged_events b
WHERE poll_id = (SELECT max(poll_id) FROM staged_events)
  AND NOT EXISTS (SELECT 1 FROM staged_events t WHERE t.poll_id < b.poll_id
                  AND t.event_id IS NOT DISTINCT FROM b.event_id AND t.user_id IS NOT DISTINCT FROM b.user_id
                  AND t.event_type IS NOT DISTINCT FROM b.event_type
                  AND t.occurred_at IS NOT DISTINCT FROM b.occurred_at
                  AND t.payload IS NOT DISTINCT FROM b.payload)
"""

INSERT_EVENTS_IF_ABSENT_SQL = """
SELECT event_id, user_id, event_type, occurred_at, payload, poll_id AS first_poll_id FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY poll_id, occurred_at NULLS FIRST,
                               event_type NULLS FIRST, user_id NULLS FIRST, payload NULLS FIRST) AS rn
  FROM staged_events) WHERE rn = 1
"""

STAGED_EVENT_KEY_VIOLATIONS_SQL = """
SELECT poll_id, event_id, count(*) AS row_count,
       count(DISTINCT (user_id, event_type, occurred_at, payload)) AS distinct_contents
FROM staged_events GROUP BY ALL HAVING count(*) > 1
"""

EVENT_PAYLOAD_REVISIONS_SQL = """
SELECT event_id, count(DISTINCT (user_id, event_type, occurred_at, payload)) AS versions,
       min(poll_id) AS first_poll_id, max(poll_id) AS last_poll_id, count(*) AS deliveries
FROM staged_events GROUP BY event_id
HAVING count(DISTINCT (user_id, event_type, occurred_at, payload)) > 1
"""

POLL_REPLAY_STATS_SQL = """
WITH p AS (SELECT poll_id, min(polled_at) AS polled_at FROM staged_events GROUP BY poll_id),
c AS (
  SELECT s.poll_id, p.polled_at, event_id, user_id, event_type, occurred_at, payload, count(*) AS n,
         count(*) FILTER (WHERE date_diff('microsecond', occurred_at, p.polled_at) > 3600000000) AS late
  FROM staged_events s JOIN p USING (poll_id) GROUP BY s.poll_id, p.polled_at, event_id, user_id, event_type, occurred_at, payload
), f AS (
  SELECT *, min(poll_id) OVER (PARTITION BY event_id, user_id, event_type, occurred_at, payload) AS first_poll
  FROM c
)
SELECT poll_id, min(polled_at) AS polled_at, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       count(*) FILTER (WHERE first_poll = poll_id) AS new_rows,
       count(*) - count(*) FILTER (WHERE first_poll = poll_id) AS replayed_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeat_rows, CAST(sum(late) AS BIGINT) AS late_rows
FROM f GROUP BY poll_id
"""

EVENT_LOG_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id, event_type, occurred_at, payload FROM staged_events
           WHERE user_id IS NOT NULL),
g AS (SELECT *, lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, occurred_at) > 1800000000
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY occurred_at
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_num FROM g)
SELECT user_id, CAST(session_num AS BIGINT) AS session_num, min(occurred_at) AS session_start,
       max(occurred_at) AS session_end, count(*) AS event_count,
       date_diff('microsecond', min(occurred_at), max(occurred_at)) / 60000000.0 AS duration_minutes
FROM s GROUP BY user_id, session_num
"""

ATTRIBUTE_EVENTS_TO_LOGIN_SQL = """
WITH events AS (
  SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY poll_id, occurred_at NULLS FIRST, event_type NULLS FIRST,
                                     user_id NULLS FIRST, payload NULLS FIRST) AS n
  FROM staged_events
), logins AS (
  SELECT user_id, logged_in_at, max(channel) AS channel
  FROM user_logins WHERE logged_in_at IS NOT NULL GROUP BY ALL
)
SELECT event_id, e.user_id, event_type, occurred_at, logged_in_at, channel,
       date_diff('microsecond', logged_in_at, occurred_at) / 60000000.0 AS minutes_since_login
FROM (SELECT * FROM events WHERE n = 1) e
ASOF LEFT JOIN logins l ON e.user_id = l.user_id AND e.occurred_at >= l.logged_in_at
"""
