import pytest
from pyspark.sql import functions as F

from tempora.plans import events as ev
from conftest_shared import assert_matches_sql

JOBS = [
    (ev.attribute_events_to_login, ev.ATTRIBUTE_EVENTS_TO_LOGIN_SQL),
    (ev.event_content_hash, ev.EVENT_CONTENT_HASH_SQL),
    (ev.unseen_poll_rows, ev.UNSEEN_POLL_ROWS_SQL),
    (ev.insert_events_if_absent, ev.INSERT_EVENTS_IF_ABSENT_SQL),
    (ev.staged_event_key_violations, ev.STAGED_EVENT_KEY_VIOLATIONS_SQL),
    (ev.event_payload_revisions, ev.EVENT_PAYLOAD_REVISIONS_SQL),
    (ev.poll_replay_stats, ev.POLL_REPLAY_STATS_SQL),
    (ev.event_log_sessions, ev.EVENT_LOG_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_event_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_event_log_holds_each_content_once(spark, request, which):
    data_dir = request.getfixturevalue(which)
    log = ev.ingest_event_polls(spark, data_dir)
    content = log.select(*ev.CONTENT, "first_poll_id", "first_seen_at")
    assert_matches_sql(content, data_dir, ev.INGEST_EVENT_POLLS_CONTENT_SQL)
    assert log.select("event_hash").distinct().count() == log.count()


def test_sha256_hash_is_unambiguous(spark, sf01):
    hashed = ev.event_content_hash_sha256(spark, sf01)
    assert hashed.where(F.col("event_hash").isNull()).count() == 0
    assert hashed.where(F.length("event_hash") != 64).count() == 0
