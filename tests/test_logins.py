import pytest

from tempora.plans import logins
from conftest_shared import assert_matches_sql

JOBS = [
    (logins.login_gaps, logins.LOGIN_GAPS_SQL),
    (logins.assign_login_sessions, logins.ASSIGN_LOGIN_SESSIONS_SQL),
    (logins.login_sessions, logins.LOGIN_SESSIONS_SQL),
    (logins.sessions_gap_12h, logins.SESSIONS_GAP_12H_SQL),
    (logins.user_session_stats, logins.USER_SESSION_STATS_SQL),
    (logins.daily_login_streaks, logins.DAILY_LOGIN_STREAKS_SQL),
    (logins.longest_login_streaks, logins.LONGEST_LOGIN_STREAKS_SQL),
    (logins.channel_runs, logins.CHANNEL_RUNS_SQL),
    (logins.login_channel_mix, logins.LOGIN_CHANNEL_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_login_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
