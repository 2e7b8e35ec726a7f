import pytest

from tempora.plans import activity as a
from tempora.plans import membership as m
from conftest_shared import assert_matches_sql

JOBS = [
    (m.refresh_member_plans, m.REFRESH_MEMBER_PLANS_SQL),
    (m.monthly_membership_movements, m.MONTHLY_MEMBERSHIP_MOVEMENTS_SQL),
    (m.reconcile_member_months, m.RECONCILE_MEMBER_MONTHS_SQL),
    (a.refresh_daily_activity, a.REFRESH_DAILY_ACTIVITY_SQL),
    (a.purchase_funnel, a.PURCHASE_FUNNEL_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_membership_and_activity_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
