import pytest

from tempora.plans import subscriptions as s
from conftest_shared import assert_matches_sql

JOBS = [
    (s.repair_plan_history, s.REPAIR_PLAN_HISTORY_SQL),
    (s.current_plans, s.CURRENT_PLANS_SQL),
    (s.plans_as_of, s.PLANS_AS_OF_SQL),
    (s.apply_plan_changes, s.APPLY_PLAN_CHANGES_SQL),
    (s.build_plan_history, s.BUILD_PLAN_HISTORY_SQL),
    (s.build_plan_history_half_open, s.BUILD_PLAN_HISTORY_HALF_OPEN_SQL),
    (s.attribute_revenue_to_plan, s.ATTRIBUTE_REVENUE_TO_PLAN_SQL),
    (s.attribute_revenue_left, s.ATTRIBUTE_REVENUE_LEFT_SQL),
    (s.plan_history_integrity, s.PLAN_HISTORY_INTEGRITY_SQL),
    (s.plan_transition_counts, s.PLAN_TRANSITION_COUNTS_SQL),
    (s.monthly_plan_counts, s.MONTHLY_PLAN_COUNTS_SQL),
    (s.revenue_by_plan_month, s.REVENUE_BY_PLAN_MONTH_SQL),
    (s.unattributed_revenue, s.UNATTRIBUTED_REVENUE_SQL),
    (s.plan_tenure_days, s.PLAN_TENURE_DAYS_SQL),
    (s.plan_churn_by_month, s.PLAN_CHURN_BY_MONTH_SQL),
    (s.apply_late_plan_changes, s.APPLY_LATE_PLAN_CHANGES_SQL),
    (s.restate_revenue_plans, s.RESTATE_REVENUE_PLANS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_subscription_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
