import pytest

from tempora.plans import revenue as r
from conftest_shared import assert_matches_sql

JOBS = [
    (r.monthly_revenue_movements, r.MONTHLY_REVENUE_MOVEMENTS_SQL),
    (r.revenue_running_total, r.REVENUE_RUNNING_TOTAL_SQL),
    (r.revenue_rolling_avg, r.REVENUE_ROLLING_AVG_SQL),
    (r.revenue_centered_avg, r.REVENUE_CENTERED_AVG_SQL),
    (r.revenue_day_ranks, r.REVENUE_DAY_RANKS_SQL),
    (r.revenue_day_over_day, r.REVENUE_DAY_OVER_DAY_SQL),
    (r.revenue_next_day_change, r.REVENUE_NEXT_DAY_CHANGE_SQL),
    (r.revenue_share_of_market, r.REVENUE_SHARE_OF_MARKET_SQL),
    (r.revenue_7day_calendar_sum, r.REVENUE_7DAY_CALENDAR_SUM_SQL),
    (r.top_revenue_days, r.TOP_REVENUE_DAYS_SQL),
    (r.monthly_revenue_change, r.MONTHLY_REVENUE_CHANGE_SQL),
    (r.customer_running_revenue, r.CUSTOMER_RUNNING_REVENUE_SQL),
    (r.market_revenue_rollup, r.MARKET_REVENUE_ROLLUP_SQL),
    (r.revenue_weekly_rollup, r.REVENUE_WEEKLY_ROLLUP_SQL),
    (r.revenue_cohorts, r.REVENUE_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_revenue_jobs_match_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)
