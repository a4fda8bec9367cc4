import pytest

from tessera.plans import ride_marts as m
from tessera.plans import ride_marts_sql as q
from tests.compare import assert_same

CASES = [
    ("passenger_profile", m.passenger_profile, q.PASSENGER_PROFILE_SQL),
    ("lapse_segments", m.lapse_segments, q.LAPSE_SEGMENTS_SQL),
    ("risk_audience", m.risk_audience, q.RISK_AUDIENCE_SQL),
    ("bad_debt_ranking", m.bad_debt_ranking, q.BAD_DEBT_RANKING_SQL),
    ("passenger_order_gaps", m.passenger_order_gaps, q.PASSENGER_ORDER_GAPS_SQL),
    ("city_top_cancel_reason", m.city_top_cancel_reason, q.CITY_TOP_CANCEL_REASON_SQL),
    ("cohort_retention_daily", m.cohort_retention_daily, q.COHORT_RETENTION_DAILY_SQL),
    ("cohort_retention_weekly", m.cohort_retention_weekly, q.COHORT_RETENTION_WEEKLY_SQL),
    ("cohort_active_retention_daily", m.cohort_active_retention_daily, q.COHORT_ACTIVE_RETENTION_DAILY_SQL),
    ("driver_activity_streaks", m.driver_activity_streaks, q.DRIVER_ACTIVITY_STREAKS_SQL),
    ("driver_daily_rank", m.driver_daily_rank, q.DRIVER_DAILY_RANK_SQL),
    ("driver_first_order", m.driver_first_order, q.DRIVER_FIRST_ORDER_SQL),
    ("driver_profile_summary", m.driver_profile_summary, q.DRIVER_PROFILE_SUMMARY_SQL),
    ("driver_referral_attribution", m.driver_referral_attribution, q.DRIVER_REFERRAL_ATTRIBUTION_SQL),
    ("driver_signup_funnel", m.driver_signup_funnel, q.DRIVER_SIGNUP_FUNNEL_SQL),
    ("driver_capacity_cube", m.driver_capacity_cube, q.DRIVER_CAPACITY_CUBE_SQL),
    ("driver_online_time", m.driver_online_time, q.DRIVER_ONLINE_TIME_SQL),
    ("driver_trip_distribution", m.driver_trip_distribution, q.DRIVER_TRIP_DISTRIBUTION_SQL),
    ("team_performance", m.team_performance, q.TEAM_PERFORMANCE_SQL),
    ("supply_utilisation", m.supply_utilisation, q.SUPPLY_UTILISATION_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, fn, sql):
    assert_same(fn(spark, sf_dir), duck, sql)
