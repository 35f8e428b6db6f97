"""Each job against its reference SQL, run by DuckDB over the same tables."""

import pytest

from hirelens import tasks
from hirelens.operators import audit_sql as A
from hirelens.operators import history_sql as H
from hirelens.operators import insights_sql as I
from hirelens.operators import market_sql as M
from hirelens.plans import clean_sql as C
from hirelens.plans import run_sql as R
from tests.support import diff, duck

CASES = [
    ("read_raw_postings", C.READ_RAW_POSTINGS_SQL),
    ("dedup_postings", C.DEDUP_POSTINGS_SQL),
    ("normalize_strings", C.NORMALIZE_STRINGS_SQL),
    ("normalize_remote_type", C.NORMALIZE_REMOTE_TYPE_SQL),
    ("parse_posting_dates", C.PARSE_POSTING_DATES_SQL),
    ("clean_salary", C.CLEAN_SALARY_SQL),
    ("normalize_skills", C.NORMALIZE_SKILLS_SQL),
    ("quarantine_invalid", C.QUARANTINE_INVALID_SQL),
    ("posting_features", C.POSTING_FEATURES_SQL),
    ("salary_vs_role_median", C.SALARY_VS_ROLE_MEDIAN_SQL),
    ("clean_postings_table", C.CLEAN_POSTINGS_SQL),
    ("explode_skills_table", C.EXPLODE_SKILLS_SQL),
    ("role_growth", I.ROLE_GROWTH_SQL),
    ("market_median", I.MARKET_MEDIAN_SQL),
    ("skill_salary_premium", I.SKILL_SALARY_PREMIUM_SQL),
    ("remote_trend", I.REMOTE_TREND_SQL),
    ("remote_share_change", I.REMOTE_SHARE_CHANGE_SQL),
    ("salary_by_tier", I.SALARY_BY_TIER_SQL),
    ("salary_by_tier_overall", I.SALARY_BY_TIER_OVERALL_SQL),
    ("top_skills", I.TOP_SKILLS_SQL),
    ("skills_by_role", I.SKILLS_BY_ROLE_SQL),
    ("salary_by_seniority", I.SALARY_BY_SENIORITY_SQL),
    ("seniority_pay_ratio", I.SENIORITY_PAY_RATIO_SQL),
    ("remote_salary_gap", I.REMOTE_SALARY_GAP_SQL),
    ("remote_salary_overall", I.REMOTE_SALARY_OVERALL_SQL),
    ("remote_gap_pct", I.REMOTE_GAP_PCT_SQL),
    ("salary_range_width", I.SALARY_RANGE_WIDTH_SQL),
    ("skill_cooccurrence", I.SKILL_COOCCURRENCE_SQL),
    ("hiring_velocity", I.HIRING_VELOCITY_SQL),
    ("weekly_totals", I.WEEKLY_TOTALS_SQL),
    ("recent_velocity_trend", I.RECENT_VELOCITY_TREND_SQL),
    ("location_salary", I.LOCATION_SALARY_SQL),
    ("cleaning_funnel", A.CLEANING_FUNNEL_SQL),
    ("cleaning_rule_counts", A.CLEANING_RULE_COUNTS_SQL),
    ("null_profile", A.NULL_PROFILE_SQL),
    ("source_quality", A.SOURCE_QUALITY_SQL),
    ("repost_counts", A.REPOST_COUNTS_SQL),
    ("duplicate_content_groups", A.DUPLICATE_CONTENT_GROUPS_SQL),
    ("skill_alias_coverage", A.SKILL_ALIAS_COVERAGE_SQL),
    ("skill_monthly_share", M.SKILL_MONTHLY_SHARE_SQL),
    ("skill_pair_counts", M.SKILL_PAIR_COUNTS_SQL),
    ("salary_by_skill_seniority", M.SALARY_BY_SKILL_SENIORITY_SQL),
    ("employer_posting_volume", M.EMPLOYER_POSTING_VOLUME_SQL),
    ("salary_band_distribution", M.SALARY_BAND_DISTRIBUTION_SQL),
    ("remote_share_by_location", M.REMOTE_SHARE_BY_LOCATION_SQL),
    ("quarantine_reason_counts", A.QUARANTINE_REASON_COUNTS_SQL),
    ("approx_top_skills", I.FREQUENT_SKILLS_SQL),
    ("skill_salary_trend", M.SKILL_SALARY_TREND_SQL),
    ("dashboard_kpis", M.DASHBOARD_KPIS_SQL),
    ("pay_at_posting", M.PAY_AT_POSTING_SQL),
    ("pay_transparency", M.PAY_TRANSPARENCY_SQL),
    ("posting_lifetime", M.POSTING_LIFETIME_SQL),
    ("posting_versions", H.POSTING_VERSIONS_SQL),
    ("export_raw_csv", R.EXPORT_RAW_CSV_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, small_dir, name, sql):
    df = getattr(tasks, name)(spark, small_dir)
    problems = diff(df, duck(small_dir), sql)
    assert not problems, "\n".join(problems)
