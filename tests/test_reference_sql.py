"""Every job that SQL can state is compared with its reference SQL, on the
sf0.01 tables and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from growthlens.plans import activity, attributes, cohorts, profiles, roundtrips, text
from growthlens.streaming import activity_streams, upsert
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (activity.activity_totals, activity.ACTIVITY_TOTALS_SQL),
    (activity.monthly_period_counts, activity.MONTHLY_PERIOD_COUNTS_SQL),
    (activity.daily_browse_counts, activity.DAILY_BROWSE_COUNTS_SQL),
    (activity.active_periods, activity.ACTIVE_PERIODS_SQL),
    (activity.active_period_counts, activity.ACTIVE_PERIOD_COUNTS_SQL),
    (activity.monthly_activity_series, activity.MONTHLY_ACTIVITY_SERIES_SQL),
    (activity.cohort_activity, activity.COHORT_ACTIVITY_SQL),
    (activity.site_monthly_activity, activity.SITE_MONTHLY_ACTIVITY_SQL),
    (activity.heavy_user_report, activity.HEAVY_USER_REPORT_SQL),
    (activity.activity_quality_report, activity.ACTIVITY_QUALITY_REPORT_SQL),
    (profiles.post_word_counts, profiles.POST_WORD_COUNTS_SQL),
    (profiles.post_word_stats, profiles.POST_WORD_STATS_SQL),
    (profiles.user_profile_basic, profiles.USER_PROFILE_BASIC_SQL),
    (profiles.user_feature_table, profiles.USER_FEATURE_TABLE_SQL),
    (profiles.scoring_feature_table, profiles.SCORING_FEATURE_TABLE_SQL),
    (profiles.all_user_activity_profile, profiles.ALL_USER_ACTIVITY_PROFILE_SQL),
    (profiles.tier_feature_profile, profiles.TIER_FEATURE_PROFILE_SQL),
    (profiles.growth_tier_activity, profiles.GROWTH_TIER_ACTIVITY_SQL),
    (profiles.author_reception, profiles.AUTHOR_RECEPTION_SQL),
    (activity.monthly_retention, activity.MONTHLY_RETENTION_SQL),
    (profiles.cohort_coverage_report, profiles.COHORT_COVERAGE_REPORT_SQL),
    (cohorts.training_cohort, cohorts.TRAINING_COHORT_SQL),
    (cohorts.growth_tiers, cohorts.GROWTH_TIERS_SQL),
    (cohorts.middle_tier_users, cohorts.MIDDLE_TIER_USERS_SQL),
    (cohorts.relabelled_tiers, cohorts.RELABELLED_TIERS_SQL),
    (cohorts.tier_counts, cohorts.TIER_COUNTS_SQL),
    (attributes.parse_attribute_lines, attributes.PARSE_ATTRIBUTE_LINES_SQL),
    (attributes.attribute_width_check, attributes.ATTRIBUTE_WIDTH_CHECK_SQL),
    (attributes.export_training_attributes, attributes.EXPORT_TRAINING_ATTRIBUTES_SQL),
    (attributes.export_tier_attributes, attributes.EXPORT_TIER_ATTRIBUTES_SQL),
    (attributes.split_by_tier, attributes.SPLIT_BY_TIER_SQL),
    (attributes.scale_attributes, attributes.SCALE_ATTRIBUTES_SQL),
    (text.tokenize_blog_texts, text.TOKENIZE_BLOG_TEXTS_SQL),
    (roundtrips.monthly_series_round_trip, roundtrips.MONTHLY_SERIES_ROUND_TRIP_SQL),
    (activity_streams.stream_activity_totals, activity.ACTIVITY_TOTALS_SQL),
    (upsert.incremental_activity_upsert, activity.ACTIVITY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    want = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(job(spark, data_dir), want, digits=9)


def test_export_scoring_attributes_keeps_list_order(spark, sf01):
    df = attributes.export_scoring_attributes(spark, sf01)
    want = duck(sf01).execute(attributes.EXPORT_SCORING_ATTRIBUTES_SQL).fetchall()
    assert_same_rows(df, want)


def test_chi_square_statistics_match_sql(spark, sf01):
    df = attributes.chi_square_scores(spark, sf01).select("feature_index", "statistic", "dof")
    want = duck(sf01).execute(attributes.CHI_SQUARE_STATISTICS_SQL).fetchall()
    assert_same_rows(df, want, digits=6)
