"""Each job equals its reference SQL (run in DuckDB) on the sf0.01 inputs."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tributary import queries
from tributary.operators import audits, contributors, hierarchy, resolution, trailing

CASES = [
    ("pinned_rollup", hierarchy.PINNED_ROLLUP_SQL),
    ("active_root_spine", hierarchy.ACTIVE_ROOT_SPINE_SQL),
    ("local_trailing_average", trailing.LOCAL_TRAILING_AVERAGE_SQL),
    ("root_trailing_size", trailing.ROOT_TRAILING_SIZE_SQL),
    ("observation_duplicates", trailing.OBSERVATION_DUPLICATES_SQL),
    ("observation_gaps", trailing.OBSERVATION_GAPS_SQL),
    ("flag_summary", trailing.FLAG_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, name, sql):
    df = getattr(queries, name)(spark, sf001)
    assert_same_rows(df, duck_sf001, sql)

MORE = [
    ("lapsed_recurring_donors", contributors.LAPSED_RECURRING_DONORS_SQL),
    ("contributor_cohort_retention", contributors.CONTRIBUTOR_COHORT_RETENTION_SQL),
    ("contributor_profile", contributors.CONTRIBUTOR_PROFILE_SQL),
    ("giving_streaks", contributors.GIVING_STREAKS_SQL),
    ("near_duplicate_contributions", contributors.NEAR_DUPLICATE_CONTRIBUTIONS_SQL),
    ("daily_valid_contributions", contributors.DAILY_VALID_CONTRIBUTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", MORE, ids=[c[0] for c in MORE])
def test_analyses_match_reference_sql(spark, sf001, duck_sf001, name, sql):
    df = getattr(queries, name)(spark, sf001)
    assert_same_rows(df, duck_sf001, sql)


AUDITS = [
    ("input_key_audit", audits.INPUT_KEY_AUDIT_SQL),
    ("orphan_reference_audit", audits.ORPHAN_REFERENCE_AUDIT_SQL),
    ("hierarchy_integrity", audits.HIERARCHY_INTEGRITY_SQL),
    ("root_contact_conflicts", audits.ROOT_CONTACT_CONFLICTS_SQL),
    ("contact_unit_conflicts", audits.CONTACT_UNIT_CONFLICTS_SQL),
    ("suppressed_money_by_code", audits.SUPPRESSED_MONEY_BY_CODE_SQL),
    ("canceled_money_by_month", audits.CANCELED_MONEY_BY_MONTH_SQL),
    ("input_schema_check", audits.INPUT_SCHEMA_CHECK_SQL),
    ("root_resolution_fixpoint", resolution.ROOT_RESOLUTION_FIXPOINT_SQL),
]


@pytest.mark.parametrize("name,sql", AUDITS, ids=[c[0] for c in AUDITS])
def test_audits_match_reference_sql(spark, sf001, duck_sf001, name, sql):
    df = getattr(queries, name)(spark, sf001)
    assert_same_rows(df, duck_sf001, sql)


VARIANTS = [
    ("root_size_series", trailing.ROOT_SIZE_SERIES_SQL),
    ("size_change_by_root", trailing.SIZE_CHANGE_BY_ROOT_SQL),
    ("rolling_local_size_series", trailing.ROLLING_LOCAL_SIZE_SERIES_SQL),
]


@pytest.mark.parametrize("name,sql", VARIANTS, ids=[c[0] for c in VARIANTS])
def test_variants_match_reference_sql(spark, sf001, duck_sf001, name, sql):
    df = getattr(queries, name)(spark, sf001)
    assert_same_rows(df, duck_sf001, sql)
