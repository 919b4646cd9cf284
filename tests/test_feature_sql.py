"""Every feature job equals its reference SQL, on the small tables and on the table with odd rows."""

from __future__ import annotations

import pytest

from encore.plans import features as P
from encore.plans import features_sql as Q
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.run_clean_accounts, Q.CLEAN_ACCOUNTS_SQL),
    (P.run_donation_presence_flag, Q.DONATION_PRESENCE_SQL),
    (P.run_coerce_donation_amounts, Q.DONATION_AMOUNTS_SQL),
    (P.run_parse_first_donated, Q.FIRST_DONATION_SQL),
    (P.run_drop_account_columns, Q.DROP_ACCOUNT_COLUMNS_SQL),
    (P.run_split_season, Q.SPLIT_SEASON_SQL),
    (P.run_map_multiple_subs, Q.MULTIPLE_SUBS_SQL),
    (P.run_fill_numeric_zero, Q.NUMERIC_ZERO_SQL),
    (P.run_global_modes, Q.GLOBAL_MODES_SQL),
    (P.run_group_modes, Q.GROUP_MODES_SQL),
    (P.run_fill_global_mode, Q.FILL_GLOBAL_MODE_SQL),
    (P.run_fill_section_by_group, Q.FILL_SECTION_SQL),
    (P.run_fill_price_by_group, Q.FILL_PRICE_SQL),
    (P.run_lookup_with_default, Q.LOOKUP_WITH_DEFAULT_SQL),
    (P.run_label_encode_categories, Q.VOCABULARY_SQL),
    (P.run_clean_subscriptions, Q.CLEAN_SUBSCRIPTIONS_SQL),
    (P.run_entity_modes, Q.ENTITY_MODES_SQL),
    (P.run_subscription_features, Q.SUBSCRIPTION_FEATURES_SQL),
    (P.run_seats_sum_per_account, Q.SEATS_SUM_SQL),
    (P.run_means_per_account, Q.MEANS_SQL),
    (P.run_subscription_counts, Q.SUBSCRIPTION_COUNTS_SQL),
    (P.run_join_entity_features, Q.ATTACH_HISTORY_SQL),
    (P.run_account_features, Q.ACCOUNT_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    location = data_dir(folder)
    assert_same_rows(job(spark, location), duck(location).sql(sql).fetchall())


def test_feature_columns(spark):
    df = P.run_account_features(spark, data_dir("sf0.001"))
    assert df.columns == ["account_id", *P.FEATURES]
    types = dict(df.dtypes)
    assert types["has_donated"] == "bigint" and types["no_seats"] == "double"
    assert types["package_encoded"] == "bigint"
