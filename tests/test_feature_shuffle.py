"""Tests that row-level features are computed after the shuffle."""

from churnspark.operators.features import panel_features
from churnspark.plans.features_sql import PANEL_FEATURES
from churnspark.schema import FEATURES
from churnspark.sources.tables import load_table
from tests.support import assert_matches_sql, physical_plan


def shuffled_features(df):
    _, pre_shuffle_plan = physical_plan(df).split("Exchange hashpartitioning")
    return [name for name in FEATURES if f"{name}#" in pre_shuffle_plan]


def test_feature_columns_are_not_shuffled(spark, odd_dir):
    features = panel_features(
        *(
            load_table(spark, odd_dir, name)
            for name in ("customer_months", "price_index")
        )
    )
    assert shuffled_features(features) == []
    assert_matches_sql(features, PANEL_FEATURES, odd_dir)
