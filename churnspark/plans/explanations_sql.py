"""DuckDB reference queries for the logistic model explanation jobs."""

from churnspark.plans.common_sql import (
    EXAMPLES,
    HOLDOUT_EXAMPLES,
    contributions_sql,
    render_for_each,
    impute_medians_sql,
    score_sql,
)
from churnspark.plans.features_sql import PANEL_FEATURES

LINEAR_SHAP = f"""
SELECT example_id, {render_for_each("any_value(contribution) FILTER (feature = '{f}') AS {f}")},
    any_value(intercept) + sum(coefficient * background_mean) AS shap_expected_value
FROM ({contributions_sql(impute_medians_sql(HOLDOUT_EXAMPLES))}) GROUP BY example_id
"""

FEATURE_IMPORTANCE = f"""
SELECT feature, avg(abs(contribution)) AS mean_abs_contribution, avg(contribution) AS mean_contribution,
    avg((contribution > 0)::INT) AS positive_share,
    (row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature_position))::INT AS importance_rank
FROM ({contributions_sql(EXAMPLES)}) GROUP BY feature, feature_position
"""

_FLAGGED = f"SELECT example_id, {render_for_each('{f}')} FROM ({score_sql(EXAMPLES)}) WHERE margin > 0"

TOP_CHURN_REASONS = f"""
SELECT example_id,
    (row_number() OVER (PARTITION BY example_id ORDER BY contribution DESC, feature_position))::INT AS reason_rank,
    feature, contribution, value IS NULL AS was_missing
FROM ({contributions_sql(_FLAGGED)}) WHERE contribution > 0 QUALIFY reason_rank <= 3
"""

_LAST_TWO_ROWS = f"""
SELECT customer_id, obs_date, {render_for_each("{f}")},
    row_number() OVER (PARTITION BY customer_id ORDER BY obs_date DESC, row_id DESC) AS recency
FROM ({PANEL_FEATURES}) QUALIFY recency <= 2
"""

RISK_CHANGES = f"""
WITH cells AS (SELECT *, coalesce(value, train_median) AS filled FROM ({contributions_sql(_LAST_TWO_ROWS)})),
changes AS (
    SELECT a.*, a.coefficient * (a.filled - b.filled) / a.feature_scale AS change
    FROM cells a JOIN cells b USING (customer_id, feature) WHERE a.recency = 1 AND b.recency = 2
)
SELECT customer_id, obs_date, sum(change) OVER (PARTITION BY customer_id) AS margin_change,
    feature AS top_feature, change AS top_change
FROM changes QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY abs(change) DESC, feature_position) = 1
"""
