"""DuckDB reference queries for the final state of the incremental tables after all updates are applied."""

from churnspark.plans.common_sql import (
    MONTH_START,
    PANEL,
    UPDATES,
    impute_medians_sql,
    score_sql,
    with_features,
)
from churnspark.plans.features_sql import PANEL_FEATURES


def _latest_versions_sql(query: str) -> str:
    return f"""
    SELECT customer_id, obs_date, transaction_amount, plan_type, churn, issuing_date, update_id FROM ({query})
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, obs_date ORDER BY written_at DESC NULLS LAST, update_id DESC, row_id DESC
    ) = 1
    """


UPSERTED_PANEL = _latest_versions_sql(f"{PANEL} UNION ALL BY NAME {UPDATES}")

REFRESHED_FEATURES = f"SELECT * EXCLUDE (update_id) FROM ({with_features(UPSERTED_PANEL, order='obs_date')})"

_DEDUPLICATED_EXPORT = _latest_versions_sql(
    f"{PANEL} UNION ALL BY NAME {UPDATES} AND false"
)

CHANGED_PREDICTIONS = f"""
SELECT customer_id, obs_date, earlier.predicted_churn AS old_prediction, later.predicted_churn AS new_prediction
FROM ({score_sql(REFRESHED_FEATURES)}) later
LEFT JOIN ({score_sql(with_features(_DEDUPLICATED_EXPORT, order="obs_date"))}) earlier USING (customer_id, obs_date)
WHERE old_prediction IS DISTINCT FROM new_prediction
"""

MONTHLY_BATCH_SCORES = f"""
SELECT row_id, customer_id, obs_date, {MONTH_START} AS month_start, margin, predicted_churn
FROM ({score_sql(impute_medians_sql(PANEL_FEATURES, by=MONTH_START))})
"""
