"""DuckDB reference queries for the output of the per-customer streaming jobs once all input is processed."""

from churnspark.plans.common_sql import PANEL, PLAN_CODE, render_for_each, score_sql
from churnspark.plans.incremental_sql import REFRESHED_FEATURES

_TRENDS = """
    max({f}) FILTER (recency = 1) AS {f}_lag_1m,
    avg({f}) FILTER (recency <= 3) AS {f}_mean_prev_3m,
    CASE WHEN count({f}) FILTER (recency <= 3) = 3
        THEN ({f}_lag_1m - max({f}) FILTER (recency = 3)) / 2 END AS {f}_slope_3m"""

CUSTOMER_TRENDS = f"""
WITH placed AS (
    SELECT *, {PLAN_CODE} AS plan_type_encoded,
        row_number() OVER (PARTITION BY customer_id ORDER BY obs_date DESC, row_id DESC) AS recency
    FROM ({PANEL})
)
SELECT customer_id, count(*) AS n_rows, max(obs_date) AS last_date,
    {render_for_each(_TRENDS, ["transaction_amount", "plan_type_encoded"])}
FROM placed GROUP BY customer_id
"""

LATEST_SCORES = f"""
SELECT customer_id, obs_date, churn_probability, predicted_churn FROM ({score_sql(REFRESHED_FEATURES)})
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY customer_id)
"""
