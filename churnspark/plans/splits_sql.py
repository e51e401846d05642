"""DuckDB reference queries for the train/test split jobs."""

from churnspark.plans.common_sql import PANEL, render_for_each, impute_medians_sql
from churnspark.plans.features_sql import PANEL_FEATURES

ROWS_WITH_CHURN_HISTORY = f"""
SELECT *,
    count(*) FILTER (churn = 1) OVER (
        PARTITION BY customer_id ORDER BY obs_date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_churns,
    min(obs_date) FILTER (churn = 1) OVER (PARTITION BY customer_id) AS first_churn_date
FROM ({PANEL})
"""

ACTIVE_AND_FIRST_CHURN_ROWS = f"""
SELECT row_id, customer_id, obs_date, churn, first_churn_date
FROM ({ROWS_WITH_CHURN_HISTORY}) WHERE churn = 0 OR (churn = 1 AND earlier_churns = 0)
"""

ROWS_UNTIL_FIRST_CHURN = f"""
SELECT row_id, customer_id, obs_date, churn
FROM ({ROWS_WITH_CHURN_HISTORY}) WHERE churn IN (0, 1) AND earlier_churns = 0
"""

SPLIT_BY_MONTH = f"""
SELECT row_id, customer_id, obs_date, churn, month(obs_date)::INT AS obs_month,
    max(obs_month) OVER (PARTITION BY customer_id) AS churn_month,
    CASE WHEN if(churn = 1, churn_month, obs_month) < 9 THEN 'train' ELSE 'test' END AS split
FROM ({ACTIVE_AND_FIRST_CHURN_ROWS})
"""

SPLIT_SUMMARY = f"""
WITH sides AS ({SPLIT_BY_MONTH}),
shared AS (SELECT customer_id FROM sides GROUP BY ALL HAVING count(DISTINCT split) = 2)
SELECT split, min(obs_month) AS min_month, max(obs_month) AS max_month, count(*) AS n_rows,
    count(*) FILTER (churn = 1) AS n_churned, count(DISTINCT customer_id) AS n_customers,
    (SELECT count(*) FROM shared) AS n_shared_customers, 13 AS n_features
FROM sides GROUP BY split
"""

SPLIT_BY_DATE = f"""
SELECT row_id, customer_id, obs_date, churn,
    CASE WHEN obs_date < DATE '2025-09-01' THEN 'train' ELSE 'test' END AS split,
    bool_or(split = 'train') OVER (PARTITION BY customer_id) AS seen_in_train
FROM ({ACTIVE_AND_FIRST_CHURN_ROWS})
"""

_SPLIT_FEATURES = f"SELECT f.*, split FROM ({PANEL_FEATURES}) f JOIN ({SPLIT_BY_MONTH}) USING (row_id)"

TRAINING_MATRIX = f"SELECT row_id, split, {render_for_each('{f}')}, churn FROM ({impute_medians_sql(_SPLIT_FEATURES, by='split')})"
