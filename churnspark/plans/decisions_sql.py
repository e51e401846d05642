"""DuckDB reference queries for the parts of the decision jobs that can be expressed in SQL."""

from churnspark.plans.common_sql import MONTH_START, impute_medians_sql, score_sql
from churnspark.plans.features_sql import PANEL_FEATURES
from churnspark.plans.splits_sql import ROWS_UNTIL_FIRST_CHURN, SPLIT_BY_MONTH

_TEST_ROWS = f"SELECT f.* FROM ({PANEL_FEATURES}) f JOIN ({SPLIT_BY_MONTH}) USING (row_id) WHERE split = 'test'"

BEST_CAMPAIGNS = f"""
WITH levels AS (
    SELECT margin, count(*) AS n_rows, sum(churn) AS churners,
        sum(churn * 0.3::DOUBLE * 12 * greatest(coalesce(transaction_amount, 0), 0)) AS saved
    FROM ({score_sql(_TEST_ROWS)}) GROUP BY margin
    UNION ALL SELECT NULL, 0, 0, 0
), campaigns AS (
    SELECT call_cost, 1 / (1 + exp(-margin)) AS cutoff_probability, (sum(n_rows) OVER called)::BIGINT AS n_called,
        (sum(churners) OVER called)::BIGINT AS n_churned,
        sum(saved - call_cost * n_rows) OVER called AS expected_profit,
        sum(if(margin > 0, saved - call_cost * n_rows, 0)) OVER (PARTITION BY call_cost) AS default_profit
    FROM levels, (VALUES (2), (5), (10)) AS costs (call_cost)
    WINDOW called AS (PARTITION BY call_cost ORDER BY margin DESC NULLS FIRST)
)
FROM campaigns QUALIFY row_number() OVER (PARTITION BY call_cost ORDER BY round(expected_profit, 2) DESC, n_called) = 1
"""

TEST_ROW_PREDICTIONS = f"SELECT customer_id, churn, predicted_churn FROM ({score_sql(impute_medians_sql(_TEST_ROWS))})"

THREE_MONTH_LABELS = f"""
WITH kept AS (SELECT *, {MONTH_START} AS month_start FROM ({ROWS_UNTIL_FIRST_CHURN})),
month_ends AS (
    FROM kept QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY obs_date DESC, row_id DESC) = 1
), labelled AS (
    SELECT own.row_id, customer_id, own.obs_date, own.month_start,
        CASE
            WHEN bool_or(other.churn = 1 AND date_diff('month', own.month_start, other.month_start) IN (1, 2, 3)) THEN 1
            WHEN bool_or(date_diff('month', own.month_start, other.month_start) = 3) THEN 0 END AS churns_soon
    FROM month_ends own JOIN kept other USING (customer_id) WHERE own.churn = 0 GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (month_start), churns_soon IS NOT NULL AND month_start <= DATE '2025-05-01' AS is_train FROM labelled
"""
