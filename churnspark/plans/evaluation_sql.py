"""DuckDB reference queries for the evaluation reports."""

from churnspark.plans.common_sql import (
    EXAMPLES,
    HOLDOUT_EXAMPLES,
    MONTH_START,
    OUTCOME_COUNTS,
    SPLIT_EXAMPLES,
    UPDATES,
    impute_medians_sql,
    score_sql,
)
from churnspark.plans.inference_sql import TWO_MONTH_FORECAST

_SCORED = score_sql(HOLDOUT_EXAMPLES)

CLASSIFICATION_METRICS = (
    f"SELECT {OUTCOME_COUNTS} FROM ({score_sql(impute_medians_sql(HOLDOUT_EXAMPLES))})"
)

PUBLISHED_METRICS = (
    f'SELECT "precision", recall, f1_score FROM ({CLASSIFICATION_METRICS})'
)

THRESHOLD_SWEEP = f"""
WITH judged AS (
    SELECT cutoff::INT AS threshold_percent, churn, (churn_probability > cutoff / 100)::INT AS predicted_churn
    FROM range(1, 100) cutoffs(cutoff) LEFT JOIN ({_SCORED}) ON true
)
SELECT *, row_number() OVER (ORDER BY f1_score DESC, threshold_percent) = 1 AS is_best
FROM (SELECT threshold_percent, {OUTCOME_COUNTS} FROM judged GROUP BY threshold_percent)
"""

RANKING_QUALITY = f"""
WITH ranked AS (
    SELECT churn,
        rank() OVER upwards + (count(*) OVER (PARTITION BY margin) - 1) / 2 AS mid_rank,
        avg(churn) OVER (ORDER BY margin DESC) AS precision_here,
        sum(churn) OVER upwards / sum(churn) OVER () - sum(1 - churn) OVER upwards / sum(1 - churn) OVER () AS gap
    FROM ({_SCORED}) WINDOW upwards AS (ORDER BY margin)
)
SELECT count(*) AS n_rows, count(*) FILTER (churn = 1) AS n_churned,
    (sum(mid_rank * churn) - n_churned * (n_churned + 1) / 2) / nullif(n_churned * (n_rows - n_churned), 0)
        AS roc_auc,
    CASE WHEN roc_auc IS NOT NULL THEN avg(precision_here) FILTER (churn = 1) END AS average_precision,
    CASE WHEN roc_auc IS NOT NULL THEN max(abs(gap)) END AS ks_statistic
FROM ranked
"""

DECILE_LIFT = f"""
WITH ranked AS (
    SELECT churn,
        ((row_number() OVER (ORDER BY margin DESC, example_id) - 1) * 10 // count(*) OVER () + 1)::INT AS decile
    FROM ({_SCORED})
),
deciles AS (SELECT decile, count(*) AS n_rows, count(*) FILTER (churn = 1) AS n_churned FROM ranked GROUP BY ALL)
SELECT *, n_churned / n_rows / nullif(sum(n_churned) OVER () / sum(n_rows) OVER (), 0) AS lift,
    sum(n_churned) OVER (ORDER BY decile) / nullif(sum(n_churned) OVER (), 0) AS captured_share
FROM deciles
"""

CALIBRATION = f"""
SELECT least(floor(10 * churn_probability), 9)::INT AS probability_bin, count(*) AS n_rows,
    avg(churn_probability) AS mean_probability, avg(churn) AS churn_rate,
    avg(pow(churn_probability - churn, 2)) AS brier_score
FROM ({_SCORED}) GROUP BY ALL
"""

METRICS_BY_SEGMENT = f"""
WITH named AS (
    SELECT obs_month::INT AS obs_month, churn, predicted_churn,
        CASE plan_type_encoded WHEN 1 THEN 'Basic' WHEN 2 THEN 'Standard' WHEN 3 THEN 'Premium'
            ELSE 'unknown' END AS plan_name
    FROM ({score_sql(SPLIT_EXAMPLES)})
)
SELECT coalesce(obs_month::VARCHAR, 'all') || '/' || coalesce(plan_name, 'all') AS segment,
    obs_month, plan_name, {OUTCOME_COUNTS}
FROM named GROUP BY CUBE (obs_month, plan_name)
"""

SAVED_MODEL_COMPARISON = f"""
WITH judged AS (
    SELECT *, max(predicted_churn) FILTER (model_name = 'current') OVER (PARTITION BY example_id) AS in_use
    FROM ({score_sql(HOLDOUT_EXAMPLES, which_models="true")})
)
SELECT model_name, {OUTCOME_COUNTS}, count(*) FILTER (predicted_churn <> in_use) AS n_disagree
FROM judged GROUP BY model_name
"""

FORECAST_BACKTEST = f"""
WITH outcomes AS (
    SELECT customer_id, {MONTH_START} AS month_start, churn FROM ({UPDATES})
    QUALIFY row_number() OVER (PARTITION BY customer_id, month_start ORDER BY written_at DESC, update_id DESC) = 1
),
predictions AS (
    SELECT customer_id, {MONTH_START} AS month_start, horizon, predicted_churn FROM ({TWO_MONTH_FORECAST})
)
SELECT horizon, count(*) AS n_rows, count(*) FILTER (churn IS NULL OR churn NOT IN (0, 1)) AS n_unknown,
    {OUTCOME_COUNTS}
FROM predictions LEFT JOIN outcomes USING (customer_id, month_start) GROUP BY horizon
"""

BATCH_MEDIAN_SENSITIVITY = f"""
SELECT saved.obs_month::INT AS obs_month, count(*) AS n_rows,
    count(*) FILTER (own.predicted_churn > saved.predicted_churn) AS n_newly_flagged,
    count(*) FILTER (own.predicted_churn < saved.predicted_churn) AS n_newly_cleared,
    max(abs(own.margin - saved.margin)) AS max_margin_shift
FROM ({score_sql(EXAMPLES)}) saved JOIN ({score_sql(impute_medians_sql(EXAMPLES, by="obs_month"))}) own USING (example_id)
WHERE saved.obs_month IS NOT NULL GROUP BY ALL
"""
