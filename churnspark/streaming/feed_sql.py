"""DuckDB reference queries for the output of the streaming jobs after the entire update feed is processed."""

from churnspark.plans.common_sql import AMOUNT, HAS_KEY, PLAN_CODE, UPDATES

LATEST_VERSIONS = f"""
SELECT customer_id, obs_date, transaction_amount, plan_type, churn, issuing_date, update_id,
    count(DISTINCT update_id) OVER (PARTITION BY customer_id, obs_date) AS n_versions
FROM ({UPDATES})
QUALIFY row_number() OVER (PARTITION BY customer_id, obs_date ORDER BY written_at DESC, update_id DESC) = 1
"""

CHURN_ALERTS = f"""
SELECT customer_id, min(obs_date) AS first_churn_date, arg_min(update_id, obs_date) AS update_id
FROM ({LATEST_VERSIONS}) WHERE churn = 1 GROUP BY ALL
"""

DAILY_FEED_COUNTS = f"""
SELECT make_timestamp(epoch_us(written_at))::DATE AS written_day, count(*) AS n_received,
    count(DISTINCT update_id) AS n_updates,
    count(DISTINCT update_id) FILTER (NOT ({HAS_KEY})) AS n_missing_key,
    count(DISTINCT update_id) FILTER ({AMOUNT} IS NULL) AS n_missing_amount,
    count(DISTINCT update_id) FILTER ({PLAN_CODE} IS NULL) AS n_unknown_plan,
    count(DISTINCT update_id) FILTER (churn = 1) AS n_churned
FROM panel_updates GROUP BY ALL
"""
