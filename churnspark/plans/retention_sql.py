"""DuckDB reference queries for the retention reports."""

from churnspark.plans.common_sql import MONTH_START, PANEL, PLAN_NAME, TENURE, score_sql
from churnspark.plans.features_sql import PANEL_FEATURES
from churnspark.plans.splits_sql import ROWS_WITH_CHURN_HISTORY

_SCORED = score_sql(PANEL_FEATURES)

CALL_LIST = f"""
WITH last_rows AS (
    SELECT *, {PLAN_NAME} AS plan_name FROM ({_SCORED})
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY obs_date DESC, row_id DESC) = 1
        AND obs_date = max(obs_date) OVER ()
)
SELECT plan_name, (row_number() OVER (PARTITION BY plan_name ORDER BY margin DESC, customer_id))::INT AS risk_rank,
    customer_id, churn_probability, transaction_amount
FROM last_rows WHERE churn = 0 QUALIFY risk_rank <= 100
"""

REVENUE_AT_RISK = f"""
SELECT {MONTH_START} AS month_start, {PLAN_NAME} AS plan_name, count(*) AS n_rows,
    count(*) FILTER (margin > 0) AS n_flagged, coalesce(sum(transaction_amount), 0) AS total_amount,
    coalesce(sum(transaction_amount) FILTER (margin > 0), 0) AS flagged_amount,
    coalesce(sum(transaction_amount * churn_probability), 0) AS weighted_amount
FROM ({_SCORED}) WHERE churn = 0 GROUP BY ALL
"""

WARNING_LEAD_TIMES = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY obs_date, row_id) AS place FROM ({_SCORED})
),
lead_ups AS (SELECT * FROM placed QUALIFY place <= min(place) FILTER (churn = 1) OVER (PARTITION BY customer_id)),
runs AS (
    SELECT *, bool_and(margin > 0) OVER (PARTITION BY customer_id ORDER BY place DESC) AS in_run FROM lead_ups
)
SELECT customer_id, max(obs_date) AS churn_date, count(*) FILTER (in_run) AS n_warnings,
    (max(obs_date) - min(obs_date) FILTER (in_run))::INT AS lead_days
FROM runs GROUP BY ALL
"""

MONTHLY_CHURN_RATES = f"""
WITH labelled AS (
    SELECT customer_id, {MONTH_START} AS month_start,
        min(month_start) FILTER (churn = 1) OVER (PARTITION BY customer_id) AS churn_month
    FROM ({PANEL}) WHERE churn IN (0, 1)
),
months AS (
    SELECT month_start,
        count(DISTINCT customer_id) FILTER (churn_month IS NULL OR churn_month >= month_start) AS n_at_risk,
        count(DISTINCT customer_id) FILTER (churn_month = month_start) AS n_churned
    FROM labelled GROUP BY ALL
)
SELECT months.*, n_churned / nullif(n_at_risk, 0) AS churn_rate, index_value AS cpi
FROM months LEFT JOIN price_index ON period_code = 'M' || strftime(month_start, '%m')
"""

COHORT_RETENTION = f"""
WITH members AS (
    SELECT customer_id, churn, {MONTH_START} AS month_start,
        date_trunc('month', min(issuing_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM ({PANEL})
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, month_start, date_diff('month', cohort_month, month_start)::INT AS cohort_age, cohort_size,
    count(DISTINCT customer_id) FILTER (churn = 0) AS n_active, n_active / cohort_size AS active_share
FROM members JOIN sizes USING (cohort_month) GROUP BY cohort_month, month_start, cohort_size
"""

TENURE_SURVIVAL = f"""
WITH tenures AS (
    SELECT {TENURE} AS months_since_issuing, count(DISTINCT customer_id) AS n_at_risk,
        count(DISTINCT customer_id) FILTER (churn = 1) AS n_churned, n_churned / n_at_risk AS hazard
    FROM ({ROWS_WITH_CHURN_HISTORY})
    WHERE churn IN (0, 1) AND earlier_churns = 0 AND months_since_issuing >= 0 GROUP BY months_since_issuing
)
SELECT *, product(1 - hazard) OVER (ORDER BY months_since_issuing) AS survival FROM tenures
"""

PLAN_TRANSITIONS = f"""
WITH pairs AS (
    SELECT {PLAN_NAME} AS to_plan, lag(to_plan) OVER history AS from_plan,
        churn, lag(churn) OVER history AS earlier_churn
    FROM ({PANEL}) WINDOW history AS (PARTITION BY customer_id ORDER BY obs_date, row_id)
),
moves AS (
    SELECT from_plan, to_plan, count(*) AS n_moves, count(*) FILTER (churn = 1) AS n_churned
    FROM pairs WHERE earlier_churn = 0 AND churn IN (0, 1) GROUP BY ALL
)
SELECT *, n_churned / n_moves AS churn_rate, n_moves / sum(n_moves) OVER (PARTITION BY from_plan) AS move_share
FROM moves
"""

CHURN_SPELLS = f"""
WITH labelled AS (
    SELECT *, sum(1 - churn) OVER history AS active_so_far, lead(if(churn = 0, obs_date, NULL)) OVER history AS back_on
    FROM ({PANEL}) WHERE churn IN (0, 1) WINDOW history AS (PARTITION BY customer_id ORDER BY obs_date, row_id)
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY active_so_far) AS spell_no,
    min(obs_date) AS start_date, max(obs_date) AS end_date, count(*) AS n_rows, max(back_on) AS returned_on
FROM labelled WHERE churn = 1 GROUP BY customer_id, active_so_far
"""

# The exact counts that ``approx_customer_counts`` estimates.
EXACT_CUSTOMER_COUNTS = f"""
WITH active AS (
    SELECT {MONTH_START} AS month_start, {PLAN_NAME} AS plan_name, customer_id FROM ({PANEL}) WHERE churn = 0
),
cells AS (
    SELECT month_start, plan_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers
    FROM active GROUP BY ALL
)
SELECT c.*, count(DISTINCT a.customer_id) AS n_customers_3m
FROM cells c JOIN active a
    ON a.plan_name = c.plan_name AND a.month_start BETWEEN c.month_start - INTERVAL 2 MONTH AND c.month_start
GROUP BY ALL
"""
