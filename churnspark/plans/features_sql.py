"""DuckDB reference queries for the feature jobs."""

from churnspark.plans.common_sql import (
    MONTH_START,
    MONTHLY_RELEASES,
    PANEL,
    with_features,
)

PANEL_FEATURES = with_features(PANEL)

LONG_SPEND_TRENDS = f"""
SELECT row_id, customer_id, obs_date,
    (count(transaction_amount) OVER previous)::INT AS n_values,
    avg(transaction_amount) OVER previous AS amount_mean,
    CASE WHEN n_values >= 2 THEN regr_slope(transaction_amount, place) OVER previous END AS amount_slope
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY obs_date, row_id) AS place FROM ({PANEL}))
WINDOW previous AS (PARTITION BY customer_id ORDER BY place ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""

CALENDAR_SPEND_TRENDS = f"""
WITH months AS (
    SELECT customer_id, {MONTH_START} AS month_start, sum(transaction_amount) AS month_amount
    FROM ({PANEL}) GROUP BY ALL
)
SELECT m.*, a.month_amount AS amount_lag_1m,
    list_avg([a.month_amount, b.month_amount, c.month_amount]) AS amount_mean_prev_3m,
    CASE WHEN b.month_amount IS NOT NULL THEN (a.month_amount - c.month_amount) / 2 END AS amount_slope_3m
FROM months m
LEFT JOIN months a ON a.customer_id = m.customer_id AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.customer_id = m.customer_id AND b.month_start = m.month_start - INTERVAL 2 MONTH
LEFT JOIN months c ON c.customer_id = m.customer_id AND c.month_start = m.month_start - INTERVAL 3 MONTH
"""

DECAYED_SEASONAL_SPEND = f"""
WITH panel AS (SELECT *, {MONTH_START} AS month_start FROM ({PANEL})),
months AS (
    SELECT customer_id, month_start, sum(transaction_amount) AS total, count(transaction_amount) AS n
    FROM panel GROUP BY ALL
),
weighted AS (
    SELECT m.customer_id, m.month_start, e.total, e.n,
        date_diff('month', e.month_start, m.month_start) AS age,
        pow(0.5, (age - min(age) OVER (PARTITION BY m.customer_id, m.month_start)) / 3) AS weight
    FROM months m JOIN months e ON e.customer_id = m.customer_id AND e.month_start < m.month_start AND e.n > 0
),
decayed AS (
    SELECT customer_id, month_start, sum(weight * total) / sum(weight * n) AS decayed_amount
    FROM weighted GROUP BY ALL
)
SELECT row_id, customer_id, obs_date,
    avg(transaction_amount) OVER (PARTITION BY month(obs_date)) / nullif(avg(transaction_amount) OVER (), 0)
        AS season_factor,
    decayed_amount
FROM panel LEFT JOIN decayed USING (customer_id, month_start)
"""

CPI_BY_YEAR = f"""
SELECT row_id, obs_date, arg_max(index_value, released_on) AS cpi, max(released_on) AS released_on
FROM customer_months LEFT JOIN (SELECT * FROM ({MONTHLY_RELEASES}) WHERE series_id = 'PX000')
    ON index_year = year(obs_date) AND obs_month = month(obs_date)
GROUP BY ALL
"""

CPI_AS_PUBLISHED = f"""
WITH known AS (
    SELECT obs_date, index_value AS cpi, make_date(index_year, obs_month, 1) AS index_month, released_on
    FROM (SELECT DISTINCT obs_date FROM customer_months)
    JOIN ({MONTHLY_RELEASES}) ON series_id = 'PX000' AND released_on <= obs_date
    QUALIFY row_number() OVER (PARTITION BY obs_date ORDER BY index_month DESC, released_on DESC) = 1
)
SELECT row_id, obs_date, cpi, index_month, released_on FROM customer_months LEFT JOIN known USING (obs_date)
"""
