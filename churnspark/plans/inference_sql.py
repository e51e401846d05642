"""DuckDB reference queries for the inference jobs."""

from churnspark.plans.common_sql import (
    EXAMPLES,
    PANEL,
    render_for_each,
    impute_medians_sql,
    score_sql,
    with_current_features,
    with_trends,
)
from churnspark.plans.features_sql import PANEL_FEATURES
from churnspark.schema import FEATURES


def extend_histories_sql(months_ahead: int) -> str:
    """Build a query that unions the panel (horizon 0) with its latest snapshot advanced one month per horizon."""
    return f"""
    WITH RECURSIVE history AS (SELECT row_id, 0 AS horizon, * EXCLUDE (row_id) FROM ({with_current_features(PANEL)})),
    steps AS (
        SELECT * FROM history WHERE obs_date = (SELECT max(obs_date) FROM history)
        UNION ALL
        SELECT * REPLACE (
            horizon + 1 AS horizon, (obs_date + INTERVAL 1 MONTH)::DATE AS obs_date,
            month(obs_date + INTERVAL 1 MONTH)::INT AS obs_month,
            months_since_issuing + 1 AS months_since_issuing
        )
        FROM steps WHERE horizon < {months_ahead}
    )
    SELECT * FROM history UNION ALL SELECT * FROM steps WHERE horizon > 0
    """


FUTURE_FEATURES = f"""
WITH timeline AS ({with_trends(extend_histories_sql(2))})
SELECT future.* REPLACE ({render_for_each("if(future.horizon = 1, snapshot.{f}, future.{f}) AS {f}", FEATURES[4:])})
FROM timeline future JOIN timeline snapshot ON snapshot.row_id = future.row_id AND snapshot.horizon = 0
WHERE future.horizon > 0
"""

SCORED_PANEL = f"""
WITH features AS ({PANEL_FEATURES})
SELECT features.*, predicted_churn FROM features JOIN ({score_sql(impute_medians_sql("FROM features"))}) USING (row_id)
"""

TWO_MONTH_FORECAST = f"""
WITH features AS ({FUTURE_FEATURES})
SELECT features.*, predicted_churn
FROM features JOIN ({score_sql(impute_medians_sql("FROM features", by="horizon"))}) USING (row_id, horizon)
"""

SIX_MONTH_FORECAST = f"""
SELECT row_id, horizon, customer_id, obs_date, churn_probability, predicted_churn
FROM ({score_sql(with_trends(extend_histories_sql(6)))}) WHERE horizon > 0
"""

PUBLISHED_OUTPUT_SUMMARY = f"""
SELECT output_name, obs_date, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
    count(*) FILTER (predicted_churn = 1) AS n_flagged,
    count(*) FILTER (transaction_amount IS NULL) AS n_missing_amount,
    coalesce(sum(length(remark)), 0)::BIGINT AS remark_chars
FROM (
    SELECT 'scored' AS output_name, * FROM ({SCORED_PANEL})
    UNION ALL BY NAME SELECT 'future' AS output_name, * FROM ({TWO_MONTH_FORECAST})
)
GROUP BY ALL
"""

EXAMPLE_SCORES = f"SELECT example_id, margin, churn_probability, predicted_churn FROM ({score_sql(EXAMPLES)})"
