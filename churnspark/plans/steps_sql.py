"""DuckDB reference queries for the individual pipeline stages."""

from churnspark.plans.common_sql import (
    PANEL,
    PERIOD_OF_DATE,
    render_for_each,
    with_current_features,
)
from churnspark.plans.features_sql import PANEL_FEATURES
from churnspark.plans.inference_sql import FUTURE_FEATURES, extend_histories_sql
from churnspark.plans.intake_sql import PARSED_PANEL_LINES
from churnspark.plans.splits_sql import ROWS_WITH_CHURN_HISTORY, SPLIT_BY_MONTH
from churnspark.schema import TREND_SOURCES

_ALL_ROWS = with_current_features("SELECT * FROM customer_months")
_VALID_LINES = f"SELECT * FROM ({PARSED_PANEL_LINES}) WHERE reject_reason IS NULL"
_ROW_COLUMNS = "row_id, customer_id, obs_date"
_FUTURE_ROW_COLUMNS = "row_id, horizon, customer_id, obs_date"
_LAGS, _MEANS, _SLOPES = (
    render_for_each(name, TREND_SOURCES)
    for name in ("{f}_lag_1m", "{f}_mean_prev_3m", "{f}_slope_3m")
)

PARSED_DATES = (
    f"SELECT file_name, line_no, obs_date, issuing_date FROM ({_VALID_LINES})"
)
PARSED_CUSTOMER_IDS = f"SELECT file_name, line_no, customer_id FROM ({_VALID_LINES})"

MONTHS_OF_YEAR = f"SELECT row_id, obs_date, obs_month FROM ({_ALL_ROWS})"
TENURES = (
    f"SELECT row_id, issuing_date, obs_date, months_since_issuing FROM ({_ALL_ROWS})"
)
PLAN_CODES = f"SELECT row_id, plan_type, plan_type_encoded FROM ({_ALL_ROWS})"
PRICE_LEVELS = f"SELECT row_id, obs_date, cpi FROM ({_ALL_ROWS})"
NEXT_BILLING_DATES = "SELECT row_id, obs_date, (obs_date + INTERVAL 1 MONTH)::DATE AS next_date FROM customer_months"

PERIOD_COVERAGE = f"""
SELECT period_code, list_position([printf('M%02d', m) FOR m IN range(1, 13)], period_code) AS obs_month,
    count(row_id) AS n_rows
FROM price_index LEFT JOIN customer_months ON period_code = {PERIOD_OF_DATE} GROUP BY period_code
"""

LAG_FEATURES = f"SELECT {_ROW_COLUMNS}, {_LAGS} FROM ({PANEL_FEATURES})"
TRAILING_MEANS = f"SELECT {_ROW_COLUMNS}, {_MEANS} FROM ({PANEL_FEATURES})"
TRAILING_SLOPES = f"SELECT {_ROW_COLUMNS}, {_SLOPES} FROM ({PANEL_FEATURES})"
MODEL_INPUTS = f"SELECT row_id, {render_for_each('{f}')}, churn FROM ({PANEL_FEATURES})"

FIRST_CHURN_MARKERS = f"""
SELECT {_ROW_COLUMNS}, churn, first_churn_date,
    min(row_id) FILTER (churn = 1 AND earlier_churns = 0) OVER (PARTITION BY customer_id) AS first_churn_row_id
FROM ({ROWS_WITH_CHURN_HISTORY})
"""
CHURN_MONTHS = f"SELECT {_ROW_COLUMNS}, churn, churn_month FROM ({SPLIT_BY_MONTH})"

LATEST_DATE = f"SELECT max(obs_date) AS obs_date FROM ({PANEL})"
LATEST_SNAPSHOT = f"SELECT * FROM ({PANEL}) WHERE obs_date = ({LATEST_DATE})"

EXTENDED_HISTORIES = f"""
SELECT {_FUTURE_ROW_COLUMNS}, obs_month, months_since_issuing, {render_for_each("{f}", TREND_SOURCES)} FROM ({extend_histories_sql(2)})
"""
ADVANCED_SNAPSHOT = f"SELECT * FROM ({EXTENDED_HISTORIES}) WHERE horizon > 0"
FUTURE_TRENDS = f"SELECT {_FUTURE_ROW_COLUMNS}, {_LAGS}, {_MEANS}, {_SLOPES} FROM ({FUTURE_FEATURES})"
FUTURE_INPUTS = (
    f"SELECT {_FUTURE_ROW_COLUMNS}, {render_for_each('{f}')} FROM ({FUTURE_FEATURES})"
)
