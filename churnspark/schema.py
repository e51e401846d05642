"""Column names, table schemas and constants shared by all jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

# Ordinal encoding of the subscription plans.
PLAN_CODES = {"Basic": 1, "Standard": 2, "Premium": 3}
UNKNOWN_PLAN = "unknown"

# Model features, in canonical order.
FEATURES = (
    "obs_month",
    "months_since_issuing",
    "plan_type_encoded",
    "cpi",
    "transaction_amount_lag_1m",
    "transaction_amount_mean_prev_3m",
    "transaction_amount_slope_3m",
    "plan_type_encoded_lag_1m",
    "plan_type_encoded_mean_prev_3m",
    "plan_type_encoded_slope_3m",
    "cpi_lag_1m",
    "cpi_mean_prev_3m",
    "cpi_slope_3m",
)
INTEGER_FEATURES = ("obs_month", "months_since_issuing")

# Source columns for the lag, rolling mean and slope features, and the lookback window in rows.
TREND_SOURCES = ("transaction_amount", "plan_type_encoded", "cpi")
TREND_ROWS = 3

# Train/test split: calendar months before the cutoff are used for training, the rest for testing.
CUTOFF_MONTH = 9
SEED = 42
ACTIVE_MODEL_NAME = "current"

PANEL_KEY = ("customer_id", "obs_date")
PANEL_VALUES = ("transaction_amount", "plan_type", "churn", "issuing_date")
HISTORY_ORDER = ("obs_date", "row_id")

_CUSTOMER_MONTH_SCHEMA = {
    "customer_id": "string",
    "obs_date": "date",
    "transaction_amount": "double",
    "plan_type": "string",
    "churn": "int",
    "issuing_date": "date",
}
_PRICE_LEVEL_SCHEMA = {
    "series_id": "string",
    "index_year": "int",
    "period_code": "string",
    "period_label": "string",
    "index_value": "double",
}

# Required columns of each input table. Extra columns, such as the panel's remark, pass through.
TABLE_SCHEMAS = {
    "customer_months": {"row_id": "bigint", **_CUSTOMER_MONTH_SCHEMA},
    "panel_updates": {
        "update_id": "bigint",
        "batch_no": "int",
        "written_at": "timestamp",
        **_CUSTOMER_MONTH_SCHEMA,
    },
    "panel_csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    "feature_matrix": {
        "example_id": "bigint",
        **{name: "int" if name in INTEGER_FEATURES else "double" for name in FEATURES},
        "churn": "int",
    },
    "price_index": _PRICE_LEVEL_SCHEMA,
    "price_releases": {**_PRICE_LEVEL_SCHEMA, "released_on": "date"},
    "saved_models": {
        "model_name": "string",
        "feature_position": "int",
        "feature": "string",
        "train_median": "double",
        "feature_mean": "double",
        "feature_scale": "double",
        "coefficient": "double",
        "background_mean": "double",
        "intercept": "double",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def require_columns(df: DataFrame, required: Iterable[str], source_name: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    columns = set(df.columns)
    if missing := [name for name in required if name not in columns]:
        raise ValueError(f"{source_name} lacks the columns: {', '.join(missing)}")


def require_schema(df: DataFrame, table: str) -> None:
    """Raise a ``ValueError`` unless ``df`` has every column declared for ``table``, with exactly the declared type."""
    require_columns(df, TABLE_SCHEMAS[table], table)
    actual = dict(df.dtypes)
    errors = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in TABLE_SCHEMAS[table].items()
        if actual[name] != dtype
    ]
    if errors:
        raise ValueError(f"{table} has wrong column types: {'; '.join(errors)}")
