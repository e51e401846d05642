"""Individual stages of the feature, training and forecast jobs, for inspecting each output in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.functions.dates import add_months_iteratively, tenure_months
from churnspark.functions.panel import encode_plan_type
from churnspark.functions.parsing import parse_period_month
from churnspark.functions.trends import trend_names
from churnspark.operators import forecast, splits
from churnspark.operators.features import panel_features, with_current_features
from churnspark.operators.price_index import cpi_lookup
from churnspark.schema import FEATURES, PANEL_KEY, TREND_SOURCES
from churnspark.sources.panel_csv import parse_lines
from churnspark.sources.tables import load_panel, load_table
from churnspark.workspace import materialize

LAGS, MEANS, SLOPES = zip(*map(trend_names, TREND_SOURCES))

_ROW_COLUMNS = ("row_id", *PANEL_KEY)
_FUTURE_ROW_COLUMNS = ("row_id", "horizon", *PANEL_KEY)
_CURRENT_VALUE_COLUMNS = ("obs_month", "months_since_issuing", *TREND_SOURCES)


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation and issuing dates of each valid line in the branch office CSV files."""
    return _load_valid_lines(spark, data_dir, "obs_date", "issuing_date")


def parsed_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer id of each valid branch office CSV line, as a string to preserve leading zeros."""
    return _load_valid_lines(spark, data_dir, "customer_id")


def months_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month of the year from each panel row's observation date."""
    return _load_customer_months(spark, data_dir).select(
        "row_id", "obs_date", F.month("obs_date").alias("obs_month")
    )


def tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each panel row's tenure in calendar months since the subscription started."""
    tenure = tenure_months().alias("months_since_issuing")
    return _load_customer_months(spark, data_dir).select(
        "row_id", "issuing_date", "obs_date", tenure
    )


def plan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each panel row's plan type as the numeric code used by the model."""
    return _load_customer_months(spark, data_dir).select(
        "row_id", "plan_type", encode_plan_type().alias("plan_type_encoded")
    )


def next_billing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one calendar month to each panel row's date, clamping to the last day of shorter months."""
    next_date = add_months_iteratively(F.col("obs_date"), F.lit(1)).alias("next_date")
    return _load_customer_months(spark, data_dir).select(
        "row_id", "obs_date", next_date
    )


def price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each panel row's CPI by month of the year, returning null where the index has no value."""
    cpi = cpi_lookup(load_table(spark, data_dir, "price_index")).alias("cpi")
    return _load_customer_months(spark, data_dir).select("row_id", "obs_date", cpi)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each price index period to its month, if any, and count the matching panel rows."""
    periods = load_table(spark, data_dir, "price_index").withColumn(
        "obs_month", parse_period_month(F.col("period_code"))
    )
    monthly_counts = (
        _load_customer_months(spark, data_dir)
        .groupBy(F.month("obs_date").alias("obs_month"))
        .count()
    )
    coverage = periods.join(monthly_counts, "obs_month", "left")
    return coverage.selectExpr(
        "period_code", "obs_month", "coalesce(count, 0) AS n_rows"
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount, plan code and CPI lagged by one row within each customer's history."""
    return _load_panel_features(spark, data_dir).select(*_ROW_COLUMNS, *LAGS)


def trailing_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling means of amount, plan code and CPI over the customer's previous three rows."""
    return _load_panel_features(spark, data_dir).select(*_ROW_COLUMNS, *MEANS)


def trailing_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling slopes of amount, plan code and CPI over the customer's previous three rows."""
    return _load_panel_features(spark, data_dir).select(*_ROW_COLUMNS, *SLOPES)


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 features in model order and the label, before any filtering or imputation."""
    return _load_panel_features(spark, data_dir).select("row_id", *FEATURES, "churn")


def first_churn_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each row with the date and row id of the customer's first churn."""
    annotated = splits.with_first_churn(load_panel(spark, data_dir))
    return annotated.select(
        *_ROW_COLUMNS, "churn", "first_churn_date", "first_churn_row_id"
    )


def churn_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active and first churn rows, with the month used to assign the customer's churn to a split."""
    filtered = splits.keep_first_churn(load_panel(spark, data_dir))
    return splits.with_churn_month(filtered).select(
        *_ROW_COLUMNS, "churn", "churn_month"
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation date, which is the forecast origin."""
    return load_panel(spark, data_dir).agg(F.max("obs_date").alias("obs_date"))


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows on the latest observation date, which forecasts start from."""
    return forecast.snapshot_rows(load_panel(spark, data_dir))


def advanced_snapshot(
    spark: SparkSession, data_dir: str, months_ahead: int = forecast.MONTHS_AHEAD
) -> DataFrame:
    """Advance the latest snapshot to each forecast horizon, without computing trend features."""
    future = forecast.advance(
        forecast.snapshot_rows(_load_current_features(spark, data_dir)), months_ahead
    )
    return future.select(*_FUTURE_ROW_COLUMNS, *_CURRENT_VALUE_COLUMNS)


def extended_histories(
    spark: SparkSession, data_dir: str, months_ahead: int = forecast.MONTHS_AHEAD
) -> DataFrame:
    """Append the future rows to the history (horizon 0) to form the input for forecast trend features."""
    history = _load_current_features(spark, data_dir)
    timeline = forecast.append_future(
        history, forecast.advance(forecast.snapshot_rows(history), months_ahead)
    )
    return timeline.select(*_FUTURE_ROW_COLUMNS, *_CURRENT_VALUE_COLUMNS)


def future_trends(
    spark: SparkSession, data_dir: str, months_ahead: int = forecast.MONTHS_AHEAD
) -> DataFrame:
    """Return the lag, rolling mean and slope features of the future rows."""
    return future_inputs(spark, data_dir, months_ahead).select(
        *_FUTURE_ROW_COLUMNS, *LAGS, *MEANS, *SLOPES
    )


def future_inputs(
    spark: SparkSession, data_dir: str, months_ahead: int = forecast.MONTHS_AHEAD
) -> DataFrame:
    """Return the 13 features for all forecast horizons before scoring, excluding historical rows."""
    price_index = load_table(spark, data_dir, "price_index")
    future = forecast.future_features(
        load_panel(spark, data_dir), price_index, months_ahead
    )
    return future.select(*_FUTURE_ROW_COLUMNS, *FEATURES)


def _load_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customer_months")


def _load_current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_current_features(
        load_panel(spark, data_dir), load_table(spark, data_dir, "price_index")
    )


def _load_panel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_features(
        load_panel(spark, data_dir), load_table(spark, data_dir, "price_index")
    )


def _load_valid_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    parsed = parse_lines(load_table(spark, data_dir, "panel_csv_lines"))
    materialized = materialize(
        parsed.select("file_name", "line_no", *columns, "reject_reason")
    )
    return materialized.filter("reject_reason IS NULL").drop("reject_reason")
