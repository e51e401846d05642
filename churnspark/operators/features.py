"""Feature engineering: derive the 13 churn features from panel data."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.functions.dates import tenure_months
from churnspark.functions.panel import has_key, encode_plan_type
from churnspark.functions.sql_text import present
from churnspark.functions.trends import trend_features
from churnspark.model import FeatureOptions
from churnspark.operators import versions
from churnspark.operators.price_index import cpi_lookup
from churnspark.operators.slices import (
    get_top_n_per_group,
    get_lag_column_names,
    with_global_row_number,
    with_lag_values,
)
from churnspark.schema import (
    HISTORY_ORDER,
    PANEL_KEY,
    TREND_ROWS,
    TREND_SOURCES,
    require_columns,
)
from churnspark.workspace import materialize


def panel_features(
    panel: DataFrame,
    price_index: DataFrame,
    options: FeatureOptions = FeatureOptions(),
    *,
    order: Sequence[str] = HISTORY_ORDER,
    small_groups: bool = False,
) -> DataFrame:
    """Append the 13 feature columns to the panel, dropping rows with no customer ID or date."""
    valid_df = panel.filter(has_key())
    add_current_features = partial(
        with_current_features, price_index=price_index, options=options
    )
    if small_groups:
        # These inputs are often already partitioned by customer, in which case no shuffle is needed.
        return with_trends(
            add_current_features(valid_df), options, order=order, small_groups=True
        )
    cleaned_df = valid_df.withColumn(
        "transaction_amount", F.expr(present("transaction_amount"))
    )
    return with_trends(cleaned_df, options, order=order, derive=add_current_features)


def merged_panel_features(panel: DataFrame, price_index: DataFrame) -> DataFrame:
    """Compute features for a panel with one row per customer and date, which keeps customer groups small."""
    return panel_features(panel, price_index, order=["obs_date"], small_groups=True)


def corrected_features(
    export_df: DataFrame, updates_df: DataFrame, price_index: DataFrame
) -> DataFrame:
    """Apply all updates to the panel and compute features, returning one row per customer and date."""
    return merged_panel_features(
        versions.corrected_histories(export_df, updates_df).drop(*versions.VERSION),
        price_index,
    )


def with_row_ids(features: DataFrame) -> DataFrame:
    """Drop rows with null keys. If ``row_id`` is absent, assume keys are unique and assign it in key order."""
    require_columns(features, PANEL_KEY, "The feature table")
    valid_df = features.filter(has_key())
    return (
        valid_df
        if "row_id" in valid_df.columns
        else materialize(with_global_row_number(valid_df, PANEL_KEY, "row_id"))
    )


def with_tie_breaker(features: DataFrame) -> DataFrame:
    """Drop rows with null keys and ensure ``row_id`` exists for ordering within each customer.

    A table without ``row_id`` has one row per key, so the ID is derived from the date to avoid a shuffle.
    """
    require_columns(features, PANEL_KEY, "The feature table")
    valid_df = features.filter(has_key())
    return (
        valid_df
        if "row_id" in valid_df.columns
        else valid_df.withColumn("row_id", F.unix_date("obs_date").cast("bigint"))
    )


def drop_tie_breaker(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Drop ``row_id`` from ``rows`` if ``with_tie_breaker`` added it to ``features``."""
    return rows if "row_id" in features.columns else rows.drop("row_id")


def get_latest_rows(rows: DataFrame, n_rows: int, rank: str | None = None) -> DataFrame:
    """Return each customer's latest ``n_rows`` rows, pruning older rows before the shuffle where possible."""
    return get_top_n_per_group(
        rows,
        n_rows,
        by=["customer_id"],
        order=[F.desc(name) for name in HISTORY_ORDER],
        rank=rank,
    )


def recent_features(panel: DataFrame, price_index: DataFrame, n_rows: int) -> DataFrame:
    """Compute features for each customer's latest ``n_rows`` rows, ranked newest first in ``recency``."""
    recent_df = get_latest_rows(
        panel.filter(has_key()), n_rows + TREND_ROWS, rank="recency"
    )
    return panel_features(recent_df, price_index, small_groups=True).filter(
        F.col("recency") <= n_rows
    )


def with_current_features(
    rows: DataFrame, price_index: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Add the four features that need no history: month, tenure, plan code and CPI."""
    return rows.withColumns(
        {
            "transaction_amount": F.expr(present("transaction_amount")),
            "obs_month": F.month("obs_date"),
            "months_since_issuing": tenure_months(),
            "plan_type_encoded": encode_plan_type(),
            "cpi": cpi_lookup(price_index, match_year=options.match_year),
        }
    )


def with_trends(
    rows: DataFrame,
    options: FeatureOptions = FeatureOptions(),
    *,
    order: Sequence[str] = HISTORY_ORDER,
    small_groups: bool = False,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add the lag, mean and slope of amount, plan code and CPI over the customer's previous three rows.

    The window excludes the current row and ignores gaps between dates. ``derive`` adds columns after the shuffle.
    """
    lagged_df = with_lag_values(
        rows,
        TREND_SOURCES,
        TREND_ROWS,
        by="customer_id",
        order=order,
        small_groups=small_groups,
        derive=derive,
    )
    trend_exprs, temp_columns = {}, []
    for source in TREND_SOURCES:
        lag_columns = get_lag_column_names(source, TREND_ROWS)
        trend_exprs |= trend_features(source, lag_columns, options.slope_min_values)
        temp_columns += lag_columns
    return lagged_df.withColumns(trend_exprs).drop(*temp_columns)
