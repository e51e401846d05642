"""Customer spend features beyond the standard three-row trends.

All functions expect panel rows with a non-null customer ID and date, and with missing amounts stored as null.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.functions.dates import month_index, month_start
from churnspark.functions.sql_text import double_literal
from churnspark.functions.trends import (
    series_count,
    series_mean,
    series_slope,
    trend_features,
)
from churnspark.operators.lookups import join_lookup
from churnspark.operators.slices import get_lag_column_names, with_lag_values
from churnspark.schema import HISTORY_ORDER, TREND_ROWS
from churnspark.workspace import collect_bounded, materialize


def with_spend_trend(df: DataFrame, n_rows: int, slope_min_values: int) -> DataFrame:
    """Add ``n_values``, ``amount_mean`` and ``amount_slope`` over the customer's previous ``n_rows`` rows."""
    lag_cols = get_lag_column_names("transaction_amount", n_rows)
    trend_cols = {
        "amount_slope": series_slope(lag_cols, slope_min_values),
        "amount_mean": series_mean(lag_cols),
        "n_values": series_count(lag_cols),
    }
    lagged_df = with_lag_values(
        df, ["transaction_amount"], n_rows, by="customer_id", order=HISTORY_ORDER
    )
    return lagged_df.withColumns(trend_cols).drop(*lag_cols)


def aggregate_monthly_spend(df: DataFrame) -> DataFrame:
    """Return the sum and count of transaction amounts per customer and calendar month.

    Each customer has at most one row per month, so per-customer windows over the result are safe from skew.
    """
    return df.groupBy("customer_id", month_start("obs_date").alias("month_start")).agg(
        F.sum("transaction_amount").alias("month_amount"),
        F.count("transaction_amount").alias("n_amounts"),
    )


def compute_calendar_trends(df: DataFrame) -> DataFrame:
    """Return monthly spend with its lag, mean and slope over calendar months. Months without rows count as missing."""
    month_window = Window.partitionBy("customer_id").orderBy("_month")
    lag_cols = {
        name: F.max("month_amount").over(
            month_window.rangeBetween(i - TREND_ROWS, i - TREND_ROWS)
        )
        for i, name in enumerate(get_lag_column_names("month_amount", TREND_ROWS))
    }
    return (
        aggregate_monthly_spend(df)
        .withColumn("_month", month_index("month_start"))
        .withColumns(lag_cols)
        .withColumns(trend_features("amount", list(lag_cols)))
        .drop("n_amounts", "_month", *lag_cols)
    )


def with_season_factor(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``season_factor``: the ratio of the month-of-year mean amount to the overall mean in ``history_df``."""
    amounts_df = history_df.filter(F.col("transaction_amount").isNotNull())
    monthly_df = amounts_df.groupBy(F.month("obs_date")).agg(
        F.sum("transaction_amount"), F.count("*")
    )
    monthly_totals = sorted(collect_bounded(monthly_df, 12, "months of the year"))
    grand_total = sum(total for _, total, _ in monthly_totals)
    n_amounts = sum(n for _, _, n in monthly_totals)
    factors = {
        month: total / n / (grand_total / n_amounts)
        for month, total, n in monthly_totals
        if grand_total
    }
    factors_sql = ", ".join(
        double_literal(factors.get(month)) for month in range(1, 13)
    )
    return df.withColumn(
        "season_factor", F.expr(f"element_at(array({factors_sql}), month(obs_date))")
    )


def with_decayed_spend(df: DataFrame, half_life: float) -> DataFrame:
    """Add ``decayed_amount``, the exponentially weighted mean of the customer's amounts in earlier calendar months.

    An amount's weight halves every ``half_life`` months. Only relative weights matter, so age is measured from
    the latest earlier month that has an amount, which avoids underflow after long gaps. The list collected per
    customer is bounded by the number of calendar months.
    """
    if half_life <= 0:
        raise ValueError(f"The half-life must be positive, not {half_life}")
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    month_totals = F.struct(
        month_index("month_start").alias("no"), "month_amount", "n_amounts"
    )
    non_empty_totals = F.when(F.col("n_amounts") > 0, month_totals)

    def weighted_sum(field: str) -> Column:
        weight_sql = f"pow(0.5D, (element_at(earlier, -1).no - month.no) / {double_literal(half_life)})"
        return F.expr(
            f"aggregate(earlier, 0D, (total, month) -> total + month.{field} * {weight_sql})"
        )

    weighted_mean = F.try_divide(
        weighted_sum("month_amount"), weighted_sum("n_amounts")
    )
    decayed_df = (
        aggregate_monthly_spend(df)
        .withColumn("earlier", F.collect_list(non_empty_totals).over(prior_window))
        .select("customer_id", "month_start", weighted_mean.alias("decayed_amount"))
    )
    keyed_df = df.withColumn("month_start", month_start("obs_date"))
    return join_lookup(
        keyed_df,
        materialize(decayed_df),
        ["customer_id", "month_start"],
        spread_by="row_id",
    ).drop("month_start")
