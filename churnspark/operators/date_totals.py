"""Totals and exact distinct customer counts per date, without shuffling one row per customer and date."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Encode each date as a January anchor date plus a month offset. Month-end dates are anchored to January 31, which
# add_months clamps to the last day of each month.
_JANUARY_DATE_SQL = "date_add(trunc(obs_date, 'year'), IF(obs_date = last_day(obs_date), 31, day(obs_date)) - 1)"
_MONTH_BIT_SQL = "shiftleft(1, month(obs_date) - 1)"
_EXPAND_DATES_SQL = "transform(filter(sequence(0, 11), step -> getbit(_months, step) = 1), step -> add_months(_january, step))"


def totals_by_date(
    df: DataFrame, group_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Count distinct customers (``n_customers``) and sum each measure per ``group_col`` and ``obs_date``.

    Panel data has about one row per customer and date, so ``count_distinct`` would shuffle every row. Instead, each
    task packs a customer's billing months into one bitmask per year and day of month. ``df`` is scanned once: each
    row is exploded into one copy for the customer count and one for the per-date sums.
    """
    is_customer_row = F.col("_for_customer")
    exploded = df.withColumn("_for_customer", F.explode(F.lit([True, False]))).select(
        group_col,
        F.when(is_customer_row, F.col("customer_id")).alias("customer_id"),
        F.when(is_customer_row, F.expr(_JANUARY_DATE_SQL)).alias("_january"),
        F.when(is_customer_row, F.expr(_MONTH_BIT_SQL)).alias("_months"),
        F.when(~is_customer_row, F.col("obs_date")).alias("obs_date"),
        *(
            F.when(~is_customer_row, measure).alias(name)
            for name, measure in measures.items()
        ),
    )
    keys = [group_col, "obs_date", "_january"]
    sums = [F.sum(name).alias(name) for name in measures]
    by_customer = exploded.groupBy(*keys, "customer_id").agg(
        F.bit_or("_months").alias("_months"), *sums
    )
    by_bitmask = by_customer.groupBy(*keys, "_months").agg(
        F.count("customer_id").alias("n_customers"), *sums
    )
    decoded = by_bitmask.withColumn(
        "obs_date",
        F.expr(f"explode(IF(_january IS NULL, array(obs_date), {_EXPAND_DATES_SQL}))"),
    )
    return decoded.groupBy(group_col, "obs_date").agg(
        F.sum("n_customers").alias("n_customers"), *sums
    )
