"""Data quality checks that run on a panel before feature engineering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.functions.dates import (
    month_start,
    calendar_months_between,
    tenure_months,
)
from churnspark.functions.panel import (
    has_key,
    has_valid_label,
    is_missing,
    encode_plan_type,
)
from churnspark.functions.sql_text import literal
from churnspark.operators.price_index import cpi_lookup
from churnspark.operators.slices import get_lag_column_names, with_lag_values
from churnspark.schema import HISTORY_ORDER, PANEL_VALUES

QUALITY_RULES = (
    "missing_key",
    "repeated_key",
    "missing_amount",
    "unknown_plan",
    "bad_label",
    "missing_issuing_date",
    "negative_tenure",
    "no_cpi",
)


def find_rule_violations(panel: DataFrame, price_index: DataFrame) -> DataFrame:
    """Return the panel rows that violate any of ``QUALITY_RULES``, listing those rules in ``broken_rules``."""
    (prev_date_col,) = get_lag_column_names("obs_date", 1)
    keyed_df = with_lag_values(
        panel.filter(has_key()), ["obs_date"], 1, by="customer_id", order=HISTORY_ORDER
    )
    conditions: dict[str, Column] = {
        "missing_key": ~has_key(),
        "repeated_key": F.col(prev_date_col) == F.col("obs_date"),
        "missing_amount": is_missing("transaction_amount"),
        "unknown_plan": encode_plan_type().isNull(),
        "bad_label": ~has_valid_label(),
        "missing_issuing_date": F.isnull("issuing_date"),
        "negative_tenure": tenure_months() < 0,
        "no_cpi": F.isnotnull("obs_date") & cpi_lookup(price_index).isNull(),
    }
    violations = F.array_remove(
        F.array(
            *(F.when(conditions[rule], rule).otherwise("") for rule in QUALITY_RULES)
        ),
        "",
    )
    return (
        keyed_df.unionByName(panel.filter(~has_key()), allowMissingColumns=True)
        .withColumn("broken_rules", violations)
        .filter(F.size("broken_rules") > 0)
        .drop(prev_date_col)
    )


def count_rule_violations(violations_df: DataFrame) -> DataFrame:
    """Return each rule's violation count and lowest violating row ID, including rules with no violations."""
    rule_aggs = [
        f"struct({rule} AS rule_name, count_if(array_contains(broken_rules, {rule})) AS n_rows,"
        f" min(IF(array_contains(broken_rules, {rule}), row_id, NULL)) AS first_row_id)"
        for rule in map(literal, QUALITY_RULES)
    ]
    return violations_df.selectExpr(f"array({', '.join(rule_aggs)}) AS rules").select(
        F.inline("rules")
    )


def find_duplicate_months(df: DataFrame) -> DataFrame:
    """Return the customer-months with multiple rows, with counts of their distinct dates and record versions."""
    # Encode each month's dates as a bitmask to avoid a second distinct count.
    versions_df = df.groupBy(
        "customer_id", month_start("obs_date").alias("month_start"), *PANEL_VALUES
    ).agg(
        F.count("*").alias("n_rows"),
        F.expr("bit_or(shiftleft(1L, day(obs_date))) AS days"),
        F.max("row_id").alias("last_row_id"),
    )
    return (
        versions_df.groupBy("customer_id", "month_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.bit_count(F.bit_or("days")).cast("bigint").alias("n_dates"),
            F.count("*").alias("n_versions"),
            F.max("last_row_id").alias("last_row_id"),
        )
        .filter("n_rows > 1")
    )


def find_calendar_gaps(df: DataFrame) -> DataFrame:
    """Return each run of missing months between two of a customer's observed months."""
    # The collected set is bounded by the number of calendar months, regardless of the customer's row count.
    months_df = df.groupBy("customer_id").agg(
        F.sort_array(F.collect_set(month_start("obs_date"))).alias("months")
    )
    month_pairs_df = months_df.select(
        "*", F.posexplode("months").alias("place", "month")
    ).select(
        "customer_id", "month", F.get("months", F.col("place") + 1).alias("next_seen")
    )
    return month_pairs_df.select(
        "customer_id",
        F.add_months("month", 1).alias("first_missing"),
        F.add_months("next_seen", -1).alias("last_missing"),
        (calendar_months_between("month", "next_seen") - 1).alias("n_months"),
    ).filter("n_months > 0")
