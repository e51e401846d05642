"""Customer retention, churn and reactivation metrics.

All functions expect panel rows with a non-null customer ID and date. Sets of months collected per customer are
bounded by the number of calendar months, regardless of the customer's row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnspark.functions.dates import (
    month_index,
    month_start,
    calendar_months_between,
    tenure_months,
)
from churnspark.functions.panel import has_valid_label, plan_name
from churnspark.functions.sketches import merge_salt
from churnspark.operators.price_index import cpi_lookup
from churnspark.operators.slices import (
    get_lag_column_names,
    with_lag_values,
    with_running_totals,
)
from churnspark.operators.splits import truncate_at_churn
from churnspark.schema import HISTORY_ORDER
from churnspark.workspace import materialize

# Sketches of 2^15 buckets estimate distinct counts with a standard error of about 0.6%.
SKETCH_BITS = 15


def compute_churn_rates(df: DataFrame, price_index: DataFrame) -> DataFrame:
    """Return the at-risk customer count, first-churn count, churn rate and CPI for each calendar month."""
    month = month_start("obs_date")
    customers_df = (
        df.filter(has_valid_label())
        .groupBy("customer_id")
        .agg(
            F.collect_set(month).alias("months"),
            F.min(F.when(F.col("churn") == 1, month)).alias("left_in"),
        )
    )
    return (
        customers_df.select("left_in", F.explode("months").alias("month_start"))
        .groupBy("month_start")
        .agg(
            F.expr("count_if(left_in IS NULL OR left_in >= month_start) AS n_at_risk"),
            F.expr("count_if(left_in = month_start) AS n_churned"),
        )
        .withColumn("churn_rate", F.try_divide("n_churned", "n_at_risk"))
        .withColumn("cpi", cpi_lookup(price_index, "month_start"))
    )


def compute_cohort_retention(df: DataFrame) -> DataFrame:
    """Return the active share of each monthly sign-up cohort for every calendar month in which it is observed."""
    month = month_start("obs_date")
    customers_df = df.groupBy("customer_id").agg(
        month_start(F.min("issuing_date")).alias("cohort_month"),
        F.collect_set(month).alias("months"),
        F.collect_set(F.when(F.col("churn") == 0, month)).alias("active_months"),
    )
    # Count each customer in exactly one of their months so that the cohort size is a simple sum.
    cohort_months_df = (
        customers_df.filter("cohort_month IS NOT NULL")
        .select(
            "cohort_month",
            "active_months",
            F.posexplode("months").alias("place", "month_start"),
        )
        .groupBy("cohort_month", "month_start")
        .agg(
            F.expr("count_if(place = 0) AS n_counted"),
            F.expr("count_if(array_contains(active_months, month_start)) AS n_active"),
        )
    )
    return cohort_months_df.select(
        "cohort_month",
        "month_start",
        calendar_months_between("cohort_month", "month_start").alias("cohort_age"),
        F.sum("n_counted")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_size"),
        "n_active",
    ).withColumn("active_share", F.col("n_active") / F.col("cohort_size"))


def compute_survival_curve(df: DataFrame) -> DataFrame:
    """Return the first-churn hazard and Kaplan-Meier survival estimate for each month of tenure."""
    hazard_df = (
        truncate_at_churn(df)
        .withColumn("months_since_issuing", tenure_months())
        .filter("months_since_issuing >= 0")
        .groupBy("months_since_issuing")
        .agg(
            F.count_distinct("customer_id").alias("n_at_risk"),
            F.sum("churn").alias("n_churned"),
        )
        .withColumn("hazard", F.col("n_churned") / F.col("n_at_risk"))
    )
    # The unpartitioned window is safe because there is only one row per month of tenure.
    return hazard_df.withColumn(
        "survival",
        F.product(1 - F.col("hazard")).over(Window.orderBy("months_since_issuing")),
    )


def compute_plan_transitions(df: DataFrame) -> DataFrame:
    """Return the frequency and churn rate of each plan transition from an active row to the customer's next row."""
    plans_df = df.select(
        "customer_id", *HISTORY_ORDER, "churn", plan_name().alias("to_plan")
    )
    (prev_plan_col,), (prev_churn_col,) = get_lag_column_names(
        "to_plan", 1
    ), get_lag_column_names("churn", 1)
    transitions_df = (
        with_lag_values(
            plans_df, ["to_plan", "churn"], 1, by="customer_id", order=HISTORY_ORDER
        )
        .filter((F.col(prev_churn_col) == 0) & has_valid_label())
        .groupBy(F.col(prev_plan_col).alias("from_plan"), "to_plan")
        .agg(F.count("*").alias("n_moves"), F.sum("churn").alias("n_churned"))
    )
    return transitions_df.withColumns(
        {
            "churn_rate": F.col("n_churned") / F.col("n_moves"),
            "move_share": F.col("n_moves")
            / F.sum("n_moves").over(Window.partitionBy("from_plan")),
        }
    )


def find_churn_spells(df: DataFrame) -> DataFrame:
    """Return each customer's runs of consecutive churn rows, with a spell number and reactivation date."""
    labelled_df = df.filter(has_valid_label()).select(
        "customer_id", *HISTORY_ORDER, "churn"
    )
    was_churned = F.col(*get_lag_column_names("churn", 1)).eqNullSafe(1)
    spell_rows_df = materialize(
        with_lag_values(
            labelled_df, ["churn"], 1, by="customer_id", order=HISTORY_ORDER
        ).filter((F.col("churn") == 1) | was_churned)
    )
    spell_starts = {"spell_no": (~was_churned).cast("int")}
    return (
        with_running_totals(
            spell_rows_df, spell_starts, order=HISTORY_ORDER, by="customer_id"
        )
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("obs_date").alias("start_date"),
            F.expr("max(IF(churn = 1, obs_date, NULL)) AS end_date"),
            F.sum("churn").alias("n_rows"),
            F.expr("max(IF(churn = 0, obs_date, NULL)) AS returned_on"),
        )
    )


def estimate_active_customers(df: DataFrame) -> DataFrame:
    """Estimate monthly and trailing three-month distinct active customers per plan with HyperLogLog sketches."""
    active_df = df.filter("churn = 0").select(
        month_start("obs_date").alias("month_start"),
        plan_name().alias("plan_name"),
        merge_salt(),
        F.xxhash64("customer_id").alias("customer"),
    )
    monthly_df = (
        active_df.groupBy("month_start", "plan_name", "merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("customer", SKETCH_BITS).alias("sketch"),
        )
        .groupBy("month_start", "plan_name")
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("plan_name")
        .orderBy(month_index("month_start"))
        .rangeBetween(-2, 0)
    )
    sketches_df = monthly_df.withColumn(
        "sketch_3m", F.hll_union_agg("sketch").over(trailing_window)
    )
    # An unmerged sketch's estimate depends on input order. A union with itself makes it order-independent.
    return sketches_df.selectExpr(
        "month_start",
        "plan_name",
        "n_rows",
        "hll_sketch_estimate(hll_union(sketch, sketch)) AS n_customers",
        "hll_sketch_estimate(hll_union(sketch_3m, sketch)) AS n_customers_3m",
    )
