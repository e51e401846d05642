"""Business risk metrics derived from scored panel rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.functions.dates import month_start
from churnspark.functions.panel import plan_name
from churnspark.operators.lookups import join_lookup
from churnspark.operators.slices import get_top_n_per_group
from churnspark.schema import HISTORY_ORDER
from churnspark.workspace import materialize


def get_top_risk_customers_per_plan(
    scored_df: DataFrame, n_customers: int
) -> DataFrame:
    """Return the top ``n_customers`` by margin in each plan. Expects one scored row per customer."""
    plans_df = scored_df.withColumn("plan_name", plan_name())
    return get_top_n_per_group(
        plans_df,
        n_customers,
        by=["plan_name"],
        order=[F.desc("margin"), "customer_id"],
        rank="risk_rank",
    )


def compute_revenue_at_risk(scored_df: DataFrame) -> DataFrame:
    """Return the total, flagged and churn-probability-weighted billed amounts by month and plan."""
    amount = F.coalesce("transaction_amount", F.lit(0.0))
    return scored_df.groupBy(
        month_start("obs_date").alias("month_start"), plan_name().alias("plan_name")
    ).agg(
        F.count("*").alias("n_rows"),
        F.sum("predicted_churn").alias("n_flagged"),
        F.sum(amount).alias("total_amount"),
        F.sum(amount * F.col("predicted_churn")).alias("flagged_amount"),
        F.sum(amount * F.col("churn_probability")).alias("weighted_amount"),
    )


def find_final_warning_streaks(scored_df: DataFrame) -> DataFrame:
    """Summarize the streak of consecutive flagged rows at the end of each customer's history.

    The result contains the history's ``last_date``, the streak length ``n_warnings`` and the ``lead_days`` from the
    start of the streak to that date. ``lead_days`` is null if the last row is not flagged.
    """
    predictions_df = materialize(
        scored_df.select("customer_id", *HISTORY_ORDER, "predicted_churn")
    )
    sort_key = F.struct(*HISTORY_ORDER)
    last_unflagged_df = (
        predictions_df.filter("predicted_churn = 0")
        .groupBy("customer_id")
        .agg(F.max(sort_key).alias("last_calm"))
    )
    in_streak = F.isnull("last_calm") | (sort_key > F.col("last_calm"))
    return (
        join_lookup(
            predictions_df,
            materialize(last_unflagged_df),
            ["customer_id"],
            spread_by="row_id",
        )
        .groupBy("customer_id")
        .agg(
            F.max("obs_date").alias("last_date"),
            F.count_if(in_streak).alias("n_warnings"),
            F.datediff(
                F.max("obs_date"), F.min(F.when(in_streak, F.col("obs_date")))
            ).alias("lead_days"),
        )
    )
