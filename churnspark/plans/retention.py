"""Reports for the retention team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.operators import retention, risk
from churnspark.operators.features import panel_features, recent_features
from churnspark.operators.forecast import snapshot_date
from churnspark.operators.scoring import score
from churnspark.operators.splits import filter_until_first_churn
from churnspark.schema import PANEL_KEY, PANEL_VALUES
from churnspark.sources.model_store import load_saved_model
from churnspark.sources.tables import load_panel, load_table
from churnspark.workspace import materialize


def retention_call_list(
    spark: SparkSession, data_dir: str, per_plan: int = 100
) -> DataFrame:
    """Return the highest-risk customers in each plan among those still active on the latest date."""
    panel = load_panel(spark, data_dir)
    latest_rows = recent_features(
        panel, load_table(spark, data_dir, "price_index"), n_rows=1
    )
    active = latest_rows.filter(
        (F.col("churn") == 0) & (F.col("obs_date") == F.lit(snapshot_date(panel)))
    )
    call_list = risk.get_top_risk_customers_per_plan(
        score(active, load_saved_model(spark, data_dir)), per_plan
    )
    return call_list.select(
        "plan_name",
        "risk_rank",
        "customer_id",
        "churn_probability",
        "transaction_amount",
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the predicted revenue at risk from active customers, by month and plan."""
    features = panel_features(
        load_panel(spark, data_dir), load_table(spark, data_dir, "price_index")
    )
    return risk.compute_revenue_at_risk(
        score(features.filter("churn = 0"), load_saved_model(spark, data_dir))
    )


def warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the streak of positive predictions ending at each customer's first churn, in rows and days."""
    # Features never depend on later rows, so filter early to churned customers' rows up to their first churn.
    rows_until_churn = filter_until_first_churn(load_panel(spark, data_dir)).filter(
        "first_churn_date IS NOT NULL"
    )
    histories = materialize(
        rows_until_churn.select("row_id", *PANEL_KEY, *PANEL_VALUES)
    )
    features = panel_features(histories, load_table(spark, data_dir, "price_index"))
    streaks = risk.find_final_warning_streaks(
        score(features, load_saved_model(spark, data_dir))
    )
    return streaks.withColumnRenamed("last_date", "churn_date")


def monthly_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-time churn rate and price index level for each month."""
    return retention.compute_churn_rates(
        load_panel(spark, data_dir), load_table(spark, data_dir, "price_index")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly sign-up cohort by calendar month."""
    return retention.compute_cohort_retention(load_panel(spark, data_dir))


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn hazard rate and survival curve by month of tenure."""
    return retention.compute_survival_curve(load_panel(spark, data_dir))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and churn rate for each plan transition."""
    return retention.compute_plan_transitions(load_panel(spark, data_dir))


def churn_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's continuous churn periods, with the reactivation date if there is one."""
    return retention.find_churn_spells(load_panel(spark, data_dir))


def approx_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per plan, for each month and over a trailing three-month window."""
    return retention.estimate_active_customers(load_panel(spark, data_dir))
