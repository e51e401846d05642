"""Row selection and train/test splitting for churn models.

Functions that take panel rows expect a non-null customer ID and date in every row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.functions.dates import month_index
from churnspark.functions.panel import has_valid_label
from churnspark.operators.histories import last_per_period
from churnspark.operators.lookups import join_lookup
from churnspark.operators.slices import get_top_n_per_group
from churnspark.schema import CUTOFF_MONTH, FEATURES, HISTORY_ORDER
from churnspark.workspace import materialize

TRAIN = "train"
TEST = "test"


def get_first_churn_rows(df: DataFrame) -> DataFrame:
    """Return each customer's first row with ``churn = 1``."""
    return get_top_n_per_group(
        df.filter("churn = 1"), 1, by=["customer_id"], order=HISTORY_ORDER
    )


def keep_first_churn(df: DataFrame) -> DataFrame:
    """Keep each customer's first churn row and all active rows, even after a churn. Only churn rows are shuffled."""
    # A literal label lets Spark prune this branch from any query that filters for active rows only.
    first_churn_df = get_first_churn_rows(df).withColumn("churn", F.lit(1))
    return df.filter("churn = 0").unionByName(first_churn_df)


def with_first_churn(df: DataFrame) -> DataFrame:
    """Add the customer's ``first_churn_date`` and ``first_churn_row_id``, null if they never churn."""
    first_churn_df = get_first_churn_rows(df).selectExpr(
        "customer_id", "obs_date AS first_churn_date", "row_id AS first_churn_row_id"
    )
    return _join_customer_lookup(df, first_churn_df)


def filter_until_first_churn(df: DataFrame) -> DataFrame:
    """Keep rows with any label up to and including each customer's first churn, and add ``first_churn_date``."""
    return (
        with_first_churn(df)
        .filter(
            "first_churn_date IS NULL OR obs_date < first_churn_date"
            " OR (obs_date = first_churn_date AND row_id <= first_churn_row_id)"
        )
        .drop("first_churn_row_id")
    )


def truncate_at_churn(df: DataFrame) -> DataFrame:
    """Return the labelled rows up to and including each customer's first churn."""
    return filter_until_first_churn(df.filter(has_valid_label())).select(*df.columns)


def with_future_churn_label(df: DataFrame, months_ahead: int) -> DataFrame:
    """Return each customer's last row of every month before their first churn, labelled with ``churns_soon``.

    The label is 1 if their first churn falls in the next ``months_ahead`` calendar months, 0 if they are observed
    still active in the last of those months, and null (censored) otherwise.
    """
    if months_ahead < 1:
        raise ValueError(f"months_ahead must be at least 1, not {months_ahead}")
    labelled_df = df.filter(has_valid_label()).withColumn(
        "_month", month_index("obs_date")
    )
    # Churn rows take precedence within a month, so the month-end rows are enough to locate the first churn.
    month_ends_df = last_per_period(labelled_df, "_month", ["churn", *HISTORY_ORDER])
    month_window = Window.partitionBy("customer_id").orderBy("_month")
    churn_in_horizon = F.max("churn").over(month_window.rangeBetween(1, months_ahead))
    horizon_label = F.max("churn").over(
        month_window.rangeBetween(months_ahead, months_ahead)
    )
    has_churned = F.max("churn").over(
        month_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    label_cols = {
        "churns_soon": F.when(churn_in_horizon == 1, 1).otherwise(horizon_label),
        "_has_left": has_churned,
    }
    return (
        month_ends_df.withColumns(label_cols)
        .filter("_has_left = 0")
        .drop("_month", "_has_left")
    )


def with_churn_month(df: DataFrame) -> DataFrame:
    """Add ``churn_month``, the maximum month of the year across the customer's rows, whether or not they churned."""
    return _join_customer_lookup(df, _compute_churn_months(df))


def month_split(cutoff_month: int = CUTOFF_MONTH) -> Column:
    """Return the split label, based on ``churn_month`` for churn rows and the observation month for active rows."""
    return _split_label(
        F.expr("IF(churn = 1, churn_month, month(obs_date))") < cutoff_month
    )


def split_by_month(df: DataFrame, cutoff_month: int = CUTOFF_MONTH) -> DataFrame:
    """Add ``split`` using ``month_split``. Expects at most one churn row per customer.

    Only the few churn rows need their customer's maximum month. They are joined and materialized while active
    rows bypass the join, so the result is as cheap to rescan as ``df``.
    """
    active_df = df.filter("churn = 0")
    joined_df = df.filter("churn = 1").join(
        _compute_churn_months(active_df), "customer_id", "left"
    )
    churned_df = materialize(
        joined_df.withColumn(
            "churn_month", F.greatest("churn_month", F.month("obs_date"))
        )
    )
    combined_df = active_df.unionByName(churned_df, allowMissingColumns=True)
    return combined_df.withColumn("split", month_split(cutoff_month)).drop(
        "churn_month"
    )


def split_by_date(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Add ``split``: train for rows before ``cutoff_date`` and test for the rest, to prevent temporal leakage."""
    return df.withColumn("split", _split_label(F.col("obs_date") < F.lit(cutoff_date)))


def with_seen_in_train(split_df: DataFrame) -> DataFrame:
    """Add ``seen_in_train``: whether the row's customer appears in the training set."""
    train_df, test_df = (
        split_df.filter(F.col("split") == split_name) for split_name in (TRAIN, TEST)
    )
    flagged_train_df = train_df.withColumn("seen_in_train", F.lit(True))
    flagged_test_df = _join_customer_lookup(
        test_df, flagged_train_df.select("customer_id", "seen_in_train").distinct()
    )
    return flagged_train_df.unionByName(
        flagged_test_df.fillna({"seen_in_train": False})
    )


def summarize_split(split_df: DataFrame) -> DataFrame:
    """Return one row per split with its month range, size and customer overlap with the other split."""
    per_customer_df = split_df.groupBy("customer_id", "split").agg(
        F.min(F.month("obs_date")).alias("min_month"),
        F.max(F.month("obs_date")).alias("max_month"),
        F.count("*").alias("n_rows"),
        F.sum("churn").alias("n_churned"),
    )
    return (
        per_customer_df.withColumn(
            "on_both_sides", F.count("*").over(Window.partitionBy("customer_id")) == 2
        )
        .groupBy("split")
        .agg(
            F.min("min_month").alias("min_month"),
            F.max("max_month").alias("max_month"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_churned").alias("n_churned"),
            F.count("*").alias("n_customers"),
            F.count_if("on_both_sides").alias("n_shared_customers"),
        )
        .withColumn("n_features", F.lit(len(FEATURES)))
    )


def assign_example_splits(
    examples_df: DataFrame, cutoff_month: int = CUTOFF_MONTH
) -> DataFrame:
    """Keep the labelled feature rows with a non-null ``obs_month`` and assign ``split`` by that month."""
    valid_df = examples_df.filter(has_valid_label() & F.col("obs_month").isNotNull())
    return valid_df.withColumn("split", _split_label(F.col("obs_month") < cutoff_month))


def get_training_examples(
    examples_df: DataFrame, cutoff_month: int = CUTOFF_MONTH
) -> DataFrame:
    """Return the labelled feature rows before the cutoff month."""
    return examples_df.filter(has_valid_label() & (F.col("obs_month") < cutoff_month))


def get_holdout_examples(
    examples_df: DataFrame, cutoff_month: int = CUTOFF_MONTH
) -> DataFrame:
    """Return the labelled feature rows in or after the cutoff month."""
    return examples_df.filter(has_valid_label() & (F.col("obs_month") >= cutoff_month))


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def _compute_churn_months(df: DataFrame) -> DataFrame:
    return df.groupBy("customer_id").agg(
        F.max(F.month("obs_date")).alias("churn_month")
    )


def _join_customer_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return join_lookup(df, materialize(lookup_df), ["customer_id"], spread_by="row_id")
