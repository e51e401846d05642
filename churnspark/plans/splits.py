"""Jobs that filter the panel and split it into training and test sets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.operators import splits
from churnspark.operators.features import panel_features
from churnspark.operators.imputation import impute_medians
from churnspark.schema import CUTOFF_MONTH, FEATURES, PANEL_KEY
from churnspark.sources.tables import load_panel, load_table
from churnspark.workspace import materialize

CUTOFF_DATE = date(2025, 9, 1)

_LABELLED_COLUMNS = ("row_id", *PANEL_KEY, "churn")


def first_churn_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's active rows and first churn row, with the first churn date."""
    filtered = splits.keep_first_churn(load_panel(spark, data_dir))
    return splits.with_first_churn(filtered).select(
        *_LABELLED_COLUMNS, "first_churn_date"
    )


def truncate_after_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's labelled rows up to and including their first churn, to prevent data leakage."""
    return splits.truncate_at_churn(load_panel(spark, data_dir)).select(
        *_LABELLED_COLUMNS
    )


def temporal_split(
    spark: SparkSession, data_dir: str, cutoff_month: int = CUTOFF_MONTH
) -> DataFrame:
    """Assign the active and first churn rows to 'train' or 'test' by month of the year.

    Churn rows are assigned by the customer's last month after filtering, so an early churn goes to the test
    split if the customer reactivates in or after the cutoff month.
    """
    filtered = splits.with_churn_month(
        splits.keep_first_churn(load_panel(spark, data_dir))
    )
    split_col = splits.month_split(cutoff_month).alias("split")
    return filtered.select(
        *_LABELLED_COLUMNS,
        F.month("obs_date").alias("obs_month"),
        "churn_month",
        split_col
    )


def split_summary(
    spark: SparkSession, data_dir: str, cutoff_month: int = CUTOFF_MONTH
) -> DataFrame:
    """Summarize the size, month range, class balance and customer overlap of the splits from ``temporal_split``."""
    filtered = splits.keep_first_churn(load_panel(spark, data_dir))
    return splits.summarize_split(splits.split_by_month(filtered, cutoff_month))


def split_by_cutoff_date(
    spark: SparkSession, data_dir: str, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Split the active and first churn rows at a cutoff date, for panels that span several years."""
    filtered = splits.keep_first_churn(load_panel(spark, data_dir))
    split_df = splits.with_seen_in_train(splits.split_by_date(filtered, cutoff_date))
    return split_df.select(*_LABELLED_COLUMNS, "split", "seen_in_train")


def training_matrix(
    spark: SparkSession, data_dir: str, cutoff_month: int = CUTOFF_MONTH
) -> DataFrame:
    """Build the model input from the raw panel: filter, split, then impute each split with its own medians."""
    features = panel_features(
        load_panel(spark, data_dir), load_table(spark, data_dir, "price_index")
    )
    filtered = splits.keep_first_churn(
        materialize(features.select(*_LABELLED_COLUMNS, *FEATURES))
    )
    matrix = impute_medians(splits.split_by_month(filtered, cutoff_month), by="split")
    return matrix.select("row_id", "split", *FEATURES, "churn")
