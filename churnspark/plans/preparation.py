"""Feature preprocessing jobs: imputation, scaling and class rebalancing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.functions.sql_text import present
from churnspark.operators.balance import OVERSAMPLING_RATIO, count_labels
from churnspark.operators.imputation import impute_medians
from churnspark.operators.neighbours import (
    N_NEIGHBOURS,
    N_ROTATIONS,
    as_points,
    nearest_neighbours,
)
from churnspark.operators.oversampling import (
    Oversampling,
    synthetic_rows,
    with_synthetic_rows,
)
from churnspark.operators.quantiles import compute_column_medians
from churnspark.operators.scaling import fit_scaler
from churnspark.operators.splits import (
    TRAIN,
    assign_example_splits,
    get_training_examples,
)
from churnspark.schema import FEATURES
from churnspark.sources.model_store import save_scaler
from churnspark.sources.tables import load_examples, write_table
from churnspark.workspace import (
    create_local_dataframe,
    materialize,
    resolve_output_folder,
)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's exact median and missing count, separately for the training and test splits."""
    stats_by_split = compute_column_medians(
        assign_example_splits(load_examples(spark, data_dir)), FEATURES, by="split"
    )
    records = [
        (split, name, stats.median, stats.n_present, stats.n_missing)
        for split, column_stats in stats_by_split.items()
        for name, stats in column_stats.items()
    ]
    schema = "split string, feature string, median_value double, n_present bigint, n_missing bigint"
    return create_local_dataframe(spark, records, schema)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with batch-wide medians and count the imputed values in each row."""
    n_filled = F.expr(
        " + ".join(f"CAST({present(name)} IS NULL AS INT)" for name in FEATURES)
    )
    examples = load_examples(spark, data_dir).withColumn("n_filled", n_filled)
    return impute_medians(examples).select("example_id", *FEATURES, "n_filled")


def scaler_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each feature's mean and population standard deviation over the imputed training rows.

    The fitted scaler is saved as ``scaler.json``.
    """
    scaler = fit_scaler(_load_imputed_training_rows(spark, data_dir))
    save_scaler(spark, scaler, resolve_output_folder(spark, output_dir))
    records = [
        (name, position, mean, scale)
        for position, (name, mean, scale) in enumerate(zip(*scaler), 1)
    ]
    schema = "feature string, feature_position int, feature_mean double, feature_scale double"
    return create_local_dataframe(spark, records, schema)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each split with its own medians, then standardize both with a scaler fitted on training rows only."""
    imputed = impute_medians(
        assign_example_splits(load_examples(spark, data_dir)), by="split"
    )
    scaler = fit_scaler(imputed.filter(F.col("split") == TRAIN))
    return scaler.transform(imputed).select("example_id", "split", *FEATURES, "churn")


def balanced_class_weights(
    spark: SparkSession, data_dir: str, ratio: float = OVERSAMPLING_RATIO
) -> DataFrame:
    """Compute the training set's class counts and balanced class weights, before and after oversampling."""
    counts = count_labels(get_training_examples(load_examples(spark, data_dir)))
    resampled_counts = counts.oversampled(ratio)
    return create_local_dataframe(
        spark,
        zip(
            (0, 1),
            counts,
            counts.balanced_weights(),
            resampled_counts,
            resampled_counts.balanced_weights(),
        ),
        "churn int, n_rows bigint, class_weight double, n_resampled bigint, resampled_weight double",
    )


def minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBOURS,
    rotations: int | None = None,
) -> DataFrame:
    """Find each minority training row's ``k`` nearest neighbours within its class, excluding the row itself.

    Distances are computed on the imputed, unscaled features.
    """
    train = _load_imputed_training_rows(spark, data_dir)
    counts = count_labels(train)
    points = as_points(train.filter(F.col("churn") == counts.minority), "example_id")
    return nearest_neighbours(points, k, rotations, min(counts)).withColumnRenamed(
        "id", "example_id"
    )


def approx_minority_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = N_NEIGHBOURS,
    rotations: int = N_ROTATIONS,
) -> DataFrame:
    """Find approximate nearest neighbours at a fixed cost per row.

    Recovers most of the true neighbours. Use when the minority class is too large for an exact search.
    """
    return minority_neighbours(spark, data_dir, k, rotations)


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Oversampling = Oversampling(),
) -> DataFrame:
    """Generate SMOTE rows to reach the target minority-to-majority ratio, each referencing its two source rows.

    The resampled set (all imputed training rows plus the synthetic rows) is written to ``resampled``.
    """
    train = _load_imputed_training_rows(spark, data_dir)
    synthetic = materialize(synthetic_rows(train, "example_id", settings))
    write_table(
        with_synthetic_rows(train, synthetic),
        f"{resolve_output_folder(spark, output_dir)}/resampled",
    )
    return synthetic


def _load_imputed_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute_medians(get_training_examples(load_examples(spark, data_dir)))
