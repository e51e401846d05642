"""Model evaluation metrics. Inputs contain a binary ``churn`` label and the columns added by scoring."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.functions.dates import month_start
from churnspark.functions.panel import decode_plan_type, has_key, has_valid_label
from churnspark.functions.scores import (
    CONFUSION_MATRIX_COLUMNS,
    logistic_loss,
    confusion_matrix_counts,
    classification_metrics,
)
from churnspark.model import ChurnModel, FillValues
from churnspark.operators.balance import count_labels, label_count_aggregates
from churnspark.operators.scoring import score, score_by_model
from churnspark.operators.slices import (
    get_top_n_per_group,
    with_global_row_number,
    with_running_totals,
)
from churnspark.operators.versions import newest_first
from churnspark.workspace import create_local_dataframe, materialize


def classification_report(scored_df: DataFrame, *by: str) -> DataFrame:
    """Compute confusion matrix counts, precision, recall and F1, overall or per group."""
    return (
        scored_df.groupBy(*by)
        .agg(*confusion_matrix_counts())
        .withColumns(classification_metrics())
    )


def segment_report(scored_df: DataFrame) -> DataFrame:
    """Compute the classification report by month, by plan, by both and overall, labelled in ``segment``."""
    counts_df = scored_df.groupBy(
        "obs_month", decode_plan_type().alias("plan_name")
    ).agg(*confusion_matrix_counts())
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in CONFUSION_MATRIX_COLUMNS
    ]
    # cube() returns no rows for empty input, but the report must always include the overall segment.
    overall_df = create_local_dataframe(
        scored_df.sparkSession, [(None,)], "obs_month int"
    )
    segments_df = (
        counts_df.cube("obs_month", "plan_name")
        .agg(*sum_exprs)
        .unionByName(overall_df, allowMissingColumns=True)
    )
    report_df = (
        segments_df.groupBy("obs_month", "plan_name")
        .agg(*sum_exprs)
        .withColumns(classification_metrics())
    )
    segment_sql = "coalesce(CAST(obs_month AS STRING), 'all') || '/' || coalesce(plan_name, 'all') AS segment"
    return report_df.selectExpr(segment_sql, "*")


def model_comparison(
    examples_df: DataFrame, models: Mapping[str, ChurnModel], baseline: str
) -> DataFrame:
    """Compute each model's classification report and count the predictions that differ from ``baseline``."""
    baseline_df = score(examples_df, models[baseline]).withColumnRenamed(
        "predicted_churn", "baseline_prediction"
    )
    scored_df = score_by_model(
        baseline_df.withColumn("model_name", F.explode(F.lit(list(models)))),
        models,
        "model_name",
    )
    disagreement_count = F.expr(
        "count_if(predicted_churn != baseline_prediction) AS n_disagree"
    )
    report_df = (
        scored_df.groupBy("model_name")
        .agg(*confusion_matrix_counts(), disagreement_count)
        .withColumns(classification_metrics())
    )
    return report_df.selectExpr("* EXCEPT (n_disagree)", "n_disagree")


def threshold_report(scored_df: DataFrame) -> DataFrame:
    """Compute the classification report at each probability threshold from 1% to 99% and flag the best F1.

    Each row is bucketed once by the highest threshold it exceeds, so the remaining steps run on only 100 rows.
    """
    # Multiplying by 100 introduces rounding error, so compare the nearest threshold with the original probability.
    nearest_threshold = "CAST(rint(churn_probability * 100) AS INT)"
    bucket_sql = f"greatest({nearest_threshold} - IF(churn_probability > {nearest_threshold} / 100, 0, 1), 0)"
    bucketed_df = scored_df.selectExpr(f"{bucket_sql} AS threshold_percent", "churn")
    thresholds_df = scored_df.sparkSession.range(100, numPartitions=1).selectExpr(
        "CAST(id AS INT) AS threshold_percent"
    )
    counts_df = (
        bucketed_df.unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold_percent")
        .agg(*label_count_aggregates())
    )
    positive_window = Window.orderBy("threshold_percent").rowsBetween(
        0, Window.unboundedFollowing
    )
    negative_window = Window.orderBy("threshold_percent").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        counts_df.select(
            "threshold_percent",
            F.sum("churned").over(positive_window).alias("tp"),
            F.sum("active").over(positive_window).alias("fp"),
            F.sum("churned").over(negative_window).alias("fn"),
            F.sum("active").over(negative_window).alias("tn"),
        )
        .filter("threshold_percent >= 1")
        .withColumns(classification_metrics())
        .withColumn(
            "is_best",
            F.row_number().over(Window.orderBy(F.desc("f1_score"), "threshold_percent"))
            == 1,
        )
    )


def calibration_report(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed churn across ten equal-width probability bins."""
    return scored_df.groupBy(
        F.expr(
            "CAST(least(floor(10 * churn_probability), 9) AS INT) AS probability_bin"
        )
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg("churn").alias("churn_rate"),
        F.expr(
            "avg((churn_probability - churn) * (churn_probability - churn)) AS brier_score"
        ),
    )


def lift_report(scored_df: DataFrame, id_column: str) -> DataFrame:
    """Compute lift and cumulative gain per decile, highest risk first, breaking ties by ascending ID."""
    margins_df = materialize(scored_df.select(id_column, "margin", "churn"))
    label_counts = count_labels(margins_df)
    n_rows = max(sum(label_counts), 1)
    n_churned = F.lit(label_counts.churned)
    deciles_df = (
        with_global_row_number(margins_df, [-F.col("margin"), id_column])
        .groupBy(F.expr(f"CAST((position - 1) * 10 DIV {n_rows} + 1 AS INT) AS decile"))
        .agg(F.count("*").alias("n_rows"), F.sum("churn").alias("n_churned"))
    )
    # The unpartitioned window is safe because it covers at most ten rows.
    return deciles_df.withColumns(
        {
            "lift": F.try_divide(
                F.col("n_churned") / F.col("n_rows"), n_churned / n_rows
            ),
            "captured_share": F.try_divide(
                F.sum("n_churned").over(Window.orderBy("decile")), n_churned
            ),
        }
    )


def ranking_report(scored_df: DataFrame) -> DataFrame:
    """Compute exact ROC AUC, average precision and Kolmogorov-Smirnov statistic, all null if a class is absent."""
    counts_df = _count_labels_by_margin(scored_df, None)
    totals = counts_df.agg(F.sum("churned"), F.sum("active")).first()
    n_churned, n_active = (F.lit(total or 0).cast("bigint") for total in totals)
    precision = F.expr("churned_from / (churned_from + active_from)")
    ks_distance = F.abs(
        F.try_divide("churned_from", n_churned) - F.try_divide("active_from", n_active)
    )
    return _with_cumulative_counts(counts_df, None).agg(
        (n_churned + n_active).alias("n_rows"),
        n_churned.alias("n_churned"),
        _roc_auc(),
        F.when(
            n_active > 0, F.try_divide(F.sum(F.col("churned") * precision), n_churned)
        ).alias("average_precision"),
        F.max(ks_distance).alias("ks_statistic"),
    )


def holdout_metrics(scored_df: DataFrame, by: str) -> DataFrame:
    """Compute ``n_rows``, exact ``roc_auc`` and ``balanced_loss`` for each group."""
    return (
        _with_cumulative_counts(_count_labels_by_margin(scored_df, by), by)
        .groupBy(by)
        .agg(
            F.expr("sum(churned + active) AS n_rows"),
            _roc_auc(),
            balanced_loss(F.col("churned"), F.col("active")),
        )
    )


def balanced_loss(n_churned: Column, n_active: Column) -> Column:
    """Average the mean logistic losses of the two classes, weighting each row by its label counts."""
    churned_loss = F.try_divide(F.sum(n_churned * logistic_loss(1)), F.sum(n_churned))
    active_loss = F.try_divide(F.sum(n_active * logistic_loss(0)), F.sum(n_active))
    return ((churned_loss + active_loss) / 2).alias("balanced_loss")


def backtest_report(forecast_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Evaluate each horizon's predictions against the latest label per customer and month in the update feed."""
    join_keys = ["customer_id", "month_start"]
    monthly_updates_df = updates_df.filter(has_key()).withColumn(
        "month_start", month_start("obs_date")
    )
    labels_df = get_top_n_per_group(
        monthly_updates_df, 1, by=join_keys, order=newest_first()
    ).select(*join_keys, "churn")
    # Pre-aggregate to at most two rows per customer and month so that a hot key cannot skew the join.
    prediction_counts_df = (
        forecast_df.withColumn("month_start", month_start("obs_date"))
        .groupBy(*join_keys, "horizon", "predicted_churn")
        .count()
    )
    return (
        prediction_counts_df.join(labels_df, join_keys, "left")
        .groupBy("horizon")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(has_valid_label(), 0).otherwise(F.col("count"))).alias(
                "n_unknown"
            ),
            *confusion_matrix_counts("count"),
        )
        .withColumns(classification_metrics())
    )


def imputation_sensitivity_report(
    df: DataFrame, model: ChurnModel, fill_values: FillValues
) -> DataFrame:
    """Report prediction changes per group when imputing with ``fill_values`` instead of the training medians."""
    margins_df = df.select(
        fill_values.by,
        model.margin().alias("saved"),
        model.margin(fill_values).alias("own"),
    )
    return margins_df.groupBy(fill_values.by).agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(own > 0 AND saved <= 0) AS n_newly_flagged"),
        F.expr("count_if(own <= 0 AND saved > 0) AS n_newly_cleared"),
        F.expr("max(abs(own - saved)) AS max_margin_shift"),
    )


def _count_labels_by_margin(scored_df: DataFrame, by: str | None) -> DataFrame:
    """Count churned and active rows for each distinct margin."""
    return materialize(
        scored_df.groupBy(*([by] if by else []), "margin").agg(
            *label_count_aggregates()
        )
    )


def _with_cumulative_counts(counts_df: DataFrame, by: str | None) -> DataFrame:
    """Add cumulative counts of churned and active rows at or above each margin."""
    count_columns = {"churned_from": F.col("churned"), "active_from": F.col("active")}
    return with_running_totals(
        counts_df, count_columns, order=[-F.col("margin")], by=by
    )


def _roc_auc() -> Column:
    concordant_pairs = "sum(active * (churned_from - churned / 2))"
    return F.expr(
        f"try_divide({concordant_pairs}, CAST(sum(churned) AS DOUBLE) * sum(active)) AS roc_auc"
    )
