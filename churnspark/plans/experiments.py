"""Jobs that compare training strategies for the churn model.

All models in a job are fitted together, sharing the same passes over the data.
"""

from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.functions.panel import decode_plan_type, has_valid_label
from churnspark.functions.scores import CONFUSION_MATRIX_COLUMNS, CLASSIFICATION_METRICS
from churnspark.functions.sql_text import present
from churnspark.model import ChurnModel
from churnspark.operators.balance import count_labels, count_labels_by
from churnspark.operators.evaluation import (
    balanced_loss,
    classification_report,
    holdout_metrics,
)
from churnspark.operators.imputation import exact_medians, impute_medians
from churnspark.operators.logistic import (
    FitSettings,
    TrainingSet,
    fit_model,
    fit_models,
)
from churnspark.operators.oversampling import Oversampling, synthetic_rows
from churnspark.operators.scaling import fit_scaler
from churnspark.operators.scoring import score, score_by_model
from churnspark.operators.splits import get_holdout_examples, get_training_examples
from churnspark.schema import CUTOFF_MONTH, FEATURES, PLAN_CODES
from churnspark.sources.model_store import save_model
from churnspark.sources.tables import load_examples
from churnspark.workspace import (
    collect_bounded,
    create_local_dataframe,
    materialize,
    resolve_output_folder,
)

# Customer-level features, excluding calendar and macroeconomic features.
CUSTOMER_FEATURES = (
    "months_since_issuing",
    "plan_type_encoded",
    "transaction_amount_lag_1m",
    "transaction_amount_mean_prev_3m",
    "transaction_amount_slope_3m",
)


def rolling_origin_validation(
    spark: SparkSession,
    data_dir: str,
    test_months: Sequence[int] = range(CUTOFF_MONTH, 13),
) -> DataFrame:
    """Run time-series cross-validation, evaluating each test month with a model fitted on all earlier months."""
    examples_df = load_examples(spark, data_dir).filter(has_valid_label())
    history_df = examples_df.filter(F.col("obs_month") < max(test_months))
    label_counts = count_labels_by(history_df, "obs_month")
    train_months = {
        test_month: [month for month in sorted(label_counts) if month < test_month]
        for test_month in test_months
    }
    train_folds_df = _replicate_rows(history_df, "test_month", test_months).filter(
        "obs_month < test_month"
    )
    medians = exact_medians(train_folds_df, by="test_month")
    training_sets = {
        test_month: TrainingSet(medians.of_group(test_month), months)
        for test_month, months in train_months.items()
    }
    models = _fit_per_training_set(history_df, training_sets, by="obs_month")

    scored_df = score_by_model(
        examples_df.withColumn("test_month", F.col("obs_month")), models, "test_month"
    )
    n_train = {
        test_month: sum(sum(label_counts[month]) for month in months)
        for test_month, months in train_months.items()
    }
    train_sizes_df = create_local_dataframe(
        spark, n_train.items(), "test_month int, n_train bigint"
    )
    return train_sizes_df.join(
        holdout_metrics(scored_df, "test_month"), "test_month", "left"
    ).selectExpr(
        "test_month",
        "n_train",
        "coalesce(n_rows, 0) AS n_test",
        "roc_auc",
        "balanced_loss",
    )


def tune_regularization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    c_exponents: Sequence[int] = range(-4, 1),
    n_folds: int = 3,
) -> DataFrame:
    """Compute the cross-validated loss on the training set for each ``C = 10 ** c_exponent``.

    Saves the model with the best C, fitted on the full training set.
    """
    train_df = get_training_examples(load_examples(spark, data_dir)).withColumn(
        "fold", F.pmod("example_id", F.lit(n_folds))
    )
    # The last training set holds out a nonexistent fold, so it contains all rows.
    train_folds_df = _replicate_rows(train_df, "held_out", range(n_folds + 1)).filter(
        "fold != held_out"
    )
    medians = exact_medians(train_folds_df, by="held_out")
    training_sets = {
        fold: TrainingSet(medians.of_group(fold), {*range(n_folds)} - {fold})
        for fold in range(n_folds + 1)
    }
    param_grid = {exponent: FitSettings(c=10.0**exponent) for exponent in c_exponents}
    models = fit_models(
        train_df, training_sets, by="fold", settings=list(param_grid.values())
    )

    models_by_id = {
        exponent * n_folds + fold: models[fold, params]
        for exponent, params in param_grid.items()
        for fold in range(n_folds)
    }
    validation_df = _replicate_rows(train_df, "c_exponent", c_exponents)
    keyed_df = validation_df.withColumn(
        "model_no", F.col("c_exponent") * n_folds + F.col("fold")
    )
    losses_df = (
        score_by_model(keyed_df, models_by_id, "model_no")
        .groupBy("c_exponent")
        .agg(
            F.count("*").alias("n_rows"),
            balanced_loss(F.col("churn"), 1 - F.col("churn")),
        )
    )
    results = collect_bounded(losses_df, len(param_grid), "penalties")
    best = min(results, key=lambda row: (row.balanced_loss, row.c_exponent))
    save_model(
        spark,
        models[n_folds, param_grid[best.c_exponent]],
        resolve_output_folder(spark, output_dir),
    )
    records = [(*row, row is best) for row in results]
    return create_local_dataframe(
        spark,
        records,
        "c_exponent int, n_rows bigint, balanced_loss double, is_best boolean",
    )


def compare_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics when imputing with training medians, zeros, or medians plus missing indicators."""
    missing_indicators = {
        f"{name}_missing": F.expr(f"CAST({present(name)} IS NULL AS DOUBLE)")
        for name in FEATURES
    }
    examples_df = load_examples(spark, data_dir).withColumns(missing_indicators)
    train_df = get_training_examples(examples_df)
    test_df = get_holdout_examples(examples_df)
    medians = exact_medians(train_df).of_group()
    strategies = {
        "median": TrainingSet(medians),
        "zero": TrainingSet(dict.fromkeys(FEATURES, 0.0)),
        "median_flags": TrainingSet(medians | dict.fromkeys(missing_indicators, 0.0)),
    }
    models = _fit_per_training_set(train_df, strategies)

    scored_dfs = (
        score(test_df, model).withColumn("strategy", F.lit(name))
        for name, model in models.items()
    )
    metrics_df = holdout_metrics(reduce(DataFrame.unionByName, scored_dfs), "strategy")
    input_counts = [(name, len(model.terms)) for name, model in models.items()]
    return (
        create_local_dataframe(spark, input_counts, "strategy string, n_inputs int")
        .join(metrics_df, "strategy", "left")
        .drop("n_rows")
    )


def compare_rebalancing(
    spark: SparkSession, data_dir: str, oversampling: Oversampling = Oversampling()
) -> DataFrame:
    """Compare holdout precision and recall with oversampling, class weights, both and neither."""
    examples_df = load_examples(spark, data_dir)
    medians = exact_medians(get_training_examples(examples_df))
    train_df = medians.fill(get_training_examples(examples_df)).select(
        "example_id", *FEATURES, "churn"
    )
    synthetic_df = materialize(
        synthetic_rows(train_df, "example_id", oversampling).select(*FEATURES, "churn")
    )
    resampled_df = train_df.unionByName(
        synthetic_df, allowMissingColumns=True
    ).withColumn("is_real", F.isnotnull("example_id"))
    label_counts = count_labels(train_df)
    train_sizes = {
        "real": sum(label_counts),
        "resampled": sum(label_counts.oversampled(oversampling.ratio)),
    }

    unweighted = FitSettings(balanced=False)
    weighted = FitSettings(balanced=True)
    strategies = {
        "none": ("real", unweighted),
        "weights": ("real", weighted),
        "smote": ("resampled", unweighted),
        "smote_weights": ("resampled", weighted),
    }
    fill_values = medians.of_group()
    training_sets = {
        "real": TrainingSet(fill_values, [True]),
        "resampled": TrainingSet(fill_values, [True, False]),
    }
    models = fit_models(
        resampled_df, training_sets, by="is_real", settings=[unweighted, weighted]
    )

    test_df = _replicate_rows(
        impute_medians(get_holdout_examples(examples_df)), "strategy", list(strategies)
    )
    scored_df = score_by_model(
        test_df,
        {name: models[model_key] for name, model_key in strategies.items()},
        "strategy",
    )
    fit_row_counts = [
        (name, train_sizes[set_name]) for name, (set_name, _) in strategies.items()
    ]
    return (
        create_local_dataframe(
            spark, fit_row_counts, "strategy string, n_fit_rows bigint"
        )
        .join(classification_report(scored_df, "strategy"), "strategy", "left")
        .fillna(0)
        .withColumns(
            {"n_test": F.expr("tp + fp + fn + tn"), "n_churned": F.expr("tp + fn")}
        )
        .select(
            "strategy",
            "n_fit_rows",
            "n_test",
            "n_churned",
            *CONFUSION_MATRIX_COLUMNS,
            *CLASSIFICATION_METRICS,
        )
    )


def logistic_fit_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per plan and return the coefficients, to compare churn drivers across plans.

    A plan is skipped if it lacks either class or has a feature with only missing values.
    """
    examples_df = get_training_examples(load_examples(spark, data_dir)).withColumn(
        "plan_name", decode_plan_type()
    )
    label_counts = count_labels_by(examples_df, "plan_name")
    plans_with_both_classes = [
        plan
        for plan in PLAN_CODES
        if plan in label_counts and min(label_counts[plan]) > 0
    ]
    train_df = examples_df.filter(F.col("plan_name").isin(plans_with_both_classes))
    medians = exact_medians(train_df, by="plan_name", skip_incomplete=True)
    training_sets = {
        plan: TrainingSet(fill_values, [plan])
        for plan, fill_values in medians.groups.items()
    }
    models = (
        _fit_per_training_set(train_df, training_sets, by="plan_name")
        if training_sets
        else {}
    )
    records = [
        (plan, term, coefficient, sum(label_counts[plan]))
        for plan, model in models.items()
        for term, coefficient in model.coefficients.items()
    ]
    return create_local_dataframe(
        spark,
        records,
        "plan_name string, term string, coefficient double, n_rows bigint",
    )


def logistic_with_interactions(
    spark: SparkSession, data_dir: str, interacting: Sequence[str] = CUSTOMER_FEATURES
) -> DataFrame:
    """Fit a model with added squares and pairwise interactions of the customer features; return its coefficients."""
    imputed_df = impute_medians(get_training_examples(load_examples(spark, data_dir)))
    interaction_terms = {
        f"{a}*{b}": F.expr(f"{a} * {b}")
        for a, b in combinations_with_replacement(interacting, 2)
    }
    train_df = (
        fit_scaler(imputed_df).transform(imputed_df).withColumns(interaction_terms)
    )
    model = fit_model(train_df, dict.fromkeys((*FEATURES, *interaction_terms), 0.0))
    return create_local_dataframe(
        spark, model.coefficients.items(), "term string, coefficient double"
    )


def _replicate_rows(df: DataFrame, name: str, values: Sequence) -> DataFrame:
    return df.withColumn(name, F.explode(F.lit(list(values))))


def _fit_per_training_set(
    df: DataFrame, training_sets: Mapping[Hashable, TrainingSet], by: str | None = None
) -> dict[Hashable, ChurnModel]:
    return {
        name: model for (name, _), model in fit_models(df, training_sets, by=by).items()
    }
