"""Batch scoring with logistic regression models. Feature columns are returned unchanged."""

from collections.abc import Hashable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.functions.scores import prediction, probability
from churnspark.functions.sql_text import present
from churnspark.model import ChurnModel, FillValues
from churnspark.schema import require_columns
from churnspark.workspace import create_local_dataframe


def score(
    df: DataFrame, model: ChurnModel, fill_values: FillValues | None = None
) -> DataFrame:
    """Add ``margin``, ``churn_probability`` and ``predicted_churn``.

    Unless ``fill_values`` is given, missing values are imputed with the model's training medians, so that each row
    is scored independently.
    """
    require_columns(df, model.features, "The feature table")
    return _with_predictions(df.withColumn("margin", model.margin(fill_values)))


def score_by_model(
    df: DataFrame, models: Mapping[Hashable, ChurnModel], key_col: str
) -> DataFrame:
    """Score each row with the model identified by ``key_col``. All models must use the same features.

    Model parameters are joined in as data, so the query plan size is independent of the number of models.
    """
    features = next(iter(models.values())).features
    require_columns(df, features, "The feature table")
    records = []
    for name, model in models.items():
        if set(model.features) != set(features):
            raise ValueError(
                f"Model {name} does not use the same features as the others"
            )
        terms = sorted(model.terms, key=lambda term: features.index(term.feature))
        term_params = [
            (
                term.train_median,
                term.feature_mean,
                term.coefficient / term.feature_scale,
            )
            for term in terms
        ]
        records.append((name, model.intercept, *zip(*term_params)))
    params_df = create_local_dataframe(
        df.sparkSession,
        records,
        f"{key_col} {dict(df.dtypes)[key_col]}, _intercept double,"
        " _medians array<double>, _means array<double>, _weights array<double>",
    )
    term_exprs = [
        f"get(_weights, {i}) * (coalesce({present(name)}, get(_medians, {i})) - get(_means, {i}))"
        for i, name in enumerate(features)
    ]
    joined_df = df.join(F.broadcast(params_df), key_col)
    margin_df = joined_df.withColumn(
        "margin", F.expr(f"_intercept + ({' + '.join(term_exprs)})")
    )
    return _with_predictions(margin_df.drop(*params_df.columns[1:]))


def _with_predictions(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"churn_probability": probability(), "predicted_churn": prediction()}
    )
