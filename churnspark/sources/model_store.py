"""Save and load model artifacts shared between jobs.

A logistic model's folder holds three human-readable JSON files: ``features.json`` with the ordered feature list,
``scaler.json`` with medians, means and scales, and ``model.json`` with the weights. ``model.json`` is written
last and includes a fingerprint of all three, so a partial save or a mix of two saves fails to load.

Spark's writer cannot set file names, so a bulk export writes each document to ``export=<time>/file=<name>``
inside its model's folder. Exports never delete files; the most recent save or export takes precedence.
"""

import hashlib
import json
import time
from dataclasses import asdict
from itertools import groupby
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.functions.scores import CLASSIFICATION_METRICS
from churnspark.model import ChurnModel, FeatureOptions, Term
from churnspark.operators.scaling import Scaler
from churnspark.schema import ACTIVE_MODEL_NAME, to_ddl
from churnspark.sources import files
from churnspark.sources.tables import load_table
from churnspark.workspace import collect_bounded, create_local_dataframe

FEATURES_FILE = "features.json"
SCALER_FILE = "scaler.json"
MODEL_FILE = "model.json"
METRICS_FILE = "metrics.json"
MAX_MODEL_ROWS = 100_000

_SCALER_KEYS = ("features", "feature_means", "feature_scales")
_EXPORT_KEYS = ("model", "export", "file")


def save_model(spark: SparkSession, model: ChurnModel, folder: str) -> None:
    """Write a model's three JSON files, overwriting any previous save."""
    features, medians, means, scales, coefficients, background_means = map(
        list, zip(*model.terms)
    )
    scaler = {
        "features": features,
        "train_medians": medians,
        "feature_means": means,
        "feature_scales": scales,
    }
    weights = {
        "coefficients": coefficients,
        "background_means": background_means,
        "intercept": model.intercept,
        "feature_options": asdict(model.feature_options),
    }
    files.write_json(spark, f"{folder}/{FEATURES_FILE}", features)
    files.write_json(spark, f"{folder}/{SCALER_FILE}", scaler)
    fingerprint = _compute_fingerprint(features, scaler, weights)
    files.write_json(
        spark, f"{folder}/{MODEL_FILE}", weights | {"fingerprint": fingerprint}
    )


def load_model(spark: SparkSession, folder: str) -> ChurnModel:
    """Load a model exactly as it was saved. Fails if a file is missing or the fingerprint does not match."""
    features, scaler, weights = (
        read_model_file(spark, folder, name)
        for name in (FEATURES_FILE, SCALER_FILE, MODEL_FILE)
    )
    if not _fingerprint_matches(features, scaler, weights):
        raise ValueError(f"The model, scaler and feature list in {folder} do not match")
    terms = zip(
        features,
        scaler["train_medians"],
        scaler["feature_means"],
        scaler["feature_scales"],
        weights["coefficients"],
        weights["background_means"],
    )
    options = FeatureOptions(**weights["feature_options"])
    return ChurnModel(
        tuple(Term(*term) for term in terms), weights["intercept"], options
    )


def export_models(models_df: DataFrame, root: str) -> str:
    """Write each row from ``group_terms_by_model`` to ``root/model=<name>`` with Spark, and return the export ID."""

    @F.pandas_udf("string")
    def fingerprint_udf(
        features: pd.Series, scaler: pd.Series, weights: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _compute_fingerprint(*map(json.loads, docs))
                for docs in zip(features, scaler, weights)
            ]
        )

    def get_term_arrays(*fields: str) -> list[Column]:
        return [F.col(f"terms.{field}").alias(f"{field}s") for field in fields]

    options = F.struct(
        *[F.lit(value).alias(name) for name, value in asdict(FeatureOptions()).items()]
    )
    weights = F.struct(
        *get_term_arrays("coefficient", "background_mean"),
        "intercept",
        options.alias("feature_options"),
    )
    features = F.to_json("terms.feature")
    scaler = F.to_json(
        F.struct(
            *get_term_arrays("feature", "train_median", "feature_mean", "feature_scale")
        )
    )
    model_json = F.to_json(
        weights.withField(
            "fingerprint", fingerprint_udf(features, scaler, F.to_json(weights))
        )
    )
    documents = F.create_map(
        F.lit(FEATURES_FILE),
        features,
        F.lit(SCALER_FILE),
        scaler,
        F.lit(MODEL_FILE),
        model_json,
    )
    export_id = str(time.time_ns())
    export_df = models_df.select(
        F.url_encode("model_name"), F.lit(export_id), F.explode(documents)
    ).toDF(*_EXPORT_KEYS, "value")
    export_df.write.mode("append").partitionBy(*_EXPORT_KEYS).text(
        root, compression="none"
    )
    return export_id


def read_exported_models(spark: SparkSession, root: str, export_id: str) -> DataFrame:
    """Read an export as one row per model, with its ``model_name``, parameter arrays and intercept.

    The read fails if a model is missing a file or its fingerprint does not match.
    """

    @F.pandas_udf("boolean")
    def fingerprint_matches_udf(
        features: pd.Series, scaler: pd.Series, weights: pd.Series
    ) -> pd.Series:
        models = zip(features, scaler, weights)
        return pd.Series(
            [
                pd.notna([*docs]).all() and _fingerprint_matches(*map(json.loads, docs))
                for docs in models
            ],
            dtype=bool,
        )

    def to_array_ddl(*names: str) -> str:
        return ", ".join(f"{name} array<double>" for name in names)

    file_by_column = {
        "features": FEATURES_FILE,
        "scaler": SCALER_FILE,
        "weights": MODEL_FILE,
    }
    documents_df = (
        spark.read.schema(to_ddl(dict.fromkeys(["value", *_EXPORT_KEYS], "string")))
        .option("basePath", root)
        .text(f"{root}/model=*/export={export_id}")
        .groupBy(F.url_decode(F.coalesce("model", F.lit(""))).alias("model_name"))
        .agg(
            *[
                F.max(F.when(F.col("file") == name, F.col("value"))).alias(column)
                for column, name in file_by_column.items()
            ]
        )
    )
    error_message = F.format_string(
        "The model, scaler and feature list of %s do not match", "model_name"
    )
    return (
        documents_df.where(
            F.when(fingerprint_matches_udf(*file_by_column), True).otherwise(
                F.raise_error(error_message)
            )
        )
        .select(
            "model_name",
            F.from_json("features", "array<string>").alias("features"),
            F.from_json(
                "scaler",
                to_array_ddl("train_medians", "feature_means", "feature_scales"),
            ).alias("s"),
            F.from_json(
                "weights",
                to_array_ddl("coefficients", "background_means") + ", intercept double",
            ).alias("w"),
        )
        .select("model_name", "features", "s.*", "w.*")
    )


def save_scaler(spark: SparkSession, scaler: Scaler, folder: str) -> None:
    """Save a standalone scaler, overwriting any existing one."""
    files.write_json(spark, f"{folder}/{SCALER_FILE}", dict(zip(_SCALER_KEYS, scaler)))


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    """Load a scaler that was saved standalone or with a model."""
    params = read_model_file(spark, folder, SCALER_FILE)
    return Scaler(*(tuple(params[key]) for key in _SCALER_KEYS))


def find_model_file(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return the path of the latest saved or exported JSON file ``name`` in a model folder, or ``None``."""
    exports = [
        entry
        for entry in files.list_names(spark, folder)
        if entry.startswith("export=")
    ]
    partition_dirs = [f"{folder}/{export}/file={name}" for export in exports[-1:]]
    paths = [
        f"{directory}/{part_file}"
        for directory in partition_dirs
        for part_file in files.list_names(spark, directory)
    ]
    if files.exists(spark, f"{folder}/{name}"):
        paths.append(f"{folder}/{name}")
    return max(
        paths, key=lambda path: files.get_modification_time(spark, path), default=None
    )


def read_model_file(spark: SparkSession, folder: str, name: str) -> Any:
    """Read the latest version of a JSON file from a model folder."""
    path = find_model_file(spark, folder, name)
    if path is None:
        raise FileNotFoundError(f"The model folder {folder} lacks {name}")
    return files.read_json(spark, path)


def save_metrics(report_df: DataFrame, folder: str) -> DataFrame:
    """Write the precision, recall and F1 of a one-row classification report, and return the materialized report."""
    (row,) = collect_bounded(report_df, 1, "classification report")
    files.write_json(
        report_df.sparkSession,
        f"{folder}/{METRICS_FILE}",
        {name: row[name] for name in CLASSIFICATION_METRICS},
    )
    return create_local_dataframe(report_df.sparkSession, [row], report_df.schema)


def group_terms_by_model(terms_df: DataFrame) -> DataFrame:
    """Aggregate one row per model and feature into one row per model, with its ordered ``terms`` and ``intercept``."""
    sorted_terms = F.sort_array(
        F.collect_set(
            F.struct("feature_position", F.struct(*Term._fields).alias("term"))
        )
    )
    return terms_df.groupBy("model_name", "intercept").agg(
        sorted_terms["term"].alias("terms")
    )


def collect_models(terms_df: DataFrame) -> dict[str, ChurnModel]:
    """Collect a table with one row per model and feature into models keyed by name."""
    rows = collect_bounded(terms_df, MAX_MODEL_ROWS, "rows of model parameters")
    rows = sorted(set(rows), key=lambda row: (row.model_name, row.feature_position))
    return {
        name: ChurnModel(
            tuple(Term(*(row[field] for field in Term._fields)) for row in model_rows),
            intercept,
        )
        for (name, intercept), model_rows in groupby(
            rows, key=lambda row: (row.model_name, row.intercept)
        )
    }


def load_saved_model(
    spark: SparkSession, data_dir: str, name: str = ACTIVE_MODEL_NAME
) -> ChurnModel:
    """Load a model by name from the ``saved_models`` table in ``data_dir``."""
    models = collect_models(
        load_table(spark, data_dir, "saved_models").where(F.col("model_name") == name)
    )
    if name not in models:
        raise ValueError(f"There is no saved model named {name!r}")
    return models[name]


def _fingerprint_matches(features: list, scaler: dict, weights: dict) -> bool:
    weights_payload = {
        name: value for name, value in weights.items() if name != "fingerprint"
    }
    return weights.get("fingerprint") == _compute_fingerprint(
        features, scaler, weights_payload
    )


def _compute_fingerprint(*documents: Any) -> str:
    return hashlib.sha256(json.dumps(documents, sort_keys=True).encode()).hexdigest()
