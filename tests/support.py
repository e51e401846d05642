"""Helpers for comparing Spark results with DuckDB, and in-memory reference implementations of the numerical jobs."""

import io
import math
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from churnspark.model import ChurnModel
from churnspark.schema import FEATURES
from churnspark.sources.progress import CommitLog


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same schema and rows as the query result, ignoring row order."""
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and floating-point rounding error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"\n{actual.column_names}\n{got}\nis not\n{wanted}"


def to_pandas(df: DataFrame, index: str | list[str] | None = None) -> pd.DataFrame:
    """Collect a DataFrame to pandas, optionally indexed and sorted by the unique key ``index``."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index, verify_integrity=True).sort_index() if index else pdf


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def read_csv_folder(table_dir: Path) -> pd.DataFrame:
    """Read a directory of CSV files with pandas, as an external consumer would."""
    return pd.concat(
        pd.read_csv(path, lineterminator="\n") for path in table_dir.glob("*.csv")
    )


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_: object, **__: object) -> None:
    raise Stopped("stopped on purpose")


@contextmanager
def stopping_at_record(number: int, recorded: bool = False) -> Iterator[None]:
    """Fail the enclosed job at its ``number``-th commit: just after the write if ``recorded``, else just before."""
    original_record = CommitLog.record
    call_counter = count(1)

    def record_or_fail(commit_log: CommitLog, **metadata: object) -> None:
        should_fail = next(call_counter) == number
        if recorded or not should_fail:
            original_record(commit_log, **metadata)
        if should_fail:
            stop()

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (Stopped, StreamingQueryException), match="on purpose"
    ):
        patch.setattr(CommitLog, "record", record_or_fail)
        yield


def read_examples(data_dir: str | Path) -> pd.DataFrame:
    """Read the labelled rows of the feature matrix, indexed by ``example_id``."""
    pdf = (
        pd.read_parquet(f"{data_dir}/feature_matrix.parquet")
        .set_index("example_id")
        .sort_index()
    )
    return pdf[pdf.churn.isin([0, 1])].astype(float)


def impute_medians(
    pdf: pd.DataFrame, reference_pdf: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Return the 13 features, imputing missing values with the medians of ``reference_pdf`` (default: ``pdf``)."""
    return pdf[list(FEATURES)].fillna(
        (pdf if reference_pdf is None else reference_pdf)[list(FEATURES)].median()
    )


def reference_margins(model: ChurnModel, pdf: pd.DataFrame) -> pd.Series:
    """Compute each row's log-odds, imputing missing values with the model's training medians."""
    return model.intercept + sum(
        coefficient * (pdf[name].fillna(median) - mean) / scale
        for name, median, mean, scale, coefficient, _ in model.terms
    )


class ReferenceLogisticFit:
    """L2-regularized logistic regression, fitted in memory on standardized features."""

    def __init__(
        self,
        features: pd.DataFrame,
        labels: pd.Series,
        c: float = 1.0,
        balanced: bool = True,
    ) -> None:
        is_constant = features.min() == features.max()
        self.means = features.mean().mask(is_constant, features.min())
        self.scales = features.std(ddof=0).mask(is_constant, 1.0)
        self.design = self._design(features)
        self.labels = labels.to_numpy(float)
        class_freqs = np.where(
            self.labels == 1, self.labels.mean(), 1 - self.labels.mean()
        )
        self.weights = (
            c / (2 * class_freqs) if balanced else np.full(len(class_freqs), c)
        )
        self.penalized = np.r_[0.0, np.ones(features.shape[1])]
        coefs = np.zeros(len(self.penalized))
        for _ in range(60):
            probs = (1 + np.tanh(self.design @ coefs / 2)) / 2
            gradient = (
                self.design.T @ (self.weights * (probs - self.labels))
                + self.penalized * coefs
            )
            hessian = (
                self.design.T * self.weights * probs * (1 - probs)
            ) @ self.design + np.diag(self.penalized)
            step = np.linalg.solve(hessian, gradient)
            coefs = min(
                (coefs - step / 2**halvings for halvings in range(8)),
                key=self.objective,
            )
        self.coefficients = pd.Series(coefs, ["intercept", *features.columns])

    def objective(self, coefs: np.ndarray) -> float:
        margins = self.design @ coefs
        return self.penalized @ coefs**2 / 2 + self.weights @ (
            np.logaddexp(0, margins) - self.labels * margins
        )

    def margins(self, features: pd.DataFrame) -> np.ndarray:
        return self._design(features) @ self.coefficients.to_numpy()

    def _design(self, features: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [np.ones(len(features)), (features - self.means) / self.scales]
        )


def pairwise_auc(margins: np.ndarray | pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    margins = np.asarray(margins)
    labels = np.asarray(labels)
    return (np.sign(margins[labels == 1, None] - margins[labels == 0]).mean() + 1) / 2


def reference_balanced_loss(
    margins: np.ndarray | pd.Series, labels: pd.Series
) -> float:
    """Compute the mean log loss of each class and return their average."""
    margins = np.asarray(margins)
    labels = np.asarray(labels)
    return (
        np.logaddexp(0, -margins[labels == 1]).mean()
        + np.logaddexp(0, margins[labels == 0]).mean()
    ) / 2


def brute_force_neighbours(
    ids: np.ndarray, points: np.ndarray, k: int
) -> dict[int, list[tuple[float, int]]]:
    """Return each point's ``k`` nearest neighbours as (distance, id), computed from all pairwise distances."""
    neighbours = {}
    for query_id, point in zip(ids.tolist(), points):
        distances = np.sqrt(sum(diffs**2 for diffs in (points - point).T))
        nearest = [
            i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
        ][:k]
        neighbours[query_id] = list(
            zip(distances[nearest].tolist(), ids[nearest].tolist())
        )
    return neighbours


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_key = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_key, [
            -math.inf if value is None else round(value, 6)
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
