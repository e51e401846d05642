"""Test nearest-neighbour search against brute force, and the class counts used for SMOTE oversampling."""

import numpy as np
import pandas as pd
import pytest
from churnspark.operators.balance import LabelCounts
from churnspark.plans import preparation
from churnspark.workspace import create_local_dataframe
from tests.support import (
    brute_force_neighbours,
    impute_medians,
    read_examples,
    to_pandas,
)

RNG = np.random.default_rng(3)
POINT_CLOUDS = {
    "spread in 13 dimensions": RNG.normal(size=(1200, 13)),
    "grid full of ties": RNG.integers(0, 9, size=(1500, 3)).astype(float),
    "copies and outliers": np.vstack(
        [np.ones((600, 2)), RNG.standard_cauchy((900, 2)) ** 3, np.zeros((6, 2))]
    ),
    "fewer points than neighbours": RNG.normal(size=(4, 2)),
    "one point": np.ones((1, 2)),
    "no points": np.ones((0, 2)),
}


def to_neighbour_lists(pairs, id_column="id"):
    ranked = pairs.sort_values([id_column, "neighbour_rank"])
    assert (ranked.neighbour_rank == ranked.groupby(id_column).cumcount() + 1).all()
    return {
        point_id: list(zip(rows.distance, rows.neighbour_id))
        for point_id, rows in ranked.groupby(id_column)
    }


def make_vector_df(spark, vectors):
    return create_local_dataframe(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )


def read_minority_and_train(data_dir):
    train = read_examples(data_dir).query("obs_month < 9")
    return impute_medians(train)[train.churn == 1], train


def test_exact_and_approximate_minority_neighbours_against_brute_force(
    spark, large_dir
):
    minority, _ = read_minority_and_train(large_dir)
    expected = brute_force_neighbours(minority.index.to_numpy(), minority.to_numpy(), 5)
    assert (
        to_neighbour_lists(
            to_pandas(preparation.minority_neighbours(spark, large_dir)), "example_id"
        )
        == expected
    )

    approx_pairs = to_pandas(preparation.approx_minority_neighbours(spark, large_dir))
    approx_by_id = to_neighbour_lists(approx_pairs, "example_id")
    assert approx_by_id.keys() == expected.keys()
    assert all(
        neighbours == sorted(set(neighbours)) and len(neighbours) == 5
        for neighbours in approx_by_id.values()
    )
    deltas = (
        minority.loc[approx_pairs.example_id].to_numpy()
        - minority.loc[approx_pairs.neighbour_id].to_numpy()
    )
    np.testing.assert_allclose(
        approx_pairs.distance, np.linalg.norm(deltas, axis=1), rtol=1e-12
    )
    assert (
        approx_pairs.distance
        <= approx_pairs.example_id.map(lambda point_id: expected[point_id][-1][0])
    ).mean() > 0.97


def test_label_counts():
    assert LabelCounts(5, 5).minority == 1
    assert LabelCounts(5, 5).oversampled() == (5, 5)
    assert LabelCounts(3, 100).oversampled() == (70, 100)
    # In double precision, 0.7 * 90 is just under 63.
    assert LabelCounts(90, 3).shortfall() == 59
    with pytest.raises(ValueError, match="churn 1"):
        LabelCounts(5, 0).balanced_weights()
