"""Tests for features, train/test splits and forecast rows, using a small panel with hand-computed results."""

from datetime import date

import pytest

from churnspark.model import FeatureOptions
from churnspark.operators import splits
from churnspark.operators.features import panel_features
from churnspark.operators.forecast import future_features
from churnspark.operators.spend import with_spend_trend
from churnspark.schema import TABLE_SCHEMAS, to_ddl
from churnspark.sources.tables import load_panel, load_table
from churnspark.workspace import create_local_dataframe
from tests.support import assert_same_rows, physical_plan

# Inputs: customer, month of 2023, amount and label. Expected: amount lag, mean and slope, and the split.
CUSTOMER_HISTORIES = [
    ("A", 5, 10.0, 0, None, None, None, "train"),
    ("A", 6, 20.0, 0, 10, 10, None, "train"),
    ("A", 7, 60.0, 0, 20, 15, None, "train"),
    ("A", 8, float("nan"), 0, 60, 30, 25, "train"),
    ("A", 9, 50.0, 0, None, 40, None, "test"),
    ("A", 10, 70.0, 0, 50, 55, None, "test"),
    ("A", 11, 30.0, 0, 70, 60, None, "test"),
    ("A", 12, 0.0, 0, 30, 50, -10, "test"),
    ("B", 1, 100.0, 0, None, None, None, "train"),
    ("B", 2, 200.0, 1, 100, 100, None, "train"),
    ("B", 3, 300.0, 1, 200, 150, None, None),
    ("C", 2, 5.0, 1, None, None, None, "test"),
    ("C", 10, 15.0, 0, 5, 5, None, "test"),
    ("D", 12, 40.0, 1, None, None, None, "test"),
    ("E", 3, 8.0, None, None, None, None, None),
]
AMOUNT_TREND_COLUMNS = (
    "transaction_amount_lag_1m",
    "transaction_amount_mean_prev_3m",
    "transaction_amount_slope_3m",
)


def make_panel_df(spark, rows):
    issuing_date = date(2023, 1, 31)
    records = [
        (row_id, customer, day, amount, "Basic", churn, issuing_date)
        for row_id, (customer, day, amount, churn) in enumerate(rows)
    ]
    return create_local_dataframe(
        spark, records, to_ddl(TABLE_SCHEMAS["customer_months"])
    )


def make_price_index_df(spark, levels):
    records = [("S", year, code, "", level) for year, code, level in levels]
    return create_local_dataframe(spark, records, to_ddl(TABLE_SCHEMAS["price_index"]))


def collect_by_row_id(df, *columns):
    return [row[1:] for row in sorted(df.select("row_id", *columns).collect())]


@pytest.fixture(scope="module")
def panel(spark):
    return make_panel_df(
        spark,
        [
            (customer, date(2023, month, 1), amount, churn)
            for customer, month, amount, churn, *_ in CUSTOMER_HISTORIES
        ],
    )


@pytest.fixture(scope="module")
def index(spark):
    return make_price_index_df(
        spark, [(2023, "M01", 101.0), (2023, "M02", 102.0), (2023, "M13", 999.0)]
    )


def test_trends_use_only_preceding_rows_of_same_customer(panel, index):
    assert collect_by_row_id(panel_features(panel, index), *AMOUNT_TREND_COLUMNS) == [
        row[4:7] for row in CUSTOMER_HISTORIES
    ]


def test_trends_match_known_values(spark, index):
    # Four months of one customer's spend, with the expected mean and slope for months three to five.
    amounts = [
        262.772332329041,
        17.1997604409274,
        19.4705391496245,
        251.503646379249,
        None,
    ]
    means = [139.98604638498426, 99.81421063986436, 96.0579819899337]
    slopes = [None, -121.65089658970824, 117.15194296916079]
    df = make_panel_df(
        spark,
        [
            ("A", date(2023, month, 1), amount, 0)
            for month, amount in enumerate(amounts, 1)
        ],
    )
    actual = collect_by_row_id(panel_features(df, index), *AMOUNT_TREND_COLUMNS)[2:]
    assert actual == [
        pytest.approx(trends, abs=1e-9) for trends in zip(amounts[1:], means, slopes)
    ]


def test_slope_min_values_allows_two_value_slope(panel, index):
    slopes = collect_by_row_id(
        panel_features(panel, index, FeatureOptions(slope_min_values=2)),
        AMOUNT_TREND_COLUMNS[2],
    )
    assert [slope for (slope,) in slopes[:8]] == [None, None, 10, 25, 40, -5, 20, -10]


@pytest.mark.parametrize(("n_rows", "min_values"), [(0, 2), (3, 1), (3, 4)])
def test_rejects_invalid_trend_window(panel, n_rows, min_values):
    with pytest.raises(ValueError, match="slope"):
        with_spend_trend(panel, n_rows, min_values)


def test_tenure_ignores_day_of_month_and_cpi_lookup_ignores_year(spark, index):
    obs_dates = [date(2023, 2, 1), date(2022, 12, 31), date(2025, 1, 1)]
    features = panel_features(
        make_panel_df(spark, [("A", day, 1.0, 0) for day in obs_dates]), index
    )
    assert collect_by_row_id(features, "months_since_issuing", "cpi") == [
        (1, 102.0),
        (-1, None),
        (24, 101.0),
    ]


def test_multi_year_price_index_requires_match_year(spark):
    df = make_panel_df(
        spark, [("A", date(year, 1, 9), 1.0, 0) for year in (2021, 2022, 2023, 2024)]
    )
    multi_year_index = make_price_index_df(
        spark, [(2022, "M01", 90.0), (2023, "M01", 101.0)]
    )
    with pytest.raises(ValueError, match="match the year"):
        panel_features(df, multi_year_index)
    features = panel_features(df, multi_year_index, FeatureOptions(match_year=True))
    assert collect_by_row_id(features, "cpi") == [(None,), (90.0,), (101.0,), (None,)]


def test_early_churn_is_in_test_split_when_customer_returns_after_cutoff(panel):
    def collect_splits(cutoff_month):
        split_df = splits.split_by_month(splits.keep_first_churn(panel), cutoff_month)
        return dict(split_df.select("row_id", "split").collect())

    assert collect_splits(9) == {
        row_id: row[7] for row_id, row in enumerate(CUSTOMER_HISTORIES) if row[7]
    }
    assert {
        row_id for row_id, split in collect_splits(11).items() if split == "test"
    } == {6, 7, 13}


@pytest.mark.parametrize(
    ("recompute", "first_step"),
    [
        (False, [(30, 50, -10), (None, None, None)]),
        (True, [(0, 100 / 3, -35), (40, 40, None)]),
    ],
)
def test_future_trends(panel, index, recompute, first_step):
    future_df = future_features(panel, index, recompute_first_step=recompute)
    rows = (
        future_df.select("horizon", "customer_id", *AMOUNT_TREND_COLUMNS)
        .orderBy("horizon", "customer_id")
        .collect()
    )
    assert [row[:2] for row in rows] == [(1, "A"), (1, "D"), (2, "A"), (2, "D")]
    assert [row[2:] for row in rows] == [*first_step, (0, 10, -15), (40, 40, None)]


def test_future_dates_stay_clamped_after_february_and_cpi_is_carried_forward(
    spark, index
):
    future_df = future_features(
        make_panel_df(spark, [("A", date(2023, 1, 31), 1.0, 0)]), index, months_ahead=3
    )
    assert collect_by_row_id(
        future_df, "obs_date", "obs_month", "months_since_issuing", "cpi"
    ) == [
        (date(2023, 2, 28), 2, 1, 101.0),
        (date(2023, 3, 28), 3, 2, 101.0),
        (date(2023, 4, 28), 4, 3, 101.0),
    ]


def test_all_forecast_horizons_share_one_shuffle(panel, index):
    assert (
        physical_plan(future_features(panel, index, months_ahead=36)).count("Exchange")
        == 1
    )
    with pytest.raises(ValueError, match="months_ahead"):
        future_features(panel, index, months_ahead=0)


def test_features_use_one_shuffle_and_do_not_depend_on_partitioning(spark, odd_dir):
    df = load_panel(spark, odd_dir)
    price_index = load_table(spark, odd_dir, "price_index")
    result = panel_features(df, price_index)
    plan = physical_plan(result)
    assert (plan.count("Exchange"), plan.count("Window ")) == (1, 1)
    assert "Python" not in plan and "Join" not in plan
    assert_same_rows(
        panel_features(df.repartition(5, "remark"), price_index).toArrow(),
        result.toArrow(),
    )
