"""Check that window results do not depend on slice boundaries and that hot keys are split across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnspark.operators import slices
from churnspark.operators.lookups import BROADCAST_ROWS_SETTING, join_lookup
from churnspark.operators.slices import (
    get_top_n_per_group,
    get_lag_column_names,
    with_global_row_number,
    with_lag_values,
    with_running_totals,
)
from tests.support import assert_same_rows, physical_plan

N_ROWS = 30_000
SORT_COLUMNS = ["day", "score", "serial"]


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data with half the rows in one group, mostly on one day. Sort keys include nulls, NaN and ties."""
    return spark.range(N_ROWS).selectExpr(
        "CASE WHEN id < 15000 THEN 'hot \"\\\\ 🙂' WHEN id < 18000 THEN '' ELSE 'g' || (id DIV 7) END AS grp",
        "CASE pmod(id, 9) WHEN 0 THEN NULL WHEN 1 THEN DATE'1500-02-28' ELSE DATE'2025-12-31' END AS day",
        "element_at(array(NULL, double('NaN'), -0.0D, 0.0D, 0.1D + 0.2D), CAST(pmod(id, 5) + 1 AS INT)) AS score",
        "xxhash64(id) AS serial",
        "IF(pmod(id, 11) = 0, NULL, id) AS value",
    )


def largest_task_share(df, *required_columns):
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = (
        df.select(F.spark_partition_id().alias("task"), *required_columns)
        .toArrow()["task"]
        .to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("depth", [1, 3, 20])
def test_lag_values_match_native_window(rows, depth):
    window = Window.partitionBy("grp").orderBy(*SORT_COLUMNS)
    lag_columns = get_lag_column_names("value", depth)
    expected = rows.withColumns(
        {
            name: F.lag("value", depth - i).over(window)
            for i, name in enumerate(lag_columns)
        }
    )
    result = with_lag_values(rows, ["value"], depth, by="grp", order=SORT_COLUMNS)
    assert_same_rows(result.drop("score").toArrow(), expected.drop("score").toArrow())


def test_lag_values_are_correct_with_minimal_slice_overlap(rows, monkeypatch):
    """Sampling every row shrinks each slice overlap to exactly the rows that the lag requires."""
    monkeypatch.setattr(slices, "slice_count", lambda n_rows: n_rows)
    subset_df = rows.where("value < 900")
    max_lag_column = get_lag_column_names("value", 3)[0]
    expected = subset_df.select(
        "serial",
        F.lag("value", 3)
        .over(Window.partitionBy("grp").orderBy(*SORT_COLUMNS))
        .alias(max_lag_column),
    )
    result = with_lag_values(subset_df, ["value"], 3, by="grp", order=SORT_COLUMNS)
    assert_same_rows(
        result.select("serial", max_lag_column).toArrow(), expected.toArrow()
    )


def test_long_string_sort_keys_preserve_order_without_bloating_plan(spark):
    # The remarks differ in their prefix, differ only after 15,000 characters, or are identical.
    remark_expr = "concat(repeat(id % 700, id % 2), repeat('x', IF(id % 7 = 0, id % 100, 15000)), id % 300) AS remark"
    df = spark.range(3000).selectExpr("'hot' AS grp", remark_expr, "id")
    order = ["remark", "id"]
    max_lag_column = get_lag_column_names("id", 3)[0]
    expected = df.select(
        "id",
        F.lag("id", 3)
        .over(Window.partitionBy("grp").orderBy(*order))
        .alias(max_lag_column),
    )
    result = with_lag_values(df, ["id"], 3, by="grp", order=order).select(
        "id", max_lag_column
    )
    assert_same_rows(result.toArrow(), expected.toArrow())
    assert (
        0
        < sum(
            map(len, slices._find_slice_boundaries(df, "grp", order, overlap=3).marks)
        )
        < 3000
    )


@pytest.mark.parametrize("by", ["grp", None])
def test_running_totals_match_native_window(rows, by):
    window = Window.partitionBy(*([by] if by else [])).orderBy(*SORT_COLUMNS)
    increment = F.coalesce("value", F.lit(0))
    expected = rows.withColumn("total", F.sum(increment).over(window))
    result = with_running_totals(rows, {"total": increment}, order=SORT_COLUMNS, by=by)
    assert_same_rows(result.drop("score").toArrow(), expected.drop("score").toArrow())


@pytest.mark.parametrize("n_rows", [0, 1, 700, 5000])
@pytest.mark.parametrize("uncut_rows", ["0", "1000"])
def test_global_row_numbers_are_consecutive_from_one(
    spark, set_conf, n_rows, uncut_rows
):
    set_conf(slices.UNSLICED_ROWS_SETTING, uncut_rows)
    numbered_df = with_global_row_number(spark.range(n_rows), [-F.col("id")])
    assert sorted(map(tuple, numbered_df.collect())) == [
        (value, n_rows - value) for value in range(n_rows)
    ]


def test_hot_key_is_split_across_tasks(rows, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lagged_df = with_lag_values(rows, ["value"], 1, by="grp", order=SORT_COLUMNS)
    totals_df = with_running_totals(
        rows, {"total": F.lit(1)}, order=SORT_COLUMNS, by="grp"
    )
    assert largest_task_share(lagged_df, *get_lag_column_names("value", 1)) < 0.25
    assert largest_task_share(totals_df, "total") < 0.25


def test_large_lookup_join_avoids_partition_skew(rows, set_conf):
    set_conf(BROADCAST_ROWS_SETTING, "100")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lookup_df = rows.where("grp NOT LIKE '%3'").groupBy("grp").count()
    joined_df = join_lookup(rows.drop("score"), lookup_df, ["grp"], spread_by="serial")
    assert_same_rows(
        joined_df.toArrow(), rows.drop("score").join(lookup_df, "grp", "left").toArrow()
    )
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert largest_task_share(joined_df, "count") < 0.25


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = physical_plan(get_top_n_per_group(rows, 3, by=["grp"], order=SORT_COLUMNS))
    assert "3, Partial" in plan.partition("Exchange")[2]
