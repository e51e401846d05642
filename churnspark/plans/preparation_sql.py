"""DuckDB reference queries for the imputation, scaling and class rebalancing jobs."""

from churnspark.plans.common_sql import (
    EXAMPLES,
    SPLIT_EXAMPLES,
    TRAINING_EXAMPLES,
    render_for_each,
    unpivot_features_sql,
    impute_medians_sql,
)

FEATURE_MEDIANS = f"""
SELECT split, feature, median(value) AS median_value, count(value) AS n_present,
    count(*) - count(value) AS n_missing
FROM ({unpivot_features_sql(SPLIT_EXAMPLES)}) GROUP BY ALL
"""

_WITH_NULL_COUNT = f"SELECT *, {render_for_each('({f} IS NULL)::INT', separator=' + ')} AS n_filled FROM ({EXAMPLES})"

IMPUTED_FEATURES = (
    f"SELECT * EXCLUDE (churn) FROM ({impute_medians_sql(_WITH_NULL_COUNT)})"
)

SCALER_STATS = f"""
SELECT feature, list_position([{render_for_each("'{f}'")}], feature) AS feature_position, favg(value) AS feature_mean,
    CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS feature_scale
FROM ({unpivot_features_sql(impute_medians_sql(TRAINING_EXAMPLES))}) GROUP BY feature
"""

STANDARDIZED_FEATURES = f"""
SELECT example_id, split,
    {render_for_each("any_value((value - feature_mean) / feature_scale) FILTER (feature = '{f}') AS {f}")}, churn
FROM ({unpivot_features_sql(impute_medians_sql(SPLIT_EXAMPLES, by="split"))}) JOIN ({SCALER_STATS}) USING (feature)
GROUP BY ALL
"""

CLASS_WEIGHTS = f"""
WITH labels AS (SELECT churn, count(*) AS n_rows FROM ({TRAINING_EXAMPLES}) GROUP BY ALL),
resampled AS (
    SELECT *, n_rows + CASE WHEN row_number() OVER (ORDER BY n_rows, churn DESC) = 1
        THEN greatest(floor(0.7::DOUBLE * max(n_rows) OVER () - n_rows), 0)::BIGINT ELSE 0 END AS n_resampled
    FROM labels
)
SELECT churn, n_rows, sum(n_rows) OVER () / (2 * n_rows) AS class_weight,
    n_resampled, sum(n_resampled) OVER () / (2 * n_resampled) AS resampled_weight
FROM resampled
"""

MINORITY_NEIGHBOURS = f"""
WITH train AS ({impute_medians_sql(TRAINING_EXAMPLES)}),
minority AS (
    SELECT * FROM train
    WHERE churn = (SELECT (count(*) FILTER (churn = 1) <= count(*) FILTER (churn = 0))::INT FROM train)
),
pairs AS (
    SELECT a.example_id, b.example_id AS neighbour_id,
        sqrt({render_for_each("(a.{f} - b.{f}) * (a.{f} - b.{f})", separator=" + ")}) AS distance
    FROM minority a JOIN minority b ON a.example_id <> b.example_id
)
SELECT example_id,
    (row_number() OVER (PARTITION BY example_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
    neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
"""
