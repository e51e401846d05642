"""DuckDB reference queries for the feature profiling reports."""

from churnspark.plans.common_sql import EXAMPLES, render_for_each, unpivot_features_sql

# The all-null placeholder row is not counted; it ensures every pair appears even when the table is empty.
FEATURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT example_id, unnest(range(14)) AS place, unnest([{render_for_each("'{f}'")}, 'churn']) AS name,
        unnest([{render_for_each("{f}")}, churn]) AS value
    FROM (SELECT * FROM ({EXAMPLES}) WHERE churn IN (0, 1) UNION ALL BY NAME SELECT NULL AS example_id)
),
pairs AS (
    SELECT a.name AS column_a, b.name AS column_b,
        if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b ON a.example_id IS NOT DISTINCT FROM b.example_id AND a.place < b.place
)
SELECT column_a, column_b, count(x) AS n_rows,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
"""

_WITH_RECENT_FLAG = (
    f"SELECT *, obs_month >= 9 AS recent FROM ({EXAMPLES}) WHERE obs_month IS NOT NULL"
)

FEATURE_DRIFT = f"""
WITH cells AS ({unpivot_features_sql(_WITH_RECENT_FLAG)}),
baseline AS (
    SELECT feature, list(value ORDER BY value) AS sorted FROM cells
    WHERE NOT recent AND value IS NOT NULL GROUP BY ALL
),
deciles AS (SELECT feature, [sorted[(len(sorted) * k + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM baseline),
bins AS (
    SELECT feature, if(value IS NULL, 10, coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)) AS bin,
        count(*) FILTER (NOT recent) AS n_baseline, count(*) FILTER (recent) AS n_recent
    FROM cells LEFT JOIN deciles USING (feature) GROUP BY ALL
),
shares AS (
    SELECT feature, bin, n_baseline / nullif(sum(n_baseline) OVER (PARTITION BY feature), 0) AS baseline_share,
        n_recent / nullif(sum(n_recent) OVER (PARTITION BY feature), 0) AS recent_share,
        greatest(baseline_share, 0.0001) AS p, greatest(recent_share, 0.0001) AS q
    FROM bins
)
SELECT feature, sum((q - p) * ln(q / p)) AS stability_index,
    coalesce(sum(baseline_share) FILTER (bin = 10), 0) AS baseline_missing,
    coalesce(sum(recent_share) FILTER (bin = 10), 0) AS recent_missing
FROM shares WHERE baseline_share IS NOT NULL AND recent_share IS NOT NULL GROUP BY ALL
"""
