"""Feature profiling: quantiles, correlations and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.functions.sketches import merge_salt
from churnspark.functions.sql_text import literal, present
from churnspark.operators.quantiles import compute_order_statistics, value_counts
from churnspark.workspace import cached, collect_bounded, create_local_dataframe

# Lower bound on bin proportions, which keeps the population stability index finite for empty bins.
MIN_BIN_SHARE = 0.0001
# This sketch size keeps the rank error below about 0.02%.
QUANTILE_SKETCH_SIZE = 16_384


def estimate_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each column's quantiles in one pass using a KLL sketch.

    Every estimate is an observed value. The sketch is randomized, so results vary between runs within its error bound.
    """
    sketches_sql = ", ".join(
        f"{literal(name)}, kll_sketch_agg_double({present(name)}, {QUANTILE_SKETCH_SIZE})"
        for name in columns
    )
    fractions_sql = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    return (
        df.select("*", merge_salt())
        .groupBy("merge_group")
        .agg(F.expr(f"map({sketches_sql}) AS sketches"))
        .selectExpr("explode(sketches) AS (feature, sketch)")
        .unionByName(
            create_local_dataframe(df.sparkSession, zip(columns), "feature string"),
            allowMissingColumns=True,
        )
        .groupBy("feature")
        .agg(F.expr(f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"))
        .selectExpr(
            "feature",
            "kll_sketch_get_n_double(sketch) AS n_present",
            f"IF(n_present > 0, kll_sketch_get_quantile_double(sketch, array({fractions_sql})), NULL) AS quantiles",
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percent_level")
        )
        .selectExpr(
            "feature",
            "percent_level",
            "n_present",
            "quantiles[place] AS quantile_value",
        )
    )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair in one pass, using pairwise-complete observations."""
    pairs = list(combinations(range(len(columns)), 2))
    pairs_sql = ", ".join(f"struct({a} AS a, {b} AS b)" for a, b in pairs)
    correlation_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations_df = (
        df.selectExpr(f"array({', '.join(map(present, columns))}) AS columns")
        .selectExpr("columns", f"inline(array({pairs_sql}))")
        .selectExpr("a", "b", "columns[a] AS x", "columns[b] AS y")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("a", "b")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(
                f"IF(min(x) < max(x) AND min(y) < max(y), {correlation_sql}, NULL) AS correlation"
            ),
        )
    )
    pair_names_df = create_local_dataframe(
        df.sparkSession,
        [(a, b, columns[a], columns[b]) for a, b in pairs],
        "a int, b int, column_a string, column_b string",
    )
    return pair_names_df.join(correlations_df, ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n_rows, 0) AS n_rows",
        "IF(abs(correlation) > 1, signum(correlation), correlation) AS correlation",
    )


def build_drift_report(
    df: DataFrame, columns: Sequence[str], is_recent: Column
) -> DataFrame:
    """Compute each column's population stability index (PSI) between baseline and recent rows.

    The bins are the baseline's exact deciles, plus one for missing values. Rows where ``is_recent`` is null
    are excluded. The input is scanned once: both the deciles and the bin counts come from cached value counts.
    """
    spark = df.sparkSession
    tagged_df = df.withColumn("_recent", is_recent.cast("int")).filter(
        "_recent IS NOT NULL"
    )
    with cached(value_counts(tagged_df, columns, "_recent")) as counts_df:
        deciles = compute_order_statistics(
            counts_df.filter("grp = 0"),
            lambda n: [-(-n * k // 10) for k in range(1, 10)],
        )
        bin_edges_df = create_local_dataframe(
            spark,
            [
                (column_idx, columns[column_idx], stats.values)
                for (_, column_idx), stats in deciles.items()
            ],
            "column_no int, feature string, cuts array<double>",
        )
        proportions_df = (
            counts_df.join(F.broadcast(bin_edges_df), "column_no")
            .groupBy(
                "feature",
                F.expr(
                    "IF(value IS NULL, NULL, size(filter(cuts, cut -> cut < value))) AS bin"
                ),
            )
            .agg(
                F.expr("sum(IF(grp = 0, n, 0)) AS baseline"),
                F.expr("sum(IF(grp = 1, n, 0)) AS recent"),
            )
            .selectExpr(
                "feature",
                "bin",
                "try_divide(baseline, sum(baseline) OVER (PARTITION BY feature)) AS baseline",
                "try_divide(recent, sum(recent) OVER (PARTITION BY feature)) AS recent",
            )
            .filter("recent IS NOT NULL")
        )
        p, q = (
            F.greatest(period, F.lit(MIN_BIN_SHARE))
            for period in ("baseline", "recent")
        )
        report_df = proportions_df.groupBy("feature").agg(
            F.sum((q - p) * F.log(q / p)).alias("stability_index"),
            F.expr("sum(IF(bin IS NULL, baseline, 0)) AS baseline_missing"),
            F.expr("sum(IF(bin IS NULL, recent, 0)) AS recent_missing"),
        )
        return create_local_dataframe(
            spark,
            collect_bounded(report_df, len(columns), "features"),
            report_df.schema,
        )
