"""Choosing whom to call. The input rows carry a ``margin``, a 0/1 ``churn`` and a ``transaction_amount``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnspark.operators.slices import with_running_totals
from churnspark.workspace import create_local_dataframe, materialize


def find_best_cutoffs(
    scored: DataFrame,
    call_costs: Sequence[int],
    share_saved: float,
    months_at_stake: int,
) -> DataFrame:
    """For each call cost, find the margin cutoff that maximizes the profit of calling all rows at or above it.

    Calling a churner saves ``share_saved * months_at_stake`` times their transaction amount. Profits are rounded to
    cents for comparison, ties are broken by fewest calls, and making no calls is also a candidate.
    ``default_profit`` is the profit from calling every row with a margin above 0.
    """
    savings = F.when(
        F.col("churn") == 1,
        share_saved * months_at_stake * F.greatest("transaction_amount", F.lit(0.0)),
    )
    metrics = {
        "n_called": F.count("*"),
        "n_churned": F.sum("churn"),
        "saved": F.coalesce(F.sum(savings), F.lit(0.0)),
    }
    margin_aggs = [total.alias(f"own_{name}") for name, total in metrics.items()]
    by_margin = materialize(scored.groupBy("margin").agg(*margin_aggs))
    cumulative = with_running_totals(
        by_margin,
        {name: F.col(f"own_{name}") for name in metrics},
        order=[-F.col("margin")],
    )
    no_calls = create_local_dataframe(
        scored.sparkSession,
        [(0, 0, 0.0)],
        "n_called bigint, n_churned bigint, saved double",
    )

    campaigns = cumulative.unionByName(no_calls, allowMissingColumns=True).select(
        "*", F.explode(F.lit(sorted(set(call_costs)))).alias("call_cost")
    )
    campaign_sql = "struct(1 / (1 + exp(-margin)) AS cutoff_probability, n_called, n_churned, expected_profit)"
    return (
        campaigns.withColumn("expected_profit", F.expr("saved - call_cost * n_called"))
        .groupBy("call_cost")
        .agg(
            F.expr(
                f"max_by({campaign_sql}, struct(round(expected_profit, 2), -n_called)) AS best"
            ),
            F.expr(
                "sum(IF(margin > 0, own_saved - call_cost * own_n_called, 0D)) AS default_profit"
            ),
        )
        .select("call_cost", "best.*", "default_profit")
    )
