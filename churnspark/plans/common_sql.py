"""DuckDB SQL fragments shared by the ``*_sql`` modules.

This SQL is a reference implementation of the jobs, written for clarity rather than scale. Spark never runs it.
"""

from collections.abc import Sequence

from churnspark.schema import FEATURES, TREND_SOURCES

AMOUNT = "if(isnan(transaction_amount), NULL, transaction_amount)"
HAS_KEY = "customer_id IS NOT NULL AND obs_date IS NOT NULL"
MONTH_START = "date_trunc('month', obs_date)::DATE"
TENURE = "((year(obs_date) - year(issuing_date)) * 12 + month(obs_date) - month(issuing_date))::INT"
PLAN_CODE = "(CASE plan_type WHEN 'Basic' THEN 1 WHEN 'Standard' THEN 2 WHEN 'Premium' THEN 3 END)::DOUBLE"
PLAN_NAME = "CASE WHEN plan_type IN ('Basic', 'Standard', 'Premium') THEN plan_type ELSE 'unknown' END"
PERIOD_OF_DATE = "'M' || strftime(obs_date, '%m')"

PANEL = f"SELECT * REPLACE ({AMOUNT} AS transaction_amount) FROM customer_months WHERE {HAS_KEY}"
UPDATES = f"SELECT * REPLACE ({AMOUNT} AS transaction_amount) FROM panel_updates WHERE {HAS_KEY}"
MONTHLY_RELEASES = """
SELECT DISTINCT series_id, index_year, try_cast(period_code[2:] AS INT) AS obs_month, index_value, released_on
FROM price_releases WHERE regexp_full_match(period_code, 'M(0[1-9]|1[0-2])') AND index_value IS NOT NULL
"""
MODEL_TERMS = "SELECT * FROM saved_models WHERE model_name = 'current'"

OUTCOME_COUNTS = """
count(*) FILTER (predicted_churn = 1 AND churn = 1) AS tp,
count(*) FILTER (predicted_churn = 1 AND churn = 0) AS fp,
count(*) FILTER (predicted_churn = 0 AND churn = 1) AS fn,
count(*) FILTER (predicted_churn = 0 AND churn = 0) AS tn,
coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
"""


def render_for_each(
    template: str, names: Sequence[str] = FEATURES, separator: str = ", "
) -> str:
    """Substitute each name for ``{f}`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("{f}", name) for name in names)


EXAMPLES = f"SELECT example_id, {render_for_each('if(isnan({f}::DOUBLE), NULL, {f}::DOUBLE) AS {f}')}, churn FROM feature_matrix"
SPLIT_EXAMPLES = f"""
SELECT *, CASE WHEN obs_month < 9 THEN 'train' ELSE 'test' END AS split
FROM ({EXAMPLES}) WHERE churn IN (0, 1) AND obs_month IS NOT NULL
"""
TRAINING_EXAMPLES = f"SELECT * FROM ({SPLIT_EXAMPLES}) WHERE split = 'train'"
HOLDOUT_EXAMPLES = f"SELECT * FROM ({SPLIT_EXAMPLES}) WHERE split = 'test'"


def with_current_features(query: str) -> str:
    """Return SQL that adds month, tenure, encoded plan type and CPI to a panel query."""
    return f"""
    SELECT r.*, month(obs_date)::INT AS obs_month, {TENURE} AS months_since_issuing,
        {PLAN_CODE} AS plan_type_encoded, index_value AS cpi
    FROM ({query}) r LEFT JOIN price_index ON period_code = {PERIOD_OF_DATE}
    """


def with_trends(query: str, order: str = "obs_date, row_id") -> str:
    """Return SQL that adds the nine lag, rolling mean and slope features."""
    trend_template = """
        lag({f}) OVER history AS {f}_lag_1m,
        avg({f}) OVER previous AS {f}_mean_prev_3m,
        CASE WHEN count({f}) OVER previous = 3
            THEN (lag({f}, 1) OVER history - lag({f}, 3) OVER history) / 2 END AS {f}_slope_3m"""
    return f"""
    SELECT *, {render_for_each(trend_template, TREND_SOURCES)}
    FROM ({query})
    WINDOW history AS (PARTITION BY customer_id ORDER BY {order}),
        previous AS (PARTITION BY customer_id ORDER BY {order} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
    """


def with_features(query: str, order: str = "obs_date, row_id") -> str:
    """Return SQL that adds all 13 features to a panel query."""
    return with_trends(with_current_features(query), order)


def impute_medians_sql(query: str, by: str = "NULL") -> str:
    """Return SQL that imputes missing feature values with the group median."""
    impute_template = "coalesce({f}::DOUBLE, median({f}::DOUBLE) OVER batch) AS {f}"
    return f"SELECT * REPLACE ({render_for_each(impute_template)}) FROM ({query}) WINDOW batch AS (PARTITION BY {by})"


def score_sql(query: str, which_models: str = "model_name = 'current'") -> str:
    """Return SQL that adds ``model_name``, ``margin``, ``churn_probability`` and ``predicted_churn``."""
    pivot_template = "any_value(s) FILTER (feature = '{f}') AS {f}"
    term_template = "m.{f}.coefficient * (coalesce(r.{f}, m.{f}.train_median) - m.{f}.feature_mean) / m.{f}.feature_scale"
    return f"""
    SELECT r.*, m.model_name, m.intercept + ({render_for_each(term_template, separator=" + ")}) AS margin,
        1 / (1 + exp(-margin)) AS churn_probability, (margin > 0)::INT AS predicted_churn
    FROM ({query}) r
    JOIN (SELECT model_name, intercept, {render_for_each(pivot_template)} FROM saved_models s GROUP BY ALL) m ON {which_models}
    """


def unpivot_features_sql(query: str) -> str:
    """Return SQL that unpivots the feature columns into ``feature`` and ``value`` columns."""
    cast_query = (
        f"SELECT * REPLACE ({render_for_each('{f}::DOUBLE AS {f}')}) FROM ({query})"
    )
    return f"SELECT * FROM ({cast_query}) UNPIVOT INCLUDE NULLS (value FOR feature IN ({render_for_each('{f}')}))"


def contributions_sql(query: str) -> str:
    """Extend ``unpivot_features_sql`` with the active model's terms and each value's ``contribution``."""
    return f"""
    SELECT *,
        coefficient * ((coalesce(value, train_median) - feature_mean) / feature_scale - background_mean)
            AS contribution
    FROM ({unpivot_features_sql(query)}) JOIN ({MODEL_TERMS}) USING (feature)
    """
