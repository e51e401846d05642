"""DuckDB reference query for the saved model export. Fitted models are tested against NumPy instead."""

from churnspark.plans.common_sql import render_for_each

_FIELDS = (
    "feature",
    "train_median",
    "feature_mean",
    "feature_scale",
    "coefficient",
    "background_mean",
)

SAVED_MODEL_LISTS = f"""
SELECT model_name, {render_for_each("list({f} ORDER BY feature_position) AS {f}s", _FIELDS)}, intercept
FROM saved_models GROUP BY ALL
"""
