"""Feature generation for future months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.functions.dates import add_months_iteratively
from churnspark.functions.panel import has_key
from churnspark.functions.sql_text import quoted
from churnspark.functions.trends import trend_names
from churnspark.model import FeatureOptions
from churnspark.operators.features import (
    get_latest_rows,
    with_current_features,
    with_trends,
)
from churnspark.schema import (
    HISTORY_ORDER,
    TREND_ROWS,
    TREND_SOURCES,
    INTEGER_FEATURES,
    require_columns,
)
from churnspark.workspace import materialize

MONTHS_AHEAD = 2

# Columns required from rows that are used only as lookback for trend features.
_HISTORY_COLUMNS = ("customer_id", *HISTORY_ORDER, *TREND_SOURCES)
_TREND_COLUMNS = tuple(name for source in TREND_SOURCES for name in trend_names(source))


def validate_months_ahead(months_ahead: int) -> None:
    """Raise ``ValueError`` if the forecast horizon is less than one month."""
    if months_ahead < 1:
        raise ValueError(f"months_ahead must be at least 1, not {months_ahead}")


def snapshot_date(df: DataFrame) -> date | None:
    """Return the latest observation date, which defines the snapshot that a forecast starts from."""
    return df.agg(F.max("obs_date")).first()[0]


def snapshot_rows(df: DataFrame) -> DataFrame:
    """Return the rows for the latest observation date, excluding customers whose history ends earlier."""
    return df.filter(F.col("obs_date") == F.lit(snapshot_date(df)))


def advance(snapshot_df: DataFrame, months_ahead: int = MONTHS_AHEAD) -> DataFrame:
    """Replicate each row per ``horizon``, starting at 1, and advance date, month and tenure by that many months."""
    validate_months_ahead(months_ahead)
    exploded_df = snapshot_df.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(months_ahead)))
    )
    return exploded_df.withColumns(_advance_date_columns(F.col("horizon")))


def append_future(history_df: DataFrame, future_df: DataFrame) -> DataFrame:
    """Union historical rows (horizon 0) with future rows, filling missing columns with null."""
    return history_df.withColumn("horizon", F.lit(0)).unionByName(
        future_df, allowMissingColumns=True
    )


def future_features(
    panel: DataFrame,
    price_index: DataFrame,
    months_ahead: int = MONTHS_AHEAD,
    options: FeatureOptions = FeatureOptions(),
    *,
    recompute_first_step: bool = False,
) -> DataFrame:
    """Run ``extend_features`` from the raw panel without computing historical trends."""
    features = with_current_features(panel, price_index, options)
    return extend_features(
        features, months_ahead, options, recompute_first_step=recompute_first_step
    )


def extend_features(
    features: DataFrame,
    months_ahead: int = MONTHS_AHEAD,
    options: FeatureOptions = FeatureOptions(),
    *,
    recompute_first_step: bool = False,
    has_trends: bool = False,
) -> DataFrame:
    """Generate one future feature row per snapshot row and ``horizon`` from a feature table.

    Amount, plan and CPI are carried forward, and trends are computed over the history followed by the future
    rows. Horizon 1 reuses the snapshot's trends unless ``recompute_first_step`` is set.

    The history is first pruned to the three rows before each customer's snapshot and materialized with the
    snapshot. No horizon depends on a prediction, so a single window covers all horizons.

    Set ``has_trends`` if the table's trends were computed from the same rows with the same ``options``. Reusing
    them for horizon 1 then needs no shuffle, and later horizons look back only one row before the snapshot.
    """
    validate_months_ahead(months_ahead)
    require_columns(
        features, [*_HISTORY_COLUMNS, *INTEGER_FEATURES], "The feature table"
    )
    reuse_trends = has_trends and not recompute_first_step
    valid_df = features.filter(has_key())
    base_df = valid_df if reuse_trends else valid_df.drop(*_TREND_COLUMNS)
    latest_date = F.lit(snapshot_date(base_df))
    pre_snapshot_df = base_df.filter(F.col("obs_date") < latest_date).select(
        *_HISTORY_COLUMNS
    )
    lookback_df = get_latest_rows(
        pre_snapshot_df, TREND_ROWS - 2 if reuse_trends else TREND_ROWS
    )
    history_df = materialize(
        base_df.filter(F.col("obs_date") == latest_date).unionByName(
            lookback_df, allowMissingColumns=True
        )
    )
    snapshot_df = history_df.filter(F.col("obs_date") == latest_date)
    future_df = advance(snapshot_df, months_ahead)
    if reuse_trends:
        return _compute_later_horizons(
            append_future(history_df, future_df).drop(*_TREND_COLUMNS), options
        ).unionByName(advance(snapshot_df, 1))
    if recompute_first_step:
        return with_trends(append_future(history_df, future_df), options).filter(
            "horizon >= 1"
        )

    # The snapshot rows and their trends become horizon 1, so the generated horizon 1 rows serve only as lookback.
    passthrough_columns = [
        name for name in snapshot_df.columns if name not in _HISTORY_COLUMNS
    ]
    future_df = future_df.withColumns(
        {
            name: F.when(F.col("horizon") > 1, F.col(quoted(name)))
            for name in passthrough_columns
        }
    )
    timeline_df = with_trends(append_future(history_df, future_df), options)
    month_offset = F.expr("CAST(horizon = 0 AS INT)")
    forecast_df = timeline_df.filter(
        (F.col("obs_date") >= latest_date) & (F.col("horizon") != 1)
    )
    return forecast_df.withColumns(
        {
            **_advance_date_columns(month_offset),
            "horizon": F.col("horizon") + month_offset,
        }
    )


def _compute_later_horizons(
    timeline_df: DataFrame, options: FeatureOptions
) -> DataFrame:
    """Return rows for horizons 2 and above with their trends. Earlier rows are shuffled only as lookback."""
    is_later_horizon = F.col("horizon") > 1
    passthrough_columns = [
        name
        for name in timeline_df.columns
        if name not in (*_HISTORY_COLUMNS, "horizon")
    ]
    masked_df = timeline_df.withColumns(
        {
            name: F.when(is_later_horizon, F.col(quoted(name)))
            for name in passthrough_columns
        }
    )
    return with_trends(masked_df, options).filter(is_later_horizon)


def _advance_date_columns(month_offset: Column) -> dict[str, Column]:
    return {
        "obs_date": add_months_iteratively(F.col("obs_date"), month_offset),
        "obs_month": F.pmod(F.col("obs_month") + month_offset - 1, F.lit(12)) + 1,
        "months_since_issuing": F.col("months_since_issuing") + month_offset,
    }
