"""Enrichment of panel data with consumer price index (CPI) values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnspark.functions.dates import month_index
from churnspark.functions.parsing import parse_period_month
from churnspark.functions.sql_text import double_literal
from churnspark.operators.lookups import join_lookup
from churnspark.workspace import collect_bounded, materialize

MAX_INDEX_MONTHS = 12 * 500


def cpi_lookup(
    price_index: DataFrame, date_column: str = "obs_date", *, match_year: bool = False
) -> Column:
    """Build an expression that returns the CPI for a date's month, or null if the index has no value for it.

    The year is ignored unless ``match_year`` is set. The index is small, so it is inlined as an array literal
    to avoid a join. Raises ``ValueError`` if a month has conflicting values.
    """
    month_key_sql = "index_year * 12 + obs_month - 1" if match_year else "obs_month"
    monthly_df = filter_monthly_releases(price_index).selectExpr(
        month_key_sql, "index_value"
    )
    cpi_by_month = {}
    for month, cpi in collect_bounded(
        monthly_df, MAX_INDEX_MONTHS, "monthly price index rows"
    ):
        if month is None:
            raise ValueError(
                "The year cannot be matched, because the price index does not give it"
            )
        if cpi_by_month.setdefault(month, cpi) != cpi:
            hint = (
                "keep one series and one release"
                if match_year
                else "match the year, or keep one year"
            )
            raise ValueError(f"The price index gives one month several levels; {hint}")
    if not cpi_by_month:
        return F.expr(double_literal(None))
    first_month = min(cpi_by_month)
    cpi_array = F.expr(
        f"array({', '.join(double_literal(cpi_by_month.get(month)) for month in range(first_month, max(cpi_by_month) + 1))})"
    )
    return F.get(
        cpi_array,
        (month_index(date_column) if match_year else F.month(date_column))
        - first_month,
    )


def is_monthly_level() -> Column:
    """Return a predicate matching price index rows with a monthly period and a non-null value."""
    return (
        parse_period_month(F.col("period_code")).isNotNull()
        & F.col("index_value").isNotNull()
    )


def filter_monthly_releases(releases_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null monthly index value and add the parsed month as ``obs_month``."""
    return releases_df.filter(is_monthly_level()).withColumn(
        "obs_month", parse_period_month(F.col("period_code"))
    )


def get_latest_index_levels(releases_df: DataFrame) -> DataFrame:
    """Return the latest value, first published value and release count for each series and month."""
    group_keys = ["series_id", "index_year", "obs_month"]
    return (
        filter_monthly_releases(releases_df)
        .groupBy(*group_keys)
        .agg(
            F.max_by("index_value", "released_on").alias("cpi"),
            F.max("released_on").alias("released_on"),
            F.min_by("index_value", "released_on").alias("first_cpi"),
            F.count_distinct("released_on").alias("n_releases"),
        )
    )


def with_revised_cpi(
    df: DataFrame, releases_df: DataFrame, series_id: str
) -> DataFrame:
    """Add ``cpi`` and ``released_on`` from the latest release for each row's year and month."""
    latest_cpi_df = get_latest_index_levels(
        releases_df.filter(F.col("series_id") == series_id)
    ).selectExpr("index_year * 12L + obs_month - 1 AS _month", "cpi", "released_on")
    keyed_df = df.withColumn("_month", month_index("obs_date").cast("bigint"))
    return join_lookup(keyed_df, latest_cpi_df, ["_month"], spread_by="row_id").drop(
        "_month"
    )


def with_published_cpi(
    df: DataFrame, releases_df: DataFrame, series_id: str
) -> DataFrame:
    """Add ``cpi``, ``index_month`` and ``released_on`` for the latest month published as of each row's date.

    Releases are forward-filled into a daily calendar of the latest published values, which turns the
    as-of join into an equi-join.
    """
    release_struct = F.struct(
        F.make_date("index_year", "obs_month", F.lit(1)).alias("index_month"),
        "released_on",
        F.col("index_value").alias("cpi"),
    )
    release_window = Window.partitionBy("series_id").orderBy("_day")
    calendar_df = materialize(
        filter_monthly_releases(releases_df.filter(F.col("series_id") == series_id))
        .groupBy("series_id", F.unix_date("released_on").alias("_day"))
        .agg(F.max(release_struct).alias("known"))
        .select(
            "_day",
            F.max("known").over(release_window).alias("known"),
            F.lead("_day").over(release_window).alias("_next"),
        )
        .selectExpr(
            "explode(sequence(_day, coalesce(_next - 1, _day))) AS _day", "known.*"
        )
    )
    last_release_day = F.lit(calendar_df.agg(F.max("_day")).first()[0]).cast("int")
    obs_day = F.unix_date("obs_date")
    keyed_df = df.withColumn(
        "_day", F.when(obs_day > last_release_day, last_release_day).otherwise(obs_day)
    )
    return join_lookup(keyed_df, calendar_df, ["_day"], spread_by="row_id").drop("_day")
