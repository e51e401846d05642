"""Data ingestion, validation and export jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.operators.price_index import get_latest_index_levels, is_monthly_level
from churnspark.operators.quality import (
    find_calendar_gaps,
    count_rule_violations,
    find_rule_violations,
    find_duplicate_months,
)
from churnspark.schema import PANEL_KEY, require_schema
from churnspark.sources.panel_csv import ingest_lines
from churnspark.sources.sorted_export import write_sorted
from churnspark.sources.tables import load_panel, load_table, table_path, write_table
from churnspark.workspace import resolve_output_folder


def ingest_panel_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the branch office CSV files and return each data line's typed values or rejection reason.

    Parsed rows are written to ``accepted``, and rejected lines with their raw text to ``quarantine``.
    With ``strict``, a malformed date fails the job.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = load_table(spark, data_dir, "panel_csv_lines")
    accepted, rejected = ingest_lines(
        lines, f"{folder}/accepted", f"{folder}/quarantine", strict=strict
    )
    return accepted.unionByName(rejected.drop("line_text"), allowMissingColumns=True)


def ingest_price_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest index level for each price series and month to ``monthly_index`` and return the result.

    Releases with a non-monthly period or a missing value are written to ``set_aside``.
    """
    folder = resolve_output_folder(spark, output_dir)
    releases = load_table(spark, data_dir, "price_releases")
    write_table(releases.filter(~is_monthly_level()), f"{folder}/set_aside")
    return write_table(get_latest_index_levels(releases), f"{folder}/monthly_index")


def validate_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the panel rows that violate each data quality rule the feature and training jobs rely on.

    Fails if a column is missing or has the wrong type. Invalid rows are written to ``offenders`` with the
    rules they violate.
    """
    tables = {
        name: spark.read.parquet(table_path(data_dir, name))
        for name in ("customer_months", "price_index")
    }
    for name, df in tables.items():
        require_schema(df, name)
    violations = find_rule_violations(tables["customer_months"], tables["price_index"])
    return count_rule_violations(
        write_table(violations, f"{resolve_output_folder(spark, output_dir)}/offenders")
    )


def repeated_customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer-months. ``n_versions`` is 1 if their values match and higher if they conflict."""
    return find_duplicate_months(load_panel(spark, data_dir))


def panel_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing months between consecutive rows in each customer's history."""
    return find_calendar_gaps(load_panel(spark, data_dir))


def sort_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full panel to ``sorted``, ordered by customer, date and row id, and return each row's position."""
    sort_order = [F.asc_nulls_last(name) for name in (*PANEL_KEY, "row_id")]
    panel = load_table(spark, data_dir, "customer_months")
    exported = write_sorted(
        panel, sort_order, f"{resolve_output_folder(spark, output_dir)}/sorted"
    )
    return exported.select("row_id", *PANEL_KEY, "sort_position")
