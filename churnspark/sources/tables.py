"""Read and write Parquet tables, enforcing their declared schemas on read."""

from pyspark.sql import DataFrame, SparkSession

from churnspark.functions.panel import has_key
from churnspark.functions.sql_text import present, quoted
from churnspark.schema import TABLE_SCHEMAS, require_columns
from churnspark.sources.files import require_safe_overwrite


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``. It may be a single file or a folder of files."""
    return f"{data_dir}/{table}.parquet"


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load an input table from ``data_dir`` and conform it to its declared schema."""
    return conform_to_schema(spark.read.parquet(table_path(data_dir, table)), table)


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``customer_months``, dropping rows with a missing customer ID or date."""
    return load_table(spark, data_dir, "customer_months").filter(has_key())


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``feature_matrix``, which holds precomputed features before imputation and scaling."""
    return load_table(spark, data_dir, "feature_matrix")


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Cast ``rows`` to the declared types of ``table`` and replace NaN with null. Other columns pass through."""
    schema = TABLE_SCHEMAS[table]
    require_columns(rows, schema, table)

    def build_cast_expr(name: str) -> str:
        if name not in schema:
            return quoted(name)
        expr = (
            present(name)
            if schema[name] == "double"
            else f"CAST({name} AS {schema[name]})"
        )
        return f"{expr} AS {name}"

    return rows.selectExpr(*map(build_cast_expr, rows.columns))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return a DataFrame that reads it back."""
    require_safe_overwrite(rows.sparkSession, path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(rows: DataFrame, partition_col: str, path: str) -> None:
    """Overwrite only the partitions present in ``rows``, in a Parquet table partitioned by ``partition_col``."""
    rows.write.partitionBy(partition_col).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)
