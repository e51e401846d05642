"""Lossless reading and writing of CSV tables with a header row."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnspark.functions.parsing import missing_to_null
from churnspark.sources.files import require_safe_overwrite, estimate_source_row_count
from churnspark.sources.tables import conform_to_schema, require_columns

# Maps price index CSV headers to column names.
PRICE_INDEX_HEADERS = {
    "Series ID": "series_id",
    "Year": "index_year",
    "Period": "period_code",
    "Label": "period_label",
    "Value": "index_value",
}

# Escape quotes by doubling them, per RFC 4180, so that backslashes are treated literally.
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}

# Uncompressed CSV is several times larger than its source, so compress tables too large to open in a spreadsheet.
UNCOMPRESSED_ROWS_SETTING = "spark.churnspark.csv.maxPlainRows"
DEFAULT_UNCOMPRESSED_ROWS = 1_000_000


def get_compression_options(rows: DataFrame) -> dict[str, str]:
    """Return gzip options for the CSV writer if the estimated source row count exceeds the configured limit."""
    limit = int(
        rows.sparkSession.conf.get(
            UNCOMPRESSED_ROWS_SETTING, str(DEFAULT_UNCOMPRESSED_ROWS)
        )
    )
    return (
        {"compression": "gzip", "zlib.compress.level": "THREE"}
        if estimate_source_row_count(rows) > limit
        else {}
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a folder of CSV files, overwriting any previous output, and return ``rows``.

    Whitespace, quotes and line breaks are preserved. Null is written as an empty field and an empty string as ``""``.
    Large tables are compressed to ``.csv.gz`` files.
    """
    require_safe_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").options(
        **_DIALECT, **get_compression_options(rows)
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table written by ``write_csv``. Fails if the header does not match ``schema``."""
    # Spark reads both an empty field and "" as null unless nullValue is a string that never occurs in the data.
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )


def read_price_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a price index CSV, matching columns by header name. Only ``Period`` and ``Value`` are required."""
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=True, enforceSchema=False
    )
    require_columns(raw_df, ["Period", "Value"], path)
    columns = [
        (
            missing_to_null(F.col(header)) if header in raw_df.columns else F.lit(None)
        ).alias(name)
        for header, name in PRICE_INDEX_HEADERS.items()
    ]
    return conform_to_schema(raw_df.select(*columns), "price_index")
