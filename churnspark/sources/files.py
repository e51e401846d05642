"""Small-file I/O and folder listings for any Hadoop-compatible file system."""

import json
import math
import posixpath
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_FOOTER_SAMPLE_SIZE = 8


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer."""
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
    input_file = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(input_file)
    try:
        return reader.getRecordCount()
    finally:
        reader.close()


def estimate_source_row_count(df: DataFrame) -> int:
    """Estimate the row count of the Parquet inputs of ``df`` by sampling footers. Return 0 for other sources."""
    paths = df._jdf.inputFiles()
    sample = [
        paths[i]
        for i in range(0, len(paths), math.ceil(len(paths) / _FOOTER_SAMPLE_SIZE) or 1)
    ]
    if not sample or not all(path.endswith(".parquet") for path in sample):
        return 0
    return (
        sum(read_parquet_row_count(df.sparkSession, path) for path in sample)
        * len(paths)
        // len(sample)
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return sorted(name for name in names if not name.startswith((".", "_")))


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` holds anything but the part files and hidden files of a previous write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    num_visible, num_part_files = (
        len(fs.globStatus(hadoop_path.suffix(pattern)))
        for pattern in ("/[!._]*", "/part-*")
    )
    if fs.isFile(hadoop_path) or num_visible > num_part_files:
        raise FileExistsError(
            f"Will not replace {path}, which holds something other than a job's output"
        )


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder recursively. Use only on paths created by the running job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a single JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a single JSON file, overwriting any existing one."""
    text = json.dumps(content, indent=2, allow_nan=False) + "\n"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a new JSON file, so that readers never see a partial write."""
    temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(
            f"Could not publish {path}; is another job writing to the same folder?"
        )
