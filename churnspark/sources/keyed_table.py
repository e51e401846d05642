"""A merge-on-read Parquet table with one row per key, for jobs that upsert incrementally.

Plain Parquet has no MERGE, and overwriting a table while reading it loses data if the job fails midway. Each
merge is therefore written as a new delta layer, a folder of only the changed rows, and becomes visible once a
commit references it. The job's checkpoint goes into the same commit, so rows are never lost or duplicated.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.operators.lookups import can_broadcast
from churnspark.operators.slices import get_top_n_per_group
from churnspark.schema import to_ddl
from churnspark.sources import files
from churnspark.sources.progress import CommitLog
from churnspark.workspace import collect_bounded, create_local_dataframe

MAX_LAYERS = 16
MAX_PARTITIONS = 200_000
REWRITE_SHARE = 0.25


class KeyedTable:
    """A table stored as a base layer and up to ``MAX_LAYERS`` delta layers, beyond which it is compacted.

    ``part`` is a SQL expression that maps a key to an integer. Layers are partitioned by it, so that
    ``read_matching`` can prune partitions. An existing table keeps the expression it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        part: str = "0",
    ) -> None:
        self._spark = spark
        self._columns = columns
        self._key = list(key)
        self.folder = folder
        self.progress = CommitLog(spark, f"{folder}/progress")
        self._part = part if self.is_new else self.progress.get("part", "0")
        self._written: set[str] = set()

    @property
    def is_new(self) -> bool:
        """Whether no merge has been committed yet."""
        return not self._layers

    def read(self) -> DataFrame:
        """Return the current snapshot, which stays valid for at least ``MAX_LAYERS`` more merges."""
        return self._current(list(map(self._layer, self._layers)))

    def read_matching(
        self, keys_df: DataFrame, join_keys: Sequence[str], *, or_more: bool = False
    ) -> DataFrame:
        """Return the current rows that match ``keys_df`` on ``join_keys``, the key columns that determine the partition.

        Each layer is semi-joined before deduplication. ``keys_df`` should be materialized.
        With ``or_more``, the matching partitions are returned in full if the semi-join would need an extra shuffle.
        """
        partition_counts = dict(
            collect_bounded(
                keys_df.groupBy(F.expr(self._part)).count(),
                MAX_PARTITIONS,
                "parts of a table",
            )
        )
        lookup_df = keys_df.select(*join_keys)
        partition_filter = (
            F.col("_part").isin(list(partition_counts))
            if self._is_partitioned
            else F.lit(True)
        )
        layers = (self._layer(name).filter(partition_filter) for name in self._layers)
        if can_broadcast(lookup_df, sum(partition_counts.values())):
            lookup_df = F.broadcast(lookup_df)
        elif or_more and len(self._layers) == 1:
            return self._current(list(layers))
        return self._current(
            [
                layer_df.join(lookup_df, list(join_keys), "left_semi")
                for layer_df in layers
            ]
        )

    def last_merge(self) -> DataFrame:
        """Return the rows upserted by the latest merge."""
        return self._current([self._layer(self.progress.get("last_merge"))])

    def merge(
        self,
        updates_df: DataFrame,
        *,
        remove: Column | None = None,
        gathered: bool = False,
        **facts: Any,
    ) -> None:
        """Upsert ``updates_df``, whose keys must be unique, and store ``facts`` as metadata in the same commit.

        Rows matching ``remove`` delete their key instead. Compaction also cleans up layers that this instance
        wrote and the previous compaction superseded, so they do not accumulate in a long-running job.
        Set ``gathered`` to skip the shuffle when each Spark partition already falls within one table partition.
        """
        new_layer = self._write(
            updates_df.withColumn(
                "_removed", F.lit(False) if remove is None else remove
            ),
            gathered,
        )
        layers = [*self._layers, new_layer]
        if len(layers) > 1 + MAX_LAYERS:
            for stale_layer in self._written - {
                *layers,
                self.progress.get("last_merge"),
            }:
                files.remove(self._spark, self._path(stale_layer))
                self._written.remove(stale_layer)
            layers = self._fold(layers)
        self.progress.record(
            layers=layers, last_merge=new_layer, part=self._part, **facts
        )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or an interrupted merge. They are safe to delete while no job is running."""
        referenced = {*self._layers, self.progress.get("last_merge")}
        names = files.list_names(self._spark, f"{self.folder}/layers")
        return [self._path(name) for name in names if name not in referenced]

    @property
    def _layers(self) -> list[str]:
        return self.progress.get("layers", [])

    @property
    def _is_partitioned(self) -> bool:
        return self._part != "0"

    def _fold(self, layers: Sequence[str]) -> list[str]:
        """Compact the deltas into one layer, or into the base layer once they are large enough to justify rewriting it."""
        base_size, *delta_sizes = (
            files.get_size_in_bytes(self._spark, self._path(name)) for name in layers
        )
        layer_dfs = list(map(self._layer, layers))
        if sum(delta_sizes) < REWRITE_SHARE * base_size:
            return [layers[0], self._write(self._combine(layer_dfs[1:]))]
        return [self._write(self._combine(layer_dfs).filter("NOT _removed"))]

    def _path(self, layer: str) -> str:
        return f"{self.folder}/layers/{layer}"

    def _write(self, df: DataFrame, gathered: bool = False) -> str:
        name = uuid.uuid4().hex
        cast_exprs = (
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in self._columns.items()
        )
        layer_df = df.selectExpr(
            *cast_exprs, "_removed", f"CAST({self._part} AS INT) AS _part"
        )
        if self._is_partitioned and not gathered:
            # Rebalance to write few files per partition while still splitting skewed partitions.
            layer_df = layer_df.hint("rebalance", "_part")
        writer = (
            layer_df.write.partitionBy("_part")
            if self._is_partitioned
            else layer_df.write
        )
        writer.parquet(self._path(name), compression="zstd")
        self._written.add(name)
        return name

    def _layer(self, name: str | None) -> DataFrame:
        schema = to_ddl({**self._columns, "_removed": "boolean", "_part": "int"})
        if name is None:
            return create_local_dataframe(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._path(name))

    def _current(self, layers: Sequence[DataFrame]) -> DataFrame:
        return (
            self._combine(layers or [self._layer(None)])
            .filter("NOT _removed")
            .select(*self._columns)
        )

    def _combine(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Return the latest row per key across layers. The base layer is only anti-joined against the changed keys."""
        base_df, *deltas = layers
        if not deltas:
            return base_df
        numbered_deltas = (
            delta_df.withColumn("_layer_no", F.lit(i))
            for i, delta_df in enumerate(deltas)
        )
        changes_df = reduce(DataFrame.unionByName, numbered_deltas)
        latest_df = (
            get_top_n_per_group(
                changes_df, 1, by=self._key, order=[F.desc("_layer_no")]
            )
            if len(deltas) > 1
            else changes_df
        )
        unchanged_df = base_df.join(
            changes_df.select(*self._key), self._key, "left_anti"
        )
        return latest_df.drop("_layer_no").unionByName(unchanged_df)
