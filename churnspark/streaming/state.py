"""Track each customer's latest rows in Spark's state store, so that a micro-batch never reads a stored table.

Spark calls Python once per state key, and each call costs milliseconds. Customers are therefore hashed into buckets:
a micro-batch makes at most one call per bucket and loads state only for the buckets that receive new rows.
Rows are passed as binary payloads of serialized Arrow batches, which avoids converting them to text or Python objects.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Changing the number of buckets invalidates existing checkpoints.
_BUCKETS = 8192
_TARGET_BATCH_ROWS = 500_000
# For queries that use ``track_latest_rows``. With any lower byte limit, Spark recomputes the Arrow batch size after
# every row, which costs more than reading and converting the row. These rows are narrow, so the row limit is enough.
ROW_BASED_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}
# Spark limits its batches by row count rather than bytes, so keep output payloads small.
_CUSTOMERS_PER_PAYLOAD = 32


def track_latest_rows(
    stream: DataFrame,
    columns: Sequence[str],
    *,
    place: Sequence[Column],
    version: Sequence[Column] = (),
    keep: int | None = None,
) -> DataFrame:
    """Emit the cumulative ``n_rows`` and the ``recent`` rows, newest first, for each customer in a micro-batch.

    Rows are ordered by the integer sort key ``place``. Among rows with the same sort key, the highest ``version`` is
    kept, with nulls sorting lowest. The state retains ``columns`` for the latest ``keep`` sort keys, or for all if
    ``keep`` is None. The result is independent of arrival order. Each task applies the same reduction before the
    shuffle to avoid skew from very large customers.
    """
    min_bigint = F.lit(-(2**63))
    sort_keys = {
        f"_rank_{i}": F.coalesce(key.cast("bigint"), min_bigint)
        for i, key in enumerate([*place, *version])
    }
    helper_columns = {
        "bucket": F.pmod(F.xxhash64("customer_id"), F.lit(_BUCKETS)),
        "n_rows": F.lit(1).cast("bigint"),
        **sort_keys,
    }
    bucketed_df = stream.withColumns(helper_columns).select(
        "customer_id", *helper_columns, *columns
    )
    output_schema = bucketed_df.select(
        "customer_id", "n_rows", F.array(F.struct(*columns)).alias("recent")
    ).schema.toNullable()
    row_schema = to_arrow_schema(bucketed_df.schema.toNullable())
    summary_schema = to_arrow_schema(output_schema)
    keep_latest = partial(
        _keep_latest_rows, order=[*sort_keys, *columns], n_places=len(place), keep=keep
    )

    def reduce_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches):
            latest_rows = keep_latest(batch.cast(row_schema))
            offsets = np.flatnonzero(_differs_from_previous(latest_rows["bucket"]))
            payloads = [
                _serialize_batch(latest_rows[start:end])
                for start, end in pairwise([*offsets.tolist(), len(latest_rows)])
            ]
            yield pa.record_batch(
                {"bucket": latest_rows["bucket"].take(offsets), "parcel": payloads}
            )

    def deserialize_summaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _deserialize_batches(
            (payload for batch in batches for payload in batch["parcel"].to_pylist()),
            summary_schema,
        )

    update_state = _make_state_updater(keep_latest, row_schema, summary_schema)
    return (
        bucketed_df.mapInArrow(reduce_and_serialize, "bucket bigint, parcel binary")
        .groupBy("bucket")
        .applyInPandasWithState(
            update_state,
            "parcel binary",
            "rows binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .mapInArrow(deserialize_summaries, output_schema)
    )


def _make_state_updater(
    keep_latest: Callable, row_schema: pa.Schema, summary_schema: pa.Schema
) -> Callable:
    """Build a function that merges payloads into a bucket's state and yields serialized updated customer summaries."""

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_batches = list(pa.ipc.open_stream(state.get[0])) if state.exists else []
        updated_ids = []
        for batch in _deserialize_batches(
            (payload for pdf in pdfs for payload in pdf["parcel"]), row_schema
        ):
            state_batches = [keep_latest(pa.concat_batches([*state_batches, batch]))]
            updated_ids = [
                pa.concat_arrays([*updated_ids, batch["customer_id"]]).unique()
            ]
        (latest_rows,) = state_batches
        state.update((_serialize_compressed(latest_rows),))
        summaries = _summarize_customers(
            latest_rows.filter(pc.is_in(latest_rows["customer_id"], *updated_ids)),
            summary_schema,
        )
        offsets = range(0, len(summaries), _CUSTOMERS_PER_PAYLOAD)
        yield pd.DataFrame(
            {
                "parcel": [
                    _serialize_batch(summaries.slice(start, _CUSTOMERS_PER_PAYLOAD))
                    for start in offsets
                ]
            }
        )

    return update_state


def _keep_latest_rows(
    rows: pa.RecordBatch, order: Sequence[str], n_places: int, keep: int | None
) -> pa.RecordBatch:
    """Deduplicate by customer and the first ``n_places`` sort columns, retaining up to ``keep`` rows per customer.

    The result is grouped by bucket and customer, newest first. Each customer's first row holds their total
    ``n_rows``, and the other rows hold zero.
    """
    customer_codes = (
        rows["customer_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    group_ids = rows["bucket"].to_numpy() * len(rows) + customer_codes
    sort_keys = rows.select(order).add_column(0, "_owner", pa.array(group_ids))
    sort_indices = pc.sort_indices(
        sort_keys, [(name, "descending") for name in sort_keys.column_names]
    ).to_numpy()

    is_group_start = _differs_from_previous(group_ids[sort_indices])
    keep_mask = np.logical_or.reduce(
        [
            is_group_start,
            *(
                _differs_from_previous(rows[name].to_numpy()[sort_indices])
                for name in order[:n_places]
            ),
        ]
    )
    if keep is not None:
        running_count = keep_mask.cumsum()
        keep_mask &= (
            running_count - np.maximum.accumulate(running_count * is_group_start) < keep
        )
    counts = np.zeros(len(rows), np.int64)
    counts[is_group_start] = np.add.reduceat(
        rows["n_rows"].to_numpy()[sort_indices], np.flatnonzero(is_group_start)
    )
    latest_rows = rows.take(sort_indices[keep_mask])
    return latest_rows.set_column(
        latest_rows.schema.get_field_index("n_rows"),
        "n_rows",
        pa.array(counts[keep_mask]),
    )


def _summarize_customers(
    latest_rows: pa.RecordBatch, schema: pa.Schema
) -> pa.RecordBatch:
    """Aggregate the output of ``_keep_latest_rows`` into one row per customer."""
    offsets = np.flatnonzero(latest_rows["n_rows"].to_numpy())
    list_type = schema.field("recent").type
    entries = latest_rows.select(
        [field.name for field in list_type.value_type]
    ).to_struct_array()
    recent = pa.ListArray.from_arrays(
        pa.array(np.append(offsets, len(latest_rows)), pa.int32()), entries, list_type
    )
    return pa.record_batch(
        [
            latest_rows["customer_id"].take(offsets),
            latest_rows["n_rows"].take(offsets),
            recent,
        ],
        schema=schema,
    )


def _differs_from_previous(numbers: pa.Array | np.ndarray) -> np.ndarray:
    """Return a boolean mask that is True for the first value and for each value that differs from the previous one."""
    values = np.asarray(numbers)
    return np.append(True, values[1:] != values[:-1])


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the input into non-empty batches of roughly ``_TARGET_BATCH_ROWS`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _TARGET_BATCH_ROWS:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_rows = 0
            yield combined
    if n_rows:
        yield pa.concat_batches(buffer)


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    return rows.serialize().to_pybytes()


def _deserialize_batches(
    payloads: Iterable[bytes], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return _rebatch(
        pa.ipc.read_record_batch(pa.py_buffer(payload), schema) for payload in payloads
    )


def _serialize_compressed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()
