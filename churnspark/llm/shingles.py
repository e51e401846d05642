"""Word shingles and their document frequencies across distinct texts.

Most shingles in a corpus occur in only one text and can never be part of an intersection. Counting frequencies
identifies the shared ones, and the similarity join uses those counts to estimate the cost of its probes.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from churnspark.llm.batches import slice_binary
from churnspark.llm.columns import encode_utf8
from churnspark.session import get_parallelism

_SHINGLES_PER_BUCKET = 2_000_000
_SHINGLES_PER_BATCH = 1_000_000
_BYTES_PER_WORD = 6
# Use one task per bucket, up to this multiple of the session's partition count. Beyond that, buckets share tasks.
_MAX_TASK_WAVES = 8
_MAX_SEEN_TEXTS = 200_000
_BATCH_FREQUENCY_THRESHOLD = 8

_TAG_COUNT_DTYPE = np.dtype([("tag", "<u8"), ("n_texts", "<f4")])
_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
    }
)
# A shuffle row is either a text assigned to the bucket, or a payload of arrays with one entry per shingle.
_PAYLOAD_DTYPES = {"owners": np.int64, "tails": np.uint32, "counts": _TAG_COUNT_DTYPE}
_SHUFFLE_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        *_SHINGLE_STATS_SCHEMA,
        *[(name, pa.binary()) for name in _PAYLOAD_DTYPES],
    ]
)
_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


def text_digest(text: Column | str) -> Column:
    """Return the 128-bit MD5 digest used to identify exact duplicate texts."""
    return F.unhex(F.md5(encode_utf8(text)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function based on the golden-ratio multiplier."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> _HALF)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``n_words``-word shingles, ignoring ASCII case.

    A shorter text produces one shingle, and a text without words produces none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(n_words, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
    for offset in range(width):
        hashes = mix64(hashes + word_hashes[offset : offset + len(hashes)])
    hashes.sort()
    return hashes[run_start_mask(hashes)]


def estimate_bucket_count(text_bytes: int) -> int:
    """Estimate how many buckets ``text_bytes`` of text needs for each bucket's shingles to fit in one task."""
    return math.ceil(text_bytes / _BYTES_PER_WORD / _SHINGLES_PER_BUCKET)


def compute_shingle_stats(docs: DataFrame, n_words: int, n_buckets: int) -> DataFrame:
    """Return one row per distinct text with its ``digest``, shingle set ``size`` and shared-shingle statistics.

    ``n_shared`` is an upper bound on the number of its shingles that occur in another text, and ``shared`` holds the
    tag counts that ``select_shared_shingles`` uses to identify them. Each shingle is shuffled as a tag: its bucket plus
    the low 32 bits of its hash. Tag collisions only cause false positives, which add a little work but change no result.

    To limit bucket skew, each task deduplicates its texts before the shuffle and pre-aggregates each locally frequent
    shingle into a single count.
    """
    texts = docs.select(encode_utf8("text").alias("text"))
    shuffle_rows = texts.mapInArrow(
        lambda batches: _emit_shuffle_batches(batches, n_words, n_buckets),
        from_arrow_schema(_SHUFFLE_SCHEMA),
    )
    n_tasks = min(n_buckets, _MAX_TASK_WAVES * get_parallelism(docs.sparkSession))

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        with_bucket_no = rows.withColumn("bucket_no", F.col("bucket").cast("int"))
        return with_bucket_no.repartitionById(n_tasks, "bucket_no").groupBy("bucket_no")

    counted = group_by_bucket(shuffle_rows).applyInArrow(
        lambda rows: _count_bucket_tags(rows, n_buckets),
        from_arrow_schema(_SHUFFLE_SCHEMA),
    )
    return group_by_bucket(counted).applyInArrow(
        _aggregate_text_stats, from_arrow_schema(_SHINGLE_STATS_SCHEMA)
    )


def select_shared_shingles(
    shingles: np.ndarray, shared: bytes, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles whose tags appear in ``shared``, and their estimated document frequencies."""
    n_texts = _lookup_tag_counts(
        _shingle_tags(shingles, n_buckets), np.frombuffer(shared, _TAG_COUNT_DTYPE)
    )
    return shingles[n_texts > 0], n_texts[n_texts > 0]


def _owner_keys(digests: Iterable[bytes]) -> np.ndarray:
    """Return the first 64 bits of each digest, which link shingles to their text and determine the text's bucket."""
    return np.frombuffer(b"".join(digests), np.int64)[::2].copy()


def _shingle_tags(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((shingles >> _HALF) * np.uint64(n_buckets) & ~_LOW_HALF) | (
        shingles & _LOW_HALF
    )


def _pack_tag_counts(tags: np.ndarray, n_texts: np.ndarray) -> np.ndarray:
    records = np.empty(len(tags), _TAG_COUNT_DTYPE)
    records["tag"], records["n_texts"] = tags, n_texts
    return records


def _lookup_tag_counts(tags: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Look up one matching count in ``counts`` for each tag, defaulting to 0."""
    if not len(counts):
        return np.zeros(len(tags), np.float32)
    order = np.argsort(counts["tag"])
    sorted_tags = counts["tag"][order]
    n_texts = counts["n_texts"][order]
    indices = np.searchsorted(sorted_tags[:-1], tags)
    return np.where(sorted_tags[indices] == tags, n_texts[indices], 0)


def _build_record_batch(
    schema: pa.Schema, n_rows: int, **columns: object
) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling the remaining schema fields with nulls."""
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _emit_shuffle_batches(
    batches: Iterator[pa.RecordBatch], n_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    seen_digests, buffer, buffer_size = set(), {}, 0
    for batch in batches:
        for value in batch["text"]:
            text = value.as_py()
            if (digest := hashlib.md5(text).digest()) in seen_digests:
                continue
            if len(seen_digests) >= _MAX_SEEN_TEXTS:
                seen_digests.clear()
            seen_digests.add(digest)
            buffer[digest] = shingle_set(text, n_words)
            buffer_size += len(buffer[digest]) + 20
            if buffer_size >= _SHINGLES_PER_BATCH:
                yield from _build_shuffle_payloads(buffer, n_buckets)
                buffer, buffer_size = {}, 0
    if buffer:
        yield from _build_shuffle_payloads(buffer, n_buckets)


def _build_shuffle_payloads(
    shingle_sets: dict[bytes, np.ndarray], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per text with its partial statistics, then one row per bucket with the tags to count."""
    owners = _owner_keys(shingle_sets)
    sizes = np.array([len(shingles) for shingles in shingle_sets.values()])
    tags, text_indices = _shingle_tags(
        np.concatenate(list(shingle_sets.values())), n_buckets
    ), np.repeat(np.arange(len(shingle_sets)), sizes)

    unique_tags, n_texts = np.unique(tags, return_counts=True)
    # A batch is about the size of a bucket, so multiplying by n_buckets extrapolates its counts to the corpus.
    frequent = _pack_tag_counts(
        unique_tags[n_texts >= _BATCH_FREQUENCY_THRESHOLD],
        n_texts[n_texts >= _BATCH_FREQUENCY_THRESHOLD] * n_buckets,
    )
    estimates = _lookup_tag_counts(tags, frequent)
    is_frequent = estimates > 0
    text_offsets = np.searchsorted(
        text_indices[is_frequent], np.arange(len(shingle_sets) + 1)
    )
    shared = slice_binary(
        _pack_tag_counts(tags[is_frequent], estimates[is_frequent]), text_offsets
    )
    # Shingles whose tags collide within a text are counted once, so treat the extra ones as shared up front.
    n_collisions = [
        len(text_tags) - run_start_mask(np.sort(text_tags)).sum()
        for text_tags in np.split(tags, np.cumsum(sizes)[:-1])
    ]
    text_stats = {
        "digest": list(shingle_sets),
        "size": sizes,
        "n_shared": n_collisions,
        "shared": shared,
    }
    yield _build_record_batch(
        _SHUFFLE_SCHEMA, len(shingle_sets), bucket=owners % n_buckets, **text_stats
    )

    # A stable sort keeps each text's tags contiguous, so its repeated owner key compresses well.
    tags, text_indices = tags[~is_frequent], text_indices[~is_frequent]
    order = np.argsort(
        (tags >> _HALF).astype(np.min_scalar_type(n_buckets)), kind="stable"
    )
    tags, text_indices = tags[order], text_indices[order]
    tag_buckets = (tags >> _HALF).astype(np.int64)
    frequent_buckets = (frequent["tag"] >> _HALF).astype(np.int64)
    buckets = np.union1d(tag_buckets[run_start_mask(tag_buckets)], frequent_buckets)
    offsets, frequent_offsets = (
        np.searchsorted(bucket_ids, np.append(buckets, n_buckets))
        for bucket_ids in (tag_buckets, frequent_buckets)
    )
    payload_columns = {
        "owners": slice_binary(owners[text_indices], offsets),
        "tails": slice_binary(tags.astype(np.uint32), offsets),
    }
    yield _build_record_batch(
        _SHUFFLE_SCHEMA,
        len(buckets),
        bucket=buckets,
        counts=slice_binary(frequent, frequent_offsets),
        **payload_columns,
    )


def _unpack_payloads(rows: pa.Table) -> list[np.ndarray]:
    """Decode each payload column into a single array, concatenated across rows."""
    return [
        np.frombuffer(b"".join(rows[name].drop_null().to_pylist()), dtype)
        for name, dtype in _PAYLOAD_DTYPES.items()
    ]


def _count_bucket_tags(rows: pa.Table, n_buckets: int) -> pa.Table:
    """Count this bucket's tags and route the shared ones to each owning text's bucket. Text rows pass through."""
    owners, low_bits, frequent = _unpack_payloads(rows)
    # Packing each tag's low bits with its index and sorting directly is much faster than an argsort.
    packed = np.sort(
        low_bits.astype(np.uint64) << _HALF | np.arange(len(low_bits), dtype=np.uint64)
    )
    tags = packed >> _HALF | np.uint64(rows["bucket"][0].as_py()) << _HALF
    is_run_start = run_start_mask(tags)
    is_candidate = ~(is_run_start & np.roll(is_run_start, -1)) | (
        _lookup_tag_counts(tags, frequent) > 0
    )
    tags = tags[is_candidate]
    owners = owners[packed[is_candidate] & _LOW_HALF]

    order = np.argsort(owners, kind="stable")
    tags, owners = tags[order], owners[order]
    is_distinct = run_start_mask(tags) | run_start_mask(owners)
    tags = tags[is_distinct]
    owners = owners[is_distinct]
    _, inverse, counts = np.unique(tags, return_inverse=True, return_counts=True)
    n_texts = counts[inverse] + _lookup_tag_counts(tags, frequent)

    shared_indices = np.flatnonzero(n_texts > 1)
    shared_indices = shared_indices[
        np.argsort(owners[shared_indices] % n_buckets, kind="stable")
    ]
    owner_buckets, starts = np.unique(
        owners[shared_indices] % n_buckets, return_index=True
    )
    offsets = np.append(starts, len(shared_indices))
    counts = _pack_tag_counts(tags, n_texts)[shared_indices]
    payload_columns = {
        "owners": slice_binary(owners[shared_indices], offsets),
        "counts": slice_binary(counts, offsets),
    }
    payloads = pa.table(
        _build_record_batch(
            _SHUFFLE_SCHEMA, len(owner_buckets), bucket=owner_buckets, **payload_columns
        )
    )
    return pa.concat_tables(
        [rows.filter(rows["digest"].is_valid()).select(_SHUFFLE_SCHEMA.names), payloads]
    )


def _aggregate_text_stats(rows: pa.Table) -> pa.Table:
    """Aggregate the final shingle statistics for the texts assigned to this bucket."""
    texts = rows.filter(rows["digest"].is_valid())
    digests = texts["digest"].to_pylist()
    precomputed_counts = texts["shared"].to_pylist()
    owners, _, counts = _unpack_payloads(rows)
    owners = np.append(
        owners,
        np.repeat(
            _owner_keys(digests),
            [len(packed) // _TAG_COUNT_DTYPE.itemsize for packed in precomputed_counts],
        ),
    )
    counts = np.append(
        counts, np.frombuffer(b"".join(precomputed_counts), _TAG_COUNT_DTYPE)
    )

    order = np.lexsort((counts["tag"], owners))
    order = order[run_start_mask(owners[order]) | run_start_mask(counts["tag"][order])]
    size_by_digest = dict(zip(digests, texts["size"].to_pylist()))
    starts, ends = (
        np.searchsorted(owners[order], _owner_keys(size_by_digest), side)
        for side in ("left", "right")
    )
    shared = [counts[order[start:end]].tobytes() for start, end in zip(starts, ends)]
    collisions_by_digest = dict(zip(digests, texts["n_shared"].to_pylist()))
    n_shared = ends - starts + np.array(list(collisions_by_digest.values()), np.int64)
    return pa.table(
        [list(size_by_digest), list(size_by_digest.values()), n_shared, shared],
        schema=_SHINGLE_STATS_SCHEMA,
    )
