"""Test that packing assigns each piece exactly once, respects capacity, and uses a near-minimal number of sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnspark.llm import jobs
from churnspark.llm.columns import resolve_tokenizer_path
from churnspark.llm.packing import assemble_sequences, assign_sequences
from churnspark.llm.packing_plan import (
    enumerate_patterns,
    fit_repeat_counts,
    pack_best_fit,
    plan_slots,
)
from churnspark.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def count_contiguous_sequences(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def group_by_sequence(slots):
    lengths_by_sequence = defaultdict(list)
    for length, first_rank, end_rank, first_sequence, per_sequence in slots:
        for rank in range(end_rank - first_rank):
            lengths_by_sequence[first_sequence + rank // per_sequence].append(length)
    return list(lengths_by_sequence.values())


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_long_and_duplicate_rows_round_trip(spark, tokenizer):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_text(20_000, 0)]),
        (None, "no id"),
        (5, EDGE_CASE_TEXTS[5]),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(tokenizer),
        64,
        end_id=0,
    )
    packed_df = assign_sequences(with_conflicting_columns(pieces_df), 64)
    packed_rows = packed_df.collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        reference_pieces(rows, tokenizer, 64)
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_contiguous_sequences(packed_rows, 64)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


@pytest.mark.parametrize(
    "disruptive",
    [[], ["İ", "<|startoftext|>"]],
    ids=["many words per call", "one by one"],
)
def test_cached_word_tokenization_matches_full_text_tokenization(spark, disruptive):
    rng = random.Random(0)
    fragments = [
        *"abZ.,!'s1|>é\u0301Σ \n\xa0",
        " ",
        "<|endoftext|>",
        "word",
        "'ll",
        "...",
        "$%",
        *disruptive,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(5000)
    ]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        2048,
        end_id=0,
    )
    assert sorted(map(tuple, pieces_df.collect())) == list(
        reference_pieces(rows, jobs.PACKING_TOKENIZER, 2048)
    )


def test_packed_sequences_job_is_near_optimal(spark, medium_dir):
    packed_rows = jobs.packed_sequences(spark, medium_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(rows, jobs.PACKING_TOKENIZER, 2048)
    ]
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        count_contiguous_sequences(packed_rows, 2048)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )


def test_length_bucketed_packing_is_close_to_best_fit_and_independent_of_partitioning(
    spark, set_conf
):
    lengths = [
        *np.random.default_rng(0).integers(1, 5000, 2000).tolist(),
        *[5000] * 1000,
    ]
    pieces_df = documents(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECE_SCHEMA,
    )
    packed_rows = assign_sequences(pieces_df, 5000).collect()
    best_fit_count = sum(count for _, count in pack_best_fit(Counter(lengths), 5000))
    assert count_contiguous_sequences(packed_rows, 5000) < 1.005 * best_fit_count
    set_conf("spark.sql.shuffle.partitions", "37")
    assert sorted(assign_sequences(pieces_df.repartition(3), 5000).collect()) == sorted(
        packed_rows
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.packing_manifest(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        assign_sequences(
            documents(
                spark, [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)], PIECE_SCHEMA
            ),
            8,
        )


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 40)))
def test_plan_has_exactly_one_slot_per_piece(histogram):
    sequences = group_by_sequence(plan_slots(histogram, 24))
    assert Counter(length for lengths in sequences for length in lengths) == histogram
    assert all(sum(lengths) <= 24 for lengths in sequences)


def test_pattern_packing_beats_best_fit_when_greedy_is_suboptimal():
    histogram = {4: 600, 3: 1200}
    assert len(group_by_sequence(plan_slots(histogram, 10))) == 600
    assert sum(count for _, count in pack_best_fit(histogram, 10)) == 700


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    counts = np.append(0, np.random.default_rng(0).integers(0, 1000, 32))
    repeat_counts = fit_repeat_counts(counts)
    residual = counts.astype(float)
    for pattern, count in repeat_counts.items():
        np.subtract.at(residual, list(pattern), count)
    assert min(repeat_counts.values()) > 0 and all(
        sum(pattern) == 32 for pattern in repeat_counts
    )
    # KKT conditions, to within 1% of a typical count: neither raising a repeat count nor lowering a positive one improves the fit.
    assert (
        max(
            residual[patterns].sum(axis=0).max()
            for patterns in enumerate_patterns(counts)
        )
        < 5
    )
    assert min(residual[list(pattern)].sum() for pattern in repeat_counts) > -5
