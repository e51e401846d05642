"""Test source mixing against reference implementations of water-filling and sequential block apportionment."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from churnspark.llm import jobs
from churnspark.llm.apportionment import allocate_shard_quotas
from churnspark.llm.mixing import MixConfig, mix_sources, resample_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    uses_python_worker,
    split_words,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        targets |= {
            source: min(3 * sizes[source], words_per_weight * weights.pop(source))
            for source in capped_sources or list(weights)
        }
    return targets


def assert_meets_targets(input_rows, mixed_rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in input_rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size, row.source) for row in mixed_rows) == Counter(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in input_rows
    )
    for row in mixed_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 32 for source in sizes)
    assert (
        max(
            Counter(
                row.source for row in mixed_rows if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )


def edge_case_rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "\U0001f642", "￮", "", None]
    rows = [
        (doc_id, generate_text(rng.randint(1, 400), doc_id), rng.choice(sources))
        for doc_id in range(300)
    ]
    rows += [(400 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *rows[:5],
        (None, "no id", None),
        (500, None, "wordless"),
        (501, generate_text(30_000, 0), "hot"),
    ]


def test_edge_case_rows_meet_targets_and_shard_quotas(spark):
    config = MixConfig((5, 2, 1), n_shards=7)
    result = mix_sources(
        with_conflicting_columns(documents(spark, edge_case_rows(), DOCUMENT_SCHEMA)),
        config,
    )
    mixed_rows = result.docs.collect()
    assert_meets_targets(edge_case_rows(), mixed_rows)
    assert not uses_python_worker(result.docs)

    word_counts = Counter()
    for row in mixed_rows:
        for span in row.spans:
            assert 0 <= span.first_word < span.first_word + span.n_words <= row.size
            word_counts[row.source, span.shard] += span.n_words
    # Only the last block of an exhausted source can be partial.
    block_counts = {
        key: -(-n_words // config.block_words) for key, n_words in word_counts.items()
    }
    assert block_counts == {
        (row.source, row.shard): row.quota for row in result.quotas.collect()
    }


def test_source_mix_job_meets_targets(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(medium_dir, "documents")
    ]
    assert_meets_targets(rows, jobs.source_mix(spark, medium_dir).collect())


def test_quotas_match_sequential_sainte_lague_apportionment(spark):
    targets = {"a": 53_000.0, "b": 2400.0, "c": 2400.0, "d": 7200.0} | {
        f"small{i}": 7.0 * i for i in range(25)
    }
    n_blocks = round(sum(targets.values()) / 100)
    allocated = Counter()
    expected = Counter()
    for shard in range(9):
        while allocated.total() < n_blocks * (shard + 1) // 9:
            next_source = max(
                sorted(targets),
                key=lambda source: targets[source] / (2 * allocated[source] + 1),
            )
            allocated[next_source] += 1
            expected[next_source, shard] += 1
    quotas = allocate_shard_quotas(
        documents(spark, targets.items(), "source_key string, target double"), 100, 9
    ).collect()
    assert {
        (row.source_key, row.shard): row.quota for row in quotas if row.quota
    } == expected


def test_resampling_depends_on_named_weights_and_seed_but_not_partitioning(
    spark, set_conf
):
    rows = [
        (
            doc_id,
            generate_text(50, doc_id),
            ["web", "web", "web", None, "unnamed"][doc_id % 5],
        )
        for doc_id in range(200)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows, DOCUMENT_SCHEMA))

    def count_resampled_rows(df, seed):
        return Counter(
            resample_documents(df, MixConfig({"web": 1, None: 1}, seed=seed)).collect()
        )

    row_counts = count_resampled_rows(docs_df, 1)
    assert set(row_counts) <= set(docs_df.collect())
    assert Counter(row.source for row in row_counts.elements()) == {
        "web": 100,
        None: 100,
    }
    assert {(row.source, count) for row, count in row_counts.items()} == {
        ("web", 1),
        (None, 2),
        (None, 3),
    }
    set_conf("spark.sql.shuffle.partitions", "37")
    assert (
        count_resampled_rows(docs_df.repartition(5), 1)
        == row_counts
        != count_resampled_rows(docs_df, 2)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " ", "a")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_samples_nothing(spark, rows):
    mixed_df = mix_sources(
        documents(spark, rows, DOCUMENT_SCHEMA), MixConfig((5, 2, 1))
    ).docs
    assert [tuple(row) for row in mixed_df.select("target", "taken").collect()] == [
        (0, 0)
    ] * len(rows)
