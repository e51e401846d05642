"""Test the Jaccard join against a brute-force, all-pairs reference implementation."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnspark.llm import jobs, tiles
from churnspark.llm.components import connected_components
from churnspark.llm.jaccard_join import JaccardJoin, SimilarityConfig
from churnspark.llm.segments import Segmenter, allocate_points
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    read_rows,
    split_words,
    with_conflicting_columns,
    generate_words,
)


def brute_force_jaccard_join(rows, n_words=5, percent=75):
    """Return a Counter of (ID, shingle count, component, degree) tuples and the similarity of each linked row pair."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (doc_id, text) in enumerate(rows):
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            {
                tuple(words[start : start + n_words])
                for start in range(max(len(words) - n_words + 1, bool(words)))
            }
        )
        for shingle in shingle_sets[-1] if doc_id is not None else ():
            inverted_index[shingle].append(i)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    sizes = {
        (a, b): (
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in candidate_pairs
    }
    links = {
        pair: common / union
        for pair, (common, union) in sizes.items()
        if 100 * common >= percent * union
    }

    labels = [doc_id for doc_id, _ in rows]
    while mismatched_pairs := [(a, b) for a, b in links if labels[a] != labels[b]]:
        for a, b in mismatched_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    degrees = Counter(i for pair in links for i in pair)
    return (
        Counter(
            (row[0], len(shingle_sets[i]), labels[i], degrees[i])
            for i, row in enumerate(rows)
        ),
        links,
    )


def edge_case_rows():
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS * 2 + ["ONE", "Two\twords", "É a", "é a"]
    # Near duplicates on both sides of the threshold, plus many exact duplicates.
    original = generate_words(120, 0)
    for _ in range(150):
        edited = list(original)
        for _ in range(rng.randint(0, 5)):
            edited[rng.randrange(120)] = rng.choice(original)
        texts.append(" ".join(edited))
    texts += [" ".join(original)] * 100
    # A chain of sliding windows with disjoint ends, and texts of varying length with a common prefix.
    chain_words = generate_words(400, 1)
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 300, 7)]
    texts += [" ".join(generate_words(length, 2)) for length in range(1, 90, 2)]
    # One pair at exactly 75% similarity, and one just below.
    texts += [
        " ".join(generate_words(length, seed))
        for seed, lengths in ((3, (79, 104)), (4, (78, 104)))
        for length in lengths
    ]
    # Otherwise distinct texts with varying proportions of shared boilerplate.
    texts += [
        " ".join(generate_words(60, 5) + generate_words(3 + 2 * i, 100 + i))
        for i in range(40)
    ]
    # Templated texts: those with one variable field match each other, while those with twenty do not.
    template = " ".join(generate_words(100, 7))
    texts += [template, *[f"{template} serial{number}" for number in range(30)]]
    texts += [
        " ".join([template, *[f"serial{number}.{field}" for field in range(20)]])
        for number in range(5)
    ]
    texts += [" ".join(generate_words(30_000, 6)), " ".join(generate_words(27_000, 6))]
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts))
    return (
        rows
        + rows[-5:-2]
        + [(None, texts[40]), (None, "alone"), (ids[50], "the same id again")]
    )


@pytest.fixture(scope="module")
def hard_join(spark):
    # Use small blocks so that groups span many tiles.
    return JaccardJoin(
        with_conflicting_columns(documents(spark, edge_case_rows())),
        block_elements=4000,
    )


def test_components_and_link_counts_match_brute_force_on_edge_cases(hard_join):
    actual = hard_join.documents().drop("representative").collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_join(edge_case_rows())[0]


def test_pairs_and_representatives_cover_each_link_once(hard_join):
    rows = edge_case_rows()[:-1]
    members = [
        row
        for row in hard_join.documents().collect()
        if row.doc_id != rows[50][0] or row.n_shingles > 1
    ]
    representative_by_id = {row.doc_id: row.representative for row in members}
    links = [
        (*sorted(representative_by_id[rows[i][0]] for i in pair), similarity)
        for pair, similarity in brute_force_jaccard_join(rows)[1].items()
    ]
    assert sorted(map(tuple, hard_join.pairs().collect())) == sorted(
        {link for link in links if link[0] != link[1]}
    )

    group_sizes = Counter(
        row.representative
        for row in members
        if row.doc_id is not None and row.n_shingles
    )
    assert sum(link[0] == link[1] for link in links) == sum(
        size * (size - 1) // 2 for size in group_sizes.values()
    )
    assert 30 in group_sizes.values()


def test_deduplication_keeps_one_unchanged_row_per_component(hard_join):
    actual = hard_join.deduplicated().collect()
    expected = [
        doc_id
        for doc_id, _, component, _ in brute_force_jaccard_join(edge_case_rows())[0]
        if doc_id == component
    ]
    assert Counter(row.doc_id for row in actual) == Counter(expected)
    assert {row[:2] for row in actual} <= set(edge_case_rows()) and {
        value for row in actual for value in row[2:]
    } == {"mine"}


def test_large_component_skips_most_pairwise_comparisons(spark, monkeypatch):
    rng = random.Random(2)
    original = generate_words(150, 8)
    # Delete two random words per copy so the copies differ. Copies with more deletions have few or no links.
    deletions = [
        rng.sample(range(150), n_deleted) for n_deleted in [2] * 500 + [5, 6, 7] * 10
    ]
    texts = [
        [word for i, word in enumerate(original) if i not in deleted_indices]
        for deleted_indices in deletions
    ]
    texts += [
        (original + generate_words(150, 9))[start : start + 150]
        for start in range(12, 150, 12)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected, links = brute_force_jaccard_join(rows)

    recorded_results = []
    verify_tiles = tiles.verify_tiles

    def verify_tiles_spy(*args):
        recorded_results.append(verify_tiles(*args))
        return recorded_results[-1]

    monkeypatch.setattr(tiles, "verify_tiles", verify_tiles_spy)
    join = JaccardJoin(documents(spark, rows), block_elements=1500)
    assert Counter(row[:4] for row in join.documents().collect()) == expected
    assert sorted(row[:3] for row in join.components().collect()) == sorted(
        row[:3] for row in expected
    )
    assert (
        sum(row.n_links for forests in recorded_results for row in forests.collect())
        / 2
        < len(links) / 3
    )


def test_near_duplicates_match_brute_force_on_documents_table(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(medium_dir, "documents")]
    assert (
        Counter(map(tuple, jobs.near_duplicates(spark, medium_dir).collect()))
        == brute_force_jaccard_join(rows)[0]
    )


def test_empty_input_with_custom_config_returns_empty_results(spark):
    join = JaccardJoin(documents(spark, []), SimilarityConfig(n_words=2, percent=50))
    assert (
        join.documents().isEmpty()
        and join.components().isEmpty()
        and join.pairs().isEmpty()
    )


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([30, 50, 75, 90, 100]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_similarity_threshold_share_a_signature(
    n_common, percent, unique_fraction, seed
):
    rng = np.random.default_rng(seed)
    n_different = n_common * (100 - percent) // percent
    n_larger_only = int(rng.integers((n_different + 1) // 2, n_different + 1))
    sizes = n_common, n_larger_only, n_different - n_larger_only
    common, larger_only, smaller_only = (
        rng.integers(2**64, size=size, dtype=np.uint64) for size in sizes
    )
    larger, smaller = (
        np.append(common, extra[rng.random(len(extra)) > unique_fraction])
        for extra in (larger_only, smaller_only)
    )

    segmenter = Segmenter(percent)
    probes = segmenter.probe_signatures(
        larger, rng.integers(2, 9, len(larger)), n_common + len(larger_only)
    )
    assert np.intersect1d(
        probes, segmenter.index_signatures(smaller, n_common + len(smaller_only))
    ).size


def test_allocate_points_prefers_rare_elements_and_skips_empty_segments():
    segments = np.array([0, 0, 1, 1, 3, 3])
    doc_frequencies = np.array([2, 3, 900, 800, 5, 700])
    assert allocate_points(segments, doc_frequencies, 4, 3).tolist() == [2, 0, 0, 1]
    assert allocate_points(segments, doc_frequencies, 4, 6).tolist() == [2, 2, 0, 2]


def test_connected_components_separates_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(500, leaf) for leaf in range(400, 450)]
        + [(900, 900)]
    )
    components = defaultdict(set)
    for node, root in connected_components(
        documents(spark, edges, "node long, other long")
    ).collect():
        components[root].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(61)),
        {500, *range(400, 450)},
    ]
