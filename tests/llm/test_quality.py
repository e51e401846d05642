"""Test quality signals against a pure-Python reference, and the label model against known accuracies and held-out labels."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnspark.llm import jobs
from churnspark.llm.label_model import fit_label_model
from churnspark.llm.quality import DEFAULT_RULES, assess_quality, drop_low_quality
from churnspark.llm.quality_signals import with_quality_signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    uses_python_worker,
    split_words,
    with_conflicting_columns,
    generate_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_on_edge_case_long_and_repetitive_texts(spark):
    repetitive_texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b a b a b y",
        "ab c d a bc d",
        "#<|>* $%&",
        "x\n \n \nx\nx ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        generate_text(80_000, 0) + generate_text(500, 0),
        "same " * 50_000,
    ]
    signals_df = with_quality_signals(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    )
    assert [
        tuple(row)
        for row in signals_df.orderBy("doc_id").select(*COUNT_COLUMNS).collect()
    ] == list(map(plain_counts, texts))
    assert not uses_python_worker(signals_df)


def test_quality_job_matches_reference_counts_and_agrees_with_labels(spark, medium_dir):
    results = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, medium_dir).collect()
    }
    for doc in read_rows(medium_dir, "documents"):
        row = results[doc["doc_id"]]
        assert row[1:6] == plain_counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
    labeled_results = [
        (results[label["doc_id"]], label["quality"])
        for label in read_rows(medium_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for row, quality in labeled_results if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )


def test_label_model_recovers_accuracies_from_unlabeled_votes(spark):
    rng = random.Random(0)
    accuracy_on_good = [0.97, 0.9, 0.8, 0.95, 0.7]
    accuracy_on_bad = [0.9, 0.6, 0.85, 0.3, 0.75]

    def sample_votes(is_good):
        correct_flags = [
            rng.random() < accuracy
            for accuracy in (accuracy_on_good if is_good else accuracy_on_bad)
        ]
        return [
            0 if rng.random() < 0.3 else 1 if is_correct == is_good else -1
            for is_correct in correct_flags
        ]

    votes_df = documents(
        spark,
        [(sample_votes(rng.random() < 0.7),) for _ in range(30_000)],
        "votes array<int>",
    )
    model = fit_label_model(votes_df, F.col("votes"), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.03
    )


def test_keeps_documents_failing_one_rule_and_drops_those_failing_several(spark):
    clean_texts = [generate_text(200, seed) for seed in range(60)]
    unpunctuated_text = " ".join(generate_words(200, 100))
    low_quality_texts = [
        " ".join(f"{word.upper()}$$$ |" for word in generate_words(100, seed))
        for seed in range(10)
    ]
    rows = [
        *enumerate([*clean_texts, unpunctuated_text]),
        (0, clean_texts[0]),
        (None, clean_texts[1]),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            rows + list(enumerate(low_quality_texts + EDGE_CASE_TEXTS, start=100)),
        )
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(map(tuple, filtered_df.collect())) == Counter(
        (*row, *["mine"] * (len(docs_df.columns) - 2)) for row in rows
    )


def test_label_model_falls_back_to_prior_on_empty_input(spark):
    scored_df, model = assess_quality(documents(spark, []))
    assert scored_df.isEmpty() and "kept" in scored_df.columns
    assert model.good_share == pytest.approx(0.8) and len(model.accuracy_on_bad) == len(
        DEFAULT_RULES
    )
