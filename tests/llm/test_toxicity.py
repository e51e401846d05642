"""Test the classifier chain's accuracy on held-out labels."""

import math
from collections import Counter

import numpy as np
import pytest

from churnspark.llm import jobs
from churnspark.llm.classifier_chain import ChainModel, fit_chain_classifiers
from churnspark.llm.tables import load_documents
from churnspark.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    extract_terms,
    train_chain,
    with_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, insult int, threat int"


@pytest.fixture(scope="module")
def chain(spark):
    # 'Blargh' and 'grrowl' are made-up placeholders for an insult and a threat.
    labels = [
        (doc_id, int(doc_id % 4 == 0), int(doc_id % 5 == 0)) for doc_id in range(200)
    ]
    rows = [
        (doc_id, generate_text(60, doc_id) + " Blargh!" * insult + " grrowl" * threat)
        for doc_id, insult, threat in labels
    ]
    docs_df = documents(
        spark, [*rows, *rows[:5], (None, "no id"), (300, None), (301, "")]
    )
    edge_case_labels = [
        *labels[:9],
        (None, 1, 1),
        (300, 0, None),
        (301, None, None),
        (999, 1, 1),
    ]
    labels_df = documents(spark, labels + edge_case_labels, LABEL_SCHEMA)
    result = train_chain(
        with_conflicting_columns(docs_df),
        with_conflicting_columns(labels_df),
        ["insult", "threat"],
    )
    assert result.held_out_accuracy == {"insult": 1.0, "threat": 1.0}
    return result.chain


def test_scores_full_text_and_keeps_edge_case_texts(spark, chain):
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 1), "a grrowl alone"]),
        (None, "no id"),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    toxic_rows = [
        (100, generate_text(60_000, 1) + " blargh"),
        (101, "BLARGHS, again"),
        (101, "BLARGHS, again"),
    ]
    docs_df = with_conflicting_columns(documents(spark, clean_rows + toxic_rows))
    scored_rows = with_toxicity(docs_df, chain, {"insult": 0.5}).collect()
    assert Counter(row[:2] for row in scored_rows if row.rejected) == Counter(
        toxic_rows
    )
    assert [row.text for row in scored_rows if row.threat_probability > 0.5] == [
        "a grrowl alone"
    ]

    filtered_df = drop_toxic(docs_df, chain, {"insult": 0.5})
    assert filtered_df.columns == docs_df.columns and Counter(
        row[:2] for row in filtered_df.collect()
    ) == Counter(clean_rows)
    assert with_toxicity(documents(spark, []), chain, {"insult": 0.5}).isEmpty()


def test_chain_trained_without_labels_rejects_nothing(spark):
    result = train_chain(
        documents(spark, []), documents(spark, [], LABEL_SCHEMA), ["insult", "threat"]
    )
    assert math.isnan(result.held_out_accuracy["insult"])
    assert drop_toxic(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), result.chain, {"threat": 0.5}
    ).count() == len(EDGE_CASE_TEXTS)


def test_held_out_accuracy_on_documents_table(spark, large_dir):
    labels = read_rows(large_dir, "labels")
    train_labels = [
        (row["doc_id"], 1 - row["quality"], row["toxic"]) for row in labels[1000:]
    ]
    docs_df = load_documents(spark, large_dir)
    schema = "doc_id long, spam int, toxic int"
    chain, _ = train_chain(
        docs_df,
        documents(spark, train_labels, schema),
        jobs.CHAIN_CATEGORIES,
        TrainingConfig(max_examples=2500),
    )
    rejected_by_id = dict(
        with_toxicity(docs_df, chain, jobs.TOXICITY_THRESHOLDS)
        .select("doc_id", "rejected")
        .collect()
    )
    confusion_matrix = Counter(
        (row["toxic"], rejected_by_id[row["doc_id"]]) for row in labels[:1000]
    )
    # Label noise limits recall: about 7% of the texts labeled toxic in this table show no sign of toxicity.
    assert (
        confusion_matrix[1, True]
        / (confusion_matrix[1, True] + confusion_matrix[1, False])
        > 0.87
    )
    assert confusion_matrix[0, True] <= 0.005 * confusion_matrix[0, False]


def test_learns_every_predictive_term(spark):
    # Each 'z<number>' term is a made-up placeholder for an insult.
    insults = [f"z{i:03d}" for i in range(400)]
    train_texts = [
        f"{generate_text(5, seed)} {insult}"
        for seed, insult in enumerate(insults * 8 + [""] * 8000)
    ]
    labels_df = documents(
        spark,
        [(doc_id, int(doc_id < 3200), 0) for doc_id in range(len(train_texts))],
        LABEL_SCHEMA,
    )
    chain, _ = train_chain(
        documents(spark, enumerate(train_texts)), labels_df, ["insult"]
    )
    held_out_texts = [
        f"{generate_text(5, 20_000 + seed)} {insult}"
        for seed, insult in enumerate(insults + [""] * 100)
    ]
    filtered_df = drop_toxic(
        documents(spark, enumerate(held_out_texts)), chain, {"insult": 0.5}
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(400, 500))


def test_training_sample_deduplicates_texts_using_majority_label(spark):
    # 'Blargh' is a made-up placeholder for an insult.
    rows = [
        (
            doc_id,
            generate_text(60, doc_id) + " blargh" * (doc_id < 30),
            int(doc_id < 30),
        )
        for doc_id in range(100)
    ]
    duplicates = [
        (doc_id, rows[-1][1], int(doc_id == 100)) for doc_id in range(100, 3000)
    ]
    train_dfs = (
        documents(spark, train_rows, "doc_id long, text string, insult int")
        for train_rows in (rows, rows + duplicates)
    )
    baseline_chain, chain_with_duplicates = (
        train_chain(df, df, ["insult"], TrainingConfig(max_examples=100)).chain
        for df in train_dfs
    )
    assert (
        "blargh" in chain_with_duplicates.terms
        and chain_with_duplicates.terms == baseline_chain.terms
    )
    assert chain_with_duplicates.links[0].weights == pytest.approx(
        baseline_chain.links[0].weights
    )


@pytest.mark.parametrize("ending", ["", " page {}"], ids=["exact", "near"])
def test_recall_holds_when_clean_duplicates_are_a_third_of_training_data(
    spark, large_dir, ending
):
    labels = read_rows(large_dir, "labels")
    docs_df = load_documents(spark, large_dir).select("doc_id", "text")
    train_labels = [
        (row["doc_id"], 1 - row["quality"], row["toxic"]) for row in labels[1000:]
    ]
    clean_text = docs_df.filter("doc_id = 1070").first().text
    duplicates = [
        (10**9 + i, clean_text + ending.format(i))
        for i in range(len(train_labels) // 2)
    ]
    labels_df = documents(
        spark,
        train_labels + [(doc_id, 0, 0) for doc_id, _ in duplicates],
        "doc_id long, spam int, toxic int",
    )
    chain, _ = train_chain(
        docs_df.union(documents(spark, duplicates)), labels_df, jobs.CHAIN_CATEGORIES
    )
    rejected_by_id = dict(
        with_toxicity(docs_df, chain, jobs.TOXICITY_THRESHOLDS)
        .select("doc_id", "rejected")
        .collect()
    )
    confusion_matrix = Counter(
        (row["toxic"], rejected_by_id[row["doc_id"]]) for row in labels[:1000]
    )
    assert (
        confusion_matrix[1, True]
        / (confusion_matrix[1, True] + confusion_matrix[1, False])
        > 0.87
    )
    assert confusion_matrix[0, True] <= 0.005 * confusion_matrix[0, False]


def test_downstream_classifier_trains_on_upstream_out_of_fold_predictions():
    rng = np.random.default_rng(0)
    target = rng.random(600) < 0.4
    labels = np.column_stack([target, target]).astype(float)
    folds = np.arange(600) % 3

    def fit_predict(features):
        feature_masks = np.zeros((2, 4, features.shape[1]), bool)
        feature_masks[0] = True
        classifiers, _ = fit_chain_classifiers(
            features, labels, folds, ["first", "second"], feature_masks
        )
        return ChainModel(
            tuple(map(str, range(features.shape[1]))), classifiers
        ).predict(features)

    # The second classifier has no term features. It relies on the first if that one generalizes, but not if it overfits.
    assert ((fit_predict(target[:, None])[:, 1] > 0.5) == target).all()
    overfit_predictions = fit_predict(np.eye(600, dtype=bool))
    assert ((overfit_predictions[:, 0] > 0.5) == target).all() and not (
        (overfit_predictions[:, 1] > 0.5) == target
    ).all()


def test_extracts_words_symbols_and_stems():
    assert extract_terms("Ärgerlich, so###".encode()) == {
        "ärgerlich",
        "ärgerl",
        "ärge",
        ",",
        "so",
        "###",
    }
