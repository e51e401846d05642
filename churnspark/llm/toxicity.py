"""Multi-label toxicity classification with a classifier chain trained on the corpus's own labels.

Spark draws a bounded sample of distinct labelled texts, counts their terms per label and fold, and selects every term
associated with a label. The chain is fitted on the resulting sparse matrix, then scores every text without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.functions.draws import random_fraction
from churnspark.llm.classifier_chain import ChainModel, fit_chain_classifiers
from churnspark.llm.columns import PassthroughColumns, encode_utf8
from churnspark.llm.presence import TermPresenceMatrix
from churnspark.operators.slices import get_top_n_per_group
from churnspark.workspace import collect_bounded, materialize, short_lived_scratch

_TERM_PATTERN = regex.compile(r"\w+|[^\w\s]+")
# Fixed-length prefixes act as language-independent stems, so that unseen inflections still match.
_STEM_LENGTHS = (4, 6)
_MAX_TERM_LENGTH = 40
# G-test critical value: a term must be associated with a label at p < 0.001.
_MIN_G_STATISTIC = 10.83
_TEXTS_PER_BATCH = 1024


class TrainingConfig(NamedTuple):
    """Training parameters. Up to ``max_examples`` distinct texts are held in memory, each as its informative terms."""

    max_examples: int = 20_000
    n_folds: int = 3
    seed: int = 0


class TrainingResult(NamedTuple):
    """A fitted chain and each classifier's out-of-fold accuracy on the sample (NaN if its category has no labels)."""

    chain: ChainModel
    held_out_accuracy: dict[str, float]


def extract_terms(text: bytes) -> set[str]:
    """Return a text's distinct lowercase words and symbol runs, plus their stems. Overlong words contribute only stems."""
    chunks = set(text.decode(errors="replace").lower().split())
    words = set(filter(str.isalnum, chunks))
    words.update(_TERM_PATTERN.findall(" ".join(chunks - words)))
    stems = {word[:length] for length in _STEM_LENGTHS for word in words}
    return stems.union([word for word in words if len(word) <= _MAX_TERM_LENGTH])


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> TrainingResult:
    """Fit one classifier per category. ``labels`` has a ``doc_id`` column and a 0/1 column for each of ``categories``.

    Duplicate labels for a document are merged by taking the maximum. Identical texts are deduplicated and labelled by
    majority vote, with ties going to 1. At most ``config.max_examples`` distinct texts are sampled, by a hash of their
    lowest id. A null label excludes the document from that category's classifier only. A category that lacks positives
    or negatives gets a constant classifier, which rejects nothing if there are no positives.
    """
    with short_lived_scratch(docs.sparkSession):
        examples = materialize(_sample_examples(docs, labels, categories, config))
        term_rows = sorted(
            _select_informative_terms(examples, len(categories), config).collect()
        )
        terms = [row.term for row in term_rows]
        example_rows = sorted(
            collect_bounded(
                _terms_to_indices(examples, terms),
                config.max_examples,
                "training examples",
            )
        )

    passed = np.array([row.passed for row in term_rows], bool)
    feature_masks = passed.T.reshape(len(categories), config.n_folds + 1, len(terms))
    features = TermPresenceMatrix.from_places(
        [np.frombuffer(row.places, _term_index_dtype(terms)) for row in example_rows],
        len(terms),
    )
    targets = np.array([row.labels for row in example_rows], float).reshape(
        len(example_rows), len(categories)
    )

    classifiers, held_out_probabilities = fit_chain_classifiers(
        features,
        targets,
        np.array([row.fold for row in example_rows]),
        categories,
        feature_masks,
    )
    n_correct = ((held_out_probabilities > 0.5) == targets).sum(axis=0)
    n_labelled = (~np.isnan(targets)).sum(axis=0)
    accuracy = dict(
        zip(categories, (n_correct / np.where(n_labelled, n_labelled, np.nan)).tolist())
    )
    return TrainingResult(ChainModel(tuple(terms), classifiers), accuracy)


def category_probabilities(text: Column | str, chain: ChainModel) -> Column:
    """Return a struct of per-category probabilities for the full text. A null text is scored as an empty string."""
    term_to_index = {term: index for index, term in enumerate(chain.terms)}
    vocabulary = frozenset(chain.terms)

    @F.arrow_udf(
        f"struct<{', '.join(f'`{name}` double' for name in chain.categories)}>"
    )
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start in range(0, len(texts), _TEXTS_PER_BATCH):
                term_sets = (
                    extract_terms(value.as_py()) & vocabulary
                    for value in texts.slice(start, _TEXTS_PER_BATCH)
                )
                term_indices = [
                    sorted(map(term_to_index.get, term_set)) for term_set in term_sets
                ]
                # Round for determinism: the last bits of a matrix product depend on a row's position in its batch.
                probabilities = chain.predict(
                    TermPresenceMatrix.from_places(term_indices, len(vocabulary))
                ).round(9)
                yield pa.StructArray.from_arrays(
                    list(probabilities.T), chain.categories
                )

    return predict(encode_utf8(text))


def with_toxicity(
    docs: DataFrame, chain: ChainModel, thresholds: Mapping[str, float]
) -> DataFrame:
    """Add ``<category>_probability`` columns and a ``rejected`` flag, set if any exceeds its threshold. Does not shuffle.

    Categories without a threshold only feed later classifiers, and a probability equal to its threshold passes.
    Every row is scored on its full text, so duplicate rows get the same scores. A null text is scored as an empty string,
    and empty input gives empty output. Input columns are preserved unless an added column replaces them.
    """
    passthrough = PassthroughColumns(docs)
    scored = passthrough.rows.withColumn(
        "chances", category_probabilities(passthrough["text"], chain)
    )
    new_columns = {
        f"{name}_probability": F.col("chances")[name] for name in chain.categories
    }
    new_columns["rejected"] = _exceeds_any_threshold(F.col("chances"), thresholds)
    return passthrough.restore(scored.withColumns(new_columns), list(new_columns))


def drop_toxic(
    docs: DataFrame, chain: ChainModel, thresholds: Mapping[str, float]
) -> DataFrame:
    """Filter out the rows that ``with_toxicity`` would reject, leaving all columns unchanged."""
    return docs.filter(
        ~_exceeds_any_threshold(category_probabilities("text", chain), thresholds)
    )


def _exceeds_any_threshold(
    probabilities: Column, thresholds: Mapping[str, float]
) -> Column:
    return F.array_contains(
        F.array(
            F.lit(False),
            *[
                probabilities[name] > threshold
                for name, threshold in thresholds.items()
            ],
        ),
        True,
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig,
) -> DataFrame:
    """Sample training examples, returning ``text_hash``, ``fold``, ``labels`` and ``terms`` for each distinct text."""

    @F.arrow_udf("array<string>")
    def extract_terms_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for start in range(0, len(texts), _TEXTS_PER_BATCH):
                batch = texts.slice(start, _TEXTS_PER_BATCH)
                yield pa.array(
                    [list(extract_terms(value.as_py())) for value in batch],
                    pa.list_(pa.string()),
                )

    doc_labels = F.array(
        *[F.max((F.col(name).cast("double") > 0).cast("int")) for name in categories]
    )
    majority_labels = F.array(
        *[
            (F.avg(F.col("labels")[index]) >= 0.5).cast("int")
            for index in range(len(categories))
        ]
    )
    texts = docs.select("doc_id", encode_utf8("text").alias("text")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    text_labels = materialize(
        texts.select("doc_id", "text_hash")
        .join(labels.select("doc_id", *categories), "doc_id")
        .groupBy("doc_id", "text_hash")
        .agg(doc_labels.alias("labels"))
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), majority_labels.alias("labels"))
        .filter(F.exists("labels", lambda label: label.isNotNull()))
    )
    # The smallest sample keys almost certainly fall below this bound, so pre-filter to avoid sorting the other rows.
    sample_key = random_fraction("doc_id", config.seed, "examples")
    bound = 2 * config.max_examples + 100
    sample = (
        text_labels.filter(sample_key * text_labels.count() < bound)
        .orderBy(sample_key, "text_hash")
        .limit(config.max_examples)
    )
    labelled = texts.join(F.broadcast(sample), ["doc_id", "text_hash"])
    deduplicated = get_top_n_per_group(labelled, 1, by=["text_hash"], order=["doc_id"])
    fold = F.pmod(F.xxhash64(F.lit(config.seed), "text"), F.lit(config.n_folds)).alias(
        "fold"
    )
    return deduplicated.select(
        "text_hash", fold, "labels", extract_terms_udf("text").alias("terms")
    )


def _term_index_dtype(terms: Sequence[str]) -> np.dtype:
    return np.min_scalar_type(len(terms))


def _terms_to_indices(examples: DataFrame, terms: list[str]) -> DataFrame:
    """Replace each example's terms with their sorted indices in ``terms``."""
    term_to_index = {term: index for index, term in enumerate(terms)}
    dtype = _term_index_dtype(terms)

    @F.arrow_udf("binary")
    def pack_term_indices(term_lists: pa.Array) -> pa.Array:
        term_indices = (
            sorted(
                term_to_index[term]
                for term in term_list.as_py()
                if term in term_to_index
            )
            for term_list in term_lists
        )
        return pa.array(
            [np.array(indices, dtype).tobytes() for indices in term_indices],
            pa.binary(),
        )

    return examples.select(
        "text_hash", pack_term_indices("terms").alias("places"), "fold", "labels"
    )


def _select_informative_terms(
    examples: DataFrame, n_categories: int, config: TrainingConfig
) -> DataFrame:
    """Select terms by G-test, returning each ``term`` and whether it ``passed`` per category and held-out fold.

    The extra fold index ``n_folds`` holds nothing out and covers the full sample.
    """
    category_folds = [
        (category, fold)
        for category in range(n_categories)
        for fold in range(config.n_folds + 1)
    ]
    count_exprs = [
        F.expr(
            f"count_if(labels[{category}] = {label} AND fold != {fold}) AS n_{category}_{fold}_{label}"
        )
        for category, fold in category_folds
        for label in (0, 1)
    ]
    totals = examples.agg(*count_exprs).first()

    def build_g_test_sql(category: int, fold: int) -> str:
        negatives, positives = (f"n_{category}_{fold}_{label}" for label in (0, 1))
        with_term = _log_likelihood(negatives, positives)
        without_term = _log_likelihood(
            f"({totals[negatives]} - {negatives})",
            f"({totals[positives]} - {positives})",
        )
        g_statistic = f"2 * ({with_term} + {without_term} - {_log_likelihood(totals[negatives], totals[positives])})"
        return f"{g_statistic} >= {_MIN_G_STATISTIC}"

    return (
        examples.select("fold", "labels", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n_texts"), *count_exprs)
        .filter("n_texts > 1")
        .selectExpr(
            "term",
            f"array({', '.join(build_g_test_sql(*category_fold) for category_fold in category_folds)}) AS passed",
        )
        .filter(F.array_contains("passed", True))
    )


def _log_likelihood(negatives: str | int, positives: str | int) -> str:
    """Build the SQL expression for the log-likelihood of two class counts under their observed proportions."""
    total = f"greatest({negatives} + {positives}, 1)"
    return f"({' + '.join(f'{count} * ln(greatest({count}, 1) / {total})' for count in (negatives, positives))})"
