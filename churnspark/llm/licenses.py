"""License name and notice detection using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to the template n-grams. A match at document position ``p``
and template position ``t`` votes for diagonal ``p - t``. An exact copy puts all its votes on one diagonal, while
each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals are merged into
a band. Every contiguous range of diagonals in a band is scored against the template, so that spurious votes
nearby cannot mask a match, and the best candidates are returned as spans.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnspark.llm.columns import (
    ascii_lower,
    bind_once,
    create_literal_df,
    null_to_empty,
    extract_words,
)
from churnspark.llm.license_templates import TEMPLATES, Template

# Matches digits, lowercase letters and all non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 1_000_000

# Two- and three-word names use bigrams. Longer templates use 4-grams, which rarely match ordinary prose.
_SHORT_GRAM, _LONG_GRAM = 2, 4
_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Find all template matches, ignoring ASCII case and punctuation. Only matching n-grams are shuffled.

    Returns ``doc_id``, ``n_words`` and ``spans`` sorted by position. Each span has a zero-based ``first_word`` and
    ``last_word``, the ``template`` and its ``label``, and a ``score``: the number of matched template words
    divided by the template length or the span length, whichever is greater.

    Null or empty text has 0 words and no spans. Long text is not truncated. The output has one row per input row,
    including duplicates and rows with a null id, so empty input gives empty output. Other columns are ignored.
    """
    spans = _verify_spans(
        _merge_diagonals(
            _collect_diagonal_votes(
                docs, _build_template_ngrams(docs.sparkSession, templates)
            )
        )
    )
    return (
        spans.groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.sum("n_copies").cast("int").alias("n_copies"),
        )
        .select(
            "doc_id",
            "n_words",
            F.explode(F.array_repeat("spans", "n_copies")).alias("spans"),
        )
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build a lookup table with one row per n-gram position in each template."""
    records = []
    for template in templates:
        words = re.findall(
            LICENSE_WORD_PATTERN, template.text.encode().lower().decode()
        )
        if len(words) < _SHORT_GRAM or not 0 < template.min_score <= 1:
            raise ValueError(
                f"Template {template.name!r} needs two words or more and a score above 0 and up to 1"
            )
        metadata = {
            "name": template.name,
            "label": template.label,
            "length": len(words),
            "k": _LONG_GRAM if len(words) >= _LONG_GRAM else _SHORT_GRAM,
            "step": _max_diagonal_gap(len(words), template.min_score),
            "min_score": template.min_score,
        }
        records.append({"template": metadata, "words": words})
    if sum(len(record["words"]) for record in records) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"Expected at most {MAX_TEMPLATE_WORDS} words of templates")

    metadata_schema = "struct<name string, label string, length int, k int, step long, min_score double>"
    return (
        create_literal_df(
            spark, records, f"template {metadata_schema}, words array<string>"
        )
        .selectExpr(
            "*", "explode(sequence(0, template.length - template.k)) AS template_place"
        )
        .withColumn(
            "wanted",
            F.expr("concat_ws(' ', slice(words, template_place + 1, template.k))"),
        )
        .drop("words")
        .withColumn("gram_hash", F.xxhash64("wanted"))
    )


def _max_diagonal_gap(length: int, min_score: float) -> int:
    """Return the maximum number of inserted words a match can tolerate. This also bounds the deletions."""
    max_span_length = round(length / min_score)
    return max_span_length - length - (length / max_span_length < min_score)


def _collect_diagonal_votes(docs: DataFrame, template_ngrams: DataFrame) -> DataFrame:
    """Collect matching template positions per diagonal. A null-template row holds each document's copy count."""
    text = null_to_empty("text")
    tokenized = docs.select(
        "doc_id",
        F.xxhash64(text).alias("text_hash"),
        extract_words(ascii_lower(text), LICENSE_WORD_PATTERN).alias("words"),
    )
    shifted_words = [
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(_LONG_GRAM)
    ]
    windows = tokenized.select(
        "doc_id",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        F.arrays_zip(*shifted_words).alias("windows"),
    ).select(*_DOCUMENT_COLUMNS, F.posexplode_outer("windows").alias("place", "window"))

    def build_ngram(k: int) -> Column:
        return F.concat_ws(" ", *[f"window.w{i}" for i in range(k)])

    # Emit an empty sentinel n-gram at the first position. It matches no template and represents the document itself.
    is_first_position = F.coalesce("place", F.lit(0)) == 0
    ngrams = [
        F.when(F.col(f"window.w{k - 1}").isNotNull(), build_ngram(k))
        for k in (_SHORT_GRAM, _LONG_GRAM)
    ]
    doc_ngrams = F.when(is_first_position, F.array(*ngrams, F.lit(""))).otherwise(
        F.array(*ngrams)
    )
    matches = (
        windows.select(*_DOCUMENT_COLUMNS, "place", F.explode(doc_ngrams).alias("gram"))
        .withColumn("gram_hash", F.xxhash64("gram"))
        .join(F.broadcast(template_ngrams), "gram_hash", "left")
        .filter("gram = coalesce(wanted, '')")
    )
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    return matches.groupBy(*_DOCUMENT_COLUMNS, "template", diagonal).agg(
        F.collect_set("template_place").alias("voters"),
        F.count_if(F.col("template").isNull()).alias("n_copies"),
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Group each template's diagonals into bands, starting a new band when the gap exceeds ``template.step``."""
    diagonal_window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy(
        "diagonal"
    )
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "template.step"
    )
    diagonal = F.struct(
        "diagonal",
        F.expr("bigint(diagonal + array_min(voters)) AS first_word"),
        F.expr("bigint(diagonal + array_max(voters) + template.k - 1) AS last_word"),
        F.expr(
            "array_distinct(flatten(transform(voters, at -> sequence(at, at + template.k - 1)))) AS covered"
        ),
    )
    return (
        votes.repartition(*_DOCUMENT_COLUMNS)
        .withColumn("apart", is_new_band)
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(
            F.sort_array(F.collect_list(diagonal)).alias("diagonals"),
            F.sum("n_copies").alias("n_copies"),
        )
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Compute each band's ``spans``: diagonal ranges whose exact word matches reach the template's minimum score.

    When candidates share a diagonal, keep the highest-scoring one, breaking ties by the narrowest range.
    """
    length = F.col("template.length")
    # Diagonals further apart than this produce a span too long to match.
    max_distance = 2 * length + F.col("template.step")

    def score_candidate(diagonals: Column) -> Column:
        low = F.array_min(diagonals["diagonal"])
        high = F.array_max(diagonals["diagonal"])
        first = F.array_min(diagonals["first_word"])
        last = F.array_max(diagonals["last_word"])
        score = F.size(F.array_distinct(F.flatten(diagonals["covered"]))) / F.greatest(
            length, last - first + 1
        )
        fields = {
            "score": score,
            "narrowness": low - high,
            "low": low,
            "high": high,
            "first": first,
            "last": last,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def find_matches_from(start: Column, index: Column) -> Column:
        following = F.slice(
            "diagonals",
            index + 1,
            F.least(max_distance + 1, F.size("diagonals")).cast("int"),
        )
        ends = F.filter(
            following, lambda end: end["diagonal"] - start["diagonal"] <= max_distance
        )
        candidates = F.transform(
            ends,
            lambda _, i: bind_once(
                F.slice("diagonals", index + 1, i + 1), score_candidate
            ),
        )
        return F.filter(
            candidates,
            lambda candidate: candidate["score"] >= F.col("template.min_score"),
        )

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        overlaps = F.exists(
            acc,
            lambda other: (other["low"] <= match["high"])
            & (match["low"] <= other["high"]),
        )
        return F.when(overlaps, acc).otherwise(F.array_append(acc, match))

    def to_span(match: Column) -> Column:
        bounds = match["first"].alias("first_word"), match["last"].alias("last_word")
        return F.struct(
            *bounds,
            F.col("template.name").alias("template"),
            "template.label",
            match["score"].alias("score"),
        )

    matches = F.sort_array(
        F.flatten(F.transform("diagonals", find_matches_from)), asc=False
    )
    best_matches = bind_once(
        matches,
        lambda ranked: F.aggregate(ranked, F.slice(ranked, 1, 0), append_if_disjoint),
    )
    return bands.select(
        *_DOCUMENT_COLUMNS,
        "n_copies",
        F.transform(best_matches, to_span).alias("spans"),
    )
