"""Test the license scan against a naive license name search and on modified notices."""

import re
from collections import Counter

import pytest

from churnspark.llm import jobs
from churnspark.llm.license_templates import (
    BASE_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    Template,
)
from churnspark.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    read_rows,
    uses_python_worker,
    with_conflicting_columns,
)


def reference_template_search(text, templates=BASE_NAME_TEMPLATES):
    """Return the word count and the (start index, label) of every exact template match."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(template.text.split(), template.label) for template in templates]
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    return len(words), tuple(matches)


def test_finds_all_license_names_in_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT License",
        "mit-license mit_license\nMIT\n\nLICENSE.",
        "permit license, mit licenses, mit é license, mit license, MİT license, general public, public license",
        "general public general public license apache license",
        "la la la la",
        generate_text(60_000, 0) + " Apache License",
        "mit license " * 2000,
    ]
    rows = [
        *enumerate(texts),
        (None, "mit license"),
        (14, "another text under the same id"),
    ]
    rows += rows[10:16]
    templates = [*BASE_NAME_TEMPLATES, Template("overlapping", "la", "la la")]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows)), templates
    )
    actual = [
        (*row[:2], tuple((span.first_word, span.label) for span in row.spans))
        for row in scanned_df.collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_template_search(text, templates)) for doc_id, text in rows
    )
    assert not uses_python_worker(scanned_df)


def test_matches_edited_notice_as_one_span_and_ignores_fragments(spark):
    notice = re.findall("[a-z]+", NOTICE_TEMPLATES[0].text.lower())
    edited = [*notice[:12], "two", "insertions", *notice[12:30], *notice[31:]]
    fragmented = [
        word
        for start in range(0, len(notice), 5)
        for word in [*notice[start : start + 5], *["filler"] * 30]
    ]
    texts = [
        ["before"] * 7 + notice + notice,
        ["before"] * 7 + edited,
        notice[:20],
        fragmented,
        notice[::-1],
    ]
    results = (
        scan_licenses(documents(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )

    n_words = len(notice)
    assert [span[:2] + span[3:] for span in results[0].spans] == [
        (start, start + n_words - 1, "mit", 1) for start in (7, 7 + n_words)
    ]
    assert [span[:2] + span[3:] for span in results[1].spans] == [
        (7, 7 + n_words, "mit", (n_words - 1) / (n_words + 1))
    ]
    assert [row.spans for row in results[2:]] == [[], [], []]


def test_matches_notice_across_gaps_within_score_threshold(spark):
    notice = re.findall("[a-z]+", NOTICE_TEMPLATES[0].text.lower())
    assert len(notice) == 49
    texts = [notice[:24] + ["filler"] * gap + notice[24:] for gap in range(34)] + [
        notice[:15] + notice[34:]
    ]
    results = (
        scan_licenses(documents(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [(span.first_word, span.last_word, span.score) for span in row.spans]
        for row in results
    ]
    assert actual == [
        *[[(0, 48 + gap, 49 / (49 + gap))] for gap in range(33)],
        [],
        [(0, 29, 30 / 49)],
    ]


def test_nearby_fragments_do_not_mask_or_merge_notices(spark):
    notice = re.findall("[a-z]+", NOTICE_TEMPLATES[0].text.lower())
    edited = notice[:24] + ["filler"] * 20 + notice[24:]
    fragments = notice[-4:] * 15
    texts = [
        notice + fragments,
        edited + fragments,
        notice + fragments + notice[:4] * 15 + notice,
    ]
    results = (
        scan_licenses(documents(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [(span.first_word, span.last_word, span.score) for span in row.spans]
        for row in results
    ]
    assert actual == [[(0, 48, 1)], [(0, 68, 49 / 69)], [(0, 48, 1), (169, 217, 1)]]


def test_each_notice_matches_only_its_own_license(spark):
    scanned_df = scan_licenses(
        documents(spark, enumerate(notice.text for notice in NOTICE_TEMPLATES))
    ).orderBy("doc_id")
    assert [{span.label for span in row.spans} for row in scanned_df.collect()] == [
        {notice.label} for notice in NOTICE_TEMPLATES
    ]


def test_license_report_job_matches_reference(spark, medium_dir):
    report = {
        row.doc_id: row for row in jobs.license_report(spark, medium_dir).collect()
    }
    for doc in read_rows(medium_dir, "documents"):
        n_words, matches = reference_template_search(doc["text"])
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        row = report.pop(doc["doc_id"])
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(
            row.labels.split(",")
        )
        assert ("cc-by-nc" in row.labels) == ("cc by-nc" in doc["text"].lower())
        assert row.score == bool(row.labels)
    assert not report


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [Template("short", "short", "unlicense")])
