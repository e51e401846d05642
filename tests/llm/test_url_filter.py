"""Test the temporal URL list join against hand-computed cases and a reference that replays list entries for each capture."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from churnspark.llm.url_filter import (
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)
from churnspark.operators.lookups import BROADCAST_ROWS_SETTING
from tests.llm.corpus import documents, with_conflicting_columns

LIST_ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, effective_at timestamp"
)
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"
ACTIONS = ["block", "allow", "remove"]


def timestamp_at_hour(hour):
    return (
        None
        if hour is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    )


def run_url_filter(spark, entries, captures):
    entries_df = with_conflicting_columns(
        documents(
            spark,
            [(*entry, timestamp_at_hour(hour)) for *entry, hour in entries],
            LIST_ENTRY_SCHEMA,
        )
    )
    captures_df = with_conflicting_columns(
        documents(
            spark,
            [(*capture, timestamp_at_hour(hour)) for *capture, hour in captures],
            CAPTURE_SCHEMA,
        )
    )
    return evaluate_captures(
        captures_df, build_validity_intervals(entries_df)
    ).collect()


def test_patterns_match_by_host_path_and_validity_interval(spark):
    entries = [
        ("malware", "*.Bad.example", "block", 10),
        ("malware", "bad.example", "block", 10),
        ("malware", "bad.example.", "remove", 100),
        ("malware", "bad.example", "block", 200),
        (None, "https://bad.example/help/", "ALLOW", 50),
        ("spam", "tied.example", "block", 0),
        ("spam", "tied.example", "remove", 0),
        ("spam", "[::1]", "block", 0),
        ("broken", None, "block", 0),
        ("broken", "/x", "block", 0),
        ("broken", "example", None, 0),
        ("broken", "example", "block", None),
    ]
    blocked = [
        ("http://bad.example", 10),
        ("http://bad.example/", 99.99),
        ("HTTPS://user@WWW.bad.example.:8080/a?b#c", 9000),
        ("bad.example/helpful", 60),
        ("http://bad.example/Help", 60),
        ("http://bad.example/help", 49),
        ("http://[::1]:80/", 1),
        ("http://" + "a." * 5000 + "bad.example" + "/b" * 50_000, 20),
    ]
    allowed = [
        ("http://bad.example", 9.99),
        ("http://bad.example", 100),
        ("http://bad.example/help/faq?x", 50),
        ("http://notbad.example", 20),
        ("http://bad.example.org/bad.example", 20),
        ("http://bad.example@good.example/", 20),
        ("http://tied.example", 20),
        ("http://bad.example", None),
        *[(url, 20) for url in (None, "", "///", "no url\nat all")],
    ]
    captures = [
        (page_id, *capture) for page_id, capture in enumerate(blocked + allowed)
    ]
    results = run_url_filter(
        spark, entries, [*captures, captures[0], (None, *blocked[0])]
    )
    expected = [(page_id, page_id < len(blocked)) for page_id, _, _ in captures] + [
        (None, True)
    ]
    assert Counter((row.page_id, row.blocked) for row in results) == Counter(expected)


@pytest.mark.parametrize(
    "broadcast_rows", ["0", "250000"], ids=["shuffled", "broadcast"]
)
def test_temporal_join_matches_reference_replay(spark, set_conf, broadcast_rows):
    set_conf(BROADCAST_ROWS_SETTING, broadcast_rows)
    rng = random.Random(0)
    hosts = ["hot.org"] * 4 + ["a.hot.org", "b.a.hot.org", "cold.org"]
    paths = ["", "/x", "/x/y", "/z"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            rng.randrange(150),
        )
        for _ in range(300)
    ]
    captures = [
        (page_id, rng.choice(hosts) + rng.choice(paths), rng.randrange(-5, 170))
        for page_id in range(1500)
    ]

    def replay_entries(url, fetched_at):
        state = {}
        for list_name, pattern, action, effective_at in sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        ):
            if effective_at <= fetched_at and f".{pattern}/" in f".{url}/":
                specificity = pattern.count("."), pattern.count("/")
                state[list_name, pattern] = (
                    specificity,
                    action == "allow",
                    effective_at,
                    list_name,
                    pattern,
                    action,
                )
        active_entries = [entry for entry in state.values() if entry[-1] != "remove"]
        best_match = max(active_entries, default=(None,) * 3)[-3:]
        return len(active_entries), best_match[-1] == "block", *best_match

    actual = {row.page_id: row[3:8] for row in run_url_filter(spark, entries, captures)}
    assert actual == {
        page_id: replay_entries(url, fetched_at)
        for page_id, url, fetched_at in captures
    }


def test_drop_blocked_preserves_columns_and_duplicates(spark):
    intervals_df = build_validity_intervals(
        documents(
            spark,
            [("spam", "bad.example", "block", timestamp_at_hour(10))],
            LIST_ENTRY_SCHEMA,
        )
    )
    blocked = [
        (page_id, "http://bad.example/a", timestamp_at_hour(11))
        for page_id in (1, 1, None)
    ]
    allowed = [(1, "http://bad.example/a", timestamp_at_hour(9))] * 2 + [
        (None, None, None),
        (2, "http://bad.example/a", None),
    ]
    captures_df = with_conflicting_columns(
        documents(spark, blocked + allowed, CAPTURE_SCHEMA).selectExpr(
            "*", "'mine' AS capture"
        )
    )
    filtered_rows = drop_blocked(captures_df, intervals_df).collect()
    assert Counter(row[:2] for row in filtered_rows) == Counter(
        row[:2] for row in allowed
    )
    assert list(filtered_rows[0].asDict()) == captures_df.columns and {
        value for row in filtered_rows for value in row[3:]
    } == {"mine"}


def test_empty_lists_block_nothing_and_empty_captures_return_no_rows(spark):
    assert [
        row[3:5] for row in run_url_filter(spark, [], [(1, "http://example.com/a", 0)])
    ] == [(0, False)]
    assert not run_url_filter(spark, [("spam", "example.com", "block", 0)], [])
