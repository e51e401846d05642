"""Text statistics used by the quality rules, computed independently for each row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnspark.llm.columns import (
    WORD_PATTERN,
    PassthroughColumns,
    bind_once,
    null_to_empty,
    extract_words,
)

# The most common stop words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
    the be to of and that have with a in is it for was on as
    der die und den von zu das mit sich für auf ist nicht
    de la le et les des en un du une que pour est
    el y los se del las por con no una para
""".split()

_WINDOW_WORDS = 3


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the following count columns, all 0 for null or empty text. Words are delimited by ASCII whitespace.

    ``n_words``, ``word_chars``: words, and total code points in those words.
    ``n_symbols``: characters in ``#*$%&|<>``.
    ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    ``n_stop_words``, ``n_letterless_words``: stop words, and words with no letters.
    ``n_non_letters``, ``n_capitals``: non-letter code points in words, and uppercase letters.
    ``n_sentence_ends``: words that end in a full stop, a question mark or an exclamation mark.
    """
    passthrough = PassthroughColumns(docs)
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = passthrough.rows.withColumn(
        "text", null_to_empty(passthrough["text"])
    ).withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind_once(
            words,
            lambda tokens: bind_once(_window_hashes(tokens), _count_repeated_words),
        ),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
        "n_letterless_words": count_matches(r"(?<!\S)[^\p{L}\s]++(?!\S)"),
        "n_non_letters": count_matches(r"[^a-z\s\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_sentence_ends": count_matches(r"[.?!](?!\S)"),
    }
    docs_with_signals = tokenized.withColumns(
        {name: count.cast("long") for name, count in signals.items()}
    )
    return passthrough.restore(docs_with_signals, list(signals))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each word trigram."""
    last_words = F.slice(words, _WINDOW_WORDS, F.size(words))
    return F.transform(
        last_words,
        lambda last_word, start: F.xxhash64(words[start], words[start + 1], last_word),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated trigrams. Sorting makes duplicate hashes adjacent in O(n log n)."""

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        starts = F.filter(sorted_windows, is_duplicate)["start"]
        positions = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1)
            )
        )
        return F.size(F.array_distinct(positions))

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        bind_once(F.sort_array(indexed_windows), count_covered_words)
    )
