"""Column expressions and helpers shared by the corpus operators."""

import json
import os
import string
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so results are independent of Unicode version and locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, which defaults to words delimited by ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.size(extract_words(text)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def create_literal_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it needs no Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>"))
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class PassthroughColumns:
    """Gives input columns positional aliases to avoid name collisions with an operator's working columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.rows = df.toDF(*[f"_carried_{i}" for i in range(len(self._names))])

    def __getitem__(self, name: str) -> Column:
        return F.col(self.alias(name))

    def alias(self, name: str) -> str:
        """Return the alias of the input column ``name`` in ``self.rows``."""
        if name not in self._names:
            raise ValueError(f"Expected a column named {name}, found {self._names}")
        return self.rows.columns[self._names.index(name)]

    def restore(self, df: DataFrame, added_cols: Sequence[str]) -> DataFrame:
        """Select the input columns under their original names, followed by ``added_cols``.

        An added column replaces any input column with the same name, ignoring case.
        """
        replaced = {name.lower() for name in added_cols}
        aliases = zip(self.rows.columns, self._names)
        return df.select(
            *[
                F.col(alias).alias(name)
                for alias, name in aliases
                if name.lower() not in replaced
            ],
            *added_cols,
        )
