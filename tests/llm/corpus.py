"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnspark.workspace import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two   words  ",
    "line\n\nline\r\nline\n",
    "Straße İSTANBUL ΣΊΣΥΦΟΣ é ́x ǅ K",
    "no break here\x85or\x1cthere　at​all",
    "日本語のテキスト 🙂👩‍👩‍👧 \U0010ffff",
    "<s> <unk> </s> a<|endoftext|>b <|startoftext|> <0x41> ▁mark ▁▁",
    "nul\x00byte it's 12345 ?! don't",
    " " * 40 + "x" * 300 + " " * 17,
]

# Names that operators use for their intermediate and output columns.
CLASHING_NAMES = """
    words lines size source_key draw votes quality kept spans taken target weight copy digest identity node place
    offset sequence_id length_class fingerprint chances rejected n_words n_tokens template day pattern payload
    _offset _range _draw _carried_0 _carried_1 a.b
""".split()

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
_FUNCTION_WORDS = "the of and to in that with".split()


def generate_words(count: int, seed: int) -> list[str]:
    """Generate a random mix of synthetic words and function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(count: int, seed: int) -> str:
    """Generate a text of ``count`` synthetic words, with ten words per sentence and thirty per paragraph."""
    separators = ([" "] * 9 + [". "]) * 2 + [" "] * 9 + [".\n"]
    return "".join(
        word + separators[i % 30] for i, word in enumerate(generate_words(count, seed))
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in CLASHING_NAMES
            if name not in df.columns
        ],
    )


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that starts a Python worker."""
    return bool(
        re.search(
            "Python|Pandas|InArrow|ExistingRDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
