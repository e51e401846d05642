"""Exact token counts, with a fast path for pre-tokens that encode to a single token.

A BPE tokenizer never merges across pre-token boundaries, so a text's token count is the sum over its pre-tokens.
Before any text is read, every vocabulary string is encoded on its own to find those that produce exactly one token.
Pre-tokens in that set count as 1 without being encoded. Only the rest go through the BPE merges.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnspark.llm.batches import rebatch_by_size
from churnspark.llm.columns import encode_utf8

_PRE_TOKENS_PER_CALL = 4096
_SPACE_MARK = "▁"
_COUNT_COLUMNS = ("n_bytes", "n_tokens", "n_pre_tokens", "n_merged")


class SentencePieceVocabulary:
    """A SentencePiece model. A pre-token is a run of space markers plus the characters up to the next marker."""

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        if not self._model.normalize("a").startswith(_SPACE_MARK):
            raise ValueError(
                "Only models that put a space mark before every text are supported"
            )

    def strings(self) -> list[str]:
        """Return the pieces that can be pre-tokens. Raise if a piece spans two, as counts would not be additive."""
        pieces = [
            self._model.id_to_piece(piece_id)
            for piece_id in range(self._model.vocab_size())
        ]
        if multiword_pieces := [
            piece for piece in pieces if _SPACE_MARK in piece.lstrip(_SPACE_MARK)
        ]:
            raise ValueError(
                f"The model has pieces that span several words, such as {multiword_pieces[0]!r}"
            )
        return [piece for piece in pieces if piece.startswith(_SPACE_MARK)]

    def pre_tokens(self, texts: Iterable[str]) -> pa.ListArray:
        # Normalized text contains no spaces, so one can be inserted before each run of markers as a delimiter.
        marked = (
            self._model.normalize(text).replace(_SPACE_MARK, f" {_SPACE_MARK}")
            for text in texts
        )
        delimited = (
            text.replace(f"{_SPACE_MARK} ", _SPACE_MARK)[1:].encode() or None
            for text in marked
        )
        return pc.split_pattern(pa.array(delimited, pa.string()), " ")

    def merged_lengths(self, pre_tokens: list[str]) -> list[int]:
        # Encoding restores the leading space marker, unless nothing follows it.
        batches = batched(
            (pre_token[1:] for pre_token in pre_tokens), _PRE_TOKENS_PER_CALL
        )
        return [
            len(ids) or 1
            for batch in batches
            for ids in self._model.encode(list(batch), num_threads=1)
        ]


class JsonVocabulary:
    """A ``tokenizers`` file. Its own normalizer and pre-tokenizer split the text between special tokens."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        ):
            raise ValueError(
                "Added tokens that depend on their surroundings or on normalization are not supported"
            )
        self._special = {token.content for token in added_tokens}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_string = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def strings(self) -> list[str]:
        return list(self._tokenizer.get_vocab())

    def pre_tokens(self, texts: Iterable[str]) -> pa.ListArray:
        return pa.array(map(self._cut, texts), pa.list_(pa.string()))

    def merged_lengths(self, pre_tokens: list[str]) -> list[int]:
        return [
            1 if pre_token in self._special else len(self._model.tokenize(pre_token))
            for pre_token in pre_tokens
        ]

    def _cut(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        pre_tokens = []
        for part in filter(None, self._special_string.split(text)):
            if part in self._special:
                pre_tokens.append(part)
                continue
            normalized = normalizer.normalize_str(part) if normalizer else part
            pre_tokens += (
                [
                    pre_token
                    for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
                ]
                if pre_tokenizer
                else [normalized]
            )
        return pre_tokens


Vocabulary = SentencePieceVocabulary | JsonVocabulary
_VOCABULARY_BY_SUFFIX = {".model": SentencePieceVocabulary, ".json": JsonVocabulary}


def find_single_token_strings(vocabulary: Vocabulary) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token. Byte pieces and unreachable merges do not."""
    strings = vocabulary.strings()
    return [
        string
        for string, length in zip(strings, vocabulary.merged_lengths(strings))
        if length == 1
    ]


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count each text's tokens as the tokenizer's own library would, excluding BOS and EOS tokens. Does not shuffle.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``n_pre_tokens`` and ``n_merged``
    (pre-tokens that missed the fast path). Null or empty texts get zero counts, and long texts are not truncated.
    Null ids and duplicate rows are kept, other columns are ignored, and empty input gives empty output. The
    tokenizer is a SentencePiece ``.model`` or a ``tokenizers`` ``.json`` file, and is broadcast to the executors.
    """
    path = Path(tokenizer_path)
    if path.suffix not in _VOCABULARY_BY_SUFFIX:
        raise ValueError(f"Expected a .model or .json tokenizer, not {path.name}")
    vocabulary_cls = _VOCABULARY_BY_SUFFIX[path.suffix]
    content = path.read_bytes()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (content, find_single_token_strings(vocabulary_cls(content)))
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in rebatch_by_size(batches, "text"):
            if vocabulary is None:
                vocabulary = vocabulary_cls(tokenizer_broadcast.value[0])
                single_token_strings = pa.array(
                    tokenizer_broadcast.value[1], pa.string()
                )
            counts = _count_batch_tokens(
                batch["text"], vocabulary, single_token_strings
            )
            yield pa.record_batch(
                [batch["doc_id"], *counts], names=["doc_id", *_COUNT_COLUMNS]
            )

    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return texts.mapInArrow(
        count_batches, ", ".join(f"{name} long" for name in ("doc_id", *_COUNT_COLUMNS))
    )


def _count_batch_tokens(
    texts: pa.Array, vocabulary: Vocabulary, single_token_strings: pa.Array
) -> list[np.ndarray]:
    """Compute ``_COUNT_COLUMNS`` for each text. Each distinct pre-token that needs merging is encoded once per batch."""
    pre_token_lists = vocabulary.pre_tokens(
        text.as_py().decode(errors="replace") for text in texts
    )
    pre_tokens = pre_token_lists.flatten().dictionary_encode()
    needs_merge = ~pc.is_in(pre_tokens.dictionary, single_token_strings).to_numpy(
        zero_copy_only=False
    )
    lengths = np.ones(len(needs_merge), np.int64)
    lengths[needs_merge] = vocabulary.merged_lengths(
        pre_tokens.dictionary.filter(needs_merge).to_pylist()
    )

    offsets = pre_token_lists.offsets.to_numpy().astype(np.int64)
    codes = pre_tokens.indices.to_numpy()
    n_tokens, n_merged = (
        np.diff(np.append(0, np.cumsum(values[codes]))[offsets])
        for values in (lengths, needs_merge)
    )
    return [
        pc.binary_length(texts).to_numpy().astype(np.int64),
        n_tokens,
        np.diff(offsets),
        n_merged,
    ]
