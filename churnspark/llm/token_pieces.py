"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from churnspark.llm.batches import slice_binary, rebatch_by_size
from churnspark.llm.columns import encode_utf8

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-z])([.,;:!?#$%&*]+)$"
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 48 << 20


class _WordSeparator(NamedTuple):
    """The text appended to each word, a mask of the ids that end a word, and whether the separator is itself a token.

    An alphabetic word ends at its only token with the end-of-word suffix. Other words need a special token as a delimiter.
    """

    text: bytes
    is_last: np.ndarray
    is_token: bool


class _Encoder:
    """Encodes texts to packed token ids.

    A tokenizer that drops whitespace and marks word ends encodes each word the same way regardless of context. For
    such tokenizers, only the distinct words in a batch are encoded, and their ids are cached across batches.
    """

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        special_id = min(self._tokenizer.get_added_tokens_decoder(), default=None)
        splits_words = self._ids(b" a\t\n\v\f\rb. ") == b"".join(
            map(self._ids, [b"a", b"b", b"."])
        )
        self._by_word = bool(suffix) and splits_words and special_id is not None
        if self._by_word:
            tokens = list(
                map(
                    self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
                )
            )
            self._after_letters = _WordSeparator(
                b" ", np.array([token.endswith(suffix) for token in tokens]), False
            )
            self._after_others = _WordSeparator(
                tokens[special_id].encode(), np.arange(len(tokens)) == special_id, True
            )

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        if not self._by_word:
            return [self._ids(text.as_py()) for text in texts]
        return _encode_by_parts(texts, self._ids_of_words).to_pylist()

    def _ids_of_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words with trailing punctuation split off, so each word is cached once regardless of what follows it."""
        return _encode_by_parts(
            pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"),
            self._recall,
        )

    def _recall(self, words: pa.BinaryArray) -> pa.BinaryArray:
        if self._known_words.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._known_words = self._known_ids = pa.array([], pa.binary())
        cache_misses = words.filter(pc.invert(pc.is_in(words, self._known_words)))
        is_alpha = pc.match_substring_regex(cache_misses.view(pa.string()), r"^\pL+$")
        alpha_words = cache_misses.filter(is_alpha)
        other_words = cache_misses.filter(pc.invert(is_alpha))
        new_ids = [
            *self._learn(alpha_words, self._after_letters),
            *self._learn(other_words, self._after_others),
        ]
        self._known_words = pa.concat_arrays(
            [self._known_words, alpha_words, other_words]
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(pc.index_in(words, self._known_words))

    def _learn(
        self, words: pa.BinaryArray, separator: _WordSeparator
    ) -> Iterator[pa.BinaryArray]:
        """Encode many words per call and cut the ids apart; or one by one, if their ends do not add up."""
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            ids = np.frombuffer(
                self._ids(separator.text.join(batch) + separator.text), TOKEN_ID_DTYPE
            )
            is_last = separator.is_last[ids]
            if is_last.sum() != len(batch):
                yield pa.array(map(self._ids, batch), pa.binary())
                continue
            is_word_token = ~(is_last & separator.is_token)
            yield slice_binary(
                ids[is_word_token], np.append(0, np.cumsum(is_word_token)[is_last])
            )

    def _ids(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()


def _encode_by_parts(
    texts: pa.BinaryArray, encode_parts: Callable[[pa.BinaryArray], pa.BinaryArray]
) -> pa.BinaryArray:
    """Split texts on whitespace, encode each distinct part once, and concatenate the ids for each text."""
    part_lists = pc.ascii_split_whitespace(texts.view(pa.string()))
    parts = part_lists.flatten().view(pa.binary()).dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            part_lists.offsets, encode_parts(parts.dictionary).take(parts.indices)
        ),
        b"",
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``, packed
    as little-endian unsigned 32-bit integers. A null or empty text produces one piece containing only ``end_id``. The
    tokenizer is a ``tokenizers`` file, and is broadcast to the executors. Does not shuffle.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )
    end_id_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    bytes_per_id = TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece, start in enumerate(range(0, len(ids) // bytes_per_id, capacity)):
            piece_bytes = ids[start * bytes_per_id : (start + capacity) * bytes_per_id]
            yield doc_id, piece, start, len(piece_bytes) // bytes_per_id, piece_bytes

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in rebatch_by_size(batches, "text"):
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            encoded = zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
            pieces = [
                piece
                for doc_id, ids in encoded
                for piece in split_into_pieces(doc_id, ids + end_id_bytes)
            ]
            yield pa.record_batch(list(map(list, zip(*pieces))), schema=_PIECES_SCHEMA)

    texts = docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    return texts.mapInArrow(tokenize, from_arrow_schema(_PIECES_SCHEMA))
