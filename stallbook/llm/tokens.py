"""Encode full texts as token ids using a public tokenizer."""

import json
import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer

from stallbook.llm.arrays import (
    MB,
    to_binary_array,
    lengths_to_offsets,
    map_text_shards,
    to_bytes_and_offsets,
    segment_sums,
)
from stallbook.llm.words import build_byte_classes

_DEFAULT_FILE = "byte_bpe_50k.json"
_SHARD_BYTES = 4 * MB
_PIECE_CACHE_SIZE = 2**19
_PIECES_PER_CALL = 128

# Exclude the UTF-8 lead bytes of non-ASCII whitespace (C2, E1 to E3), since splitting next to them is unsafe.
_LETTER, _SIGN, _SPACE, _OTHER_SCRIPT = 1, 2, 3, 4
_BYTE_CLASSES = build_byte_classes(
    rb"[A-Za-z]", rb"[!-~]", rb" ", rb"[\xc3-\xe0\xe4-\xf4]"
)


class Vocabulary:
    """A `tokenizers` definition (by default the byte-level BPE in `TOKENIZER_DIR`) and its EOS token id, `end_id`.

    The file's contents are shipped to tasks, so only the driver needs the file. Null text is treated as empty, invalid
    UTF-8 is replaced with U+FFFD, and special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | None = None, end_id: int = 2):
        self._definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
        ).read_text(encoding="utf-8")
        self._encodes_by_word = _encodes_by_word(json.loads(self._definition))
        self.end_id = end_id
        token_to_id = Tokenizer.from_str(self._definition).get_vocab()
        self.size = 1 + max(end_id, *token_to_id.values())
        self.dtype = np.dtype("<u2" if self.size <= 2**16 else "<u4")
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.bincount(
            list(token_to_id.values()), list(map(len, token_to_id))
        ).astype(np.uint16)
        self._remembered: tuple[pa.Array, pa.LargeListArray] | None = None

    def ids(self) -> Column:
        """Return the token ids of `text` followed by the EOS token, as `dtype` values serialized to bytes."""
        return map_text_shards(self._ids, "binary", _SHARD_BYTES)

    def count(self) -> Column:
        """Return the token count of `text`, including the EOS token."""
        return map_text_shards(self._count, "long", _SHARD_BYTES)

    def _ids(self, texts: pa.Array) -> pa.Array:
        encoded, piece_indices, bounds = self._encode(texts)
        counts = segment_sums(np.diff(encoded.offsets)[piece_indices], bounds)
        ids = np.insert(
            encoded.take(piece_indices).flatten().to_numpy(),
            np.cumsum(counts),
            self.end_id,
        )
        return to_binary_array(
            ids, lengths_to_offsets(counts + 1) * self.dtype.itemsize
        ).cast(pa.binary())

    def _count(self, texts: pa.Array) -> pa.Array:
        encoded, piece_indices, bounds = self._encode(texts)
        return pa.array(
            segment_sums(np.diff(encoded.offsets)[piece_indices], bounds) + 1
        )

    def _encode(
        self, texts: pa.Array
    ) -> tuple[pa.LargeListArray, np.ndarray, np.ndarray]:
        """Return token ids per distinct piece, each piece's dictionary index, and per-text offsets into the indices.

        Most words repeat, so each task caches recent pieces and encodes only cache misses.
        """
        texts = _ensure_valid_utf8(texts)
        if not self._encodes_by_word:
            encoded_texts = self._tokenize(texts.fill_null(""))
            return encoded_texts, np.arange(len(texts)), np.arange(len(texts) + 1)
        pieces, bounds = _split_at_word_boundaries(texts)
        cached_pieces, encoded = self._remembered or (
            pieces[:0],
            self._tokenize_pieces(pieces[:0]),
        )
        dict_encoded = pa.concat_arrays([cached_pieces, pieces]).dictionary_encode()
        encoded = pa.concat_arrays(
            [
                encoded,
                self._tokenize_pieces(dict_encoded.dictionary[len(cached_pieces) :]),
            ]
        )
        is_cache_full = (
            len(encoded) > _PIECE_CACHE_SIZE
            or dict_encoded.dictionary.nbytes > 4 * _SHARD_BYTES
        )
        self._remembered = None if is_cache_full else (dict_encoded.dictionary, encoded)
        return encoded, dict_encoded.indices.to_numpy()[len(cached_pieces) :], bounds

    def _tokenize_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Tokenize pieces in batches and split the ids by byte length. Space-prefixed pieces are safe to concatenate."""
        raw, offsets = to_bytes_and_offsets(pieces)
        is_batch_start = ~_is_leading_space(
            np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
        )[offsets]
        is_batch_start[:-1] |= np.diff(offsets) == 1
        is_batch_start[::_PIECES_PER_CALL] = True
        ids = self._tokenize(
            to_binary_array(raw, offsets[is_batch_start]).cast(pa.large_string())
        ).values.to_numpy()
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _tokenize(self, texts: pa.Array) -> pa.LargeListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text])[0].ids, self.dtype) for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.large_list(pa.from_numpy_dtype(self.dtype)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encodes_by_word(definition: dict) -> bool:
    """Check whether the tokenizer splits only on the standard byte-level regex, which never spans our split points."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and all(token["special"] for token in definition["added_tokens"])
    )


def _ensure_valid_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                (text or b"").decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def _is_leading_space(byte_classes: np.ndarray) -> np.ndarray:
    """Return a mask of spaces followed by a visible character, with one extra entry for the end offset."""
    mask = np.zeros(len(byte_classes) + 1, bool)
    mask[:-2] = (
        (byte_classes[:-1] == _SPACE)
        & (byte_classes[1:] != _SPACE)
        & (byte_classes[1:] != 0)
    )
    return mask


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces before a word's leading space, and between a letter and a following digit or symbol."""
    raw, text_starts = to_bytes_and_offsets(texts)
    byte_classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = _is_leading_space(byte_classes)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _SIGN)
    is_boundary[text_starts] = True
    split_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(raw, split_offsets), np.searchsorted(
        split_offsets, text_starts
    )
