"""Encode texts with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from boardwatch.llm.piece_cache import PieceCache
from boardwatch.llm.texts import (
    binary_array,
    sizes_to_offsets,
    decode_texts,
    flatten,
    batch_slices,
)

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 1 << 23
_CACHE_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 12
_BYTES_PER_BLOCK = 1 << 18
# The first two UTF-8 bytes of every non-ASCII whitespace character.
_UNICODE_SPACE_PREFIXES = [0xC285, 0xC2A0, 0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380]
# Synthetic text covering the whitespace, marks and scripts that tokenizers handle differently.
_PROBE_TEXT = "It's  1,5 m² of the   café's ΟΔΟΣ e \u0301 x\n\n y \t z... So, a.\nB\nc 日本 語 'll do   "


class Encoder:
    """Encode texts to the same token ids as the tokenizer, without adding special tokens.

    Most tokenizers never merge across word boundaries, so texts are split at those boundaries and
    the ids of each distinct piece are stored in a bounded cache. If splitting changes the ids of a
    probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        self._cut_words = False
        self._token_bytes: np.ndarray | None = None
        self._known: PieceCache | None = None

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of `utf8` texts, with `end_id` after each, and their offsets.

        Splitting uses many times the text's size in memory, so it is done in small blocks.
        """
        if self._tokenizer is None:
            self._load()
        blocks = [
            texts[rows] for rows in batch_slices(flatten(texts)[1], _BYTES_PER_BLOCK)
        ] or [texts]
        ids, sizes = [], []
        for block in blocks:
            block_ids, offsets = self._encode(block, self._cut_words)
            ids.append(np.insert(block_ids, offsets[1:], end_id))
            sizes.append(np.diff(offsets) + 1)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes))

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = PieceCache(_CACHE_BYTES)
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([" a ".join([_PROBE_TEXT, *added]).encode()])
        (split_ids, _), (unsplit_ids, _) = self._encode(probe, True), self._encode(
            probe, False
        )
        self._cut_words = np.array_equal(split_ids, unsplit_ids)
        if self._cut_words:
            self._token_bytes = _token_bytes(self._tokenizer)

    def _encode(
        self, texts: pa.Array, split_words: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces, starts = _split_into_pieces(texts, split_words)
        encoded_pieces = self._known.look_up(pieces.dictionary, self._tokenize)
        data, byte_offsets = flatten(encoded_pieces.take(pieces.indices))
        return data.view(ID_TYPE), byte_offsets[starts] // ID_TYPE.itemsize

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        slices = batch_slices(flatten(pieces)[1], _BYTES_PER_CALL)
        tokenize = (
            self._tokenize_apart if self._token_bytes is None else self._tokenize_joined
        )
        return pa.concat_arrays([tokenize(pieces[rows]) for rows in slices])

    def _tokenize_apart(self, pieces: pa.Array) -> pa.Array:
        texts = decode_texts(pieces)
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int64), np.arange(len(pieces) + 1)
        )
        return binary_array(np.array(encoding.ids, ID_TYPE), offsets)

    def _tokenize_joined(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces concatenated at safe word boundaries to reduce per-input overhead.

        Piece boundaries are recovered from token byte lengths, unless any bytes were replaced.
        """
        data, offsets = flatten(pieces)
        splits = offsets[1:-1]
        can_join = (data.take(splits) == ord(" ")) & (np.diff(offsets)[1:] > 1)
        can_join &= _non_whitespace_mask(data).take(splits + 1, mode="clip")
        texts = decode_texts(
            binary_array(data, np.concatenate(([0], splits[~can_join], offsets[-1:])))
        )
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        byte_offsets = sizes_to_offsets(self._token_bytes.take(ids))
        id_offsets = np.searchsorted(byte_offsets, offsets)
        if byte_offsets[-1] != len(data) or not np.array_equal(
            byte_offsets[id_offsets], offsets
        ):
            return self._tokenize_apart(pieces)
        return binary_array(ids, id_offsets)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length for each token id, or None if tokens may not preserve input bytes."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    if not vocabulary.keys() >= set(ByteLevel.alphabet()):
        return None
    sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        if token.lstrip or token.rstrip:
            return None
        sizes[token_id] = len(token.content.encode())
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _split_into_pieces(
    texts: pa.Array, split_words: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded pieces of `utf8` texts and each text's offsets into them."""
    data, offsets = flatten(texts)
    is_split = (
        _word_boundary_mask(data, offsets)
        if split_words
        else np.zeros(len(data) + 1, bool)
    )
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return binary_array(data, splits).dictionary_encode(), np.searchsorted(
        splits, offsets
    )


def _non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in characters that no tokenizer treats as whitespace."""
    non_space = (data > 0x20) & (data != 0x7F)
    starts = np.flatnonzero((data[:-1] == 0xC2) | (data[:-1] - np.uint8(0xE1) < 3))
    if len(starts):
        starts = starts[
            np.isin(
                data[starts].astype(int) << 8 | data[starts + 1],
                _UNICODE_SPACE_PREFIXES,
            )
        ]
        non_space.put(starts[:, None] + np.arange(3), False, mode="clip")
    return non_space


def _word_boundary_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of safe split offsets, excluding any where a whitespace token may continue."""
    non_space = _non_whitespace_mask(data)
    non_space[offsets[offsets < len(data)]] = False
    space = data == ord(" ")
    newline = data == ord("\n")
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = non_space[:-1] & (space | newline)[1:]
    is_split[1:-1] |= letter[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_split[:-2] |= space[:-1] & non_space[1:]
    is_split[2:-1] |= non_space[:-2] & newline[1:-1] & non_space[2:]
    return is_split


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    The encoder is stored in the broadcast value, so a Python worker reuses its cache across tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"definition": file.read()})
    return lambda: shared.value.setdefault(
        "encoder", Encoder(shared.value["definition"])
    )
