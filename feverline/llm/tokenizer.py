"""Tokenization with the ``tokenizers`` library, with caching so that each distinct word is encoded only once."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feverline.llm.arrays import (
    to_binary_array,
    split_batches_by_size,
    get_bytes_and_offsets,
    hashes,
    lengths_to_offsets,
)

_BATCH_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_BEFORE_PAIR, _WITHIN_PAIR = 1, 2
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Split pattern used by CLIP-family tokenizers. Its matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local tokenizer file to the executors. Each worker's copy also caches the words it has encoded."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield document ids, flattened token ids and per-document token counts for batches of ``doc_id`` and ``text``."""
    state = tokenizer.value
    if "encoder" not in state:
        state["encoder"] = WordCachingEncoder(state["definition"])
    for batch in split_batches_by_size(batches, "text", _BATCH_BYTES):
        ids, offsets = state["encoder"].encode(batch["text"])
        yield batch["doc_id"], np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
    # The worker outlives its task, and the allocator would otherwise retain the batches' memory.
    pa.default_memory_pool().release_unused()


class WordCachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Texts are split before each space or line feed that precedes a visible character, and between letters and other
    ASCII characters, if the tokenizer is known to treat those as token boundaries. Other tokenizers get whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._cuts = _build_byte_pair_split_table(config).ravel()
        self._separator = (
            next(_iter_separator_tokens(config), None) if self._cuts.any() else None
        )
        self._cache = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of UTF-8 texts and each text's offset into them."""
        data, text_offsets = get_bytes_and_offsets(texts)
        split_flags = self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        # Ignore byte pairs that span two texts.
        is_boundary[:-2] |= (split_flags & _BEFORE_PAIR > 0) & ~is_boundary[1:-1]
        is_boundary[1:-1] |= split_flags & _WITHIN_PAIR > 0
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, calling the tokenizer only for cache misses."""
        keys = hashes(words)
        hits, cached_ids = self._cache.find(words, keys)
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        chunks = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [cached_ids, *(self._encode_apart(chunk.to_pylist()) for chunk in chunks)]
        )
        self._cache.add(new_words, keys[misses], ids[len(hits) :])

        rows = np.empty(len(words), np.intp)
        rows[np.concatenate([hits, misses])] = np.arange(len(words))
        return ids.take(rows)

    def _encode_apart(self, words: list[bytes]) -> pa.Array:
        """Encode each word independently, joining them with a special token into one input where possible.

        This works because special tokens are split off before any other step, and is twice as fast as a call per word.
        """
        if self._separator and self._separator.encode() not in b"".join(words):
            [ids] = self._ids(
                [self._separator.encode().join([*words, b""]).decode(errors="replace")]
            )
            ends = np.flatnonzero(ids == self._tokenizer.token_to_id(self._separator))
            if len(ends) == len(words):
                return _to_large_binary_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))) * 4
                )
        word_ids = self._ids([word.decode(errors="replace") for word in words])
        return _to_large_binary_array(
            np.concatenate(word_ids),
            lengths_to_offsets([ids.nbytes for ids in word_ids]),
        )

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in encodings]


class _WordCache:
    """Non-evicting token id cache capped at ``_CACHE_BYTES``. Words are looked up by hash, then compared bytewise."""

    def __init__(self) -> None:
        self._words = _AppendOnlyBinaryArray()
        self._ids = _AppendOnlyBinaryArray()
        self._sorted_keys = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)

    def find(self, words: pa.Array, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return the indices and token ids of the cache hits in ``words``, given their hashes in ``keys``."""
        indices = np.argsort(keys)
        slots = np.searchsorted(self._sorted_keys, keys[indices])
        indices, slots = (array[slots < len(self._rows)] for array in (indices, slots))
        same_key = self._sorted_keys[slots] == keys[indices]
        indices, rows = indices[same_key], self._rows[slots[same_key]]
        same_word = np.asarray(pc.equal(self._words.take(rows), words.take(indices)))
        return indices[same_word], self._ids.take(rows[same_word])

    def add(self, words: pa.Array, keys: np.ndarray, ids: pa.Array) -> None:
        if (
            sum(array.nbytes for array in (self._words, self._ids, words, ids))
            > _CACHE_BYTES
        ):
            return
        order = np.argsort(keys)
        slots = np.searchsorted(self._sorted_keys, keys[order])
        self._sorted_keys = np.insert(self._sorted_keys, slots, keys[order])
        self._rows = np.insert(self._rows, slots, len(self._rows) + order)
        self._words.extend(words)
        self._ids.extend(ids)


class _AppendOnlyBinaryArray:
    """Binary values in a preallocated buffer, so appends never move them. Unwritten pages use no physical memory."""

    def __init__(self) -> None:
        self._data = np.empty(_CACHE_BYTES, np.uint8)
        self._offsets = np.zeros(1, np.int64)

    @property
    def nbytes(self) -> int:
        return self._offsets[-1] + self._offsets.nbytes

    def extend(self, values: pa.Array) -> None:
        (data, offsets), end = get_bytes_and_offsets(values), self._offsets[-1]
        self._data[end : end + len(data)] = data
        self._offsets = np.append(self._offsets, end + offsets[1:])

    def take(self, rows: np.ndarray) -> pa.Array:
        return _to_large_binary_array(self._data, self._offsets).take(rows)


def _to_large_binary_array(
    data: np.ndarray, byte_offsets: np.ndarray
) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def _build_byte_pair_split_table(definition: dict) -> np.ndarray:
    """Build a lookup table of whether text may be split before each byte pair, within it, or both."""
    split_table = np.zeros((256, 256), np.uint8)
    starts_word = _build_word_start_mask(definition)
    if _can_split_within_words(definition):
        letters = list(ascii_letters.encode())
        non_letters = list((digits + punctuation).encode())
        split_table[np.ix_(letters, non_letters)] = split_table[
            np.ix_(non_letters, letters)
        ] = _WITHIN_PAIR
        # An apostrophe may start a contraction.
        split_table[ord("'")] = 0
        # Unlike a space, the last line feed before a word merges with neither that word nor the preceding whitespace.
        split_table[ord("\n"), starts_word] = _BEFORE_PAIR | _WITHIN_PAIR
        for token in definition["added_tokens"]:
            for pair in pairwise(token["content"].encode()):
                split_table[pair] = 0
    split_table[ord(" "), starts_word] = _BEFORE_PAIR
    return split_table


def _can_split_within_words(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    added_tokens = definition["added_tokens"]
    if any(
        "\n" in token["content"] or token["normalized"] or token["single_word"]
        for token in added_tokens
    ):
        return False
    adds_spaces = any(step.get("add_prefix_space") for step in (first, *rest))
    return (
        _encodes_words_independently(definition)
        and not adds_spaces
        and all(step["type"] == "ByteLevel" for step in rest)
    )


def _build_word_start_mask(definition: dict) -> np.ndarray:
    """Return, for each byte value, whether text may be split before a space followed by that byte."""
    allowed = (np.arange(256) > ord(" ")) & _encodes_words_independently(definition)
    allowed[list(_UNICODE_SPACE_LEAD_BYTES)] = False
    allowed[[token["content"].encode()[0] for token in definition["added_tokens"]]] = (
        False
    )
    return allowed


def _iter_separator_tokens(definition: dict) -> Iterator[str]:
    """Yield the added tokens that match in any context and cannot overlap themselves."""
    for token in definition["added_tokens"]:
        if (
            re.fullmatch("<[^<>]+>", token["content"])
            and not token["normalized"]
            and not token["single_word"]
        ):
            yield token["content"]


def _encodes_words_independently(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    first_split = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    if any(
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in definition["added_tokens"]
    ):
        return False
    if first_split.get("type") == "ByteLevel":
        return normalizer is None and first_split.get("use_regex", True)
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    per_word_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return first_split == word_split and all(
        step in per_word_normalizers for step in steps
    )
