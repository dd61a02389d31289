"""Batch word splitting and hashing. Each distinct word is processed only once per batch."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash

from dockwise.llm.ragged import Ragged, lengths_to_offsets

_SURROGATES = slice(0xD800, 0xE000)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def all_characters() -> str:
    """Return a string containing every Unicode code point once, excluding surrogates."""
    points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    return points.tobytes().decode("utf-32-le")


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to its character class via a lookup table of one byte per code point."""
    result = np.frombuffer(
        bytearray(data).translate(classes[:256].tobytes()), classes.dtype
    )
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[non_ascii_indices]
    characters = code_points(non_ascii_bytes.tobytes().decode())
    result[non_ascii_indices] = classes[characters][
        np.cumsum(non_ascii_bytes >= 0xC0) - 1
    ]
    return result


def split_texts(
    texts: Ragged, is_start: np.ndarray, keep_mask: np.ndarray
) -> tuple[pa.StringArray, Ragged]:
    """Split UTF-8 rows before each byte flagged in `is_start`, dropping bytes not in `keep_mask`.

    Return a dictionary encoding: the distinct tokens, and each text's tokens as indices into them.
    """
    is_start = is_start & keep_mask
    data = texts.values[keep_mask]
    tokens = Ragged(data, np.append(np.flatnonzero(is_start[keep_mask]), len(data)))
    encoded = tokens.to_binaries().dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_start), texts.offsets)
    return encoded.dictionary.view(pa.string()), Ragged(
        encoded.indices.to_numpy(), offsets
    )


@cache
def _build_letter_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, bool)
    table[code_points("".join(regex.findall(r"[\p{L}\p{M}]+", all_characters())))] = (
        True
    )
    return table


def split_words(texts: pa.Array) -> tuple[pa.StringArray, Ragged]:
    """Split texts into lower-cased runs of letters and marks, encoded as in `split_texts`."""
    rows = Ragged.of_bytes(pc.utf8_lower(texts))
    is_letter = classify_bytes(rows.values, _build_letter_table())
    return split_texts(rows, ~rows.holding(is_letter).previous(False), is_letter)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each word."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64).view(np.int64)


def hash_words_and_prefixes(words: pa.Array, shortest: int, longest: int) -> Ragged:
    """Hash each word, followed by its proper prefixes of length `longest` down to `shortest`.

    A prefix represents the words that extend it, so it hashes differently from an identical word.
    """
    characters = code_points(Ragged.of_bytes(words).values.tobytes().decode())
    lengths = pc.utf8_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)
    offsets = lengths_to_offsets(
        1 + (lengths - shortest).clip(0, longest - shortest + 1)
    )
    hashes = np.empty(offsets[-1], np.int64)
    hashes[offsets[:-1]] = hash_words(words)
    rows = np.arange(len(words))
    prefix_hashes = np.zeros(len(words), np.int64)
    for length in range(1, longest + 1):
        is_longer = lengths[rows] > length
        rows = rows[is_longer]
        prefix_hashes = combined(
            prefix_hashes[is_longer], characters[starts[rows] + length - 1]
        )
        if length >= shortest:
            hashes[offsets[rows + 1] - 1 - (length - shortest)] = prefix_hashes
    return Ragged(hashes, offsets)


def combined(hashes: np.ndarray, following: np.ndarray | int) -> np.ndarray:
    """Combine each 64-bit hash with the following integer into an order-sensitive hash."""
    mixed = hashes.view(np.uint64) * _GOLDEN_RATIO + np.asarray(following).astype(
        np.uint64
    )
    mixed ^= mixed >> np.uint64(29)
    return (mixed * _GOLDEN_RATIO).view(np.int64)
