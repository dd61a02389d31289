"""A vectorised byte-level BPE tokenizer with end-of-word suffixes.

The output matches the `tokenizers` library. Character classes (letter, number, whitespace) and
normalisation use that library's Unicode tables, since Python may use a different Unicode version.
"""

import heapq
import json
import os
import sys
from collections.abc import Callable
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from dockwise.errors import DockwiseError
from dockwise.llm.ragged import Ragged
from dockwise.llm.text import all_characters, classify_bytes, code_points, split_texts

DEFAULT_FILE = "word_bpe_49k.json"

# The pre-tokenization pattern of supported tokenizer files, and the contractions it matches.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _SPACE, _LETTER, _NUMBER = range(4)

# Bytes that map to themselves in byte-level vocabularies. The rest map sequentially from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Vectorised merging is quadratic in a word's byte length, so longer words use a heap.
_LONG_WORD_THRESHOLD = 96


class WordTokenizer:
    """NFC-normalises and lower-cases text, splits it into whitespace-free words and applies BPE."""

    def __init__(self, description: dict):
        _require_supported(description)
        model = description["model"]
        vocabulary = model["vocab"]
        end_suffix = model["end_of_word_suffix"]
        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        by_id = {
            token_id: token
            for token, token_id in (vocabulary | self.special_ids).items()
        }
        self.tokens = pa.array(
            [by_id.get(token_id) for token_id in range(max(by_id) + 1)]
        )
        self.ends_word = np.asarray(
            pc.ends_with(self.tokens, end_suffix).fill_null(False)
        )

        substitutes = map(chr, range(0x100, 0x200))
        byte_chars = [
            chr(n) if n in _PRINTABLE_BYTES else next(substitutes) for n in range(256)
        ]
        self._inner_ids = np.array([vocabulary[char] for char in byte_chars], np.int32)
        self._last_ids = np.array(
            [vocabulary[char + end_suffix] for char in byte_chars], np.int32
        )

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rank_of = {
            vocabulary[left] * len(self.tokens) + vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._ranks = np.array([*self._rank_of.values(), len(merges)], np.int32)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges]
        )

        self._classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for char_class, pattern in (
            (_SPACE, r"\s"),
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
        ):
            class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
            self._classes[code_points(class_filter.normalize_str(all_characters()))] = (
                char_class
            )

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a `tokenizers` JSON file, by default `word_bpe_49k.json` in `$TOKENIZER_DIR`."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise DockwiseError("Name a tokenizer file, or set TOKENIZER_DIR.")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        return cls(json.loads(file.read_text(encoding="utf-8")))

    def encode(
        self, texts: pa.Array, merge_fn: Callable[[Ragged], Ragged] | None = None
    ) -> Ragged:
        """Encode texts as token ids. If given, `merge_fn` replaces `merge` on distinct words."""
        segments, segment_indices = self._stretches(texts)
        words, word_indices = self._words(segments)
        ids = word_indices.expand((merge_fn or self.merge)(Ragged.of_bytes(words)))
        special = np.flatnonzero(
            pc.is_in(segments, pa.array([*self.special_ids], pa.string()))
        )
        special_ids = [
            [self.special_ids[token]] for token in segments.take(special).to_pylist()
        ]
        return segment_indices.expand(
            ids.replacing(special, Ragged.of_rows(special_ids))
        )

    def decode(self, ids: Ragged) -> pa.StringArray:
        """Decode each row of ids to space-separated tokens. Unknown ids are skipped."""
        is_token = np.append(self.tokens.is_valid(), False)
        is_known = is_token[np.clip(ids.values, -1, len(self.tokens))]
        ids = ids if is_known.all() else ids.where(is_known)
        offsets = pa.array(ids.offsets, pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.tokens.take(ids.values)), " "
        )

    def count_words(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Return the distinct words in the texts and their frequencies."""
        segments, segment_indices = self._stretches(texts)
        words, word_indices = self._words(segments)
        counts = np.bincount(segment_indices.values, minlength=len(segments))
        return words, np.bincount(
            word_indices.values, counts[word_indices.owners]
        ).astype(np.int64)

    def _stretches(self, texts: pa.Array) -> tuple[pa.StringArray, Ragged]:
        """Split on ASCII whitespace and special tokens into independently processed segments."""
        for token in self.special_ids:
            if pc.any(pc.match_substring_regex(texts, rf"\Q{token}\E")).as_py():
                texts = pc.replace_substring(texts, token, f" {token} ")
        lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = lists.flatten().dictionary_encode()
        return encoded.dictionary, Ragged(
            encoded.indices.to_numpy(), lists.offsets.to_numpy()
        )

    def _words(self, segments: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
        # Append a space to each segment so the contraction lookahead cannot cross its boundary.
        rows = Ragged.of_bytes(
            pc.binary_join_element_wise(_normalise(segments), " ", "")
        )
        data = rows.values
        classes = classify_bytes(data, self._classes)
        is_start = classes != rows.holding(classes).previous(_SPACE)
        is_start |= (classes == _NUMBER) & (data >> 6 != 0b10)
        apostrophes = np.flatnonzero(is_start & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(contraction):
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return split_texts(rows, is_start, classes != _SPACE)

    def merge(self, words: Ragged) -> Ragged:
        """Encode word bytes as token ids, always merging the leftmost lowest-rank pair first."""
        symbols = words.holding(self._inner_ids[words.values])
        ends = words.offsets[1:] - 1
        lengths = words.lengths
        symbols.values[ends] = self._last_ids[words.values[ends]]
        ids = np.full(len(words.values), -1, np.int32)

        # Batch words by symbol count, one per matrix column. Merged words join the next batch.
        max_length = lengths[lengths <= _LONG_WORD_THRESHOLD].max(initial=0)
        starts = np.empty(0, np.int64)
        matrix = np.empty((max_length, 0), np.int32)
        for length in range(max_length, 0, -1):
            indices = np.arange(length)[:, None]
            new_starts = words.offsets[:-1][lengths == length]
            starts = np.hstack([starts, new_starts])
            matrix = np.hstack([matrix, symbols.values[new_starts + indices]])
            is_done, merged = self._merge_once(matrix)
            ids[starts.compress(is_done) + indices] = matrix.compress(is_done, axis=1)
            starts, matrix = starts.compress(~is_done), merged

        long_rows = np.flatnonzero(lengths > _LONG_WORD_THRESHOLD)
        long_ids = Ragged.of_rows(
            [self._merge_long(symbols.row(i).tolist()) for i in long_rows]
        )
        return words.holding(ids).where(ids >= 0).replacing(long_rows, long_ids)

    def _merge_once(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of fully merged words, and the remaining words after one merge step."""
        if len(matrix) == 1:
            return np.ones(matrix.size, bool), matrix[:0]
        pairs = matrix[:-1] * np.int64(len(self.tokens)) + matrix[1:]
        ranks = self._ranks[self._pairs.get_indexer(pairs.ravel())].reshape(pairs.shape)
        indices = np.arange(len(pairs), dtype=np.int32)[:, None]
        min_rank, merge_pos = np.divmod(
            (ranks * _LONG_WORD_THRESHOLD + indices).min(axis=0), _LONG_WORD_THRESHOLD
        )
        can_merge = min_rank < len(self._merged_ids)
        matrix = matrix.compress(can_merge, axis=1)
        merge_pos = merge_pos.compress(can_merge)
        merged = matrix[1:] + (indices < merge_pos) * (matrix[:-1] - matrix[1:])
        merged[merge_pos, np.arange(len(merge_pos))] = self._merged_ids[
            min_rank.compress(can_merge)
        ]
        return ~can_merge, merged

    def _merge_long(self, symbols: list[int | None]) -> list[int]:
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == size:
                return None
            return self._rank_of.get(
                symbols[pos] * len(self.tokens) + symbols[next_pos[pos]]
            )

        heap = sorted(
            (rank, i) for i in range(size) if (rank := get_rank(i)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) != rank:
                continue
            symbols[pos], symbols[next_pos[pos]] = int(self._merged_ids[rank]), None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol is not None]


def _normalise(segments: pa.StringArray) -> pa.StringArray:
    is_non_ascii = pc.invert(pc.string_is_ascii(segments))
    lines = pc.binary_join_element_wise(segments.filter(is_non_ascii), "\n", "")
    normaliser = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    normalised = normaliser.normalize_str(
        Ragged.of_bytes(lines).values.tobytes().decode()
    )
    replacements = pc.split_pattern(pa.array([normalised]), "\n").flatten()[:-1]
    return pc.replace_with_mask(pc.ascii_lower(segments), is_non_ascii, replacements)


def _require_supported(description: dict) -> None:
    model = description["model"]
    steps = (description["normalizer"] or {}).get("normalizers", [])
    steps = steps + (description["pre_tokenizer"] or {}).get("pretokenizers", [])
    expected_steps = [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {"type": "Split", "pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed"},
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ]
    if not (
        len(steps) == len(expected_steps)
        and all(
            step == step | expected for step, expected in zip(steps, expected_steps)
        )
        and model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            t["normalized"] or t["single_word"] for t in description["added_tokens"]
        )
        and description["decoder"] is None
    ):
        raise DockwiseError(
            "Only lower-casing byte-level BPE with word ends is supported."
        )
