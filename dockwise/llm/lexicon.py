"""A minimal acyclic finite-state transducer (FST) that maps word bytes to token ids.

Each arc emits the common id prefix of all words that pass through it, as early as possible, so words
share states both for prefixes and for suffixes with the same output (Mihov and Maurel, 2001).
The FST is stored as flat arrays in one memory-mapped file, shared by all workers on a machine.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

from dockwise.errors import DockwiseError
from dockwise.llm.ragged import Ragged, group_by_row

# This byte never occurs in UTF-8, so it is a safe end-of-word sentinel.
_END_OF_WORD = 0xFF
_INT_DTYPE = np.dtype("<i4")
_MAX_STATES = 1 << 23

_Entry = tuple[bytes, tuple[int, ...]]


def compile_lexicon(ids_by_word: Mapping[bytes, tuple[int, ...]]) -> bytes:
    """Build and serialise the minimal transducer that maps the given words to their ids."""
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
        """Return the state id for entries that share `depth` bytes and `num_emitted` token ids."""
        arcs = []
        for byte, group in groupby(entries, lambda entry: entry[0][depth]):
            branch = list(group)
            common_prefix = os.path.commonprefix([ids for _, ids in branch])
            target = (
                0
                if byte == _END_OF_WORD
                else build_state(branch, depth + 1, len(common_prefix))
            )
            arcs.append((byte, common_prefix[num_emitted:], target))
        return states.setdefault(tuple(arcs), len(states))

    root = build_state(
        sorted(
            (word + bytes([_END_OF_WORD]), ids) for word, ids in ids_by_word.items()
        ),
        0,
        0,
    )
    if len(states) > _MAX_STATES:
        raise DockwiseError("The lexicon has too many words for one transducer.")
    keys = [state << 8 | byte for arcs, state in states.items() for byte, _, _ in arcs]
    targets = [target for arcs in states for _, _, target in arcs]
    outputs = Ragged.of_rows([ids for arcs in states for _, ids, _ in arcs])
    sections = [root, len(keys)], keys, targets, outputs.offsets, outputs.values
    return b"".join(np.asarray(section, _INT_DTYPE).tobytes() for section in sections)


@dataclass(frozen=True)
class Lexicon:
    """The transducer's arcs, sorted by the key `256 * source_state + byte`."""

    root: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def mapped(cls, path: str) -> Self:
        """Memory-map a compiled lexicon file without reading or copying it."""
        data = np.asarray(np.memmap(path, _INT_DTYPE, "r"))
        root, num_arcs = data[:2].tolist()
        keys, targets, offsets, ids = np.split(
            data[2:], [num_arcs, 2 * num_arcs, 3 * num_arcs + 1]
        )
        return cls(root, keys, targets, Ragged(ids, offsets))

    def look_up(self, words: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the ids and a known-word mask for a batch of words. Unknown words get no ids."""
        is_known = np.zeros(len(words), bool)
        terminated = np.insert(words.values, words.offsets[1:], _END_OF_WORD)
        active = np.arange(len(words) if len(self.keys) else 0)
        positions = words.offsets[active] + active
        states = np.full(len(active), self.root, _INT_DTYPE)
        output_words = [active[:0]]
        output_arcs = [active[:0]]
        while len(active):
            keys = states << 8 | terminated[positions]
            arcs = np.searchsorted(self.keys[:-1], keys)
            matched = self.keys[arcs] == keys
            at_end = terminated[positions] == _END_OF_WORD
            is_known[active[matched & at_end]] = True
            has_output = matched & (
                self.outputs.offsets[arcs] < self.outputs.offsets[arcs + 1]
            )
            output_words.append(active[has_output])
            output_arcs.append(arcs[has_output])
            pending = matched & ~at_end
            active = active[pending]
            positions = positions[pending] + 1
            states = self.targets[arcs[pending]]
        word_indices = np.concatenate(output_words)
        arcs = np.concatenate(output_arcs)
        accepted = is_known[word_indices]
        return (
            group_by_row(word_indices[accepted], arcs[accepted], len(words)).expand(
                self.outputs
            ),
            is_known,
        )
