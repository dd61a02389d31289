"""A BM25 inverted index over one shard of documents, with support for document removal."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from dockwise.llm.ragged import Ragged, spans

# Term frequency saturation (k1) and document length normalisation (b).
_K1 = 1.2
_B = 0.75


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide statistics that make BM25 scores comparable across shards."""

    rarities: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_frequencies: np.ndarray, num_documents: int, num_words: int
    ) -> Self:
        """Compute IDF and mean document length. Terms in at least half the documents get zero IDF."""
        odds = (num_documents - doc_frequencies + 0.5) / (doc_frequencies + 0.5)
        idf = np.log(np.maximum(odds, 1)).astype(np.float32)
        return cls(idf, max(num_words, 1) / max(num_documents, 1))


def count_term_frequencies(
    documents: Ragged,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, document index and frequency of each posting, sorted by term."""
    occurrences = documents.values.astype(np.int64) << 32 | documents.owners
    pairs, frequencies = np.unique(occurrences, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, frequencies


class InvertedIndex:
    """Postings sorted by term, each with a precomputed BM25 weight."""

    def __init__(self, documents: Ragged, statistics: CorpusStatistics):
        filtered_documents = documents.where(statistics.rarities[documents.values] > 0)
        terms, self._holders, frequencies = count_term_frequencies(filtered_documents)
        relative_lengths = documents.lengths / statistics.mean_length
        length_norms = _K1 * (1 - _B + _B * relative_lengths)
        saturated_tf = (
            frequencies * (_K1 + 1) / (frequencies + length_norms[self._holders])
        )
        self._weights = statistics.rarities[terms] * saturated_tf

        is_term_start = np.diff(terms, prepend=-1) != 0
        self._bounds = np.append(np.flatnonzero(is_term_start), len(terms))
        postings_by_doc = np.sort(self._holders << 32 | np.cumsum(is_term_start) - 1)
        offsets = np.searchsorted(postings_by_doc, np.arange(len(documents) + 1) << 32)
        self._lists_of = Ragged(postings_by_doc & 0xFFFFFFFF, offsets)

        self.unused = np.ones(len(documents), bool)
        self._indexed = len(documents)

    def take(self, doc_indices: np.ndarray) -> None:
        """Mark documents as used, and compact the postings once half the indexed documents are used."""
        self.unused[doc_indices] = False
        num_unused = np.count_nonzero(self.unused)
        if num_unused <= self._indexed // 2:
            live_postings = np.flatnonzero(self.unused[self._holders])
            self._holders, self._weights = (
                self._holders[live_postings],
                self._weights[live_postings],
            )
            self._bounds, self._indexed = (
                np.searchsorted(live_postings, self._bounds),
                num_unused,
            )

    def neighbours(self, seed: int) -> np.ndarray:
        """Rank all unused documents by BM25 against the seed document's terms, with stable ties."""
        list_ids = self._lists_of.row(seed)
        postings = spans(
            self._bounds[list_ids], self._bounds[list_ids + 1] - self._bounds[list_ids]
        )
        scores = np.bincount(
            self._holders[postings], self._weights[postings], len(self.unused)
        )
        candidates = np.flatnonzero(self.unused)
        return candidates[np.argsort(-scores[candidates], kind="stable")]
