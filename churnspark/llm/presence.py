"""Sparse binary document-term matrix. Memory use scales with the number of nonzero entries."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np

# Process texts in blocks to keep temporary arrays small.
_TEXTS_PER_BLOCK = 2048


class TermPresenceMatrix(NamedTuple):
    """CSR-style matrix: ``places`` holds the concatenated term indices and ``lengths`` the term count per text."""

    places: np.ndarray
    lengths: np.ndarray
    n_terms: int

    @classmethod
    def from_places(cls, term_indices: Sequence[Sequence[int]], n_terms: int) -> Self:
        """Build a matrix with one row per list of distinct term indices."""
        indices = np.concatenate(
            [[], *term_indices], dtype=np.min_scalar_type(n_terms), casting="unsafe"
        )
        return cls(
            indices, np.array([len(row) for row in term_indices], np.intp), n_terms
        )

    @classmethod
    def of(cls, matrix: Self | np.ndarray) -> Self:
        """Convert a dense boolean array to a sparse matrix, or return an existing instance unchanged."""
        if isinstance(matrix, cls):
            return matrix
        return cls.from_places(list(map(np.flatnonzero, matrix)), matrix.shape[1])

    def sum_per_text(self, term_values: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one value per term."""
        sums = np.zeros(len(self.lengths))
        for rows, indices in self._blocks():
            sums[rows] = _segment_sums(term_values.take(indices), self.lengths[rows])
        return sums

    def sum_per_term(self, text_values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per text."""
        sums = np.zeros(self.n_terms)
        for rows, indices in self._blocks():
            sums += np.bincount(
                indices, text_values[rows].repeat(self.lengths[rows]), self.n_terms
            )
        return sums

    def only(self, text_mask: np.ndarray, term_mask: np.ndarray) -> Self:
        """Filter rows by ``text_mask`` and their entries by ``term_mask``. Term indices are unchanged."""
        index_blocks = [self.places[:0]]
        lengths = np.zeros_like(self.lengths)
        for rows, indices in self._blocks():
            entry_mask = term_mask.take(indices) & text_mask[rows].repeat(
                self.lengths[rows]
            )
            index_blocks.append(indices.compress(entry_mask))
            lengths[rows] = _segment_sums(entry_mask, self.lengths[rows])
        return self._replace(
            places=np.concatenate(index_blocks), lengths=lengths[text_mask]
        )

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray]]:
        end = 0
        for first_row in range(0, len(self.lengths), _TEXTS_PER_BLOCK):
            rows = slice(first_row, first_row + _TEXTS_PER_BLOCK)
            start, end = end, end + self.lengths[rows].sum()
            yield rows, self.places[start:end]


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(lengths))
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, (lengths.cumsum() - lengths)[is_nonempty]
    )
    return sums
