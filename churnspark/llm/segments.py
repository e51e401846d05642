"""Pigeonhole signatures for the Jaccard similarity join (based on Deng, Li, Wen and Feng, 2015).

Two sets that meet the similarity threshold differ in at most H elements, where H depends on their sizes. Elements
are hash-partitioned into segments, and the probing set allocates a budget of H + 1 points, at most two per segment.
Similar sets must then match exactly in some one-point segment, or differ by at most one element in some two-point
segment. It is therefore enough to index each set's segments and their one-deletion variants.

Sets of similar size are grouped into a band and use the same number of segments. Each set is indexed in its own
band and probes the bands that could contain a match of equal or smaller size. Elements unique to one set are
excluded: each is a guaranteed mismatch and reduces the probing set's budget by one point.
"""

from bisect import bisect_right

import numpy as np

from churnspark.llm.shingles import mix64, run_start_mask

# Segments added to the required H + 1, so that even very small sets can avoid probing with an empty segment.
_EXTRA_SEGMENTS = 8
_ONE_DELETION_FLAG = np.uint64(1 << 63)
_NO_SIGNATURES = np.zeros(0, np.uint64)


class Segmenter:
    """Generates signatures for finding sets with a Jaccard similarity of at least ``percent``.

    A segment's signature is the sum of its elements plus a constant for the band and segment, so deleting an
    element takes a single subtraction.
    """

    def __init__(self, percent: int):
        if not 0 < percent <= 100:
            raise ValueError(f"The similarity must be 1 to 100 percent, not {percent}")
        self.percent = percent
        self._band_starts = [1]
        while (start := self._band_starts[-1]) < 2**32:
            self._band_starts.append(start * 100 // min(percent, 80) + 1)

    def index_signatures(self, elements: np.ndarray, size: int) -> np.ndarray:
        """Return a set's index signatures, given its total ``size`` and the ``elements`` it shares with other sets."""
        segment_ids, hashes = self._parts(elements, self._band(size))
        return np.concatenate(
            [hashes, (hashes[segment_ids] - elements) ^ _ONE_DELETION_FLAG]
        )

    def probe_signatures(
        self, elements: np.ndarray, frequencies: np.ndarray, size: int
    ) -> np.ndarray:
        """Return probe signatures such that every similar set of equal or smaller size matches at least one.

        ``frequencies`` holds the number of sets that contain each element.
        """
        percent = self.percent
        min_size = -(-size * percent // 100)
        max_size = min(size, len(elements) * (100 + percent) // percent - size)
        signatures = [_NO_SIGNATURES]
        for band in (
            range(self._band(min_size), self._band(max_size) + 1)
            if min_size <= max_size
            else ()
        ):
            candidate_size = min(max_size, self._band_starts[band + 1] - 1)
            max_differences = (size + candidate_size) * (100 - percent) // (
                100 + percent
            ) - (size - len(elements))
            segment_ids, hashes = self._parts(elements, band)
            points = allocate_points(
                segment_ids, frequencies, len(hashes), max(max_differences + 1, 0)
            )
            deletion_hashes = (hashes[segment_ids] - elements)[points[segment_ids] == 2]
            signatures += [
                hashes[points > 0],
                hashes[points == 2] ^ _ONE_DELETION_FLAG,
                deletion_hashes,
            ]
        return np.concatenate(signatures)

    def _band(self, size: int) -> int:
        return bisect_right(self._band_starts, size) - 1

    def _parts(self, elements: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment id of each element and the signature of each segment."""
        max_differences = (
            (self._band_starts[band + 1] - 1) * (100 - self.percent) // self.percent
        )
        n_segments = max_differences + 1 + _EXTRA_SEGMENTS
        segment_ids = (elements % np.uint64(n_segments)).astype(np.intp)
        hashes = mix64(
            np.arange(1, n_segments + 1, dtype=np.uint64) + np.uint64(band << 40)
        )
        np.add.at(hashes, segment_ids, elements)
        return segment_ids, hashes


def allocate_points(
    segment_ids: np.ndarray, frequencies: np.ndarray, n_segments: int, n_points: int
) -> np.ndarray:
    """Allocate ``n_points`` across segments (0, 1 or 2 each) to minimize the number of candidate sets.

    A segment's first point matches at most the sets containing its rarest element. The second point allows that
    element to be missing, adding at most the sets containing the second rarest. A segment with no such element
    would match an entire band. A second point never costs less than the first, so greedy selection is optimal, and
    boilerplate is probed only by sets that contain little else.
    """
    order = np.lexsort((frequencies, segment_ids))
    segment_ids = segment_ids[order]
    frequencies = frequencies[order]
    is_rarest = run_start_mask(segment_ids)
    costs = np.full((2, n_segments), np.inf)
    for level, mask in enumerate((is_rarest, np.roll(is_rarest, 1) & ~is_rarest)):
        costs[level, segment_ids[mask]] = frequencies[mask]
    return np.bincount(
        np.argsort(costs.ravel(), kind="stable")[:n_points] % n_segments,
        minlength=n_segments,
    )
