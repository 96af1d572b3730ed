"""Exact nearest-neighbour search over sparse non-negative vectors, using a block-max inverted index.

Based on Ding and Suel (2011). The indexed vectors are split into blocks, and each term's posting list stores
its maximum weight per block. These maxima give an upper bound on a query's scores in each block. Blocks are
scanned in descending order of upper bound, stopping at the first one that cannot improve the top-k results.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from barmill.llm.arrays import offsets_of, parent_indices, concat_ranges, chunk_bounds

BLOCK_SIZE = 128

_QUERY_TERMS_PER_BATCH = 4096
# Upper bounds and scores are summed in different orders, so allow for floating-point error when comparing them.
_ROUNDING_TOLERANCE = 1e-9


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: ``offsets`` groups the sorted ``terms`` and their ``weights`` by row."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def rows(self, row_indices: np.ndarray) -> SparseVectors:
        lengths = np.diff(self.offsets)[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return SparseVectors(
            self.terms[entries], self.weights[entries], offsets_of(lengths)
        )


class BlockMaxIndex:
    """Block-max inverted index over sparse vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(
        self, vectors: SparseVectors, num_terms: int, block_size: int = BLOCK_SIZE
    ) -> None:
        self._block_size = block_size
        self._blocks = (len(vectors.offsets) - 1) // block_size + 1
        block_ids, positions = np.divmod(parent_indices(vectors.offsets), block_size)
        term_block_keys = vectors.terms.astype(np.int64) * self._blocks + block_ids
        order = np.argsort(term_block_keys, kind="stable")
        self._places = positions[order]
        self._weights = vectors.weights[order]
        self._parts = offsets_of(
            np.bincount(term_block_keys, minlength=num_terms * self._blocks)
        )
        self._maxima = np.zeros((num_terms, self._blocks))
        np.maximum.at(self._maxima, (vectors.terms, block_ids), vectors.weights)

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows by positive dot product for each query, along with their scores.

        Ties are broken by lowest row index. Results with fewer than ``k`` matches are padded with row -1 and score 0.
        """
        rows = np.full((len(queries.offsets) - 1, k), -1)
        scores = np.zeros(rows.shape)
        for start, end in chunk_bounds(queries.offsets, _QUERY_TERMS_PER_BATCH):
            query_ids = start + np.flatnonzero(
                np.diff(queries.offsets[start : end + 1])
            )
            rows[query_ids], scores[query_ids] = self._search(
                queries.rows(query_ids), k
            )
        return rows, scores

    def _search(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        upper_bounds = np.add.reduceat(
            self._maxima[queries.terms] * queries.weights[:, None], queries.offsets[:-1]
        )
        rows = np.full((len(upper_bounds), k), -1)
        scores = np.zeros(rows.shape)
        active_ids = np.arange(len(upper_bounds))
        for block_ids in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active_ids, block_ids[active_ids]]
            active_ids = active_ids[
                (upper_bound > 0)
                & (upper_bound + _ROUNDING_TOLERANCE >= scores[active_ids, -1])
            ]
            if len(active_ids) == 0:
                break
            block_scores = self._block_scores(
                queries.rows(active_ids), block_ids[active_ids]
            )
            can_improve = block_scores.max(axis=1) >= scores[active_ids, -1]
            update_ids = active_ids[can_improve]
            block_rows = block_ids[update_ids, None] * self._block_size + np.arange(
                self._block_size
            )
            candidate_rows = np.hstack((rows[update_ids], block_rows))
            candidate_scores = np.hstack(
                (scores[update_ids], block_scores[can_improve])
            )
            top_k = np.lexsort((candidate_rows, -candidate_scores))[:, :k]
            rows[update_ids] = np.take_along_axis(candidate_rows, top_k, axis=1)
            scores[update_ids] = np.take_along_axis(candidate_scores, top_k, axis=1)
        return rows, scores

    def _block_scores(
        self, queries: SparseVectors, block_ids: np.ndarray
    ) -> np.ndarray:
        """Compute each query's dot product with every row in its block, using the block's postings for its terms."""
        query_ids = parent_indices(queries.offsets)
        term_block_keys = (
            queries.terms.astype(np.int64) * self._blocks + block_ids[query_ids]
        )
        lengths = self._parts[term_block_keys + 1] - self._parts[term_block_keys]
        postings = concat_ranges(self._parts[term_block_keys], lengths)
        flat_indices = (
            np.repeat(query_ids * self._block_size, lengths) + self._places[postings]
        )
        products = np.repeat(queries.weights, lengths) * self._weights[postings]
        return np.bincount(
            flat_indices, products, len(block_ids) * self._block_size
        ).reshape(len(block_ids), -1)
