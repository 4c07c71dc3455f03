"""MinHash sketches of word shingles, and a sequential Bayesian test for comparing them.

The test follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity
search" (2012). A sketch stores one byte of each MinHash value (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.llm.words import RaggedArray, hash_shingles, hash_words, index_words, mix64

# Number of hash values compared between consecutive posterior checks.
_HASHES_PER_STEP = 32
# Probability that two different hash values collide in the byte stored in the sketch.
_COLLISION_PROBABILITY = 1 / 256
_POSTERIOR_POINTS = 4_000


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH parameters, including the similarity threshold and the false negative tolerance.

    A pair is pruned once the posterior probability that its similarity reaches ``threshold`` is below ``tolerance``.
    Bands are as wide as possible while a pair at the threshold misses all of them with probability <= ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_hashes: int = 160
    tolerance: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and min(self.shingle_words, self.n_hashes) > 0
        ):
            raise ValueError(
                f"threshold and tolerance must lie between 0 and 1, and sizes be positive: {self}"
            )

    @cached_property
    def band_width(self) -> int:
        """The number of MinHash values per LSH band."""
        widths = range(1, self.n_hashes + 1)
        valid = (
            width
            for width in widths
            if (1 - self.threshold**width) ** (self.n_hashes // width) <= self.tolerance
        )
        return max(valid, default=1)

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to avoid pruning, keyed by number of hashes compared, under a uniform prior."""
        similarity = np.linspace(0, 1, _POSTERIOR_POINTS + 1)
        match_prob = np.minimum(
            similarity + (1 - similarity) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        min_matches = {}
        for n_compared in [
            *range(_HASHES_PER_STEP, self.n_hashes, _HASHES_PER_STEP),
            self.n_hashes,
        ]:
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, similarity >= self.threshold].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches[n_compared] = int(np.argmax(tail_prob >= self.tolerance))
        return min_matches

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's 64-bit shingle hashes, with duplicates. Words are split on whitespace and lowercased."""
        words, word_indices = index_words(pc.utf8_split_whitespace(texts))
        hashes = hash_words(pc.utf8_lower(words))[word_indices.values]
        return hash_shingles(
            RaggedArray(hashes, word_indices.sizes), self.shingle_words
        )

    def sketch(self, shingles: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sketch bytes and per-band LSH buckets for each row of ``shingles``. Rows must be non-empty."""
        values = (mix64(shingles.values) >> 32).astype(np.uint32)
        starts = shingles.starts
        seeds = mix64(np.arange(2 * self.n_hashes)).astype(np.uint32).reshape(-1, 2)
        min_hashes = np.empty((self.n_hashes, len(starts)), np.uint64)
        permuted = np.empty_like(values)
        for i, (multiplier, mask) in enumerate(seeds):
            np.multiply(
                np.bitwise_xor(values, mask, out=permuted), multiplier | 1, out=permuted
            )
            min_hashes[i] = np.minimum.reduceat(permuted, starts)
        rehashed = mix64(
            min_hashes.T + (np.arange(self.n_hashes, dtype=np.uint64) << 32)
        )
        n_bands = self.n_hashes // self.band_width
        bands = rehashed[:, : n_bands * self.band_width].reshape(
            len(starts), n_bands, self.band_width
        )
        return rehashed.astype(np.int8), bands.sum(axis=2).view(np.int64)

    def surviving(
        self, left: np.ndarray, right: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` pairs that pass every posterior check, given one sketch per row.

        A sketch is skipped in later steps once all of its pairs have been pruned.
        """
        result = np.zeros_like(candidates)
        rows = np.arange(len(left))
        columns = np.arange(len(right))
        start = 0
        matches = np.zeros(candidates.shape, np.int16)
        for end, min_matches in self.least_matches.items():
            row_mask, column_mask = candidates.any(axis=1), candidates.any(axis=0)
            if not (row_mask.all() and column_mask.all()):
                rows = rows[row_mask]
                columns = columns[column_mask]
                candidates, matches = (
                    matrix[row_mask].compress(column_mask, axis=1)
                    for matrix in (candidates, matches)
                )
            if not len(rows):
                return result
            left_bytes = left[rows, start:end].T.copy()
            right_bytes = right[columns, start:end].T.copy()
            matches += (
                (left_bytes[:, :, None] == right_bytes[:, None, :])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
            candidates, start = candidates & (matches >= min_matches), end
        result[np.ix_(rows, columns)] = candidates
        return result
