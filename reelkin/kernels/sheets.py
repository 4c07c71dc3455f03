"""Per-task partial products of ``M @ M.T @ X`` for a sparse title-by-user matrix ``M``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from reelkin.kernels.arrays import run_starts, slice_by_budget

# CSC-style block with the full columns of a subset of users: title indices, values and per-user start offsets.
SparseBlock = tuple[np.ndarray, np.ndarray, np.ndarray]

# Entries per block, sized so that its temporary arrays roughly fit in the CPU cache.
_SPARSE_BLOCK_ENTRIES = 1 << 16


def make_sparse_block(
    users: np.ndarray, titles: np.ndarray, values: np.ndarray
) -> SparseBlock:
    """Build a block sorted by user, so that titles with the same raters have the same summation order."""
    order = np.argsort(np.unique(users, return_inverse=True)[1] << 32 | titles)
    return titles[order].astype(np.int32), values[order], run_starts(users[order])


def split_sparse_block(block: SparseBlock) -> Iterator[SparseBlock]:
    """Split a block into smaller blocks at user boundaries."""
    titles, values, starts = block
    offsets = np.append(starts, len(values))
    for user_slice in slice_by_budget(np.diff(offsets), _SPARSE_BLOCK_ENTRIES):
        entry_slice = slice(offsets[user_slice.start], offsets[user_slice.stop])
        yield titles[entry_slice], values[entry_slice], starts[
            user_slice
        ] - entry_slice.start


def multiply_sparse_blocks(
    blocks: Iterable[SparseBlock], vectors: np.ndarray
) -> np.ndarray:
    """Sum ``B @ B.T @ x`` over the blocks ``B`` for each row ``x`` of ``vectors``, returning the same shape."""
    totals = np.zeros(vectors.shape)
    for titles, values, starts in blocks:
        titles = titles.astype(np.intp)
        buffer = np.empty(len(values))
        users = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(values)))
        for vector, total in zip(vectors, totals):
            # All indices are in bounds. mode="clip" writes directly to ``out``, whereas mode="raise" makes a copy.
            per_user = np.add.reduceat(
                np.multiply(
                    vector.take(titles, out=buffer, mode="clip"), values, buffer
                ),
                starts,
            )
            np.add.at(
                total,
                titles,
                np.multiply(
                    per_user.take(users, out=buffer, mode="clip"), values, buffer
                ),
            )
    return totals
