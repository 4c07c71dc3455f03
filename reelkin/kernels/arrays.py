"""Arrow/NumPy conversions and indexing helpers shared by the tile kernels."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DECIMALS = 9


def to_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    flat = pc.list_flatten(column).to_numpy()
    return flat.reshape(len(column), len(flat) // len(column))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def release_memory() -> None:
    """Release unused memory to the OS. A reused Python worker would otherwise retain it during other stages."""
    # PyArrow always releases the default pool, whichever pool is called. NumPy arrays use the system allocator.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def with_memory_release(
    partition_fn: Callable[[Iterator], Iterable],
) -> Callable[[Iterator], Iterator]:
    """Wrap a partition function to call :func:`release_memory` after yielding its last result."""

    def wrapper(partition: Iterator) -> Iterator:
        yield from partition_fn(partition)
        release_memory()

    return wrapper


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round scores to ranking precision, rounding half away from zero to match Spark."""
    scale = 10.0**DECIMALS
    return np.copysign(np.floor(np.abs(scores) * scale + 0.5), scores) / scale + 0.0


def safe_divide(
    numerator: np.ndarray | float, denominator: np.ndarray, fill_value: float = 0.0
) -> np.ndarray:
    """Return ``numerator / denominator``, with ``fill_value`` where the denominator is zero."""
    with np.errstate(divide="ignore", invalid="ignore"):
        result = numerator / denominator
    np.copyto(result, fill_value, where=denominator == 0)
    return result


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])


def spread(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - np.cumsum(sizes) + sizes, sizes
    )


def top_k_per_row(
    rows: np.ndarray, k: np.ndarray | int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of each row's first ``k`` entries by ascending ``sort_keys``, in sorted order.

    ``k`` is either a scalar for all rows or an array with one value per entry.
    """
    order = np.lexsort((*reversed(sort_keys), rows))
    starts = run_starts(rows[order])
    ranks = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return order[ranks < np.broadcast_to(k, order.shape)[order]]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes sum to about ``budget``, exceeding it by at most their last element."""
    starts = run_starts((np.cumsum(sizes) - sizes) // budget).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
