"""Words and word shingles of a batch of texts, as flat arrays inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelkin.kernels.arrays import release_memory, slice_by_budget, spread

# Texts are worked on about this many bytes at a time; a longer text is a batch of its own.
BATCH_BYTES = 2 << 20

# Constants of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """One run of values per text, laid end to end."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """The runs in a column of lists."""
        return cls(
            pc.list_flatten(lists).to_numpy(),
            pc.list_value_length(lists).to_numpy().astype(np.int64),
        )

    @property
    def starts(self) -> np.ndarray:
        """Where each run begins."""
        return np.cumsum(self.sizes) - self.sizes

    @property
    def owners(self) -> np.ndarray:
        """The run of each value."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def as_lists(self) -> pa.ListArray:
        """The runs as a column of lists."""
        return pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(self.sizes)].astype(np.int32), self.values
        )


def text_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Consecutive slices of a column of texts that hold about ``batch_bytes`` each."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1,
        batch_bytes,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` column holds about ``batch_bytes``, however they arrive."""
    waiting = []
    for batch in batches:
        waiting.append(batch)
        if sum(one["text"].nbytes for one in waiting) > batch_bytes:
            joined = pa.concat_batches(waiting)
            *full, last = text_slices(joined["text"], batch_bytes)
            waiting = [pa.concat_batches([joined[last]])]
            yield from (joined[part] for part in full)
    if any(map(len, waiting)):
        yield pa.concat_batches(waiting)
    release_memory()


def lean_task(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Make a function of a task's batches leave its worker, which is reused in later stages, about as small as it was.

    Arrow's own allocator holds on to freed memory, so meanwhile Arrow shares the system's with NumPy.
    """

    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from task(batches)
        finally:
            pa.set_memory_pool(pool)
            release_memory()

    return run


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO_64
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def index_words(pieces: pa.ListArray) -> tuple[pa.Array, RaggedArray]:
    """The distinct strings in lists of strings, and each list as positions among them, without empty strings."""
    encoded = pc.list_flatten(pieces).dictionary_encode()
    runs = RaggedArray(
        encoded.indices.to_numpy(),
        pc.list_value_length(pieces).fill_null(0).to_numpy().astype(np.int64),
    )
    empty = np.flatnonzero(runs.values == encoded.dictionary.index("").as_py())
    lost = np.bincount(
        np.searchsorted(np.cumsum(runs.sizes), empty, side="right"),
        minlength=len(runs.sizes),
    )
    return encoded.dictionary, RaggedArray(
        np.delete(runs.values, empty), runs.sizes - lost
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    as_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(words))


def hash_shingles(
    words: RaggedArray, width: int, factor: np.uint64 | int = _GOLDEN_RATIO_64
) -> RaggedArray:
    """Each text's windows of ``width`` words, as polynomials in ``factor`` of the words' values.

    With word hashes and the default factor these are shingle hashes; with factor 1 they are sums. A text
    of fewer words has one window that holds them all, and a text without words has none.
    """
    padded = np.r_[words.values, np.zeros(width, words.values.dtype)]
    folded = words.values.copy()
    for shift in range(1, width):
        folded *= factor
        folded += padded[shift : shift + len(folded)]
    for size in range(1, width):
        starts = words.starts[words.sizes == size]
        folded[starts] = padded[starts]
        for shift in range(1, size):
            folded[starts] = folded[starts] * factor + padded[starts + shift]
    sizes = np.maximum(words.sizes - width + 1, np.minimum(words.sizes, 1))
    return RaggedArray(folded[spread(words.starts, sizes)[1]], sizes)
