"""Test that shuffling n-grams as narrow integers preserves their values and partition assignment."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from reelkin.llm import blocks, katz


@settings(deadline=None, database=None)
@given(
    arrays(
        st.sampled_from([np.int8, np.int32, np.int64, bool]),
        array_shapes(max_dims=2, min_side=1),
    )
)
def test_pack_array_round_trip_across_integer_widths(array):
    for input_array in (array, np.sort(array), array.T):
        np.testing.assert_array_equal(
            blocks.unpack_array(blocks.pack_array(input_array)),
            input_array,
            strict=True,
        )


def test_hash_partition_is_independent_of_key_width():
    keys = np.random.default_rng(1).integers(-(1 << 31), 1 << 31, size=(3, 40_000))
    np.testing.assert_array_equal(
        blocks._hash_partition(keys.astype(np.int32), 97),
        blocks._hash_partition(keys, 97),
    )


@pytest.mark.parametrize(("last_id", "n_bytes"), [((1 << 31) - 1, 4), (1 << 31, 8)])
def test_ids_are_downcast_only_when_they_fit_int32(last_id, n_bytes):
    tokens = katz._to_word_ids(
        {"tokens": np.array([1, 0, 1])}, {"id": np.array([2, last_id])}
    )["tokens"]
    assert (tokens.tolist(), tokens.itemsize) == ([last_id, 2, last_id], n_bytes)


def test_unpack_array_does_not_allocate_int64_copy():
    keys = np.random.default_rng(2).integers(1 << 22, size=(3, 100_000), dtype=np.int32)
    packed = blocks.pack_array(keys)
    tracemalloc.start()
    blocks.unpack_array(packed)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 2 * keys.nbytes
