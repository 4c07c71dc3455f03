"""Tests that idle Python workers release the memory used by their previous task."""

from __future__ import annotations

import mmap
import os
from pathlib import Path

import pyarrow as pa
import pytest

from reelkin.operators.tiles import cogroup_tiles, map_arrow_tables

SCHEMA = "worker bigint, busy bigint, piece binary"
PIECE_BYTES, N_PIECES = 1 << 16, 2_000
EXECUTION_PATHS = {
    "batches": lambda df, func: map_arrow_tables(df.limit(1), func, SCHEMA),
    "tiles": lambda df, func: cogroup_tiles(df, df, 1, func, SCHEMA),
}


@pytest.mark.parametrize("route", EXECUTION_PATHS)
def test_freed_memory_is_returned_to_os(spark, route):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * mmap.PAGESIZE

    def allocate_memory(*_):
        chunks = [b"x" * PIECE_BYTES for _ in range(N_PIECES)]
        # The result references the chunk with the highest address, so trimming the top of the heap is not enough.
        offsets = pa.array([0, PIECE_BYTES], pa.int32()).buffers()[1]
        top_chunk = pa.py_buffer(max(chunks, key=id))
        retained = pa.Array.from_buffers(pa.binary(), 1, [None, offsets, top_chunk])
        return pa.table(
            {
                "worker": [os.getpid()],
                "busy": [get_rss_bytes(os.getpid())],
                "piece": retained,
            }
        )

    df = spark.range(100_000, numPartitions=1).selectExpr(
        "id", "0 AS block", "0 AS tile"
    )
    ((worker_pid, busy_rss, _),) = EXECUTION_PATHS[route](df, allocate_memory).collect()
    assert get_rss_bytes(worker_pid) < busy_rss - N_PIECES * PIECE_BYTES / 2
