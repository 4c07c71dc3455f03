"""Hierarchical packing of documents into sequences of several context sizes (tiers).

1. Each document is assigned to the smallest tier that fits it. Longer documents are first split into full windows
   of the largest tier plus a remainder.
2. Tiers are packed from largest to smallest, longest piece first.
3. The space left in a window is filled from the smaller tiers with the largest pieces that fit. A piece is split
   only if none fits, and its remainder is requeued in the tier for its new length.
4. Each tier's sequences are distributed over training steps with equal token counts and similar attention cost.

Steps 1 to 3 run on pools of documents within each input partition, so token ids are not shuffled. Each task leaves
at most one partially filled window; these are grouped and repacked in a second pass.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    floor,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkin.llm.tables import broadcast_if_small, text_or_empty
from reelkin.llm.tokenizing import TextEncoder
from reelkin.llm.words import lean_task, split_batches
from reelkin.operators.ranking import add_row_numbers
from reelkin.scratch import stage, staged

_ID_BYTES = 4
# A sequence id holds the partition id in its high bits and a per-partition counter in this many low bits.
_COUNTER_BITS = 32
# Number of tasks whose partially filled windows are repacked together.
_TASKS_PER_POOL = 1024
_WINDOWS_PER_BATCH = 256
_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, tier int"


@dataclass(frozen=True)
class PackingConfig:
    """End-of-document token id, context sizes, tokens per training step, and bytes of text packed at a time."""

    end_id: int
    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    step_tokens: int = 65_536
    pool_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if (
            list(self.tiers) != sorted(set(self.tiers))
            or not 0 < self.tiers[0] <= self.tiers[-1] <= self.step_tokens
        ):
            raise ValueError(
                f"tiers must rise from at least 1 to at most step_tokens: {self}"
            )


@dataclass(frozen=True)
class PackingResult:
    """The output of :func:`pack_documents`.

    ``pieces`` is ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset, tier)``: the document's token ids
    from ``start``, encoded as little-endian uint32, are placed at ``offset`` in a window of ``tier`` tokens.
    ``sequences`` is ``(sequence_id, tier, n_tokens, cost, step)``, where ``cost`` is the sum of squared piece lengths.
    """

    pieces: DataFrame
    sequences: DataFrame

    def steps(self) -> DataFrame:
        """Return a ``(sequence_id, step)`` lookup table for joining to ``pieces``."""
        return broadcast_if_small(self.sequences.select("sequence_id", "step"))

    def windows(self) -> DataFrame:
        """Return the sequences with concatenated, unpadded ``ids`` and the ``lengths`` marking document boundaries."""
        sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
        ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
        windows_df = self.pieces.groupBy("sequence_id").agg(
            ids.alias("ids"), sorted_pieces["length"].alias("lengths")
        )
        return self.sequences.join(windows_df, "sequence_id")


def pack_documents(
    documents: DataFrame, tokenizer_path: str, plan: PackingConfig
) -> PackingResult:
    """Tokenize ``documents(doc_id, text)`` and pack each token into exactly one piece of one sequence.

    At most one sequence per 1,024 tasks is partially filled. Null text is treated as empty and yields only the end
    token. Every row is packed, even if its ``doc_id`` is null or duplicated; pieces of equal length are taken in
    input order. Other columns are ignored. ``tokenizer_path`` only needs to exist on the driver.
    """
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    schema = StructType.fromDDL(f"doc_id {id_type}, {_PIECE_SCHEMA}, full boolean")
    arrow_schema = to_arrow_schema(schema)
    end_token = plan.end_id.to_bytes(_ID_BYTES, "little")

    def tokenize_batch(encoder: TextEncoder, batch: pa.RecordBatch) -> Iterator[Piece]:
        ids = encoder.encode(batch["text"])
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(ids.values, ids.starts[1:])
        ):
            yield Piece(
                doc_id,
                0,
                token_ids.astype("<u4").tobytes() + end_token,
                len(token_ids) + 1,
            )

    @lean_task
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pools = map(
            partial(tokenize_batch, TextEncoder(tokenizer_bc.value)),
            split_batches(batches, plan.pool_bytes),
        )
        return _pack_pools(
            pools,
            plan.tiers,
            TaskContext.get().partitionId() << _COUNTER_BITS,
            arrow_schema,
        )

    def repack_partial_windows(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        pool = [Piece(**row) for row in table.select(Piece._fields).to_pylist()]
        # A partial window is the last one in its task, so sequence ids from its id upwards are safe to reuse.
        return pa.Table.from_batches(
            _pack_pools(
                [pool], plan.tiers, table["sequence_id"][0].as_py(), arrow_schema
            ),
            arrow_schema,
        )

    packed_df = stage(texts_df.mapInArrow(pack_partition, schema))
    pool_id = floor(shiftright("sequence_id", _COUNTER_BITS) / _TASKS_PER_POOL)
    partial_df = packed_df.where(~col("full")).withColumn("pool", pool_id)
    repacked_df = stage(
        partial_df.groupBy("pool").applyInArrow(repack_partial_windows, schema)
    )
    pieces = packed_df.where(col("full")).union(repacked_df).drop("full")
    return PackingResult(pieces, _assign_training_steps(pieces, plan))


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: Any
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    def part(self, begin: int, end: int) -> Piece:
        """Return the slice of tokens in ``[begin, end)``."""
        return self._replace(
            start=self.start + begin, ids=self.ids[begin * _ID_BYTES : end * _ID_BYTES]
        )


def fill_windows(
    pool: Iterable[Piece], tiers: tuple[int, ...]
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield ``(tier, pieces)`` for each window, largest tier first. Only the last window can be partially filled."""
    queue, counter = [], count()

    def enqueue(piece: Piece) -> None:
        if piece.length:
            insort(queue, (piece.length, -next(counter), piece))

    for piece in pool:
        split_at = piece.length - piece.length % tiers[-1]
        yield from (
            (tiers[-1], [piece.part(begin, begin + tiers[-1])])
            for begin in range(0, split_at, tiers[-1])
        )
        enqueue(piece.part(split_at, piece.length))
    while queue:
        tier = remaining = tiers[bisect_left(tiers, queue[-1][0])]
        pieces = []
        while remaining and queue:
            length, _, piece = queue.pop(
                max(bisect_right(queue, (remaining, 1)) - 1, 0)
            )
            if length > remaining:
                enqueue(piece.part(remaining, length))
                piece = piece.part(0, remaining)
            pieces.append(piece)
            remaining -= piece.length
        yield tier, pieces


def _pack_pools(
    pools: Iterable[Iterable[Piece]],
    tiers: tuple[int, ...],
    first_id: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Pack each pool and yield batches of piece rows. A partially filled window is carried over to the next pool."""
    sequence_ids, carryover = count(first_id), []

    def to_batch(
        windows: Iterable[tuple[int, list[Piece]]], full: bool
    ) -> pa.RecordBatch:
        rows = []
        for (tier, pieces), sequence_id in zip(windows, sequence_ids):
            placement = {
                "sequence_id": sequence_id,
                "offset": 0,
                "tier": tier,
                "full": full,
            }
            for piece in pieces:
                rows.append({**piece._asdict(), "length": piece.length, **placement})
                placement["offset"] += piece.length
        return pa.RecordBatch.from_pylist(rows, schema)

    for pool in pools:
        windows = list(fill_windows([*carryover, *pool], tiers))
        tier, pieces = windows[-1]
        carryover = (
            windows.pop()[1] if sum(piece.length for piece in pieces) < tier else []
        )
        while windows:
            yield to_batch(windows[:_WINDOWS_PER_BATCH], full=True)
            del windows[:_WINDOWS_PER_BATCH]
    yield to_batch(fill_windows(carryover, tiers), full=False)


@staged
def _assign_training_steps(pieces: DataFrame, plan: PackingConfig) -> DataFrame:
    """Sort each tier's sequences by cost and assign them to steps in snake order to balance the cost per step."""
    agg_exprs = F.sum("length").alias("n_tokens"), F.sum(
        col("length") * col("length")
    ).alias("cost")
    sequences_df = stage(pieces.groupBy("sequence_id", "tier").agg(*agg_exprs))
    step = lit(None).cast("long")
    sequence_offset = 0
    step_offset = 0
    for tier, n_sequences in sorted(sequences_df.groupBy("tier").count().collect()):
        n_steps = -(-n_sequences // (plan.step_tokens // tier))
        slot = (col("place") - sequence_offset) % (2 * n_steps)
        step = when(
            col("tier") == tier, step_offset + least(slot, 2 * n_steps - 1 - slot)
        ).otherwise(step)
        sequence_offset = sequence_offset + n_sequences
        step_offset = step_offset + n_steps
    ranked_df = add_row_numbers(
        sequences_df, ["tier", desc("cost"), "sequence_id"], "place"
    )
    return ranked_df.withColumn("step", step).drop("place")
