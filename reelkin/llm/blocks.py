"""Aggregations and lookups by key over very large numbers of small records, such as n-grams.

One Spark row per n-gram would cost ten times the size of the n-gram itself. Instead, each row is a *block*: a
``block`` number plus binary columns that each hold one compressed array. Spark groups and shuffles these rows, and
NumPy processes one block at a time. Equal keys are combined map-side and partitioned by a hash of the whole key, so
frequent words and phrases do not cause skew.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reelkin.kernels.arrays import run_starts, spread
from reelkin.llm.words import mix64
from reelkin.scratch import release, stage

# Arrays by name. Keys are stored as a matrix with one row per word of the key and one column per record.
Arrays = Mapping[str, np.ndarray]
KeyFunction = Callable[[Arrays], np.ndarray]

# Header fields: type code, number of rows (0 for a vector), length, minimum value and delta-encoding flag.
_HEADER_FORMAT = "<cBqq?"
# Minimum hash range needed to separate the few keys that share a destination block and first word.
_MIN_HASH_VALUES = 16
_SLOTS_PER_KEY = 4
# Number of keys per batch, chosen so that temporary arrays fit in the CPU cache.
_KEY_BATCH_SIZE = 1 << 14


def pack_array(array: np.ndarray) -> bytes:
    """Serialize an array to compressed bytes.

    Integers are stored as offsets from the minimum, and the first row is delta-encoded if it is sorted. Their bytes
    are then split into planes by significance.
    """
    min_value = 0
    is_sorted = False
    payload = array.tobytes() if array.dtype.kind == "f" else b""
    if (
        array.size
        and array.dtype.kind != "f"
        and (min_value := int(array.min())) < (max_value := int(array.max()))
    ):
        n_planes = _byte_count(max_value - min_value)
        offsets = np.atleast_2d(
            array - array.dtype.type(min_value) if min_value else array
        ).astype(_unsigned_dtype(n_planes), "C")
        if is_sorted := bool(
            offsets[0, 0] <= offsets[0, -1]
            and (offsets[0, 1:] >= offsets[0, :-1]).all()
        ):
            offsets[0, 1:] = offsets[0, 1:] - offsets[0, :-1]
            n_planes = _byte_count(int(offsets.max()))
        payload = np.ascontiguousarray(
            offsets.reshape(-1, 1).view(np.uint8).T[:n_planes]
        ).data
    header = (
        array.dtype.char.encode(),
        len(array) if array.ndim > 1 else 0,
        array.shape[-1],
        min_value,
        is_sorted,
    )
    return struct.pack(_HEADER_FORMAT, *header) + (
        zstandard.compress(payload, 1) if len(payload) else b""
    )


def unpack_array(packed: bytes) -> np.ndarray:
    """Deserialize an array written by :func:`pack_array`."""
    type_code, n_rows, length, min_value, is_sorted = struct.unpack_from(
        _HEADER_FORMAT, packed
    )
    shape = (n_rows, length) if n_rows else (length,)
    payload = memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :]
    if not (payload and (payload := zstandard.decompress(payload))):
        return np.full(shape, min_value, type_code)
    if np.dtype(type_code).kind == "f":
        return np.frombuffer(payload, type_code).reshape(shape)
    planes = np.frombuffer(payload, np.uint8).reshape(-1, max(n_rows, 1), length)
    rows = planes[-1].astype(_unsigned_dtype(len(planes)))
    for plane in planes[-2::-1]:
        rows <<= 8
        rows |= plane
    rows = (
        rows.view(type_code)
        if rows.itemsize == np.dtype(type_code).itemsize
        else rows.astype(type_code)
    )
    if is_sorted:
        np.add.accumulate(rows[0], dtype=rows.dtype, out=rows[0])
    if min_value:
        rows += min_value
    return rows.reshape(shape)


def _byte_count(number: int) -> int:
    return (number.bit_length() + 7) // 8


def _unsigned_dtype(n_bytes: int) -> str:
    return f"<u{1 << (n_bytes - 1).bit_length()}"


def pack_row(arrays: Arrays) -> dict[str, pa.Array]:
    """Serialize arrays into the binary columns of a single row."""
    return {
        name: pa.array([pack_array(array)], pa.binary())
        for name, array in arrays.items()
    }


class LazyBlock(dict):
    """The arrays of one block, concatenated across the given rows. Each is deserialized on first access."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        super().__init__()
        self.rows = rows

    def __missing__(self, name: str) -> np.ndarray:
        arrays = [unpack_array(packed.as_py()) for packed in self.rows[name]]
        return self.setdefault(
            name, arrays[0] if len(arrays) == 1 else np.concatenate(arrays, axis=-1)
        )

    @property
    def number(self) -> int:
        """The block number."""
        return self.rows["block"][0].as_py()


@dataclass(frozen=True)
class BlockTransform:
    """A per-block transformation: ``step`` returns the arrays named in ``sets``, and those in ``drops`` are removed."""

    step: Callable[..., Arrays]
    sets: Sequence[str]
    drops: Sequence[str] = ()

    def schema(self, rows: DataFrame) -> str:
        """Return the DDL schema of the transformed rows."""
        return f"{rows.drop(*self.sets, *self.drops).schema.toDDL()}, {_binary_schema(self.sets)}"

    def row(self, block: LazyBlock, *lookup_results: Arrays) -> dict:
        """Transform a block and return the columns of its output row."""
        arrays = self.step(block, *lookup_results)
        excluded = {*self.sets, *self.drops}
        passthrough = {
            name: block.rows[name]
            for name in block.rows.column_names
            if name not in excluded
        }
        return passthrough | pack_row({name: arrays[name] for name in self.sets})


@dataclass(frozen=True)
class BlockTable:
    """A table of about ``size`` full blocks, stored in staged ``parts``.

    Each block sends to at most ``fan_out`` other blocks per shuffle.
    """

    parts: Sequence[DataFrame]
    size: int
    fan_out: int

    @property
    def rows(self) -> DataFrame:
        """The union of all parts, with one row per block."""
        return reduce(DataFrame.union, self.parts)

    def to_rows(self, step: Callable[[LazyBlock], Mapping], schema: str) -> DataFrame:
        """Build a regular DataFrame from the columns that ``step`` returns for each block."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (pa.record_batch(step(block)) for block in _iter_blocks(batches))

        return self.rows.mapInArrow(map_batches, schema)

    def update(self, transform: BlockTransform) -> BlockTable:
        """Return a new table with ``transform.step(block)`` applied to each block."""
        return replace(
            self,
            parts=[stage(self.to_rows(transform.row, transform.schema(self.rows)))],
        )

    def sum_by_key(
        self, records_fn: Callable[[Arrays], Arrays], names: Sequence[str]
    ) -> BlockTable:
        """Sum the named arrays by key across all blocks, returning a keyed table of sorted distinct ``keys``."""
        n_blocks = self.size

        def combine_and_partition(block: Arrays) -> Arrays:
            arrays = records_fn(block)
            groups = _KeyGrouping(
                arrays["keys"], _hash_partition(arrays["keys"], n_blocks)
            )
            return {"keys": groups.keys, "to": groups.to} | {
                name: groups.sums(arrays[name]) for name in names
            }

        def merge_partial_sums(messages: pa.Table) -> pa.Table:
            arrays = LazyBlock(messages)
            groups = _KeyGrouping(arrays["keys"])
            sums = {"keys": groups.keys} | {
                name: groups.sums(arrays[name]) for name in names
            }
            return pa.table({"block": messages["block"][:1], **pack_row(sums)})

        grouped_messages = self._send(
            combine_and_partition, ["keys", *names], n_blocks
        ).groupBy("block")
        merged_df = grouped_messages.applyInArrow(
            merge_partial_sums, f"block long, keys binary, {_binary_schema(names)}"
        )
        return replace(self, parts=[stage(merged_df)])

    def look_up(
        self,
        key_fn: KeyFunction,
        table: BlockTable,
        names: Sequence[str],
        transform: BlockTransform,
        n_waves: int = 1,
        n_parts: int = 1,
    ) -> BlockTable:
        """Look up each block's keys in ``table`` and apply ``transform.step(block, results)``.

        ``results`` holds the keyed table's ``names`` arrays for each key in ``key_fn(block)``, with 0 for missing
        keys. Responses preserve request order, so they are shuffled without their keys. The lookup runs in
        ``n_waves`` passes and the transform in ``n_parts``, which limits how many shuffle files exist at once.
        """
        n_blocks = table.size
        response_route = _ShuffleRoute(
            ["sender", *names], table.size, self.size, self.fan_out
        )
        n_waves, n_parts = min(n_waves, n_blocks), min(n_parts, self.size)

        def build_requests(wave: int, block: LazyBlock) -> Arrays:
            keys = key_fn(block)
            to = _hash_partition(keys, n_blocks)
            wave_indices = (
                np.flatnonzero(to * n_waves // n_blocks == wave)
                if n_waves > 1
                else None
            )
            groups = _KeyGrouping(keys, to, wave_indices)
            return {
                "keys": groups.keys,
                "to": groups.to,
                "sender": np.full_like(groups.to, block.number),
            }

        def build_responses(messages: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            if not (len(messages) and len(lookup_rows)):
                return response_route.no_bundles()
            requests = LazyBlock(messages)
            results = _lookup_values(LazyBlock(lookup_rows), requests["keys"], names)
            routing = {
                "sender": np.full_like(requests["sender"], requests.number),
                "to": requests["sender"],
            }
            return response_route.split(results | routing, 0, requests.number)

        def apply_responses(block_rows: pa.Table, messages: pa.Table) -> pa.Table:
            block = LazyBlock(block_rows)
            keys = key_fn(block)
            groups = _KeyGrouping(keys, _hash_partition(keys, n_blocks))
            results = _restore_request_order(messages, groups.to, names)
            return pa.table(
                transform.row(
                    block,
                    {name: groups.spread(values) for name, values in results.items()},
                )
            )

        def run_wave(wave: int) -> DataFrame:
            # toDF assigns new attribute IDs, so the table can be cogrouped with a DataFrame derived from it.
            lookup_df = table.rows.select("block", "keys", *names).toDF(
                "block", "keys", *names
            )
            grouped_requests = self._send(
                partial(build_requests, wave), ["keys", "sender"], n_blocks
            ).groupBy("block")
            cogrouped = grouped_requests.cogroup(
                lookup_df.filter(f"block * {n_waves} div {n_blocks} = {wave}").groupBy(
                    "block"
                )
            )
            return stage(
                response_route.relay(
                    cogrouped.applyInArrow(build_responses, response_route.schema)
                )
            )

        response_dfs = [run_wave(wave) for wave in range(n_waves)]
        parts = []
        for part in range(n_parts):
            grouped_blocks, grouped_responses = (
                df.filter(f"pmod(hash(block), {n_parts}) = {part}").groupBy("block")
                for df in (self.rows, reduce(DataFrame.union, response_dfs))
            )
            parts.append(
                stage(
                    grouped_blocks.cogroup(grouped_responses).applyInArrow(
                        apply_responses, transform.schema(self.rows)
                    )
                )
            )
        release(*response_dfs)
        return replace(self, parts=parts)

    def _send(
        self,
        records_fn: Callable[[LazyBlock], Arrays],
        names: Sequence[str],
        n_receivers: int,
    ) -> DataFrame:
        """Pack each block's ``records_fn`` output into messages whose ``block`` is the destination in ``to``."""
        route = _ShuffleRoute(names, self.size, n_receivers, self.fan_out)

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                yield from route.split(records_fn(block), 0, block.number).to_batches()

        return route.relay(self.rows.mapInArrow(map_batches, route.schema))


class _ShuffleRoute:
    """Routes records from one table's blocks to another's, as rows of packed arrays called *messages*.

    Sending directly to a very large number of blocks would leave only one or two records per message. With more
    than ``fan_out`` receivers, records are therefore shuffled in multiple hops, to progressively narrower ranges of
    receivers, and repacked at each hop. Each range is salted with a ``lane`` so that every intermediate group holds
    about one block of data.
    """

    def __init__(
        self, names: Sequence[str], n_senders: int, n_receivers: int, fan_out: int
    ) -> None:
        self.names = ["to", *names]
        self.n_senders = n_senders
        self.n_receivers = n_receivers
        self.spans = [1]
        while self.spans[0] * fan_out < n_receivers:
            self.spans.insert(0, self.spans[0] * fan_out)
        self.schema = f"lane long, block long, {_binary_schema(self.names)}"

    def no_bundles(self) -> pa.Table:
        """Return an empty table with the message schema."""
        return pa.schema(
            {"lane": pa.int64(), "block": pa.int64()}
            | dict.fromkeys(self.names, "binary")
        ).empty_table()

    def split(self, records: Arrays, hop: int, source_id: int) -> pa.Table:
        """Split records into one message per next-hop destination, preserving their order within each receiver."""
        span = self.spans[hop]
        destinations = records["to"]
        lane = 0
        if span > 1:
            destinations = _hash_partition(destinations[None], self.n_receivers) // span
            lane = _hash_partition(
                np.array([[source_id]]),
                math.ceil(span * self.n_senders / self.n_receivers),
            )[0]
        run_values = destinations[run_starts(destinations)]
        if len(np.unique(run_values)) < len(run_values):
            order = _stable_order(destinations)
            destinations, records = destinations[order], {
                name: records[name].take(order, axis=-1) for name in self.names
            }
        messages = []
        # On the last hop, a message's ``block`` is the destination of all its records, so ``to`` is omitted.
        payload_names = self.names if span > 1 else self.names[1:]
        for start, stop in pairwise([*run_starts(destinations), len(destinations)]):
            arrays = {
                name: pack_array(records[name][..., start:stop])
                for name in payload_names
            }
            messages.append({"lane": lane, "block": destinations[start], **arrays})
        return pa.Table.from_pylist(messages, self.no_bundles().schema)

    def relay(self, messages_df: DataFrame) -> DataFrame:
        """Forward messages from the first hop through all remaining hops."""
        for hop in range(1, len(self.spans)):
            messages_df = messages_df.groupBy("block", "lane").applyInArrow(
                self._stop(hop), self.schema
            )
        return messages_df.drop("lane", "to")

    def _stop(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        return lambda messages: self.split(
            LazyBlock(messages), hop, messages["lane"][0].as_py()
        )


def _binary_schema(names: Sequence[str]) -> str:
    return ", ".join(f"`{name}` binary" for name in names)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[LazyBlock]:
    return (
        LazyBlock(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
    )


def _hash_partition(keys: np.ndarray, n_blocks: int, seed: int = 0) -> np.ndarray:
    """Assign each key to a block using the high bits of a multiply-add hash, regardless of its integer dtype."""
    block_ids = np.zeros(keys.shape[1], np.uint64)
    multipliers = mix64(np.arange(len(keys)) + seed * len(keys)) | 1
    for start in range(0, len(block_ids), _KEY_BATCH_SIZE):
        hashes = block_ids[start : start + _KEY_BATCH_SIZE]
        for words, multiplier in zip(
            keys[:, start : start + _KEY_BATCH_SIZE].astype(np.uint64), multipliers
        ):
            words *= multiplier
            hashes += words
        hashes >>= 32
        hashes *= n_blocks
        hashes >>= 32
    return block_ids.view(np.int64)


def _stable_order(numbers: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers, using a much faster plain sort when value and index fit in 64 bits."""
    index_bits = (len(numbers) - 1).bit_length()
    if numbers.min(initial=0) < 0 or int(numbers.max(initial=0)) >> (64 - index_bits):
        return np.argsort(numbers, kind="stable")
    packed = np.left_shift(numbers, index_bits, dtype=np.uint64, casting="unsafe")
    packed |= np.arange(len(numbers), dtype=np.uint32)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def _lexicographic_order(rows: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort by the first row, then the second, and so on. Each pass sorts by as many rows as fit in 64 bits."""
    max_range = 1 << 64 - max(len(rows[0]) - 1, 1).bit_length()
    sort_keys = []
    key_range = math.inf
    for row in reversed(rows):
        radix = int(row.max(initial=0)) + 1 if row.min(initial=0) >= 0 else math.inf
        if key_range * radix <= max_range:
            sort_keys[-1], key_range = (
                np.multiply(row, key_range, dtype=np.int64) + sort_keys[-1],
                key_range * radix,
            )
        else:
            sort_keys, key_range = [*sort_keys, row], radix
    order = (
        np.argsort(sort_keys[0])
        if rows[-1].min(initial=0) < 0
        else _stable_order(sort_keys[0])
    )
    for sort_key in sort_keys[1:]:
        order = order[_stable_order(sort_key[order])]
    return order


def _shuffle_sort_keys(keys: np.ndarray, to: np.ndarray) -> list[np.ndarray]:
    """Build sort keys that order records by destination block and first word.

    The remaining words are replaced by a hash when that saves a sort pass. The hash seed varies between blocks,
    so that two frequent keys do not collide in every block.
    """
    first_word_range = int(keys[0].max(initial=0)) + 1
    n_hashes = min(
        (1 << 63 - len(to).bit_length())
        // (first_word_range * (int(to.max(initial=0)) + 1)),
        1 << 31,
    )
    if len(keys) == 1 or n_hashes < _MIN_HASH_VALUES or keys[0].min(initial=0) < 0:
        return [to, *keys]
    composite_key = to * first_word_range
    composite_key += keys[0]
    composite_key *= n_hashes
    composite_key += _hash_partition(keys, n_hashes, seed=len(to))
    return [composite_key]


def _columns(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select the keys at the given indices, which must be in bounds."""
    return keys.take(indices, axis=1, mode="wrap")


class _KeyGrouping:
    """Groups records by key. The distinct ``keys`` are sorted, or in shuffle order if destinations ``to`` are given.

    In shuffle order, a key may appear more than once if its records interleave with those of a key with the same
    hash. If ``subset`` selects only the records for some destinations, their keys come out exactly as they do in
    the full grouping.
    """

    def __init__(
        self,
        keys: np.ndarray,
        to: np.ndarray | None = None,
        subset: np.ndarray | None = None,
    ) -> None:
        sort_keys = keys if to is None else _shuffle_sort_keys(keys, to)
        if subset is not None:
            keys, to, sort_keys = (
                _columns(keys, subset),
                to[subset],
                [row[subset] for row in sort_keys],
            )
        self._order = _lexicographic_order(sort_keys)
        self._ordered = ordered = _columns(keys, self._order)
        is_group_start = np.r_[True, (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)]
        self._starts = np.flatnonzero(is_group_start[: len(self._order)])
        self.to = None
        if to is not None:
            ends = np.searchsorted(self._starts, np.cumsum(np.bincount(to)))
            self.to = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))

    @property
    def keys(self) -> np.ndarray:
        """The distinct keys."""
        return _columns(self._ordered, self._starts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-record values for each distinct key."""
        return np.add.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key values to one value per record, in the original record order."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(
            values, np.diff(self._starts, append=len(result))
        )
        return result


def _lookup_values(
    lookup_block: Arrays, keys: np.ndarray, names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Return a keyed block's values for the given keys, with 0 for missing keys."""
    positions = _find_key_positions(lookup_block["keys"], keys)
    return {name: np.append(lookup_block[name], 0)[positions] for name in names}


def _find_key_positions(
    build_keys: np.ndarray, probe_keys: np.ndarray, seed: int = 1
) -> np.ndarray:
    """Return the position of each probe key among the distinct build keys, or -1 if it is missing.

    A hash table gives a candidate position, which is verified against the full key. Keys overwritten by a hash
    collision are retried with a new seed.
    """
    indices = np.arange(build_keys.shape[1], dtype=np.int32)
    hash_table = np.zeros(_SLOTS_PER_KEY * build_keys.shape[1], np.int32)
    build_slots, probe_slots = (
        _hash_partition(keys, len(hash_table), seed)
        for keys in (build_keys, probe_keys)
    )
    hash_table[build_slots] = indices
    positions = hash_table[probe_slots].astype(np.intp)
    misses = np.flatnonzero((_columns(build_keys, positions) != probe_keys).any(axis=0))
    overwritten, positions[misses] = (
        np.flatnonzero(hash_table[build_slots] != indices),
        -1,
    )
    hash_table[build_slots[overwritten]] = -1
    if len(misses := misses[hash_table[probe_slots[misses]] < 0]):
        retry_positions = _find_key_positions(
            build_keys.take(overwritten, axis=1),
            probe_keys.take(misses, axis=1),
            seed + 1,
        )
        positions[misses] = np.append(overwritten, -1)[retry_positions]
    return positions


def _restore_request_order(
    messages: pa.Table, destinations: np.ndarray, names: Sequence[str]
) -> Arrays:
    """Align lookup responses with the requests sent to the sorted ``destinations``.

    A block with no keys sends no response, so its values default to 0.
    """
    if not len(messages):
        return dict.fromkeys(names, np.zeros_like(destinations))
    responses = LazyBlock(messages)
    starts = run_starts(responses["sender"])
    senders = responses["sender"][starts]
    sizes = np.diff(starts, append=len(responses["sender"]))
    positions = spread(np.searchsorted(destinations, senders), sizes)[1]
    results = {
        name: np.zeros(len(destinations), responses[name].dtype) for name in names
    }
    for name in names:
        results[name][positions] = responses[name]
    return results
