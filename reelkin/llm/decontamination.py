"""Detect benchmark contamination in documents using SimHash over sliding windows.

Each window has the same word count as a benchmark item. Its fingerprint is looked up in a multi-index of
item fingerprints (Norouzi, Punjani and Fleet, 2012), which returns every item within a Hamming radius. Each
candidate is then verified using the exact weighted Jaccard similarity of the two shingle multisets.

The similarity is bounded above by the fraction of a window's weight from shingles that occur in items of the
same size. Windows whose bound is below the threshold are pruned before fingerprinting, with no loss of recall.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from reelkin.kernels.arrays import run_starts, spread
from reelkin.llm.tables import text_digest, row_as_struct
from reelkin.llm.words import (
    RaggedArray,
    hash_shingles,
    hash_words,
    index_words,
    lean_task,
    mix64,
    text_slices,
)
from reelkin.scratch import stage

_SIMHASH_BITS = 64
_PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N} ]+"
# Number of leading shingle hash bits used to index the prefilter bitmap.
_BITMAP_BITS = 24
# Windows that start in the same range of this many shingles are fingerprinted as one batch.
_WINDOW_BATCH_SIZE = 1 << 11


@dataclass(frozen=True)
class WindowSearchConfig:
    """Similarity threshold and index settings for matching windows against benchmark items.

    Each shingle occurrence is weighted by the character count of its words. At similarity 0.8, fingerprints
    differ in about 10 of 64 bits, and the distance exceeds the default ``radius`` in 1 of 170 cases.
    ``index_bytes`` limits the benchmark text per broadcast index; larger benchmarks take multiple passes.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 17
    n_blocks: int = 6
    index_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.radius >= 0
            and 4 <= self.n_blocks <= _SIMHASH_BITS
        ):
            raise ValueError(
                f"need a threshold in (0, 1], a radius from 0 and 4 to {_SIMHASH_BITS} blocks: {self}"
            )

    def shingles(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return the shingle hashes and weights of each text, ignoring case and punctuation."""
        words, word_ids = index_words(
            pc.ascii_split_whitespace(
                pc.replace_substring_regex(texts, _PUNCTUATION_PATTERN, " ")
            )
        )
        casefolded = pc.replace_substring(pc.utf8_lower(words), "ß", "ss")
        hashes = hash_words(casefolded)
        lengths = pc.utf8_length(casefolded).to_numpy()
        weights = hash_shingles(
            RaggedArray(lengths[word_ids.values], word_ids.sizes),
            self.shingle_words,
            factor=1,
        )
        return (
            hash_shingles(
                RaggedArray(hashes[word_ids.values], word_ids.sizes), self.shingle_words
            ),
            weights.values,
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WindowSearchConfig = WindowSearchConfig(),
) -> DataFrame:
    """Return ``(doc_id, contaminated, matches)`` for each row of ``documents(doc_id, text)``.

    ``matches`` contains the best window for each matched item of ``benchmark(item_id, text)``, as
    ``(item_id, first_word, distance, similarity)``. Ties go to the earliest window.

    Null texts and texts without words never match, in either input. An item shorter than one shingle matches
    only documents with exactly the same words. Rows are evaluated independently, so null and duplicate ids
    pass through. Duplicate benchmark items count once. Other columns are ignored.
    """
    matches_df = _with_matches(documents.select("doc_id", "text"), benchmark, config)
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: WindowSearchConfig = WindowSearchConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    matches_df = _with_matches(
        documents.select("text", row_as_struct(documents)), benchmark, config
    )
    return matches_df.filter(F.size("matches") == 0).select("row.*")


class Postings:
    """An inverted index that maps each integer key to any number of values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(query indices, values)`` for all entries that match ``keys``."""
        starts = np.searchsorted(self.keys, keys)
        query_idx, value_idx = spread(
            starts, np.searchsorted(self.keys, keys, side="right") - starts
        )
        return query_idx, self.values[value_idx]


class HammingIndex:
    """Multi-index for Hamming range search. Every match is within ``radius // n_blocks`` in at least one block."""

    def __init__(self, fingerprints: np.ndarray, radius: int, n_blocks: int) -> None:
        self.fingerprints = fingerprints
        self.radius = radius
        self.blocks = []
        for block in range(n_blocks):
            shift = block * _SIMHASH_BITS // n_blocks
            values = np.arange(
                1 << ((block + 1) * _SIMHASH_BITS // n_blocks - shift), dtype=np.uint64
            )
            postings = Postings(
                (fingerprints >> shift) & values[-1], np.arange(len(fingerprints))
            )
            self.blocks.append(
                (
                    shift,
                    values[-1],
                    values[np.bitwise_count(values) <= radius // n_blocks],
                    postings,
                )
            )

    def near(self, queries: np.ndarray) -> np.ndarray:
        """Return all pairs within the radius as three rows: query indices, fingerprint indices and distances."""
        results = []
        for shift, mask, flip_masks, postings in self.blocks:
            probes, hits = postings.find(
                (((queries >> shift) & mask)[:, None] ^ flip_masks).ravel()
            )
            query_idx = probes // len(flip_masks)
            distances = np.bitwise_count(queries[query_idx] ^ self.fingerprints[hits])
            results.append(np.c_[query_idx, hits, distances][distances <= self.radius])
        return np.unique(np.vstack(results), axis=0).T


def compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Compute the SimHash of each window of ``size`` shingles using prefix sums. ``starts`` must be sorted."""
    covered = slice(starts[0], starts[-1] + size)
    bits = (
        np.unpackbits(mix64(shingles[covered]).view(np.uint8))
        .reshape(-1, _SIMHASH_BITS)
        .astype(np.int8)
    )
    bit_sums = np.zeros((len(bits) + 1, _SIMHASH_BITS), np.int64)
    np.cumsum((2 * bits - 1) * weights[covered, None], axis=0, out=bit_sums[1:])
    return np.packbits(
        bit_sums[starts - starts[0] + size] > bit_sums[starts - starts[0]]
    ).view(np.uint64)


class _Windows(NamedTuple):
    """A batch of equal-size windows: start offsets, total weights, and weights shared with items of that size."""

    size: int
    starts: np.ndarray
    totals: np.ndarray
    known: np.ndarray


class _BenchmarkIndex:
    """Index of benchmark items: fingerprints by item size, shingle multisets, and a shingle-to-sizes lookup."""

    def __init__(self, items: pa.Table, config: WindowSearchConfig) -> None:
        self.search = config
        self.ids = items["item_id"].combine_chunks()
        shingles, self.weights = config.shingles(items["text"].combine_chunks())
        self.shingles = shingles.values
        self.starts = shingles.starts
        self.totals = np.bincount(shingles.owners, self.weights, len(self.starts))
        pairs = np.unique(
            np.c_[shingles.values, shingles.sizes[shingles.owners].astype(np.uint64)],
            axis=0,
        )
        self.sizes_of = Postings(pairs[:, 0], pairs[:, 1].astype(np.int32))
        self.bitmap = np.zeros(1 << (_BITMAP_BITS - 3), np.uint8)
        np.bitwise_or.at(self.bitmap, *_bit_address(shingles.values))
        self.by_size = {}
        for size in np.unique(shingles.sizes[shingles.sizes > 0]).tolist():
            members = np.flatnonzero(shingles.sizes == size)
            fingerprints = [
                compute_simhashes(
                    self.shingles, self.weights, self.starts[[item]], size
                )
                for item in members
            ]
            self.by_size[size] = members, HammingIndex(
                np.concatenate(fingerprints), config.radius, config.n_blocks
            )

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's best verified window per item, trying high upper bounds first to limit verification."""
        shingles, weights = self.search.shingles(texts)
        doc_idx = shingles.owners
        doc_starts = shingles.starts
        best = {}
        for size, starts, total_weights, shared_weights in self._possible_windows(
            shingles.values, weights, doc_idx
        ):
            members, index = self.by_size[size]
            windows, hits, distances = index.near(
                compute_simhashes(shingles.values, weights, starts, size)
            )
            items = members[hits]
            max_overlap = np.minimum(shared_weights[windows], self.totals[items])
            upper_bounds = max_overlap / (
                total_weights[windows] + self.totals[items] - max_overlap
            )
            for i in np.argsort(-upper_bounds, kind="stable"):
                start, item = starts[windows[i]], items[i]
                cutoff = best.get(
                    (doc_idx[start], item), (self.search.threshold, -math.inf)
                )[:2]
                if (upper_bounds[i], -start) > cutoff:
                    similarity = self._similarity(
                        _shingle_bag(shingles.values, weights, start, size), item, size
                    )
                    if (similarity, -start) > cutoff:
                        best[doc_idx[start], item] = similarity, -start, distances[i]
        rows = [
            (*key, -neg_start - doc_starts[key[0]], distance, score)
            for key, (score, neg_start, distance) in best.items()
        ]
        *int_columns, similarities = np.array(sorted(rows)).reshape(-1, 5).T
        matched_docs, items, first_words, distances = (
            column.astype(np.int32) for column in int_columns
        )
        fields = [self.ids.take(items), first_words, distances, similarities.copy()]
        records = pa.StructArray.from_arrays(
            fields, ["item_id", "first_word", "distance", "similarity"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(matched_docs, np.arange(len(texts) + 1)).astype(np.int32),
            records,
        )

    def _similarity(self, window: Counter, item: int, size: int) -> float:
        overlap = (
            window & _shingle_bag(self.shingles, self.weights, self.starts[item], size)
        ).total()
        return overlap / (window.total() + self.totals[item] - overlap)

    def _possible_windows(
        self, shingles: np.ndarray, weights: np.ndarray, doc_idx: np.ndarray
    ) -> Iterator[_Windows]:
        """Yield all windows with enough shared weight to reach the threshold, batched by start offset."""
        byte, bit = _bit_address(shingles)
        bitmap_hits = np.flatnonzero(self.bitmap[byte] & bit)
        query_idx, sizes = self.sizes_of.find(shingles[bitmap_hits])
        cum_weights = np.r_[0, np.cumsum(weights)]
        for size in np.unique(sizes).tolist():
            hits = bitmap_hits[query_idx[sizes == size]]
            n_starts = np.minimum(np.diff(hits, prepend=-1), size)
            starts = spread(hits - n_starts + 1, n_starts)[1]
            starts = starts[starts + size <= len(shingles)]
            starts = starts[doc_idx[starts] == doc_idx[starts + size - 1]]
            cum_shared = np.r_[0, np.cumsum(weights[hits])]
            shared_weights = (
                cum_shared[np.searchsorted(hits, starts + size)]
                - cum_shared[np.searchsorted(hits, starts)]
            )
            total_weights = cum_weights[starts + size] - cum_weights[starts]
            candidates = np.flatnonzero(
                shared_weights / total_weights >= self.search.threshold
            )
            for batch in np.split(
                candidates, run_starts(starts[candidates] // _WINDOW_BATCH_SIZE)
            )[1:]:
                yield _Windows(
                    size, starts[batch], total_weights[batch], shared_weights[batch]
                )


def _bit_address(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prefixes = (shingles >> (_SIMHASH_BITS - _BITMAP_BITS)).view(np.int64)
    return prefixes >> 3, np.uint8(1) << (prefixes.astype(np.uint8) & 7)


def _shingle_bag(
    shingles: np.ndarray, weights: np.ndarray, start: int, size: int
) -> Counter:
    bag = Counter()
    for shingle, weight in zip(
        shingles[start : start + size].tolist(), weights[start : start + size].tolist()
    ):
        bag[shingle] += weight
    return bag


def _with_matches(
    df: DataFrame, benchmark: DataFrame, config: WindowSearchConfig
) -> DataFrame:
    """Add a ``matches`` column. A single index avoids a shuffle; with several, each pass stages only its matches."""
    items = stage(
        benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    )
    n_shards = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / config.index_bytes
    )
    if n_shards <= 1:
        return df.withColumn("matches", sort_array(_find_matches(items, config)))
    shards = (
        items.filter(pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    )
    shard_matches = (
        df.select(text_digest(), explode(_find_matches(shard, config))).toDF(
            "digest", "match"
        )
        for shard in shards
    )
    all_matches = reduce(DataFrame.union, map(stage, shard_matches))
    matches_by_digest = stage(
        all_matches.groupBy("digest").agg(
            sort_array(collect_set("match")).alias("matches")
        )
    )
    joined = df.withColumn("digest", text_digest()).join(
        matches_by_digest, "digest", "left"
    )
    return joined.withColumn("matches", coalesce("matches", array()))


def _find_matches(items: DataFrame, config: WindowSearchConfig) -> Column:
    # Pickle the index together with its classes so executors do not need this package installed.
    index_broadcast = items.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(_BenchmarkIndex(items.toArrow(), config))
    )
    id_type = items.schema["item_id"].dataType.simpleString()

    @arrow_udf(
        f"array<struct<item_id: {id_type}, first_word: int, distance: int, similarity: double>>"
    )
    @lean_task
    def search_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = cloudpickle.loads(index_broadcast.value)
        for texts in batches:
            yield from (index.matches(texts[chunk]) for chunk in text_slices(texts))

    return search_windows(col("text"))
