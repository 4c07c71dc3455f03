"""Audience sketches: HyperLogLog for mergeable distinct user counts, and MinHash for audience overlap."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from reelkin.functions.times import period_start
from reelkin.kernels.arrays import slice_by_budget, spread, to_matrix
from reelkin.operators.tiles import compare_in_tiles
from reelkin.scratch import stage, stage_all
from reelkin.settings import Limits

# Sketches have 2 ** 14 registers, which gives a standard error below 1% in at most 8 KB.
_SKETCH_BITS = 14
_HASHES_PER_BAND = 3
# Signatures are computed in chunks of this many hashes, since Spark codegen only handles narrow aggregates well.
_HASHES_PER_PART = 24
# False negative rate: the probability that a pair exactly at the threshold shares no LSH band.
_MISS_PROBABILITY = 0.002
# Prune pairs whose signature agreement is more than this many standard deviations below the threshold.
_SIGNATURE_TOLERANCE = 4


def build_quarterly_sketches(ratings: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and a HyperLogLog ``sketch`` of users per title and UTC quarter of ``received_at``."""
    return ratings.groupBy(
        "title", period_start("received_at", "quarter").alias("quarter_start")
    ).agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
    )


def estimate_cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each title's quarterly and cumulative distinct users from the sketches alone."""
    cumulative_window = Window.partitionBy("title").orderBy("quarter_start")
    return sketches.select(
        "title",
        "quarter_start",
        "n_ratings",
        hll_sketch_estimate("sketch").alias("quarter_users"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "users_to_date"
        ),
    )


def find_overlapping_audiences(
    interactions: DataFrame, min_users: int, threshold: float
) -> DataFrame:
    """Return ``(a, b, n_common, jaccard)`` for titles ``a < b`` with audience similarity of at least ``threshold``.

    Titles with identical audiences are deduplicated by fingerprint to one representative (``lead``). MinHash
    LSH generates the other candidate pairs, which are then verified exactly: false negatives are possible,
    but false positives are not.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, got {threshold}")
    num_bands = math.ceil(
        math.log(_MISS_PROBABILITY) / math.log(1 - threshold**_HASHES_PER_BAND)
    )
    fingerprint = array(*[bit_xor(xxhash64(lit(seed), "user_id")) for seed in (1, 2)])
    titles = interactions.groupBy("title_id").agg(
        count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    titles = stage(titles.filter(col("size") >= min_users))
    representatives = stage(
        titles.groupBy("size", "fingerprint").agg(F.min("title_id").alias("lead"))
    )
    representative_users = interactions.select(
        col("title_id").alias("lead"), "user_id"
    ).join(representatives, "lead", "left_semi")
    signatures, group_members = stage_all(
        _minhash_signatures(representative_users, num_bands * _HASHES_PER_BAND),
        titles.join(representatives, ["size", "fingerprint"]).select(
            "lead", "title_id"
        ),
    )

    sizes = representatives.select("lead", "size")
    overlaps = (
        stage(_lsh_candidate_pairs(signatures, num_bands, threshold))
        .join(interactions.select(col("title_id").alias("x"), "user_id"), "x")
        .join(
            interactions.select(col("title_id").alias("y"), "user_id"), ["y", "user_id"]
        )
        .groupBy("x", "y")
        .agg(count("*").alias("n_common"))
        .union(sizes.select("lead", "lead", "size"))
        .join(sizes.toDF("x", "x_size"), "x")
        .join(sizes.toDF("y", "y_size"), "y")
        .withColumn(
            "jaccard",
            col("n_common") / (col("x_size") + col("y_size") - col("n_common")),
        )
        .filter(col("jaccard") >= threshold)
    )
    pairs = overlaps.join(group_members.toDF("x", "a"), "x").join(
        group_members.toDF("y", "b"), "y"
    )
    unique_pairs = pairs.filter((col("x") != col("y")) | (col("a") < col("b")))
    return unique_pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "n_common", "jaccard"
    )


def _minhash_signatures(interactions: DataFrame, num_hashes: int) -> DataFrame:
    """Return ``(lead, signature)`` with the MinHash of each title's users, using at least ``num_hashes`` seeds."""
    min_hash_sql = ", ".join(
        f"min(hash(seed + {offset}, user_id))" for offset in range(_HASHES_PER_PART)
    )
    seeds = explode(sequence(lit(0), lit(num_hashes - 1), lit(_HASHES_PER_PART)))
    parts = (
        stage(interactions)
        .withColumn("seed", seeds)
        .groupBy("lead", "seed")
        .agg(expr(f"array({min_hash_sql}) AS part"))
    )
    sorted_parts = sort_array(collect_list(struct("seed", "part")))["part"]
    return parts.groupBy("lead").agg(flatten(sorted_parts).alias("signature"))


def _lsh_candidate_pairs(
    signatures: DataFrame, num_bands: int, threshold: float
) -> DataFrame:
    """Return candidate pairs ``x < y`` that share an LSH band and match on enough signature positions.

    Signatures are compared within tiles, so a bucket skewed by one heavy user emits no spurious pairs.
    """
    num_hashes = num_bands * _HASHES_PER_BAND
    min_matches = threshold * num_hashes - _SIGNATURE_TOLERANCE * math.sqrt(
        num_hashes * threshold * (1 - threshold)
    )
    tile_rows = 8 * Limits.of(signatures.sparkSession).tile_rows
    buckets = transform(
        sequence(lit(1), lit(num_hashes), lit(_HASHES_PER_BAND)),
        lambda start: xxhash64(start, F.slice("signature", start, _HASHES_PER_BAND)),
    )
    low_bytes = transform(
        "signature", lambda value: value.bitwiseAND(127).cast("tinyint")
    ).alias("sample")
    bucketed = signatures.select("lead", low_bytes, buckets.alias("buckets"))
    bucketed = bucketed.select("lead", "sample", explode("buckets").alias("bucket"))
    shared_buckets = stage(bucketed.groupBy("bucket").count().filter(col("count") > 1))
    block = pmod("bucket", lit(4 * shared_buckets.count() // tile_rows + 1))
    bucketed = stage(
        bucketed.join(shared_buckets, "bucket", "left_semi").withColumn("block", block)
    )

    def compare_signatures(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("bucket")
        starts, ends = (
            np.searchsorted(right["bucket"], left["bucket"], side)
            for side in ("left", "right")
        )
        (x, x_sample), (y, y_sample) = (
            (side["lead"].to_numpy(), to_matrix(side["sample"]))
            for side in (left, right)
        )
        pair_tables = []
        for chunk in slice_by_budget(ends - starts, tile_rows):
            left_idx, right_idx = spread(starts[chunk], (ends - starts)[chunk])
            left_idx += chunk.start
            mask = (x[left_idx] < y[right_idx]) & (
                (x_sample[left_idx] == y_sample[right_idx]).sum(axis=1) >= min_matches
            )
            pair_tables.append(
                pa.table({"x": x[left_idx[mask]], "y": y[right_idx[mask]]})
            )
        return pa.concat_tables(pair_tables)

    return compare_in_tiles(
        bucketed, bucketed, compare_signatures, "x bigint, y bigint", tile_rows
    ).distinct()
