"""Streaming count of distinct raters per title over four-week windows that slide by one week.

One state row per user, title and window would be several times the size of the input. Instead, sixteen windows form
a *period*, and each (title, user) pair has a bitmask with one bit per window. A period's state is hashed into buckets,
so a micro-batch rewrites only the buckets it updates. Titles are salted to spread popular ones over several buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelkin.functions.times import DAY_MICROS
from reelkin.kernels.arrays import run_starts

_WINDOW_WEEKS, _PERIOD_WINDOWS = 4, 16
_BUCKETS_PER_TITLE = 8
_COUNT_COLUMNS = [f"count_{window}" for window in range(_PERIOD_WINDOWS)]
_RATERS_SCHEMA = pa.schema(
    {"title": pa.string(), "user_id": pa.int64(), "windows": pa.int32()}
)


def count_raters(weekly_df: DataFrame, num_buckets: int) -> DataFrame:
    """Aggregate a ``(user_id, title, week)`` stream into ``(period, title, counts)``, with one count per window."""
    week = col("week")
    periods = sequence(
        floor((week - _WINDOW_WEEKS + 1) / _PERIOD_WINDOWS),
        floor(week / _PERIOD_WINDOWS),
    )
    shifted_mask = expr(
        f"shiftleft({2**_WINDOW_WEEKS - 1}, int(week - period * {_PERIOD_WINDOWS}))"
    )
    window_mask = shiftright(shifted_mask, _WINDOW_WEEKS - 1).bitwiseAND(
        2**_PERIOD_WINDOWS - 1
    )
    bucket = pmod(
        F.hash("title") + pmod(xxhash64("user_id"), lit(_BUCKETS_PER_TITLE)),
        lit(num_buckets),
    )
    bucketed_df = weekly_df.withColumn("period", explode(periods)).withColumns(
        {"windows": window_mask, "bucket": bucket}
    )
    output_schema = ", ".join(
        ["period bigint", "title string", *(f"{name} int" for name in _COUNT_COLUMNS)]
    )
    grouped = bucketed_df.drop("week").groupBy("period", "bucket")
    deltas_df = grouped.applyInPandasWithState(
        _update_rater_state,
        output_schema,
        "raters binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deltas_df.groupBy("period", "title").agg(
        array(*map(F.sum, _COUNT_COLUMNS)).alias("counts")
    )


def explode_window_counts(counts_df: DataFrame) -> DataFrame:
    """Explode :func:`count_raters` output into ``(window_start, title, n_users)``, dropping empty windows."""
    windows_df = counts_df.select(
        "period", "title", posexplode("counts").alias("window", "n_users")
    )
    window_start = timestamp_micros(
        (col("period") * _PERIOD_WINDOWS + col("window")) * 7 * DAY_MICROS
    )
    return windows_df.where(col("n_users") > 0).select(
        window_start.alias("window_start"), "title", "n_users"
    )


def _update_rater_state(
    key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new rows into a bucket's state and yield the number of new raters per title and window."""
    state_table = (
        pa.ipc.open_stream(state.get[0]).read_all()
        if state.exists
        else _RATERS_SCHEMA.empty_table()
    )
    new_tables = (
        pa.table([chunk[name] for name in _RATERS_SCHEMA.names], schema=_RATERS_SCHEMA)
        for chunk in chunks
    )
    combined = pa.concat_tables([state_table, *new_tables]).combine_chunks()
    encoded_titles = combined["title"].combine_chunks().dictionary_encode()
    user_ids = combined["user_id"].to_numpy()
    title_codes = encoded_titles.indices.to_numpy()
    window_masks = combined["windows"].to_numpy()
    rater_keys = (
        title_codes.astype(np.int64) << 32 | np.unique(user_ids, return_inverse=True)[1]
    )
    sort_order = np.argsort(rater_keys)
    rater_starts = run_starts(rater_keys[sort_order])
    new_masks = np.bitwise_or.reduceat(window_masks[sort_order], rater_starts)
    old_masks = np.bitwise_or.reduceat(
        window_masks[sort_order] * (sort_order < len(state_table)), rater_starts
    )
    if (new_masks == old_masks).all():
        return

    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, _RATERS_SCHEMA, options=options) as writer:
        writer.write_table(
            combined.drop_columns("windows")
            .take(sort_order[rater_starts])
            .append_column("windows", [new_masks])
        )
    state.update((sink.getvalue().to_pybytes(),))

    added_bits = new_masks ^ old_masks
    title_starts = run_starts(title_codes[sort_order[rater_starts]])
    deltas = np.array(
        [
            np.add.reduceat(added_bits >> window & 1, title_starts)
            for window in range(_PERIOD_WINDOWS)
        ],
        np.int32,
    )
    changed_codes = np.flatnonzero(deltas.any(axis=0))
    changed_titles = encoded_titles.dictionary.take(changed_codes).to_pandas()
    yield pd.DataFrame(
        {
            "period": key[0],
            "title": changed_titles,
            **dict(zip(_COUNT_COLUMNS, deltas[:, changed_codes])),
        }
    )
