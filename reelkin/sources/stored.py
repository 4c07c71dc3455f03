"""Versioned output tables with atomic overwrites, appends and upserts.

Each write goes to a new versioned Parquet directory and is committed once Spark creates its ``_SUCCESS`` marker.
Readers therefore never see a partial write, and existing files are never overwritten or deleted.
A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, desc, isnull, lit, xxhash64

from reelkin.operators.ranking import first_per_group
from reelkin.scratch import run_concurrently, resolve_hadoop_path, stage

_PART_NAME_PATTERN = re.compile(
    r"(\d+)-(full|append|upsert|slice|fold\d+)-([\w.-]+?)(?:~(\w+))?-[0-9a-f]{8}"
)
# Number of parts at one compaction level that are compacted into a single part at the next level.
_COMPACTION_THRESHOLD = 8


class _TablePart(NamedTuple):
    version: int
    kind: str
    batch: str
    fingerprint: str
    folder: str

    @property
    def level(self) -> int:
        """The number of times this part's rows have been compacted."""
        return (
            int(self.kind.removeprefix("fold")) if self.kind.startswith("fold") else 0
        )


class StoredTable:
    """A table consisting of its latest full snapshot and the batches added since.

    Each batch writes only its own rows. If a ``merge_fn`` is given, it is applied on read to merge
    rows with the same key, which makes :meth:`add` an upsert. The function receives each row's write
    version in ``_version`` and must accept its own output as input. Every eight parts at the same
    level are compacted into one, so a row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._merge = merge_fn
        self._schema = None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._parts())

    def batches(self) -> list[str]:
        """Return the batch IDs of committed writes, oldest first."""
        return [part.batch for part in self._parts() if not part.level]

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer use, for a retention job to clean up.

        Their ``_SUCCESS`` markers record which batches have been loaded and should be kept.
        """
        parts = self._parts()
        return [
            part.folder for part in sorted(set(parts) - set(_get_active_parts(parts)))
        ]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys_df``."""
        parts = _get_active_parts(self._parts())
        if not parts:
            raise FileNotFoundError(f"no table has been written to {self._folder}")
        return self._merged(parts, keys_df)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table's contents with ``rows``."""
        self._write(rows, "full", "all")

    def add(self, rows: DataFrame, batch_id: str | None = None) -> None:
        """Append or upsert a batch, which must have at most one row per key.

        An already committed ``batch_id`` is skipped, so the ID must uniquely identify the content: use a
        streaming batch ID or a :func:`fingerprint`.
        """
        if any(part.batch == batch_id for part in self._written):
            return
        self._write(rows, "upsert" if self._merge else "append", batch_id or "unnamed")
        while self._merge:
            recent_parts = _get_active_parts(self._written)[-_COMPACTION_THRESHOLD:]
            if [part.kind for part in recent_parts] != [
                recent_parts[-1].kind
            ] * _COMPACTION_THRESHOLD:
                break
            self._write(
                self._merged(recent_parts),
                f"fold{recent_parts[-1].level + 1}",
                "batches",
            )

    def set_slice(self, rows: DataFrame, slice_name: str, content_hash: str) -> None:
        """Overwrite the named slice of the table with ``rows``, unless its ``content_hash`` is unchanged."""
        if not any(
            (part.batch, part.fingerprint) == (slice_name, content_hash)
            for part in _get_active_parts(self._written)
        ):
            self._write(rows, "slice", f"{slice_name}~{content_hash}")

    @cached_property
    def _written(self) -> list[_TablePart]:
        """The cached list of committed parts. With a single writer, the directory only needs to be listed once."""
        return self._parts()

    def _merged(
        self, parts: list[_TablePart], keys_df: DataFrame | None = None
    ) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*[part.folder for part in parts])
        self._schema = df.schema
        if keys_df is not None:
            df = df.join(keys_df, keys_df.columns, "left_semi").select(df.columns)
        if any(part.kind != "append" for part in parts[1:]):
            if not self._merge:
                raise ValueError(
                    f"{self._folder} holds upserts, so it must be read with its merge function"
                )
            # Materialize the semi join so it can split skewed keys; merging in the same stage would prevent that.
            df = self._merge(df if keys_df is None else stage(df))
        return df.drop("_version")

    def _write(self, rows: DataFrame, kind: str, batch_id: str) -> None:
        version = self._written[-1].version + 1 if self._written else 1
        part = self._part(f"{version:08d}-{kind}-{batch_id}-{uuid.uuid4().hex[:8]}")
        if not part:
            raise ValueError(
                f"a batch name may hold letters, digits, '_', '.' and '-', got {batch_id!r}"
            )
        rows = rows.withColumn("_version", lit(version))
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(part.folder)
        self._schema = rows.schema
        self._written.append(part)

    def _parts(self) -> list[_TablePart]:
        fs, marker_glob = resolve_hadoop_path(self._spark, f"{self._folder}/*/_SUCCESS")
        dir_names = [
            status.getPath().getParent().getName()
            for status in fs.globStatus(marker_glob) or []
        ]
        return sorted(filter(None, map(self._part, dir_names)))

    def _part(self, dir_name: str) -> _TablePart | None:
        match = _PART_NAME_PATTERN.fullmatch(dir_name)
        return match and _TablePart(
            int(match[1]),
            match[2],
            match[3],
            match[4] or "",
            f"{self._folder}/{dir_name}",
        )


def _get_active_parts(parts: list[_TablePart]) -> list[_TablePart]:
    """Return the parts that have not been superseded by a later write."""
    active_parts = []
    for part in parts:
        if part.kind == "full":
            active_parts = []
        elif part.kind == "slice":
            active_parts = [
                other
                for other in active_parts
                if (other.kind, other.batch) != (part.kind, part.batch)
            ]
        elif part.level:
            del active_parts[-_COMPACTION_THRESHOLD:]
        active_parts.append(part)
    return active_parts


def fingerprint(*columns: str) -> Column:
    """Return an aggregate expression that computes an order-independent content hash of the rows."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(38, 0)")
    return concat_ws("_", count("*"), F.hex(xxhash64(F.sum(row_hash))))


def merge_latest_by(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """The merge function under which a key's last written row wins."""
    return lambda df: first_per_group(df, key_cols, [desc("_version")])


def merge_sum_by(*key_cols: str) -> Callable[[DataFrame], DataFrame]:
    """The merge function under which a key's rows add up."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = rows.drop(*key_cols, "_version").columns
        return rows.groupBy(*key_cols).agg(
            *[F.sum(name).alias(name) for name in value_cols]
        )

    return merge


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and return the stored data."""
    table = StoredTable(rows.sparkSession, folder)
    table.replace(rows)
    return table.read()


def publish_all(folder: str, **dfs: DataFrame) -> dict[str, DataFrame]:
    """Publish DataFrames concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(dfs.values())).sparkSession
    return dict(
        zip(
            dfs,
            run_concurrently(
                spark, lambda name: publish(dfs[name], f"{folder}/{name}"), dfs
            ),
        )
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current contents of a table that is only ever overwritten or appended to."""
    return StoredTable(spark, folder).read()
