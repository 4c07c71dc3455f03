"""Model parameters, their two presets, and the size limits used to select an execution strategy."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

DEFAULT_TOP_N = 5
MATCH_CUTOFF = 60
LIKE_THRESHOLD = 4.0
MIN_RATING = 0.5
MAX_RATING = 5.0


@dataclass(frozen=True)
class ModelSettings:
    """Parameters for model fitting and neighbour search.

    ``user_min`` is the minimum number of rated titles per user and ``title_min`` the minimum number
    of raters per title. ``centered`` subtracts each title's mean rating before the decomposition,
    so that similarity reflects rating agreement rather than audience overlap.
    """

    user_min: int
    title_min: int
    metric: str = "euclidean"
    rank: int = 10
    centered: bool = False

    def __post_init__(self) -> None:
        if self.rank < 1:
            raise ValueError(f"rank must be at least 1, got {self.rank}")


EUCLIDEAN_PRESET = ModelSettings(user_min=5, title_min=4, metric="euclidean")
COSINE_PRESET = ModelSettings(user_min=4, title_min=8, metric="cosine_similarity")


@dataclass(frozen=True)
class Limits:
    """Limits on broadcast size and per-task memory. They affect performance but never change exact results.

    Each can be overridden with the session config ``spark.reelkin.<name>``.
    """

    # Maximum size of a table or dense block that is collected and broadcast.
    broadcast_bytes: int = 128 << 20
    # Maximum total size of the dense blocks that an iteration keeps on the driver.
    iteration_bytes: int = 512 << 20
    # Maximum number of vectors or titles searched as a single broadcast table.
    broadcast_rows: int = 65_536
    # Rows per side of a tile in a partitioned search.
    tile_rows: int = 4_096
    # Number of multiplications that justifies a separate tile in a sparse matrix product.
    tile_products: int = 8_000_000
    # Maximum number of matrix entries that a task holds in memory at once.
    task_entries: int = 2_000_000

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        """Return the default limits with any session config overrides applied."""
        overrides = {
            field.name: spark.conf.get(f"spark.reelkin.{field.name}", None)
            for field in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in overrides.items()
                if value is not None
            }
        )
