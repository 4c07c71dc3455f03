"""Access to the input tables in a data directory, and the preprocessing steps shared by most jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from reelkin.model import Recommender
from reelkin.operators.catalogue import Catalogue
from reelkin.operators.cells import RatingMatrix, aggregate_cells, observed, split_cells
from reelkin.operators.embedding import Embedding
from reelkin.operators.tiles import get_parallelism
from reelkin.scratch import run_concurrently, new_folder, stage
from reelkin.settings import Limits, ModelSettings
from reelkin.sources.stored import publish
from reelkin.sources.tables import read_table

logger = logging.getLogger(__name__)

T = TypeVar("T")
R = TypeVar("R")

# Evaluations train on ratings received before this timestamp and test on the rest.
HOLDOUT_START = datetime(2024, 10, 1, tzinfo=timezone.utc)


class JobInputs:
    """The inputs of a single job. Shared intermediate results are computed on first use and cached."""

    def __init__(
        self, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._replaced = overrides

    def table(self, name: str) -> DataFrame:
        """Read a raw table, or return its override if one was provided."""
        return (
            self._replaced[name]
            if name in self._replaced
            else read_table(self._spark, self._data_dir, name)
        )

    @cached_property
    def catalogue(self) -> Catalogue:
        """The catalogue of titles and their numeric ids."""
        return Catalogue.of(self.table("movies"))

    @property
    def titled_ratings(self) -> DataFrame:
        """The ratings of movies with a non-null title, with ``title_id`` added."""
        return self.catalogue.attach(self.table("ratings"))

    @cached_property
    def cells(self) -> DataFrame:
        """All user-title cells, including those with a null rating."""
        return stage(aggregate_cells(self.titled_ratings).drop("n_ratings"))

    @property
    def observed_cells(self) -> DataFrame:
        """The cells with a non-null rating."""
        return observed(self.cells)

    def split(self, start: datetime) -> tuple[DataFrame, DataFrame]:
        """Split the ratings into training and test cells at ``start``."""
        return split_cells(self.titled_ratings, start)

    def matrix(self, settings: ModelSettings) -> RatingMatrix:
        """Build the rating matrix from the cells that meet the support thresholds in ``settings``."""
        return RatingMatrix.of(self.cells, settings.user_min, settings.title_min)

    def model_titles(self, settings: ModelSettings) -> DataFrame:
        """Return the rating matrix's titles and their aggregates, without materializing its cells."""
        return RatingMatrix.of(
            self.cells, settings.user_min, settings.title_min, reused=False
        ).titles

    def embedding(self, settings: ModelSettings) -> Embedding:
        """Factorize the rating matrix to convergence using ``settings``."""
        return Embedding.of(self.matrix(settings), settings.rank, settings.centered)

    def model(self, settings: ModelSettings) -> Recommender:
        """Fit a recommender using ``settings``. The model is empty if no titles pass the support filter."""
        return Recommender.from_cells(self.cells, self.catalogue, settings)

    def for_each(self, func: Callable[[T], R], values: Iterable[T]) -> list[R]:
        """Run independent fits or searches concurrently, or sequentially if the ratings saturate the cluster.

        Concurrent runs need their combined disk and memory at the same time, and retain their shuffle files.
        """
        if self._fills_cluster:
            return [func(value) for value in values]
        return run_concurrently(self._spark, func, values)

    @cached_property
    def _fills_cluster(self) -> bool:
        return self.table("ratings").count() > Limits.of(
            self._spark
        ).task_entries * get_parallelism(self._spark)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return the job's output directory: ``output`` if provided, otherwise a new directory."""
    output_dir = output or new_folder(spark, "output")
    logger.info("writing to %s", output_dir)
    return output_dir


def publish_report(summary: DataFrame, path: str) -> None:
    """Write a single-row summary to ``path`` and log it."""
    logger.info("%s: %s", path, publish(summary, path).first().asDict())
