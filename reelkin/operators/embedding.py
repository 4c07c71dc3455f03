"""Latent title vectors from a truncated singular value decomposition ``M ≈ U Σ Vᵀ``."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, sqrt, try_divide

from reelkin.functions.vectors import (
    dot,
    is_nonzero,
    scale_elementwise,
    truncate_or_zero,
)
from reelkin.kernels.arrays import safe_divide
from reelkin.operators.cells import RatingMatrix, observed
from reelkin.operators.iteration import leading_eigenpairs
from reelkin.operators.panels import (
    Blocks,
    BlockMatrix,
    open_panel,
    sum_weighted_vectors,
)
from reelkin.scratch import stage

# Vectors with a norm below this fraction of the largest singular value are rounding noise and are set to zero.
_ZERO_NORM_THRESHOLD = 1e-9


@dataclass(frozen=True)
class Embedding:
    """A truncated SVD of a rating matrix. ``vectors`` holds each title's row of ``U Σ`` as ``features``."""

    matrix: RatingMatrix
    centered: bool
    singular_values: np.ndarray
    vectors: DataFrame

    @classmethod
    def of(
        cls,
        matrix: RatingMatrix,
        rank: int,
        centered: bool = False,
        tolerance: float = 0.0,
    ) -> Embedding:
        """Decompose the zero-filled matrix, with the rank capped at its smaller dimension.

        The default runs to convergence; a ``tolerance`` of a few percent needs far fewer passes.
        Signs are normalized so that each component's largest-magnitude coordinate is positive.
        """
        block_size = max(16, round(1.6 * rank))
        initial_vector = expr(
            f"transform(sequence(1, {block_size}), j -> xxhash64(title_id, j) / 9.3E18)"
        )
        with open_panel(
            matrix.entries(centered),
            matrix.titles.withColumn("start", initial_vector),
            "start",
            block_size,
        ) as panel:
            eigenvalues, panel = leading_eigenpairs(panel, rank, tolerance)
            sigma = np.sqrt(np.abs(eigenvalues))
            if not sigma.all():
                sigma = sigma[: matrix.cells.select("user_id").distinct().count()]
            return cls(
                matrix,
                centered,
                sigma,
                _with_features(panel, sigma).to_frame("features"),
            )

    @property
    def width(self) -> int:
        """The number of components."""
        return len(self.singular_values)

    @property
    def directed(self) -> DataFrame:
        """The non-zero vectors, for which cosine similarity is defined."""
        return self.vectors.filter(is_nonzero("features"))

    def truncated(self, rank: int) -> Embedding:
        """Truncate the embedding to a lower rank without another pass over the ratings."""
        lower_rank = replace(self, singular_values=self.singular_values[:rank])
        return replace(lower_rank, vectors=lower_rank._snap(self.vectors))

    def user_vectors(self) -> DataFrame:
        """Return ``(user_id, features)`` with the rows of ``V Σ``."""
        return self._snap(self._user_side(self.matrix.entries(self.centered), power=1))

    def user_factors(self, entries: DataFrame | None = None) -> DataFrame:
        """Return ``(user_id, features)`` with the rows of ``V``.

        The dot product of a user's factors and a title's vector reconstructs their matrix entry.
        If ``entries`` is given, its users are folded in without refitting.
        """
        return self._user_side(
            self.matrix.entries(self.centered) if entries is None else entries, power=2
        )

    def fold_in(self, entries: DataFrame) -> DataFrame:
        """Compute vectors for new titles from their ``entries(user_id, title_id, value)``, without refitting."""
        return self._snap(
            sum_weighted_vectors(
                entries, stage(self.user_factors()), "user_id", "title_id", self.width
            )
        )

    def errors(self) -> DataFrame:
        """Compute each title's ``observed_rmse`` on rated cells and the ``lost_share`` of its row's sum of squares."""
        factors = stage(self.user_factors().withColumnRenamed("features", "factors"))
        observed_entries = replace(
            self.matrix, cells=observed(self.matrix.cells)
        ).entries(self.centered)
        residual = col("value") - dot("features", "factors", self.width)
        error_stats = (
            observed_entries.join(
                self.vectors.select("title_id", "features"), "title_id"
            )
            .join(factors, "user_id")
            .groupBy("title_id")
            .agg(
                sqrt(avg(residual**2)).alias("observed_rmse"),
                F.sum(col("value") ** 2).alias("squares"),
            )
        )
        # Each row is orthogonally projected, so its retained sum of squares is the squared norm of its vector.
        lost_share = F.abs(
            1 - try_divide(dot("features", "features", self.width), col("squares"))
        )
        return self.vectors.join(error_stats, "title_id", "left").select(
            "title_id", "n_users", "observed_rmse", lost_share.alias("lost_share")
        )

    def _user_side(self, entries: DataFrame, power: int) -> DataFrame:
        scale = safe_divide(1.0, self.singular_values**power)
        weighted_sums = sum_weighted_vectors(
            entries, self.vectors, "title_id", "user_id", self.width
        )
        return weighted_sums.withColumn(
            "features", scale_elementwise("features", scale)
        )

    def _snap(self, vectors: DataFrame) -> DataFrame:
        min_norm = _ZERO_NORM_THRESHOLD * float(self.singular_values.max(initial=0.0))
        return vectors.withColumn(
            "features", truncate_or_zero("features", self.width, min_norm)
        )


def _with_features(panel: BlockMatrix, sigma: np.ndarray) -> BlockMatrix:
    """Scale the ``locked`` block (``U``) into ``features``, normalizing signs and zeroing negligible vectors."""
    max_positive, max_negative = panel.fold(
        lambda blocks: np.stack([blocks["locked"], -blocks["locked"]]).max(
            axis=1, initial=0.0
        ),
        np.maximum,
    )
    scale = np.where(max_positive >= max_negative, 1.0, -1.0)[: len(sigma)] * sigma
    min_norm = _ZERO_NORM_THRESHOLD * sigma.max(initial=0.0)

    def compute_features(blocks: Blocks) -> Blocks:
        features = blocks["locked"][:, : len(scale)] * scale
        return {
            "features": np.where(
                np.linalg.norm(features, axis=1, keepdims=True) < min_norm,
                0.0,
                features + 0.0,
            )
        }

    return panel.update(compute_features)
