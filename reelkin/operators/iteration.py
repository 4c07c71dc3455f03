"""Block Lanczos and conjugate gradient solvers. Each iteration is one distributed product with the ratings matrix."""

from __future__ import annotations

import numpy as np

from reelkin.kernels.arrays import safe_divide
from reelkin.operators.panels import Blocks, BlockMatrix

_MAX_PASSES = 500
# Restart with _KEPT_BLOCKS blocks when the search subspace would exceed _MAX_BLOCKS.
_KEPT_BLOCKS, _MAX_BLOCKS = 3, 8
# Residual tolerances relative to the largest eigenvalue: the target, and the fallback accepted when
# rounding errors in very long sums stall convergence.
_RESIDUAL_GOAL, _RESIDUAL_FLOOR = 1e-13, 1e-10
# An eigenpair is locked once its residual, relative to its own eigenvalue, is within this threshold.
_PRECISION_THRESHOLD = 1e-9
# After deflation, eigenvalues below this fraction of the largest one are treated as rounding noise.
_NOISE_FLOOR = 1e-22
_SUBSPACE_BLOCKS = ("locked", "basis", "trial")


def leading_eigenpairs(
    matrix: BlockMatrix, rank: int, tolerance: float = 0.0
) -> tuple[np.ndarray, BlockMatrix]:
    """Compute the ``rank`` largest eigenvalues of ``M Mᵀ``, using the ``start`` block as the initial guess.

    The returned matrix's ``locked`` block holds the eigenvectors. Iteration runs to working precision, or until
    each residual is within ``tolerance`` times its eigenvalue. Rounding errors scale with the largest eigenvalue,
    so pairs that are inaccurate relative to their own eigenvalue are recomputed after deflating the converged ones.
    """
    locked_values = np.zeros(0)
    matrix = matrix.update(lambda blocks: {"locked": blocks["start"][:, :0]})
    while len(locked_values) < rank:
        values, residuals, matrix = _lanczos(
            matrix, rank - len(locked_values), tolerance, locked_values.max(initial=0.0)
        )
        if not len(values) or values[0] <= _NOISE_FLOOR * locked_values.max(
            initial=0.0
        ):
            return np.r_[locked_values, 0 * values], _lock_eigenvectors(
                matrix, 0 * values
            )
        is_converged = (
            residuals + _RESIDUAL_GOAL * values[0]
            <= max(tolerance, _PRECISION_THRESHOLD) * values
        )
        converged_values = values[: max(1, np.cumprod(is_converged).sum())]
        locked_values = np.r_[locked_values, converged_values]
        matrix = _lock_eigenvectors(matrix, 1 / converged_values)
    return locked_values, matrix


def _lanczos(
    matrix: BlockMatrix, rank: int, tolerance: float, max_locked: float
) -> tuple[np.ndarray, np.ndarray, BlockMatrix]:
    """Run restarted block Lanczos in the orthogonal complement of the ``locked`` vectors.

    Precision is limited by ``max_locked``, the largest locked eigenvalue. Returns the eigenvalues, the residual
    norms, and a matrix whose ``image`` block holds each eigenvector scaled by its eigenvalue.
    """
    initial_slices = {"basis": slice(0), "image": slice(0), "trial": slice(None)}
    matrix = matrix.update(
        lambda blocks: {
            name: blocks["start"][:, columns]
            for name, columns in initial_slices.items()
        }
    )
    matrix, block_size = _orthonormalize(matrix, _trial_inner_products(matrix))
    if not block_size:
        return np.zeros(0), np.zeros(0), matrix
    previous_error, restarted = np.inf, False
    for _ in range(_MAX_PASSES):
        matrix = matrix.multiply("trial", "product", narrow=restarted)
        if max_locked:
            matrix = _deflate_locked(_deflate_locked(matrix))
        matrix = matrix.update(
            lambda blocks: {
                "basis": np.hstack([blocks["basis"], blocks["trial"]]),
                "image": np.hstack([blocks["image"], blocks["product"]]),
            }
        )
        values, rotation = np.linalg.eigh(matrix.inner("basis", "image"))
        values, rotation = values[::-1], rotation[:, ::-1]
        matrix = _with_residuals(matrix, values[:block_size], rotation[:, :block_size])
        inner_products = _trial_inner_products(matrix)
        residuals = np.sqrt(np.diag(inner_products[-block_size:]))
        error = (residuals[:rank] - tolerance * values[:block_size][:rank]).max()
        error_floor = max(
            _RESIDUAL_FLOOR * values[0],
            _RESIDUAL_GOAL * np.sqrt(max_locked * abs(values[0])),
        )
        if (
            error <= _RESIDUAL_GOAL * values[0]
            or previous_error <= error <= error_floor
            or values[0] <= _NOISE_FLOOR * max_locked
        ):
            break
        extended, n_added = _orthonormalize(
            matrix, inner_products, residuals > _RESIDUAL_GOAL * values[0] / 3
        )
        if not n_added:
            break
        matrix, previous_error = extended, error
        if restarted := len(values) + n_added > _MAX_BLOCKS * block_size:
            matrix = _rotate(
                matrix, rotation[:, : _KEPT_BLOCKS * block_size], "basis", "image"
            )
    else:
        raise ArithmeticError(
            f"the decomposition did not converge in {_MAX_PASSES} passes"
        )
    return (
        values[:block_size][:rank],
        residuals[:rank],
        _rotate(matrix, rotation[:, :rank], "image"),
    )


def solve_shifted(
    matrix: BlockMatrix, tolerance: float = 1e-12, scale: str | None = None
) -> BlockMatrix:
    """Solve ``(I - M Mᵀ) solution = residual`` for each column using the conjugate gradient method.

    ``M`` must be scaled so that its singular values are below 1. ``scale`` optionally names a single-column block
    of per-title scale factors, which avoids joining those factors to every matrix entry.
    """
    matrix = matrix.update(
        lambda blocks: {
            "solution": 0 * blocks["residual"],
            "direction": blocks["residual"],
        }
    )
    sq_norms = np.diag(matrix.inner("residual", "residual"))
    threshold = sq_norms * tolerance**2
    for _ in range(_MAX_PASSES):
        if (sq_norms <= threshold).all():
            return matrix
        matrix, sq_norms = _conjugate_gradient_step(matrix, sq_norms, scale)
    raise ArithmeticError(f"the linear system was not solved in {_MAX_PASSES} passes")


def _conjugate_gradient_step(
    matrix: BlockMatrix, sq_norms: np.ndarray, scale: str | None
) -> tuple[BlockMatrix, np.ndarray]:
    def apply_scale(blocks: Blocks, name: str) -> np.ndarray:
        return blocks[scale] * blocks[name] if scale else blocks[name]

    matrix = matrix.update(
        lambda blocks: {"product": apply_scale(blocks, "direction")}
    ).multiply("product", "product")
    matrix = matrix.update(
        lambda blocks: {"product": blocks["direction"] - apply_scale(blocks, "product")}
    )
    alpha = safe_divide(sq_norms, np.diag(matrix.inner("direction", "product")))
    matrix = matrix.update(
        lambda blocks: {
            "solution": blocks["solution"] + alpha * blocks["direction"],
            "residual": blocks["residual"] - alpha * blocks["product"],
        }
    )
    new_sq_norms = np.diag(matrix.inner("residual", "residual"))
    beta = safe_divide(new_sq_norms, sq_norms)
    return (
        matrix.update(
            lambda blocks: {
                "direction": blocks["residual"] + beta * blocks["direction"]
            }
        ),
        new_sq_norms,
    )


def _rotate(
    matrix: BlockMatrix, rotation: np.ndarray, *block_names: str
) -> BlockMatrix:
    return matrix.update(
        lambda blocks: {name: blocks[name] @ rotation for name in block_names}
    )


def _with_residuals(
    matrix: BlockMatrix, values: np.ndarray, vectors: np.ndarray
) -> BlockMatrix:
    return matrix.update(
        lambda blocks: {
            "trial": blocks["image"] @ vectors - blocks["basis"] @ (vectors * values)
        }
    )


def _lock_eigenvectors(matrix: BlockMatrix, scales: np.ndarray) -> BlockMatrix:
    return matrix.update(
        lambda blocks: {
            "locked": np.hstack(
                [blocks["locked"], blocks["image"][:, : len(scales)] * scales]
            )
        }
    )


def _deflate_locked(matrix: BlockMatrix) -> BlockMatrix:
    coefficients = matrix.inner("locked", "product")
    return matrix.update(
        lambda blocks: {"product": blocks["product"] - blocks["locked"] @ coefficients}
    )


def _trial_inner_products(matrix: BlockMatrix) -> np.ndarray:
    """Return the inner products of ``trial`` with ``locked``, ``basis`` and itself, stacked vertically."""
    return matrix.fold(
        lambda blocks: np.vstack(
            [blocks[name].T @ blocks["trial"] for name in _SUBSPACE_BLOCKS]
        ),
        np.add,
    )


def _update_trial(matrix: BlockMatrix, weights: np.ndarray) -> BlockMatrix:
    """Set ``trial`` to a linear combination of the subspace columns, ordered as in :func:`_trial_inner_products`."""

    def combine_blocks(blocks: Blocks) -> Blocks:
        block_weights = np.split(
            weights, np.cumsum([blocks[name].shape[1] for name in _SUBSPACE_BLOCKS])
        )
        return {
            "trial": sum(
                blocks[name] @ weight
                for name, weight in zip(_SUBSPACE_BLOCKS, block_weights)
            )
        }

    return matrix.update(combine_blocks)


def _orthonormalize(
    matrix: BlockMatrix, inner_products: np.ndarray, mask: np.ndarray | bool = True
) -> tuple[BlockMatrix, int]:
    """Orthonormalize the ``trial`` columns selected by ``mask`` against ``locked`` and ``basis``.

    Returns the updated matrix and the number of linearly independent columns retained.
    """
    for is_first_pass in (True, False):
        projections, gram = np.split(inner_products, [-inner_products.shape[1]])
        scale = safe_divide(1.0 * mask, np.sqrt(np.diag(gram)))[:, None]
        values, vectors = np.linalg.eigh(
            scale * (gram - projections.T @ projections) * scale.T
        )
        is_independent = values > 1e-12
        weights = scale * vectors[:, is_independent] / np.sqrt(values[is_independent])
        matrix = _update_trial(matrix, np.vstack([-projections @ weights, weights]))
        if not (is_first_pass and is_independent.any()):
            break
        inner_products = _trial_inner_products(matrix)
        mask = True
    return matrix, int(is_independent.sum())
