"""Distance and similarity metrics for ranking vectors."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkin.kernels.arrays import safe_divide, to_matrix

PairFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]
BoxFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Scale factors for the axes that the partitioner should split first: the vector norm and the hashed labels.
_LENGTH_STRETCH, _LABEL_STRETCH = 4.0, 2.0
_LABEL_HASH_DIM = 16


@dataclass(frozen=True)
class Metric:
    """A distance or similarity between vectors. Only ``cost`` determines results; the rest speeds up searches.

    cost: reduces the last axis of two broadcastable arrays. Lower is closer; NaN means undefined.
    similarity: whether the reported score is the negated cost.
    prepare: preprocesses vectors into the form that ``cost`` and ``screen`` expect.
    screen: computes a queries-by-items matrix with the same ordering as the cost, using a matrix product.
    extend: derives additional features for one tile's queries and items from other columns.
    locate: maps rows to coordinates in the partitioning space; defaults to the prepared vectors.
    floor: computes a lower bound on the cost between a point and any point in the bounding box ``low .. high``.
    symmetric: whether the cost is unchanged when the query and item are swapped.
    """

    cost: PairFunction
    similarity: bool = False
    prepare: Callable[[np.ndarray], np.ndarray] = np.asarray
    screen: PairFunction | None = None
    extend: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]] | None = None
    locate: Callable[[pa.Table], np.ndarray] | None = None
    floor: BoxFunction | None = None
    symmetric: bool = True

    def positions(self, rows: pa.Table) -> np.ndarray:
        """Return the rows' coordinates in the partitioning space."""
        return (
            self.locate(rows)
            if self.locate
            else self.prepare(to_matrix(rows["features"]))
        )


def custom_metric(
    distance: PairFunction,
    *,
    vectorized: bool = False,
    monotone: bool = False,
    symmetric: bool = False,
) -> Metric:
    """Create a metric from an arbitrary distance function of two vectors.

    Set ``vectorized`` if the function reduces the last axis of whole arrays, which is much faster.
    Set ``monotone`` if it never decreases as one coordinate moves away from the other vector's;
    large searches can then prune distant regions. Set ``symmetric`` to compute each pair only once.
    """
    cost = (
        distance
        if vectorized
        else np.vectorize(distance, otypes=[float], signature="(d),(d)->()")
    )
    lower_bound = (
        (lambda point, low, high: cost(point, np.clip(point, low, high)))
        if monotone
        else None
    )
    return Metric(cost, floor=lower_bound, symmetric=symmetric)


def _coordinatewise_metric(
    distance: PairFunction, screen: PairFunction | None = None
) -> Metric:
    return replace(
        custom_metric(distance, vectorized=True, monotone=True, symmetric=True),
        screen=screen,
    )


def inner(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute inner products along the last axis."""
    return np.einsum("...d,...d->...", x, y)


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, leaving zero vectors unchanged."""
    return safe_divide(vectors, np.sqrt(inner(vectors, vectors))[..., None])


def _center_and_normalize(vectors: np.ndarray) -> np.ndarray:
    # Shifting by the first coordinate makes constant vectors exactly zero.
    shifted = vectors - vectors[:, :1]
    return unit(shifted - shifted.mean(axis=1, keepdims=True))


def _squared_euclidean(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    diff = x - y
    return inner(diff, diff)


def _squared_euclidean_screen(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    cost_matrix = (-2 * queries) @ items.T
    cost_matrix += inner(items, items)
    return cost_matrix


def _dot_product_screen(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    return -queries @ items.T


def _cosine_distance_lower_bound(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    # For unit vectors, cosine distance is half the squared Euclidean distance.
    return _squared_euclidean(point, np.clip(point, low, high)) / 2


def _negated_cosine_lower_bound(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.maximum(
        _cosine_distance_lower_bound(point, low, high) - 1,
        -np.maximum(point * low, point * high).sum(axis=-1),
    )


def _encode_direction_and_norm(rows: pa.Table) -> np.ndarray:
    # High-norm vectors dominate inner product rankings, so partitioning by norm gives the best pruning.
    vectors = to_matrix(rows["features"])
    return np.column_stack(
        [unit(vectors), _LENGTH_STRETCH * np.log1p(np.linalg.norm(vectors, axis=1))]
    )


def _dot_product_lower_bound(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    cosine_bound = _negated_cosine_lower_bound(point[:, :-1], low[:, :-1], high[:, :-1])
    query_log_norm = point[:, -1]
    item_log_norm = np.where(cosine_bound < 0, high[:, -1], low[:, -1])
    return (
        cosine_bound
        * np.expm1(query_log_norm / _LENGTH_STRETCH)
        * np.expm1(item_log_norm / _LENGTH_STRETCH)
    )


def _negated_cosine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.where(x.any(axis=-1) & y.any(axis=-1), -inner(x, y), np.nan)


def _negated_cosine_screen(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    cost_matrix = _dot_product_screen(queries, items)
    cost_matrix[~queries.any(axis=1)] = np.inf
    cost_matrix[:, ~items.any(axis=1)] = np.inf
    return cost_matrix


def _bray_curtis_lower_bound(
    point: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    max_denominator = np.maximum(np.abs(point + low), np.abs(point + high)).sum(axis=-1)
    return safe_divide(
        np.abs(point - np.clip(point, low, high)).sum(axis=-1), max_denominator
    )


_COSINE_DISTANCE = Metric(
    lambda x, y: 1 - inner(x, y),
    prepare=unit,
    floor=_cosine_distance_lower_bound,
    screen=_dot_product_screen,
)

DISTANCES = {
    "euclidean": _coordinatewise_metric(
        lambda x, y: np.sqrt(_squared_euclidean(x, y)), _squared_euclidean_screen
    ),
    "sqeuclidean": _coordinatewise_metric(
        _squared_euclidean, _squared_euclidean_screen
    ),
    "manhattan": _coordinatewise_metric(lambda x, y: np.abs(x - y).sum(axis=-1)),
    "chebyshev": _coordinatewise_metric(lambda x, y: np.abs(x - y).max(axis=-1)),
    "cosine": _COSINE_DISTANCE,
    "correlation": replace(_COSINE_DISTANCE, prepare=_center_and_normalize),
    "canberra": _coordinatewise_metric(
        lambda x, y: safe_divide(np.abs(x - y), np.abs(x) + np.abs(y)).sum(axis=-1)
    ),
    "braycurtis": Metric(
        lambda x, y: safe_divide(
            np.abs(x - y).sum(axis=-1), np.abs(x + y).sum(axis=-1), np.nan
        ),
        floor=_bray_curtis_lower_bound,
    ),
}

SIMILARITIES = {
    "cosine_similarity": Metric(
        _negated_cosine,
        similarity=True,
        prepare=unit,
        floor=_negated_cosine_lower_bound,
        screen=_negated_cosine_screen,
    ),
    "inner_product": Metric(
        lambda x, y: -inner(x, y),
        similarity=True,
        screen=_dot_product_screen,
        locate=_encode_direction_and_norm,
        floor=_dot_product_lower_bound,
    ),
}

# Alternative names accepted for the distances above.
ALIASES = {
    "l2": "euclidean",
    "minkowski": "euclidean",
    "l1": "manhattan",
    "cityblock": "manhattan",
}

MetricLike = str | Metric | PairFunction


def resolve_metric(metric: MetricLike) -> Metric:
    """Resolve a name, alias or distance function to a :class:`Metric`."""
    if isinstance(metric, Metric):
        return metric
    if callable(metric):
        return custom_metric(metric)
    metrics_by_name = DISTANCES | SIMILARITIES
    name = ALIASES.get(metric, metric)
    if name not in metrics_by_name:
        raise ValueError(
            f"unknown metric {metric!r}; choose one of {', '.join([*metrics_by_name, *ALIASES])}"
        )
    return metrics_by_name[name]


def blended_similarity(dim: int, label_weight: float) -> Metric:
    """Create a weighted mean of the cosine similarity of ``features`` and the Jaccard similarity of ``labels``.

    Within a tile, each vector is extended with its label count and a multi-hot encoding over the
    labels of the tile's queries, so no global vocabulary is required.
    """

    def extend(queries: pa.Table, items: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vocabulary = pc.unique(pc.list_flatten(queries["labels"]))
        return _multi_hot_encode(queries["labels"], vocabulary), _multi_hot_encode(
            items["labels"], vocabulary
        )

    def blend(
        x: np.ndarray, y: np.ndarray, product_fn: PairFunction, label_counts: np.ndarray
    ) -> np.ndarray:
        costs = product_fn(x[..., dim + 1 :], y[..., dim + 1 :])
        label_counts -= costs
        costs /= label_counts
        costs *= -label_weight
        costs += product_fn((label_weight - 1) * x[..., :dim], y[..., :dim])
        return costs

    # A query without labels has an empty intersection, so clamping its count to 1 only avoids division by zero.
    def cost(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return blend(x, y, inner, np.maximum(x[..., dim], 1) + y[..., dim])

    def screen(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return blend(
            x,
            y,
            lambda left, right: left @ right.T,
            np.maximum(x[:, dim, None], 1) + y[:, dim],
        )

    def locate(rows: pa.Table) -> np.ndarray:
        return np.hstack(
            [
                unit(to_matrix(rows["features"])),
                _LABEL_STRETCH * _hashed_label_counts(rows["labels"]),
            ]
        )

    def lower_bound(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        max_intersection = np.minimum(point, high)[:, dim:].sum(axis=1)
        min_union = np.maximum(point, low)[:, dim:].sum(axis=1)
        cosine_bound = _negated_cosine_lower_bound(
            point[:, :dim], low[:, :dim], high[:, :dim]
        )
        return (1 - label_weight) * cosine_bound - label_weight * safe_divide(
            max_intersection, min_union
        )

    return Metric(
        cost,
        similarity=True,
        prepare=unit,
        screen=screen,
        extend=extend,
        locate=locate,
        floor=lower_bound,
    )


def _hashed_label_counts(labels: pa.ChunkedArray) -> np.ndarray:
    buckets = [
        zlib.crc32(label.encode()) % _LABEL_HASH_DIM
        for label in pc.list_flatten(labels).to_pylist()
    ]
    counts = np.zeros((len(labels), _LABEL_HASH_DIM))
    np.add.at(
        counts,
        (
            np.repeat(np.arange(len(labels)), pc.list_value_length(labels).to_numpy()),
            buckets,
        ),
        1,
    )
    return counts


def _multi_hot_encode(labels: pa.ChunkedArray, vocabulary: pa.Array) -> np.ndarray:
    label_counts = pc.list_value_length(labels).to_numpy()
    columns = (
        pc.index_in(pc.list_flatten(labels), vocabulary).fill_null(-1).to_numpy() + 1
    )
    encoded = np.zeros((len(label_counts), len(vocabulary) + 1))
    encoded[np.repeat(np.arange(len(label_counts)), label_counts), columns] = 1
    encoded[:, 0] = label_counts
    return encoded
