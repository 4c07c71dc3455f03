"""k-nearest-neighbor search within one tile of vectors.

A cheap screening pass over all pairs selects candidates, which are reranked by exact cost. Results are query indices,
item indices and costs, nearest first. Undefined costs become infinity, and ties are broken by the lower item index.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from reelkin.kernels.arrays import (
    DECIMALS,
    top_k_per_row,
    round_scores,
    slice_by_budget,
    spread,
    to_matrix,
)
from reelkin.kernels.metrics import Metric, inner

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# Elements per temporary array, sized to roughly fit in the CPU cache.
_WORKING_SET_SIZE = 1 << 17
# Groups with more pairs than this are large enough to justify a separate matrix product.
_LARGE_GROUP_SIZE = 2_000


def prepare_tile_vectors(
    queries: pa.Table, items: pa.Table, metric: Metric
) -> list[np.ndarray]:
    """Convert the query and item ``features`` to the matrices that the metric expects."""
    matrices = [
        metric.prepare(to_matrix(table["features"])) for table in (queries, items)
    ]
    if metric.extend:
        return [
            np.hstack(parts) for parts in zip(matrices, metric.extend(queries, items))
        ]
    return matrices


def find_nearest_rows(
    queries: np.ndarray, items: np.ndarray, k_per_query: np.ndarray, metric: Metric
) -> Hits:
    """Find each query's k nearest items.

    Duplicate queries are searched once, and copies of the same item vector are capped at the largest k.
    """
    k_per_query, (unique_indices, inverse) = np.minimum(
        k_per_query, len(items)
    ), _deduplicate_vectors(queries)
    max_k = np.zeros(len(unique_indices), dtype=np.int64)
    np.maximum.at(max_k, inverse, k_per_query)
    item_indices = np.sort(top_k_per_row(_deduplicate_vectors(items)[1], max_k.max()))
    _, columns, costs = _search(
        queries[unique_indices], items[item_indices], max_k, metric
    )
    rows, hit_indices = spread((np.cumsum(max_k) - max_k)[inverse], k_per_query)
    return rows, item_indices[columns[hit_indices]], costs[hit_indices]


def find_nearest_unexpired(
    queries: np.ndarray,
    items: np.ndarray,
    query_times: np.ndarray,
    expiry_times: np.ndarray,
    k: int,
    metric: Metric,
) -> Hits:
    """Find each query's ``k`` nearest items among those that expire at or after the query time."""
    k_per_query = np.full(len(queries), min(k, len(items)))
    return _search(
        queries,
        items,
        k_per_query,
        metric,
        lambda batch: expiry_times < query_times[batch, None],
    )


def find_nearest_excluding(
    queries: np.ndarray,
    items: np.ndarray,
    k_per_query: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    metric: Metric,
) -> Hits:
    """Find each query's k nearest items, skipping the ``excluded`` (query, item) pairs, which must be sorted by query."""
    rows, columns = excluded

    def get_exclusions(batch: slice) -> tuple[np.ndarray, np.ndarray]:
        in_batch = slice(*np.searchsorted(rows, [batch.start, batch.stop]))
        return rows[in_batch] - batch.start, columns[in_batch]

    return _search(
        queries, items, np.minimum(k_per_query, len(items)), metric, get_exclusions
    )


def find_nearest_bidirectional(
    left: np.ndarray, right: np.ndarray, k: int, metric: Metric
) -> list[Hits]:
    """Find the ``k`` nearest neighbors in both directions. A symmetric metric without ``screen`` shares one cost matrix."""
    cost_matrix = (
        None
        if metric.screen or not metric.symmetric
        else _compute_screen_costs(left, np.asfortranarray(right), metric)
    )
    results = []
    for queries, items in ((left, right), (right, left)):
        k_per_query = np.full(len(queries), min(k, len(items)))
        if cost_matrix is None:
            results.append(find_nearest_rows(queries, items, k_per_query, metric))
        else:
            screened = cost_matrix.T if results else cost_matrix
            results.append(
                _search(queries, items, k_per_query, metric, screened=screened)
            )
    return results


def find_nearest_in_ranges(
    queries: np.ndarray,
    items: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    k: int,
    metric: Metric,
) -> Hits:
    """Find each query's ``k`` nearest items within its own index range. Ranges must be identical or disjoint."""
    results = []
    in_large_group = (
        np.bincount(starts, weights=sizes)[starts] * (sizes > 0) > _LARGE_GROUP_SIZE
    )
    for start in np.unique(starts[in_large_group]):
        query_indices = np.flatnonzero(in_large_group & (starts == start))
        group_items = items[start : start + sizes[query_indices[0]]]
        rows, columns, costs = find_nearest_rows(
            queries[query_indices], group_items, np.full(len(query_indices), k), metric
        )
        results.append((query_indices[rows], columns + start, costs))
    sizes = np.where(in_large_group, 0, sizes)
    for batch in slice_by_budget(sizes, _WORKING_SET_SIZE):
        rows, columns = spread(starts[batch], sizes[batch])
        results.append(
            _rerank_candidates(queries, items, (rows + batch.start, columns), k, metric)
        )
    return tuple(map(np.concatenate, zip(*results)))


def _deduplicate_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct vector and the inverse mapping from rows to distinct vectors."""
    as_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    return np.unique(as_bytes, return_index=True, return_inverse=True)[1:]


def _search(
    queries: np.ndarray,
    items: np.ndarray,
    k_per_query: np.ndarray,
    metric: Metric,
    get_exclusions: Callable[[slice], np.ndarray | tuple] | None = None,
    screened: np.ndarray | None = None,
) -> Hits:
    squared_norms = inner(queries, queries) + inner(items, items).max()
    batch_size = max(8, _WORKING_SET_SIZE // len(items))
    items_col_major = np.asfortranarray(items)
    results = []
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        cost_matrix = (
            _compute_screen_costs(queries[batch], items_col_major, metric)
            if screened is None
            else screened[batch].copy()
        )
        if get_exclusions:
            cost_matrix[get_exclusions(batch)] = np.nan
        rows, columns = _select_candidates(
            cost_matrix, k_per_query[batch], squared_norms[batch]
        )
        results.append(
            _rerank_candidates(
                queries,
                items,
                (rows + start, columns),
                k_per_query[rows + start],
                metric,
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def _compute_screen_costs(
    queries: np.ndarray, items: np.ndarray, metric: Metric
) -> np.ndarray:
    if metric.screen:
        return metric.screen(queries, items)
    cost_matrix = np.empty((len(queries), len(items)))
    block_size = max(1, _WORKING_SET_SIZE // 4 // items.shape[1])
    for start in range(0, len(items), block_size):
        block = np.asfortranarray(items[start : start + block_size])
        for query, costs in zip(queries, cost_matrix):
            costs[start : start + block_size] = metric.cost(query, block)
    cost_matrix[np.isnan(cost_matrix)] = np.inf
    return cost_matrix


def _select_candidates(
    cost_matrix: np.ndarray, k_per_query: np.ndarray, squared_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the non-NaN entries that could be in their row's top k by exact cost.

    The tolerance covers cancellation error in the screening costs and ties introduced by rounding,
    both of which grow with the vectors' ``squared_norms``.
    """
    max_k = k_per_query.max()
    # The minima of disjoint column groups bound a row's k-th smallest cost almost as tightly as the full row.
    group_size = max(1, min(16, cost_matrix.shape[1] // (8 * max_k)))
    minima = np.fmin.reduce(
        cost_matrix[:, : cost_matrix.shape[1] // group_size * group_size].reshape(
            len(cost_matrix), group_size, -1
        ),
        axis=1,
    )
    smallest = np.sort(np.partition(minima, max_k - 1, axis=1)[:, :max_k], axis=1)
    cutoffs = np.fmin(smallest[np.arange(len(cost_matrix)), k_per_query - 1], np.inf)
    cutoffs += 1e-14 * squared_norms + 4 * 10.0**-DECIMALS * (
        1 + np.sqrt(squared_norms)
    )
    return np.divmod(
        np.flatnonzero(cost_matrix <= cutoffs[:, None]), cost_matrix.shape[1]
    )


def _rerank_candidates(
    queries: np.ndarray,
    items: np.ndarray,
    pairs: tuple[np.ndarray, ...],
    k: np.ndarray | int,
    metric: Metric,
) -> Hits:
    rows, columns = pairs
    costs = round_scores(metric.cost(queries[rows], items[columns]))
    costs[np.isnan(costs)] = np.inf
    top_indices = top_k_per_row(rows, k, costs)
    return rows[top_indices], columns[top_indices], costs[top_indices]
