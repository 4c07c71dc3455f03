"""Property-based tests for executor-side kernels: pruning and fast paths must not change results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from reelkin.kernels.metrics import DISTANCES, SIMILARITIES, resolve_metric
from reelkin.kernels.nearest import find_nearest_in_ranges, find_nearest_rows
from reelkin.kernels.regions import BoundingBoxes, SplitTree
from reelkin.kernels.text import match_score, find_matching_pairs
from tests import brute_force

fast_settings = settings(max_examples=60, deadline=None, database=None)
text = st.text("ab 1é🌙", min_size=1, max_size=12) | st.text(
    "abc", min_size=60, max_size=300
)
texts = st.lists(text, min_size=1, max_size=6)
points = arrays(
    float,
    st.tuples(st.integers(1, 60), st.just(4)),
    elements=st.integers(-6, 6).map(lambda n: n / 2),
)


@pytest.mark.parametrize(
    ("title", "query", "score"),
    [
        ("cold orbit (2010)", "cold orbt", 69),
        ("orbit (1979)", "orbit", 59),
        ("abcde", "abcxy", 60),
        ("abcdefgh", "abcdexyz", 62),
        ("tide", "diet", 25),
        ("diet", "tide", 50),
        ("a", "", 0),
    ],
)
def test_known_scores(title, query, score):
    assert match_score(title, query) == score


@fast_settings
@given(texts, texts, st.sampled_from([1, 60, 90, 100]))
def test_pruned_matching_equals_brute_force(queries, titles, cutoff):
    matches = [
        (row, column, score)
        for row, query in enumerate(queries)
        for column, title in enumerate(titles)
        if (score := brute_force.ratio(title, query)) >= cutoff
    ]
    assert sorted(find_matching_pairs(queries, titles, cutoff)) == matches
    best_matches = [
        pair
        for pair in matches
        if pair[2] == max(other[2] for other in matches if other[0] == pair[0])
    ]
    assert (
        sorted(find_matching_pairs(queries, titles, cutoff, best_only=True))
        == best_matches
    )


@fast_settings
@given(points, points, st.sampled_from(list(DISTANCES)))
def test_pruned_neighbor_search_equals_brute_force(queries, items, metric_name):
    metric = DISTANCES[metric_name]
    distance_fn = brute_force.DISTANCES[metric_name]
    k = np.arange(len(queries)) % 3 + 1
    rows, columns, _ = find_nearest_rows(
        metric.prepare(queries), metric.prepare(items), k, metric
    )
    for row, query in enumerate(queries):
        distances = {
            column: distance_fn(query, item) for column, item in enumerate(items)
        }
        assert columns[rows == row].tolist() == [
            hit[1] for hit in brute_force.best(distances, k[row], False)
        ]


@fast_settings
@given(points, points, st.sampled_from([*DISTANCES, *SIMILARITIES]))
def test_selected_regions_cover_all_items_within_radius(queries, items, metric_name):
    metric = resolve_metric(metric_name)
    costs = np.nan_to_num(
        metric.cost(metric.prepare(queries)[:, None], metric.prepare(items)[None]),
        nan=np.inf,
    )
    queries, items = (
        metric.positions(pa.table({"features": vectors.tolist()}))
        for vectors in (queries, items)
    )
    item_regions = SplitTree.from_sample(items[::2], 3).region_of(items)
    boxes = BoundingBoxes.from_leaves(item_regions, items, items, 3)
    radii = costs[:, 0]
    visited = set(zip(*boxes.within(queries, radii + 1e-9, metric)))
    assert visited >= {
        (row, item_regions[column])
        for row, column in np.argwhere(costs <= radii[:, None])
    }
    assert set(boxes.most_promising(queries, metric)) <= set(item_regions)


def test_range_search_is_exact_for_large_and_small_ranges():
    rng = np.random.default_rng(1)
    metric = DISTANCES["euclidean"]
    queries = rng.normal(size=(90, 3))
    items = rng.normal(size=(207, 3))
    starts = np.tile([0, 7, 7], 30)
    sizes = np.tile([7, 200, 0], 30)
    rows, columns, _ = find_nearest_in_ranges(queries, items, starts, sizes, 2, metric)
    for row, (start, size) in enumerate(zip(starts, sizes)):
        closest = np.linalg.norm(
            items[start : start + size] - queries[row], axis=1
        ).argsort()[:2]
        assert columns[rows == row].tolist() == (start + closest).tolist()
