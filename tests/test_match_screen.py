"""Tests that exact best-match search prunes most titles without false negatives, using synthetic strings."""

from __future__ import annotations

import random
from string import ascii_lowercase
from unittest.mock import Mock

import numpy as np
import pytest

from reelkin.kernels import text
from tests import brute_force


def test_anagrams_are_pruned_before_alignment(monkeypatch):
    rng = random.Random(5)
    lcs_spy = Mock(wraps=text._common_subsequence)
    titles = ["".join(rng.sample(ascii_lowercase[:13] * 2, 26)) for _ in range(500)]
    monkeypatch.setattr(text, "_common_subsequence", lcs_spy)
    matches = text.find_matching_pairs(
        [title[:-2] for title in titles[:20]], titles, 60, best_only=True
    )
    assert sorted(matches) == [(row, row, 96) for row in range(20)]
    assert sum(len(call.args[2]) for call in lcs_spy.call_args_list) < len(titles)


@pytest.mark.parametrize("letters", ["a", "ab", f"{ascii_lowercase} (19)жé🌙"])
@pytest.mark.parametrize("longest", [30, 255, 300])
def test_matches_at_per_query_cutoff_are_not_pruned(monkeypatch, letters, longest):
    rng = random.Random(6)
    titles = [
        "".join(rng.choices(letters, k=size))
        for size in [*range(1, 26)] * 5 + [longest]
    ]
    queries = [
        title[0] + "".join(char for char in title[1:] if rng.random() < 0.8)
        for title in titles[::5]
    ]
    queries.append(titles[-1])
    scores = np.array(
        [[brute_force.ratio(title, query) for title in titles] for query in queries]
    )
    best_scores = scores.max(axis=1)
    best_matches = [
        (row, column, best_scores[row])
        for row, column in np.argwhere(scores == best_scores[:, None])
    ]
    monkeypatch.setattr(text, "_PAIRS_AT_ONCE", 50)
    assert (
        sorted(text.find_matching_pairs(queries, titles, best_scores)) == best_matches
    )
    assert (
        sorted(text.find_matching_pairs(queries, titles, 1, best_only=True))
        == best_matches
    )
    assert sorted(
        row for row, _, _ in text.find_matching_pairs(queries, titles, 1, any_one=True)
    ) == [*range(len(queries))]
