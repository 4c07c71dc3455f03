"""Test that bulk fuzzy matching gives the same scores as scoring each pair individually. The texts are synthetic."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest

from reelkin.kernels import text
from tests import brute_force


@pytest.mark.parametrize("letters", ["ab", "abc ,8", "aéõ🌙\0жд"])
def test_texts_of_up_to_64_characters_are_scored_in_bulk(monkeypatch, letters):
    rng = random.Random(4)
    match_score_spy = Mock(wraps=text.match_score)
    queries, titles = (
        ["".join(rng.choices(letters, k=size)) for size in range(1, 67)]
        for _ in range(2)
    )
    titles.append(queries[63])
    reference_scores = (
        (query_idx, title_idx, brute_force.ratio(title, query))
        for query_idx, query in enumerate(queries)
        for title_idx, title in enumerate(titles)
    )
    monkeypatch.setattr(text, "match_score", match_score_spy)
    assert sorted(text.find_matching_pairs(queries, titles, 10)) == [
        pair for pair in reference_scores if pair[2] >= 10
    ]
    assert all(max(map(len, call.args)) > 64 for call in match_score_spy.call_args_list)
