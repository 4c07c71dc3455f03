"""Tests that approximate title matching runs in batches of bounded size, using synthetic titles."""

from __future__ import annotations

import random
from bisect import bisect_left
from string import ascii_lowercase

import pyarrow as pa

from reelkin.kernels.text import match_score
from reelkin.operators.matching import TitleMatcher
from tests.compare import collect_rows
from tests.disk import watched_shuffles


def generate_random_texts(seed, count, alphabet):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(8, 24))) for _ in range(count)}
    )


def likely_best(spark, titles, queries, window):
    matcher = TitleMatcher(
        spark.createDataFrame(
            pa.table({"title_id": range(len(titles)), "title": titles})
        )
    )
    matches_df = matcher.likely_best(
        spark.createDataFrame(pa.table({"query": queries})), window=window
    )
    return collect_rows(matches_df.select("query", "title_id", "match_score", "n_tied"))


def test_batching_keeps_all_queries_and_counts_tied_titles_once(spark, tight_limits):
    titles = generate_random_texts(1, 60, "abc")
    queries = generate_random_texts(2, 40, "abc")
    window = 1
    expected = []
    index = sorted(
        {
            (title[i : i + 12], key)
            for key, title in enumerate(titles)
            for i in range(0, len(title), 3)
        }
    )
    for query in queries:
        positions = [
            bisect_left(index, (query[i : i + 12],)) for i in range(len(query))
        ]
        candidates = {
            key
            for pos in positions
            for _, key in index[max(pos - window, 0) : pos + window]
        }
        scores = {key: match_score(titles[key], query) for key in candidates}
        if tied := [
            key for key in candidates if scores[key] == max(60, *scores.values())
        ]:
            expected.append((query, max(tied), scores[tied[0]], len(tied)))
    assert sorted(likely_best(spark, titles, queries, window)) == expected


def test_peak_shuffle_size_does_not_scale_with_window(spark, configure):
    configure({"spark.reelkin.task_entries": 1_000})
    titles = generate_random_texts(3, 1_500, ascii_lowercase)
    peak_sizes = []
    for window in (1, 4):
        with watched_shuffles(spark) as shuffle_sizes:
            assert len(
                likely_best(spark, titles, [f"{title}s" for title in titles], window)
            ) == len(titles)
        peak_sizes.append(max(shuffle_sizes))
    assert peak_sizes[1] < 1.5 * peak_sizes[0]
