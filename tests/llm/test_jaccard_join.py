"""Test the Jaccard similarity join against a brute-force all-pairs comparison, and test its candidate pruning."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from reelkin.llm import jobs
from reelkin.llm.jaccard_join import drop_near_duplicates, find_jaccard_clusters
from reelkin.llm.minhash import MinHashScheme
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import (
    find_component_ids,
    replace_random_words,
    generate_text,
    table,
)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_dedup(rows):
    shingle_sets = [
        shingles(text) if doc_id is not None else set() for doc_id, text in rows
    ]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 5 * len(a & b) >= 4 * len(a | b)
        }
        for i, a in enumerate(shingle_sets)
    ]
    cluster_ids = find_component_ids([doc_id for doc_id, _ in rows], adjacency)
    return [
        (doc_id, cluster_id, len(neighbors), doc_id == cluster_id)
        for (doc_id, _), neighbors, cluster_id in zip(rows, adjacency, cluster_ids)
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    hot_text = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(30):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        replace_random_words(rng, hot_text, rng.randint(0, 4)) for _ in range(120)
    ] + edit_chain
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(3, 40))}" for _ in range(60)
    ]
    texts += [generate_text(rng, 50) for _ in range(30)] + [
        long_text,
        replace_random_words(rng, long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "two words",
        "Two  WORDS",
        "two",
        "a a a a a a a a",
        "a a a a a a",
    ]
    # This pair shares four of five shingles, so its Jaccard similarity is exactly at the threshold.
    texts += ["q w e r t y u i", "q w e r t y u i o"]
    rows = list(zip(rng.sample(range(-100, 900), len(texts)), texts))
    return rows + [
        (None, hot_text),
        (None, hot_text),
        (-200, hot_text),
        (-200, hot_text),
        (-200, hot_text + " more"),
        (950, "x"),
        (950, "y"),
    ]


@pytest.mark.parametrize("tile_rows", [1024, 16])
def test_clusters_match_brute_force(spark, corpus, tile_rows):
    assert_same_rows(
        find_jaccard_clusters(table(spark, corpus), tile_rows=tile_rows),
        brute_force_dedup(corpus),
    )


def test_keeps_one_row_per_cluster_with_broadcast_disabled(spark, corpus, configure):
    configure(
        {"spark.reelkin.broadcast_bytes": 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    documents_df = table(spark, corpus)
    clusters = brute_force_dedup(corpus)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    canonical_ids = {cluster_id for _, cluster_id, degree, _ in clusters if degree}
    expected = [
        *canonical_ids,
        *(doc_id for doc_id, _, degree, _ in clusters if not degree),
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected]
    )


def test_job_matches_brute_force(spark, sample_dir):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    assert_same_rows(
        jobs.document_duplicates(spark, sample_dir), brute_force_dedup(rows)
    )


def test_posterior_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    scheme, n_pairs = MinHashScheme(), 300

    def get_candidate_mask(n_shared):
        def build_sketches(side):
            words = [f"{side if i >= n_shared + 4 else ''}{i}" for i in range(94)]
            texts = [
                " ".join(f"{pair}-{word}" for word in words) for pair in range(n_pairs)
            ]
            return scheme.sketch(scheme.shingles(pa.array(texts)))[0]

        return scheme.surviving(
            build_sketches("a"), build_sketches("b"), np.ones((n_pairs, n_pairs), bool)
        )

    assert (get_candidate_mask(80) == np.eye(n_pairs)).all()
    assert get_candidate_mask(55).sum() < 3
