"""Test the sliding-window contamination search against a brute-force comparison of all windows and benchmark items."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from reelkin.llm import jobs
from reelkin.llm.decontamination import (
    HammingIndex,
    WindowSearchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import replace_random_words, generate_text, table


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").casefold())
    return [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))]


def weight(shingle_counts):
    return sum(
        count * len("".join(shingle)) for shingle, count in shingle_counts.items()
    )


def brute_force_contamination(rows, items):
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, counts in (
            (item_id, Counter(shingles(item_text))) for item_id, item_text in set(items)
        ):
            starts = (
                range(len(doc_shingles) - counts.total() + 1)
                if counts.keys() & doc_shingles
                else []
            )
            windows = (
                (Counter(doc_shingles[start : start + counts.total()]), -start)
                for start in starts
            )
            best = max(
                [
                    (0, 0),
                    *(
                        (weight(counts & window) / weight(counts | window), start)
                        for window, start in windows
                    ),
                ]
            )
            if best[0] >= 0.8:
                yield doc_id, item_id, -best[1], best[0]


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    texts = [
        generate_text(rng, size, "bb") for size in (5, 9, 14, 14, 30, 60, 90, 90)
    ] + ["große Straße " * 6, "two words"]
    items = [*enumerate(texts), (2, texts[2]), (20, texts[2]), (21, None), (22, "?!")]
    quotes = [
        *texts,
        *(text.upper().replace(" ", "!! ") for text in texts),
        replace_random_words(rng, texts[6], 1),
    ]
    quotes += [
        replace_random_words(rng, texts[5], 6),
        texts[7][:200],
        f"x{texts[4]}",
        f"{texts[1]} {texts[3]} {texts[1]}",
    ]
    rows = list(
        enumerate(
            f"{generate_text(rng, 40)}\n{quote}. {generate_text(rng, 40)}"
            for quote in quotes
        )
    )
    rows += [
        (100, None),
        (101, ""),
        (102, "Two words."),
        (103, texts[4]),
        (103, texts[4]),
        (None, texts[0]),
    ]
    rows += [
        (104, f"{generate_text(rng, 20_000)} {texts[2]}"),
        (105, texts[5][:150]),
        (106, texts[5][150:]),
    ]
    return rows, items, list(brute_force_contamination(rows, items))


@pytest.mark.parametrize(
    "search",
    [WindowSearchConfig(), WindowSearchConfig(index_bytes=1_000)],
    ids=["one_index", "several"],
)
def test_contamination_matches_brute_force(spark, planted, search):
    rows, items, expected = planted
    result_df = find_contamination(
        table(spark, rows), table(spark, items, "item_id long, text string"), search
    )
    assert result_df.count() == len(rows) and any(
        0.8 < match[3] < 1 for match in expected
    )
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("distance"), expected
    )


def test_drops_only_contaminated_rows(spark, planted):
    rows, items, expected = planted
    documents_df = table(spark, rows)
    clean_df = drop_contaminated(
        documents_df, table(spark, items, "item_id long, text string")
    )
    assert clean_df.columns == documents_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if row[0] not in {match[0] for match in expected}],
    )


def test_handles_long_item_and_repetitive_document(spark):
    rng = random.Random(2)
    long_item = generate_text(rng, 30_000, "bb")
    repeated_item = "la la la la la la "
    rows = [
        (
            1,
            f"{generate_text(rng, 9_000)} {replace_random_words(rng, long_item, 50)} {generate_text(rng, 9_000)}",
        ),
        (2, repeated_item * 9_000),
    ]
    result_df = find_contamination(
        table(spark, rows),
        table(spark, [(7, long_item), (8, repeated_item)], "item_id long, text string"),
    )
    assert_same_rows(
        result_df.select("matches.item_id", "matches.first_word"),
        [([7], [9_000]), ([8], [0])],
    )


def test_empty_tables(spark):
    item = (1, "a b c d e f")
    benchmark_schema = "item_id long, text string"
    assert collect_rows(
        find_contamination(table(spark, [item]), table(spark, [], benchmark_schema))
    ) == [(1, False, [])]
    assert find_contamination(
        table(spark, []), table(spark, [item], benchmark_schema)
    ).isEmpty()


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 4), (17, 6), (24, 7)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, n_blocks):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, radius + i % 3 - 1, replace=False))
        for i in range(200)
    ]
    queries = fingerprints ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = [[i, j, distances[i, j]] for i, j in np.argwhere(distances <= radius)]
    assert (
        HammingIndex(fingerprints, radius, n_blocks).near(queries).T.tolist()
        == expected
    )


def test_job_flags_documents_containing_benchmark_items(spark, taste_dir):
    def load_normalized_texts(name):
        rows = spark.read.parquet(f"{taste_dir}/{name}.parquet").collect()
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold())) for row in rows
        }

    items = load_normalized_texts("benchmark").values()
    texts = load_normalized_texts("documents")
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        jobs.benchmark_leaks(spark, taste_dir).select("doc_id", "contaminated"),
        expected,
    )
