"""Compare the partitioned Katz model with a recursive, dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from reelkin.llm import blocks, jobs, katz
from reelkin.llm.blocks import pack_array, unpack_array
from reelkin.llm.katz import KatzModel
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import generate_text, table

END_TOKEN = None


def tokens(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    ] + [END_TOKEN]


class ReferenceKatzModel:
    """Reference Katz model that derives back-off weights from sums of probabilities rather than sums of counts."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for history, word in (event for text in texts for event in self.events(text)):
            for start in range(order):
                self.after[history[start:]][word] += 1
        self.sizes = Counter(
            (len(history), count)
            for history, counts in self.after.items()
            for count in counts.values()
        )
        self.backoff, self.total = cache(self.backoff), cache(self.total)

    def events(self, text):
        padded = [0] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def discounted(self, history, count):
        n_1, n_6, n_count, n_next = (
            self.sizes[len(history), value] for value in (1, 6, count, count + 1)
        )
        if count > 5 or not n_1 or 6 * n_6 == n_1:
            return count
        ratio = ((count + 1) * n_next / n_count / count - 6 * n_6 / n_1) / (
            1 - 6 * n_6 / n_1
        )
        return count * ratio if 0 < ratio < 1 - 1e-9 else count

    def total(self, history):
        counts = self.after[history].values()
        return sum(counts) + all(
            self.discounted(history, count) == count for count in counts
        )

    def backoff(self, history):
        leftover_mass = 1 - sum(
            self.chance(history, word) for word in self.after[history]
        )
        return (
            leftover_mass
            / (1 - sum(self.chance(history[1:], word) for word in self.after[history]))
            if history
            else leftover_mass
        )

    def chance(self, history, word):
        if word in self.after[history]:
            return self.discounted(history, self.after[history][word]) / self.total(
                history
            )
        return self.backoff(history) * (
            self.chance(history[1:], word) if history else 1 / (len(self.after[()]) + 1)
        )

    def result(self, text):
        counts = [self.after[()][word] for word in tokens(text)]
        unigram_counts = self.after[()]
        total = unigram_counts.total() + len(unigram_counts) + 1
        score = math.fsum(
            math.log10(self.chance(*event)) for event in self.events(text)
        )
        return (
            len(counts),
            sum(map(bool, counts)),
            math.fsum(math.log10((c + 1) / total) for c in counts),
            score,
        )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(60)]
    return (
        texts
        + [texts[0]] * 7
        + [None, "", "KA\tKa\x0bÉ é a\u00a0b \x1c", "ka lu " * 2_000]
    )


@pytest.mark.parametrize(
    "settings",
    [{"order": 3, "block_tokens": 900, "fan_out": 3}, {"order": 1}],
    ids=["trigrams_in_hops", "words"],
)
def test_saved_model_scores_match_reference(spark, training, tmp_path, settings):
    rng = random.Random(2)
    texts = (
        training[::5]
        + training[-4:]
        + [generate_text(rng, size) for size in [80] * 10 + [5_000]]
        + ["never seen ka lu"]
    )
    rows = [*enumerate(texts), (0, texts[0]), (None, "ka")]
    KatzModel.fit(table(spark, enumerate(training)), **settings).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatzModel(training, settings["order"])
    assert all(counts[1] < 1 for counts in model.discounted.values())
    assert_same_rows(
        model.score(table(spark, rows)),
        [(doc_id, *reference.result(text)) for doc_id, text in rows],
        1e-7,
    )


def test_reference_model_probabilities_sum_to_one(training):
    reference = ReferenceKatzModel(training, 3)
    vocabulary = list(reference.after[()])
    for history in [
        (0, 0),
        ("ka", "lu"),
        tuple(tokens(training[0])[:2]),
        ("unknown", "ka"),
        ("unknown", "unknown"),
    ]:
        oov_mass = (len(vocabulary) + 1) * reference.chance(history, "unknown")
        assert math.fsum(
            reference.chance(history, word) for word in vocabulary
        ) + oov_mass == pytest.approx(1, abs=1e-12)


def test_empty_tables(spark):
    model = KatzModel.fit(table(spark, []), order=2)
    assert collect_rows(model.score(table(spark, [(1, "ka lu")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(table(spark, [])).isEmpty()


def test_job_fits_on_training_folds_only(spark, sample_dir):
    rows = collect_rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet").select("doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    results = {doc_id: reference.result(text) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            doc_id in held_out_ids,
            *result[:2],
            reference.after[()].total(),
            *result[2:],
        )
        for doc_id, result in results.items()
    ]
    assert_same_rows(jobs.document_likelihoods(spark, sample_dir), expected, 1e-7)


@given(
    arrays(
        st.sampled_from([np.int64, np.float64, bool]),
        array_shapes(max_dims=2, min_side=1),
    )
)
def test_pack_array_round_trip(array):
    for input_array in (array, array[..., :0]):
        np.testing.assert_array_equal(
            unpack_array(pack_array(input_array)), input_array, strict=True
        )


def test_large_vocabulary_trigrams_are_grouped_with_single_sort(monkeypatch):
    rng = np.random.default_rng(5)
    sort_spy = Mock(wraps=blocks._stable_order)
    monkeypatch.setattr(blocks, "_stable_order", sort_spy)
    keys = rng.integers(1 << 40, size=12)[rng.integers(12, size=(3, 20_000))]
    partition_ids = blocks._hash_partition(keys, 6)
    totals = Counter()
    groups = blocks._KeyGrouping(keys, partition_ids)
    assert sort_spy.call_count == 1
    for key, count in zip(zip(*groups.keys), groups.sums(np.ones_like(partition_ids))):
        totals[key] += count
    assert totals == Counter(zip(*keys))
    np.testing.assert_array_equal([groups.spread(words) for words in groups.keys], keys)
    subset_groups = blocks._KeyGrouping(
        keys, partition_ids, np.flatnonzero(partition_ids < 2)
    )
    np.testing.assert_array_equal(subset_groups.keys, groups.keys[:, groups.to < 2])


def test_key_lookup_is_exact_despite_hash_collisions():
    stored_keys, query_keys = (
        np.random.default_rng(6).integers(-15, 15, size=(2, 3, 20_000)) << 58
    )
    stored_keys = np.unique(stored_keys, axis=1)
    counts = {key: count for count, key in enumerate(zip(*stored_keys), 1)}
    actual = blocks._lookup_values(
        {"keys": stored_keys, "count": np.array([*counts.values()])},
        query_keys,
        ["count"],
    )
    assert actual["count"].tolist() == [counts.get(key, 0) for key in zip(*query_keys)]


def test_retained_training_texts_are_scored_without_retokenizing(spark, monkeypatch):
    train_rows = [(1, "ka lu mi"), (1, "ka lu"), (2, None), (3, "lu mi ka lu")]
    new_rows = [(None, "ka zo lu"), (3, "lu mi")]
    tokenize_spy = Mock(wraps=katz._tokenized)
    monkeypatch.setattr(katz, "_tokenized", tokenize_spy)
    model = KatzModel.fit(table(spark, train_rows), order=2, keep_texts=True)
    combined_df = model.score(table(spark, new_rows), with_training=True)
    assert [call.args[0].count() for call in tokenize_spy.call_args_list] == [
        len(train_rows),
        len(new_rows),
    ]
    assert_same_rows(
        combined_df,
        collect_rows(model.score(table(spark, train_rows + new_rows))),
        1e-12,
    )
    with pytest.raises(ValueError, match="no training texts"):
        model.score(table(spark, new_rows), with_training=True)
