"""Test language identification on held-out and edge-case texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import avg, col, expr, xxhash64

from reelkin.llm import jobs
from reelkin.llm.language_id import LanguageIdentifier, lowest_hashes_per_language
from tests.llm.made_up import SYLLABLES, generate_text, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 200, language), language)
        for language in [*SYLLABLES, "bb"] * 20
    ]
    rows += [(1, None, "aa"), (2, "123", "digits"), (3, "unlabelled words", None)] + [
        rows[0]
    ] * 100
    return LanguageIdentifier.fit(table(spark, rows, LABELLED_SCHEMA), sample_texts=15)


def predict_languages(spark, identifier, texts):
    predictions_df = table(spark, enumerate(texts)).select(
        "doc_id", identifier.predict(col("text"))
    )
    return [tuple(row[1]) for row in sorted(predictions_df.collect())]


def test_languages_are_ordered_by_distinct_text_count(identifier):
    assert list(identifier.dictionaries) == ["bb", "aa", "cc"]


def test_common_language_is_prefiltered_to_lowest_hashes(spark):
    hashes_df = spark.range(50_010).select(
        expr("if(id < 10, 'rare', 'common') AS lang"), xxhash64("id").alias("draw")
    )
    all_rows = sorted(hashes_df.collect())
    filtered_rows = sorted(
        lowest_hashes_per_language(
            hashes_df, {"common": 50_000, "rare": 10}, 100
        ).collect()
    )
    n_common = len(filtered_rows) - 10
    assert 100 <= n_common <= 400
    assert filtered_rows == all_rows[:n_common] + all_rows[-10:]


def test_identifies_short_uppercase_and_very_long_texts(spark, identifier):
    rng = random.Random(2)
    cases = [
        (generate_text(rng, size, language), language)
        for language in SYLLABLES
        for size in (6, 50, 40_000)
    ]
    cases += [("!! ".join(generate_text(rng, 30).upper().split()), "aa")]
    cases += [(f"{generate_text(rng, 3_000, 'bb')} {generate_text(rng, 30_000)}", "aa")]
    predictions = predict_languages(spark, identifier, [text for text, _ in cases])
    assert [(language, rejected) for language, _, rejected in predictions] == [
        (language, False) for _, language in cases
    ]
    assert all(0 < score < 1 for _, score, _ in predictions)


def test_rejects_texts_without_letters_or_in_unknown_script(spark, identifier):
    predictions = predict_languages(
        spark, identifier, [None, "", " \n", "12 + 34 = 46", "山川草木"]
    )
    assert predictions == [("und", 0.0, True)] * 4 + [("bb", 0.0, True)]


def test_filter_preserves_duplicate_rows_and_all_columns(spark, identifier):
    text = generate_text(random.Random(3), 40)
    documents_df = table(
        spark, [(1, text), (1, text), (None, text), (2, None), (3, "42")]
    )
    identified_df = identifier.keep_identified(documents_df)
    assert identified_df.columns == documents_df.columns
    assert sorted(row.doc_id or 0 for row in identified_df.collect()) == [0, 1, 1]
    assert identifier.keep_identified(table(spark, [])).isEmpty()


def test_fit_on_single_language_or_empty_table(spark):
    rng = random.Random(4)
    monolingual_model = LanguageIdentifier.fit(
        table(spark, [(1, generate_text(rng, 2_000), "aa")], LABELLED_SCHEMA)
    )
    predictions = predict_languages(
        spark, monolingual_model, [generate_text(rng, 40), "山川草木"]
    )
    assert [(language, rejected) for language, _, rejected in predictions] == [
        ("aa", False),
        ("aa", True),
    ]
    empty_model = LanguageIdentifier.fit(table(spark, [], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_model, ["kalu"]) == [("und", 0.0, True)]


def test_held_out_accuracy(spark, taste_dir):
    documents_df = spark.read.parquet(f"{taste_dir}/documents.parquet")
    predictions_df = jobs.document_languages(spark, taste_dir).join(
        documents_df, "doc_id"
    )
    accuracy_expr, rejection_expr = (
        avg(flag.cast("int"))
        for flag in (col("lang") == col("lang_pred"), col("rejected"))
    )
    accuracy, rejection_rate = (
        predictions_df.filter("held_out").agg(accuracy_expr, rejection_expr).first()
    )
    assert accuracy > 0.98 and rejection_rate < 0.02
