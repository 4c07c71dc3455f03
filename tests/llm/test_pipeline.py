"""Test that the packed output reflects every pipeline stage. All texts and PII are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelkin.llm.jobs import resolve_tokenizer_path
from reelkin.scratch import stage
from tests.llm.made_up import replace_random_words, generate_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(random.Random(0), 30)
PII_TEXT = "ann@example.org +1 (555) 555-0100 4111111111111111"


@pytest.fixture
def folder(spark, tmp_path):
    table(
        spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_packed_output_is_filtered_deduplicated_and_redacted(spark, folder):
    rng = random.Random(1)
    languages = dict(enumerate(["aa", "bb"] * 30))
    clean_texts = {
        doc_id: generate_text(rng, 20_000 if doc_id == 9 else 120, language)
        for doc_id, language in languages.items()
    }
    null_id_text = generate_text(rng, 80)
    pii_prefix = generate_text(rng, 80)
    rows = [
        (doc_id, text, languages[doc_id], None, None)
        for doc_id, text in clean_texts.items()
    ]
    unlabelled = {
        100: None,
        101: "",
        102: "1 2 3",
        103: clean_texts[0],
        104: replace_random_words(rng, clean_texts[1], 1),
        None: null_id_text,
    }
    unlabelled |= {
        105: f"{generate_text(rng, 200)} {BENCHMARK_TEXT}",
        106: f"{pii_prefix} {PII_TEXT}",
    }
    rows += [
        rows[2],
        *((doc_id, text, None, "web", 0) for doc_id, text in unlabelled.items()),
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")

    token_ids = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    for piece in corpus_pipeline.run(spark, folder).orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    }
    assert decoded_texts == clean_texts | {
        None: null_id_text,
        106: f"{pii_prefix} [EMAIL] [PHONE] [CARD]",
    }


def test_stages_accept_empty_table_and_preserve_schema(spark, folder):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)
    results = [
        stage(transform(spark, empty_df, folder))
        for _, transform in corpus_pipeline.STAGES
    ]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == empty_df.dtypes for result in results[:-1])
