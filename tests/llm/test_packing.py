"""Round-trip tests for sequence packing, using the tokenizer as the reference."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelkin.llm import jobs
from reelkin.llm.packing import PackingConfig, Piece, fill_windows, pack_documents
from reelkin.llm.tokenizing import TextEncoder
from tests.llm.made_up import generate_text, table

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1c",
    *"aé1!“🌙",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer(name):
    encoder = TextEncoder(
        Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )
    assert encoder.cuts_at_spaces == (name == jobs.TOKENIZER_NAME)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map(
                "".join
            ),
            min_size=1,
        )
    )
    def assert_same_token_ids(texts):
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            encoder.encode(pa.array(["before", *texts])[1:]).as_lists().to_pylist()
            == expected
        )

    assert_same_token_ids()


def test_gaps_are_filled_from_shorter_tiers_before_splitting_pieces():
    pool = [
        Piece(length, 0, bytes(4 * length), length) for length in (21, 11, 4, 3, 3, 1)
    ]
    windows = [
        (tier, [(piece.doc_id, piece.length) for piece in pieces])
        for tier, pieces in fill_windows(pool, (4, 16))
    ]
    assert windows == [
        (16, [(21, 16)]),
        (16, [(11, 11), (21, 5)]),
        (4, [(4, 4)]),
        (4, [(3, 3), (1, 1)]),
        (4, [(3, 3)]),
    ]


def test_every_token_is_packed_once_into_full_windows_and_balanced_steps(spark, encode):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, int(rng.expovariate(1 / 12))))
        for doc_id in range(900)
    ]
    rows += [
        (-1, None),
        (-2, ""),
        (-3, generate_text(rng, 20_000)),
        (None, "no id"),
        rows[5],
        rows[5],
    ]
    config = PackingConfig(
        end_id=1, tiers=(16, 32, 128), step_tokens=512, pool_bytes=4_000
    )
    packing = pack_documents(table(spark, rows), jobs.resolve_tokenizer_path(), config)

    pieces = packing.pieces.orderBy("offset").collect()
    sequence_bytes = defaultdict(bytes)
    piece_tokens = (
        (piece, enumerate(np.frombuffer(piece.ids, "<u4"), piece.start))
        for piece in pieces
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece, ids in piece_tokens
        for indexed_token in ids
    )
    encoded = [(doc_id, encode(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    for piece in pieces:
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequence_bytes[piece.sequence_id]),
            len(piece.ids),
        )
        sequence_bytes[piece.sequence_id] += piece.ids

    windows = packing.windows().collect()
    steps = defaultdict(list)
    assert {window.sequence_id: window.ids for window in windows} == sequence_bytes
    assert {window.tier for window in windows} == set(config.tiers)
    assert sum(window.n_tokens != window.tier for window in windows) <= 1
    for window in windows:
        steps[window.step].append(window)
    assert sorted(steps) == list(range(len(steps)))
    assert all(
        len({window.tier for window in step}) == 1
        and sum(window.tier for window in step) <= 512
        for step in steps.values()
    )
    costs = [
        sum(window.cost for window in step)
        for step in steps.values()
        if step[0].tier == 32
    ]
    assert max(costs) < 1.2 * min(costs)


def test_empty_table(spark):
    packing = pack_documents(
        table(spark, []), jobs.resolve_tokenizer_path(), jobs.PACKING
    )
    assert packing.pieces.isEmpty() and packing.windows().isEmpty()


def test_job_checksums_every_piece(spark, sample_dir, encode):
    token_ids = {
        row.doc_id: encode(row.text)
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    }
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.offset + piece.length <= piece.tier <= 2048
