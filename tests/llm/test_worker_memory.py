"""Test that text-processing tasks use a memory pool that can release memory to the OS. The texts are synthetic."""

from __future__ import annotations

import pyarrow as pa

from reelkin.llm import packing
from reelkin.llm.jobs import PACKING, resolve_tokenizer_path
from reelkin.llm.tokenizing import TextEncoder
from tests.llm.made_up import table


def test_encoding_uses_system_memory_pool(spark, monkeypatch):
    non_system_pool_calls = spark.sparkContext.accumulator(0)

    class SpyEncoder(TextEncoder):
        def encode(self, texts):
            non_system_pool_calls.add(
                int(pa.default_memory_pool().backend_name != "system")
            )
            return super().encode(texts)

    monkeypatch.setattr(packing, "TextEncoder", SpyEncoder)
    packed = packing.pack_documents(
        table(spark, [(1, "ka lu"), (2, "mi")]), resolve_tokenizer_path(), PACKING
    )
    assert packed.pieces.count() == 2
    assert non_system_pool_calls.value == 0
