"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and fits any state it needs on
its input documents. Every stage but the last preserves the input columns, including extra ones, and
an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.jaccard_join import drop_near_duplicates
from reelkin.llm.jobs import PACKING, resolve_tokenizer_path
from reelkin.llm.language_id import LanguageIdentifier
from reelkin.llm.packing import pack_documents
from reelkin.llm.personal_data import (
    EMBEDDED_ENTITY_DETECTORS,
    ENTITY_DETECTORS,
    DisclosurePolicy,
    sanitise,
)
from reelkin.llm.tables import read_corpus_table, configure_arrow_batch_size
from reelkin.scratch import release, staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, or whose text is null or contains no letters.

    The identifier is trained on the rows that have a ``lang`` label and applied to all rows, labeled or not.
    """
    configure_arrow_batch_size(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates.

    Rows with no id or no words are not clustered and are always kept.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated with text from the ``benchmark`` table. Null and empty texts are kept."""
    configure_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it, then recompute ``n_chars``. No rows are dropped."""
    policy = DisclosurePolicy(detectors=ENTITY_DETECTORS + EMBEDDED_ENTITY_DETECTORS)
    return sanitise(docs, policy).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, position in a sequence and that sequence's step.

    Every row is packed; a null text yields only the EOS token.
    """
    configure_arrow_batch_size(spark)
    packing = pack_documents(docs, resolve_tokenizer_path(), PACKING)
    chunks_df = packing.pieces.withColumn("ids_crc32", crc32("ids"))
    return chunks_df.join(packing.steps(), "sequence_id").select(
        *chunks_df.columns, "step"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = staged(stage_fn)(spark, docs, sf_dir)
        release(previous_docs)
    return docs
