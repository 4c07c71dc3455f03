"""Jobs that run the corpus operators with production settings on full tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, coalesce, col, crc32, lit, sha2, size

from reelkin.llm.decontamination import find_contamination
from reelkin.llm.embedding_dedup import near_duplicate_vectors
from reelkin.llm.expressions import Detector, filter_spans_by_kind, format_spans
from reelkin.llm.jaccard_join import find_jaccard_clusters
from reelkin.llm.katz import KatzModel
from reelkin.llm.language_id import LanguageIdentifier
from reelkin.llm.packing import PackingConfig, pack_documents
from reelkin.llm.personal_data import ENTITY_DETECTORS, find_personal_data
from reelkin.llm.secret_scan import (
    PATTERN_DETECTORS,
    RandomnessModel,
    scan_secrets,
    generate_training_samples,
)
from reelkin.llm.tables import read_corpus_table, configure_arrow_batch_size

TOKENIZER_NAME = "byte_bpe_50k.json"
PACKING = PackingConfig(end_id=1)


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and connected component within its label, at a cosine threshold of 0.98."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training to measure accuracy."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    identifier = LanguageIdentifier.fit(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", identifier.predict(col("text")).alias("prediction")
    )
    return predictions.select("doc_id", held_out.alias("held_out"), "prediction.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return find_jaccard_clusters(read_corpus_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model, holding out one seventh from training."""
    configure_arrow_batch_size(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = KatzModel.fit(documents.filter(~held_out), keep_texts=True)
    return model.score(
        documents.filter(held_out | held_out.isNull()), with_training=True
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans that contain credentials in each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _build_span_report(
        scan_secrets(
            documents, RandomnessModel.fit(generate_training_samples(documents))
        ),
        PATTERN_DETECTORS,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and maximum similarity."""
    matches_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    max_similarity = coalesce(array_max("matches.similarity"), lit(0.0)).alias(
        "similarity"
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        max_similarity,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    configure_arrow_batch_size(spark)
    packing = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(tokenizer_dir),
        PACKING,
    )
    checksums_df = packing.pieces.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    return checksums_df.join(packing.steps(), "sequence_id").select(
        *checksums_df.columns, "step"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans in each document that contain personal data (PII) or terms that disclose it."""
    return _build_span_report(
        find_personal_data(read_corpus_table(spark, data_dir, "documents")),
        ENTITY_DETECTORS,
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_span_report(spans_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Build a per-document report with counts and a digest of regex-detected spans, plus all spans as a string.

    The report omits the matched text so it can be shared, and the digests allow two runs to be compared.
    """
    kinds = [detector.kind for detector in detectors]
    spans = col("spans")
    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans_by_kind(spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
