"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from its most frequent words. A text is compressed with
every dictionary; the smallest output determines the language, and the margin is its lead over the runner-up.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from reelkin.llm.tables import broadcast_if_small
from reelkin.llm.words import lean_task, text_slices
from reelkin.operators.ranking import top_n_per_group
from reelkin.scratch import stage, temporary_stages

UNDETERMINED = "und"

# Word separators, in a regex syntax that behaves the same in Java and RE2.
_NON_LETTER_PATTERN = r"[^\p{L}\p{M} ]+"
# Longer runs of letters, as in scripts without spaces, are split into multiple dictionary entries.
_WORD_PATTERN = r"[\p{L}\p{M}]{1,24}"
# Compress in independent chunks. In one long frame, matches within the text would outweigh the dictionary.
_CHUNK_BYTES = 1024
# The compressor stores a chunk raw unless it saves enough bytes, which would make all languages tie on short texts.
_COMPRESSIBLE_SUFFIX = b" " + bytes(64)
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 3,
    "hash_log": 17,
    "chain_log": 16,
    "window_log": 18,
    "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
    "write_content_size": 0,
}


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language dictionaries, most frequent language first, and the minimum margin to accept a prediction."""

    dictionaries: dict[str, bytes]
    min_margin: float = 0.01

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_texts: int = 2_000,
        dictionary_bytes: int = 32 << 10,
        min_margin: float = 0.01,
        max_languages: int = 256,
    ) -> LanguageIdentifier:
        """Fit on ``labelled_df(text, lang)``, dropping rows where either column is null.

        Up to ``sample_texts`` distinct texts per language are sampled by hash, so duplicates count once.
        Each dictionary holds the words with the highest document frequency, up to ``dictionary_bytes``. More than
        ``max_languages`` labels raise ``ValueError``, because every task holds all dictionaries in memory.
        """
        hashed_df = (
            labelled_df.select("lang", "text")
            .dropna()
            .withColumn("draw", xxhash64("text"))
        )
        with temporary_stages():
            hashes_df = stage(
                hashed_df.filter(col("text").rlike(r"\p{L}"))
                .select("lang", "draw")
                .distinct()
            )
            lang_counts = (
                hashes_df.groupBy("lang")
                .count()
                .orderBy(desc("count"), "lang")
                .take(max_languages + 1)
            )
            if len(lang_counts) > max_languages:
                raise ValueError(
                    f"found more than {max_languages} languages; raise max_languages if that is right"
                )
            candidates_df = lowest_hashes_per_language(
                hashes_df, dict(lang_counts), sample_texts
            )
            sample_keys_df = broadcast_if_small(
                stage(top_n_per_group(candidates_df, ["lang"], ["draw"], sample_texts))
            )
            sample_df = hashed_df.join(
                sample_keys_df, ["lang", "draw"], "left_semi"
            ).distinct()
            contents = dict(_build_dictionaries(sample_df, dictionary_bytes).collect())
        return cls(
            {row.lang: contents.get(row.lang, "").encode() for row in lang_counts},
            min_margin,
        )

    def predict(self, text: Column) -> Column:
        """Return a ``(lang_pred, score, rejected)`` struct column, computed over the full text.

        ``score`` is the fraction of bytes the best language saves over the runner-up, from 0 to 1. With a single
        language, the runner-up is compression without a dictionary. Ties go to the more frequent language, and
        scores below ``min_margin`` are rejected. Text that is null or has no letters is labelled ``und`` and
        rejected with score 0, as is all text if the model has no languages.
        """
        languages = list(self.dictionaries)
        contents = list(self.dictionaries.values())
        min_margin = self.min_margin

        @arrow_udf("lang_pred string, score double, rejected boolean")
        @lean_task
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                _build_compressor(content)
                for content in (contents + [b"", b""])[: max(2, len(contents))]
            ]
            labels = pa.array([*languages, UNDETERMINED])
            for texts in (
                batch[text_slice]
                for batch in batches
                for text_slice in text_slices(batch)
            ):
                valid = np.asarray(
                    pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
                ) & bool(languages)
                sizes = _compressed_sizes(texts, compressors)
                best_idx = sizes[:, : max(1, len(languages))].argmin(axis=1)
                is_best = np.arange(len(compressors)) == best_idx[:, None]
                runner_up_sizes = np.where(is_best, np.inf, np.maximum(sizes, 1)).min(
                    axis=1
                )
                scores = np.where(
                    valid, np.maximum(1 - sizes[is_best] / runner_up_sizes, 0), 0
                )
                fields = (
                    labels.take(np.where(valid, best_idx, len(languages))),
                    scores,
                    ~valid | (scores < min_margin),
                )
                yield pa.StructArray.from_arrays(
                    fields, ["lang_pred", "score", "rejected"]
                )

        return identify(text)

    def keep_identified(self, documents: DataFrame) -> DataFrame:
        """Filter out rows whose ``text`` is rejected, keeping all columns. Duplicate rows get the same result."""
        return documents.filter(~self.predict(col("text"))["rejected"])


def lowest_hashes_per_language(
    hashes_df: DataFrame, counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Filter ``hashes_df(lang, draw)`` to each language's lowest distinct 64-bit hashes, given its hash count.

    About ``2 * sample_size + 64`` rows per language remain, so one task can rank them however frequent the
    language is. The probability that too few remain is below 1e-20.
    """
    quantile = col("draw") / 2.0**64 + 0.5
    expected_rows = 2 * sample_size + 64
    count_map = map_from_arrays(
        lit(list(counts)).cast("array<string>"),
        lit([*counts.values()]).cast("array<long>"),
    )
    return hashes_df.filter(quantile * count_map[col("lang")] <= expected_rows)


def _build_dictionaries(sample_df: DataFrame, dictionary_bytes: int) -> DataFrame:
    """Return ``(lang, content)`` rows. The most frequent words go last, where match offsets are shortest."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0))
    counts_df = (
        sample_df.select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    ranked_df = top_n_per_group(
        counts_df, ["lang"], [desc("count"), xxhash64("word")], dictionary_bytes // 2
    )
    cumulative_bytes = F.sum(octet_length("word") + 1).over(
        Window.partitionBy("lang").orderBy("rank")
    )
    top_words_df = ranked_df.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= dictionary_bytes
    )
    sorted_words = sort_array(collect_list(struct("rank", "word")), asc=False)["word"]
    return top_words_df.groupBy("lang").agg(array_join(sorted_words, " "))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        b" %b " % content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    texts: pa.Array, compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes of each text's lowercased words, with one column per compressor."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_LETTER_PATTERN, " "
    )
    normalized = pc.binary_join(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(words)),
        pa.scalar(" ", words.type),
    )
    text_indices, chunks = [], []
    for text_idx, text in enumerate(normalized.cast(pa.binary()).to_pylist()):
        for start in range(0, len(text), _CHUNK_BYTES):
            text_indices.append(text_idx)
            chunks.append(
                b" " + text[start : start + _CHUNK_BYTES] + _COMPRESSIBLE_SUFFIX
            )
    text_indices = np.array(text_indices, np.int64)
    chunk_sizes = (
        [len(compressor.compress(chunk)) for chunk in chunks]
        for compressor in compressors
    )
    return np.column_stack(
        [np.bincount(text_indices, sizes, len(texts)) for sizes in chunk_sizes]
    )
