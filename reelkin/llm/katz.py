"""Word-level Katz back-off language model (Katz, 1987).

For a history h, its shortened history h' and a word w::

    P(w | h) = c*(h w) / total(h)       if h w was seen
             = alpha(h) * P(w | h')     otherwise

``c*`` is the Good-Turing discounted count. ``alpha(h)`` is the probability mass freed by discounting after h,
divided by the mass that ``P(. | h')`` assigns to words not seen after h, so every distribution sums to exactly 1.
If no count after a history is discounted, its total is incremented by one so that no word has zero probability.
The mass freed from unigrams is split evenly among V + 1 unknown words, where V is the vocabulary size.

N-grams are not pruned. Counts and weights are stored in hash-partitioned tables and never broadcast or collected.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, monotonically_increasing_id

from reelkin.llm.blocks import Arrays, BlockTable, BlockTransform, LazyBlock, pack_row
from reelkin.llm.tables import text_or_empty
from reelkin.llm.words import RaggedArray, hash_words, index_words, split_batches
from reelkin.operators.ranking import add_row_numbers
from reelkin.operators.tallies import create_report_df
from reelkin.scratch import release, stage, staged

# Word ids: 0 is unknown, 1 is the start token, and the rest are assigned by descending count for compact storage.
_START, _FIRST_WORD = 1, 2
# End-of-text token. It is whitespace, so it cannot collide with a real word.
_END_TOKEN = "\n"
_BYTES_PER_TOKEN = 6
# Per-partition block id offset for scored texts, to avoid collisions with the training blocks.
_SCORED_BLOCK_ID_OFFSET = 1 << 32
_SCORE_COLUMNS = ["n_tokens", "n_known", "unigram_score", "score"]


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz model. ``counts``, ``histories`` and ``discounted`` are keyed by n-gram length.

    ``vocabulary`` maps a word's 64-bit hash to its ``id`` and ``count``, ``counts`` maps an n-gram to its ``count``,
    and ``histories`` maps its first n - 1 words to ``total`` and ``log_backoff``. ``discounted[n][c]`` is ``c*`` for
    the counts that are discounted. ``unknown_mass`` is the mass freed by discounting the ``n_tokens`` unigrams.
    ``kept`` caches the encoded training texts until they are scored; it is not saved with the model.
    """

    vocabulary: BlockTable
    counts: dict[int, BlockTable]
    histories: dict[int, BlockTable]
    discounted: dict[int, np.ndarray]
    n_tokens: int
    n_words: int
    unknown_mass: float
    block_tokens: int
    kept: list[BlockTable] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 3,
        max_discounted: int = 5,
        block_tokens: int = 1 << 20,
        fan_out: int = 256,
        keep_texts: bool = False,
    ) -> KatzModel:
        """Fit a model on all n-grams of up to ``order`` tokens in the ``text`` column.

        Null text is treated as empty, and duplicate rows are counted. Text is split on ASCII whitespace, A to Z are
        lowercased, and an end token is appended. Counts up to ``max_discounted`` are discounted. ``block_tokens``
        is the number of tokens a task holds at a time and ``fan_out`` is passed to :class:`BlockTable`; neither
        affects the result. ``keep_texts`` requires a ``doc_id`` column and caches the encoded rows so they can be
        scored without being tokenized again.
        """
        if order < 1 or fan_out < 2:
            raise ValueError(
                f"order must be at least 1 and fan_out at least 2, got {order} and {fan_out}"
            )
        input_df = documents.select(
            "doc_id" if keep_texts else lit(0).alias("doc_id"), "text"
        )
        texts = _tokenized(input_df, block_tokens, fan_out)
        vocabulary = replace(texts, parts=[_build_vocabulary_blocks(texts)])
        counts = {1: vocabulary.sum_by_key(_word_counts, ["count"])}
        histogram, n_tokens = _count_of_counts(counts[1], max_discounted)
        n_words = int(histogram.sum())
        discounted = {1: good_turing_counts(histogram)}
        encoded = _build_scoring_blocks(texts, vocabulary, n_tokens + n_words + 1)
        for length in range(2, order + 1):
            counts[length] = encoded.sum_by_key(
                partial(_ngram_occurrences, length), ["count"]
            )
            discounted[length] = good_turing_counts(
                _count_of_counts(counts[length], max_discounted)[0]
            )

        unknown_mass = float(
            histogram[: max_discounted + 1]
            @ (np.arange(max_discounted + 1) - discounted[1])
        )
        model = cls(
            vocabulary,
            counts,
            {},
            discounted,
            n_tokens,
            n_words,
            unknown_mass,
            block_tokens,
        )
        if keep_texts:
            model.kept.append(encoded)
        else:
            release(*encoded.parts)
        for length in range(2, order + 1):
            model.histories[length] = model._weigh_histories(length)
        return model

    def save(self, folder: str) -> None:
        """Write the model tables to a new folder as Parquet. The metadata is written last."""
        tables = {"vocabulary": self.vocabulary}
        tables |= {f"counts_{length}": table for length, table in self.counts.items()}
        tables |= {
            f"histories_{length}": table for length, table in self.histories.items()
        }
        for name, table in tables.items():
            table.rows.write.parquet(f"{folder}/{name}")
        metadata = {
            name: getattr(self, name)
            for name in ("n_tokens", "n_words", "unknown_mass", "block_tokens")
        }
        metadata["discounted"] = [
            counts.tolist() for counts in self.discounted.values()
        ]
        metadata["layout"] = self.vocabulary.size, self.vocabulary.fan_out
        summary_df = create_report_df(
            self.vocabulary.rows.sparkSession,
            [(json.dumps(metadata),)],
            "numbers string",
        )
        summary_df.write.parquet(f"{folder}/summary")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a saved model from ``folder``."""
        metadata = json.loads(spark.read.parquet(f"{folder}/summary").first().numbers)
        discounted = dict(enumerate(map(np.array, metadata.pop("discounted")), 1))
        layout = metadata.pop("layout")

        def read_table(name: str) -> BlockTable:
            return BlockTable([spark.read.parquet(f"{folder}/{name}")], *layout)

        counts = {length: read_table(f"counts_{length}") for length in discounted}
        histories = {
            length: read_table(f"histories_{length}")
            for length in discounted
            if length > 1
        }
        return cls(read_table("vocabulary"), counts, histories, discounted, **metadata)

    @property
    def word_total(self) -> int:
        """The unigram denominator, i.e. the total for the empty history."""
        return self.n_tokens + (self.unknown_mass == 0)

    @staged
    def score(self, documents: DataFrame, with_training: bool = False) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, unigram_score, score)`` for each row of ``documents(doc_id, text)``.

        ``score`` is the log10 probability of the full text including its end token, and ``unigram_score`` is the
        add-one smoothed unigram baseline. ``n_known`` is the number of tokens seen in training. Null text is treated
        as empty, and a model fitted on an empty corpus scores 0. Rows are scored independently, so null and
        duplicate ids pass through. Other columns are ignored. ``with_training`` also scores the rows cached by
        ``keep_texts``; this consumes the cache, so it works only once.
        """
        if with_training and not self.kept:
            raise ValueError(
                "no training texts are kept: fit with keep_texts, and score them once"
            )
        documents = documents.select("doc_id", "text")
        texts = _tokenized(
            documents,
            self.block_tokens,
            self.vocabulary.fan_out,
            _SCORED_BLOCK_ID_OFFSET,
        )
        encoded = _build_scoring_blocks(
            texts, self.vocabulary, self.n_tokens + self.n_words + 1, n_parts=3
        )
        if with_training:
            training = self.kept.pop()
            encoded = replace(
                encoded,
                parts=[*training.parts, *encoded.parts],
                size=training.size + encoded.size,
            )

        def extract_scores(block: LazyBlock) -> dict:
            doc_ids = pc.list_flatten(block.rows["doc_ids"])
            return {"doc_id": doc_ids} | {name: block[name] for name in _SCORE_COLUMNS}

        score_schema = "n_tokens long, n_known long, unigram_score double, score double"
        schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {score_schema}"
        return self._back_off(encoded, max(self.counts)).to_rows(extract_scores, schema)

    def _back_off(self, texts: BlockTable, length: int) -> BlockTable:
        """Score the ``open`` (unscored) tokens whose n-gram of this length was seen, and back off for the rest."""
        counts = self.counts[length]
        discounted = self.discounted[length]
        open_keys = partial(_ngram_keys, length, "open")
        if length == 1:
            score_fn = partial(
                _add_unigram_scores,
                discounted,
                (self.unknown_mass or 1) / (self.n_words + 1),
                self.word_total,
            )
            return texts.look_up(
                open_keys,
                counts,
                ["count"],
                BlockTransform(score_fn, ["score"], ["tokens", "open"]),
            )

        histories = self.histories[length]
        add_counts = BlockTransform(
            partial(_add_ngram_counts, discounted), ["score", "seen", "open"]
        )
        with_counts = texts.look_up(
            open_keys, counts, ["count"], add_counts, n_waves=length - 1
        )
        release(*texts.parts)
        normalize = BlockTransform(
            partial(_divide_by_history_totals, length),
            ["score", "tokens", "sizes", "open"],
            ["seen"],
        )
        normalized = with_counts.look_up(
            partial(_history_keys, length, "seen"), histories, ["total"], normalize
        )
        release(*with_counts.parts)
        add_backoff = BlockTransform(_add_backoff_weights, ["score"])
        weighted = normalized.look_up(
            partial(_history_keys, length, "open"),
            histories,
            ["log_backoff"],
            add_backoff,
        )
        release(*normalized.parts)
        return self._back_off(weighted, length - 1)

    def _weigh_histories(self, length: int) -> BlockTable:
        """Compute the total and back-off weight for each history of the n-grams of the given length."""
        discounted = self.discounted[length]
        lower_discounted = self.discounted[length - 1]

        def compute_masses(ngrams: Arrays) -> Arrays:
            freed = ngrams["count"] - _apply_discount(discounted, ngrams["count"])
            covered = _apply_discount(lower_discounted, ngrams["lower_count"])
            return {
                "keys": ngrams["keys"][:-1],
                "total": ngrams["count"],
                "freed": freed,
                "covered": covered,
            }

        def compute_weights(sums: Arrays, lower_order: Arrays) -> Arrays:
            total = sums["total"] + (sums["freed"] == 0)
            leftover_mass = np.where(sums["freed"] == 0, 1, sums["freed"]) / total
            unseen_mass = (lower_order["total"] - sums["covered"]) / lower_order[
                "total"
            ]
            return {
                "total": total,
                "log_backoff": np.log10(leftover_mass / unseen_mass),
            }

        add_lower_count = BlockTransform(
            lambda _, found: {"lower_count": found["count"]}, ["lower_count"]
        )
        joined = self.counts[length].look_up(
            _suffix_keys, self.counts[length - 1], ["count"], add_lower_count
        )
        sums = joined.sum_by_key(compute_masses, ["total", "freed", "covered"])
        release(*joined.parts)
        add_weights = BlockTransform(
            compute_weights, ["total", "log_backoff"], ["freed", "covered"]
        )
        if length == 2:
            histories = sums.update(
                replace(
                    add_weights,
                    step=partial(
                        compute_weights, lower_order={"total": self.word_total}
                    ),
                )
            )
        else:
            histories = sums.look_up(
                _suffix_keys, self.histories[length - 1], ["total"], add_weights
            )
        release(*sums.parts)
        return histories


def good_turing_counts(histogram: np.ndarray) -> np.ndarray:
    """Return Katz's discounted counts for 0 to k, given the count-of-counts for 0 to k + 1 plus an overflow bin.

    A count is left unchanged if its estimate is not a valid discount, as happens in tiny or highly duplicated corpora.
    """
    counts = np.arange(len(histogram) - 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = len(counts) * histogram[-2] / histogram[1]
        estimates = (
            (counts + 1) * histogram[1:-1] / histogram[:-2] - counts * correction
        ) / (1 - correction)
    return np.where(
        (estimates > 0) & (estimates < counts) & ~np.isclose(estimates, counts),
        estimates,
        counts,
    )


def _apply_discount(discounted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts < len(discounted), discounted.take(counts, mode="clip"), counts
    )


def _count_of_counts(table: BlockTable, max_discounted: int) -> tuple[np.ndarray, int]:
    """Return a histogram of n-gram counts up to ``max_discounted + 1`` with an overflow bin, and the total count."""
    n_bins = max_discounted + 3

    def bin_counts(block: Arrays) -> Arrays:
        capped = np.minimum(block["count"], n_bins - 1)
        sizes = np.bincount(capped, minlength=n_bins)
        tokens = np.bincount(capped, block["count"], n_bins)
        return {
            "count": np.arange(n_bins),
            "size": sizes,
            "tokens": tokens.astype(np.int64),
        }

    bins_df = (
        table.to_rows(bin_counts, "count long, size long, tokens long")
        .groupBy("count")
        .sum("size", "tokens")
    )
    sizes, tokens = np.array(
        [row[1:] for row in sorted(bins_df.collect())] or [(0, 0)] * n_bins
    ).T
    return sizes, int(tokens.sum())


def _tokenized(
    documents: DataFrame, block_tokens: int, fan_out: int, first_block: int = 0
) -> BlockTable:
    """Tokenize documents into blocks of ``doc_ids``, ``sizes``, hashed ``words`` and ``tokens`` indexing ``words``."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, block_tokens * _BYTES_PER_TOKEN):
            words, word_indices = index_words(
                pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
            )
            hashes = np.r_[hash_words(pa.array([_END_TOKEN])), hash_words(words)].view(
                np.int64
            )
            tokens = np.insert(
                word_indices.values + 1, np.cumsum(word_indices.sizes), 0
            )
            doc_ids = pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"])
            arrays = pack_row(
                {"sizes": word_indices.sizes + 1, "words": hashes, "tokens": tokens}
            )
            yield pa.record_batch({"doc_ids": doc_ids, "load": [len(tokens)], **arrays})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{id_type}>, load long, sizes binary, words binary, tokens binary"
    tokenized_df = documents.withColumn("text", text_or_empty()).mapInArrow(
        tokenize, schema
    )
    blocks_df = stage(
        tokenized_df.withColumn("block", monotonically_increasing_id() + first_block)
    )
    return BlockTable(
        [blocks_df],
        math.ceil((blocks_df.agg(F.sum("load")).first()[0] or 1) / block_tokens),
        fan_out,
    )


def _build_scoring_blocks(
    texts: BlockTable, vocabulary: BlockTable, add_one_total: int, n_parts: int = 1
) -> BlockTable:
    """Encode ``texts`` as word ids, add unigram scores and mark all tokens ``open``. Releases ``texts``."""
    initialize = BlockTransform(
        partial(_init_scores, add_one_total),
        ["tokens", "open", *_SCORE_COLUMNS],
        ["words"],
    )
    encoded = texts.look_up(
        _word_keys, vocabulary, ["id", "count"], initialize, n_parts=n_parts
    )
    release(*texts.parts)
    return encoded


@staged
def _build_vocabulary_blocks(texts: BlockTable) -> DataFrame:
    """Build the vocabulary blocks, keyed by word hash, with ids assigned by descending count."""

    def count_words(block: Arrays) -> Arrays:
        counts = np.bincount(block["tokens"], minlength=len(block["words"]))
        return {"keys": block["words"][None, counts > 0], "count": counts[counts > 0]}

    def unpack_block(block: LazyBlock) -> Arrays:
        return {
            "block": np.full_like(block["count"], block.number),
            "word": block["keys"][0],
            "count": block["count"],
        }

    def pack_block(words: pa.Table) -> pa.Table:
        hashes, counts, ranks = (
            words[name].to_numpy() for name in ("word", "count", "rank")
        )
        order = np.argsort(hashes)
        arrays = {
            "keys": hashes[None, order],
            "id": ranks[order] + _FIRST_WORD,
            "count": counts[order],
        }
        return pa.table({"block": words["block"][:1], **pack_row(arrays)})

    words_df = texts.sum_by_key(count_words, ["count"]).to_rows(
        unpack_block, "block long, word long, count long"
    )
    ranked_df = add_row_numbers(words_df, [desc("count"), "word"], "rank")
    return ranked_df.groupBy("block").applyInArrow(
        pack_block, "block long, keys binary, id binary, count binary"
    )


def _word_keys(block: Arrays) -> np.ndarray:
    return block["words"][None]


def _suffix_keys(block: Arrays) -> np.ndarray:
    return block["keys"][1:]


def _ngram_keys(
    length: int, flag: str | None, block: Arrays, n_words: int | None = None
) -> np.ndarray:
    """Return the n-gram ending at each token, optionally filtered by ``flag`` and cut to its first ``n_words``."""
    tokens = block["tokens"]
    starts = RaggedArray(tokens, block["sizes"]).starts[block["sizes"] > 0]
    ngrams = np.empty((length, len(tokens)), tokens.dtype)
    ngrams[-1] = tokens
    for row in reversed(range(length - 1)):
        ngrams[row, 1:] = ngrams[row + 1, :-1]
        ngrams[row, starts] = _START
    ngrams = ngrams[:n_words]
    return (
        ngrams.compress(block[flag], axis=1)
        if flag and not block[flag].all()
        else ngrams
    )


def _history_keys(length: int, flag: str, block: Arrays) -> np.ndarray:
    return _ngram_keys(length, flag, block, length - 1)


def _word_counts(words: Arrays) -> Arrays:
    return {"keys": words["id"][None], "count": words["count"]}


def _ngram_occurrences(length: int, block: Arrays) -> Arrays:
    return {
        "keys": _ngram_keys(length, None, block),
        "count": np.ones(len(block["tokens"]), np.int8),
    }


def _to_word_ids(block: Arrays, found: Arrays) -> Arrays:
    """Map tokens to word ids, downcasting to int32 when possible to halve the memory traffic of every n-gram step."""
    ids = found["id"]
    return {
        "tokens": (ids.astype(np.int32) if ids.max(initial=0) < 1 << 31 else ids)[
            block["tokens"]
        ]
    }


def _init_scores(add_one_total: int, block: Arrays, found: Arrays) -> Arrays:
    counts = found["count"][block["tokens"]]
    starts = RaggedArray(block["tokens"], block["sizes"]).starts
    return {
        **_to_word_ids(block, found),
        "open": np.ones(len(counts), bool),
        "n_tokens": block["sizes"],
        "n_known": np.add.reduceat(counts > 0, starts),
        "unigram_score": np.add.reduceat(
            np.log10((counts + 1) / add_one_total), starts
        ),
        "score": np.zeros(len(starts)),
    }


def _add_score_terms(
    block: Arrays, mask: np.ndarray, terms: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each text's ``score`` with one term added per token selected by ``mask``."""
    text_indices = RaggedArray(mask, block["sizes"]).owners[
        slice(None) if mask.all() else mask
    ]
    return {
        "score": block["score"] + np.bincount(text_indices, terms, len(block["score"]))
    }


def _add_ngram_counts(discounted: np.ndarray, block: Arrays, found: Arrays) -> Arrays:
    seen = np.zeros_like(block["open"])
    counts = found["count"]
    seen[block["open"]] = counts > 0
    terms = np.log10(_apply_discount(discounted, counts[counts > 0]))
    return _add_score_terms(block, seen, terms) | {
        "seen": seen,
        "open": block["open"] & ~seen,
    }


def _divide_by_history_totals(length: int, block: Arrays, found: Arrays) -> Arrays:
    """Normalize seen tokens by their history totals. Their scores are then final, so keep only open n-grams."""
    keep_mask = np.logical_or.reduce(
        [np.roll(block["open"], -shift) for shift in range(length)]
    )
    sizes = np.bincount(
        RaggedArray(keep_mask, block["sizes"]).owners[keep_mask],
        minlength=len(block["sizes"]),
    )
    remaining = {
        "tokens": block["tokens"][keep_mask],
        "open": block["open"][keep_mask],
        "sizes": sizes,
    }
    return _add_score_terms(block, block["seen"], -np.log10(found["total"])) | remaining


def _add_backoff_weights(block: Arrays, found: Arrays) -> Arrays:
    return _add_score_terms(block, block["open"], found["log_backoff"])


def _add_unigram_scores(
    discounted: np.ndarray, unknown: float, total: int, block: Arrays, found: Arrays
) -> Arrays:
    counts = np.where(
        found["count"] > 0, _apply_discount(discounted, found["count"]), unknown
    )
    return _add_score_terms(block, block["open"], np.log10(counts / total))
