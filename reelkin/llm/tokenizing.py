"""Token ids for a batch of texts, from a ``tokenizers`` JSON file."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from reelkin.kernels.arrays import release_memory, spread
from reelkin.llm.words import RaggedArray, text_slices

# The tokenizer keeps some hundred bytes per token, so it is given little text at a time.
_BYTES_PER_CALL = 1 << 16
_JOINED_WORDS, _GATHERED_WORDS = 1 << 8, 1 << 16
# Bytes with which no white space begins in UTF-8.
_IS_VISIBLE_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """Gives each text the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, uncut and unpadded.

    A plain byte-level tokenizer always starts a new token at a space that stands before a visible character.
    With such a one, texts are cut into words there and each distinct word of a batch is encoded only once.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core, so the tokenizer's own threads would only cost time and memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_at_spaces = _is_plain_byte_level(self.tokenizer)
        spelled = {
            number: len(token) for token, number in self.tokenizer.get_vocab().items()
        }
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            spelled[number] = len(token.content.encode())
        self._token_bytes = np.bincount(list(spelled), list(spelled.values())).astype(
            np.int32
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """The ids of texts that are not null."""
        if not self.cuts_at_spaces:
            return self._encode_each(texts)
        words, places, first_words = _dictionary_encode_words(texts)
        release_memory()
        known = self._encode_words(words)
        starts, sizes = known.starts, known.sizes
        groups = np.array_split(places, len(places) // _GATHERED_WORDS + 1)
        ids = np.concatenate(
            [known.values[spread(starts[group], sizes[group])[1]] for group in groups]
        )
        return RaggedArray(
            ids,
            np.array([sizes[own].sum() for own in np.split(places, first_words[1:-1])]),
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """A call costs more than a word does, so words are encoded end to end and told apart by their bytes."""
        data, bounds = _strings_to_bytes(words)
        joined = _safe_split_mask(data)[bounds] & (np.diff(bounds, append=0) > 1)
        joined[::_JOINED_WORDS] = False
        ids = self._encode_each(_bytes_to_strings(data, bounds[~joined])).values
        return RaggedArray(
            ids,
            np.diff(
                np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, side="right")
            ),
        )

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        lists = pa.list_(pa.uint32())
        calls = (
            self.tokenizer.encode_batch_fast(
                texts[part].to_pylist(), add_special_tokens=False
            )
            for part in text_slices(texts, _BYTES_PER_CALL)
        )
        return RaggedArray.of(
            pa.chunked_array(
                [pa.array([one.ids for one in call], lists) for call in calls], lists
            )
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Whether the tokens of any text spell exactly its bytes, and none reaches across a space into a word."""
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(model.token_to_id(symbol) is not None for symbol in splitter.alphabet())
        and not any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added
        )
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, all words as places among them, and the bounds of each text in those."""
    data, bounds = _strings_to_bytes(texts)
    cuts = _safe_split_mask(data)
    cuts[bounds] = True
    cuts = np.flatnonzero(cuts)
    words = _bytes_to_strings(data, cuts).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), np.searchsorted(cuts, bounds)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """For each byte and the end, whether it is a space before a visible character."""
    cuts = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    cuts[spaces] = _IS_VISIBLE_BYTE[data[1:][spaces]]
    return cuts


def _strings_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some strings end to end, and the bounds of each."""
    wide = texts.cast(pa.large_string())
    _, offsets, content = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _bytes_to_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
