"""Ratcliff/Obershelp similarity scores for one tile of queries and titles.

Scoring a pair is expensive, so candidates are first pruned with three upper bounds on the matched character count:
shared characters in any order, shared bigrams, and the longest common subsequence. None causes false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from reelkin.kernels.arrays import run_starts, spread

# The upper bounds map all characters to an alphabet of this size; collisions can only raise a bound.
_NUM_SYMBOLS = 48
# Bigrams are stored as a bitset. The most frequent get a dedicated bit, and the rest share the last 64-bit word.
_BIGRAM_BITS = 256
_PAIRS_AT_ONCE = 1 << 17
# Batch sizes, in pairs, that keep temporary arrays close to the CPU cache size while computing bounds and scores.
_BOUNDS_AT_ONCE = 1 << 14
_SCORES_AT_ONCE = 1 << 11
_WORD_BITS = 64
_UNREACHABLE_SCORE = 101
# Above this many candidate titles, scoring the most promising one first prunes enough to be worth the cost.
_MIN_CANDIDATES_FOR_GUESS = 64


def match_score(title: str, query: str) -> int:
    """Return the percentage of both texts covered by matching blocks, rounded half to even.

    The first block is the longest common substring, with ties broken by earliest position in the title and then in
    the query. The remainders to its left and right are matched recursively.
    """
    n_matched, stack = 0, [(title, query)]
    while stack:
        title_part, query_part = stack.pop()
        match_start = match_length = window_start = 0
        for window_end in range(1, len(title_part) + 1 if query_part else 0):
            if title_part[window_start:window_end] in query_part:
                match_start = window_start
                match_length = match_length + 1
            else:
                window_start += 1
        if match_length:
            n_matched += match_length
            before, _, after = query_part.partition(
                title_part[match_start : match_start + match_length]
            )
            stack += (title_part[:match_start], before), (
                title_part[match_start + match_length :],
                after,
            )
    return round(200 * n_matched / (len(title) + len(query))) if n_matched else 0


class _EncodedTexts(NamedTuple):
    """Texts sorted by length, stored as concatenated code points and symbols, with per-text symbol counts."""

    rows: list[int]
    lengths: np.ndarray
    starts: np.ndarray
    points: np.ndarray
    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def encode(cls, texts: list[str]) -> _EncodedTexts:
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        rows = np.argsort(lengths, kind="stable")
        lengths = lengths[rows]
        code_points = np.frombuffer(
            "".join([texts[row] for row in rows]).encode("utf-32-le"), dtype="<i4"
        )
        symbols = np.select(
            [
                (code_points >= ord("a")) & (code_points <= ord("z")),
                (code_points >= ord("0")) & (code_points <= ord("9")),
            ],
            [code_points - ord("a"), code_points - ord("0") + 26],
            36 + code_points % (_NUM_SYMBOLS - 36),
        )
        flat_indices = (
            np.repeat(np.arange(len(texts)), lengths) * _NUM_SYMBOLS + symbols
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * _NUM_SYMBOLS).reshape(
            len(texts), _NUM_SYMBOLS
        )
        starts = np.cumsum(lengths) - lengths
        return cls(
            rows.tolist(),
            lengths,
            starts,
            code_points,
            symbols,
            counts.astype(np.min_scalar_type(lengths[-1])),
        )


def find_matching_pairs(
    queries: list[str],
    titles: list[str],
    cutoff: int | np.ndarray,
    best_only: bool = False,
    any_one: bool = False,
    allowed: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query row, title row, score)`` for pairs of non-empty texts that meet the global or per-query cutoff.

    With ``best_only``, only the titles tied for a query's highest score are returned. With ``any_one``, the search
    for a query stops at its first match. ``allowed`` takes query rows and title rows and returns a boolean matrix
    of the pairs that may be scored.
    """
    left = _EncodedTexts.encode(queries)
    right = _EncodedTexts.encode(titles)

    def score_pair(row: int, column: int) -> int:
        return match_score(titles[right.rows[column]], queries[left.rows[row]])

    min_scores = np.broadcast_to(cutoff, len(queries))[left.rows]
    filter_titles = _build_title_filter(left, right)
    title_rows = np.array(right.rows)
    early_matches = []

    def find_candidates(row: int) -> np.ndarray:
        columns, max_scores = filter_titles(row, int(min_scores[row]))
        if allowed and len(columns):
            is_allowed = allowed(np.array([left.rows[row]]), title_rows[columns])[0]
            columns = columns[is_allowed]
            max_scores = max_scores[is_allowed]
        if (best_only or any_one) and len(columns) > _MIN_CANDIDATES_FOR_GUESS:
            if (
                initial_score := score_pair(row, column := columns[max_scores.argmax()])
            ) >= min_scores[row]:
                min_scores[row] = _UNREACHABLE_SCORE if any_one else initial_score
                if any_one:
                    early_matches.append(
                        (left.rows[row], right.rows[column], initial_score)
                    )
                return columns[max_scores >= min_scores[row] - 0.501]
        return columns

    for rows, columns in _batch_pairs(map(find_candidates, range(len(queries)))):
        lcs_lengths = _common_subsequence(left, right, rows, columns)
        bounds = np.rint(
            200 * lcs_lengths / (left.lengths[rows] + right.lengths[columns])
        )
        candidates = np.flatnonzero(bounds >= min_scores[rows])
        if not (best_only or any_one):
            is_short = (
                np.maximum(
                    left.lengths[rows[candidates]], right.lengths[columns[candidates]]
                )
                <= _WORD_BITS
            )
            short_pairs, candidates = candidates[is_short], candidates[~is_short]
            for start in range(0, len(short_pairs), _SCORES_AT_ONCE):
                batch_rows, batch_columns = (
                    values[short_pairs[start : start + _SCORES_AT_ONCE]]
                    for values in (rows, columns)
                )
                scores = _match_scores(left, right, batch_rows, batch_columns)
                batch_matches = np.stack([batch_rows, batch_columns, scores], axis=1)[
                    scores >= min_scores[batch_rows]
                ].tolist()
                yield from (
                    (left.rows[row], right.rows[column], score)
                    for row, column, score in batch_matches
                )
        candidates = candidates[np.argsort(-bounds[candidates])]

        matches, thresholds = [], dict(
            zip(rows[candidates].tolist(), min_scores[rows[candidates]].tolist())
        )
        for row, column, bound in zip(
            *(values[candidates].tolist() for values in (rows, columns, bounds))
        ):
            if (
                bound >= thresholds[row]
                and (score := score_pair(row, column)) >= thresholds[row]
            ):
                matches.append((row, column, score))
                if best_only or any_one:
                    thresholds[row] = _UNREACHABLE_SCORE if any_one else score
        final_matches = (
            match for match in matches if any_one or match[2] >= thresholds[match[0]]
        )
        yield from (
            (left.rows[row], right.rows[column], score)
            for row, column, score in final_matches
        )
    yield from early_matches


def length_ratio_limit(cutoff: int) -> float:
    """Return the length ratio at or above which two texts cannot meet the cutoff."""
    return 200 / (cutoff - 0.501) - 1


def _build_title_filter(
    queries: _EncodedTexts, titles: _EncodedTexts
) -> Callable[[int, int], tuple[np.ndarray, np.ndarray]]:
    """Build a function that maps a query row and minimum score to candidate titles and their score upper bounds.

    Counting both ends of the text as matched, ``m`` matched characters have ``m + 1`` boundaries. Each boundary is
    either a shared bigram or contains at least one of the ``total - 2m`` unmatched characters, so ``3m`` is less
    than the total length plus the number of shared bigrams.
    """
    counts_by_symbol, (query_bitsets, title_bitsets) = np.ascontiguousarray(
        titles.counts.T
    ), _bigram_bitsets(queries, titles)
    # Bigrams that collide with an already set bit are counted as shared.
    n_collisions = (
        queries.lengths
        + 1
        - np.bitwise_count(query_bitsets).sum(axis=0, dtype=np.int64)
    )

    @lru_cache(maxsize=256)
    def count_shared(symbol: int, count: int) -> np.ndarray:
        return np.minimum(
            counts_by_symbol[symbol], min(count, counts_by_symbol[symbol].max())
        )

    @lru_cache(maxsize=128)
    def get_thresholds(
        length: int, min_score: int
    ) -> tuple[slice, np.ndarray, np.ndarray]:
        title_range = slice(
            *np.searchsorted(
                titles.lengths,
                [
                    length / length_ratio_limit(min_score),
                    length * length_ratio_limit(min_score),
                ],
            )
        )
        total_lengths = length + titles.lengths[title_range]
        min_matched = np.ceil((min_score - 0.501) / 200 * total_lengths)
        min_symbols, min_bigrams = np.clip(
            [min_matched, 3 * min_matched + 1 - total_lengths], 0, titles.lengths[-1]
        ).astype(counts_by_symbol.dtype)
        return title_range, min_symbols, min_bigrams

    def filter_titles(row: int, min_score: int) -> tuple[np.ndarray, np.ndarray]:
        title_range, min_symbols, min_bigrams = get_thresholds(
            length := int(queries.lengths[row]), min_score
        )
        shared_symbols = np.zeros(len(min_symbols), counts_by_symbol.dtype)
        for symbol, count in enumerate(queries.counts[row].tolist()):
            if count:
                shared_symbols += count_shared(symbol, count)[title_range]
        if not len(indices := (shared_symbols >= min_symbols).nonzero()[0]):
            return indices, indices
        shared_bigrams = np.full(
            len(indices), n_collisions[row], np.min_scalar_type(length + 1)
        )
        for query_word, title_words in zip(query_bitsets[:, row], title_bitsets):
            shared_bigrams += np.bitwise_count(
                title_words[title_range].take(indices, mode="clip") & query_word
            )
        candidates = (
            shared_bigrams >= min_bigrams.take(indices, mode="clip")
        ).nonzero()[0]
        indices = indices[candidates]
        shared_bigrams = shared_bigrams[candidates]
        total_lengths = length + titles.lengths[title_range][indices]
        return (
            indices + title_range.start,
            200
            * np.minimum(
                (total_lengths + shared_bigrams - 1) // 3, shared_symbols[indices]
            )
            / total_lengths,
        )

    return filter_titles


def _bigram_bitsets(
    queries: _EncodedTexts, titles: _EncodedTexts
) -> Iterator[np.ndarray]:
    """Yield the bigram bitsets of the queries, then the titles, as one column of 64-bit words per text.

    Each text is padded with a boundary symbol at both ends.
    """

    def encode_bigrams(texts: _EncodedTexts) -> np.ndarray:
        padded = np.insert(
            texts.symbols.astype(np.int16),
            np.r_[texts.starts, len(texts.symbols)],
            _NUM_SYMBOLS,
        )
        return padded[:-1] * (_NUM_SYMBOLS + 1) + padded[1:]

    ranks = np.argsort(
        np.argsort(
            -np.bincount(encode_bigrams(titles), minlength=(_NUM_SYMBOLS + 1) ** 2)
        )
    )
    bit_positions = np.minimum(
        ranks, _BIGRAM_BITS - _WORD_BITS + ranks % _WORD_BITS
    ).astype(np.int16)
    for texts in (queries, titles):
        flags = np.zeros((len(texts.rows), _BIGRAM_BITS), bool)
        flags[
            np.arange(len(flags), dtype=np.int32).repeat(texts.lengths + 1),
            bit_positions[encode_bigrams(texts)],
        ] = True
        yield np.ascontiguousarray(np.packbits(flags, axis=1).view(np.uint64).T)


def _batch_pairs(
    columns_by_row: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(rows, columns)`` batches of pairs, each sorted by column. A row is never split across batches."""

    def build_batch(buffer: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        columns = np.concatenate(list(buffer.values()))
        order = np.argsort(
            columns.astype(np.min_scalar_type(columns.max())), kind="stable"
        )
        return (
            np.repeat(list(buffer), list(map(len, buffer.values())))[order],
            columns[order],
        )

    buffer, n_pairs = {}, 0
    for row, columns in enumerate(columns_by_row):
        if len(columns):
            buffer[row], n_pairs = columns, n_pairs + len(columns)
        if n_pairs >= _PAIRS_AT_ONCE:
            yield build_batch(buffer)
            buffer, n_pairs = {}, 0
    if buffer:
        yield build_batch(buffer)


def _match_scores(
    left: _EncodedTexts, right: _EncodedTexts, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute :func:`match_score` for a batch of pairs whose queries have at most 64 characters.

    Each title character becomes a *cell*: a bitmask of the query positions that hold the same character. Each
    iteration removes the first matching block from every unmatched segment of cells, and restricts the left and
    right remainders to the query bits on their side of that block.
    """
    sizes = right.lengths[columns]
    offsets = np.arange(_WORD_BITS)
    titles = right.points.take(
        right.starts[columns, None] + np.arange(sizes.max()), mode="clip"
    )
    queries = left.points.take(left.starts[rows, None] + offsets, mode="clip")
    queries[offsets >= left.lengths[rows, None]] = -1
    match_masks = np.packbits(
        titles[:, :, None] == queries[:, None, :], bitorder="little"
    ).view("<u8")
    pair_ids = np.arange(len(rows))
    n_matched = np.zeros(len(rows))
    starts = pair_ids * titles.shape[1]
    query_masks = ~np.zeros(len(rows), np.uint64)
    while len(pair_ids):
        segment_ids, positions = spread(starts, sizes)
        found, ends, lengths, last_bits = _first_matching_blocks(
            match_masks[positions] & query_masks[segment_ids], segment_ids
        )
        pair_ids = pair_ids[found]
        starts = starts[found]
        sizes = sizes[found]
        query_masks = query_masks[found]
        n_matched += np.bincount(pair_ids, lengths, len(n_matched))
        next_starts = positions[ends] + 1
        first_bits = last_bits >> (lengths - 1).astype(np.uint64)
        query_masks = np.concatenate(
            [
                query_masks & (first_bits - 1),
                query_masks & ~(last_bits | (last_bits - 1)),
            ]
        )
        sizes = np.concatenate(
            [next_starts - lengths - starts, starts + sizes - next_starts]
        )
        segments = (
            np.tile(pair_ids, 2),
            np.concatenate([starts, next_starts]),
            sizes,
            query_masks,
        )
        unmatched = np.flatnonzero((sizes > 0) & (query_masks > 0))
        pair_ids, starts, sizes, query_masks = (
            values[unmatched] for values in segments
        )
    return np.rint(
        200 * n_matched / (left.lengths[rows] + right.lengths[columns])
    ).astype(np.int64)


def _first_matching_blocks(
    cells: np.ndarray, segment_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the segments that contain a match, with the last cell, length and last bit of each one's first block."""
    next_cells = np.append(
        cells[1:] * (segment_ids[1:] == segment_ids[:-1]), np.uint64(0)
    )
    ends, lengths, end_bits = (
        np.zeros(segment_ids[-1] + 1, dtype)
        for dtype in (np.int64, np.int64, np.uint64)
    )
    positions = np.arange(len(cells))
    bits = cells
    length = 0
    while len(active := np.flatnonzero(bits > 0)):
        positions = positions[active]
        bits = bits[active]
        length = length + 1
        earliest = run_starts(segments := segment_ids[positions])
        segments = segments[earliest]
        ends[segments], lengths[segments], end_bits[segments] = (
            positions[earliest],
            length,
            bits[earliest],
        )
        positions, bits = positions + 1, bits << 1 & next_cells[positions]
    found = np.flatnonzero(lengths)
    return found, ends[found], lengths[found], end_bits[found] & ~(end_bits[found] - 1)


def _common_subsequence(
    left: _EncodedTexts, right: _EncodedTexts, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute longest common subsequence lengths with Hyyrö's bit-parallel recurrence.

    The pairs must be sorted by column.
    """
    lcs_lengths = np.zeros(len(rows), dtype=np.int64)
    is_short = left.lengths[rows] <= _WORD_BITS
    for pair_ids, dtype in (
        (np.flatnonzero(is_short), np.uint64),
        (np.flatnonzero(~is_short), object),
    ):
        is_used = np.bincount(rows[pair_ids]) > 0
        masks = np.array(
            [_symbol_masks(left, row) for row in np.flatnonzero(is_used)], dtype=dtype
        ).ravel()
        row_offsets = (np.cumsum(is_used) - 1) * _NUM_SYMBOLS
        for start in range(0, len(pair_ids), _BOUNDS_AT_ONCE):
            batch = pair_ids[start : start + _BOUNDS_AT_ONCE]
            mask_offsets = row_offsets[rows[batch]]
            group_starts = run_starts(columns[batch])
            titles = columns[batch[group_starts]]
            n_pairs = np.diff(group_starts, append=len(batch))
            starts = right.starts[titles]
            lengths = right.lengths[titles]
            state = ~np.zeros(len(batch), dtype=dtype)
            for step, n_done in enumerate(
                np.searchsorted(lengths, np.arange(lengths[-1]), side="right")
            ):
                active_state = state[group_starts[n_done] :]
                mask_indices = right.symbols[starts[n_done:] + step].repeat(
                    n_pairs[n_done:]
                )
                mask_indices += mask_offsets[group_starts[n_done] :]
                carry = masks.take(mask_indices, mode="wrap")
                carry &= active_state
                remainder = active_state - carry
                active_state += carry
                active_state |= remainder
            lcs_lengths[batch] = np.bitwise_count(~state)
    return lcs_lengths


def _symbol_masks(texts: _EncodedTexts, row: int) -> list[int]:
    masks = [0] * _NUM_SYMBOLS
    start = texts.starts[row]
    for position, symbol in enumerate(
        texts.symbols[start : start + texts.lengths[row]].tolist()
    ):
        masks[symbol] |= 1 << position
    return masks
