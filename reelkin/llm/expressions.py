"""Array and span expressions that use only built-in Spark functions.

A span is a struct ``(kind, start, end)`` with zero-based code point offsets and an exclusive end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    flatten,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"

# Decoding strips one leading byte-order mark, so prepend one to each slice to preserve its content.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def positions(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a constant array of doubles from a single literal, regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast("array<double>")


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of an integer array with an associative operation and an initial value of 0.

    Appending to an array copies it, so an array of length n is scanned in blocks of sqrt(n) elements.
    """

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial).cast("array<int>"),
            lambda acc, value: concat(acc, array(combine(element_at(acc, -1), value))),
        )

    def split_into_blocks(values: Column) -> Column:
        block_size = ceil(sqrt(size(values))).cast("int")
        return transform(
            positions(block_size),
            lambda i: F.slice(values, i * block_size + 1, block_size),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda a, b: combine(a, b))
        )
        offsets = F.slice(scan(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(scan(block, offset), 2, size(block)),
            )
        )

    return let(let(numbers, split_into_blocks), scan_blocks)


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array."""
    return prefix_scan(numbers, lambda a, b: a + b)


def encode_utf32(text: Column) -> Column:
    """Encode text at four bytes per code point so :func:`slice_utf32` can extract substrings without scanning."""
    return encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the code points in ``[start, end)`` from UTF-32 encoded text."""
    return decode(
        concat(lit(_UTF32_BOM), encoded.substr(start * 4 + 1, (end - start) * 4)),
        "UTF-32",
    )


def matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``(value, start, end)``. Zero-length matches are not supported."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        with_offsets = zip_with(
            values,
            ends,
            lambda value, end: struct(
                value.alias("value"),
                (end - length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(values) > 0, with_offsets).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


@dataclass(frozen=True)
class Detector:
    """A regex detector for one kind of span: matches of ``pattern`` that satisfy the ``accepts`` predicate.

    Rejected matches are discarded without searching inside them. ``hint`` is a substring that every match
    contains, used as a prefilter to skip the regex on texts without it.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = isnotnull
    hint: str = ""

    def spans(self, text: Column) -> Column:
        """Return the spans detected in ``text``, which must not be null."""
        accepted = F.filter(
            matches(text, self.pattern), lambda match: self.accepts(match["value"])
        )
        detected = transform(
            accepted, lambda match: struct(lit(self.kind), match["start"], match["end"])
        )
        return (
            when(text.contains(self.hint), detected)
            .otherwise(array())
            .cast(SPANS_SCHEMA)
        )


def merge_span_arrays(*span_arrays: Column) -> Column:
    """Merge span arrays into one, sorted by start offset and then by input order."""
    keyed = transform(
        concat(*span_arrays),
        lambda span, i: struct(span["start"], i, span.alias("span")),
    )
    return sort_array(keyed)["span"]


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Run all detectors and return their spans, sorted by start offset and then by detector order."""
    return merge_span_arrays(*(detector.spans(text) for detector in detectors))


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    """Return only the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
