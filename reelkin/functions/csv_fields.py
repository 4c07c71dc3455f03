"""Column expressions that split CSV lines into fields and cast them to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Field values treated as null.
MISSING_VALUES = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'


def strip_bom_and_cr(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from the line."""
    return regexp_replace(line, r"\A\x{FEFF}|\r\z", "")


def split_fields(line: Column) -> Column:
    """Split the line into fields, preserving quotes. Return null if the quoting is malformed."""
    well_formed = line.rlike(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
    quoted_split = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(well_formed, quoted_split)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def as_text(field: Column) -> Column:
    """Return the field, or null if it is one of ``MISSING_VALUES``."""
    return when(~field.isin(*MISSING_VALUES), field)


def as_id(field: Column) -> Column:
    """Cast the field to bigint. Return null unless it is an optionally signed integer that fits in 64 bits."""
    return when(field.rlike(r"\A[+-]?[0-9]++\z"), field.try_cast("bigint"))


def as_decimal(field: Column) -> Column:
    """Cast the field to double. Return null unless it is in plain decimal notation."""
    return when(
        field.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"), field.try_cast("double")
    )
