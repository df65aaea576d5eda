"""Strict parsers for scraped text. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_substr,
    replace,
    sha2,
    split,
    substr,
    substring_index,
    transform,
    trim,
    unhex,
    when,
)

# These patterns end in \z because $ would also accept a trailing line break.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

_DIGEST_BYTES = 32


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, fraction and exponent, ignoring surrounding spaces."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def grouped_number(text: Column) -> Column:
    """Parse a decimal number with optional comma separators, like '1,234,567'."""
    return parse_decimal(replace(text, lit(",")))


def whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer, or null on overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def has_unit(text: Column, unit: str) -> Column:
    """Check whether the text consists of exactly ASCII digits, one space and `unit`."""
    return text.rlike(rf"\A[0-9]++ \Q{unit}\E\z")


def parse_number_with_unit(text: Column, unit: str) -> Column:
    """Parse the number in text like '95 min' as a 32-bit integer, or null on overflow."""
    return when(has_unit(text, unit), substring_index(text, " ", 1).try_cast("int"))


def parse_prefixed_number(text: Column, prefix: str) -> Column:
    """Parse the number in an id like 'tt0042': `prefix` followed by 1 to 18 ASCII digits."""
    digits = substr(text, lit(len(prefix) + 1))
    return when(
        text.rlike(rf"\A\Q{prefix}\E[0-9]{{1,18}}\z"), digits.try_cast("bigint")
    )


def first_year(text: Column) -> Column:
    """Extract the first four consecutive ASCII digits, as in '(II) (2019)' or '2019-05-01'."""
    return regexp_substr(text, lit("[0-9]{4}")).try_cast("int")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return trim(text) == ""


def remove_spaces(text: Column) -> Column:
    """Remove all spaces, including internal ones."""
    return replace(text, lit(" "))


def comma_list(text: Column) -> Column:
    """Remove all spaces and split on commas, preserving order, duplicates and empty entries."""
    return split(remove_spaces(text), ",")


def trimmed_comma_list(text: Column) -> Column:
    """Split on commas and trim each entry, keeping internal spaces so names stay readable."""
    return transform(split(text, ","), lambda entry: trim(entry))


def fingerprint(text: Column) -> Column:
    """Return a key of at most 32 bytes to use in place of the text in comparisons and shuffles.

    Text under 32 bytes is cast to binary; otherwise its SHA-256 digest is used.
    """
    raw_bytes = text.cast("binary")
    return when(octet_length(text) < _DIGEST_BYTES, raw_bytes).otherwise(
        unhex(sha2(raw_bytes, 256))
    )
