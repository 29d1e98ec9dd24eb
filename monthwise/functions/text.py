"""Clean, validate and parse manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and no-break space. Tabs and line breaks are not stripped, so a pasted cell fails code validation.
PADDING_CHARS = " \N{NO-BREAK SPACE}"

# Non-Latin letters that profiling maps to the Latin letters they resemble.
HOMOGLYPHS = {"\N{CYRILLIC CAPITAL LETTER A}": "A"}

# Accepted literal formats per type. Stricter than Spark's casts, which allow padding, "NaN", "1d" or a bare year.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
LITERAL_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `^...$`, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_padding(text: Column | str) -> Column:
    """Strip leading and trailing spaces and no-break spaces."""
    return F.btrim(text, F.lit(PADDING_CHARS))


def clean_code(code: Column | str) -> Column:
    """Trim and uppercase a company or currency code."""
    return F.upper(strip_padding(code))


def fold_code(code: Column | str) -> Column:
    """Replace homoglyphs with Latin letters and uppercase the code. Padding is preserved."""
    return F.upper(F.translate(code, "".join(HOMOGLYPHS), "".join(HOMOGLYPHS.values())))


def is_uppercase_code(code: Column, length: int) -> Column:
    """Check whether `code` is exactly `length` letters A to Z. Null input returns false."""
    return code.isNotNull() & is_full_match(code, f"[A-Z]{{{length}}}")


def parse_literal(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null unless it is a well-formed literal within the type's range."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    is_valid = is_full_match(text, LITERAL_PATTERNS[data_type])
    if data_type == "double":
        is_valid &= F.abs(value) < float("inf")
    return F.when(is_valid, value)
