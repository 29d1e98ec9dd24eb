"""Column expressions for parsing CSV text.

Spark's CSV reader is unsuitable for the raw layer. It replaces invalid bytes, accepts unclosed quotes, does not
expose record positions, and reads a file with multiline cells in a single task.

A quote starts a quoted cell only as the cell's first character. Records end in LF, CRLF or the end of the text, and
empty lines are ignored. All regex repetitions are possessive, so matching takes linear time and constant stack space.

Regex matching is still slow, so text with one record per line is split and counted with plain string searches, and
only lines that contain a quote are matched against a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# An array of very short lines has high memory overhead, so text above this size is matched without splitting it.
MAX_LINEWISE_BYTES = 4 << 20

_IN_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_CELL = rf'(?:"{_IN_QUOTES}"|(?!")){_UNQUOTED}'
_CELL = rf'(?:"{_IN_QUOTES}"?)?+{_UNQUOTED}'
_RECORD_END = r"(?:\r?\n|\z)"
_QUOTELESS_RECORD = rf'[^"\r\n]++(?={_RECORD_END})'
_RECORD = rf"{_QUOTELESS_RECORD}|{_CELL}(?:,{_CELL})*+"
_EMPTY_LINES = r"(?:\r?\n)*+"
_NEXT_RECORD = rf"{_EMPTY_LINES}({_RECORD})"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark from `text`, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def try_split_lines(text: Column) -> Column:
    """Split `text` into one record per line. Return null if a line ends inside quotes or the text is too long."""

    def has_unclosed_quote(line: Column) -> Column:
        return line.contains('"') & ends_in_quotes(line, starts_in_quotes=False)

    lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    # Wrap the lines in a single-element array so the split is evaluated once for both the check and the result.
    wrapped_lines = F.filter(
        F.array(lines), lambda records: ~F.exists(records, has_unclosed_quote)
    )
    return F.when(F.octet_length(text) <= MAX_LINEWISE_BYTES, F.get(wrapped_lines, 0))


def split_records(text: Column) -> Column:
    """Split `text` into an array of CSV records."""
    return F.coalesce(
        try_split_lines(text),
        F.array_remove(F.regexp_extract_all(text, F.lit(_NEXT_RECORD), 1), ""),
    )


def first_record(text: Column) -> Column:
    """Return the first record of `text`, or null if there is none."""
    return F.nullif(F.regexp_extract(text, _NEXT_RECORD, 1), F.lit(""))


def count_records(text: Column) -> Column:
    """Count the records in `text`, reducing each to its first character to avoid building an array."""
    return F.length(
        F.regexp_replace(text, rf"{_EMPTY_LINES}(?:\z|(?=((?s:.)))(?:{_RECORD}))", "$1")
    )


def split_cells(record: Column) -> Column:
    """Split a record into an array of cells, preserving their quotes."""
    regex_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), regex_cells).otherwise(F.split(record, ","))


def unquote(cell: Column) -> Column:
    """Remove CSV quoting from a cell, leaving it otherwise unchanged."""
    pattern = rf'(?s)\A"({_IN_QUOTES})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def has_column_count(text: Column, num_columns: int) -> Column:
    """Check that every record of `text` has exactly `num_columns` cells and every quote is closed."""
    return text.rlike(
        rf"\A(?:(?:{_CLOSED_CELL}(?:,{_CLOSED_CELL}){{{num_columns - 1}}})?+{_RECORD_END})*+\z"
    )


def lines_have_column_count(lines: Column, num_columns: int) -> Column:
    """Apply the `has_column_count` check to the array returned by `try_split_lines`."""

    def is_valid_line(line: Column) -> Column:
        comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
        return F.when(
            line.contains('"'), has_column_count(line, num_columns)
        ).otherwise(comma_count == num_columns - 1)

    return F.forall(lines, is_valid_line)


def ends_in_quotes(text: Column, starts_in_quotes: bool) -> Column:
    """Check whether `text` ends inside a quoted cell. `text` must begin at the start of a line."""
    # Only quotes affect the result, so skip the text between them instead of matching each cell.
    closed_quotes_pattern = rf'\A(?:[^"]++|(?<![^,\n])"{_IN_QUOTES}"|(?<=[^,\n])")*+\z'
    return ~(F.concat(F.lit('"'), text) if starts_in_quotes else text).rlike(
        closed_quotes_pattern
    )
