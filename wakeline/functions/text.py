"""Text expressions: CSV fields, header names, vessel names, number parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field with its leading comma: a double-quoted field (which runs to
# its closing quote, or to the end of a truncated line) or a run of
# characters other than commas. Lines get a leading comma so that every
# match is non-empty; matching left to right without going back keeps it
# linear and its memory small, however long a field is.
CSV_FIELD = ',("(?:[^"]++|"")*+(?:"|$)|[^,]*+)'

# Whole-number and decimal-number text, surrounding white space allowed.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Report timestamps: two-digit day and month, four-digit year, 24-hour time.
REPORT_TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"
REPORT_TIMESTAMP_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def csv_fields(line) -> Column:
    """Splits one CSV line into its fields, honouring double-quote quoting.

    A field opened by a double quote loses its quotes (a line truncated
    inside a quoted field keeps the rest of the line as that field), and
    doubled quotes inside become one. Missing trailing fields simply do not
    exist in the array.
    """
    c = line if isinstance(line, Column) else F.col(line)
    parts = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(CSV_FIELD), 1)
    return F.transform(parts, unquote)


def unquote(field: Column) -> Column:
    closed = field.endswith('"') & (F.length(field) >= 2)
    body = F.when(closed, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(F.substring(field, F.lit(2), F.length(field)))
    return F.when(field.startswith('"'), F.regexp_replace(body, '""', '"')).otherwise(field)


def normalize_header(raw) -> Column:
    """Normalised column name of a raw CSV header field.

    Lower-cased, every ``#`` deleted, each run of characters other than
    ``a-z`` and ``0-9`` replaced by one underscore, leading and trailing
    underscores removed (so surrounding white space disappears too).
    """
    c = raw if isinstance(raw, Column) else F.col(raw)
    s = F.regexp_replace(F.lower(c), "#", "")
    s = F.regexp_replace(s, "[^a-z0-9]+", "_")
    return F.regexp_replace(s, "^_+|_+$", "")


def empty_as_null(c: Column) -> Column:
    return F.when(c != "", c)


def parse_integer(c: Column) -> Column:
    """A whole number (surrounding spaces allowed) as bigint; anything else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def parse_decimal(c: Column) -> Column:
    """A decimal number (surrounding spaces allowed) as double; anything else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_report_timestamp(c: Column) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` in UTC; impossible dates and other formats give NULL."""
    return F.when(
        c.rlike(REPORT_TIMESTAMP_TEXT), F.try_to_timestamp(c, F.lit(REPORT_TIMESTAMP_FORMAT))
    )


def canonical_name(raw) -> Column:
    """Canonical vessel name: padding and spacing removed, upper case, NULL when empty.

    Trailing ``@`` padding and white space go, inner runs of white space
    become one space, the result is trimmed and upper-cased (Unicode upper
    case). Applying it twice changes nothing.
    """
    c = raw if isinstance(raw, Column) else F.col(raw)
    s = F.regexp_replace(c, r"[@\s]+$", "")
    s = F.regexp_replace(s, r"\s+", " ")
    s = F.upper(F.trim(s))
    return F.when(s != "", s)


def glob_regex(pattern: str) -> str:
    """A regular expression matching the same names as a shell glob (``*``, ``?``)."""
    out = []
    for ch in pattern:
        out.append(".*" if ch == "*" else "." if ch == "?" else re.escape(ch))
    return "^" + "".join(out) + "$"
