"""WARC header access on the raw header block of a record.

A record header block is ``WARC/1.0`` followed by ``Name: value`` lines with
CRLF ends. Names are matched ignoring case, values are trimmed of spaces and
tabs, and an absent header is null (an empty value stays an empty string).
Everything here is a native Spark expression, so it runs inside whole-stage
code generation next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _header_pattern(name: str) -> str:
    # Multiline, case-insensitive: a line starting with the name, optional
    # blanks around the colon, the value up to the line end.
    return r"(?im)^\Q" + name + r"\E[ \t]*:[ \t]*(.*)"


def header_value(header_text: Column | str, name: str) -> Column:
    """Value of the first ``name:`` line of a header block, or null if absent."""
    col = F.col(header_text) if isinstance(header_text, str) else header_text
    return F.rtrim(F.get(F.regexp_extract_all(col, F.lit(_header_pattern(name)), 1), 0), F.lit(" \t"))


def content_length(header_text: Column | str) -> Column:
    """``Content-Length`` as a number; null when absent or not a whole number."""
    return header_value(header_text, "Content-Length").try_cast("bigint")


#: The header fields every record table carries, as (column, header name).
RECORD_HEADERS = (
    ("warc_type", "WARC-Type"),
    ("warc_id", "WARC-Record-ID"),
    ("refers_to", "WARC-Refers-To"),
    ("warc_date", "WARC-Date"),
    ("target_uri", "WARC-Target-URI"),
)


def header_columns(header_text: Column | str = "header_text") -> list[Column]:
    """The standard record header fields as named columns."""
    cols = [header_value(header_text, name).alias(alias) for alias, name in RECORD_HEADERS]
    cols.append(content_length(header_text).alias("content_length"))
    return cols
