"""Decoding of record payload bytes as UTF-8.

Two decodings are offered, both native Spark expressions:

* ``utf8_replaced``: each maximal invalid subpart becomes U+FFFD, as Python's
  ``bytes.decode("utf-8", "replace")`` does. This is for inspection.
* ``utf8_dropped``: every invalid byte sequence is removed, as
  ``errors="ignore"`` does, so ``so\\xfflar`` reads ``solar``. This is the text
  that topic counting sees.

Valid payloads (almost all of them) take the cheap branch of a CASE: a plain
cast. Only invalid ones run the byte-level rewrite, which keeps genuine U+FFFD
characters intact because it works on the bytes, not on the repaired text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One well-formed UTF-8 sequence, written over the upper-case hex digits that
# Spark's hex() produces (RFC 3629 table of well-formed byte sequences).
_WELL_FORMED_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-CEF])(?:[89AB][0-9A-F]){2}"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}"
    "|F[1-3](?:[89AB][0-9A-F]){3}"
    "|F48[0-9A-F](?:[89AB][0-9A-F]){2}"
)

# Keep each well-formed sequence; any other byte (two hex digits) matches the
# second branch and is replaced by the empty group. One sequence per match
# keeps the regex engine from recursing over long runs.
_DROP_INVALID_HEX = "(" + _WELL_FORMED_HEX + ")|[0-9A-F]{2}"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_string(payload: Column | str) -> Column:
    """The payload bytes reinterpreted as a string without any repair."""
    return _as_column(payload).cast("string")


def is_valid_utf8(payload: Column | str) -> Column:
    """Whether the payload bytes are well-formed UTF-8."""
    return F.is_valid_utf8(raw_string(payload))


def utf8_replaced(payload: Column | str) -> Column:
    """Payload as UTF-8 with each maximal invalid subpart replaced by U+FFFD."""
    return F.make_valid_utf8(raw_string(payload))


def utf8_dropped(payload: Column | str) -> Column:
    """Payload as UTF-8 with every invalid byte sequence removed."""
    p = _as_column(payload)
    s = raw_string(p)
    repaired = F.unhex(F.regexp_replace(F.hex(p), F.lit(_DROP_INVALID_HEX), F.lit("$1"))).cast("string")
    return F.when(F.is_valid_utf8(s), s).otherwise(repaired)
