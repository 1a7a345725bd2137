"""Language code normalisation and the best-language choice for a page.

``normalize_language``: null for an empty value; otherwise lower-case, trim
surrounding white space (control characters and tabs included, as Java's
``String.trim`` does), cut before the first ``-`` and then before the first
``_``; a result longer than 10 characters is null. So ``fr-FR`` gives ``fr``,
``pt_BR`` gives ``pt`` and ``en, fr`` stays ``en, fr``.

``best_language``: the normalised first detected language if non-empty, else
the normalised declared ``Content-Language`` if non-empty, else ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_language(value: Column | str) -> Column:
    v = _c(value)
    trimmed = F.regexp_replace(F.lower(v), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    cut = F.substring_index(F.substring_index(trimmed, "-", 1), "_", 1)
    return F.when(v.isNull() | (v == ""), F.lit(None).cast("string")).when(F.length(cut) <= 10, cut)


def best_language(detected: Column | str, declared: Column | str) -> Column:
    d = normalize_language(detected)
    c = normalize_language(declared)
    return (
        F.when(d.isNotNull() & (d != ""), d)
        .when(c.isNotNull() & (c != ""), c)
        .otherwise(F.lit("unknown"))
    )
