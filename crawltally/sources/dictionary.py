"""The keyword dictionary and detail lines of earlier label runs.

``read_dictionary``: ``keyword,label[,ignored]`` lines in file order; a
byte-order mark at the start of the first line is removed; lines blank after
trimming or starting with ``#`` are skipped; fields are split at commas with
no quoting; fewer than two fields, or an empty keyword or label, skip the
line. Keywords are trimmed and lower-cased, labels trimmed with case kept.
``priority`` is the 0-based rank among kept lines: line order is priority.

``read_detail_tsv``: ``label<TAB>country<TAB>language<TAB>count`` lines;
lines with fewer than four fields or whose fourth field is not a whole
number that fits in 64 bits are dropped; extra fields are ignored; the first
three fields are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Java's String.trim: code points up to U+0020 at either end.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _jtrim(c):
    return F.regexp_replace(c, _JAVA_TRIM, "")


def read_dictionary(keyword_lines: DataFrame) -> DataFrame:
    """``priority, keyword, label`` from raw ``(line_no, line)`` rows."""
    # The dictionary is a small configuration file; one window over it is fine.
    raw = keyword_lines.dropDuplicates(["line_no"]).withColumn("_first", F.min("line_no").over(Window.partitionBy()))
    text = F.when(F.col("line_no") == F.col("_first"), F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    fields = F.split(text, ",", -1)
    parsed = raw.select(
        "line_no",
        _jtrim(text).alias("_trimmed"),
        F.size(fields).alias("_n"),
        F.lower(_jtrim(F.get(fields, 0))).alias("keyword"),
        _jtrim(F.get(fields, 1)).alias("label"),
    )
    kept = parsed.filter(
        (F.col("_trimmed") != "")
        & ~F.col("_trimmed").startswith("#")
        & (F.col("_n") >= 2)
        & (F.col("keyword") != "")
        & (F.col("label") != "")
    )
    w = Window.orderBy("line_no")
    return kept.select((F.row_number().over(w) - 1).cast("int").alias("priority"), "keyword", "label")


def read_detail_tsv(lines: DataFrame) -> DataFrame:
    """``part_file, line_no, label, country, language, pages`` of kept lines."""
    fields = F.split(F.col("line"), "\t", -1)
    count = F.get(fields, 3)
    return (
        lines.select("part_file", "line_no", fields.alias("_f"), count.alias("_c"))
        .filter((F.size("_f") >= 4) & F.col("_c").rlike(r"^[+-]?[0-9]+$") & F.col("_c").try_cast("bigint").isNotNull())
        .select(
            "part_file",
            "line_no",
            F.get("_f", 0).alias("label"),
            F.get("_f", 1).alias("country"),
            F.get("_f", 2).alias("language"),
            F.col("_c").try_cast("bigint").alias("pages"),
        )
    )
