"""The WAT metadata envelope: schema, one parse per record, and field access.

A WAT record's payload is one JSON document. Only the paths the analyses use
are declared, so Spark's JSON reader skips everything else (links, metas,
offsets) without materialising it. The document is parsed **once** per
record: ``parse_envelope`` returns a struct holding every field used here.

Validity. The parser stops at the end of a value and does not see text after
it. So a payload is parsed as the first of two elements of an array: if it is
not one whole JSON value, the array is broken or has another length. Fields of
an unexpected type are null and leave the others as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every envelope path read by the analyses, as a Spark DDL schema.
ENVELOPE_SCHEMA = (
    "Envelope: STRUCT<"
    "`WARC-Header-Metadata`: STRUCT<`WARC-Type`: STRING, `WARC-Record-ID`: VARIANT, "
    "`WARC-Target-URI`: VARIANT, `WARC-Date`: STRING, `WARC-Concurrent-To`: STRING>, "
    "`Payload-Metadata`: STRUCT<"
    "`HTTP-Response-Metadata`: STRUCT<"
    "Headers: STRUCT<`Content-Language`: STRING>, "
    "`HTML-Metadata`: STRUCT<Head: STRUCT<Title: VARIANT>, Languages: ARRAY<STRUCT<code: STRING>>>>, "
    "`WARC-Metadata-Metadata`: STRUCT<`Metadata-Records`: ARRAY<STRUCT<Name: STRING, Value: STRING>>>>>"
)

#: The JSON text of a ``languages-cld2`` metadata value.
CLD2_SCHEMA = "languages ARRAY<STRUCT<code: STRING, name: STRING>>"

RESPONSE_KEY = "HTTP-Response-Metadata"


PARSER = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_envelope(payload: Column | str) -> Column:
    """Parse a WAT payload into the envelope struct; null unless the payload is
    one well-formed JSON object."""
    pair = F.from_json(F.concat(F.lit("["), _c(payload), F.lit(",{}]")), f"ARRAY<STRUCT<{ENVELOPE_SCHEMA}>>", PARSER)
    # The lambda names the parsed array, so that it is not parsed for each use.
    return F.get(F.transform(F.array(pair), lambda x: F.when(F.size(x) == 2, F.get(x, F.lit(0)))), F.lit(0))


def is_json(payload: Column | str) -> Column:
    """Whether the payload is one well-formed JSON value of any type."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _c(payload), F.lit(",0]"))) == 2, F.lit(False))


def has_response_metadata(payload: Column | str, parsed: Column) -> Column:
    """Whether ``Envelope.Payload-Metadata`` has the key ``HTTP-Response-Metadata``.

    Key presence, whatever the value: a parsed struct proves it; a null one
    can still hide ``"HTTP-Response-Metadata": null`` or a mistyped value, so
    payloads mentioning the key are checked exactly on their raw keys.
    """
    p = _c(payload)
    hrm = parsed["Envelope"]["Payload-Metadata"][RESPONSE_KEY]
    exact = F.array_contains(
        F.json_object_keys(F.get_json_object(p, "$.Envelope.Payload-Metadata")), F.lit(RESPONSE_KEY)
    )
    return (
        F.when(hrm.isNotNull(), F.lit(True))
        .when(F.instr(p, '"' + RESPONSE_KEY + '"') == 0, F.lit(False))
        .otherwise(F.coalesce(exact, F.lit(False)))
    )


def string_or_null(value: Column) -> Column:
    """A JSON value of any type as text when it is a string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def record_id_of(parsed: Column) -> Column:
    return string_or_null(parsed["Envelope"]["WARC-Header-Metadata"]["WARC-Record-ID"])


def uri_of(parsed: Column) -> Column:
    return string_or_null(parsed["Envelope"]["WARC-Header-Metadata"]["WARC-Target-URI"])


def warc_header(parsed: Column, field: str) -> Column:
    return parsed["Envelope"]["WARC-Header-Metadata"][field]


def response_meta(parsed: Column) -> Column:
    return parsed["Envelope"]["Payload-Metadata"][RESPONSE_KEY]


def title_of(parsed: Column) -> Column:
    return string_or_null(response_meta(parsed)["HTML-Metadata"]["Head"]["Title"])


def content_language_of(parsed: Column) -> Column:
    return response_meta(parsed)["Headers"]["Content-Language"]


def detected_language_of(parsed: Column) -> Column:
    """Code of the first ``HTML-Metadata.Languages`` entry when it is a list."""
    return F.get(response_meta(parsed)["HTML-Metadata"]["Languages"], 0)["code"]


def cld2_value_of(parsed: Column) -> Column:
    """JSON text of the first ``languages-cld2`` metadata record, or null."""
    records = parsed["Envelope"]["Payload-Metadata"]["WARC-Metadata-Metadata"]["Metadata-Records"]
    return F.get(F.filter(records, lambda r: r["Name"] == F.lit("languages-cld2")), 0)["Value"]


def parse_cld2(value: Column) -> Column:
    """Parse a ``languages-cld2`` value; null when it is not a JSON object."""
    return F.when(F.json_object_keys(value).isNotNull(), F.from_json(value, CLD2_SCHEMA))
