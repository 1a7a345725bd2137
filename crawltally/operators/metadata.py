"""Page metadata from WAT records.

* ``keep_responses``: records whose JSON describes an HTTP response, decided
  by the presence of the response metadata key (type fields not consulted).
* ``extract_metadata``: those records projected to ids, title, URI, host, path.
* ``extract_profiles``: JSON lines typed ``response`` (any case), projected to
  URI, title, declared and first detected language (missing URI or title are
  empty strings); revisits are dropped even with response metadata.
* ``with_host_path``, ``with_country``: URI helpers over the record header.
* ``with_language``, ``normalize_languages``: the page language.
* ``with_cld2_languages``, ``with_envelope_id``: other envelope fields.

Each payload is parsed once (see ``crawltally.functions.wat_json``); the
parse sits under a one-element ``explode`` so that filters on its fields are
not pushed below it and the JSON is never parsed twice. Copies of a record
are merged after the payload has been reduced to the projected fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawltally.functions import wat_json as wj
from crawltally.functions.headers import content_length, header_value
from crawltally.functions.languages import best_language, normalize_language
from crawltally.functions.urls import country_of, host_of, path_of
from crawltally.sources.archives import RECORD_KEY

PARSED = "_j"


def parse_wat(wat_records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Record key, header ids, completeness, payload and the parsed envelope
    (``_j``) with its validity (``valid``)."""
    base = wat_records.select(
        *extra,
        *RECORD_KEY,
        header_value("header_text", "WARC-Record-ID").alias("warc_id"),
        header_value("header_text", "WARC-Refers-To").alias("refers_to"),
        header_value("header_text", "WARC-Target-URI").alias("header_uri"),
        F.coalesce(F.octet_length("payload") == content_length("header_text"), F.lit(False)).alias("complete"),
        "payload",
    )
    parsed = base.select("*", F.explode(F.array(wj.parse_envelope("payload"))).alias(PARSED))
    return parsed.withColumn("valid", F.col(PARSED).isNotNull())


def responses(parsed: DataFrame) -> DataFrame:
    """The parsed records that describe an HTTP response."""
    j = F.col(PARSED)
    return parsed.filter(F.col("valid") & wj.has_response_metadata("payload", j))


def keep_responses(wat_records: DataFrame) -> DataFrame:
    """``archive_path, record_idx, warc_id, refers_to`` of response records."""
    return responses(parse_wat(wat_records)).select(*RECORD_KEY, "warc_id", "refers_to").distinct()


def metadata_columns(parsed: DataFrame) -> DataFrame:
    """Project parsed response records to ``title, uri, host, path``."""
    j = F.col(PARSED)
    uri = wj.uri_of(j)
    return parsed.select(
        *[c for c in parsed.columns if c not in ("payload", PARSED, "valid", "header_uri", "complete")],
        wj.title_of(j).alias("title"),
        uri.alias("uri"),
        host_of(uri).alias("host"),
        path_of(uri).alias("path"),
    )


def extract_metadata(wat_records: DataFrame, keep_key: bool = False) -> DataFrame:
    """``warc_id, refers_to, title, uri, host, path`` per response record."""
    rows = metadata_columns(responses(parse_wat(wat_records))).distinct()
    cols = [*RECORD_KEY] if keep_key else []
    return rows.select(*cols, "warc_id", "refers_to", "title", "uri", "host", "path")


def extract_profiles(wat_records: DataFrame, keep_refers_to: bool = False) -> DataFrame:
    """``archive_path, record_idx, uri, title, content_language,
    detected_language`` of JSON lines typed ``response``."""
    j = F.col(PARSED)
    parsed = parse_wat(wat_records)
    typed = parsed.filter(
        F.col("payload").startswith("{")
        & F.col("valid")
        & (F.lower(wj.warc_header(j, "WARC-Type")) == "response")
    )
    extra = ["refers_to"] if keep_refers_to else []
    return typed.select(
        *RECORD_KEY,
        F.coalesce(wj.uri_of(j), F.lit("")).alias("uri"),
        F.coalesce(wj.title_of(j), F.lit("")).alias("title"),
        wj.content_language_of(j).alias("content_language"),
        wj.detected_language_of(j).alias("detected_language"),
        *extra,
    ).distinct()


def with_host_path(wat_records: DataFrame) -> DataFrame:
    """``archive_path, record_idx, uri, host, path`` from the header URI."""
    uri = header_value("header_text", "WARC-Target-URI")
    return (
        wat_records.select(*RECORD_KEY, uri.alias("uri"))
        .filter(F.col("uri").isNotNull())
        .select(*RECORD_KEY, "uri", host_of("uri").alias("host"), path_of("uri").alias("path"))
        .distinct()
    )


def with_country(wat_records: DataFrame) -> DataFrame:
    """``archive_path, record_idx, uri, country`` from the header URI."""
    uri = header_value("header_text", "WARC-Target-URI")
    return (
        wat_records.select(*RECORD_KEY, uri.alias("uri"))
        .filter(F.col("uri").isNotNull())
        .select(*RECORD_KEY, "uri", country_of("uri").alias("country"))
        .distinct()
    )


def with_language(profiles: DataFrame) -> DataFrame:
    """Profiles with their best ``language``."""
    return profiles.withColumn("language", best_language("detected_language", "content_language"))


def normalize_languages(wat_records: DataFrame) -> DataFrame:
    """``raw_value, normalized`` for every distinct declared language value
    of response records."""
    j = F.col(PARSED)
    values = responses(parse_wat(wat_records)).select(wj.content_language_of(j).alias("raw_value"))
    return (
        values.filter(F.col("raw_value").isNotNull())
        .distinct()
        .select("raw_value", normalize_language("raw_value").alias("normalized"))
    )


def with_cld2_languages(wat_records: DataFrame) -> DataFrame:
    """``archive_path, record_idx, languages``: names from the first
    ``languages-cld2`` metadata entry of every valid JSON record; null for
    records of another form."""
    j = F.col(PARSED)
    parsed = parse_wat(wat_records).filter(wj.is_json("payload"))
    cld2 = wj.parse_cld2(wj.cld2_value_of(j))
    return parsed.select(
        *RECORD_KEY, F.transform(cld2["languages"], lambda x: x["name"]).alias("languages")
    ).distinct()


def with_envelope_id(wat_records: DataFrame) -> DataFrame:
    """``archive_path, record_idx, envelope_id, refers_to`` of valid JSON records
    of any type."""
    j = F.col(PARSED)
    parsed = parse_wat(wat_records).filter(wj.is_json("payload"))
    return parsed.select(
        *RECORD_KEY, wj.record_id_of(j).alias("envelope_id"), "refers_to"
    ).distinct()


def cld2_first_code(wat_records: DataFrame) -> DataFrame:
    """``concurrent_to, code``: the first detected cld2 language code of each
    WAT metadata record, keyed by the response it describes."""
    j = F.col(PARSED)
    parsed = parse_wat(wat_records).filter(F.col("valid"))
    cld2 = wj.parse_cld2(wj.cld2_value_of(j))
    return (
        parsed.select(
            *RECORD_KEY,
            wj.warc_header(j, "WARC-Concurrent-To").alias("concurrent_to"),
            F.get(cld2["languages"], 0)["code"].alias("code"),
        )
        .distinct()
        .filter(F.col("concurrent_to").isNotNull())
        .select("concurrent_to", "code")
    )
