"""Which payloads count as JSON, and which values as text (made-up payloads)."""

import pytest

from crawltally.functions import wat_json as wj


@pytest.mark.parametrize(("payload", "valid"), [
    ('{"Envelope":{}}', True), (' {"a":[1,2]} ', True), ('{"Envelope":{"Payload-Metadata":"text"}}', True),
    ('{"Envelope":{}} x', False), ("{'Envelope':{}}", False), ('{"a":1}{"a":1}', False), ('{"a":1},{"b":2}', False),
    ("[1]", False), ("", False), (None, False), ('{"a":', False), ('{"a":1}]', False), ('{"a":1}] {}', False), ('{"a":NaN}', False),
])
def test_validity(spark, payload, valid):
    df = spark.createDataFrame([(payload,)], "p string")
    assert df.select(wj.parse_envelope("p").isNotNull()).first()[0] is valid


@pytest.mark.parametrize(("payload", "valid"), [("[1]", True), (" 5", True), ("{}]", False), ("1,2", False), ("", False), (None, False), ("1 x", False)])
def test_values_of_any_type(spark, payload, valid):
    df = spark.createDataFrame([(payload,)], "p string")
    assert df.select(wj.is_json("p")).first()[0] is valid


@pytest.mark.parametrize(("title", "text"), [('"x"', "x"), ("5", None), ('{"a":1}', None), ("null", None), ('""', "")])
def test_titles_and_ids_are_strings_or_null(spark, title, text):
    payload = '{"Envelope":{"WARC-Header-Metadata":{"WARC-Record-ID":%s},"Payload-Metadata":{"HTTP-Response-Metadata":{"HTML-Metadata":{"Head":{"Title":%s}}}}}}' % (title, title)
    parsed = wj.parse_envelope("p")
    assert tuple(spark.createDataFrame([(payload,)], "p string").select(wj.title_of(parsed), wj.record_id_of(parsed)).first()) == (text, text)
