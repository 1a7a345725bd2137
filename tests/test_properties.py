"""Properties: topic counts equal str.count; host/path equal a plain URL split."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from crawltally.functions.counting import topic_count
from crawltally.functions.urls import host_of, path_of

ALPHABET = "aAbBsolarSOLARwindéÉİΣς .-:/?#;"


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=20),
       aliases=st.lists(st.text(alphabet="abslorwindé .", min_size=1, max_size=5), min_size=1, max_size=3))
def test_counts_equal_str_count(spark, texts, aliases):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(topic_count(F.lower(F.col("t")), aliases)).collect()]
    assert got == [sum(t.lower().count(a.lower()) for a in aliases) for t in texts]


@settings(max_examples=25, deadline=None)
@given(urls=st.lists(st.text(alphabet="hts:/.abcEX0-9?#;=& ", max_size=30), min_size=1, max_size=20))
def test_host_path_equal_plain_split(spark, urls):
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [(r[0], r[1]) for r in df.select(host_of("u"), path_of("u")).collect()]
    assert got == [brute.split_url(u) for u in urls]
