"""Column functions and small operators on rows built here."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawltally.functions.counting import topic_count
from crawltally.functions.dates import date_part_columns
from crawltally.functions.headers import header_value
from crawltally.functions.languages import best_language, normalize_language
from crawltally.functions.text import utf8_dropped, utf8_replaced
from crawltally.functions.urls import country_of, host_of, path_of
from crawltally.operators import labels as L
from crawltally.operators import reports as R
from crawltally.operators.joins import join_pages
from crawltally.operators.positions import rank_within
from crawltally.operators.sampling import assign_batches, sample_positions
from crawltally.sources.dictionary import read_dictionary, read_detail_tsv


def test_counts_follow_str_count(spark):
    cases = [
        ("SOLAR solarium", ["solar"], 2),
        ("aaaa", ["aa"], 2),
        ("offshore wind", ["wind", "offshore wind"], 2),
        ("a.b axb", ["a.b"], 1),
        ("Straße", ["strasse"], 0),
        ("ÉTÉ", ["été"], 1),
        ("WİND FARM", ["wind farm"], 0),
        ("", ["solar"], 0),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in cases], "t string")
    row = df.select(*[topic_count(F.lower(F.col("t")), a).alias(f"c{i}") for i, (_, a, _) in enumerate(cases)]).collect()
    for i, (text, aliases, want) in enumerate(cases):
        assert row[i][f"c{i}"] == want, (text, aliases)
        assert want == sum(text.lower().count(a.lower()) for a in aliases)


def test_texts_without_an_alias_count_zero_and_missing_texts_null(spark):
    df = spark.createDataFrame([("no mention",), ("solar",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(topic_count(F.col("t"), ["solar"])).collect()] == [0, 1, 0, None]


def test_empty_alias_rejected():
    with pytest.raises(ValueError):
        topic_count(F.lit("x"), [""])


def test_decoding_drops_or_replaces_bad_bytes(spark):
    # Invented byte strings: valid text, a stray byte, a truncated sequence,
    # Latin-1 text and a genuine replacement character next to a bad byte.
    samples = [b"so\xfflar", "été".encode(), b"\xe2\x82A", "caf\xe9".encode("latin-1"), "x�".encode() + b"\xff", b""]
    df = spark.createDataFrame([(b,) for b in samples], "p binary")
    rows = df.select(utf8_dropped("p").alias("d"), utf8_replaced("p").alias("r")).collect()
    for b, row in zip(samples, rows):
        assert row["d"] == b.decode("utf-8", "ignore")
        assert row["r"] == b.decode("utf-8", "replace")


def test_header_values_ignore_case_and_trim(spark):
    # A made-up WARC header block with mixed-case names.
    block = "WARC/1.0\r\nwarc-type:  conversion \r\nWARC-DATE: 2024-07-13T10:00:00Z\r\nContent-Length: 14\r\nX-Empty:\r\n"
    df = spark.createDataFrame([(block,)], "h string")
    r = df.select(
        header_value("h", "WARC-Type").alias("t"), header_value("h", "WARC-Date").alias("d"),
        header_value("h", "X-Empty").alias("e"), header_value("h", "WARC-Refers-To").alias("missing"),
    ).first()
    assert (r["t"], r["d"], r["e"], r["missing"]) == ("conversion", "2024-07-13T10:00:00Z", "", None)


def test_header_values_end_with_their_line(spark):
    # Made-up header blocks: blanks inside and around values, other line ends.
    blocks = ["A: x \t y \t\r\nB: z", "A:\t \nB: z", "A: x\u2028B: z", "B: z\rA: x", "AA: y\nA : x: y"]
    df = spark.createDataFrame([(b,) for b in blocks], "h string")
    assert [r[0] for r in df.select(header_value("h", "A")).collect()] == ["x \t y", "", "x", "x", "x: y"]


def test_capture_dates_as_written(spark):
    vals = ["2024-12-31T23:59:59Z", "2024-12-31T23:30:00-05:00", "2024-02-30T00:00:00Z", "2024", "bad", None, "2024-02-29x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [tuple(r) for r in df.select(*date_part_columns("v")).collect()]
    assert got == [(2024, 12, 31), (2024, 12, 31), (None,) * 3, (None,) * 3, (None,) * 3, (None,) * 3, (2024, 2, 29)]


URLS = [
    ("https://news.ex.co.uk/x?q=1#f", "news.ex.co.uk", "/x?q=1", "uk"),
    ("http://ex.com:8080/a;x=1", "ex.com:8080", "/a", "com"),
    ("http://EX.RU/p?", "EX.RU", "/p", "ru"),
    ("http://ex.info?x=1", "ex.info", "?x=1", "com"),
    ("http://ex.fr/a b", "ex.fr", "/a b", "fr"),
    ("http://ex.de./x", "ex.de.", "/x", "de"),
    ("http://ex.com#top", "ex.com", "", "com#top"),
    ("http://u:p@ex.com/", "u:p@ex.com", "/", "unknown"),
    ("http://10.0.0.1/x", "10.0.0.1", "/x", "1"),
    ("http://localhost/x", "localhost", "/x", "unknown"),
    ("ex.com/p", "", "ex.com/p", "com"),
]


def test_host_path_and_country(spark):
    df = spark.createDataFrame([(u,) for u, *_ in URLS], "u string")
    rows = df.select(host_of("u").alias("h"), path_of("u").alias("p"), country_of("u").alias("c")).collect()
    for (u, h, p, c), r in zip(URLS, rows):
        assert (r["h"], r["p"], r["c"]) == (h, p, c), u


def test_suffix_report_is_case_and_port_sensitive(spark):
    final = spark.createDataFrame(
        [(h, 1, 1) for _, h, _, _ in URLS] + [(None, 1, 1)], "host string, month int, solar int"
    )
    got = {r["suffix"]: r["pages"] for r in R.pages_by_suffix(final, ["solar"]).collect()}
    want = {s: sum(1 for _, h, _, _ in URLS if h.endswith(s)) for s in R.REPORT_SUFFIXES}
    assert got == want and got[".ru"] == 0 and got[".uk"] == 1


LANGS = [
    ("EN", "fr", "en"), (None, "fr-FR", "fr"), (None, "pt_BR", "pt"), (None, "en, fr", "en, fr"),
    (None, "en-US,fr", "en"), ("-x", "de", "de"), (None, "abcdefghijk", "unknown"), (None, None, "unknown"),
    (None, "\t fr ", "fr"), ("", "", "unknown"),
]


def test_best_language(spark):
    df = spark.createDataFrame([(d, c) for d, c, _ in LANGS], "d string, c string")
    got = [r[0] for r in df.select(best_language("d", "c")).collect()]
    assert got == [w for _, _, w in LANGS]
    raw = spark.createDataFrame([("",), ("abcdefghijk",), ("fr-FR",)], "v string")
    assert [r[0] for r in raw.select(normalize_language("v")).collect()] == [None, None, "fr"]


DICT_LINES = ["solar,Solar,topic", "# comment", "", " WIND , Wind", "no-comma", ",NoKeyword", "ex.com,Example,US"]


@pytest.mark.parametrize("bom", [False, True])
def test_dictionary_loading(spark, bom):
    lines = list(DICT_LINES)
    if bom:
        lines[0] = "\ufeff" + lines[0]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    got = [tuple(r) for r in read_dictionary(df).orderBy("priority").collect()]
    assert got == [(0, "solar", "Solar"), (1, "wind", "Wind"), (2, "ex.com", "Example")]


def test_labels_follow_dictionary_order(spark):
    entries = [("solar", "Solar"), ("wind", "Wind"), ("ex.com", "Example")]
    pages = [
        ("http://a.fr/solar", "Wind farms", "Solar", "Solar"),
        ("http://a.fr/", "Wind and solar", "Solar", None),
        ("http://a.fr/", "Windows", "Wind", None),
        ("http://apex.com/", "", "Example", "Example"),
        ("http://a.fr/so", "lar", None, None),
    ]
    df = spark.createDataFrame([(i, u, t) for i, (u, t, _, _) in enumerate(pages)], "i int, uri string, title string")
    both = {r["i"]: r["label"] for r in L.label_pages(df, entries).collect()}
    urls = {r["i"]: r["label"] for r in L.label_urls(df, entries).collect()}
    for i, (_, _, by_both, by_uri) in enumerate(pages):
        assert both.get(i) == by_both
        assert urls.get(i) == by_uri


def test_large_dictionary_has_the_same_plan_as_a_small_one(spark):
    many = [(f"kw{i:04d}", f"L{i}") for i in range(5000)] + [("solar", "Solar")]
    df = spark.createDataFrame([(0, "http://x/kw0003", "solar kw0600"), (1, "http://x/", "nothing"), (2, "http://x/", None)],
                               "i int, uri string, title string")
    assert {r["i"]: r["label"] for r in L.label_pages(df, many).collect()} == {0: "L3"}
    names = [[n.nodeName() for n in (plan, plan.children().head())] for plan in
             (L.label_pages(df, e)._jdf.queryExecution().executedPlan() for e in (many, many[-1:]))]
    assert names[0] == names[1]


def test_detail_lines(spark):
    # Invented detail lines of a label run.
    lines = ["A\tfr\ten\t3", "A\tfr\ten", "B\tde\tde\tx", "C\tuk\ten\t5\textra", "", "A\tfr\tfr\t9223372036854775807"]
    df = spark.createDataFrame([("p", i, l) for i, l in enumerate(lines)], "part_file string, line_no int, line string")
    got = sorted(tuple(r)[2:] for r in read_detail_tsv(df).collect())
    assert got == [("A", "fr", "en", 3), ("A", "fr", "fr", 9223372036854775807), ("C", "uk", "en", 5)]


def test_sampling_equals_slicing(spark):
    df = spark.range(0, 40).withColumnRenamed("id", "file_idx").repartition(7)
    for first, last, step in [(3, 11, 4), (0, 40, 1), (5, 6, 3), (7, 40, 9), (0, 0, 1)]:
        got = sorted(r[0] for r in sample_positions(df, first, last, step).collect())
        assert got == list(range(40))[first:last:step]
    ten = spark.range(0, 10).withColumnRenamed("id", "file_idx")
    got = sorted((r["file_idx"], r["batch_id"]) for r in assign_batches(ten, 5, 3).collect())
    assert got == [(0, "0_5"), (3, "0_5"), (5, "5_10"), (8, "5_10")]
    with pytest.raises(ValueError):
        sample_positions(df, 0, 10, 0)


def test_rank_within_is_dense_under_any_partitioning(spark):
    rows = [("a", n) for n in range(0, 20000, 3)] + [("b", n) for n in (5, 1, 99999)]
    df = spark.createDataFrame(rows, "g string, n long").repartition(5)
    got = rank_within(df, ["g"], "n", "pos", block_size=64).collect()
    by = {}
    for r in got:
        by.setdefault(r["g"], []).append((r["n"], r["pos"]))
    for g, pairs in by.items():
        pairs.sort()
        assert [p for _, p in pairs] == list(range(len(pairs)))


def test_join_multiplies_repeats_and_drops_null_keys(spark):
    m = spark.createDataFrame([(k, 1) for k in ["a", "b", "c", None]], "refers_to string, solar int").withColumn(
        "warc_id", F.lit("m"))
    w = spark.createDataFrame([(k, "t", "u", "h", "p", "w") for k in ["a", "b", "b", "d", None]],
                              "refers_to string, title string, uri string, host string, path string, warc_id string")
    got = Counter(r["refers_to"] for r in join_pages(m, w).collect())
    assert got == Counter({"a": 1, "b": 2})


def test_page_join_gathers_no_rows_in_the_driver(spark):
    m = spark.createDataFrame([(str(i), 1, "m") for i in range(100)], "refers_to string, solar int, warc_id string")
    w = spark.createDataFrame([(str(i), "t", "u", "h", "p", "w") for i in range(100)], "refers_to string, title string, uri string, host string, path string, warc_id string")
    joined = join_pages(m, w)
    assert len(joined.collect()) == 100
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_final_table_reports(spark):
    final = spark.createDataFrame([], "month int, host string, solar int, wind int")
    assert {r["pages"] for r in R.target_totals(final, ["solar", "wind"]).collect()} == {0}
    assert R.pages_by_month(final, ["solar", "wind"]).count() == 24
    assert R.pages_by_suffix(final, ["solar", "wind"]).count() == 20
    assert R.pages_by_active_month(final, ["solar"]).count() == 0
    assert R.pages_by_active_suffix(final, ["solar"]).count() == 0
    assert R.top_hosts(final, "solar").count() == 0
    shares = R.target_shares(final, ["solar"]).collect()
    assert shares[0]["share"] == 0.0
    with pytest.raises(ValueError):
        R.top_hosts(final, "nope")
