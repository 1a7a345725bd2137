"""Whitening, infilling and personal data against plain versions, on made-up rows."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawltally.llm import infill, jobs, personal_data, whitening
from pyspark.sql import functions as F

VECTORS = "vec_id long, embedding array<float>, component int, x string"


def whole(vector):
    return tuple(int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in vector)


def clustered(seed, values):
    """A symmetric matrix with the given eigenvalues."""
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [
    [9, 5, 4, 1, 0.5], [3, 3, 3, 1, 1], [1, 1 - 1e-9, 0.5, 0, 0], [0, 0, 0], [2], [1e-9, 5e8, 3], [1] * 20])
def test_leading_components_equal_a_full_decomposition(values):
    matrix = clustered(1, values)
    matrix = (matrix + matrix.T) / 2
    want = np.sort([v for v in values if v > 1e-11 * max(values)])[::-1]
    got, vectors = whitening.leading_components(matrix, 16)
    assert np.allclose(got, want[:16], rtol=1e-6, atol=1e-14 * max(values))
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-9)
    assert np.allclose(vectors @ matrix, got[:, None] * vectors, atol=1e-12 * max(values))


def test_pivots_count_eigenvalues():
    rng = np.random.default_rng(5)
    for n in (1, 2, 7, 30):
        a = rng.normal(size=(n, n))
        a = a + a.T
        for shift in (-1.0, 0.0, 0.7, 100.0):
            assert whitening.eigenvalues_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()
    swap = np.array([[0.0, 1.0], [1.0, 0.0]])  # no pivot on the diagonal
    assert whitening.eigenvalues_above(swap, 0) == 1


def test_whitening_equals_plain_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(60, 20)) * np.linspace(3, 0.2, 20)).astype(np.float32).tolist()
    odd = [None, [], [float("nan")] * 20, [None] * 20, [float("inf")] + [0.0] * 19, [1e30] * 20, [1.0, 2.0]]
    rows = [(i, v, 7, "x") for i, v in enumerate(vectors + vectors[:5] + odd)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS)).select("row.vec_id", "*").collect()
    x = np.array(sorted({whole(v) for v in vectors}), dtype=np.int64)
    n, sums = len(x), x.sum(axis=0)
    values, turned = np.linalg.eigh(np.cov(x.T, bias=True))
    assert {(r.vec_id, r.component) for r in got} == {(i, c) for i in range(65) for c in range(1, 17)}
    assert all(r.row.component == 7 and r.row.x == "x" and r.n == n and r.identity_error < 1e-9 for r in got)
    for r in got:
        own = np.array(whole(rows[r.vec_id][1]))
        assert int(r.deviation) == int(((n * own - sums) ** 2).sum())
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9
        want = (own - sums / n) @ turned[:, -r.component] / values[-r.component] ** 0.5
        assert abs(abs(r.whitened) - abs(want)) < 1e-7


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None, 1, "")], [(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0], 1, "")]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0


def test_large_deviations_are_exact():
    model = whitening.Whitening(10**9, [10**9 * 5 + 3], np.ones(1), np.eye(1), np.ones(1))
    assert model.away(np.array([[2**40]])).tolist() == [[10**9 * 2**40 - 5 * 10**9 - 3]]
    assert model.away(np.array([[7]])).tolist() == [[2 * 10**9 - 3]]


TEXTS = ["", None, "a", "short text", "with <S> inside", "ends in <", "<P", "a$1\\b\n\r c" * 9, "é😀x" * 700, "́" * 5000,
         "x" * 1024, "long " * 60_000, "twice", "twice", "<<P<S<M" * 30]


def infilled(key, text):
    """What a row becomes, by slices."""
    text = text or ""
    h = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(h[i: i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return n, form, a, b - a, s + p + m if form == "spm" else p + s + m


def test_infilling_equals_slices_and_reads_back(spark):
    rows = [(k, t, "n", 0) for k, t in enumerate(TEXTS * 6)] + [(None, "no key", "n", 0), (3, "same key", "n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    done = infill.fill_in_middle(docs).withColumn("back", infill.restore(F.col("output"), F.col("form"))).collect()
    assert len(done) == len(rows) and {r.form for r in done} == {"plain", "psm", "spm"}
    for r in done:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == infilled(r.doc.doc_id, r.doc.text)
        assert r.back == (r.doc.text or "") and r.doc.n == 0
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def plain_personal_data(text):
    """Matches of whole patterns over the whole text."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", *m.span()
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            yield "phone", *m.span()


def found_in(text):
    order = {kind: i for i, kind in enumerate(personal_data.KINDS)}
    return sorted(personal_data.personal_spans(text, personal_data._cues()), key=lambda s: (order[s[0]], s[1]))


PARTS = ["@", ".", "+", "-", " ", "a", "Zé", "4111111111111111", "1.2.3.4", "256", "0001", "mail@ex.org", "+1 (555) 010-9999", "::", "5500 0000 0000 0004", "9", "😀", "%_"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_personal_data_equals_whole_patterns(text):
    assert [s for s in found_in(text) if s[0] in ("email", "ip", "card", "phone")] == list(plain_personal_data(text))


@pytest.mark.parametrize(("text", "want"), [  # numbers and logins made up for the test
    ("pay to GB82 WEST 1234 5698 7654 32, please", [("iban", "GB82 WEST 1234 5698 7654 32")]),
    ("GB82 WEST 1234 5698 7654 33 is mistyped", []),
    ("XGB82WEST12345698765432", []),
    ("Account number: 0012-345678", [("account", "0012-345678")]),
    ("on account of 12 people", []),
    ("see ftp://ann:secret9@files/x", [("login", "ann:secret9")]),
    ("see http://files.example/a:b@c", []),
])
def test_spans_found_by_cues(text, want):
    assert [(kind, text[a:b]) for kind, a, b in found_in(text)] == want


def test_personal_data_of_a_table(spark, tmp_path):
    texts = [None, "", "nothing here", "é mail a.b@c.de, +49 170 1234567", "1" * 300_000, "4111 1111 1111 1111 " * 5000, "x@y.zz", "x@y.zz"]
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for r in jobs.find_personal_data(spark, str(tmp_path)).collect():
        want = list(plain_personal_data(texts[r.doc_id] or "")) if r.doc_id != 4 else []
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.spans == listed and r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.n_email + r.n_ip + r.n_card + r.n_phone == len(want)
    masked = docs.select(personal_data.mask_personal_data(F.col("text"), personal_data.find_personal_data(F.col("text"))).alias("m"))
    assert "é mail <EMAIL>, <PHONE>" in {r.m for r in masked.collect()}
    assert masked.where("m is null").count() == 1


def test_jobs_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    for job in (jobs.whiten_embeddings, jobs.fill_in_middles, jobs.find_personal_data):
        assert job(spark, str(tmp_path)).count() == 0
