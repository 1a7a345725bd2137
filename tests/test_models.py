"""The language model's held-out accuracy and the corpus share estimate."""

import brute
from pyspark.sql import functions as F

from crawltally.operators import language_model as LM
from crawltally.operators.metadata import cld2_first_code
from crawltally.plans import common as C
from crawltally.plans import pages as P
from crawltally.plans import studies as ST


def test_language_from_text_held_out_accuracy(spark, sf001):
    pred = P.language_from_text(spark, sf001)
    s = C.study(spark, sf001)
    codes = cld2_first_code(s.wat_records).groupBy("concurrent_to").agg(F.min("code").alias("label"))
    m = P.extract_mentions(spark, sf001).select("warc_id", "refers_to")
    assert pred.count() == m.count()
    digit = F.regexp_extract("refers_to", r"([0-9a-fA-F])>?$", 1)
    held_out = (
        m.join(pred, "warc_id").join(codes, m["refers_to"] == codes["concurrent_to"])
        .filter(F.conv(digit, 16, 10).cast("int") % 2 == 1)
        .filter(F.col("label").isNotNull())
    )
    r = held_out.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("label")).alias("ok")).first()
    assert r["n"] > 50
    assert r["ok"] / r["n"] >= 0.9


def test_words_outside_the_broadcast_model_count_too(spark):
    # Made-up pages in two languages; the third and fifth have no label, the last has no words.
    texts = spark.createDataFrame(
        [(1, "en", "the sun and the wind"), (2, "de", "die sonne und der wind wind"), (3, None, "sonne, wind!"), (4, "en", "the sea"),
         (5, None, "sea and unheard"), (6, None, "")], "record long, label string, text string")
    counts = LM.word_counts(texts)
    whole, cut = (LM.fit(texts, counts, broadcast_bytes=b) for b in (1 << 20, 400))
    assert whole.rare is None and 0 < cut.common.count() < whole.common.count() == cut.common.count() + cut.rare.count()
    want = {1: "en", 2: "de", 3: "de", 4: "en", 5: "en", 6: "en"}
    for model in (whole, cut):
        assert {r.record: r.predicted for r in LM.predict(texts.drop("label"), model).collect()} == want
    # Frequent words meet the model where the text is read: no row per word is shuffled.
    plan = LM.predict(texts.drop("label"), whole)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(record" in plan and "hashpartitioning(word" not in plan.split("BroadcastExchange")[0]


def test_corpus_estimate_is_the_sample_ratio(spark, sf001):
    rows = {r["topic"]: r for r in ST.estimate_corpus_mentions(spark, sf001, step=3).collect()}
    paths = brute.wet_positions(sf001)
    sampled = set(paths[0::3])
    mentions = [m for (path, _), m in brute.mentions(sf001).items() if path in sampled]
    for t in brute.topics(sf001):
        r = rows[t]
        assert r["listed_files"] == len(paths) and r["sampled_files"] == len(sampled)
        assert r["sampled_pages"] == len(mentions)
        hits = sum(1 for m in mentions if m[t] >= 1)
        assert r["mentioning_pages"] == hits
        assert abs(r["share"] - hits / len(mentions)) < 1e-12
        assert r["ci_low"] <= r["share"] <= r["ci_high"]
