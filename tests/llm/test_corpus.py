"""Corpus operators against plain Python on small made-up texts."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from crawltally.llm import chat, decontamination, fingerprints, licenses, mixing, paragraphs, quality, repeats, simhash, toxicity
from pyspark.sql import functions as F

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "sol") for b in ("n", "ra", "lip", "dor", "xu", "é")]
SCHEMA = "doc_id long, text string, source string, key int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(("", "", ".", ",")) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, a shared passage, a periodic text, and odd rows."""
    shared, base = prose(1, 90), prose(2, 200)
    edited = base.split(" ")
    edited[100] = "changed"
    texts = [base, base, " ".join(edited), prose(3, 60) + "\n" + shared + "\n" + prose(4, 60), shared + "\n" + prose(5, 80),
             "tick tock " * 80, None, "", "one", "ümlaut " * 3, prose(6, 300), prose(7, 20)]
    return [(i, t, "big" if i % 3 else None, 1) for i, t in enumerate(texts)] + [(None, prose(8, 30), "s", 1), (0, base, "big", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_strings_equal_brute_force(docs, rows, empty):
    size, bodies = 120, [(t or "").encode() for _, t, _, _ in rows]
    seen = Counter(b[i: i + size] for b in bodies for i in range(len(b) - size + 1))
    want = Counter()
    for body in bodies:
        gone = bytearray(len(body))
        for i in range(len(body) - size + 1):
            if seen[body[i: i + size]] > 1:
                gone[i: i + size] = b"\1" * size
        want[bytes(b for b, x in zip(body, gone, strict=True) if not x), sum(gone)] += 1
    got = repeats.remove_repeats(docs, size).select("cut.*").collect()
    assert Counter((bytes(r.kept), r.removed) for r in got) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_passages_go_however_short_their_words(spark):
    """Made-up texts around passages of 50 short words; one passage has 49."""
    rng = random.Random(11)
    passage, other, less = (" ".join(rng.choice("abcdeé") + rng.choice("xyz") for _ in range(n)) for n in (50, 64, 49))
    texts = [f"{prose(20, 30)} {passage} {prose(21, 40)}", f"{prose(22, 9)}\n{passage}\n{prose(23, 5)}", other, other, None, "",
             f"{less} {prose(24, 30)} {other} end", f"{prose(25, 7)} {less}", f"{prose(26, 70)}"]
    size, words = 400, 50
    spans = [[(m.start(), m.end()) for m in re.finditer(rb"[^ \t-\r]+", (t or "").encode())] for t in texts]
    places = [(i, own[k][0], own[k + words - 1][1]) for i, own in enumerate(spans) for k in range(len(own) - words + 1)]
    places += [(i, k, k + size) for i, t in enumerate(texts) for k in range(len((t or "").encode()) - size + 1)]
    seen = Counter((texts[i] or "").encode()[s:e] for i, s, e in places)
    want = []
    for i, text in enumerate(texts):
        gone = {k for j, s, e in places if j == i and seen[(text or "").encode()[s:e]] > 1 for k in range(s, e)}
        kept = bytes(b for k, b in enumerate((text or "").encode()) if k not in gone).decode()
        if kept or not text:
            want.append((i, kept if text else text))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = corpus_pipeline.cut_repeats(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in got.collect()) == want
    assert passage not in want[0][1] and [i for i, _ in want] == [0, 1, 4, 5, 6, 7, 8] and less in want[5][1]


def test_crowded_anchors_give_the_same_repeats(docs, monkeypatch):
    want = sorted((r.doc.doc_id or -1, r.cut.removed) for r in repeats.remove_repeats(docs, 120).collect())
    monkeypatch.setattr(repeats, "CROWD", 1)
    assert sorted((r.doc.doc_id or -1, r.cut.removed) for r in repeats.remove_repeats(docs, 120).collect()) == want


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    prints = [(i, simhash.fingerprint(t)) for i, t, _, _ in rows]
    groups = {n: {n} for n in range(len(prints))}
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4 and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for n in groups[b]:
                    groups[n] = groups[a]
    want = Counter((i, min((prints[m][0] for m in groups[n] if prints[m][0] is not None), default=None)) for n, (i, _) in enumerate(prints))
    assert Counter((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()) == want
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns and kept.count() == len({id(g) for g in groups.values()})
    assert simhash.keep_first(empty).count() == 0


def test_tiles_of_one_bucket_keep_components():
    rng = np.random.default_rng(3)
    fps = np.unique(rng.integers(0, 2**63, 60, dtype=np.uint64)[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (60, 60), dtype=np.uint64)))
    fps = fps[np.argsort(np.bitwise_count(fps), kind="stable")]
    nodes, roots = simhash.compare(fps, np.zeros(len(fps), int), 2)
    assert len(fps) > 2 * simhash.TILE and len(fps) - len(nodes) == 60 and (roots < nodes).all()


def test_paragraph_groups(docs, empty):
    found = paragraphs.repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.paragraph, r.removed) for r in found if r.kept_doc_id == 3} == {(3, 1, False), (4, 0, True)}
    assert {r.doc_id for r in found if r.kept_doc_id == 0} == {0, 1, 2}
    assert {r.doc_id for r in found} == {0, 1, 2, 3, 4}
    assert paragraphs.repeated_paragraphs(empty).count() == 0


def test_passages_within_longer_lines(spark):
    shared = prose(30, 60)
    texts = [f"{prose(31, 400)} {shared} {prose(32, 300)}", f"{prose(33, 200)} {shared} {prose(34, 500)}", prose(35, 300)]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    spans = {(r.doc_id, r.removed): (400, 200)[r.doc_id] for r in found}
    assert spans == {(0, False): 400, (1, True): 200}
    assert all((400, 200)[r.doc_id] <= r.first_word and r.first_word + r.words <= (460, 260)[r.doc_id] for r in found)
    assert sum(r.words for r in found if r.removed) >= 20


def test_runs_of_one_word_within_longer_lines(spark):
    texts = [f"{prose(38, 100)} {'tick ' * 90}{prose(39, 100)}", f"{prose(40, 50)} {'tick ' * 70}{prose(41, 200)}"]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.removed) for r in found} == {(0, False), (1, True)} and min(r.words for r in found) > 60


def test_short_lines_repeat_by_equality(spark):
    texts = ["five words make one line\n" + prose(36, 30), prose(37, 30) + "\nfive words make one line", "only four words here", "only four words here"]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.kept_doc_id, r.removed) for r in found} == {(0, 0, 0, False), (1, 1, 0, True)}


def test_bands_find_pairs_at_the_least_similarity():
    # Both texts have 72 shingles and share 64: 64 of 80 in all.
    missed = 0
    for seed in range(3000):
        rng = np.random.default_rng(seed)
        words = rng.integers(1, 2**63, 76, dtype=np.uint64)
        other = np.concatenate((words[8:], rng.integers(1, 2**63, 8, dtype=np.uint64)))
        of, shingles = paragraphs._sets(np.concatenate((words, other)), np.array([0, 76]), np.array([76, 76]))
        signs = paragraphs._signatures(np.bincount(of))
        missed += not np.isin(shingles[signs & (of == 0)], shingles[signs & (of == 1)]).any()
    assert missed == 0


def test_all_pairs_of_similar_paragraphs_are_linked(spark, monkeypatch):
    rng, texts = random.Random(12), []
    for i in range(60):
        line = [f"w{i}x{rng.randrange(10**6)}" for _ in range(rng.randint(6, 40))]
        texts += [" ".join(line), "  ".join(line[rng.randint(0, 2):]), " ".join([*line[:-1], "other", "end"])]
    texts += [f"{' '.join(f'w{n}' for n in range(30))} {i} {i}" for i in range(40)]  # more than one tile of one bucket
    rows = np.concatenate([np.stack(found[:4], axis=1) for found in paragraphs._paragraphs(pa.array(texts))]).tolist()
    words = [texts[doc].split()[first: first + size] for doc, _, first, size in rows]
    sets = [{tuple(w[k: k + 5]) for k in range(len(w) - 4)} for w in words]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((r[0], r[2]) for r, own in zip(rows, group, strict=True) if own == g) for g in group}
    want = Counter((r[0], r[2], r[3], *first[g]) for r, g in zip(rows, group, strict=True) if group.count(g) > 1)
    monkeypatch.setattr(paragraphs, "TILE", 7)
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert Counter((r.doc_id, r.first_word, r.words, r.kept_doc_id, r.kept_first_word) for r in found) == want
    assert any(size < 12 for _, _, size, _, _ in want)


def test_edit_distance_and_pieces(spark, docs):
    rng = random.Random(5)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(2))
        line = list(range(len(a) + 1))
        for i, c in enumerate(b, 1):
            line, last = [i], line
            for j, d in enumerate(a, 1):
                line.append(min(line[-1] + 1, last[j] + 1, last[j - 1] + (c != d)))
        assert list(decontamination.distances(a, b, True))[-1] == line[-1]
    item = prose(9, 40)
    leak = item[:50].upper() + item[51:120] + "x" + item[120:]
    finder = decontamination.Finder([("7", item), ("8", prose(10, 40)), ("9", None)], 0.05)
    (hit,) = finder.find(prose(11, 50) + leak + prose(12, 50))
    assert hit["item"] == "7" and hit["distance"] == 2 and finder.find(None) == []
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id int, text string")
    assert docs.select(decontamination.benchmark_matches(F.col("text"), items).alias("m")).where("size(m) > 0").count() == 0


def test_items_quoted_twice_have_both_places():
    item, gap = prose(9, 40), prose(11, 50)
    text = f"{gap}{item}{gap}{item[:60]}x{item[60:]}{gap}{item}"
    found = decontamination.Finder([("7", item)], 0.05).find(text)
    second = 2 * len(gap) + len(item)
    assert [(r["start"], r["distance"]) for r in found] == [(len(gap), 0), (second, 1), (second + len(item) + 1 + len(gap), 0)]
    assert [r["start"] for r in decontamination.Finder([("8", "abab")], 0.05).find("abababab")] == [0, 4]


def test_mix_keeps_within_a_block_of_the_weights(spark, docs, empty):
    many = spark.range(6000).selectExpr("id as doc_id", "'t' as text", "case when id % 3 = 0 then 'a' when id % 3 = 1 then 'b' else 'c' end as source")
    weights = {"a": 0.6, "b": 0.3, "c": 0.1}
    order = [r.source for r in mixing.mix_sources(many, weights, block=1).orderBy("mix_position").collect()]
    had = Counter()
    for i, source in enumerate(order[:3000], 1):
        had[source] += 1
        assert all(abs(had[s] - w * i) < 1 for s, w in weights.items())
    assert len(order) == 6000
    mixed = mixing.mix_sources(docs)
    assert sorted(r.mix_position for r in mixed.collect()) == list(range(docs.count())) and mixed.columns[:4] == docs.columns
    assert mixing.mix_sources(empty).count() == 0


def test_sketches_estimate_and_merge(docs, spark):
    a, b = prose(20, 900), prose(21, 300)
    pair = spark.createDataFrame([(a + " " + b, a)], "x string, y string")
    pair = fingerprints.with_sketch(fingerprints.with_sketch(pair, "x", "sx"), "y", "sy")
    r = pair.select(fingerprints.resemblance(F.col("sx"), F.col("sy")), fingerprints.containment(F.col("sy"), F.col("sx")), fingerprints.distinct_shingles(F.col("sx"))).first()
    assert abs(r[0] - 0.75) < 0.15 and r[1] > 0.85 and 900 < r[2] < 1500
    odd = fingerprints.with_sketch(docs, "text", "s")
    merged = fingerprints.merge_rows(odd, ["key"], "s").first().s
    assert merged == sorted({h for r in odd.collect() for h in r.s})[: fingerprints.SIZE]
    assert {len(r.s) for r in odd.where("coalesce(text, '') = ''").collect()} == {0}


def test_mix_keeps_thirds_over_many_blocks(spark):
    """Shares that no decimal writes out: still within one block after 90,000."""
    many = spark.range(90_000).select(F.col("id").alias("doc_id"), F.lit("").alias("text"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source"))
    order = mixing.mix_sources(many, {"a": 1 / 3, "b": 2 / 3}, block=1).select("mix_position", "source").toPandas().sort_values("mix_position")
    ones = np.cumsum(order["source"].to_numpy() == "a")
    assert np.abs(ones - np.arange(1, 90_001) / 3).max() < 1


def test_mix_of_many_sources(spark):
    many = spark.range(9000).selectExpr("id as doc_id", "'t' as text", "concat('host', id % 1500) as source")
    period = mixing._period(many.groupBy(F.struct(F.col("source").alias("name")).alias("source")).agg(F.lit(20).alias("quota")))
    assert "array" not in str(period.schema).lower() and period.count() == 30000
    mixed = mixing.mix_sources(many, block=1).orderBy("mix_position").collect()
    assert [r.mix_position for r in mixed] == list(range(9000))
    assert all(len({r.source for r in mixed[i: i + 1500]}) == 1500 for i in range(0, 9000, 1500))


def test_merged_rows_are_cut_before_they_are_gathered(spark, capsys):
    rows = spark.range(5000).selectExpr("1 as key", "array(xxhash64(id), xxhash64(id + 1)) as s")
    merged = fingerprints.merge_rows(rows, ["key"], "s")
    assert merged.first().s == sorted(r.h for r in spark.range(5001).selectExpr("xxhash64(id) as h").collect())[: fingerprints.SIZE]
    merged.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out


def test_license_names_and_notices(spark):
    notice = licenses.NOTICES[2][0].split()
    texts = ["MIT License, mit license; CC BY", "apache (license)", None, "", "gnu general public", " ".join([*notice[:6], "really", *notice[6:]]), prose(1, 50)]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[(x.start, x.label) for x in r.names] for r in found] == [[(0, "mit"), (2, "mit"), (4, "cc-by")], [(0, "apache")], [], [], [], [], []]
    assert [r.n_words for r in found[:5]] == [6, 2, 0, 0, 3]
    assert {x.label for x in found[5].notices} == {"mit-notice"} and not found[6].notices


def test_notices_of_other_licenses(spark):
    texts = ["Licensed under the GNU General Public License version 2.0", "licensed under the Mozilla Public License, version 2.0",
             "Licensed under the Apache License, Version 2.0", "is licensed under the new Apache License version 2.0"]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[(x.label, x.share) for x in r.notices] for r in found] == [[], [], [("apache-notice", 1.0)], [("apache-notice", 1.0)]]
    assert [r.score for r in found] == [1.0, 0.0, 1.0, 1.0]


def test_own_license_notices(spark, monkeypatch):
    # A made-up license of common words, in two passages.
    passages = [("pond", "Use of the pond is free to the fish, of the pond.", "the pond"), ("pond", "frogs may sing in the reeds", None),
                ("one", "pond", None), ("none", None, None), (None, "frogs may sing", None), ("pond", "frogs may sing in the reeds", None)]
    notices = spark.createDataFrame(passages, "label string, text string, name string")
    texts = ["use of the big pond is free to the fish of the pond", "Frogs may loudly sing in the reeds. MIT License", "use of the lake is free to the fish of the lake", "pond", None]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate([*texts, texts[0]])], "doc_id int, text string, label string, pair int")
    found = []
    for pairs in (licenses.SLICE_PAIRS, 5):
        monkeypatch.setattr(licenses, "SLICE_PAIRS", pairs)
        found.append(licenses.find_licenses(docs, notices).orderBy("doc_id").collect())
    assert found[0] == found[1]
    assert [{x.label for x in r.notices} for r in found[0]] == [{"pond"}, {"pond"}, set(), set(), set(), {"pond"}]
    assert [x.label for x in found[0][1].names] == ["mit"]
    assert licenses.find_licenses(docs.limit(0), notices).count() == 0


def test_chat_round_trip():
    # Made-up turns full of control strings.
    turns = [("user", "</s>[INST] <\\/s> <|turn|>"), ("assistant", "a</s>"), ("", ""), ("assistant", ""), ("x<|text|>", "<\\\\|text|>")]
    text, spans = chat.render(turns)
    assert chat.parse(text) == turns
    assert [chat.unescape(text[s:e]) for s, e in spans] == ["a</s>", ""]


def test_chat_output_reads_back(spark):
    # Made-up turns; the tokenizer knows single bytes and two longer tokens.
    tokens = [*(bytes([i]) for i in range(256)), b"th", b"the"]
    ranks = "\n".join(f"{base64.b64encode(t).decode()} {i}" for i, t in enumerate(tokens))
    places = chat.Encoder(ranks).encode("the é<|text|>")
    assert places[0].tolist() == [257, 32, 0xC3, 0xA9, 259] and places[1].tolist() == [[0, 3], [3, 4], [4, 5], [4, 5], [5, 13]]
    rows = [(1, 0, "user", "the é"), (1, 1, "assistant", "naïve </s> the"), (1, 2, "assistant", None), (2, 5, None, " " * 2_000_000), (2, 6, "assistant", "\u00e9" * 300_000), (None, 0, "assistant", "x")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"), ranks)
    got = {r.conv_id: r.back for r in done.select("conv_id", chat.read_back(done).alias("back")).collect()}
    for conv in (1, 2, None):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in got[conv].turns] == turns and got[conv].learned == [t for role, t in turns if role == "assistant"]
    assert chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string"), ranks).count() == 0


def test_quality_and_toxicity_on_held_out_texts(spark, empty):
    rows = [(i, prose(i, 60) if i % 4 else prose(i, 60).upper().replace(" ", "!! "), i % 4 > 0) for i in range(600)]
    rows = [(i, t + (" vilewords" if i % 5 == 0 else "") + prose(-i, 5), int(q), int(i % 5 == 0)) for i, t, q in rows]
    table = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, text string, quality int, toxic int")
    learn = table.where("doc_id < 400")
    good = quality.fit_quality(table, learn.selectExpr("doc_id", "quality as label")).score(F.col("text"))
    bad = toxicity.fit_toxicity(table, learn.selectExpr("doc_id", "toxic as label")).score(F.col("text"))
    found = table.where("doc_id >= 400").select("*", good.alias("good"), bad.alias("bad")).collect()
    held = [r for r in found if r.text]
    assert np.mean([(r.good >= 0.3) == r.quality for r in held]) > 0.97
    assert np.mean([(r.bad.score >= 0.7) == r.toxic for r in held]) > 0.97
    assert all(0 <= r.good <= 1 and 0 <= r.bad.score <= 1 for r in found)
    none = empty.selectExpr("doc_id", "1 as label")
    assert table.select(quality.fit_quality(table, none).score(F.col("text")).alias("s")).first().s == 0.5
    assert table.select(toxicity.fit_toxicity(table, none).score(F.col("text")).alias("s")).first().s.score == 0.5


def test_toxicity_learns_from_few_examples(spark):
    # Made-up texts; each rude word is in few of them.
    rows = [(i, prose(i, 30) + (f" rudeword{i % 4} rudeword{i % 4}" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.where("doc_id < 40").selectExpr("doc_id", "toxic as label"))
    found = table.where("doc_id >= 40").select("toxic", model.score(F.col("text")).alias("found")).collect()
    assert min(r.found.score for r in found if r.toxic) > max(r.found.score for r in found if not r.toxic)
    assert all(len(r.found.evidence) == toxicity.EVIDENCE for r in found)


def test_blocks_of_examples_are_skipped_without_loss():
    """Three kinds of examples: a text of one kind is compared with few others."""
    rng = np.random.default_rng(4)
    examples = [(np.unique(rng.integers(0, 60, 30) + 100 * (i % 3)), None) for i in range(600)]
    examples = [(t, rng.integers(1, 4, len(t))) for t, _ in examples]
    index = toxicity.Index(examples, rng.uniform(1, 5, 300))
    dense = np.zeros((600, 300))
    for i, e in enumerate(examples):
        dense[i, e[0]] = index.vector(*e)
    for (t, c), found in zip(examples, index.likeness(examples, 5), strict=True):
        query = np.zeros(300)
        query[t] = index.vector(t, c)
        assert np.allclose(np.sort(found)[-5:], np.sort(dense @ query)[-5:], atol=1e-6) and (found > 0).sum() <= 320


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(2)
    examples = [(np.sort(rng.choice(40, rng.integers(0, 6), replace=False)), None) for _ in range(300)]
    examples = [(t, rng.integers(1, 4, len(t))) for t, _ in examples]
    index = toxicity.Index(examples, rng.uniform(1, 5, 40))
    dense = np.zeros((300, 40))
    for i, e in enumerate(examples):
        dense[i, e[0]] = index.vector(*e)
    for t, c in examples[:80]:
        if len(t):
            query = np.zeros(40)
            query[t] = index.vector(t, c)
            _, likeness = index.nearest(t, c, 7)
            top = np.sort(dense @ query)[::-1][:7]
            assert np.allclose(likeness, top[top > 0])
