"""Tables kept up range by range, against full ingests and plain loops."""

from collections import Counter

import brute
import pytest
from pyspark.sql import functions as F

from crawltally.plans import common as C
from crawltally.plans import ingest as I
from crawltally.plans import ranges as RG
from crawltally.plans import studies as ST
from crawltally.sinks import ledger as LG
from crawltally.sinks.tables import read_batches, replace_ranges
from crawltally.sources.tables import Sample


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def wat_of(path):
    return path.replace("/wet/", "/wat/").replace(".warc.wet.gz", ".warc.wat.gz")


def test_stored_ranges_hold_every_listed_record(spark, odd):
    first = {}
    for i, path in enumerate(brute.wet_positions(odd)):
        first.setdefault(path, f"{i // 10 * 10}_{i // 10 * 10 + 10}")
    want = {}
    for kind, paths in (("wet", first), ("wat", {wat_of(p): b for p, b in first.items()})):
        for (path, _), r in brute.distinct_records(odd, f"{kind}_records").items():
            if path in paths:
                files, sizes = want.setdefault((paths[path], kind), (set(), []))
                files.add(path)
                sizes.append(len(brute.payload_bytes(r["payload"])))
    got = {(r.batch_id, r.kind): tuple(r)[2:] for r in RG.store_records_by_range(spark, odd).collect()}
    assert got == {k: (len(files), len(sizes), sum(sizes)) for k, (files, sizes) in want.items()} and want


def test_ingest_of_one_range_opens_its_files_only(spark, sf001, tmp_path):
    s, sample, topics = C.study(spark, sf001), Sample(width=5), {"solar": ["solar"]}
    stored = RG.store_records(s, str(tmp_path / "records"), 5)
    one = spark.createDataFrame([("5_10",)], "batch_id string")
    paths = I.sampled_paths(s, sample, one)
    records = stored.of_ranges(paths, sample).wet_records
    opened = {r[0] for r in records.select(F.input_file_name()).distinct().collect()}
    assert opened and all("batch_id=5_10/" in f for f in opened)
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "= 5_10" in plan
    assert stored.of_ranges(paths, Sample(width=7)).ranges is None  # other ranges than the store's: nothing is left out
    again = RG.store_records(s, str(tmp_path / "records"), 5, one)  # a rerun replaces the range
    for ranges in (None, one):
        for kind, ingest in (("wet", lambda *a, **k: I.ingest_mentions(*a, topics, sample, **k)), ("wat", lambda *a, **k: I.ingest_metadata(*a, sample, **k))):
            tables = [ingest(spark, source, f"{tmp_path}/{kind}-{name}-{ranges is None}", ranges=ranges) for name, source in (("plain", s), ("stored", again))]
            assert rows_of(read_batches(spark, tables[0].table)) == rows_of(read_batches(spark, tables[1].table)) != Counter()
            assert rows_of(read_batches(spark, tables[0].failures)) == rows_of(read_batches(spark, tables[1].failures))


def test_a_range_is_stored_in_one_file_whatever_the_number_of_tasks(spark, tmp_path):
    rows = spark.range(0, 400, 1, 20).select(F.concat(F.lit("r"), F.col("id") % 10).alias("batch_id"), "id")
    replace_ranges(rows, str(tmp_path / "table"), [f"r{i}" for i in range(10)])
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 10
    assert rows_of(read_batches(spark, str(tmp_path / "table"))) == rows_of(rows)


def test_rounds_go_on_with_the_ranges_that_are_left(spark, sf001, tmp_path, monkeypatch):
    sample, topics, out = Sample(width=5), {"solar": ["solar"]}, str(tmp_path / "rounds")
    s = RG.store_records(C.study(spark, sf001), str(tmp_path / "records"), 5, kinds=("wet",))
    whole = I.ingest_mentions(spark, s, str(tmp_path / "whole"), topics, sample)
    store, stopped = I._store_mentions, []

    def stop_once(source, out, topics, paths, params):
        name = paths.first()["batch_id"]
        if name == "5_10" and not stopped:
            stopped.append(name)
            raise RuntimeError("stopped")
        return store(source, out, topics, paths, params)

    monkeypatch.setattr(I, "_store_mentions", stop_once)
    with pytest.raises(RuntimeError, match="stopped"):
        I.ingest_rounds(spark, s, out, topics, sample)
    assert "5_10" not in {r.batch_id for r in LG.read_ledger(spark, f"{out}/ledger").collect()}
    assert I.ingest_rounds(spark, s, out, topics, sample) >= 1
    assert I.ingest_rounds(spark, s, out, topics, sample) == 0
    for part in ("table", "ledger"):
        assert rows_of(read_batches(spark, f"{out}/{part}")) == rows_of(read_batches(spark, f"{tmp_path}/whole/{part}")) != Counter()
    assert len(whole.ranges) == LG.read_ledger(spark, f"{out}/ledger").count()


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_metadata_of_mentioned_pages_only(spark, request, size):
    root = request.getfixturevalue(size)
    mentioned = {(r.batch_id, r.refers_to) for r in ST.ingest_mentions(spark, root).collect()} - {(None, None)}
    want = Counter({tuple(r): 1 for r in ST.ingest_metadata(spark, root).collect() if r.refers_to is not None and (r.batch_id, r.refers_to) in mentioned})
    assert rows_of(RG.ingest_metadata_mentioned_only(spark, root)) == want and want


def test_failures_of_mentioned_metadata_equal_those_of_all(spark, sf001, tmp_path):
    s, sample = C.study(spark, sf001), Sample()
    plain = I.ingest_metadata(spark, s, str(tmp_path / "all"), sample)
    nothing = spark.createDataFrame([], "batch_id string, refers_to string")
    done = RG.ingest_mentioned_metadata(spark, s, nothing, str(tmp_path / "none"), sample)
    assert read_batches(spark, done.table).count() == 0
    assert rows_of(read_batches(spark, done.failures)) == rows_of(read_batches(spark, plain.failures))
    ledgers = [{r.batch_id: r.scanned for r in LG.read_ledger(spark, t.ledger).collect()} for t in (plain, done)]
    assert ledgers[0] == ledgers[1]


@pytest.mark.parametrize("size", ["sf001", "odd"])
def test_added_topic_gives_the_tables_of_a_full_ingest(spark, request, tmp_path, size):
    """The run is stopped after each range and started again."""
    root = request.getfixturevalue(size)
    s, sample = C.study(spark, root), Sample(width=10)
    topics = C.topics_of(s)
    added = list(topics)[1]
    before = {t: a for t, a in topics.items() if t != added}
    old = I.ingest_mentions(spark, s, str(tmp_path / "mentions"), before, sample)
    metadata = I.ingest_metadata(spark, s, str(tmp_path / "metadata"), sample)
    final = str(tmp_path / "final")
    I.build_final_table(spark, old.table, metadata.table, final)
    tables = {"mentions": str(tmp_path / "mentions"), "metadata": metadata.table, "final": final}
    left = [RG.add_topic(spark, s, added, topics, tables, sample, most=1)]
    while left[-1]:
        left.append(RG.add_topic(spark, s, added, topics, tables, sample, most=1))
    assert left == list(range(len(old.ranges)))[::-1]
    full = I.ingest_mentions(spark, s, str(tmp_path / "full"), topics, sample)
    columns = [*I.MENTION_COLS, *topics]
    assert rows_of(read_batches(spark, old.table).select(columns)) == rows_of(read_batches(spark, full.table).select(columns))
    assert rows_of(LG.read_ledger(spark, old.ledger)) == rows_of(LG.read_ledger(spark, full.ledger))
    want = ST.build_final_table(spark, root)
    assert rows_of(read_batches(spark, final).select(want.columns)) == rows_of(want)
    with pytest.raises(ValueError, match="was not ingested"):
        RG.add_topic(spark, s, "other", {**topics, "other": ["x"]} | {"more": ["y"]}, tables, sample)
