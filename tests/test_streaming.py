"""Streams over made-up arrival files equal the batch reports, across a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators import cohorts, network, pairs
from paylens.streaming import feed
from paylens.streaming import payments as streams
from paylens.streaming.keyed_table import KeyedTable
from tests.compare import assert_same_rows, spark_rows
from tests.fixture import RAW, companies, payments


def _arrivals():
    # The fixture rows in a scrambled arrival order, with one row repeated and a late
    # row that moves buyer A into an earlier cohort arriving last.
    late = ("t00", 1, 24, "5", "2022-12-31 23:59:59", None, 0, 0, 0)
    order = [RAW[9], RAW[3], RAW[0], RAW[12], RAW[3]] + RAW[4:9] + RAW[1:3] + RAW[10:12] + RAW[13:] + [late]
    return [order[:5], order[5:10], order[10:]], RAW + [late, RAW[3]]


def _run(spark, spec):
    run = tempfile.mkdtemp(prefix="paylens-stream-")
    landing, table, checkpoint = (os.path.join(run, x) for x in ("landing", "table", "checkpoint"))
    chunks, everything = _arrivals()
    payments(spark, chunks[0]).write.parquet(landing)
    streams.keep_current(spark, spec, landing, table, checkpoint)
    for chunk in chunks[1:]:
        payments(spark, chunk).write.mode("append").parquet(landing)
    log = streams.keep_current(spark, spec, landing, table, checkpoint)
    return log.current(spark), payments(spark, everything)


def test_first_transactions_stream(spark):
    current, batch = _run(spark, streams.FIRST_TIMES)
    assert_same_rows(spark_rows(streams.first_transactions(current)), spark_rows(cohorts.first_transactions(batch)))


def test_cohort_stream_moves_late_buyer(spark):
    current, batch = _run(spark, streams.BUYER_MONTHS)
    assert_same_rows(spark_rows(streams.cohort_metrics(current)), spark_rows(cohorts.cohort_metrics(batch)))


def test_pair_streams(spark):
    current, batch = _run(spark, streams.PAIR_TIMES)
    assert_same_rows(spark_rows(streams.pair_profile(current)), spark_rows(pairs.pair_profile(batch)))
    current, batch = _run(spark, streams.PAIR_FLAGS)
    users = companies(spark)
    assert_same_rows(
        spark_rows(streams.pair_relationships(current, users)), spark_rows(network.pair_relationships(batch, users))
    )
    assert_same_rows(spark_rows(streams.user_connections(current)), spark_rows(network.user_connections(batch)))


def _folders(*names):
    run = tempfile.mkdtemp(prefix="paylens-stream-")
    return [os.path.join(run, name) for name in names]


def _batches(checkpoint):
    return [name for name in os.listdir(f"{checkpoint}/commits") if not name.startswith(".")]


def test_waiting_payment_files_form_one_batch(spark):
    landing, table, checkpoint = _folders("landing", "table", "checkpoint")
    payments(spark).repartition(5).write.parquet(landing)
    assert len(spark.read.parquet(landing).inputFiles()) == 5
    streams.keep_current(spark, streams.FIRST_TIMES, landing, table, checkpoint)
    assert _batches(checkpoint) == ["0"]


def test_payment_state_is_kept_on_disk(spark):
    landing, table, checkpoint = _folders("landing", "table", "checkpoint")
    payments(spark).write.parquet(landing)
    before = spark.conf.get(streams.STATE_STORE_KEY, None)
    streams.keep_current(spark, streams.PAIR_FLAGS, landing, table, checkpoint)
    with open(f"{checkpoint}/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get(streams.STATE_STORE_KEY, None) == before


def test_state_keys_are_not_counted(spark):
    before = spark.conf.get(streams.COUNT_KEYS_KEY, None)
    with streams._state_on_disk(spark):
        assert spark.conf.get(streams.COUNT_KEYS_KEY) == "false"
    assert spark.conf.get(streams.COUNT_KEYS_KEY, None) == before
    spark.conf.set(streams.COUNT_KEYS_KEY, "true")  # a session's own choice stays
    try:
        with streams._state_on_disk(spark):
            assert spark.conf.get(streams.COUNT_KEYS_KEY) == "true"
        assert spark.conf.get(streams.COUNT_KEYS_KEY) == "true"
    finally:
        spark.conf.unset(streams.COUNT_KEYS_KEY)


def test_waiting_export_files_form_one_batch(spark):
    landing, rows, quarantine, checkpoint = _folders("landing", "rows", "quarantine", "checkpoint")
    # Made-up export files, each with a header of its own and one line that does not parse.
    for i, header in enumerate(["dpt_id,buyer_id", "buyer_id,dpt_id", "dpt_id,buyer_id,note"]):
        line = {"dpt_id": f"p{i}", "buyer_id": str(i), "note": "x"}
        lines = [header, ",".join(line[name] for name in header.split(",")), "a,b,c,d"]
        file = spark.createDataFrame([(f"f{i}", n, text) for n, text in enumerate(lines, 1)], feed.FEED)
        file.coalesce(1).write.mode("append").parquet(landing)
    feed.ingest_landed_files(spark, landing, rows, quarantine, checkpoint)
    assert _batches(checkpoint) == ["0"]
    stored = feed.stored_lines(spark, rows, ["source_file", "line_number", "dpt_id", "buyer_id"])
    assert sorted(spark_rows(stored)) == [(f"f{i}", 2, f"p{i}", i) for i in range(3)]
    assert sorted(spark_rows(feed.stored_lines(spark, quarantine, feed.LINE_KEY))) == [(f"f{i}", 3) for i in range(3)]


def test_payment_aggregates_need_no_state_store(spark):
    landing, table, checkpoint = _folders("landing", "table", "checkpoint")
    payments(spark).write.parquet(landing)
    for spec in (streams.FIRST_TIMES, streams.PAIR_TIMES, streams.PAIR_FLAGS, streams.BUYER_MONTHS):
        streams.keep_current(spark, spec, landing, f"{table}-{spec.name}", f"{checkpoint}-{spec.name}")
        assert not os.path.exists(f"{checkpoint}-{spec.name}/state")


def keyed_table():
    path = os.path.join(tempfile.mkdtemp(prefix="paylens-table-"), "t")
    return KeyedTable(path, ["k"], T.StructType.fromDDL("v int, k int, w string"), buckets=4)


def changes(spark, *rows):
    return spark.createDataFrame([(v, k, str(v)) for k, v in rows], "v int, k int, w string")


def values(spark, table):
    return {r.k: r.v for r in table.current(spark).collect()}


def test_updates_replace_rows_in_place(spark):
    table, expected = keyed_table(), {}
    assert values(spark, table) == {}
    for batch in [{1: 1, 2: 1, None: 1}, {2: 2, 3: 2}, {}, {None: 3, 4: 3}]:
        for _ in range(2):  # each one is applied again, as after a failure
            table.update(changes(spark, *batch.items()))
        expected |= batch
        assert values(spark, table) == expected and table.current(spark).count() == len(expected)
        assert len(table.current(spark).inputFiles()) <= table.buckets


def test_update_rewrites_only_its_buckets(spark):
    table = keyed_table()
    table.update(changes(spark, *[(k, 0) for k in range(40)]))
    before = set(table.current(spark).inputFiles())
    table.update(changes(spark, (7, 1)))
    after = set(table.current(spark).inputFiles())
    assert len(before) == len(after) == 4 and len(before & after) == 3


def test_update_deals_rows_once(spark, capfd, monkeypatch):
    table = keyed_table()
    table.update(changes(spark, *[(k, 0) for k in range(40)]))
    plans = []
    writer = type(spark.range(1).write)
    parquet = writer.parquet

    def noted(self, path, *args, **kwargs):
        if "/rows/" in path:
            self._df.explain()
            plans.append(capfd.readouterr().out)
        return parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", noted)
    table.update(changes(spark, (7, 1), (8, 1)))
    assert len(plans) == 1 and plans[0].count("Exchange hashpartitioning") == 1
    assert values(spark, table) == {k: int(k in (7, 8)) for k in range(40)}


def test_unfinished_update_is_not_read(spark, monkeypatch):
    table = keyed_table()
    table.update(changes(spark, (1, 1)))

    def stops(*args, **kwargs):
        raise RuntimeError("stopped before the manifest")

    rows = changes(spark, (1, 2), (2, 2))
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(type(spark), "createDataFrame", stops)
        table.update(rows)
    assert values(spark, table) == {1: 1}
    table.update(rows)
    assert values(spark, table) == {1: 2, 2: 2}


def test_added_batches_count_once(spark):
    table, merge = keyed_table(), {"v": F.sum, "w": F.max}
    expected = {}
    for number, batch in enumerate([{1: 1, 2: 1, None: 1}, {2: 2, 3: 2}, {}, {None: 3, 4: 3}]):
        for _ in range(2):  # each one comes again, as after a failure
            table.add(changes(spark, *batch.items()), merge, number)
        expected = {k: expected.get(k, 0) + batch.get(k, 0) for k in expected | batch}
        assert values(spark, table) == expected and table.current(spark).count() == len(expected)
    table.add(changes(spark), merge, 0)  # a new checkpoint reads everything again
    assert values(spark, table) == {}
    table.add(changes(spark, (1, 5)), merge, 1)
    assert values(spark, table) == {1: 5}


def test_batches_need_the_table_of_those_before(spark):
    table = keyed_table()
    with pytest.raises(ValueError, match="new checkpoint"):
        table.add(changes(spark, (1, 1)), {"v": F.sum, "w": F.max}, 3)
    assert values(spark, table) == {}
