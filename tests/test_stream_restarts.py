"""Streams survive restarts and retried micro-batches: running again over
the same work folder, or replaying a batch id, neither loses nor repeats
rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.plans.history import ORDER_SET_COLS, current_orders
from millrace.plans import ingest
from millrace.session import fresh_dir
from millrace.sources.tables import read_table
from millrace.streaming import changes as change_streams
from millrace.streaming import payments
from millrace.streaming.batches import run_available
from millrace.streaming.files import extract_manifest_stream


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_payment_ingest_restart_and_replay(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    job = payments.PaymentIngest(spark, fresh_dir(spark, "payments_restart"))
    job.run_ingest(payments.payment_event_stream(spark, root, max_files=1))
    first = _sorted(job.typed())
    # A restart over the same checkpoint finds nothing new.
    job.run_ingest(payments.payment_event_stream(spark, root, max_files=1))
    assert _sorted(job.typed()) == first
    # A micro-batch delivered again under a recorded id is skipped.
    raw = read_table(spark, root, "payment_events")
    job.ingest_batch(raw, 0)
    assert _sorted(job.typed()) == first
    assert job.typed().count() == job.typed().select("txn_id").distinct().count()


@pytest.mark.parametrize("files", [0, 1, 3])
def test_payment_totals_follow_a_table_of_any_number_of_files(spark, tmp_path, files):
    # Made-up payment messages for the test.
    text = '{"txn_id": "t%d", "amount": 5, "currency": "EUR", "status": "paid", "timestamp": "2024-03-01 08:00:00"}'
    events = spark.createDataFrame([(n, text % n) for n in range(6)], "event_offset bigint, payload string").withColumn(
        "received_at", F.lit("2024-03-01 09:00:00").cast("timestamp_ntz"))
    (events if files else events.limit(0)).repartition(files or 1).write.parquet(str(tmp_path / "payment_events.parquet"))
    found = payments.stream_payment_daily_totals(spark, str(tmp_path)).collect()
    assert [(r.txn_count, int(r.total_amount)) for r in found] == ([(6, 30)] if files else [])


@pytest.mark.parametrize("name", ["order_changes", "landed_files", "payment_events"])
def test_streams_read_tables_of_one_file_or_many(spark, data_dir, tmp_path, name):
    read = {"order_changes": change_streams.order_change_stream, "landed_files": extract_manifest_stream,
            "payment_events": payments.payment_event_stream}[name]
    whole = read_table(spark, os.path.join(data_dir, "odd"), name)
    whole.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for number, root in enumerate([os.path.join(data_dir, "odd"), str(tmp_path)]):
        seen = []
        run_available(read(spark, root, max_files=1), lambda batch, _: seen.append(batch.count()), str(tmp_path / f"_seen{number}"))
        assert sum(seen) == whole.count()


def test_change_merge_replayed_batch_keeps_state(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    start = current_orders(read_table(spark, root, "shop_orders"))
    job = change_streams.ChangeMerge(spark, fresh_dir(spark, "merge_restart"), start,
                                     ["order_id"], ORDER_SET_COLS)
    job.run(change_streams.order_change_stream(spark, root))
    state = _sorted(job.state())
    feed = read_table(spark, root, "order_changes")
    job.merge_batch(feed, 0)
    assert _sorted(job.state()) == state
    job.run(change_streams.order_change_stream(spark, root))
    assert _sorted(job.state()) == state
    assert job.state().groupBy("order_id").count().filter(F.col("count") > 1).count() == 0


def test_file_stream_loads_each_matching_file_once(spark, tmp_path):
    from millrace.streaming.files import stream_file_ingest
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "orders_1.csv").write_text("id,amount\n1,10\n2,20\n")
    (landing / "notes.csv").write_text("id,amount\n99,99\n")
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")

    def run():
        stream_file_ingest(spark, str(landing), "id int, amount int", r"/orders_[^/]*\.csv$",
                           target, checkpoint, options={"header": "true"})
        return sorted((r.id, r.amount) for r in spark.read.parquet(target).collect())

    assert run() == [(1, 10), (2, 20)]
    (landing / "orders_2.csv").write_text("id,amount\n3,30\n")
    assert run() == [(1, 10), (2, 20), (3, 30)]
    assert run() == [(1, 10), (2, 20), (3, 30)]


def _stop(*args):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("step", ["good_rows", "bad_rows"])
def test_extract_load_stopped_midway_loads_every_line_once(spark, data_dir, monkeypatch, step):
    root = os.path.join(data_dir, "odd")
    manifest, lines = read_table(spark, root, "landed_files"), read_table(spark, root, "file_lines")
    newest = ingest.ex.ready_extracts(manifest).agg(F.max("source_path")).first()[0]
    loader = ingest.ExtractLoader(spark, fresh_dir(spark, "extract_restart"))
    with monkeypatch.context() as patch:
        patch.setattr(ingest.ex, step, _stop)
        with pytest.raises(RuntimeError):
            loader.load(manifest.filter(F.col("path") != newest), lines)
    assert loader.landing().count() == 0
    # One more file is ready at the retry.
    assert loader.load(manifest, lines) > 0
    once = _sorted(loader.landing().drop("load_id"))
    assert once == _sorted(ingest.load_order_extracts(spark, root))
    assert loader.load(manifest, lines) == 0
    loader.load(manifest, lines, force=True)
    assert loader.landing().count() == 2 * len(once)


def test_payments_count_once_by_lowest_offset_after_a_stop(spark, monkeypatch):
    def messages(*rows):
        # Made-up payment messages for the test.
        text = '{"txn_id": "%s", "amount": %d, "currency": "EUR", "status": "paid", "timestamp": "2024-03-01 08:00:00"}'
        return spark.createDataFrame([(offset, text % (txn, amount)) for offset, txn, amount in rows],
                                     "event_offset bigint, payload string").withColumn(
            "received_at", F.lit("2024-03-01 09:00:00").cast("timestamp_ntz"))

    def totals():
        job.run_curation()
        return [(r.txn_count, int(r.total_amount)) for r in job.totals().collect()]

    job = payments.PaymentIngest(spark, fresh_dir(spark, "payments_stop"))
    job.ingest_batch(messages((5, "t1", 10)), 0)
    assert totals() == [(1, 10)]
    second = messages((9, "t2", 7), (3, "t1", 20), (11, "t1", 99))
    with monkeypatch.context() as patch:
        patch.setattr(job.ledger, "record", _stop)
        with pytest.raises(RuntimeError):
            job.ingest_batch(second, 1)
    assert totals() == [(1, 10)]
    job.ingest_batch(second, 1)
    assert totals() == [(2, 27)]
    job.ingest_batch(messages((8, "t2", 6), (12, "t1", 50)), 2)
    assert totals() == [(2, 26)]
    assert sorted((r.txn_id, r.event_offset) for r in job.typed().collect()) == [("t1", 3), ("t2", 8)]
