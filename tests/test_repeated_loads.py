"""The daily order load and the payment replay change nothing when they run
again, and a load split over several runs ends like a single one."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from millrace.plans.daily_load import DailyOrderLoad
from millrace.session import fresh_dir
from millrace.sources.tables import read_table
from millrace.streaming import payments


def _sorted(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def test_daily_load_in_parts_and_again(spark, odd):
    manifest, lines = read_table(spark, odd, "landed_files"), read_table(spark, odd, "file_lines")
    whole = DailyOrderLoad(spark, fresh_dir(spark, "daily_whole"))
    assert whole.run(manifest, lines) > 2
    parts = DailyOrderLoad(spark, fresh_dir(spark, "daily_parts"))
    first_days = manifest.filter(F.col("file_name") < "orders_2024_12_01")
    assert parts.run(first_days, lines) > 0
    assert parts.run(manifest, lines) > 0
    for table in ("log", "orders", "rejects"):
        assert _sorted(getattr(parts, table)()) == _sorted(getattr(whole, table)())
    assert parts.run(manifest, lines) == 0
    assert _sorted(parts.log()) == _sorted(whole.log())
    inserted = whole.log().agg(F.sum("inserted_orders")).first()[0]
    assert whole.orders().count() == whole.orders().select("id").distinct().count() == inserted


def _message(offset, txn, amount, **other):
    """A payment message made up for the test."""
    body = {"txn_id": txn, "amount": amount, "currency": "INR", "status": "SUCCESS", "timestamp": "2024-12-01 10:00:00"}
    return offset, 0, dt.datetime(2024, 12, 1, 10), json.dumps(body | other)


def test_replay_loads_each_repairable_transaction_once(spark):
    messages = [_message(1, "a", 5), _message(2, "a", "5.00"), _message(3, "b", "12.5"), _message(4, "b", "13"),
                _message(5, "c", "1e3"), _message(6, "d", "7", timestamp="yesterday"), _message(7, "e", "-99999999.99"),
                _message(8, "f", "123456789"), _message(9, "g", "8\n"), _message(10, "h", None)]
    events = spark.createDataFrame(messages, "event_offset long, partition_id int, received_at timestamp_ntz, payload string")
    job = payments.PaymentIngest(spark, fresh_dir(spark, "payments_replay"))
    job.ingest_batch(events, 0)
    before = _sorted(job.typed())
    report = {r.event_offset: tuple(r)[1:] for r in job.replay_quarantine().collect()}
    number = decimal.Decimal
    assert report == {
        2: ("duplicate", "a", number("5.00")), 3: ("loaded", "b", number("12.50")), 4: ("duplicate", "b", number("13.00")),
        7: ("loaded", "e", number("-99999999.99")), **{n: ("unrepairable", None, None) for n in (5, 6, 8, 9, 10)}}
    after = _sorted(job.typed())
    assert len(after) == len(before) + 2 and set(before) < set(after)
    assert {r.event_offset: tuple(r)[1:] for r in job.replay_quarantine().collect()} == report
    assert _sorted(job.typed()) == after


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_replay_outcomes_agree_with_plain_python(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    job = payments.PaymentIngest(spark, fresh_dir(spark, "payments_outcomes"))
    job.run_ingest(payments.payment_event_stream(spark, root))
    known = {r[0] for r in job.typed().select("txn_id").collect()}
    expected = {}
    for offset, payload in sorted(map(tuple, job.rejected().select("event_offset", "payload").collect())):
        try:
            body = json.loads(payload)
        except ValueError:
            body = {}
        amount = body.get("amount")
        good = isinstance(amount, str) and re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", amount) and body.get("txn_id")
        expected[offset] = "unrepairable" if not good else "duplicate" if body["txn_id"] in known else "loaded"
        known |= {body["txn_id"]} if good else set()
    assert {r.event_offset: r.outcome for r in job.replay_quarantine().collect()} == expected
    assert "loaded" in expected.values()
