"""Jobs whose result SQL cannot state exactly, checked by round trips and
by partitioning the input: classification, masking, encryption and the
payment quarantine."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import governance as gov
from millrace.plans import governed, retail, upkeep
from millrace.sources.tables import read_table
from millrace.streaming import payments


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_classify_columns_tags_the_contact_columns(spark, root):
    got = {(r.table_name, r.column_name): r.semantic_type
           for r in governed.classify_columns(spark, root).collect()}
    assert got[("shoppers", "customer_id")] == "IDENTIFIER"
    assert got[("shoppers", "email")] == "EMAIL"
    assert got[("shoppers", "customer_name")] == "NAME"
    shoppers = read_table(spark, root, "shoppers").columns
    feed = read_table(spark, root, "customer_feed").columns
    assert sorted(k for k in got if k[0] == "shoppers") == sorted(("shoppers", c) for c in shoppers)
    assert sorted(k for k in got if k[0] == "customer_feed") == sorted(("customer_feed", c) for c in feed)


def test_mask_classified_hides_only_tagged_columns(spark, root):
    masked = governed.mask_classified(spark, root)
    source = read_table(spark, root, "shoppers")
    assert masked.count() == source.count()
    assert masked.filter(F.col("email").isNotNull() & (F.col("email") != gov.EMAIL_MASK)).count() == 0
    untouched = ["customer_id", "region", "signup_date", "is_active", "updated_timestamp"]
    assert masked.select(*untouched).exceptAll(source.select(*untouched)).count() == 0


def test_encrypt_columns_round_trips_with_the_key(spark, root):
    key = bytes(range(32))
    enc = governed.encrypt_columns(spark, root, key)
    source = read_table(spark, root, "shoppers").select(
        "customer_id", "customer_name", "region", "email", "phone_number")
    assert enc.join(source, ["customer_id", "email"], "left_semi").filter(
        F.col("email").isNotNull()).count() == 0
    back = gov.decrypt_columns(enc, ["email", "phone_number"], key)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_encrypt_columns_requires_a_key(spark, root):
    with pytest.raises(ValueError, match="no encryption key"):
        governed.encrypt_columns(spark, root)


def test_payment_quarantine_and_typed_events_split_the_input(spark, root):
    raw = read_table(spark, root, "payment_events")
    typed = payments.stream_payment_events(spark, root)
    bad = payments.payment_event_quarantine(spark, root)
    bad_offsets = bad.select("event_offset")
    good_raw = raw.join(bad_offsets, "event_offset", "left_anti")
    # Each typed row is one raw message, none of them quarantined.
    assert typed.join(bad_offsets, "event_offset", "left_semi").count() == 0
    assert typed.join(raw, "event_offset", "left_anti").count() == 0
    # Every good message's transaction is typed exactly once.
    good_txns = good_raw.select(F.get_json_object("payload", "$.txn_id").alias("txn_id")).distinct()
    assert typed.count() == typed.select("txn_id").distinct().count() == good_txns.count()
    assert bad.join(raw, "event_offset", "left_anti").count() == 0
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_clustered_layout_files_hold_ordered_date_ranges(spark, root):
    files = upkeep.clustered_sales_layout(spark, root, file_rows=2000).orderBy("first_sale_date").collect()
    fact_rows = retail.fact_sales(spark, root).count()
    assert sum(f.rows for f in files) == fact_rows
    assert len(files) == -(-fact_rows // 2000)
    # Range partitioning on (sale_date, item_id): one date may straddle two files,
    # but the files never interleave.
    assert all(a.last_sale_date <= b.first_sale_date for a, b in zip(files, files[1:]))
