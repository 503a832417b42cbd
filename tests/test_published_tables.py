"""Published files, erasure and point-in-time joins on small rows built here.

All names, texts and credentials-like strings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.plans import erasure, history, ingest, publish, retail
from millrace.session import fresh_dir
from millrace.sources import extracts, files
from millrace.sources.tables import read_table

ODD_TEXTS = ['say "hi", you', " outer blanks\t", "line\r\nbreak", "", None, "back\\slash", 'ends with "', "naïve   ☃", ","]
DAY = dt.date(2024, 3, 5)


def sales(spark, rows):
    """Fact rows from (sale, order, quantity, net, day, text)."""
    money = [None if r[3] is None else Decimal(r[3]) for r in rows]
    return spark.createDataFrame(
        [(s, o, "I1", None if q is None else Decimal(q), Decimal("1.50"), n, Decimal("0.00"), n, day, text, text)
         for (s, o, q, _, day, text), n in zip(rows, money)], retail.FACT_SALES_SCHEMA)


def test_json_documents_come_back_unchanged(spark):
    orders = spark.createDataFrame(
        [(f"O{n}é", text, DAY if n % 2 else None, text, Decimal("10.50") if n % 3 else None)
         for n, text in enumerate(ODD_TEXTS)],
        "order_id string, customer_id string, order_date date, order_status string, total_amount decimal(10,2)")
    fact = sales(spark, [("S2", "O1é", "2", None, DAY, None), ("S1", "O1é", None, "3.10", DAY, None), ("S3", "other", "1", "1", DAY, None)])
    documents = publish.build_order_documents(orders, fact)
    path = fresh_dir(spark, "documents-test")
    documents.write.json(path)
    back = spark.read.schema(documents.schema).json(path)
    assert sorted(back.collect(), key=str) == sorted(documents.collect(), key=str)
    lines = {r.order_id: [s.sale_id for s in r.lines] for r in back.collect()}
    assert lines.pop("O1é") == ["S1", "S2"] and set(map(tuple, lines.values())) == {()}


def test_csv_export_returns_every_text(spark):
    fact = sales(spark, [(f"S{n}", f"O{n}", "1", "2.00", DAY + dt.timedelta(days=20 * n), text) for n, text in enumerate(ODD_TEXTS)])
    path = fresh_dir(spark, "export-test")
    back = publish.export_by_month(fact, path)
    wanted = [tuple(None if v == "" else v for v in r) for r in fact.collect()]      # CSV has no empty text beside NULL
    assert sorted(map(tuple, back.drop("sale_month").collect()), key=str) == sorted(wanted, key=str)
    folders = {f.file_name for f in files.list_files(spark, path).collect()}
    assert folders and back.select("sale_month").distinct().count() == 6


def test_busy_months_are_spread_over_files_and_quiet_ones_are_not(spark):
    busy = [(f"S{n}", f"O{n * 7919 % 10007}", "1", "2.00", DAY, f"text {n * 104729 % 1299709}") for n in range(4000)]
    quiet = [(f"Q{n}", "O", "1", "2.00", DAY + dt.timedelta(days=31 * n), None) for n in range(1, 9)]
    fact, name = sales(spark, busy + quiet).repartition(8), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "40k")
    try:
        back = publish.export_by_month(fact, fresh_dir(spark, "export-test"))
    finally:
        spark.conf.set(name, before)
    found = {r.sale_month: (r.files, r.rows) for r in back.withColumn("file", F.input_file_name()).groupBy("sale_month").agg(
        F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("rows")).collect()}
    files_of_busy, rows = found.pop(DAY.replace(day=1))
    assert files_of_busy > 1 and rows == 4000 and set(found.values()) == {(1, 1)} and len(found) == 8


def test_control_list_is_kept_and_does_not_read_the_files_again(spark, odd):
    control = publish.monthly_sales_export(spark, odd)
    expected = publish.month_totals(retail.build_fact_sales(read_table(spark, odd, "order_lines"))
                                    .withColumn("sale_month", publish.month_start("sale_date")))
    assert control.inputFiles() == [] and sorted(control.collect(), key=str) == sorted(expected.collect(), key=str)


def test_lookup_takes_other_bounds_as_values(spark, sf0001):
    items = read_table(spark, sf0001, "catalog_items")
    for low, high in ((Decimal("5.00"), Decimal("50.00")), (Decimal("50.00"), Decimal("5.00"))):
        found = publish.item_sales_lookup(spark, sf0001, low, high)
        assert found.count() == items.filter((F.col("unit_price") > low) & (F.col("unit_price") < high)).count()
    with pytest.raises(Exception):
        publish.item_sales_lookup(spark, sf0001, "0) OR (1 = 1", high).collect()


def test_second_erasure_finds_nothing(spark, odd):
    target = fresh_dir(spark, "erasure-test")
    first = {r.table_name: r for r in erasure.erase_from_tables(spark, odd, target).collect()}
    assert first["shoppers"].rows_deleted > 0 and first["shop_orders"].rows_updated > 0
    assert all(r.rows_after == r.rows_before - r.rows_deleted for r in first.values())
    gone = erasure.customers_to_erase(read_table(spark, odd, "shoppers"))
    for name in first:
        left = read_table(spark, target, name)
        assert left.schema == read_table(spark, odd, name).schema
        assert left.join(gone, "customer_id", "left_semi").isEmpty()
    assert read_table(spark, target, "shoppers").join(gone, F.col("referred_by") == gone["customer_id"], "left_semi").isEmpty()
    again = erasure.erase_from_tables(spark, target, fresh_dir(spark, "erasure-test")).collect()
    assert {(r.rows_deleted, r.rows_updated) for r in again} == {(0, 0)}
    assert {r.table_name: r.rows_before for r in again} == {n: r.rows_after for n, r in first.items()}


def test_sales_meet_the_version_of_their_day(spark):
    orders = spark.createDataFrame([("O1", "C1"), ("O2", None), ("O3", "C2")], "order_id string, customer_id string")
    versions = spark.createDataFrame(
        [("C1", "a", "North", dt.datetime(2024, 3, 1)), ("C1", "b", "South", dt.datetime(2024, 3, 3, 0, 0, 1)),
         ("C1", "b", "East", dt.datetime(2024, 3, 3, 9)), ("C1", "c", "East", dt.datetime(2024, 3, 3, 9)),
         ("C2", "d", None, dt.datetime(2024, 3, 9))],
        "customer_id string, customer_name string, region string, updated_timestamp timestamp_ntz").withColumns(
        {"email": F.lit(None).cast("string"), "loyalty_score": F.lit(1)})
    days = [dt.date(2024, 2, 29), dt.date(2024, 3, 1), dt.date(2024, 3, 3), dt.date(2024, 3, 4)]
    fact = sales(spark, [(f"S{o}{d}", o, "1", "1", d, None) for o in ("O1", "O2", "O3", "O9") for d in days])
    found = history.sales_by_customer_version(fact, orders, versions).collect()
    assert {r.sale_date: r.version and r.version.region for r in found if r.customer_id == "C1"} == dict(
        zip(days, [None, "North", "North", "East"]))
    assert {r.version for r in found if r.customer_id != "C1"} == {None}
    assert sum(r.sales_count for r in found) == 16


def test_drifted_sales_complete_the_incremental_fact(spark, odd):
    drift = history.fact_sales_drift(spark, odd).select("sale_id").distinct()
    full = retail.build_fact_sales(read_table(spark, odd, "order_lines"))
    mended = (history.fact_sales_lookback_merge(spark, odd).join(drift, "sale_id", "left_anti")
              .unionByName(full.join(drift, "sale_id", "left_semi")))
    assert mended.exceptAll(full).isEmpty() and full.exceptAll(mended).isEmpty()


def test_csv_reading_skips_misquoted_lines_only(spark):
    good = ['1,C1,2024-01-01,5,Y,2024-01-01 00:00:00,"a, ""b""",web', "2,C1,,, ,,NULL,", ' 3 ,C1,x,5,Y,,"",web']
    misquoted = ['4,C1,x,5,Y,,a "b" c,web', '5,C1,x,5,Y,, "late",web', '6,C1,x,5,Y,,"open,web,a,b', '7,C1,x,5,Y,,"a"b,web']
    bad = ["8,C1,x", "9,C1,x,5,Y,,a,web,more", "x,C1,x,5,Y,,a,web", "10,C1,x,1.5,Y,,a,web"]
    lines = spark.createDataFrame([("f", n, line) for n, line in enumerate(["header", *good, *misquoted, *bad], 1)],
                                  "path string, line_no long, line string")
    taken = spark.createDataFrame([("f",)], "source_path string")
    kept = lines.filter(F.col("line").rlike(extracts.WELL_QUOTED_RE))
    assert kept.filter(F.col("line").isin(misquoted)).isEmpty() and kept.count() == 1 + len(good) + len(bad)
    by_csv = extracts.good_rows(extracts.parse_data_lines(kept, taken, extracts.csv_fields)).collect()
    by_line = extracts.good_rows(extracts.parse_data_lines(kept, taken)).collect()
    assert sorted(by_csv) == sorted(by_line) and [r.id for r in sorted(by_csv)] == [1, 2, 3]


def test_files_are_routed_by_folder_and_name(spark):
    names = {("landing", "orders_2024_01_02.csv"): "orders", ("landing", "orders_2024_01_02_resend.csv.gz"): "orders",
             ("landing", "Orders_2024_01_02.csv"): "none", ("landing", "orders_2024_01_02.OK"): "none",
             ("archive", "orders_2024_01_02.csv"): "none", ("logs", "run_2024_01_02.log"): "run_logs",
             ("landing", "run_2024_01_02.log"): "none", ("logs", "run_2024_1_2.log"): "none"}
    manifest = spark.createDataFrame([(f"{f}/{n}", f, n) for f, n in names], "path string, folder string, file_name string")
    assert {r.source_path: r.target for r in ingest.route_files(manifest).collect()} == {f"{f}/{n}": t for (f, n), t in names.items()}


def test_compressed_files_load_like_plain_ones(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    content = "id,name\n1,ann\n2,bo\n"
    with open(os.path.join(folder, "plain.csv"), "w") as plain, gzip.open(os.path.join(folder, "packed.csv.gz"), "wt") as packed:
        plain.write(content)
        packed.write(content)
    schema = T.StructType().add("id", "integer").add("name", "string")
    rows = [sorted((r.id, r.name) for r in files.load_csv(spark, os.path.join(folder, name), schema).collect())
            for name in ("plain.csv", "packed.csv.gz")]
    assert rows[0] == rows[1] == [(1, "ann"), (2, "bo")]
