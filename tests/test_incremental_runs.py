"""Later runs of incremental tables, on small rows built for each case."""

from __future__ import annotations

import datetime as dt

from millrace.plans import customers, history, retail
from millrace.session import fresh_dir

LINES = ("sale_id string, order_id string, item_id string, quantity long, unit_price decimal(10,2), sale_date date, "
         "channel string, promo_code string, tax_amount decimal(10,2), loaded_at timestamp_ntz")


def line(sale: str, quantity: int, sold: dt.date, loaded: dt.datetime) -> tuple:
    return sale, "O1", "I1", quantity, None, sold, None, None, None, loaded


def test_older_version_inside_the_lookback_does_not_return(spark):
    june, january = dt.date(2024, 6, 1), dt.date(2024, 1, 1)
    rows = [line("S1", 1, june, dt.datetime(2024, 6, 2)), line("S1", 2, january, dt.datetime(2024, 6, 3)),
            line("S2", 3, june, dt.datetime(2024, 6, 2))]
    first = retail.refresh_sales_table(spark, spark.createDataFrame(rows, LINES))
    rows += [line("S2", 4, june, dt.datetime(2024, 6, 9)), line("S3", 5, january, dt.datetime(2024, 6, 9))]
    second = retail.refresh_sales_table(spark, spark.createDataFrame(rows, LINES), first)
    assert {r.sale_id: int(r.quantity) for r in second.collect()} == {"S1": 2, "S2": 4}


def test_changes_are_consumed_once(spark):
    orders = spark.createDataFrame([("O1", "C1", None, "Pending", None)],
                                   "order_id string, customer_id string, order_date date, order_status string, "
                                   "total_amount decimal(10,2)")
    schema = ("change_id long, order_id string, action string, order_status string, total_amount decimal(10,2), "
              "changed_at timestamp_ntz, batch_id long")
    rows = [(1, "O1", "UPDATE", "Shipped", None, dt.datetime(2025, 1, 2), 1)]
    ledger = fresh_dir(spark, "consumed")
    first = history.apply_pending_changes(spark, orders, spark.createDataFrame(rows, schema), ledger)
    assert [r.order_status for r in first.collect()] == ["Shipped"]
    rows.append((2, "O2", "INSERT", "Pending", None, dt.datetime(2025, 1, 3), 2))
    # The original table again: a change already listed must not be applied.
    second = history.apply_pending_changes(spark, orders, spark.createDataFrame(rows, schema), ledger)
    assert {r.order_id: r.order_status for r in second.collect()} == {"O1": "Pending", "O2": "Pending"}
    assert sorted(r.change_id for r in spark.read.parquet(ledger).collect()) == [1, 2]


def test_merge_writes_changed_orders_only(spark):
    def order(number: str, status: str, day: int) -> tuple:
        return number, "C1", None, status, None, None, None, None, None, dt.datetime(2024, 1, day)

    schema = retail.STAGED_ORDERS_SCHEMA.removesuffix(", run int")
    table = fresh_dir(spark, "merge-test")
    first = [order("O1", "PENDING", 1), order("O2", "PENDING", 1), order("O3", "SHIPPED", 1)]
    retail.merge_orders(spark, spark.createDataFrame(first, schema), table)
    second = [order("O2", "SHIPPED", 2), order("O3", "SHIPPED", 1), order("O4", "PENDING", 2)]
    merged = retail.merge_orders(spark, spark.createDataFrame(second, schema), table)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([first[0], *second], key=str)
    written = {(r.order_id, r.run) for r in spark.read.parquet(table).collect()}
    assert written == {("O1", 1), ("O2", 1), ("O3", 1), ("O2", 2), ("O4", 2)}


def test_curation_keeps_base_customers(spark):
    versions = ("customer_id string, customer_name string, is_active boolean, updated_timestamp timestamp_ntz")
    at = dt.datetime(2024, 1, 1)
    spend = spark.createDataFrame([("C1", 2000), ("C3", 10)], "customer_id string, spend int")
    first = customers.curate_customers(spark.createDataFrame(
        [("C1", "ann", True, at), ("C2", "bo", True, at), ("C3", "cy", True, at), ("C4", "di", False, at)], versions),
        spark.createDataFrame([], "id string, name string"), spend)
    second = customers.curate_customers(spark.createDataFrame(
        [("C2", "bo", False, at), ("C3", "cyd", True, at), ("C5", "ed", None, at)], versions), first, spend)
    assert {tuple(r) for r in second.collect()} == {("C1", "ANN", 2000.0, "Premium"), ("C3", "CYD", 10.0, "Regular")}
