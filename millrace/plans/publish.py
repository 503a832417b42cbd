"""Orders and sales handed on as files: JSON documents, monthly CSV exports, and
a stored lookup for callers who bring their own bounds.

What is published is read back, so the result is what a reader of the files gets.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import month_start
from millrace.plans import retail
from millrace.session import checkpoint_root, fresh_dir
from millrace.sources.tables import read_table

# Quotes are doubled, and outer white space belongs to the text.
CSV_FORM = {"header": True, "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def build_order_documents(stg_orders: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """One document per staged order with its sale lines, ordered by sale id;
    an order without sales has an empty list."""
    line = F.struct("sale_id", "item_id", "quantity", "net_amount")
    lines = fact_sales.groupBy("order_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    return stg_orders.join(lines, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "order_status", "total_amount",
        F.coalesce("lines", F.array().cast(lines.schema["lines"].dataType)).alias("lines"))


def order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Publish every order as a JSON document and load the documents with
    declared types, so decimals keep their digits and NULL stays NULL."""
    documents = build_order_documents(
        retail.stage_orders(read_table(spark, root, "shop_orders")),
        retail.build_fact_sales(read_table(spark, root, "order_lines")))
    path = fresh_dir(spark, "order_documents")
    documents.write.json(path)
    return spark.read.schema(documents.schema).option("mode", "FAILFAST").json(path)


def export_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write ``fact`` as CSV files with headers, one folder per ``sale_month``,
    and return the files as read back. Empty text comes back as NULL, since CSV
    doesn't tell them apart.

    Rows are dealt by month and rebalanced by size, so a busy month is spread
    over several files and a quiet one doesn't end up in many small ones.
    """
    monthly = fact.withColumn("sale_month", month_start("sale_date"))
    (monthly.hint("rebalance", F.col("sale_month")).write
     .partitionBy("sale_month").options(**CSV_FORM).csv(path))
    # Line breaks within quoted text need the reader that takes a file as a whole.
    return (fact.sparkSession.read.schema(monthly.schema).options(**CSV_FORM)
            .option("multiLine", True).option("mode", "FAILFAST").csv(path))


def month_totals(monthly: DataFrame) -> DataFrame:
    """Row count and totals per ``sale_month``; a total is NULL when all its values are."""
    return monthly.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(c).cast("decimal(38,2)").alias(name) for c, name in (
            ("quantity", "total_quantity"), ("gross_amount", "total_gross"),
            ("tax_amount", "total_tax"), ("net_amount", "total_net"))])


def monthly_sales_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the sales fact by month and return the control list of the
    written files. The run fails when the list differs from the fact.

    The list has a row per month and is kept, so the files are read back once."""
    fact = retail.fact_sales(spark, root)
    path = fresh_dir(spark, "monthly_sales_export")
    checkpoint_root(spark)
    control = month_totals(export_by_month(fact, path)).checkpoint()
    expected = month_totals(fact.withColumn("sale_month", month_start("sale_date")))
    differences = control.exceptAll(expected).unionByName(expected.exceptAll(control))
    if not differences.isEmpty():
        raise RuntimeError(f"the files under {path} differ from the sales fact")
    return control


ITEM_SALES_LOOKUP = """
CREATE OR REPLACE TEMPORARY FUNCTION items_sold_in_price_range(
    minimum_price DECIMAL(10,2), maximum_price DECIMAL(10,2))
RETURNS TABLE (item_id STRING, item_name STRING, unit_price DECIMAL(10,2), quantity_sold DECIMAL(38,2))
RETURN
SELECT i.item_id, i.item_name, i.unit_price, CAST(COALESCE(s.quantity_sold, 0) AS DECIMAL(38,2))
FROM lookup_catalog i LEFT JOIN lookup_item_sales s ON i.item_id = s.item_id
WHERE i.unit_price > minimum_price AND i.unit_price < maximum_price
"""


def store_item_sales_lookup(catalog_items: DataFrame, fact_sales: DataFrame) -> None:
    """Store the SQL table function ``items_sold_in_price_range`` in the session:
    items priced between two bounds, both exclusive, with the quantity sold."""
    catalog_items.createOrReplaceTempView("lookup_catalog")
    (fact_sales.groupBy("item_id").agg(F.sum("quantity").alias("quantity_sold"))
     .createOrReplaceTempView("lookup_item_sales"))
    fact_sales.sparkSession.sql(ITEM_SALES_LOOKUP)


def item_sales_lookup(spark: SparkSession, root: str, minimum_price: Decimal = Decimal("20.00"),
                      maximum_price: Decimal = Decimal("30.00")) -> DataFrame:
    """Call the stored lookup. The bounds are passed as values, never as query text."""
    store_item_sales_lookup(read_table(spark, root, "catalog_items"),
                            retail.build_fact_sales(read_table(spark, root, "order_lines")))
    return spark.sql("SELECT * FROM items_sold_in_price_range(:minimum, :maximum)",
                     args={"minimum": minimum_price, "maximum": maximum_price})
