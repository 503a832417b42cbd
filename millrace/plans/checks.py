"""Data tests over the retail sources and the landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import quality
from millrace.operators.windows import latest_per_key
from millrace.sources import extracts as ex
from millrace.sources.tables import read_table

FRESHNESS_AS_OF = dt.datetime(2025, 1, 1)
FEED_DAYS = (dt.date(2024, 11, 2), dt.date(2024, 12, 31))

NOT_NULL_TESTS = {
    "shop_orders": ["order_id", "customer_id", "total_amount"],
    "order_lines": ["quantity", "unit_price"],
    "shoppers": ["email"],
    "supplier_feed": ["rating"],
}

FRESHNESS_SOURCES = [
    ("order_lines", "loaded_at"), ("shop_orders", "updated_timestamp"),
    ("shoppers", "updated_timestamp"), ("payment_events", "received_at"),
    ("order_changes", "changed_at"),
]


def source_not_null_tests(spark: SparkSession, root: str) -> DataFrame:
    parts = [quality.not_null_counts(read_table(spark, root, t), t, cols)
             for t, cols in NOT_NULL_TESTS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_sale_ids(spark, root):
    lines = read_table(spark, root, "order_lines")
    return quality.check_unique(lines, ["sale_id"], versions_col="loaded_at")


def relationship_tests(spark, root):
    lines = read_table(spark, root, "order_lines")
    orders = read_table(spark, root, "shop_orders")
    tests = [
        quality.check_relationships(lines, "order_id", orders, "order_id", "order_lines.order_id"),
        quality.check_relationships(lines, "item_id", read_table(spark, root, "catalog_items"),
                                    "item_id", "order_lines.item_id"),
        quality.check_relationships(orders, "customer_id", read_table(spark, root, "shoppers"),
                                    "customer_id", "shop_orders.customer_id"),
    ]
    return tests[0].unionByName(tests[1]).unionByName(tests[2])


def source_freshness(spark, root, as_of: dt.datetime = FRESHNESS_AS_OF, max_age_hours: int = 24):
    parts = [quality.freshness(read_table(spark, root, t), t, c, as_of, max_age_hours * 60)
             for t, c in FRESHNESS_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sale_line_rules(spark, root):
    lines = read_table(spark, root, "order_lines")
    q, p, t = F.col("quantity"), F.col("unit_price"), F.col("tax_amount")
    rules = {"negative_quantity": q < 0, "zero_quantity": q == 0,
             "missing_quantity": q.isNull(), "missing_unit_price": p.isNull(),
             "negative_tax": t < 0}
    return quality.check_rules(lines, rules, ["sale_id", "loaded_at"])


def null_profile_orders(spark, root):
    return quality.null_profile(read_table(spark, root, "shop_orders"))


def feed_completeness(spark, root, days=FEED_DAYS):
    """Expected daily data files and markers per source that are absent."""
    manifest = read_table(spark, root, "landed_files")
    landing = manifest.filter(F.col("folder") == "landing")
    sources = landing.select(F.regexp_extract("path", ex.SOURCE_RE, 1).alias("source")).distinct()
    spine = sources.select("source", F.explode(F.sequence(F.lit(days[0]), F.lit(days[1])))
                           .alias("file_date"))
    expected = spine.select("source", "file_date",
                            F.explode(F.array(F.lit("data"), F.lit("marker"))).alias("missing"))
    data = (ex.extracts(manifest, r"^orders_(\d{4})_(\d{2})_(\d{2})\.(csv|csv\.gz)$")
            .select("source", "file_date", F.lit("data").alias("missing")))
    marks = ex.markers(manifest).select("source", "file_date", F.lit("marker").alias("missing"))
    return quality.missing_expected(expected, data.unionByName(marks),
                                    ["source", "file_date", "missing"])


SHOPPER_COLUMNS = ["customer_id", "customer_name", "customer_type", "region", "signup_date",
                   "is_active", "loyalty_score", "email", "phone_number", "referred_by",
                   "updated_timestamp"]


def compare_customer_versions(spark, root, ranges=((2, 4), (6, 9))):
    """Mismatches between each customer's first and latest version within
    the column ranges."""
    shoppers = read_table(spark, root, "shoppers")
    columns = shoppers.columns
    ties = [F.col("email").desc_nulls_last(), F.col("customer_name").desc_nulls_last()]
    first = latest_per_key(shoppers, ["customer_id"], [F.col("updated_timestamp").asc(), *ties])
    last = latest_per_key(shoppers, ["customer_id"], [F.col("updated_timestamp").desc(), *ties])
    return quality.compare_column_ranges(first, last, ["customer_id"], columns, list(ranges)).select(
        "customer_id", F.col("position").cast("int"), "column_name", "a_value", "b_value")
