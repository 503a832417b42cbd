"""Statistical profiles, reshaping and window reports over staged orders
and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.dates import month_start
from millrace.operators import aggregates, windows
from millrace.operators.hierarchy import walk_down
from millrace.plans.retail import build_dim_products, build_fact_sales, stage_orders
from millrace.session import checkpoint_root
from millrace.sources.tables import read_table

AMOUNT_EDGES = [0, 50, 100, 500, 1000, 5000]


def _stg(spark, root):
    return stage_orders(read_table(spark, root, "shop_orders"))


def _fact(spark, root):
    return build_fact_sales(read_table(spark, root, "order_lines"))


def order_amount_describe(spark, root):
    return aggregates.describe_column(_stg(spark, root), "total_amount")


def median_mode_by_region(spark, root):
    out = aggregates.median_mode(_stg(spark, root), ["shipping_region"], "total_amount")
    return out.select("shipping_region", F.col("median").alias("median_amount"),
                      F.col("mode").alias("mode_amount"))


def quantity_price_correlation(spark, root):
    items = build_dim_products(read_table(spark, root, "catalog_items")).select("item_id", "category_name")
    lines = _fact(spark, root).join(items, "item_id")
    return aggregates.corr_cov(lines, ["category_name"], "quantity", "unit_price")


def status_payment_crosstab(spark, root):
    return aggregates.crosstab(_stg(spark, root), "order_status", "payment_method", "order_count")


def order_amount_quartile_bins(spark, root):
    binned = aggregates.bin_quantile(_stg(spark, root), "total_amount", 4, "amount_quartile")
    return binned.select("order_id", "total_amount", "amount_quartile")


def amount_fixed_bins(spark, root):
    return _stg(spark, root).select(
        "order_id", "total_amount",
        aggregates.bin_fixed("total_amount", AMOUNT_EDGES).alias("amount_bin"))


def payment_method_codes(spark, root):
    return aggregates.factorize(_stg(spark, root), "payment_method",
                                [F.col("order_date"), F.col("order_id")], "order_id")


def customer_contacts_union(spark, root):
    a = read_table(spark, root, "shoppers").select(
        "customer_id", "email", "phone_number", F.lit("a").alias("source"))
    b = read_table(spark, root, "customer_feed").select(
        "customer_id", "email", "mobile", F.lit("b").alias("source"))
    u = a.unionByName(b, allowMissingColumns=True)
    return u.select("customer_id", "email", "phone_number", "mobile", "source")


def comment_words(spark, root):
    orders = read_table(spark, root, "shop_orders").filter(F.col("comments").isNotNull())
    return orders.select("order_id", "updated_timestamp",
                         F.posexplode(F.split("comments", " ", -1)).alias("_pos", "_word")).select(
        "order_id", "updated_timestamp", (F.col("_pos") + 1).cast("int").alias("position"),
        F.trim("_word").alias("word"))


def referral_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    shoppers = read_table(spark, root, "shoppers")
    edges = shoppers.select("customer_id", "referred_by")
    return walk_down(spark, edges, "customer_id", "referred_by")


def item_running_totals(spark, root):
    fact = _fact(spark, root)
    out = windows.running_totals(fact.select("sale_id", "item_id", "sale_date", "quantity"),
                                 "item_id", "sale_date", "sale_id", "quantity")
    return out.select("sale_id", "item_id", "sale_date", "quantity",
                      F.col("running_rows").cast("decimal(38,2)"),
                      F.col("running_range").cast("decimal(38,2)"))


def _daily_item_quantity(fact: DataFrame) -> DataFrame:
    return fact.groupBy("item_id", "sale_date").agg(
        F.sum("quantity").cast("decimal(38,2)").alias("daily_quantity"))


def item_moving_average(spark, root):
    daily = _daily_item_quantity(_fact(spark, root))
    w = Window.partitionBy("item_id").orderBy("sale_date").rowsBetween(-2, 0)
    return daily.withColumn("moving_avg", F.avg(F.col("daily_quantity").cast("double")).over(w))


def daily_sales_change(spark, root):
    """Day-over-day change of net sales over the dates present. The window
    runs over one row per date, bounded by the calendar."""
    daily = _fact(spark, root).groupBy("sale_date").agg(
        F.sum("net_amount").cast("decimal(38,2)").alias("total_net"))
    w = Window.orderBy("sale_date")
    return (daily.withColumn("prev_total_net", F.lag("total_net").over(w))
                 .withColumn("change", (F.col("total_net") - F.col("prev_total_net"))
                             .cast("decimal(38,2)")))


def item_rank_by_month(spark, root):
    monthly = _fact(spark, root).groupBy(
        month_start("sale_date").alias("sale_month"), "item_id").agg(
        F.sum("net_amount").cast("decimal(38,2)").alias("total_net"))
    checkpoint_root(spark)
    return windows.rank_largest_first(monthly.checkpoint(), ["sale_month"], "total_net").withColumnRenamed(
        "rank", "sales_rank")


def item_daily_interpolated(spark, root):
    fact = _fact(spark, root).filter(F.col("quantity").isNotNull())
    points = fact.groupBy("item_id", "sale_date").agg(F.sum("quantity").alias("quantity"))
    return windows.interpolate_daily(points, "item_id", "sale_date", "quantity")


def customer_expanding_stats(spark, root):
    stg = _stg(spark, root).filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", "order_date", "total_amount")
    out = windows.expanding_stats(stg, "customer_id", "order_date", "order_id", "total_amount")
    return out.select("customer_id", "order_id", "order_date", "total_amount",
                      F.col("running_max").cast("decimal(10,2)"),
                      F.col("running_min").cast("decimal(10,2)"), "running_avg")


def sample_orders(spark, root, percent: int = 10):
    """Repeatable sample: the first 8 hex digits of the id's SHA-256, read
    as an unsigned integer, modulo 100 below ``percent``."""
    stg = _stg(spark, root)
    bucket = F.conv(F.substring(F.sha2("order_id", 256), 1, 8), 16, 10).cast("bigint") % 100
    return stg.filter(bucket < percent).select(
        "order_id", "customer_id", "order_date", "order_status", "total_amount")
