"""Retail star schema: staging models, dimensions, facts and report marts.

Raw landing tables are ``shop_orders`` (order versions), ``order_lines``
(sale lines as landed, with re-deliveries and corrections), ``shoppers``
(customer versions), ``supplier_feed`` and ``catalog_items``. Staging keeps
the latest version per business key and standardizes text; the marts read
only staged rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions import text
from millrace.functions.dates import month_start
from millrace.operators import changes
from millrace.operators.windows import latest_per_key
from millrace.session import fresh_dir
from millrace.sources.tables import read_or_empty, read_table

AS_OF = dt.datetime(2025, 1, 1)

FACT_SALES_SCHEMA = T.StructType([
    T.StructField("sale_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("quantity", T.DecimalType(12, 2)),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("gross_amount", T.DecimalType(18, 2)),
    T.StructField("tax_amount", T.DecimalType(12, 2)),
    T.StructField("net_amount", T.DecimalType(18, 2)),
    T.StructField("sale_date", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("promo_code", T.StringType()),
])
# As stored: with the load time that decides between versions of a sale.
SALES_TABLE_SCHEMA = T.StructType([*FACT_SALES_SCHEMA.fields, T.StructField("loaded_at", T.TimestampNTZType())])

STAGED_ORDERS_SCHEMA = (
    "order_id string, customer_id string, order_date date, order_status string, payment_method string, "
    "total_amount decimal(10,2), discount_applied boolean, shipping_region string, supplier_id string, "
    "updated_timestamp timestamp_ntz, run int")


# ---------------------------------------------------------------- staging

def latest_order_versions(shop_orders: DataFrame) -> DataFrame:
    """Latest version per non-NULL ``order_id``: greatest
    ``updated_timestamp``, ties to the larger status, then the larger amount,
    NULL lowest."""
    return latest_per_key(
        shop_orders.filter(F.col("order_id").isNotNull()), ["order_id"],
        [F.col(c).desc_nulls_last() for c in ("updated_timestamp", "order_status", "total_amount")])


def stage_orders(shop_orders: DataFrame) -> DataFrame:
    """``stg_orders``: latest version per order, status upper-cased (not
    trimmed), payment method and region title-cased, NULL amount 0."""
    ties = ["total_amount", "customer_id", "order_date", "payment_method", "discount_applied",
            "shipping_region", "supplier_id"]
    # What isn't staged is dropped first, so long comments are neither read nor shuffled.
    latest = latest_per_key(
        shop_orders.drop("source_system", "comments").filter(F.col("order_id").isNotNull()), ["order_id"],
        [c.desc_nulls_last() for c in (F.col("updated_timestamp"), F.upper("order_status"), *map(F.col, ties))],
        stable=False)
    return latest.select(
        "order_id", "customer_id", "order_date",
        F.upper("order_status").alias("order_status"),
        text.title_case("payment_method").alias("payment_method"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(10,2)").alias("total_amount"),
        "discount_applied",
        text.title_case("shipping_region").alias("shipping_region"),
        "supplier_id", "updated_timestamp")


def stage_customers(shoppers: DataFrame) -> DataFrame:
    """``stg_customers``: active rows only; every version stays."""
    return shoppers.filter(F.col("is_active") == F.lit(True)).select(
        "customer_id",
        F.upper(text.strip("customer_name")).alias("customer_name"),
        F.lower("customer_type").alias("customer_type"),
        text.title_case("region").alias("region"),
        "signup_date", "is_active",
        F.coalesce("loyalty_score", F.lit(0)).cast("decimal(5,2)").alias("loyalty_score"),
        F.lower("email").alias("email"),
        text.digits_only("phone_number").alias("phone_number"),
        "updated_timestamp")


def stage_suppliers(supplier_feed: DataFrame) -> DataFrame:
    """``stg_suppliers``: latest onboarding per supplier, ties to the larger
    rating (NULL lowest) and then the larger name."""
    latest = latest_per_key(
        supplier_feed, ["supplier_id"],
        [F.col("onboard_date").desc_nulls_last(), F.col("rating").desc_nulls_last(),
         F.col("supplier_name").desc_nulls_last()])
    return latest.select(
        "supplier_id",
        text.title_case("supplier_name").alias("supplier_name"),
        text.title_case("supplier_type").alias("supplier_type"),
        F.upper("country").alias("country"),
        F.coalesce("rating", F.lit(0)).cast("decimal(3,1)").alias("rating"),
        "onboard_date",
        month_start("onboard_date").alias("onboard_month"),
        "is_preferred")


def latest_customer_versions(shoppers: DataFrame) -> DataFrame:
    """Latest shoppers version per customer, ties to the larger name; rows
    still tied are ordered by their remaining columns so the pick is stable."""
    rest = [F.col(c).desc_nulls_last() for c in shoppers.columns
            if c not in ("customer_id", "updated_timestamp", "customer_name")]
    return latest_per_key(
        shoppers, ["customer_id"],
        [F.col("updated_timestamp").desc_nulls_last(), F.col("customer_name").desc_nulls_last(),
         *rest])


# ---------------------------------------------------------------- dimensions

def loyalty_tier(score) -> F.Column:
    """Bands as the source rules write them; 79.50 or 49.99 fall between
    bands and become Bronze."""
    s = F.col(score)
    return (F.when(s >= 80, "Platinum").when(s.between(50, 79), "Gold")
             .when(s.between(30, 49), "Silver").otherwise("Bronze"))


def build_dim_customers(stg_customers: DataFrame) -> DataFrame:
    return stg_customers.select(
        F.md5(F.concat_ws("-", "customer_id", "customer_type")).alias("customer_key"),
        "customer_id",
        text.title_case("customer_name").alias("customer_name"),
        "customer_type", "region", "loyalty_score",
        loyalty_tier("loyalty_score").alias("loyalty_tier"),
        "email", "phone_number", "signup_date")


def rating_band(rating) -> F.Column:
    r = F.col(rating)
    return (F.when(r >= 4.5, "Excellent").when(r.between(3.5, 4.49), "Good")
             .when(r.between(2.5, 3.49), "Average").otherwise("Poor"))


def build_dim_suppliers(stg_suppliers: DataFrame) -> DataFrame:
    return stg_suppliers.select(
        F.md5(F.concat_ws("-", "supplier_id", F.date_format("onboard_date", "yyyy-MM-dd")))
         .alias("supplier_key"),
        "supplier_id", "supplier_name", "supplier_type", "country", "rating",
        rating_band("rating").alias("rating_band"), "onboard_date", "onboard_month")


def build_dim_products(catalog_items: DataFrame) -> DataFrame:
    """Each catalog item with its category and business unit, as stored."""
    return catalog_items.select(
        "item_id", "item_name", "brand", "category_id", "category_name",
        "bu_id", "bu_name", "unit_price", "is_active")


def build_dim_date(order_lines: DataFrame) -> DataFrame:
    """One row per day between the first and last sale date."""
    bounds = order_lines.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    return days.select(
        "date_day",
        F.date_format("date_day", "yyyyMMdd").cast("bigint").alias("date_id"),
        F.month("date_day").alias("month"), F.year("date_day").alias("year"))


# ---------------------------------------------------------------- facts

def shape_sales(lines: DataFrame, *kept: str) -> DataFrame:
    """Sale lines in fact form: decimals, gross, tax default and net.

    Net is gross **plus** tax, as the source model has it.
    """
    q = F.col("quantity").cast("decimal(12,2)")
    p = F.col("unit_price").cast("decimal(12,2)")
    gross = F.round(q * p, 2).cast("decimal(18,2)")
    tax = F.coalesce(F.col("tax_amount"), F.lit(0)).cast("decimal(12,2)")
    return lines.select(
        "sale_id", "order_id", "item_id", q.alias("quantity"), p.alias("unit_price"),
        gross.alias("gross_amount"), tax.alias("tax_amount"),
        (gross + tax).cast("decimal(18,2)").alias("net_amount"),
        "sale_date", "channel", "promo_code", *kept)


def latest_sale_lines(order_lines: DataFrame) -> DataFrame:
    """One row per ``sale_id``, the latest landed. Rows sharing id and load
    time are identical copies, so no further tie-break is needed, and a job
    reads only the columns it uses."""
    return latest_per_key(order_lines, ["sale_id"], [F.col("loaded_at").desc_nulls_last()],
                          stable=False)


def build_fact_sales(order_lines: DataFrame) -> DataFrame:
    """``fact_sales`` as a full load."""
    return shape_sales(latest_sale_lines(order_lines))


def merge_fact_sales(target: DataFrame, order_lines: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Incremental run of ``fact_sales``: read only lines with ``sale_date``
    on or after the target's latest sale date minus ``lookback_days``
    (everything when the target is empty) and merge them by ``sale_id``.

    The stored table keeps ``loaded_at`` next to the fact's columns, so the
    latest landed version of a sale wins even where only an older one has a
    date inside the lookback."""
    delta = changes.lookback_slice(target, order_lines, "sale_date", lookback_days)
    return latest_sale_lines(target.unionByName(shape_sales(delta, "loaded_at")))


def build_fact_orders(stg_orders: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    return stg_orders.select(
        "order_id", "customer_id", "order_date", "order_status", "total_amount",
        F.lit(as_of).cast("timestamp_ntz").alias("record_loaded_at"))


# ---------------------------------------------------------------- marts

def sales_performance_report(fact_sales: DataFrame, as_of: dt.date = dt.date(2025, 1, 1),
                             months: int = 13) -> DataFrame:
    """Monthly totals of the last ``months`` months (cut at the day, no upper
    bound), the best and worst months by sales and the most and least
    ordered items by quantity, ties kept.

    One aggregate with two grouping sets, by month and by item, reads the
    fact once. The best and worst values come from a second aggregate over
    its rows, which reuses its shuffle and gathers nothing but bounds.
    """
    recent = fact_sales.filter(F.col("sale_date") >= F.add_months(F.lit(as_of), -months))
    totals = (recent.select(month_start("sale_date").alias("metric_date"), "item_id",
                            (F.col("quantity") * F.col("unit_price")).alias("_value"), "quantity")
              .groupingSets([["metric_date"], ["item_id"]], "metric_date", "item_id")
              .agg(F.sum("_value").cast("decimal(38,4)").alias("total_sales"),
                   F.sum("quantity").cast("decimal(38,2)").alias("total_quantity"),
                   F.grouping_id().alias("_set")))
    bounds = totals.groupBy("_set").agg(
        F.max("total_sales").alias("_hi_sales"), F.min("total_sales").alias("_lo_sales"),
        F.max("total_quantity").alias("_hi_qty"), F.min("total_quantity").alias("_lo_qty"))
    totals = totals.join(F.broadcast(bounds), "_set")      # two rows
    # grouping_id is 1 for the month set (item aggregated away) and 2 for the item set.
    is_month, is_item = F.col("_set") == 1, F.col("_set") == 2
    null_date = F.lit(None).cast("date")
    null_item = F.lit(None).cast("string")
    null_qty = F.lit(None).cast("decimal(38,2)")

    def metric(label, date, qty, item):
        return F.struct(F.lit(label).alias("metric_type"), date.alias("metric_date"),
                        F.col("total_sales").alias("total_sales"), qty.alias("total_quantity"),
                        item.alias("item_id"))
    month, qty, item = F.col("metric_date"), F.col("total_quantity"), F.col("item_id")
    rows = F.array(
        F.when(is_month, metric("monthly_sales", month, qty, null_item)),
        F.when(is_month & (F.col("total_sales") == F.col("_hi_sales")),
               metric("highest_sales_month", month, null_qty, null_item)),
        F.when(is_month & (F.col("total_sales") == F.col("_lo_sales")),
               metric("lowest_sales_month", month, null_qty, null_item)),
        F.when(is_item & (qty == F.col("_hi_qty")),
               metric("highest_ordered_item", null_date, qty, item)),
        F.when(is_item & (qty == F.col("_lo_qty")),
               metric("lowest_ordered_item", null_date, qty, item)))
    return (totals.select(F.explode(rows).alias("m")).filter(F.col("m").isNotNull())
                  .select("m.*"))


def pending_orders_report(fact_orders: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Orders pending by status (any case, not trimmed) or without any sale.

    An order keeps one row per matching sale as the left join gives. The
    sale side is first reduced to a count per order, so only one small row
    per order crosses the shuffle, and the copies are emitted afterwards.
    """
    per_order = fact_sales.groupBy("order_id").agg(F.count(F.lit(1)).alias("_sales"))
    joined = fact_orders.join(per_order, "order_id", "left")
    is_pending = F.lower("order_status") == "pending"
    no_sale = F.col("_sales").isNull()
    kept = joined.filter(is_pending | no_sale)
    copies = F.explode(F.array_repeat(F.lit(1), F.coalesce("_sales", F.lit(1)).cast("int")))
    return kept.select(
        "order_id", "customer_id", "order_date",
        F.when(is_pending, "Pending (Status)").otherwise("Pending (No Sale)").alias("pending_reason"),
        copies.alias("_copy")).drop("_copy")


def star_sales(fact_sales: DataFrame, stg_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales by month, shipping region and product category.

    The planner broadcasts the catalog while it is small. Lines are
    reduced per (order, month, category) before the join with orders.
    """
    lines = (fact_sales.join(dim_products.select("item_id", "category_name"), "item_id", "left")
             .groupBy("order_id", month_start("sale_date").alias("sale_month"), "category_name")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("quantity").alias("_q"),
                  F.sum("net_amount").alias("_net")))
    joined = lines.join(stg_orders.select("order_id", "shipping_region"), "order_id", "left")
    return (joined.groupBy("sale_month", "shipping_region", "category_name")
            .agg(F.sum("_n").cast("bigint").alias("sales_count"),
                 F.sum("_q").cast("decimal(38,2)").alias("total_quantity"),
                 F.sum("_net").cast("decimal(38,2)").alias("total_net")))


def orders_with_customers_mart(stg_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    cust = latest_customer_versions(shoppers).select("customer_id", "customer_name", "region")
    return stg_orders.join(cust, "customer_id", "inner").select(
        "order_id", "customer_id", "order_date", "total_amount", "customer_name", "region")


def daily_customer_sales_mart(stg_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    known = stg_orders.join(shoppers.select("customer_id"), "customer_id", "left_semi")
    return (known.groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast("decimal(38,2)").alias("total_amount")))


def regional_sales(stg_orders: DataFrame) -> DataFrame:
    agg = (stg_orders.groupBy("shipping_region")
           .agg(F.count(F.lit(1)).alias("order_count"),
                F.sum("total_amount").cast("decimal(38,2)").alias("total_sales")))
    return (agg.withColumn("avg_sales", F.col("total_sales").cast("double") / F.col("order_count"))
               .orderBy(F.col("total_sales").desc_nulls_last()))


def top_customers(stg_orders: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` customers by spend, ties by id; a top-k report."""
    agg = (stg_orders.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.sum("total_amount").cast("decimal(38,2)").alias("total_spend"),
                F.count(F.lit(1)).alias("order_count")))
    order = [F.col("total_spend").desc_nulls_last(), F.col("customer_id").asc()]
    top = agg.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("spend_rank"),
                      "customer_id", "total_spend", "order_count")


CHANNELS = {"online": "online", "in-store": "in_store", "mobile app": "mobile_app"}


def channel_bucket(channel="channel") -> F.Column:
    """Channel matched after trimming and ignoring case."""
    norm = F.lower(F.trim(F.col(channel)))
    out = F.lit("other")
    for raw, name in reversed(list(CHANNELS.items())):
        out = F.when(norm == raw, name).otherwise(out)
    return out


def channel_pivot(fact_sales: DataFrame) -> DataFrame:
    """Net sales per month, one column per channel; 0 for a channel without
    sales in the month, NULL when all its amounts are NULL."""
    b = channel_bucket()
    cols = []
    for name in [*CHANNELS.values(), "other"]:
        hit = b == name
        cols.append(F.when(F.count_if(hit) == 0, F.lit(0))
                    .otherwise(F.sum(F.when(hit, F.col("net_amount"))))
                    .cast("decimal(38,2)").alias(name))
    return fact_sales.groupBy(month_start("sale_date").alias("sale_month")).agg(*cols)


def channel_indicators(fact_sales: DataFrame) -> DataFrame:
    b = channel_bucket()
    return fact_sales.select(
        "sale_id", *[(b == name).cast("int").alias(f"is_{name}") for name in CHANNELS.values()])


# ---------------------------------------------------------------- jobs

def _stg_orders(spark, root):
    return stage_orders(read_table(spark, root, "shop_orders"))


def _fact_sales(spark, root):
    return build_fact_sales(read_table(spark, root, "order_lines"))


def merged_orders(spark: SparkSession, table: str) -> DataFrame:
    """The staged table under the folder ``table``: each order as the last
    ``run`` that changed it left it."""
    stored = read_or_empty(spark, table, STAGED_ORDERS_SCHEMA)
    return latest_per_key(stored, ["order_id"], [F.col("run").desc()], stable=False)


def merge_orders(spark: SparkSession, staged: DataFrame, table: str) -> DataFrame:
    """Merge staged orders on ``order_id`` into the table under ``table`` and
    return its new state.

    A run appends only orders that are new or differ from the stored ones, so
    unchanged orders aren't written again. A run that stopped on the way is
    completed by the next.
    """
    stored = merged_orders(spark, table)
    run = (read_or_empty(spark, table, STAGED_ORDERS_SCHEMA).agg(F.max("run")).first()[0] or 0) + 1
    same = changes.null_safe_equal([c for c in staged.columns if c != "order_id"])
    (staged.alias("n").join(stored.alias("o"), "order_id", "left")
     .filter(F.col("o.run").isNull() | ~same).select("n.*").withColumn("run", F.lit(run))
     .write.mode("append").parquet(table))
    return merged_orders(spark, table).drop("run")


def stg_orders(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the staged orders into the table under the folder ``table``, which
    earlier runs have filled, or into a new one."""
    return merge_orders(spark, _stg_orders(spark, root), table or fresh_dir(spark, "stg_orders"))


def stg_customers(spark, root):
    return stage_customers(read_table(spark, root, "shoppers"))


def stg_suppliers(spark, root):
    return stage_suppliers(read_table(spark, root, "supplier_feed"))


def dim_customers(spark, root):
    return build_dim_customers(stg_customers(spark, root))


def dim_suppliers(spark, root):
    return build_dim_suppliers(stg_suppliers(spark, root))


def dim_products(spark, root):
    return build_dim_products(read_table(spark, root, "catalog_items"))


def dim_date(spark, root):
    return build_dim_date(read_table(spark, root, "order_lines"))


def fact_orders(spark, root):
    return build_fact_orders(_stg_orders(spark, root))


def refresh_sales_table(spark: SparkSession, order_lines: DataFrame,
                        existing: DataFrame | None = None) -> DataFrame:
    """One scheduled run of the sales table: merge sale lines into the
    ``existing`` table, or load everything without one, and return the table
    as written, which the next run takes as ``existing``."""
    target = spark.createDataFrame([], SALES_TABLE_SCHEMA) if existing is None else existing
    path = fresh_dir(spark, "fact_sales")
    merge_fact_sales(target, order_lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact after its first run."""
    return refresh_sales_table(spark, read_table(spark, root, "order_lines")).drop("loaded_at")


def sales_performance(spark, root):
    return sales_performance_report(_fact_sales(spark, root))


def pending_orders(spark, root):
    return pending_orders_report(build_fact_orders(_stg_orders(spark, root)), _fact_sales(spark, root))


def star_sales_report(spark, root):
    return star_sales(_fact_sales(spark, root), _stg_orders(spark, root),
                      build_dim_products(read_table(spark, root, "catalog_items")))


def orders_with_customers(spark, root):
    return orders_with_customers_mart(_stg_orders(spark, root), read_table(spark, root, "shoppers"))


def daily_customer_sales(spark, root):
    return daily_customer_sales_mart(_stg_orders(spark, root), read_table(spark, root, "shoppers"))


def regional_sales_summary(spark, root):
    return regional_sales(_stg_orders(spark, root))


def top_customers_by_spend(spark, root):
    return top_customers(_stg_orders(spark, root))


def monthly_channel_pivot(spark, root):
    return channel_pivot(_fact_sales(spark, root))


def channel_one_hot(spark, root):
    return channel_indicators(_fact_sales(spark, root))


def top_brand_by_city_class(fact_sales: DataFrame, catalog_items: DataFrame,
                            stg_orders: DataFrame, cities: DataFrame, year: int,
                            metro_min_population: float) -> DataFrame:
    """Best-selling brand per category and month of ``year``, separately for
    Metro and Non-Metro cities, ties kept.

    A sale's city is its order's shipping region; ``cities`` (``city``,
    ``population``) classes a city Metro when its population is above
    ``metro_min_population``. Sales of orders without a known city are
    classed ``Unknown`` rather than dropped. Brands are compared after
    trimming and title-casing, since the catalog spells some of them in
    several ways. Sales are ``quantity * unit_price``; lines whose item is
    not in the catalog have no brand, and brands whose every sale lacks a
    quantity or price have no total; neither competes.

    The catalog is a reference list, broadcast after a size check; lines are reduced
    to one row per (order, month, category, brand) before they meet the
    orders, so the hot items shrink before the shuffle.
    """
    items = catalog_items.select("item_id", "category_name",
                                 text.title_case(text.strip("brand")).alias("brand"))
    lines = (fact_sales.filter(F.year("sale_date") == year)
             .transform(lambda df: df.join(items, "item_id"))
             .groupBy("order_id", month_start("sale_date").alias("sale_month"),
                      "category_name", "brand")
             .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("_sales")))
    klass = (cities.select(F.col("city").alias("shipping_region"),
                           F.when(F.col("population") > metro_min_population, "Metro")
                            .otherwise("Non-Metro").alias("city_class")))
    orders = stg_orders.select("order_id", "shipping_region").join(klass, "shipping_region", "left")
    joined = lines.join(orders, "order_id", "left").withColumn(
        "city_class", F.coalesce("city_class", F.lit("Unknown")))
    totals = (joined.groupBy("city_class", "category_name", "sale_month", "brand")
              .agg(F.sum("_sales").cast("decimal(38,4)").alias("total_sales"))
              .filter(F.col("total_sales").isNotNull()))
    w = Window.partitionBy("city_class", "category_name", "sale_month").orderBy(
        F.col("total_sales").desc_nulls_last())
    return (totals.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1)
                  .drop("_rank"))
