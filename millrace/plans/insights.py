"""Reports about customers, suppliers and items that combine several staged
tables: profiles, churn, campaign attribution, baskets, supplier scores and
how reported months were restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.dates import month_start
from millrace.operators.aggregates import quantiles, value_positions
from millrace.operators.governance import hashed_id
from millrace.operators.windows import latest_per_key
from millrace.plans import retail
from millrace.session import fresh_dir
from millrace.sources.tables import read_table

MICROSECONDS_PER_HOUR = 3_600_000_000


def _staged_orders(spark: SparkSession, root: str) -> DataFrame:
    return retail.stage_orders(read_table(spark, root, "shop_orders"))


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return retail.build_fact_sales(read_table(spark, root, "order_lines"))


def months_between(df: DataFrame, first: str, last: str, name: str) -> DataFrame:
    """Every calendar month between two dates of the single row ``df``; none if they are NULL."""
    return df.select(F.explode(F.expr(f"sequence({first}, {last}, interval 1 month)")).alias(name))


# ---------------------------------------------------------------- customers

def credited_orders(orders: DataFrame, engagements: DataFrame) -> DataFrame:
    """Orders per customer and day with the campaign that gets the credit: that
    of the customer's latest engagement up to the day, NULL without one.

    Both inputs name customers by ``customer_hash``. They are reduced to one row
    per customer and day first, so a customer's timeline has two rows a day at
    most, and the campaign carries forward along it without a range join.
    """
    daily = orders.groupBy("customer_hash", F.col("order_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("order_value"))
    last_of_day = engagements.groupBy("customer_hash", F.col("engaged_on").alias("_day")).agg(
        F.max_by("campaign_id", "engagement_id").alias("_engaged"))
    # Rows of one day are peers in this window, so an engagement of the same day counts.
    so_far = Window.partitionBy("customer_hash").orderBy("_day")
    return (daily.unionByName(last_of_day, allowMissingColumns=True)
            .withColumn("campaign_id", F.last("_engaged", ignorenulls=True).over(so_far))
            .filter(F.col("orders").isNotNull())
            .select("customer_hash", F.col("_day").alias("order_date"), "campaign_id", "orders", "order_value"))


def campaign_attribution(spark: SparkSession, root: str, least_buyers: int = 10) -> DataFrame:
    """Buyers, orders and order value per campaign and month, each order credited
    to the campaign its customer engaged with last.

    The advertiser and the shop share hashed customer ids only, and a campaign's
    month with fewer than ``least_buyers`` buyers isn't released.
    """
    orders = _staged_orders(spark, root).filter(F.col("customer_id").isNotNull()).select(
        hashed_id("customer_id").alias("customer_hash"), "order_date", "total_amount")
    engagements = read_table(spark, root, "ad_engagements").select(
        hashed_id("customer_id").alias("customer_hash"), "campaign_id", "engaged_on", "engagement_id")
    by_buyer = (credited_orders(orders, engagements).filter(F.col("campaign_id").isNotNull())
                .groupBy("campaign_id", month_start("order_date").alias("order_month"), "customer_hash")
                .agg(F.sum("orders").alias("orders"), F.sum("order_value").alias("order_value")))
    return (by_buyer.groupBy("campaign_id", "order_month")
            .agg(F.count(F.lit(1)).alias("buyers"), F.sum("orders").alias("orders"),
                 F.sum("order_value").cast("decimal(38,2)").alias("order_value"))
            .filter(F.col("buyers") >= least_buyers))


def monthly_customer_churn(spark: SparkSession, root: str) -> DataFrame:
    """Active, new, returned and lost customers of each calendar month.

    A customer's active months each send one row to their own month and one to
    the next, where the customer counts as lost unless active again.
    """
    active = (_staged_orders(spark, root).filter(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("order_date").alias("month")).distinct())
    own = Window.partitionBy("customer_id").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    following = F.add_months("month", 1)

    def effect(month, active=0, new=0, returned=0, lost=0, previous=0):
        counts = {"active": active, "new": new, "returned": returned, "lost": lost, "previous": previous}
        return F.struct(month.alias("order_month"), *[
            (c if not isinstance(c, int) else F.lit(c)).cast("bigint").alias(n) for n, c in counts.items()])

    effects = active.withColumns({"_before": before, "_after": after}).select(F.inline(F.array(
        effect(F.col("month"), active=1, new=F.col("_before").isNull(),
               returned=F.coalesce(F.add_months("_before", 1) < F.col("month"), F.lit(False))),
        effect(following, lost=~F.col("_after").eqNullSafe(following), previous=1))))
    counts = effects.groupBy("order_month").agg(
        *[F.sum(c).alias(c) for c in ("active", "new", "returned", "lost", "previous")])
    calendar = months_between(active.agg(F.min("month").alias("lo"), F.max("month").alias("hi")), "lo", "hi", "order_month")
    return calendar.join(counts, "order_month", "left").fillna(0).select(
        "order_month", F.col("active").alias("active_customers"), F.col("new").alias("new_customers"),
        F.col("returned").alias("returned_customers"), F.col("lost").alias("lost_customers"),
        F.when(F.col("previous") > 0, F.col("lost") / F.col("previous")).alias("churn_rate"))


def customer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One profile per customer: lifetime orders and sales, the category with the
    largest sales, customers referred and campaigns engaged with.

    Each part is aggregated to one row per customer before it is joined, so no
    part multiplies another.
    """
    shoppers = read_table(spark, root, "shoppers")
    orders = _staged_orders(spark, root).filter(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "order_date")
    ordered = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("order_count"))
    items = retail.build_dim_products(read_table(spark, root, "catalog_items")).select("item_id", "category_name")
    by_category = (_sales(spark, root).select("order_id", "item_id", "net_amount")
                   .join(orders.select("order_id", "customer_id"), "order_id").join(items, "item_id", "left")
                   .groupBy("customer_id", "category_name").agg(F.sum("net_amount").alias("_net")))
    competes = F.col("category_name").isNotNull() & F.col("_net").isNotNull()
    bought = by_category.groupBy("customer_id").agg(
        F.sum("_net").cast("decimal(38,2)").alias("lifetime_net"),
        F.min(F.when(competes, F.struct(-F.col("_net"), "category_name")))["category_name"].alias("top_category"))
    referred = (shoppers.select(F.col("referred_by").alias("_by"), "customer_id").distinct()
                .groupBy(F.col("_by").alias("customer_id")).agg(F.count(F.lit(1)).alias("referred_customers")))
    engaged = (read_table(spark, root, "ad_engagements").select("customer_id", "campaign_id").distinct()
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("campaigns")))
    profiles = shoppers.select("customer_id").distinct()
    for part in (ordered, bought, referred, engaged):
        profiles = profiles.join(part, "customer_id", "left")
    return profiles.fillna(0, ["order_count", "referred_customers", "campaigns"]).select(
        "customer_id", "first_order", "last_order", "order_count", "lifetime_net", "top_category",
        "referred_customers", "campaigns")


# ---------------------------------------------------------------- items

def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How many orders hold both of two items, and how much more often than
    chance would have it (``lift``).

    The baskets are written once, since pairs, item counts and the number of
    baskets all come from them.
    """
    path = fresh_dir(spark, "baskets")
    _sales(spark, root).select("order_id", "item_id").distinct().write.parquet(path)
    baskets = spark.read.parquet(path)
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    holding = baskets.groupBy("item_id").agg(F.count(F.lit(1)).alias("baskets"))
    one, two = (baskets.select("order_id", F.col("item_id").alias(name)) for name in ("item_a", "item_b"))
    both = (one.join(two, "order_id").filter(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets_both")))
    for side in ("a", "b"):
        both = both.join(holding.select(F.col("item_id").alias(f"item_{side}"),
                                        F.col("baskets").alias(f"baskets_{side}")), f"item_{side}")
    by_chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return both.select("item_a", "item_b", "baskets_both", "baskets_a", "baskets_b",
                       (F.col("baskets_both").cast("double") * total / by_chance).alias("lift"))


# ---------------------------------------------------------------- suppliers

def delivery_times(shop_orders: DataFrame) -> DataFrame:
    """Microseconds from each order's first pending version to its first later
    delivered one; orders that lack either give no row."""
    status = F.lower(text.strip("order_status"))
    pending = F.min(F.when(F.col("_status") == "pending", F.col("updated_timestamp"))).over(Window.partitionBy("order_id"))
    versions = (shop_orders.filter(F.col("order_id").isNotNull())
                .select("order_id", status.alias("_status"), "updated_timestamp").distinct()
                .withColumn("_pending", pending))
    return (versions.filter((F.col("_status") == "delivered") & (F.col("updated_timestamp") > F.col("_pending")))
            .groupBy("order_id").agg(F.min(
                F.timestamp_diff("MICROSECOND", F.col("_pending"), F.col("updated_timestamp"))).alias("delivery_time")))


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every supplier with its orders, cancellations, returns, net sales and
    median delivery time, suppliers without orders included."""
    suppliers = retail.build_dim_suppliers(retail.stage_suppliers(read_table(spark, root, "supplier_feed")))
    shop_orders = read_table(spark, root, "shop_orders")
    net = _sales(spark, root).groupBy("order_id").agg(F.sum("net_amount").alias("_net"))
    orders = (retail.stage_orders(shop_orders).filter(F.col("supplier_id").isNotNull())
              .select("supplier_id", "order_id", F.upper(text.strip("order_status")).alias("_status"))
              .join(net, "order_id", "left").join(delivery_times(shop_orders), "order_id", "left"))
    served = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_if(F.col("_status") == "CANCELLED").alias("cancelled_orders"),
        F.count_if(F.col("_status") == "RETURNED").alias("returned_orders"),
        F.sum("_net").cast("decimal(38,2)").alias("total_net"))
    medians = quantiles(value_positions(orders, ["supplier_id"], "delivery_time"), ["supplier_id"], [0.5])
    return (suppliers.select("supplier_id", "supplier_name", "rating_band")
            .join(served, "supplier_id", "left").join(medians, "supplier_id", "left")
            .fillna(0, ["order_count", "cancelled_orders", "returned_orders"])
            .select("supplier_id", "supplier_name", "rating_band", "order_count", "cancelled_orders",
                    "returned_orders", "total_net",
                    (F.col("q0") / MICROSECONDS_PER_HOUR).alias("median_delivery_hours")))


# ---------------------------------------------------------------- restatements

def sales_month_restatements(spark: SparkSession, root: str) -> DataFrame:
    """What each month's report said about every sale month, and how that moved
    since the previous report, as late lines and corrections arrived.

    A sale's last version of each month adds its amount to that month's report
    and takes back the version before it. Summed by month, these changes are few,
    and each reaches all later reports.
    """
    lines = read_table(spark, root, "order_lines").withColumn("report_month", month_start("loaded_at"))
    latest = latest_per_key(lines, ["sale_id", "report_month"], [F.col("loaded_at").desc_nulls_last()], stable=False)
    known = retail.shape_sales(latest, "report_month").select(
        "sale_id", "report_month", F.struct(month_start("sale_date").alias("sale_month"), "net_amount").alias("now"))
    known = known.withColumn("before", F.lag("now").over(Window.partitionBy("sale_id").orderBy("report_month")))

    def counted(version: str, sign: int):
        amount = F.col(f"{version}.net_amount")
        return F.when(F.col(version).isNotNull(), F.struct(
            F.col(f"{version}.sale_month").alias("sale_month"), F.lit(sign).alias("sales"),
            F.when(amount.isNotNull(), sign).otherwise(0).alias("amounts"),
            F.coalesce(amount * sign, F.lit(0)).alias("net")))

    def summed(df: DataFrame) -> DataFrame:
        return df.groupBy("report_month", "sale_month").agg(*[F.sum(c).alias(c) for c in ("sales", "amounts", "net")])

    moves = summed(known.select("report_month", F.inline(F.array_compact(F.array(counted("now", 1), counted("before", -1))))))
    last = lines.agg(F.max("report_month")).scalar()
    reports = summed(moves.withColumn("report_month", F.explode(F.sequence("report_month", last, F.expr("interval 1 month")))))
    total = F.when(F.col("amounts") > 0, F.col("net")).cast("decimal(38,2)")
    previous = F.lag("total_net").over(Window.partitionBy("sale_month").orderBy("report_month"))
    return (reports.withColumn("total_net", total)
            .withColumn("net_change", (F.coalesce("total_net", F.lit(0)) - F.coalesce(previous, F.lit(0))).cast("decimal(38,2)"))
            .filter(F.col("sales") > 0)
            .select("report_month", "sale_month", F.col("sales").alias("sales_count"), "total_net", "net_change"))
