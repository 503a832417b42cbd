"""Change capture, merges, incremental loads and type 2 history over the
order and customer tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.dates import month_start
from millrace.operators import changes
from millrace.operators.tables import sync_schema
from millrace.operators.windows import latest_per_key
from millrace.plans import retail
from millrace.session import fresh_dir
from millrace.sources.tables import read_or_empty, read_table

CUTOFF = dt.datetime(2024, 7, 1)
ORDER_STATE_COLS = ["order_id", "customer_id", "order_date", "order_status", "total_amount"]
ORDER_SET_COLS = ["order_status", "total_amount"]
AUDIT_AT = dt.datetime(2025, 1, 15)
SNAPSHOT_RUNS = [dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)]
SCD2_AT = dt.datetime(2024, 6, 30)

# Tie order of customer versions sharing one timestamp.
def customer_ties():
    return [F.col("email").desc_nulls_last(), F.col("customer_name").desc_nulls_last()]


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """The orders table that change feeds apply to: latest raw version per
    order, five columns."""
    return retail.latest_order_versions(shop_orders.drop("source_system", "comments")).select(*ORDER_STATE_COLS)


def _write_state(spark, df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def capture_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows between the orders as of mid-2024 and today's orders
    (without the orders whose id ends in 7)."""
    so = read_table(spark, root, "shop_orders")
    old = retail.latest_order_versions(so.filter(F.col("updated_timestamp") < F.lit(CUTOFF)))
    new = retail.latest_order_versions(so).filter(~F.col("order_id").endswith("7"))
    cap = changes.capture_changes(old, new, ["order_id"])
    return cap.select("order_id", "change_action", "order_status", "total_amount",
                      "updated_timestamp")


def apply_pending_changes(spark: SparkSession, target: DataFrame, feed: DataFrame, ledger: str) -> DataFrame:
    """One scheduled ``MERGE``: apply the changes whose ids the ``ledger``
    folder doesn't list yet, write the table's next state, then list them.

    A run that stops before its last step leaves the ledger as it was. The
    next one applies the same changes again, with the same result."""
    consumed = read_or_empty(spark, ledger, "change_id long, batch_id long")
    pending = feed.join(consumed, "change_id", "left_anti")
    next_state = _write_state(spark, changes.apply_changes(target, pending, ["order_id"], ORDER_SET_COLS),
                              "orders_state")
    pending.select("change_id", "batch_id").distinct().write.mode("append").parquet(ledger)
    return next_state


def apply_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """The orders table after its first merge of the change feed."""
    target = _write_state(spark, current_orders(read_table(spark, root, "shop_orders")), "orders_state")
    return apply_pending_changes(spark, target, read_table(spark, root, "order_changes"),
                                 fresh_dir(spark, "order_changes_consumed"))


def change_audit(spark, root):
    feed = read_table(spark, root, "order_changes")
    audit = changes.change_audit(feed, "order_id", ["order_status", "total_amount"])
    return audit.select("change_id", "order_id", "action",
                        F.col("before_order_status").alias("before_status"),
                        F.col("before_total_amount").alias("before_amount"),
                        F.col("after_order_status").alias("after_status"),
                        F.col("after_total_amount").alias("after_amount"))


def orders_state_as_of(spark, root, at: dt.datetime = AUDIT_AT):
    target = current_orders(read_table(spark, root, "shop_orders"))
    return changes.state_as_of(target, read_table(spark, root, "order_changes"),
                               ["order_id"], ORDER_SET_COLS, at)


def restore_orders(spark, root):
    past = orders_state_as_of(spark, root)
    target = current_orders(read_table(spark, root, "shop_orders"))
    current = changes.apply_changes(target, read_table(spark, root, "order_changes"),
                                    ["order_id"], ORDER_SET_COLS)
    return changes.restore_rows(past, current, ["order_id"])


def order_version_order():
    return [F.col("updated_timestamp").desc_nulls_last(), F.col("order_status").desc_nulls_last(),
            F.col("total_amount").desc_nulls_last()]


def incremental_merge_orders(spark, root):
    """Two runs of a high-water-mark upsert on ``updated_timestamp``."""
    so = read_table(spark, root, "shop_orders").filter(F.col("order_id").isNotNull())
    empty = spark.createDataFrame([], so.schema)
    run1 = changes.incremental_merge(empty, so.filter(F.col("updated_timestamp") < F.lit(CUTOFF)),
                                     ["order_id"], "updated_timestamp", order_version_order())
    target = _write_state(spark, run1, "orders_incremental")
    run2 = changes.incremental_merge(target, so, ["order_id"], "updated_timestamp",
                                     order_version_order())
    return _write_state(spark, run2, "orders_incremental")


def fact_sales_lookback_merge(spark: SparkSession, root: str) -> DataFrame:
    """Run 1 loads lines landed before mid-2024; run 2 re-reads the last 90
    days of sale dates and merges them."""
    lines = read_table(spark, root, "order_lines")
    target = retail.refresh_sales_table(spark, lines.filter(F.col("loaded_at") < F.lit(CUTOFF)))
    return retail.refresh_sales_table(spark, lines, target).drop("loaded_at")


def sync_schema_fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """The same two runs, with a model that changes in between: it drops
    ``promo_code`` and adds ``updated_timestamp``, the load time of the line.

    The stored table takes over the model's columns without loading its older
    rows again, so these have no ``updated_timestamp``."""
    lines = read_table(spark, root, "order_lines")
    target = retail.refresh_sales_table(spark, lines.filter(F.col("loaded_at") < F.lit(CUTOFF)))
    delta = (retail.shape_sales(changes.lookback_slice(target, lines, "sale_date", 90), "loaded_at")
             .drop("promo_code").withColumn("updated_timestamp", F.col("loaded_at")))
    merged = latest_per_key(sync_schema(target, delta).unionByName(delta), ["sale_id"],
                            [F.col("loaded_at").desc_nulls_last(), F.col("updated_timestamp").desc_nulls_last()],
                            stable=False)
    return _write_state(spark, merged.drop("loaded_at"), "fact_sales")


def incremental_append_lines(spark, root):
    lines = read_table(spark, root, "order_lines")
    empty = spark.createDataFrame([], lines.schema)
    run1 = changes.incremental_append(empty, lines.filter(F.col("loaded_at") < F.lit(CUTOFF)),
                                      "loaded_at")
    target = _write_state(spark, run1, "order_lines_append")
    return _write_state(spark, changes.incremental_append(target, lines, "loaded_at"),
                        "order_lines_append")


SCD2_KEEP = ["customer_name", "region", "email", "loyalty_score"]


def scd2_shoppers_timestamp(spark, root):
    shoppers = read_table(spark, root, "shoppers")
    return changes.scd2_from_versions(shoppers, "customer_id", "updated_timestamp",
                                      customer_ties(), SCD2_KEEP)


def scd2_shoppers_check(spark, root):
    shoppers = read_table(spark, root, "shoppers")
    return changes.scd2_check(shoppers, "customer_id", "updated_timestamp", ["email", "region"],
                              SNAPSHOT_RUNS, customer_ties())


def scd2_as_of(spark, root, at: dt.datetime = SCD2_AT):
    history = scd2_shoppers_timestamp(spark, root)
    return changes.scd2_as_of(history, at).select(
        "customer_id", "customer_name", "region", "email", "loyalty_score", "valid_from")


def sales_by_customer_version(fact_sales: DataFrame, stg_orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Sales totals per customer and day with the customer's ``version`` as it
    stood when the day began; NULL without a known customer or version.

    Sales are first reduced to one row per customer and day, versions to the
    last one that each day begins with. A customer's timeline then has two rows
    a day at most, however many sales or versions there are, and the version
    carries forward along it without a range join.
    """
    daily = (fact_sales.select("order_id", "sale_date", "net_amount")
             .join(stg_orders.select("order_id", "customer_id"), "order_id", "left")
             .groupBy("customer_id", "sale_date")
             .agg(F.count(F.lit(1)).alias("sales_count"), F.sum("net_amount").alias("total_net")))
    # A version from midnight counts on that day, a later one from the next.
    started = F.to_date("updated_timestamp")
    first_day = F.when(started.cast("timestamp_ntz") == F.col("updated_timestamp"), started).otherwise(F.date_add(started, 1))
    versions = latest_per_key(shoppers.withColumn("_day", first_day), ["customer_id", "_day"],
                              [F.col("updated_timestamp").desc_nulls_last(), *customer_ties()])
    timeline = (daily.withColumn("_day", F.col("sale_date"))
                .unionByName(versions.filter(F.col("customer_id").isNotNull()).select(
                    "customer_id", "_day", F.struct("loyalty_score", "region").alias("version")),
                    allowMissingColumns=True))
    so_far = Window.partitionBy("customer_id").orderBy("_day")
    return (timeline.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
            .filter(F.col("sales_count").isNotNull()).drop("_day"))


def segment_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales by loyalty tier and region, each customer counted as they
    stood on the day of the sale. A later change never moves earlier sales."""
    sales = sales_by_customer_version(
        retail.build_fact_sales(read_table(spark, root, "order_lines")),
        retail.stage_orders(read_table(spark, root, "shop_orders")), read_table(spark, root, "shoppers"))
    sales = sales.withColumn("_score", F.coalesce("version.loyalty_score", F.lit(0)))
    return (sales.groupBy(month_start("sale_date").alias("sale_month"),
                          F.when(F.col("version").isNotNull(), retail.loyalty_tier("_score")).alias("loyalty_tier"),
                          F.lower(text.strip("version.region")).alias("region"))
            .agg(F.sum("sales_count").alias("sales_count"),
                 F.sum("total_net").cast("decimal(38,2)").alias("total_net")))


def fact_sales_drift(spark: SparkSession, root: str) -> DataFrame:
    """Sales that the incremental fact misses or holds in an outdated version,
    compared with a full rebuild in every column, NULL equal to NULL."""
    full = retail.build_fact_sales(read_table(spark, root, "order_lines"))
    incremental = fact_sales_lookback_merge(spark, root)
    held = incremental.select("sale_id", F.col("net_amount").alias("incremental_net"), F.lit(True).alias("_held"))
    return (full.exceptAll(incremental.select(full.columns)).join(held, "sale_id", "left")
            .select("sale_id", F.when(F.col("_held"), "outdated").otherwise("missing").alias("drift"),
                    "sale_date", F.col("net_amount").alias("full_net"), "incremental_net"))


def refresh_daily_sales_summary(spark, root):
    """The daily summary stored from the earlier loads is refreshed from the
    lines landed since: new versions add, the versions they replace retract."""
    lines = read_table(spark, root, "order_lines")
    early = retail.build_fact_sales(lines.filter(F.col("loaded_at") < F.lit(CUTOFF)))
    stored_path = fresh_dir(spark, "daily_sales_summary")
    changes.summarize(early, ["sale_date"], ["net_amount"]).write.parquet(stored_path)
    fact_path = fresh_dir(spark, "fact_sales")
    early.write.parquet(fact_path)
    stored, early_fact = spark.read.parquet(stored_path), spark.read.parquet(fact_path)
    added = retail.build_fact_sales(lines.filter(F.col("loaded_at") >= F.lit(CUTOFF)))
    retracted = early_fact.join(added.select("sale_id"), "sale_id", "left_semi")
    fresh = changes.refresh_summary(stored, added, retracted, ["sale_date"], ["net_amount"])
    return fresh.select(
        "sale_date", F.col("_rows").cast("bigint").alias("sales_count"),
        F.when(F.col("net_amount_n") > 0, F.col("net_amount_sum")).cast("decimal(38,2)")
         .alias("total_net"))
