"""Customer feed jobs: staging, the customer dimension and the curated
customers task."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.operators import quality
from millrace.operators.cleanse import standardize_customer_feed
from millrace.plans.retail import latest_customer_versions, stage_orders
from millrace.session import fresh_dir
from millrace.sources.tables import read_table

AS_OF = dt.date(2025, 1, 1)
RECENT_DAYS = 1095
SECOND_RUN_FROM = dt.datetime(2024, 7, 1)


def clean_customer_feed(spark, root):
    return standardize_customer_feed(read_table(spark, root, "customer_feed"))


def enrich_customers(staged: DataFrame, as_of: dt.date = AS_OF, days: int = RECENT_DAYS) -> DataFrame:
    """Recent joiners with mail domain, customer type and loyalty category."""
    joined = F.to_date("join_date", "dd-MMM-yyyy")
    pts = F.col("loyalty_points")
    category = (F.when(pts.isNull(), "Unknown").when(pts < 5000, "Bronze")
                 .when(pts < 10000, "Silver").otherwise("Gold"))
    return (staged.filter(joined >= F.date_sub(F.lit(as_of), days))
                  .withColumns({
                      "mail_domain": text.mail_domain("email"),
                      "customer_type": F.when(F.col("customer_id").startswith("C"), "Regular")
                                        .otherwise("Walk-in"),
                      "loyalty_category": category}))


def customer_feed_etl(spark: SparkSession, root: str) -> DataFrame:
    """Stage the feed and write it; report NULL counts, length and email
    checks (removing nothing); write and return the customer dimension."""
    feed = read_table(spark, root, "customer_feed")
    work = fresh_dir(spark, "customer_feed_etl")
    standardize_customer_feed(feed).write.parquet(f"{work}/staged")
    staged = spark.read.parquet(f"{work}/staged")
    quality.null_profile(feed).write.parquet(f"{work}/checks/null_profile")
    quality.length_failures(feed, "customer_id", {"pincode": 6, "mobile": 10}).write.parquet(
        f"{work}/checks/length")
    quality.check_email(feed, "email").select("customer_id", "email").write.parquet(
        f"{work}/checks/email")
    enrich_customers(staged).write.parquet(f"{work}/dimension")
    return spark.read.parquet(f"{work}/dimension")


def customer_feed_length_check(spark, root):
    feed = read_table(spark, root, "customer_feed")
    return quality.length_failures(feed, "customer_id", {"pincode": 6, "mobile": 10}).select(
        "customer_id", "column_name", "value", F.col("length").cast("int"))


def customer_feed_email_check(spark, root):
    return quality.check_email(read_table(spark, root, "customer_feed"), "email").select(
        "customer_id", "email")


def reconcile_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct customer id and which systems know it: customer master,
    orders, advertising. Ids compare exactly. All three are told apart in one
    aggregate, so each id is shuffled once."""
    systems = {"in_shoppers": "shoppers", "in_orders": "shop_orders", "in_ads": "ad_engagements"}
    ids = [read_table(spark, root, table).select("customer_id", F.lit(flag).alias("_system"))
           for flag, table in systems.items()]
    return (reduce(DataFrame.unionByName, ids).filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(*[F.bool_or(F.col("_system") == flag).alias(flag) for flag in systems]))


def curate_customers(landed: DataFrame, base: DataFrame, spend: DataFrame) -> DataFrame:
    """Union the landed customer versions with the ``base`` customers curated
    before: a landed customer replaces its base row. Active ones stay, with the
    name in upper case and the order ``spend``, above 1000 Premium, otherwise Regular."""
    latest = latest_customer_versions(landed).select(
        F.col("customer_id").alias("id"), F.upper("customer_name").alias("name"), "is_active")
    kept = base.select("id", "name").join(latest, "id", "left_anti").withColumn("is_active", F.lit(True))
    spent = F.coalesce("spend", F.lit(0)).cast("double")
    return (latest.unionByName(kept).filter("is_active")
            .join(spend.withColumnRenamed("customer_id", "id"), "id", "left")
            .select("id", "name", spent.alias("spend"), F.when(spent > 1000, "Premium").otherwise("Regular").alias("tier")))


def curated_customers(spark: SparkSession, root: str) -> DataFrame:
    """Two runs of the scheduled curation: the first takes the customer versions
    landed before mid-2024, the second those landed since, with the first run's
    table as base. Each writes the curated table anew and appends to the run log."""
    shoppers = read_table(spark, root, "shoppers")
    spend = (stage_orders(read_table(spark, root, "shop_orders"))
             .groupBy("customer_id").agg(F.sum("total_amount").alias("spend")))
    early = F.col("updated_timestamp") < F.lit(SECOND_RUN_FROM)
    work = fresh_dir(spark, "curated_customers")
    base = spark.createDataFrame([], "id string, name string")
    for run, landed in enumerate((shoppers.filter(early), shoppers.filter(~early)), 1):
        curate_customers(landed, base, spend).write.parquet(f"{work}/run_{run}")
        base = spark.read.parquet(f"{work}/run_{run}")
        log = spark.createDataFrame([(run, "SUCCESS", "curated customers refreshed")],
                                    "run int, status string, message string")
        (log.withColumn("run_timestamp", F.current_timestamp().cast("timestamp_ntz"))
            .write.mode("append").parquet(f"{work}/pipeline_logs"))
    return base
