"""Governed views, extracts and releases over the retail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import governance as gov
from millrace.plans.retail import stage_customers, stage_orders
from millrace.session import fresh_dir
from millrace.sources.tables import read_table

ANALYST = gov.Caller(user="ANALYST_USER", role="ANALYST")
EAST_SALES = gov.Caller(user="EAST_REP", role="EAST_SALES_ROLE")
SHOPPER_USER = gov.Caller(user="C0000000001", role="CUSTOMER")
REGION_GRANTS = {"EAST_SALES_ROLE": "East", "WEST_SALES_ROLE": "West",
                 "NORTH_SALES_ROLE": "North"}


def _stg_orders(spark, root):
    return stage_orders(read_table(spark, root, "shop_orders"))


def mask_customers_for_role(spark, root, caller: gov.Caller = ANALYST):
    shoppers = read_table(spark, root, "shoppers")
    return shoppers.select(
        "customer_id", "customer_name",
        gov.mask_full("email", caller).alias("email"),
        gov.mask_partial("phone_number", caller).alias("phone_number"), "region")


def row_access_by_role(spark, root, caller: gov.Caller = EAST_SALES):
    visible = gov.row_access_by_role(_stg_orders(spark, root), "shipping_region", caller,
                                     REGION_GRANTS, spark)
    return visible.select("order_id", "customer_id", "order_date", "total_amount",
                          "shipping_region")


def row_access_by_user(spark, root, caller: gov.Caller = SHOPPER_USER):
    return gov.row_access_by_user(_stg_orders(spark, root), "customer_id", caller).select(
        "order_id", "customer_id", "order_date", "order_status", "total_amount")


def governed_view(spark, root, caller: gov.Caller = EAST_SALES):
    """Row policy on the unmasked region first, then contact masking."""
    stg = stage_customers(read_table(spark, root, "shoppers"))
    visible = gov.row_access_by_role(stg, "region", caller, REGION_GRANTS, spark)
    return visible.select(
        "customer_id", "customer_name", "customer_type", "region",
        gov.mask_full("email", caller).alias("email"),
        gov.mask_partial("phone_number", caller).alias("phone_number"))


def aggregate_min_group(spark, root, caller: gov.Caller = ANALYST, k: int = 5):
    out = gov.aggregate_min_group(
        _stg_orders(spark, root), ["customer_id"],
        {"order_count": F.count(F.lit(1)),
         "total_amount": F.sum("total_amount").cast("decimal(38,2)")}, k, caller)
    return out.select("customer_id", "is_remainder", F.col("order_count").cast("bigint"),
                      F.col("total_amount").cast("decimal(38,2)"))


def aggregate_min_entities(spark, root, k: int = 25):
    out = gov.aggregate_min_entities(
        _stg_orders(spark, root), ["shipping_region"],
        {"order_count": F.count(F.lit(1)), "customer_count": F.count_distinct("customer_id"),
         "total_amount": F.sum("total_amount").cast("decimal(38,2)")}, "customer_id", k)
    return out.select("shipping_region", "is_remainder", F.col("order_count").cast("bigint"),
                      F.col("customer_count").cast("bigint"),
                      F.col("total_amount").cast("decimal(38,2)"))


def clean_room_overlap(spark, root, k: int = 10):
    stg = _stg_orders(spark, root).filter(F.col("customer_id").isNotNull())
    spend = stg.groupBy("customer_id").agg(F.sum("total_amount").alias("spend"))
    ads = read_table(spark, root, "ad_engagements")
    return gov.clean_room_overlap(spend, ads, "customer_id", "campaign_id", "spend", k)


def classify_columns(spark, root):
    parts = [gov.classify_columns(read_table(spark, root, t), t)
             for t in ("shoppers", "customer_feed")]
    return parts[0].unionByName(parts[1])


def mask_classified(spark: SparkSession, root: str, caller: gov.Caller = ANALYST) -> DataFrame:
    """Classify both customer tables, mask every tagged column by its tag's
    policy and write the static masked copies; returns the masked shoppers.

    Only the tag table (one row per column) reaches the driver.
    """
    work = fresh_dir(spark, "masked")
    out = None
    for t in ("shoppers", "customer_feed"):
        df = read_table(spark, root, t)
        tags = {r.column_name: r.semantic_type
                for r in gov.classify_columns(df, t).collect() if r.semantic_type}
        gov.mask_classified(df, tags, caller).write.mode("overwrite").parquet(f"{work}/{t}")
        if out is None:
            out = spark.read.parquet(f"{work}/{t}")
    return out


def encrypt_columns(spark, root, key: bytes | None = None):
    """Shoppers with email and phone encrypted under the caller's key, or the
    one that ``spark.millrace.encryption.key`` holds as hex; one is required."""
    key = key or bytes.fromhex(spark.conf.get("spark.millrace.encryption.key", ""))
    if not key:
        raise ValueError("no encryption key: pass one or set spark.millrace.encryption.key")
    shoppers = read_table(spark, root, "shoppers").select(
        "customer_id", "customer_name", "region", "email", "phone_number")
    return gov.encrypt_columns(shoppers, ["email", "phone_number"], key)
