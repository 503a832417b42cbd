"""Upkeep of the retail tables: surrogate ids for new rows, clustered
layouts, a calendar spine for reports, and the extreme sale lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import tables
from millrace.plans import retail
from millrace.session import fresh_dir
from millrace.sources.tables import read_table

# Orders dated before this day form the first load of the id sequence; the
# rest arrive in the second and continue it.
FIRST_LOAD_BEFORE = dt.date(2024, 1, 1)


def order_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Staged orders numbered ``order_sk`` 1, 2, ... by (order_date, order_id).

    The first load numbers the earlier orders and is written; the second
    numbers the later ones starting after the written table's maximum, as an
    identity column would. Neither load sends rows through one task.
    """
    staged = retail.stage_orders(read_table(spark, root, "shop_orders")).select(
        "order_id", "customer_id", "order_date", "total_amount")
    order = ["order_date", "order_id"]
    path = fresh_dir(spark, "order_ids")
    first = staged.filter(F.col("order_date") < F.lit(FIRST_LOAD_BEFORE))
    tables.assign_ids(first, order, "order_sk").write.parquet(path)
    current_max = spark.read.parquet(path).agg(F.max("order_sk")).first()[0] or 0
    later = staged.filter(~(F.col("order_date") < F.lit(FIRST_LOAD_BEFORE))
                          | F.col("order_date").isNull())
    tables.assign_ids(later, order, "order_sk", start=current_max + 1).write.mode(
        "append").parquet(path)
    return spark.read.parquet(path).select("order_sk", "order_id", "customer_id", "order_date",
                                           "total_amount")


def sale_line_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line with the highest and every one with the lowest net
    amount, ties kept."""
    fact = retail.build_fact_sales(read_table(spark, root, "order_lines"))
    return tables.extremes_with_ties(fact, "net_amount").select(
        "extreme", "sale_id", "order_id", "item_id", "sale_date", "net_amount")


def daily_sales_on_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Net sales per day on the full calendar of the sales period: a day
    without sales keeps its row with a zero count and a NULL total."""
    lines = read_table(spark, root, "order_lines")
    fact = retail.build_fact_sales(lines)
    daily = fact.groupBy(F.col("sale_date").alias("date_day")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("net_amount").cast("decimal(38,2)").alias("total_net"))
    spine = retail.build_dim_date(lines)
    return (tables.reindex(daily, ["date_day"], spine)
            .withColumn("sales_count", F.coalesce("sales_count", F.lit(0)).cast("bigint"))
            .select("date_day", "sales_count", "total_net"))


def clustered_sales_layout(spark: SparkSession, root: str, file_rows: int = 2_000_000) -> DataFrame:
    """Write the sales fact clustered by (sale_date, item_id) into files of
    about ``file_rows`` rows and report each file's date range and rows, so a reader can see
    which files a date filter skips."""
    fact = retail.build_fact_sales(read_table(spark, root, "order_lines"))
    files = -(-fact.count() // file_rows) or 1
    path = fresh_dir(spark, "fact_sales_clustered")
    tables.write_clustered(fact, path, ["sale_date", "item_id"], files=files)
    written = spark.read.parquet(path).withColumn("file_name", F.col("_metadata.file_name"))
    return written.groupBy("file_name").agg(
        F.min("sale_date").alias("first_sale_date"), F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("rows"))
