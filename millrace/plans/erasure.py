"""Privacy erasure: remove deactivated customers from every table that names them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.tables import write_changed
from millrace.session import fresh_dir
from millrace.sources.tables import read_table


def customers_to_erase(shoppers: DataFrame) -> DataFrame:
    """Customers whose every version is inactive; one active or unknown
    version keeps the customer."""
    active = F.max(F.coalesce("is_active", F.lit(True)))
    return (shoppers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(active.alias("_active")).filter(~F.col("_active")).select("customer_id"))


def _marked(table: DataFrame, column: str, erased: DataFrame, mark: str) -> DataFrame:
    """``table`` with the flag ``mark``, true where ``column`` names an erased customer."""
    named = erased.select(F.col("customer_id").alias("_erased_id"), F.lit(True).alias(mark))
    return table.join(named, F.col(column) == F.col("_erased_id"), "left").drop("_erased_id")


def erase_from_tables(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the four tables of ``root`` that name customers to the new folder
    ``target``, without those to be erased.

    Their customer, city and advertising rows go. Their orders stay without
    customer and comments, and customers whom they referred lose the reference.
    Returns one row per table with the rows before, deleted, updated and after.
    The counts come from the passes that write, and the written tables can be the
    ``root`` of the next run, which finds nothing left to do.
    """
    erased_path = fresh_dir(spark, "erased_customers")
    customers_to_erase(read_table(spark, root, "shoppers")).write.parquet(erased_path)
    erased = spark.read.schema("customer_id string").parquet(erased_path)
    owner, referrer = F.col("_erased"), F.col("_referrer_erased")
    keep = F.lit(False)
    rules = {   # table: rows to delete, rows to update, columns that these lose
        "shoppers": (owner, referrer, ["referred_by"]),
        "shop_orders": (keep, owner, ["customer_id", "comments"]),
        "shopper_cities": (owner, keep, []),
        "ad_engagements": (owner, keep, []),
    }
    report = []
    for name, (deleted, updated, emptied) in rules.items():
        table = read_table(spark, root, name)
        marked = _marked(table, "customer_id", erased, "_erased")
        if name == "shoppers":
            marked = _marked(marked, "referred_by", erased, "_referrer_erased")
        nothing = {c: F.lit(None).cast(table.schema[c].dataType) for c in emptied}
        path = f"{target}/{name}.parquet"
        counts = write_changed(marked, path, table.columns, deleted, updated, nothing)
        report.append((name, *counts, spark.read.parquet(path).count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_deleted bigint, "
                                         "rows_updated bigint, rows_after bigint")


def erase_customers(spark: SparkSession, root: str) -> DataFrame:
    """Erase deactivated customers and report what changed in each table."""
    return erase_from_tables(spark, root, fresh_dir(spark, "after_erasure"))
