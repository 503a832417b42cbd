"""A whole run of the retail model: seeds, staging, dimensions, facts,
snapshots, data tests and report marts, each built from the ones before it.

Every model is written to its own folder under the run's work folder and
read back before anything downstream uses it, so a later model scans a
written table instead of recomputing its parents, and a lost executor costs
at most the model being built. The run returns its log: one row per model
with its kind, parents, row count and, for tests, the failing rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import changes, quality
from millrace.plans import history, retail
from millrace.session import fresh_dir
from millrace.sources.tables import Warehouse

LOG_SCHEMA = ("step int, model string, kind string, depends_on string, rows bigint, "
              "failures bigint, status string")


class ModelRun:
    """Builds models in the order they are declared and keeps the log."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.tables: dict[str, DataFrame] = {}
        self.entries: list[tuple] = []

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def build(self, name: str, kind: str, depends_on: Sequence[str],
              make: Callable[..., DataFrame]) -> DataFrame:
        """Materialize ``make(*parents)`` as model ``name``."""
        table = self._write(name, make(*[self.tables[d] for d in depends_on]))
        self.tables[name] = table
        self.entries.append((len(self.entries) + 1, name, kind, ",".join(depends_on),
                             table.count(), None, "OK"))
        return table

    def test(self, name: str, depends_on: Sequence[str],
             failing: Callable[..., DataFrame]) -> None:
        """Run a data test: ``failing(*parents)`` returns the failing rows,
        written out so they can be inspected; the test passes at zero."""
        rows = self._write(f"tests/{name}", failing(*[self.tables[d] for d in depends_on])).count()
        self.entries.append((len(self.entries) + 1, name, "test", ",".join(depends_on),
                             rows, rows, "PASS" if rows == 0 else "FAIL"))

    def log(self) -> DataFrame:
        return self.spark.createDataFrame(self.entries, LOG_SCHEMA)


def _not_null(col: str):
    return lambda df: df.filter(F.col(col).isNull())


def _unique(*cols: str):
    return lambda df: quality.check_unique(df, list(cols))


def _orphans(child_col: str, parent_col: str):
    def failing(child: DataFrame, parent: DataFrame) -> DataFrame:
        return quality.check_relationships(child, child_col, parent, parent_col)
    return failing


def retail_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run every retail model over the landing tables in ``root``."""
    wh = Warehouse(spark, root)
    run = ModelRun(spark, fresh_dir(spark, "retail_mart"))

    run.build("seed_catalog_items", "seed", [], lambda: wh.catalog_items)

    run.build("stg_orders", "staging", [], lambda: retail.stage_orders(wh.shop_orders))
    run.build("stg_customers", "staging", [], lambda: retail.stage_customers(wh.shoppers))
    run.build("stg_suppliers", "staging", [], lambda: retail.stage_suppliers(wh.supplier_feed))

    run.build("dim_customers", "dimension", ["stg_customers"], retail.build_dim_customers)
    run.build("dim_suppliers", "dimension", ["stg_suppliers"], retail.build_dim_suppliers)
    run.build("dim_products", "dimension", ["seed_catalog_items"], retail.build_dim_products)
    run.build("dim_date", "dimension", [], lambda: retail.build_dim_date(wh.order_lines))

    run.build("fact_sales", "fact", [], lambda: retail.build_fact_sales(wh.order_lines))
    run.build("fact_orders", "fact", ["stg_orders"], retail.build_fact_orders)

    run.build("snapshot_shoppers", "snapshot", [], lambda: changes.scd2_check(
        wh.shoppers, "customer_id", "updated_timestamp", ["email", "region"],
        history.SNAPSHOT_RUNS, history.customer_ties()))

    run.test("not_null_stg_orders_customer_id", ["stg_orders"], _not_null("customer_id"))
    run.test("unique_fact_sales_sale_id", ["fact_sales"], _unique("sale_id"))
    run.test("unique_dim_suppliers_supplier_key", ["dim_suppliers"], _unique("supplier_key"))
    run.test("relationships_fact_sales_item_id", ["fact_sales", "dim_products"],
             _orphans("item_id", "item_id"))
    run.test("relationships_fact_orders_customer_id", ["fact_orders", "dim_customers"],
             _orphans("customer_id", "customer_id"))
    run.test("not_null_fact_sales_quantity", ["fact_sales"], _not_null("quantity"))

    run.build("sales_performance", "mart", ["fact_sales"], retail.sales_performance_report)
    run.build("pending_orders", "mart", ["fact_orders", "fact_sales"], retail.pending_orders_report)
    run.build("star_sales_report", "mart", ["fact_sales", "stg_orders", "dim_products"],
              retail.star_sales)
    run.build("regional_sales_summary", "mart", ["stg_orders"], retail.regional_sales)
    run.build("top_customers_by_spend", "mart", ["stg_orders"], retail.top_customers)
    return run.log()
