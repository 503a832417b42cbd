"""The whole retail model run builds what the single jobs build."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from millrace.plans import checks, refresh, retail
from millrace.sources.tables import read_table


def test_mart_refresh_counts_match_single_jobs(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    log = {r.model: r for r in refresh.retail_mart_refresh(spark, root).collect()}
    assert [log[m].step for m in ("seed_catalog_items", "stg_orders", "fact_orders",
                                  "pending_orders")] == sorted(
        log[m].step for m in ("seed_catalog_items", "stg_orders", "fact_orders", "pending_orders"))
    assert log["stg_orders"].rows == retail.stg_orders(spark, root).count()
    assert log["fact_sales"].rows == retail.fact_sales(spark, root).count()
    assert log["star_sales_report"].rows == retail.star_sales_report(spark, root).count()
    assert log["pending_orders"].rows == retail.pending_orders(spark, root).count()
    orphans = checks.relationship_tests(spark, root).filter(
        F.col("test") == "order_lines.item_id")
    fact_ids = retail.fact_sales(spark, root).select("item_id").distinct()
    assert log["relationships_fact_sales_item_id"].failures == orphans.join(
        fact_ids, F.col("key_value") == F.col("item_id"), "left_semi").count()
    assert all(r.status in ("OK", "PASS", "FAIL") for r in log.values())
    assert read_table(spark, root, "catalog_items").count() == log["seed_catalog_items"].rows
