"""Repeated merge of a change feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import changes
from millrace.plans.history import ORDER_SET_COLS, current_orders
from millrace.session import fresh_dir
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.batches import BatchLedger, run_available


class ChangeMerge:
    """A table kept current from a change stream.

    A micro-batch writes only its own changes, under its own id, and then
    records the id. A retried one writes them again; one already recorded is
    skipped; a micro-batch without rows writes nothing. Readers apply the
    recorded changes to the starting table, feed batch by feed batch, in one
    pass. A job started from ``state()`` in a new folder begins with no changes.
    """

    def __init__(self, spark: SparkSession, work: str, start: DataFrame, keys, set_cols):
        self.spark = spark
        self.work = work.rstrip("/")
        self.keys = list(keys)
        self.set_cols = list(set_cols)
        self.ledger = BatchLedger(spark, f"{self.work}/_ledger")
        start.write.parquet(f"{self.work}/start")

    def state(self) -> DataFrame:
        start = self.spark.read.parquet(f"{self.work}/start")
        recorded = self.ledger.batches().select(F.col("batch_id").alias("_micro_batch"))
        if recorded.isEmpty():
            return start
        applied = self.spark.read.parquet(f"{self.work}/changes/b_*").join(recorded, "_micro_batch", "left_semi")
        return changes.apply_change_batches(start, applied, self.keys, self.set_cols)

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.has(batch_id) or batch.isEmpty():
            return
        (batch.withColumn("_micro_batch", F.lit(batch_id).cast("bigint"))
              .write.mode("overwrite").parquet(f"{self.work}/changes/b_{batch_id}"))
        self.ledger.record(batch_id)

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.merge_batch, f"{self.work}/_checkpoint")


def order_change_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, root, "order_changes", max_files)


def stream_apply_order_changes(spark: SparkSession, root: str) -> DataFrame:
    start = current_orders(read_table(spark, root, "shop_orders"))
    job = ChangeMerge(spark, fresh_dir(spark, "orders_stream"), start, ["order_id"], ORDER_SET_COLS)
    job.run(order_change_stream(spark, root))
    return job.state()
