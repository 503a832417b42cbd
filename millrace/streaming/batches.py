"""Idempotent micro-batch bookkeeping shared by the streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import read_or_empty


class BatchLedger:
    """Completed micro-batch ids of one stream, in a Parquet table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def batches(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, "batch_id bigint")

    def has(self, batch_id: int) -> bool:
        return not self.batches().filter(F.col("batch_id") == batch_id).isEmpty()

    def last(self) -> int | None:
        return self.batches().agg(F.max("batch_id")).first()[0]

    def record(self, batch_id: int) -> None:
        (self.spark.createDataFrame([(int(batch_id),)], "batch_id bigint").coalesce(1)
             .write.mode("append").parquet(self.path))


def run_available(stream: DataFrame, handler, checkpoint: str):
    """Run ``handler(batch_df, batch_id)`` over everything available now."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
