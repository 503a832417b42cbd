"""Read the landing tables of a warehouse folder.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, be it one file or a folder of many."""
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A streamed path must be a folder, but a pattern may match a file too.
    return reader.parquet(f"{root.rstrip('/')}/{{{name}}}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet at ``path`` read with ``schema``; an empty frame of that schema
    while nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Warehouse:
    """Lazy access to the tables under one folder: ``wh.shop_orders``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
