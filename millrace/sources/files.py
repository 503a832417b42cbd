"""Folder listings and delimited-file loads.

A listing is a table of file metadata read by Spark, not a driver-side walk
of the folder, so it scales with the number of files like any other scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COL = "_corrupt_record"


def list_files(spark: SparkSession, path: str, pattern: str | None = None,
               recursive: bool = True) -> DataFrame:
    """``LIST``: one row per file under ``path`` (``path``, ``file_name``,
    ``size_bytes``, ``modified_at``), optionally only full paths matching
    the regular expression ``pattern``. File contents are not read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
             .load(path).select(F.col("path"), F.col("length").alias("size_bytes"),
                                F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))
    files = files.withColumn("file_name", F.regexp_extract("path", r"([^/]+)$", 1))
    if pattern:
        files = files.filter(F.col("path").rlike(pattern))
    return files.select("path", "file_name", "size_bytes", "modified_at")


def load_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
             header: bool = True, delimiter: str = ",", null_tokens: Sequence[str] = ("",),
             skip_bad_rows: bool = False) -> DataFrame:
    """Delimited files read by column position into ``schema``.

    Every token in ``null_tokens`` reads as NULL in text columns. With
    ``skip_bad_rows`` a row whose field count or types do not fit is left
    out and the others load (``ON_ERROR = CONTINUE``); without it the first
    bad row fails the load when the rows are read. Each row carries its
    ``source_path``.
    """
    fields = list(schema.fields)
    read_schema = T.StructType(fields + [T.StructField(CORRUPT_COL, T.StringType())])
    reader = (spark.read.schema(read_schema if skip_bad_rows else schema)
              .option("header", header).option("sep", delimiter)
              .option("mode", "PERMISSIVE" if skip_bad_rows else "FAILFAST")
              .option("columnNameOfCorruptRecord", CORRUPT_COL))
    rows = reader.csv(path).withColumn("source_path", F.col("_metadata.file_path"))
    tokens = [t for t in null_tokens if t != ""]
    if tokens:
        rows = rows.withColumns({
            f.name: F.when(F.col(f.name).cast("string").isin(tokens), F.lit(None).cast(f.dataType))
                     .otherwise(F.col(f.name)) for f in fields if isinstance(f.dataType, T.StringType)})
    if skip_bad_rows:
        rows = rows.filter(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL)
    return rows
