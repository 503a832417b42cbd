"""Helpers that several corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import fresh_dir


BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
# Texts and other long rows go to Python in batches of this size.
BATCHES = "8m"


def settle(df: DataFrame, name: str, batches: str | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The written table cuts the lineage: later steps that use it several times
    don't compute it again, and a lost executor costs only the running tasks.
    Python functions in ``df`` get batches of about the size ``batches``, such as
    ``8m``, unless the session has a limit of its own. Both Spark and the Python
    worker hold a batch whole, so long rows need smaller ones.
    """
    conf, path = df.sparkSession.conf, fresh_dir(df.sparkSession, name)
    limited = batches is not None and conf.get(BATCH_LIMIT, None) is None
    if limited:
        conf.set(BATCH_LIMIT, batches)
    try:
        df.write.parquet(path)
    finally:
        if limited:
            conf.unset(BATCH_LIMIT)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows that the driver has.

    They go to Spark as Arrow data. Plain Python rows would be converted by the
    executors, in Python workers of their own that then stay in memory.
    """
    fields = StructType.fromDDL(schema)
    types = to_arrow_schema(fields)
    columns = zip(*rows) if rows else [[] for _ in types]
    return spark.createDataFrame(
        pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, types)], schema=types), fields)


Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def trim_memory() -> None:
    """Give free memory of the C library back to the system, where it is one that can.

    NumPy's smaller arrays and tokenizers take theirs from there.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def giving_memory_back(work: Work) -> Work:
    """``work`` on the batches of a task, after which free memory goes back to the system.

    Python workers live on for later tasks and stages. Arrow and the C library would
    keep what the largest batches took, which the executor then lacks.
    """
    @wraps(work)
    def done(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim_memory()

    return done


def groups_for(rows: int, group_rows: int) -> int:
    """Number of groups that keeps each near ``group_rows`` rows."""
    return max(1, -(-rows // group_rows))


def unit_hash(seed: int, *columns: Column | str) -> Column:
    """A repeatable pseudo-random number from 0 up to 1, without it, for the given columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))
