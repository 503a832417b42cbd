"""File ingest as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.ingest import ExtractLoader
from millrace.session import fresh_dir
from millrace.sources import extracts as ex
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.batches import run_available

EXTRACT_PATH_RE = r"^landing/[^/]+/orders_[^/]*\.csv(\.gz)?$"


def stream_file_ingest(spark: SparkSession, path: str, schema, pattern: str, target: str,
                       checkpoint: str, fmt: str = "csv", options: dict | None = None):
    """Load each file of ``path`` whose full path matches ``pattern`` once,
    as it arrives, into the Parquet table ``target``; the checkpoint records
    the files seen. Returns the finished query."""
    reader = spark.readStream.schema(schema).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    stream = reader.load(path)
    rows = (stream.withColumn("source_path", F.col("_metadata.file_path"))
                  .filter(F.col("source_path").rlike(pattern)))
    query = (rows.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def extract_manifest_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, root, "landed_files", max_files)


class ExtractAutoIngest:
    """Extract files picked up from a stream of folder listings.

    Only paths matching ``landing/<source>/orders_*.csv`` (or ``.csv.gz``)
    are taken, with no marker gate; the loader's ledger makes each path load
    once however often the listing repeats or the stream restarts.
    """

    def __init__(self, spark: SparkSession, work: str, lines: DataFrame):
        self.spark = spark
        self.work = work.rstrip("/")
        self.lines = lines
        self.loader = ExtractLoader(spark, f"{self.work}/load")

    def handle(self, listing: DataFrame, batch_id: int) -> None:
        files = listing.filter(F.col("path").rlike(EXTRACT_PATH_RE))
        if files.isEmpty():
            return
        self.loader.load(files, self.lines, gate=False, pattern=ex.ANY_EXTRACT_RE)

    def run(self, listing_stream: DataFrame) -> None:
        run_available(listing_stream, self.handle, f"{self.work}/_checkpoint")

    def landing(self) -> DataFrame:
        return self.loader.landing().drop("load_id")


def stream_order_extract_files(spark: SparkSession, root: str) -> DataFrame:
    job = ExtractAutoIngest(spark, fresh_dir(spark, "extract_stream"),
                            read_table(spark, root, "file_lines"))
    job.run(extract_manifest_stream(spark, root))
    return job.landing()
