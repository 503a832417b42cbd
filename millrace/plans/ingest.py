"""File loading jobs over the landing folder: readiness gate, load once
with a ledger, quarantine, validation runs and per-file history."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import parse_date_strict
from millrace.operators.cleanse import normalize_flag
from millrace.operators.windows import latest_per_key
from millrace.session import fresh_dir
from millrace.sources import extracts as ex
from millrace.sources.tables import read_or_empty, read_table

AS_OF = dt.datetime(2025, 1, 1)
LEDGER_CUTOFF = dt.datetime(2024, 12, 15)
TODAY = dt.date(2024, 12, 31)


class CommittedLoads:
    """Tables that loads write part by part under the folder ``work``.

    Each load writes its rows under its own id, and a row in ``commits`` last.
    Only committed loads are read: what a stopped load left behind doesn't count.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")

    def _committed(self, table: str, columns: str) -> DataFrame:
        loads = read_or_empty(self.spark, f"{self.work}/commits", "load_id string")
        rows = read_or_empty(self.spark, f"{self.work}/{table}", f"{columns}, load_id string")
        return rows.join(loads, "load_id", "left_semi")

    def _commit(self, load_id: str) -> None:
        (self.spark.createDataFrame([(load_id,)], "load_id string").coalesce(1)
             .write.mode("append").parquet(f"{self.work}/commits"))


class ExtractLoader(CommittedLoads):
    """Loads ready extracts once into a landing table.

    ``work`` holds ``files`` (the paths each load takes), ``landing`` (good
    rows) and ``quarantine`` (bad lines with column and reason). The files of a
    stopped load are loaded again.
    """

    def ledger(self) -> DataFrame:
        return self._committed("files", "source_path string")

    def landing(self) -> DataFrame:
        return self._committed("landing", (
            "source_path string, line_no bigint, id bigint, custid string, orderdate string, "
            "amount bigint, status string, updated_at timestamp_ntz, comments string, "
            "source_system string"))

    def load(self, manifest: DataFrame, lines: DataFrame, force: bool = False,
             gate: bool = True, pattern: str = ex.DATA_FILE_RE) -> int:
        """Load the not yet loaded extracts of ``manifest`` (only those with
        their marker when ``gate``); returns the number of files loaded.
        ``force`` appends files again that are loaded already."""
        files = ex.ready_extracts(manifest) if gate else ex.extracts(manifest, pattern)
        if not force:
            files = files.join(self.ledger(), "source_path", "left_anti")
        load_id = uuid.uuid4().hex
        taken = f"{self.work}/files/load_id={load_id}"
        files.write.parquet(taken)
        batch = self.spark.read.schema(files.schema).parquet(taken)
        count = batch.count()
        if not count:
            return 0
        parsed = ex.parse_data_lines(lines, batch).cache()
        try:
            ex.good_rows(parsed).write.parquet(f"{self.work}/landing/load_id={load_id}")
            ex.bad_rows(parsed).write.parquet(f"{self.work}/quarantine/load_id={load_id}")
        finally:
            parsed.unpersist()
        self._commit(load_id)
        return count


def _manifest_lines(spark, root):
    return read_table(spark, root, "landed_files"), read_table(spark, root, "file_lines")


def load_order_extracts(spark: SparkSession, root: str) -> DataFrame:
    manifest, lines = _manifest_lines(spark, root)
    loader = ExtractLoader(spark, fresh_dir(spark, "order_extracts"))
    loader.load(manifest, lines)
    return loader.landing().drop("load_id")


def load_csv_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Load ready extracts with Spark's CSV parser, by column position, and
    compare the loaded records with those of the line parser.

    Misquoted lines are skipped here, while the line parser takes them, so the
    counts of a record differ only through these."""
    manifest, lines = _manifest_lines(spark, root)
    files = ex.ready_extracts(manifest)
    path = fresh_dir(spark, "csv_extracts")
    well_quoted = lines.filter(F.col("line").rlike(ex.WELL_QUOTED_RE))
    ex.good_rows(ex.parse_data_lines(well_quoted, files, ex.csv_fields)).write.parquet(path)
    readings = (spark.read.parquet(path).withColumn("_csv", F.lit(True))
                .unionByName(ex.good_rows(ex.parse_data_lines(lines, files)).withColumn("_csv", F.lit(False))))
    return readings.groupBy("source_path", *ex.EXTRACT_COLUMNS).agg(
        F.count_if("_csv").alias("csv_rows"), F.count_if(~F.col("_csv")).alias("line_rows"))


def route_files(manifest: DataFrame) -> DataFrame:
    """Each landed file with its ``target``, decided by folder and name alone:
    ``orders``, ``run_logs`` or ``none``."""
    name, folder = F.col("file_name"), F.col("folder")
    target = (F.when((folder == "landing") & name.rlike(ex.DATA_FILE_RE), "orders")
               .when((folder == "logs") & name.rlike(ex.RUN_LOG_RE), "run_logs").otherwise("none"))
    return manifest.select(F.col("path").alias("source_path"), target.alias("target"))


def load_mixed_folder(spark: SparkSession, root: str) -> DataFrame:
    """Load a mixed landing area: order extracts into the typed order table, run
    logs as text into the log table, everything else not at all. Compressed
    files load like plain ones, since their text is what arrives here.

    Returns what each landed file brought, counted in the tables as written."""
    manifest, lines = _manifest_lines(spark, root)
    routes = route_files(manifest)
    work = fresh_dir(spark, "mixed_folder")
    extracts, logs = [routes.filter(F.col("target") == t) for t in ("orders", "run_logs")]
    ex.good_rows(ex.parse_data_lines(lines, extracts)).write.parquet(f"{work}/orders")
    text_lines = lines.withColumnRenamed("path", "source_path")
    text_lines.join(logs, "source_path", "left_semi").write.parquet(f"{work}/run_logs")
    read = text_lines.join(routes.filter(F.col("target") != "none"), "source_path", "left_semi")
    counts = [df.groupBy("source_path").agg(F.count(F.lit(1)).alias(name)) for df, name in (
        (read, "lines_read"),
        (spark.read.parquet(f"{work}/orders").select("source_path").unionByName(
            spark.read.parquet(f"{work}/run_logs").select("source_path")), "loaded_rows"))]
    return (routes.join(counts[0], "source_path", "left").join(counts[1], "source_path", "left")
            .fillna(0, ["lines_read", "loaded_rows"]))


def order_extract_rejects(spark, root):
    """Validation run: every bad data line of every extract, ready or not."""
    manifest, lines = _manifest_lines(spark, root)
    return ex.bad_rows(ex.parse_data_lines(lines, ex.extracts(manifest)))


def order_extract_load_history(spark, root):
    manifest, lines = _manifest_lines(spark, root)
    files = ex.ready_extracts(manifest)
    return ex.load_history(ex.parse_data_lines(lines, files), files)


def ready_files(spark, root):
    manifest = read_table(spark, root, "landed_files")
    return ex.ready_flags(manifest).select("source_path", "source", "file_date", "marker_present")


def load_new_files(spark, root):
    """Ready extracts not yet in the ledger; the ledger here stands for
    every ready extract modified before mid-December."""
    manifest = read_table(spark, root, "landed_files")
    ready = ex.ready_extracts(manifest)
    ledger = ready.filter(F.col("modified_at") < F.lit(LEDGER_CUTOFF)).select("source_path")
    return ready.join(ledger, "source_path", "left_anti").select(
        "source_path", "file_date", "modified_at")


def load_daily_files(spark, root, as_of: dt.date = TODAY):
    manifest = read_table(spark, root, "landed_files")
    files = ex.extracts(manifest)
    day = F.lit(as_of)
    bucket = (F.when(F.col("file_date") == day, "today").when(F.col("file_date") < day, "older")
               .when(F.col("file_date") > day, "future"))
    return files.select("source_path", "file_date", bucket.alias("bucket"))


def load_split_records(spark, root):
    manifest, lines = _manifest_lines(spark, root)
    return ex.split_records(lines, ex.extracts(manifest))


def scan_positional(spark, root):
    manifest, lines = _manifest_lines(spark, root)
    return ex.positional_fields(lines, ex.extracts(manifest, ex.ANY_EXTRACT_RE))


def extract_header_check(spark, root):
    manifest, lines = _manifest_lines(spark, root)
    files = ex.extracts(manifest, ex.ANY_EXTRACT_RE)
    return ex.header_missing(lines.filter(F.col("line_no") == 1), files)


def duplicate_content_files(spark, root):
    """Landing files repeating an earlier file's content (same MD5 and
    size): each copy with the path of the original, the earliest modified."""
    files = read_table(spark, root, "landed_files").filter(
        (F.col("folder") == "landing") & (F.col("size_bytes") > 0))
    originals = files.groupBy("content_md5", "size_bytes").agg(
        F.min(F.struct("modified_at", "path")).alias("_orig"))
    return (files.join(originals, ["content_md5", "size_bytes"])
                 .filter(F.col("path") != F.col("_orig.path"))
                 .select("path", F.col("_orig.path").alias("original_path")))


def stage_raw_orders(good: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Staging of loaded raw order rows: newest row per id (NULL time last,
    then larger path and line), typed, cents to dollars, flag normalized,
    default customer; a bad newest row removes the order."""
    latest = latest_per_key(good, ["id"], [F.col("updated_at").desc_nulls_last(),
                                           F.col("source_path").desc(), F.col("line_no").desc()])
    amount = (F.col("amount").cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(12,2)")
    out = latest.select(
        F.col("id").cast("string").alias("order_id"),
        F.col("custid").alias("customer_id"),
        parse_date_strict("orderdate", "yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}$").alias("order_date"),
        amount.alias("order_amount_usd"),
        normalize_flag("status").alias("is_active"),
        F.coalesce("custid", F.lit("UNKNOWN")).alias("cleaned_customer_id"),
        "source_system", "updated_at",
        F.lit(as_of).cast("timestamp_ntz").alias("loaded_at"))
    return out.filter(F.col("order_amount_usd") > 0)


def clean_raw_orders(spark, root):
    manifest, lines = _manifest_lines(spark, root)
    good = ex.good_rows(ex.parse_data_lines(lines, ex.ready_extracts(manifest)))
    return stage_raw_orders(good)
