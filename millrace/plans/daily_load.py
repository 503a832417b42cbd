"""The daily load job: each day's extracts merged into the orders table once,
with one log row per day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.windows import latest_per_key
from millrace.plans.ingest import CommittedLoads
from millrace.session import fresh_dir
from millrace.sources import extracts as ex
from millrace.sources.tables import read_table

ORDER_COLUMNS = ("id bigint, custid string, orderdate string, amount bigint, status string, "
                 "updated_at timestamp_ntz, comments string, source_system string, file_date date")
LOG_COLUMNS = ("file_date date, files bigint, data_rows bigint, loaded_rows bigint, rejected_rows bigint, "
               "inserted_orders bigint, updated_orders bigint, unchanged_orders bigint")
REJECT_COLUMNS = "source_path string, line_no bigint, error_column bigint, error_message string, raw_record string"


class DailyOrderLoad(CommittedLoads):
    """Merges ready extracts into an orders table, one file date after the other.

    A load writes only the rows it inserts or updates; the table is the newest
    row of each id. Bad lines go to a quarantine. The log names the dates that
    are done, and these are never loaded again.
    """

    def orders(self) -> DataFrame:
        return latest_per_key(self._committed("orders", ORDER_COLUMNS).drop("load_id"), ["id"],
                              [F.col("updated_at").desc_nulls_last(), F.col("file_date").asc()], stable=False)

    def log(self) -> DataFrame:
        return self._committed("log", LOG_COLUMNS).drop("load_id")

    def rejects(self) -> DataFrame:
        return self._committed("rejects", REJECT_COLUMNS).drop("load_id")

    def run(self, manifest: DataFrame, lines: DataFrame) -> int:
        """Load all dates that have ready extracts and aren't in the log;
        returns how many."""
        files = ex.ready_extracts(manifest).join(self.log(), "file_date", "left_anti").select("source_path", "file_date")
        load_id = uuid.uuid4().hex
        path = {name: f"{self.work}/{name}/load_id={load_id}" for name in ("files", "lines", "orders", "rejects", "log")}
        # Written first, so that all further steps see the same files and parse them once.
        files.write.parquet(path["files"])
        files = self.spark.read.schema(files.schema).parquet(path["files"])
        days = files.groupBy("file_date").agg(F.count(F.lit(1)).alias("files"))
        count = days.count()
        if not count:
            return 0
        ex.parse_data_lines(lines, files).join(files, "source_path").write.parquet(path["lines"])
        parsed = self.spark.read.parquet(path["lines"])
        ex.bad_rows(parsed).write.parquet(path["rejects"])
        merged = self._merged(parsed.filter(F.col("error_message").isNull()))
        changed = merged.filter(F.col("outcome") != "unchanged")
        changed.select(*[f.split()[0] for f in ORDER_COLUMNS.split(", ")]).write.parquet(path["orders"])
        read = parsed.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("data_rows"), F.count_if(F.col("error_message").isNull()).alias("loaded_rows"),
            F.count_if(F.col("error_message").isNotNull()).alias("rejected_rows"))
        outcomes = merged.groupBy("file_date").agg(*[
            F.count_if(F.col("outcome") == o).alias(f"{o}_orders") for o in ("inserted", "updated", "unchanged")])
        days.join(read, "file_date", "left").join(outcomes, "file_date", "left").fillna(0).write.parquet(path["log"])
        self._commit(load_id)
        return count

    def _merged(self, good: DataFrame) -> DataFrame:
        """The newest good line of each id and date, with what it does to the table.

        A date meets the table as all earlier dates left it, whose latest update
        of an id is a running maximum. So all dates merge in one pass.
        """
        newest = latest_per_key(good, ["file_date", "id"], [
            F.col("updated_at").desc_nulls_last(), F.col("source_path").desc(), F.col("line_no").desc()], stable=False)
        stored = self.orders().select("id", F.col("updated_at").alias("_stored_at"), F.lit(True).alias("_stored"))
        earlier = Window.partitionBy("id").orderBy("file_date").rowsBetween(Window.unboundedPreceding, -1)
        known = newest.join(stored, "id", "left").withColumns({
            "_latest": F.greatest("_stored_at", F.max("updated_at").over(earlier)),
            "_known": F.col("_stored").isNotNull() | (F.count(F.lit(1)).over(earlier) > 0)})
        later = F.col("updated_at").isNotNull() & (F.col("_latest").isNull() | (F.col("updated_at") > F.col("_latest")))
        return known.withColumn("outcome", F.when(~F.col("_known"), "inserted").when(later, "updated").otherwise("unchanged"))


def daily_order_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every day's ready extracts into a new orders table and return the log."""
    job = DailyOrderLoad(spark, fresh_dir(spark, "daily_order_load"))
    job.run(read_table(spark, root, "landed_files"), read_table(spark, root, "file_lines"))
    return job.log()
