"""Payment event ingest: JSON messages to a typed table, once per
transaction, with bad messages quarantined, and the daily totals curated
from it by a chained stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.columns import computed_once
from millrace.operators.windows import latest_per_key
from millrace.session import fresh_dir
from millrace.sources.tables import read_or_empty, stream_table
from millrace.streaming.batches import BatchLedger, run_available

EVENT_SCHEMA = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("event_offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("event_offset", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("txn_count", T.LongType()),
    T.StructField("total_amount", T.DecimalType(38, 2)),
])

ISO_Z_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
PLAIN_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
NUMERIC_TYPE_RE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
# A plain amount sent as text, which fits the table's column.
AMOUNT_TEXT_RE = r"\A-?[0-9]{1,8}(\.[0-9]{1,2})?\z"


def parse_payments(events: DataFrame, text_amounts: bool = False) -> DataFrame:
    """Type every message and give the reason when it cannot be typed. With
    ``text_amounts``, a plain amount sent as text is typed too.

    The payload is parsed once per message into a variant; field types are
    read from it, so a quoted amount is told apart from a JSON number.
    """
    df = events.select("*", *computed_once(F.expr("try_parse_json(payload)").alias("_v")))

    def vtype(path: str) -> Column:
        return F.expr(f"schema_of_variant(variant_get(_v, '{path}'))")

    ts_text = F.expr("try_variant_get(_v, '$.timestamp', 'string')")
    ts_norm = F.when(ts_text.rlike(ISO_Z_RE),
                     F.regexp_replace(F.regexp_replace(ts_text, "T", " "), "Z$", "")) \
               .when(ts_text.rlike(PLAIN_RE), ts_text)
    ts_ok = F.try_to_timestamp(ts_norm, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    event_time = F.to_timestamp_ntz(F.when(ts_ok, ts_norm), F.lit("yyyy-MM-dd HH:mm:ss"))
    amount_ok = F.coalesce(vtype("$.amount").rlike(NUMERIC_TYPE_RE), F.lit(False))
    if text_amounts:
        as_text = F.expr("try_variant_get(_v, '$.amount', 'string')")
        amount_ok = amount_ok | F.coalesce((vtype("$.amount") == "STRING") & as_text.rlike(AMOUNT_TEXT_RE), F.lit(False))
    reason = (F.when(F.col("_v").isNull(), "payload is not complete JSON")
               .when(~F.expr("schema_of_variant(_v)").startswith("OBJECT"), "payload is not a JSON object")
               .when(F.coalesce(vtype("$.txn_id") != "STRING", F.lit(True)), "txn_id is missing or not a string")
               .when(~amount_ok, "amount is missing or not a number")
               .when(F.coalesce(vtype("$.timestamp") != "STRING", F.lit(True)), "timestamp is missing or not a string")
               .when(~ts_ok, "timestamp is not yyyy-MM-ddTHH:mm:ssZ or yyyy-MM-dd HH:mm:ss"))
    return df.select(
        "event_offset", "received_at", "payload", reason.alias("reason"),
        F.expr("try_variant_get(_v, '$.txn_id', 'string')").alias("txn_id"),
        F.expr("try_variant_get(_v, '$.amount', 'decimal(10,2)')").alias("amount"),
        F.expr("try_variant_get(_v, '$.currency', 'string')").alias("currency"),
        F.expr("try_variant_get(_v, '$.status', 'string')").alias("status"),
        event_time.alias("event_time"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """One event per transaction: the lowest offset."""
    return latest_per_key(events, ["txn_id"], [F.col("event_offset").asc()], stable=False)


class PaymentIngest:
    """Typed payment table, quarantine and daily totals under one folder.

    A micro-batch writes its events and rejects under its own id and is
    committed by its ledger row, written last; only committed batches are
    read. A transaction delivered in several batches counts once, by its
    lowest offset, whichever batch arrives first.
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")
        self.events = f"{self.work}/events"
        self.quarantine = f"{self.work}/quarantine"
        self.repaired = f"{self.work}/repaired"
        self.ledger = BatchLedger(spark, f"{self.work}/_ledger/events")
        self.totals_ledger = BatchLedger(spark, f"{self.work}/_ledger/totals")

    def _committed(self, folder: str, schema: T.StructType) -> DataFrame:
        return read_or_empty(self.spark, f"{folder}/b_*", schema).join(
            self.ledger.batches(), "batch_id", "left_semi")

    def _repaired(self) -> DataFrame:
        return read_or_empty(self.spark, self.repaired, T.StructType(EVENT_SCHEMA.fields[:-1]))

    def typed(self) -> DataFrame:
        arrived = self._committed(self.events, EVENT_SCHEMA).drop("batch_id")
        return first_deliveries(arrived.unionByName(self._repaired()))

    def rejected(self) -> DataFrame:
        return self._committed(self.quarantine, QUARANTINE_SCHEMA).drop("batch_id")

    def ingest_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.ledger.has(batch_id):
            return
        parsed = parse_payments(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")).cache()
        try:
            (first_deliveries(parsed.filter(F.col("reason").isNull())).select(*EVENT_SCHEMA.fieldNames())
                .write.mode("overwrite").parquet(f"{self.events}/b_{batch_id}"))
            (parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
                   .write.mode("overwrite").parquet(f"{self.quarantine}/b_{batch_id}"))
        finally:
            parsed.unpersist()
        self.ledger.record(batch_id)

    def replay_quarantine(self) -> DataFrame:
        """Load quarantined messages whose only fault is an amount sent as text,
        each transaction once, and report what became of every message.

        Transactions that the event table holds are never loaded, so a repeated
        or restarted run adds only what is still missing. The daily totals count
        messages as they arrived and leave repaired ones out.
        """
        parsed = parse_payments(self.rejected(), text_amounts=True)
        repairable = parsed.filter(F.col("reason").isNull())
        (first_deliveries(repairable).join(self.typed(), "txn_id", "left_anti")
            .select(*EVENT_SCHEMA.fieldNames()[:-1]).write.mode("append").parquet(self.repaired))
        loaded = self._repaired().select("event_offset", F.lit(True).alias("_loaded"))
        good = F.col("reason").isNull()
        return parsed.join(loaded, "event_offset", "left").select(
            "event_offset", F.when(~good, "unrepairable").when(F.col("_loaded"), "loaded").otherwise("duplicate").alias("outcome"),
            F.when(good, F.col("txn_id")).alias("txn_id"), F.when(good, F.col("amount")).alias("amount"))

    def totals(self) -> DataFrame:
        last = self.totals_ledger.last()
        if last is None:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return self.spark.read.parquet(f"{self.work}/totals/v_{last}")

    def curate_batch(self, commits: DataFrame, batch_id: int) -> None:
        """Fold the events of newly committed batches into the daily totals.

        Where a new delivery has a lower offset than the one counted so far,
        the earlier one is taken back. Each call writes a new version of the
        totals; their ledger names the current one.
        """
        if self.totals_ledger.has(batch_id):
            return
        first, last = commits.agg(F.min("batch_id"), F.max("batch_id")).first()
        if first is None:
            return
        stored = self._committed(self.events, EVENT_SCHEMA).filter(F.col("batch_id") <= last)
        fresh = stored.filter(F.col("batch_id") >= first).select("txn_id").distinct()
        touched = stored.join(fresh, "txn_id", "left_semi")

        def signed(events: DataFrame, sign: int) -> DataFrame:
            return first_deliveries(events).select(
                F.to_date("event_time").alias("event_date"),
                F.upper(F.trim("currency")).alias("currency"),
                F.upper(F.trim("status")).alias("status"),
                F.lit(sign).cast("bigint").alias("txn_count"),
                (F.col("amount") * sign).cast("decimal(38,2)").alias("total_amount"))

        merged = (self.totals().unionByName(signed(touched, 1))
                  .unionByName(signed(touched.filter(F.col("batch_id") < first), -1))
                  .groupBy("event_date", "currency", "status")
                  .agg(F.sum("txn_count").cast("bigint").alias("txn_count"),
                       F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))
                  .filter(F.col("txn_count") > 0))
        merged.write.mode("overwrite").parquet(f"{self.work}/totals/v_{batch_id}")
        self.totals_ledger.record(batch_id)

    def run_ingest(self, events: DataFrame) -> None:
        run_available(events, self.ingest_batch, f"{self.work}/_checkpoints/events")

    def run_curation(self) -> None:
        """Follow the ledger of ingested batches as a stream; before the first batch there is none."""
        if self.ledger.last() is None:
            return
        stream = self.spark.readStream.schema("batch_id bigint").parquet(self.ledger.path)
        run_available(stream, self.curate_batch, f"{self.work}/_checkpoints/totals")


def payment_event_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """The landing table of payment messages read as a stream."""
    return stream_table(spark, root, "payment_events", max_files)


def _ingest(spark, root) -> PaymentIngest:
    job = PaymentIngest(spark, fresh_dir(spark, "payments"))
    job.run_ingest(payment_event_stream(spark, root))
    return job


def stream_payment_events(spark, root):
    return _ingest(spark, root).typed()


def payment_event_quarantine(spark, root):
    return _ingest(spark, root).rejected()


def replay_payment_quarantine(spark, root):
    """Repair quarantined payment messages and tell what became of each."""
    return _ingest(spark, root).replay_quarantine()


def stream_payment_daily_totals(spark, root):
    job = _ingest(spark, root)
    job.run_curation()
    return job.totals()
