"""Landed order extracts: manifest, readiness gate, parsing and quarantine.

A landing folder holds one extract per source and day,
``landing/<source>/orders_YYYY_MM_DD[_resend].csv`` (or ``.csv.gz``), and a
marker ``orders_YYYY_MM_DD.OK`` once the day's file is complete. The folder
listing is a manifest table (``path``, ``folder``, ``file_name``,
``size_bytes``, ``modified_at``, ``content_md5``); the decompressed text is a
lines table (``path``, ``line_no``, ``line``).

Line 1 of an extract is its header. Fields are split on commas outside double
quotes; enclosing quotes are removed and doubled quotes become one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.columns import computed_once
from millrace.functions.dates import parse_timestamp_strict

# Fixed layout of an order extract, in field order.
EXTRACT_COLUMNS = ["id", "custid", "orderdate", "amount", "status", "updated_at",
                   "comments", "source_system"]
# Text values read as NULL in extracts.
NULL_TOKENS = ["", "NULL", "null", "\\N"]

DATA_FILE_RE = r"^orders_(\d{4})_(\d{2})_(\d{2})(_resend)?\.(csv|csv\.gz)$"
RUN_LOG_RE = r"^run_\d{4}_\d{2}_\d{2}\.log$"
MARKER_RE = r"^orders_(\d{4})_(\d{2})_(\d{2})\.OK$"
ANY_EXTRACT_RE = r"^orders_.*\.csv(\.gz)?$"
SOURCE_RE = r"^landing/(.+)/[^/]+$"
# A field of a line that begins with a comma: text without commas and quoted runs,
# in which commas don't separate. A quote that isn't closed runs to the line's end.
# Matching field by field keeps the scan linear in the line length.
FIELD_RE = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'
# A line whose double quotes enclose whole fields or stand doubled within them.
WELL_QUOTED_RE = r'^(?:"(?:[^"]|"")*+"|[^",]*+)(?:,(?:"(?:[^"]|"")*+"|[^",]*+))*+$'
INTEGER_RE = r"^[+-]?[0-9]+$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _date_from_name(file_name: Column, pattern: str) -> Column:
    y = F.regexp_extract(file_name, pattern, 1)
    m = F.regexp_extract(file_name, pattern, 2)
    d = F.regexp_extract(file_name, pattern, 3)
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def extracts(manifest: DataFrame, pattern: str = DATA_FILE_RE) -> DataFrame:
    """Extract files of the landing folder: ``source_path``, ``source``,
    ``file_name``, ``file_date`` (NULL for names without a date) and
    ``modified_at``."""
    files = manifest.filter((F.col("folder") == "landing") & F.col("file_name").rlike(pattern))
    return files.select(
        F.col("path").alias("source_path"),
        F.regexp_extract("path", SOURCE_RE, 1).alias("source"),
        "file_name",
        _date_from_name(F.col("file_name"), DATA_FILE_RE).alias("file_date"),
        "modified_at", "size_bytes", "content_md5")


def markers(manifest: DataFrame) -> DataFrame:
    """``.OK`` markers by source and date; a zero-byte marker counts."""
    files = manifest.filter((F.col("folder") == "landing") & F.col("file_name").rlike(MARKER_RE))
    return files.select(
        F.regexp_extract("path", SOURCE_RE, 1).alias("source"),
        _date_from_name(F.col("file_name"), MARKER_RE).alias("file_date")).distinct()


def ready_flags(manifest: DataFrame) -> DataFrame:
    """Each extract with ``marker_present``: its own source holds the marker
    of the same date."""
    ex = extracts(manifest)
    mk = markers(manifest).withColumn("marker_present", F.lit(True))
    return (ex.join(mk, ["source", "file_date"], "left")
              .withColumn("marker_present", F.coalesce("marker_present", F.lit(False))))


def ready_extracts(manifest: DataFrame) -> DataFrame:
    """Extracts whose same-date marker is present."""
    return extracts(manifest).join(markers(manifest), ["source", "file_date"], "left_semi")


def split_fields(line: Column) -> Column:
    """Fields of a delimited line, quotes removed, not trimmed."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_RE), 1)
    return F.transform(parts, unquote)


def unquote(field: Column) -> Column:
    """A field enclosed in double quotes loses them and its doubled quotes
    become single ones; an unquoted field stays as it is."""
    quoted = field.rlike(r'(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0)))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """Fields of a data line as Spark's CSV parser reads them; a line that the
    parser calls corrupt, such as one with other than eight fields, has none."""
    names = [f"c{i + 1}" for i in range(len(EXTRACT_COLUMNS))]
    schema = ", ".join(f"{n} string" for n in [*names, "corrupt"])
    record = F.from_csv(line, F.lit(schema), {"quote": '"', "escape": '"', "columnNameOfCorruptRecord": "corrupt"})
    fields = F.array(*[F.coalesce(record[n], F.lit("")) for n in names])
    return F.when(record["corrupt"].isNull(), fields).otherwise(F.array().cast("array<string>"))


def extract_lines(lines: DataFrame, files: DataFrame, split: Callable[[Column], Column] = split_fields) -> DataFrame:
    """Non-blank lines of the given extract files, with their fields."""
    kept = lines.join(files.select(F.col("source_path").alias("path")), "path", "left_semi")
    kept = kept.filter(F.length(text.strip("line")) > 0)
    return kept.select(F.col("path").alias("source_path"), "line_no", "line",
                       *computed_once(split(F.col("line")).alias("_fields")))


def _is_integer(c: Column) -> Column:
    return c.rlike(INTEGER_RE) & c.try_cast("bigint").isNotNull()


def parse_data_lines(lines: DataFrame, files: DataFrame,
                     split: Callable[[Column], Column] = split_fields) -> DataFrame:
    """Data lines of the extracts, divided into fields by ``split``, typed and checked.

    Returns ``source_path``, ``line_no``, ``line``, the eight typed fields,
    ``field_count`` and ``error_column`` / ``error_message`` (NULL for a good
    line). A line is bad when it has other than eight fields (column NULL),
    a NULL or non-integer id (1), a non-integer amount (4) or an invalid
    ``updated_at`` (6); the first failing check names the column.
    """
    data = extract_lines(lines, files, split).filter(F.col("line_no") != 1)
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    cleaned = F.transform("_fields", lambda f: F.when(
        ~F.array_contains(tokens, text.strip(f)), text.strip(f)))
    data = data.select("*", *computed_once(cleaned.alias("_f"), F.size("_fields").alias("field_count")))
    field = {name: F.get(F.col("_f"), i) for i, name in enumerate(EXTRACT_COLUMNS)}
    ts_ok = parse_timestamp_strict(field["updated_at"], TIMESTAMP_FORMAT).isNotNull()
    wrong_count = F.col("field_count") != len(EXTRACT_COLUMNS)
    bad_id = field["id"].isNull() | ~_is_integer(field["id"])
    bad_amount = field["amount"].isNotNull() & ~_is_integer(field["amount"])
    bad_ts = field["updated_at"].isNotNull() & ~ts_ok
    error_column = (F.when(wrong_count, F.lit(None)).when(bad_id, 1).when(bad_amount, 4)
                     .when(bad_ts, 6)).cast("bigint")
    error_message = (F.when(wrong_count, F.concat(F.lit("expected 8 fields, found "),
                                                  F.col("field_count").cast("string")))
                      .when(bad_id, "id is missing or not an integer")
                      .when(bad_amount, "amount is not an integer")
                      .when(bad_ts, "updated_at is not a yyyy-MM-dd HH:mm:ss timestamp"))
    typed = {
        "id": field["id"].try_cast("bigint"),
        "custid": field["custid"],
        "orderdate": field["orderdate"],
        "amount": field["amount"].try_cast("bigint"),
        "status": field["status"],
        "updated_at": parse_timestamp_strict(field["updated_at"], TIMESTAMP_FORMAT),
        "comments": field["comments"],
        "source_system": field["source_system"],
    }
    return data.select(
        "source_path", "line_no", "line", "field_count",
        *[F.when(~wrong_count, e).alias(n) for n, e in typed.items()],
        error_column.alias("error_column"), error_message.alias("error_message"))


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error_message").isNull()).select(
        "source_path", "line_no", *EXTRACT_COLUMNS)


def bad_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("error_message").isNotNull()).select(
        "source_path", "line_no", "error_column", "error_message",
        F.col("line").alias("raw_record"))


def load_history(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per-file results: data lines, loaded and rejected counts, status."""
    counts = parsed.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(F.col("error_message").isNull()).alias("loaded_rows"))
    out = files.select("source_path", "modified_at").join(counts, "source_path", "left")
    data_rows = F.coalesce("data_rows", F.lit(0)).cast("bigint")
    loaded = F.coalesce("loaded_rows", F.lit(0)).cast("bigint")
    rejected = data_rows - loaded
    status = (F.when(rejected == 0, "LOADED")
               .when((loaded == 0) & (data_rows > 0), "LOAD_FAILED")
               .otherwise("PARTIALLY_LOADED"))
    return out.select("source_path", "modified_at", data_rows.alias("data_rows"),
                      loaded.alias("loaded_rows"), rejected.alias("rejected_rows"),
                      status.alias("status"))


def positional_fields(lines: DataFrame, files: DataFrame, n: int = 8) -> DataFrame:
    """Lines by field position ``c1..cn``: no trimming, no NULL tokens."""
    ex = extract_lines(lines, files)
    return ex.select("source_path", "line_no",
                     *[F.get(F.col("_fields"), i).alias(f"c{i + 1}") for i in range(n)])


def split_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Header and data records routed by line position, with field counts."""
    ex = extract_lines(lines, files)
    return ex.select("source_path", "line_no",
                     F.when(F.col("line_no") == 1, "header").otherwise("data").alias("route"),
                     F.size("_fields").cast("bigint").alias("field_count"))


def header_missing(lines: DataFrame, files: DataFrame, required=EXTRACT_COLUMNS) -> DataFrame:
    """Required names absent from line 1 of each file (exact, any order)."""
    header = (lines.filter(F.col("line_no") == 1)
              .select(F.col("path").alias("source_path"), F.split("line", ",", -1).alias("_h")))
    req = F.array(*[F.lit(r) for r in required])
    joined = files.select("source_path").join(header, "source_path", "left")
    missing = F.array_except(req, F.coalesce("_h", F.array().cast("array<string>")))
    return joined.select("source_path", F.explode(missing).alias("missing_column"))
