"""Data-quality checks. A check returns its failing rows and passes when
there are none."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.dates import minutes_between


def not_null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """Failing-row count per tested column, every test present."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).alias("failing_rows")) for c in cols])).alias("t")).select("t.*")
    return stacked.withColumn("passed", F.col("failing_rows") == 0)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column with the row count, from one scan."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col("_rows").alias("row_count")) for i, c in enumerate(df.columns)])).alias("t"))
    return stacked.select("t.*")


def check_unique(df: DataFrame, cols: Sequence[str], versions_col: str | None = None) -> DataFrame:
    """Keys occurring more than once, with the occurrence count."""
    aggs = [F.count(F.lit(1)).alias("occurrences")]
    if versions_col:
        aggs.append(F.count_distinct(versions_col).alias("versions"))
    return df.groupBy(*cols).agg(*aggs).filter(F.col("occurrences") > 1)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str,
                        name: str | None = None) -> DataFrame:
    """Distinct non-NULL child keys without a parent, with their row counts.

    Children are counted per key first (map-side combined), so only one row
    per key meets the parent keys in the anti join.
    """
    counts = (child.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("key_value"))
              .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(field).alias("key_value")).distinct()
    orphans = counts.join(parents, "key_value", "left_anti")
    return orphans.select(F.lit(name or col).alias("test"), "key_value", "child_rows")


def freshness(df: DataFrame, source: str, col: str, as_of, max_age_minutes: int) -> DataFrame:
    """Newest value, its age in whole minutes at ``as_of`` and staleness."""
    newest = df.agg(F.max(col).alias("newest"))
    age = minutes_between(F.col("newest"), F.lit(as_of).cast("timestamp_ntz"))
    return newest.select(F.lit(source).alias("source"), F.col("newest").cast("timestamp_ntz"),
                         age.cast("bigint").alias("age_minutes"),
                         (age > max_age_minutes).alias("is_stale"))


def length_failures(df: DataFrame, id_col: str, lengths: Mapping[str, int]) -> DataFrame:
    """One row per row and column whose stripped non-NULL value has the
    wrong length."""
    checks = [F.struct(F.lit(c).alias("column_name"), text.strip(c).alias("value"),
                       F.length(text.strip(c)).alias("length"), F.lit(n).alias("_want"))
              for c, n in lengths.items()]
    rows = df.select(id_col, F.explode(F.array(*checks)).alias("c")).select(id_col, "c.*")
    return (rows.filter(F.col("value").isNotNull() & (F.col("length") != F.col("_want")))
                .drop("_want"))


def check_email(df: DataFrame, col: str, token: str = "@") -> DataFrame:
    """Rows whose address lacks ``token``; NULL counts as invalid."""
    return df.filter(~F.coalesce(F.col(col).contains(token), F.lit(False)))


def check_rules(df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str]) -> DataFrame:
    """One row per row and failed rule, from one scan; a rule whose
    condition is NULL does not fail."""
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                      for name, cond in rules.items()])
    return (df.select(*keep, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("rule")))


def compare_column_ranges(a: DataFrame, b: DataFrame, keys: Sequence[str],
                          columns: Sequence[str], ranges: Sequence[tuple[int, int]]) -> DataFrame:
    """Position and both values of every null-safe mismatch between the
    rows of ``a`` and ``b`` with equal keys, within the 1-based inclusive
    ``ranges`` of ``columns``."""
    positions = sorted({p for lo, hi in ranges for p in range(lo, hi + 1)})
    joined = a.alias("a").join(b.alias("b"), list(keys))

    def as_text(side, c):
        return F.col(f"{side}.{c}").cast("string")
    cells = [F.struct(F.lit(p).alias("position"), F.lit(columns[p - 1]).alias("column_name"),
                      as_text("a", columns[p - 1]).alias("a_value"),
                      as_text("b", columns[p - 1]).alias("b_value"),
                      F.col(f"a.{columns[p - 1]}").eqNullSafe(F.col(f"b.{columns[p - 1]}"))
                      .alias("_same"))
             for p in positions]
    out = joined.select(*keys, F.explode(F.array(*cells)).alias("c")).select(*keys, "c.*")
    return out.filter(~F.col("_same")).drop("_same")


def missing_expected(expected: DataFrame, present: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expected rows with no match among the present ones."""
    return expected.join(present.select(*keys).distinct(), list(keys), "left_anti")
