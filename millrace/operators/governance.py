"""Governance transforms: classification, masking, row policies,
minimum-size aggregation, clean-room overlap and column encryption.

These build governed views and extracts. They are not access control:
anyone who can read the underlying files bypasses them. The caller's
identity travels as a :class:`Caller`, since Spark has no ``current_role``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.aggregates import min_group_release

# Roles exempt from masking and minimum-group rules.
ADMIN_ROLES = ("DATA_ADMIN", "SECURITYADMIN")

EMAIL_MASK = "***MASKED***"
PHONE_PREFIX = "XXX-XXX-"
CARD_PREFIX = "XXXX-XXXX-XXXX-"


@dataclass(frozen=True)
class Caller:
    user: str
    role: str
    active_roles: tuple[str, ...] = field(default_factory=tuple)

    def has_any(self, roles: Sequence[str]) -> bool:
        return self.role in roles or any(r in roles for r in self.active_roles)


def mask_full(col: str, caller: Caller, allowed: Sequence[str] = ADMIN_ROLES,
              replacement=EMAIL_MASK) -> Column:
    """Allowed roles see the value; others see ``replacement`` (NULL input
    included). A NULL replacement keeps the column's type."""
    c = F.col(col)
    if caller.has_any(allowed):
        return c
    return F.lit(replacement).cast("string") if replacement is not None else F.lit(None).cast(
        "string")


def mask_partial(col: str, caller: Caller, allowed: Sequence[str] = ADMIN_ROLES,
                 prefix: str = PHONE_PREFIX, keep_last: int = 4) -> Column:
    """``prefix`` plus the last ``keep_last`` characters; NULL stays NULL."""
    c = F.col(col)
    if caller.has_any(allowed):
        return c
    return F.when(c.isNotNull(), F.concat(F.lit(prefix), F.right(c, F.lit(keep_last))))


def row_access_by_role(df: DataFrame, col: str, caller: Caller, grants: Mapping[str, str],
                       spark: SparkSession) -> DataFrame:
    """Rows whose ``col`` equals a value granted to the caller's role; any
    other role sees nothing. The grants come from a small policy map and are
    broadcast."""
    rows = [(role, value) for role, value in grants.items()]
    table = spark.createDataFrame(rows, "role string, value string")
    mine = table.filter(F.col("role") == caller.role).select(F.col("value").alias(col))
    return df.join(F.broadcast(mine), col, "left_semi")


def row_access_by_user(df: DataFrame, col: str, caller: Caller) -> DataFrame:
    """Rows owned by the caller, compared exactly."""
    return df.filter(F.col(col) == F.lit(caller.user))


def aggregate_min_group(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                        k: int, caller: Caller, admin_roles: Sequence[str] = ADMIN_ROLES) -> DataFrame:
    """Groups under ``k`` rows merge into one remainder with NULL keys,
    dropped if itself under ``k``; admin roles get every group."""
    if caller.has_any(admin_roles):
        return df.groupBy(*keys).agg(*[e.alias(n) for n, e in measures.items()]).withColumn(
            "is_remainder", F.lit(False))
    return min_group_release(df, keys, k, dict(measures))


def aggregate_min_entities(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column],
                           entity: str, k: int) -> DataFrame:
    """The same with group size counted in distinct ``entity`` values."""
    return min_group_release(df, keys, k, dict(measures), entity=entity)


def hashed_id(col: str) -> Column:
    """Lower-case hex SHA-256 of the id's exact text."""
    return F.sha2(F.col(col), 256)


def clean_room_overlap(retail: DataFrame, ads: DataFrame, id_col: str, by: str,
                       spend_col: str, k: int) -> DataFrame:
    """Both parties' ids are hashed before the join; per ``by``: joined rows,
    distinct matched ids and the mean spend over joined rows. Groups with
    fewer than ``k`` distinct matched ids are suppressed."""
    r = retail.select(hashed_id(id_col).alias("_hid"), F.col(spend_col).alias("_spend"))
    a = ads.select(hashed_id(id_col).alias("_hid"), by)
    joined = a.join(r, "_hid")
    out = joined.groupBy(by).agg(
        F.count(F.lit(1)).alias("matched_rows"), F.count_distinct("_hid").alias("matched_users"),
        F.avg(F.col("_spend").cast("double")).alias("avg_spend"))
    return out.filter(F.col("matched_users") >= k)


def _hidden(df: DataFrame, key: bytes) -> Column:
    """The key as a value that tasks look up, so that no query plan shows it."""
    return df.sparkSession.createDataFrame([(bytearray(key),)], "key binary").scalar()


def encrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes) -> DataFrame:
    """AES-GCM encryption of each column's text, base64 encoded; readable
    only with ``key`` (16, 24 or 32 bytes)."""
    k = _hidden(df, key)
    return df.withColumns({c: F.base64(F.aes_encrypt(F.col(c).cast("string"), k, F.lit("GCM")))
                           for c in cols})


def decrypt_columns(df: DataFrame, cols: Sequence[str], key: bytes) -> DataFrame:
    """Inverse of :func:`encrypt_columns`; a wrong key gives NULL."""
    k = _hidden(df, key)
    return df.withColumns({c: F.try_aes_decrypt(F.unbase64(F.col(c)), k, F.lit("GCM")).cast("string")
                           for c in cols})


# Value patterns used to classify columns, with the category and semantic type
# they signal. Email addresses, phone numbers (9 to 15 digits with separators),
# payment cards (13 to 19 digits with separators) and US social security numbers.
VALUE_PATTERNS = [
    ("EMAIL", "PII", r"^[^@\s]+@[^@\s]+\.[^@\s]+$"),
    ("PHONE", "PII", r"^\+?[0-9][0-9 ().-]{7,18}[0-9]$"),
    ("CARD", "SENSITIVE", r"^[0-9]{4}([ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}$"),
    ("SSN", "SENSITIVE", r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
]
# Column-name hints: identifiers and person names.
NAME_HINTS = [
    ("IDENTIFIER", "IDENTIFIER", r"(^|_)(id|key)$"),
    ("NAME", "PII", r"(^|_)(full_)?name$"),
    ("EMAIL", "PII", r"(^|_)e?mail"),
    ("PHONE", "PII", r"(phone|mobile)"),
    ("CARD", "SENSITIVE", r"(card|ccn)"),
    ("SSN", "SENSITIVE", r"(ssn|social)"),
]


def classify_columns(df: DataFrame, table: str, min_rate: float = 0.8) -> DataFrame:
    """Category, semantic type and confidence per column from its name and,
    for text columns, the share of non-NULL values matching each value
    pattern, computed in one aggregate over the table. Dates and numbers are
    judged by name alone: their text forms look like phone numbers."""
    cols = df.columns
    is_text = {f.name: f.dataType.simpleString() == "string" for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c) if is_text[c] else F.lit(None).cast("string")
        aggs.append(F.count(v).alias(f"n{i}"))
        for j, (_, _, pat) in enumerate(VALUE_PATTERNS):
            aggs.append(F.count_if(F.trim(v).rlike(pat)).alias(f"m{i}_{j}"))
    stats = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        rates = [(F.col(f"m{i}_{j}") / F.greatest(F.col(f"n{i}"), F.lit(1))) for j in
                 range(len(VALUE_PATTERNS))]
        sem = F.lit(None).cast("string")
        cat = F.lit(None).cast("string")
        conf = F.lit(0.0)
        for (stype, scat, pat) in reversed(NAME_HINTS):
            hit = F.lit(c.lower()).rlike(pat)
            sem, cat, conf = (F.when(hit, stype).otherwise(sem), F.when(hit, scat).otherwise(cat),
                              F.when(hit, F.lit(0.6)).otherwise(conf))
        for j, (stype, scat, _) in reversed(list(enumerate(VALUE_PATTERNS))):
            hit = rates[j] >= min_rate
            sem = F.when(hit, stype).otherwise(sem)
            cat = F.when(hit, scat).otherwise(cat)
            conf = F.when(hit, rates[j]).otherwise(conf)
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                             F.coalesce(cat, F.lit("NONE")).alias("category"),
                             sem.alias("semantic_type"), conf.cast("double").alias("confidence")))
    return stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Masking policy per semantic type, applied to columns tagged with it.
def mask_for_tag(col: str, tag: str, caller: Caller) -> Column:
    if tag == "EMAIL":
        return mask_full(col, caller)
    if tag == "PHONE":
        return mask_partial(col, caller, prefix=PHONE_PREFIX)
    if tag == "CARD":
        return mask_partial(col, caller, prefix=CARD_PREFIX)
    if tag in ("SSN", "NAME"):
        return mask_full(col, caller)
    return F.col(col)


def mask_classified(df: DataFrame, tags: Mapping[str, str], caller: Caller) -> DataFrame:
    """One generated ``select`` masking every tagged column by its tag."""
    return df.select(*[mask_for_tag(c, tags[c], caller).alias(c) if c in tags else F.col(c)
                       for c in df.columns])
