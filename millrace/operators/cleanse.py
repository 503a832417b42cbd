"""Cleansing operators: flags, text standardization, casts, defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import text
from millrace.functions.dates import format_dd_mon_yyyy, parse_mixed_dates

# Text read as true and as false by flag normalization, compared lower-cased.
TRUE_TOKENS = ["y", "1", "true"]
FALSE_TOKENS = ["n", "0", "false"]


def normalize_flag(c, unknown=None) -> Column:
    """y/1/true in any case is true, n/0/false false, anything else
    ``unknown`` (NULL by default; some models use false)."""
    low = F.lower(F.col(c) if isinstance(c, str) else c)
    return (F.when(low.isin(*TRUE_TOKENS), F.lit(True))
             .when(low.isin(*FALSE_TOKENS), F.lit(False))
             .otherwise(F.lit(unknown).cast("boolean")))


def strip_all_strings(df: DataFrame) -> DataFrame:
    """Trim white space from every string column in one projection."""
    return df.select(*[text.strip(f.name).alias(f.name) if f.dataType.simpleString() == "string"
                       else F.col(f.name) for f in df.schema.fields])


def standardize_customer_feed(feed: DataFrame) -> DataFrame:
    """Customer feed staging: every text value stripped first; email
    lower-cased, name upper-cased, city capitalized, state capitalized unless
    it is ``NA`` in any case; join date parsed from mixed forms into
    ``DD-MON-YYYY``; pincode dropped; repeated rows once."""
    s = strip_all_strings(feed)
    state = F.when(F.upper("state") == "NA", F.col("state")).otherwise(text.capitalize("state"))
    out = s.select(
        "customer_id",
        F.upper("name").alias("name"),
        text.capitalize("city").alias("city"),
        state.alias("state"),
        format_dd_mon_yyyy(parse_mixed_dates("join_date")).alias("join_date"),
        "loyalty_points", "mobile",
        F.lower("email").alias("email"))
    return out.distinct()
