"""Window operators: latest row per key, ranks, running and moving values,
interpolation.

Partitioned windows put a whole partition key into one task. Where the key
is a business entity that can be hot (one item holding a large share of all
sale lines), the running operators use :func:`prefix_aggregates`, which spreads
a large group over tasks, so no task sees all of a hot key's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

# Aggregate of the rows, and the aggregate that combines partial results.
_PREFIX_FNS = {"sum": (F.sum, F.sum), "count": (F.count, F.sum), "max": (F.max, F.max),
               "min": (F.min, F.min)}


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


_ORDERABLE = ("string", "int", "bigint", "smallint", "tinyint", "double", "float", "boolean",
              "date", "timestamp", "timestamp_ntz", "decimal", "binary")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   stable: bool = True) -> DataFrame:
    """One row per ``keys``: the first by ``order`` (a list of sort
    expressions such as ``F.col("ts").desc_nulls_last()``).

    With ``stable``, rows still tied are ordered by their remaining columns,
    so reruns pick the same row. ``row_number() = 1`` is planned as a group
    limit, so each task keeps one candidate per key before the shuffle.
    """
    order = list(order)
    if stable:
        order += [F.col(f.name).desc_nulls_last() for f in df.schema.fields
                  if f.name not in keys and f.dataType.simpleString().split("(")[0] in _ORDERABLE]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def _combine(fn: str, before: Column, within: Column) -> Column:
    if fn == "sum":
        return (F.when(before.isNull(), within).when(within.isNull(), before)
                 .otherwise(before + within))
    if fn == "count":
        return F.coalesce(before, F.lit(0)) + within
    return F.greatest(before, within) if fn == "max" else F.least(before, within)


def _null_safe_on(left: DataFrame, right_prefix: str, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(F.col(f"{right_prefix}{c}")) for c in cols], F.lit(True))


def prefix_aggregates(df: DataFrame, group: Sequence[str], order: Sequence,
                      specs: Mapping[str, tuple[str, str]],
                      shared: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Running aggregates row by row (inclusive) within each ``group`` in
    ``order``; ``specs`` maps an output name to ``(fn, column)`` with ``fn``
    one of sum, count, max and min. Those in ``shared`` run up to the last row
    with the same first ``order`` column, so such rows share them.

    Rows are range-partitioned on (group, order), so a large group spans
    several slices. Each task computes prefixes within its slice, which are
    checkpointed, and adds the combined totals of the slices before it. Only
    the first group of a slice can have begun earlier, so there is at most one
    such total per slice, few enough to broadcast at any size.
    """
    group, order, shared = list(group), _cols(order), dict(shared or {})
    every = {**specs, **shared}
    checkpoint_root(df.sparkSession)
    in_slice = Window.partitionBy("_slice", *group)
    so_far = in_slice.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_equals = in_slice.orderBy(order[0]).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = (df.repartitionByRange(*[F.col(g) for g in group], *order)
              .withColumn("_slice", F.spark_partition_id())
              .withColumns({n: _PREFIX_FNS[fn][0](c).over(so_far) for n, (fn, c) in specs.items()})
              .withColumns({n: _PREFIX_FNS[fn][0](c).over(with_equals) for n, (fn, c) in shared.items()})
              .checkpoint())
    first = [F.min(F.struct(order[0].alias("_at"), *shared)).alias("_first")] if shared else []
    totals = within.groupBy("_slice", *group).agg(
        *[_PREFIX_FNS[fn][0](c).alias(f"_all_{n}") for n, (fn, c) in every.items()], *first)
    earlier = (Window.partitionBy(*group).orderBy("_slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        F.col("_slice").alias("_off__slice"), *[F.col(g).alias(f"_off_{g}") for g in group],
        *[_PREFIX_FNS[fn][1](f"_all_{n}").over(earlier).alias(f"_before_{n}") for n, (fn, _) in every.items()],
        *(["_first"] if shared else []),
        F.count(F.lit(1)).over(earlier).alias("_slices")).filter("_slices > 0")
    on = (within["_slice"] == F.col("_off__slice")) & _null_safe_on(within, "_off_", group)
    summed = within.join(F.broadcast(offsets), on, "left").select(
        *[within[c] for c in df.columns],
        *[_combine(fn, F.col(f"_before_{n}"), within[n]).alias(n) for n, (fn, _) in every.items()])
    if not shared:
        return summed
    # Equal rows may go on in later slices: the last of those has their value.
    ends = offsets.groupBy(*[F.col(f"_off_{g}").alias(f"_end_{g}") for g in group], F.col("_first._at").alias("_end_at")).agg(
        F.max(F.struct("_off__slice", *[_combine(fn, F.col(f"_before_{n}"), F.col(f"_first.{n}")).alias(n)
                                        for n, (fn, _) in shared.items()])).alias("_end"))
    return summed.join(F.broadcast(ends), _null_safe_on(summed, "_end_", group) & order[0].eqNullSafe(F.col("_end_at")), "left").select(
        *df.columns, *specs, *[F.coalesce(f"_end.{n}", n).alias(n) for n in shared])


def following_value(df: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the next larger ``value`` within each ``group``, NULL for
    the largest. A value occurs once in its group.

    Rows are range-partitioned on (group, value) and checkpointed, so a large
    group spans several slices. The last row of a slice takes the first value
    of the group's next slice.
    """
    group = list(group)
    checkpoint_root(df.sparkSession)
    placed = (df.repartitionByRange(*group, value).withColumn("_slice", F.spark_partition_id()).checkpoint())
    within = placed.withColumn("_next", F.lead(value).over(Window.partitionBy("_slice", *group).orderBy(value)))
    later = Window.partitionBy(*group).orderBy("_slice")
    firsts = (placed.groupBy("_slice", *group).agg(F.min(value).alias("_first"))
              .select(F.col("_slice").alias("_of__slice"), *[F.col(g).alias(f"_of_{g}") for g in group],
                      F.lead("_first").over(later).alias("_later")))
    return within.join(firsts, _null_safe_on(within, "_of_", ["_slice", *group])).select(
        *df.columns, F.coalesce("_next", "_later").alias(name))


def rank_largest_first(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Add the place of each row in its ``group`` by descending ``value``, NULL
    last: ``rank`` with gaps, ``dense_rank``, and ``average_rank``, the mean of
    the places that tied rows share.

    Rows are counted per value, and running counts give the places, so a
    large group is spread over tasks.
    """
    tied = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_tied"))
    placed = prefix_aggregates(tied, group, [F.col(value).desc_nulls_last()],
                               {"_upto": ("sum", "_tied"), "_values": ("count", "_tied")})
    first = F.col("_upto") - F.col("_tied") + 1
    places = placed.select(
        *[F.col(c).alias(f"_of_{c}") for c in (*group, value)], first.cast("int").alias("rank"),
        F.col("_values").cast("int").alias("dense_rank"),
        (first + (F.col("_tied") - 1) / 2.0).alias("average_rank"))
    return df.join(places, _null_safe_on(df, "_of_", [*group, value])).select(
        *df.columns, "rank", "dense_rank", "average_rank")


def running_totals(df: DataFrame, key: str, day: str, tiebreak: str, value: str,
                   rows_name: str = "running_rows", range_name: str = "running_range") -> DataFrame:
    """Running sums of ``value`` per ``key`` in (``day``, ``tiebreak``) order.

    ``rows_name`` adds row by row; ``range_name`` includes every row of the
    key up to and including the row's day, so rows of one day share it. Sums
    over only NULLs are NULL.

    Rows without a key or day have no sums, but count for the days of their key.
    """
    out = prefix_aggregates(df, [key], [day, tiebreak], {rows_name: ("sum", value)}, {range_name: ("sum", value)})
    placed = F.col(key).isNotNull() & F.col(day).isNotNull()
    return out.withColumns({name: F.when(placed, F.col(name)) for name in (rows_name, range_name)})


def expanding_stats(df: DataFrame, key: str, day: str, tiebreak: str, value: str) -> DataFrame:
    """Running maximum, minimum and mean of ``value`` per ``key`` in
    (``day``, ``tiebreak``) order, reduced to daily rows first so a hot key is
    spread over (key, day) tasks."""
    checkpoint_root(df.sparkSession)
    daily = (df.groupBy(key, day)
               .agg(F.max(value).alias("_dmax"), F.min(value).alias("_dmin"),
                    F.sum(value).alias("_dsum"), F.count(value).alias("_dn"))
               .checkpoint())
    before = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        key, day,
        F.max("_dmax").over(before).alias("_bmax"), F.min("_dmin").over(before).alias("_bmin"),
        F.sum("_dsum").over(before).alias("_bsum"), F.sum("_dn").over(before).alias("_bn"))
    out = (prefix_aggregates(df, [key, day], [tiebreak],
                             {"_imax": ("max", value), "_imin": ("min", value),
                              "_isum": ("sum", value), "_in": ("count", value)})
           .join(daily, [key, day], "left"))
    n = F.coalesce(F.col("_bn"), F.lit(0)) + F.col("_in")
    total = F.coalesce(F.col("_bsum"), F.lit(0)) + F.coalesce(F.col("_isum"), F.lit(0))
    return (out.withColumn("running_max", F.greatest("_bmax", "_imax"))
               .withColumn("running_min", F.least("_bmin", "_imin"))
               .withColumn("running_avg", F.when(n > 0, total.cast("double") / n))
               .drop("_imax", "_imin", "_isum", "_in", "_bmax", "_bmin", "_bsum", "_bn"))


def interpolate_daily(points: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """Daily series per ``key`` from its first to its last known day, gaps
    filled linearly by day distance between the nearest known neighbours.

    ``points`` holds one row per key and known day. Each known day carries
    the next known day and value; the gap between two known days is expanded
    with ``sequence``, so the work is bounded by the number of days.
    """
    w = Window.partitionBy(key).orderBy(day)
    seg = points.select(
        key, F.col(day).alias("_d0"), F.col(value).cast("double").alias("_v0"),
        F.lead(day).over(w).alias("_d1"), F.lead(F.col(value).cast("double")).over(w).alias("_v1"))
    seg = seg.withColumn(
        day, F.explode(F.when(F.col("_d1").isNull(), F.array(F.col("_d0")))
                        .otherwise(F.sequence("_d0", F.date_sub("_d1", 1)))))
    gap = F.datediff("_d1", "_d0")
    offset = F.datediff(F.col(day), F.col("_d0"))
    interp = F.when(offset == 0, F.col("_v0")).otherwise(
        F.col("_v0") + (F.col("_v1") - F.col("_v0")) * offset / gap)
    return seg.select(key, day, interp.alias(value), (offset != 0).alias("is_interpolated"))
