"""Change data, incremental loads and history.

Parquet tables cannot be updated in place, so every change is a transform
that returns the table's next state; the caller writes it to a fresh path.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.windows import following_value, latest_per_key


def null_safe_equal(cols: Sequence[str], left: str = "o", right: str = "n") -> Column:
    """All ``cols`` equal between the two aliases, NULL equal to NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``delta`` replace or add to ``target`` by key (SCD type 1).
    ``delta`` holds at most one row per key."""
    kept = target.join(delta.select(*keys), list(keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def lookback_slice(target: DataFrame, source: DataFrame, date_col: str, days: int,
                   floor: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    """Source rows with ``date_col`` on or after the target's latest date
    minus ``days``; ``floor`` bounds an empty target, which takes all."""
    bound = target.select(
        F.coalesce(F.date_sub(F.max(date_col), days), F.lit(floor))).scalar()
    return source.filter(F.col(date_col) >= bound)


def high_water_slice(target: DataFrame, source: DataFrame, ts_col: str) -> DataFrame:
    """Source rows strictly above the target's maximum ``ts_col``; all rows
    when the target is empty."""
    mark = target.select(F.max(ts_col)).scalar()
    return source.filter(mark.isNull() | (F.col(ts_col) > mark))


def incremental_append(target: DataFrame, source: DataFrame, ts_col: str) -> DataFrame:
    """Append only rows not yet consumed: inserts only, repeats kept."""
    return target.unionByName(high_water_slice(target, source, ts_col))


def incremental_merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
                      ts_col: str, order: Sequence[Column]) -> DataFrame:
    """Upsert the latest version (by ``order``) per key among rows strictly
    newer than the target's high-water mark."""
    delta = latest_per_key(high_water_slice(target, source, ts_col), keys, order)
    return upsert(target, delta.select(*target.columns), keys)


def capture_changes(old: DataFrame, new: DataFrame, keys: Sequence[str],
                    compare: Sequence[str] | None = None,
                    action_col: str = "change_action") -> DataFrame:
    """One row per key that differs: INSERT and UPDATE carry the new values,
    DELETE the old ones. Columns are compared null-safely."""
    values = [c for c in new.columns if c not in keys]
    compare = list(compare) if compare is not None else values
    in_old = F.col("o._present").isNotNull()
    in_new = F.col("n._present").isNotNull()
    action = (F.when(in_new & ~in_old, "INSERT").when(in_old & ~in_new, "DELETE")
               .when(~null_safe_equal(compare), "UPDATE"))
    joined = (old.withColumn("_present", F.lit(True)).alias("o")
              .join(new.withColumn("_present", F.lit(True)).alias("n"), list(keys), "full_outer"))
    pick = {c: F.when(F.col("n._present").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}"))
            for c in values}
    return (joined.withColumn(action_col, action).filter(F.col(action_col).isNotNull())
                  .select(*keys, action_col, *[pick[c].alias(c) for c in values]))


def last_change_per_key(changes: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The last change of each key by ``order_cols``; repeated copies of one
    change collapse because they tie on every column."""
    return latest_per_key(changes, keys, [F.col(c).desc_nulls_last() for c in order_cols])


def apply_changes(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                  set_cols: Sequence[str], action_col: str = "action",
                  order_cols: Sequence[str] = ("changed_at", "change_id")) -> DataFrame:
    """``MERGE`` of a change feed into ``target``.

    Only each key's last change counts. DELETE removes a present row and is
    otherwise ignored. INSERT and UPDATE both upsert: a present row takes the
    change's ``set_cols`` (NULLs included) and keeps its other columns; an
    absent key is added with those columns NULL.
    """
    last = last_change_per_key(changes, keys, order_cols)
    last = last.select(*keys, F.col(action_col).alias("_action"),
                       *[F.col(c).alias(f"_new_{c}") for c in set_cols])
    t = target.withColumn("_present", F.lit(True))
    joined = t.join(last, list(keys), "full_outer")
    is_delete = F.col("_action") == "DELETE"
    has_change = F.col("_action").isNotNull()
    kept = joined.filter(~F.coalesce(is_delete, F.lit(False))
                         & (F.col("_present").isNotNull() | has_change))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in set_cols:
            out.append(F.when(has_change, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return kept.select(*out)


def change_audit(changes: DataFrame, key: str, values: Sequence[str],
                 order_cols: Sequence[str] = ("changed_at", "change_id"),
                 id_col: str = "change_id", action_col: str = "action") -> DataFrame:
    """Before and after values of every change. After values are the
    change's own (NULL for DELETE); before values are the previous change's
    after values for that key.

    Copies of one change are dropped with a window on the same key as the
    ``lag`` so that both share one shuffle.
    """
    w = Window.partitionBy(key).orderBy(*order_cols)
    distinct = (changes.withColumn("_prev_id", F.lag(id_col).over(w))
                .filter(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col(id_col)))
                .drop("_prev_id"))
    after = {v: F.when(F.col(action_col) != "DELETE", F.col(v)) for v in values}
    distinct = distinct.withColumns({f"after_{v}": e for v, e in after.items()})
    return distinct.select(
        id_col, key, action_col,
        *[F.lag(f"after_{v}").over(w).alias(f"before_{v}") for v in values],
        *[F.col(f"after_{v}") for v in values])


def state_as_of(target: DataFrame, changes: DataFrame, keys: Sequence[str], set_cols: Sequence[str],
                at, ts_col: str = "changed_at", inclusive: bool = True, **kw) -> DataFrame:
    """Table contents at ``at``: the changes up to then applied to the
    starting state."""
    cond = F.col(ts_col) <= F.lit(at) if inclusive else F.col(ts_col) < F.lit(at)
    return apply_changes(target, changes.filter(cond), keys, set_cols, **kw)


def restore_rows(past: DataFrame, current: DataFrame, keys: Sequence[str],
                 action_col: str = "restore_action") -> DataFrame:
    """Rows to write back so that every key of ``past`` regains its past
    values: ``reinsert`` when absent now, ``revert`` when it differs."""
    values = [c for c in past.columns if c not in keys]
    p = past.alias("o")
    c = current.withColumn("_present", F.lit(True)).alias("n")
    joined = p.join(c, list(keys), "left")
    action = (F.when(F.col("n._present").isNull(), "reinsert")
               .when(~null_safe_equal(values), "revert"))
    return (joined.withColumn(action_col, action).filter(F.col(action_col).isNotNull())
                  .select(*keys, *[F.col(f"o.{v}").alias(v) for v in values], action_col))


def _stable_tail(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    """The remaining columns, descending with NULL last: versions still tied
    after the stated order are picked the same way on every run."""
    return [F.col(c).desc_nulls_last() for c in df.columns if c not in skip]


def scd2_from_versions(versions: DataFrame, key: str, ts_col: str,
                       tie_order: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """Type 2 history where every newer version closes the previous one.

    Versions of a key tied on ``ts_col`` keep the first by ``tie_order``
    (exact copies collapse the same way); that pick is partitioned by (key,
    timestamp) and keeps one candidate per task before its shuffle, so a
    customer's copies shrink early. ``valid_to`` is the next version's
    timestamp, NULL for the newest; a key with very many versions is spread
    over tasks.
    """
    firsts = latest_per_key(versions, [key, ts_col],
                            [*tie_order, *_stable_tail(versions, [key, ts_col])], stable=False)
    return following_value(firsts.select(key, *keep, ts_col), [key], ts_col, "valid_to").select(
        key, *keep, F.col(ts_col).alias("valid_from"), "valid_to")


def scd2_check(versions: DataFrame, key: str, ts_col: str, checked: Sequence[str],
               runs: Sequence[dt.datetime], tie_order: Sequence[Column]) -> DataFrame:
    """Snapshot history by checked columns over a series of runs.

    At each run the source is each key's latest version before the run
    time. A key first seen opens a version at the run time; a change in any
    ``checked`` column (null-safe) closes the open version and opens a new
    one at that run; other columns never open versions; keys absent from a
    run stay open.

    Each deduplicated version is the source at exactly the runs after it and
    up to its successor, found with an array filter over the run times, so
    no run needs its own pass over the data.
    """
    runs = sorted(runs)
    firsts = latest_per_key(versions, [key, ts_col],
                            [*tie_order, *_stable_tail(versions, [key, ts_col])], stable=False)
    firsts = following_value(firsts.select(key, *checked, ts_col), [key], ts_col, "_next_ts")
    run_times = F.array(*[F.lit(r).cast("timestamp_ntz") for r in runs])
    covered = F.filter(run_times, lambda r: (r > F.col(ts_col))
                       & (F.col("_next_ts").isNull() | (r <= F.col("_next_ts"))))
    at_runs = firsts.select(key, *checked, F.explode(covered).alias("_run"))
    w3 = Window.partitionBy(key).orderBy("_run")
    changed = F.lit(False)
    for c in checked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w3))
    opened = (at_runs.withColumn("_first", F.lag("_run").over(w3).isNull())
              .withColumn("_changed", changed)
              .filter(F.col("_first") | F.col("_changed")))
    return opened.select(key, *checked, F.col("_run").alias("valid_from"),
                         F.lead("_run").over(w3).alias("valid_to"))


def scd2_as_of(history: DataFrame, at, valid_from: str = "valid_from",
               valid_to: str = "valid_to") -> DataFrame:
    """The version of each key valid at ``at`` (half-open intervals)."""
    at = F.lit(at).cast("timestamp_ntz")
    return history.filter((F.col(valid_from) <= at)
                          & (F.col(valid_to).isNull() | (F.col(valid_to) > at)))


def refresh_summary(summary: DataFrame, added: DataFrame, retracted: DataFrame,
                    keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Keep a stored summary of counts and sums current from signed deltas.

    ``summary`` has ``keys``, ``_rows`` and, per measure, ``<m>_sum`` and
    ``<m>_n`` (non-NULL count). ``added`` rows count +1 and ``retracted``
    rows -1; the union is aggregated again.
    """
    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*keys, F.lit(sign).alias("_rows"),
                         *[(F.col(m) * sign).alias(f"{m}_sum") for m in measures],
                         *[F.when(F.col(m).isNotNull(), F.lit(sign)).otherwise(0).alias(f"{m}_n")
                           for m in measures])
    cols = [F.sum("_rows").alias("_rows")]
    for m in measures:
        cols += [F.sum(f"{m}_sum").alias(f"{m}_sum"), F.sum(f"{m}_n").alias(f"{m}_n")]
    both = (summary.unionByName(signed(added, 1), allowMissingColumns=False)
            .unionByName(signed(retracted, -1)))
    return both.groupBy(*keys).agg(*cols).filter(F.col("_rows") != 0)


def summarize(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The stored form used by :func:`refresh_summary`."""
    cols = [F.count(F.lit(1)).alias("_rows")]
    for m in measures:
        cols += [F.sum(m).alias(f"{m}_sum"), F.count(m).alias(f"{m}_n")]
    return df.groupBy(*keys).agg(*cols)


def apply_change_batches(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                         set_cols: Sequence[str], batch_col: str = "batch_id",
                         action_col: str = "action",
                         order_cols: Sequence[str] = ("changed_at", "change_id")) -> DataFrame:
    """``MERGE`` of a change feed applied batch by batch in ``batch_col``
    order, in one pass.

    Within a batch only each key's last change counts. Applied in sequence,
    a key ends as its last batch leaves it: removed by a DELETE; otherwise
    with that change's ``set_cols``, and with its other columns kept only
    when it was present from the start and never deleted on the way (a
    re-added key starts with them NULL).
    """
    per_batch = latest_per_key(changes, [*keys, batch_col],
                               [F.col(c).desc_nulls_last() for c in order_cols])
    summary = per_batch.groupBy(*keys).agg(
        F.max_by(F.struct(F.col(action_col).alias("_action"),
                          *[F.col(c).alias(f"_new_{c}") for c in set_cols]),
                 F.col(batch_col)).alias("_last"),
        F.max(F.when(F.col(action_col) == "DELETE", F.col(batch_col))).alias("_last_delete"),
        F.max(batch_col).alias("_last_batch"))
    t = target.withColumn("_present", F.lit(True))
    joined = t.join(summary, list(keys), "full_outer")
    action = F.col("_last._action")
    has_change = action.isNotNull()
    deleted_before = F.col("_last_delete").isNotNull() & (F.col("_last_delete") < F.col("_last_batch"))
    keep_rest = F.col("_present").isNotNull() & ~F.coalesce(deleted_before, F.lit(False))
    kept = joined.filter(F.coalesce(action != "DELETE", F.lit(True))
                         & (F.col("_present").isNotNull() | has_change))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in set_cols:
            out.append(F.when(has_change, F.col(f"_last._new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(~has_change | keep_rest, F.col(c)).alias(c))
    return kept.select(*out)
