"""Incremental-load operators: dedupe, change detection, upsert, patch and keyed updates.

All of them are expressed as aggregations and joins so Spark partitions the work by key. Choosing a survivor
per key uses an aggregation of ``max(struct(order..., rest...))`` rather than a window: the partial
(map-side) aggregation collapses a hot key before the shuffle, where a window would send every row of that
key to one task. Ties on the order columns fall back to the remaining columns, so the survivor is always
deterministic and exact copies collapse into one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (highest first column wins, then next...).

    NULL key parts group together. Remaining columns break ties, so the choice never depends on row order.
    """
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_winner")
    out = df.groupBy(*[F.col(k) for k in keys]).agg(F.max(packed).alias("_winner"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_winner.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def duplicate_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows :func:`latest_per_key` discards, as a bag: a key with k rows gives k-1 rows.

    ``exceptAll`` removes exactly one copy of each survivor; it is a counted aggregation on whole rows, so it is
    skew-tolerant as well.
    """
    return df.exceptAll(latest_per_key(df, keys, order))


def exists_flag(left: DataFrame, right: DataFrame, keys: Sequence[str], flag: str = "_matched") -> DataFrame:
    """Add a boolean ``flag`` telling whether some ``right`` row has equal ``keys``; the left row count is kept.

    The right side is reduced to distinct keys first, so several matches count once and nothing fans out.
    NULL key parts never match.
    """
    hits = right.select(*keys).dropDuplicates().withColumn(flag, F.lit(True))
    return left.join(hits, list(keys), "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def new_rows(source: DataFrame, target: DataFrame, source_keys: Mapping[str, Column], target_keys: Sequence[str]
             ) -> DataFrame:
    """Source rows whose key (given as expressions over the source) is not present in ``target``.

    A NULL key part never matches, so such rows are kept.
    """
    names = list(source_keys)
    probe = source.withColumns({f"_k_{n}": c for n, c in source_keys.items()})
    tkeys = target.select(*[F.col(t).alias(f"_k_{n}") for n, t in zip(names, target_keys)]).dropDuplicates()
    return probe.join(tkeys, [f"_k_{n}" for n in names], "left_anti").select(*source.columns)


def changed_columns(pairs: Mapping[str, tuple[Column, Column]], ignore: Mapping[str, Column] | None = None) -> Column:
    """Sorted array of the names whose (new, old) values differ, NULL-safe; ``ignore`` masks a name per row."""
    ignore = ignore or {}
    items = []
    for name in sorted(pairs):
        new, old = pairs[name]
        differs = ~new.eqNullSafe(old)
        if name in ignore:
            differs = differs & ~ignore[name]
        items.append(F.when(differs, F.lit(name)))
    return F.array_compact(F.array(*items)) if items else F.array().cast("array<string>")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], *,
           keep: Mapping[str, Column] | None = None,
           stamp: Mapping[str, Column] | None = None,
           insert: bool = True,
           changed_only: bool = False,
           action: str | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` and return the next snapshot (one row per key).

    ``source`` holds the keys and the fed subset of target columns, at most one row per key. A matched row takes
    every fed column, NULL included; ``keep`` maps a fed column to a boolean source expression that, when true,
    keeps the stored value instead (a "leave alone" sentinel; NULL on insert). Target columns the source does not
    have keep their stored value and are NULL on inserted rows. ``stamp`` columns are set on inserted and
    updated rows. With ``changed_only`` a matched row whose values are all equal, NULL-safe, keeps its stamp.
    With ``insert=False`` unmatched source keys are ignored (a patch). ``action`` names an optional output column
    with 'insert', 'update', 'unchanged' or 'untouched'.
    """
    keep = dict(keep or {})
    stamp = dict(stamp or {})
    fed = [c for c in source.columns if c not in keys and c in target.columns]
    s = source.select(*keys, *fed, *[v.alias(f"_keep_{k}") for k, v in keep.items()]) \
        .withColumn("_in_s", F.lit(True))
    t = target.withColumn("_in_t", F.lit(True))
    how = "full_outer" if insert else "left"
    j = t.alias("t").join(s.alias("s"), list(keys), how)
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    new_vals: dict[str, Column] = {}
    for c in target.columns:
        if c in keys or c in stamp:
            continue
        old = F.col(f"t.{c}")
        if c in fed:
            val = F.col(f"s.{c}")
            if c in keep:
                val = F.when(F.coalesce(F.col(f"_keep_{c}"), F.lit(False)), old).otherwise(val)
            new_vals[c] = F.when(in_s, val).otherwise(old)
        else:
            new_vals[c] = old
    changed = F.lit(False)
    for c in fed:
        changed = changed | ~new_vals[c].eqNullSafe(F.col(f"t.{c}"))
    act = (F.when(~in_t, F.lit("insert")).when(~in_s, F.lit("untouched"))
           .when(changed, F.lit("update")).otherwise(F.lit("unchanged")))
    j = j.withColumn("_action", act)
    touched = F.col("_action").isin("insert", "update") if changed_only else in_s
    for c, v in stamp.items():
        new_vals[c] = F.when(touched, v).otherwise(F.col(f"t.{c}"))
    out = j.select(*[F.col(k) for k in keys], *[new_vals[c].alias(c) for c in target.columns if c not in keys],
                   F.col("_action"))
    cols = list(target.columns) + ([action] if action else [])
    return out.withColumnRenamed("_action", action or "_action").select(*cols)


def update_where_listed(target: DataFrame, listed_keys: DataFrame, keys: Sequence[str],
                        assignments: Mapping[str, Column], flag: str | None = None) -> DataFrame:
    """Set ``assignments`` on target rows whose key appears in ``listed_keys``; no row is added or multiplied.

    All assignments see the old row (one projection). ``flag`` optionally names a boolean output column that is
    true on the updated rows, so callers can count them.
    """
    marked = exists_flag(target, listed_keys, keys, "_listed")
    sets = {c: F.when(F.col("_listed"), v).otherwise(F.col(c)) for c, v in assignments.items()}
    out = marked.withColumns(sets)
    cols = list(target.columns) + ([flag] if flag else [])
    return out.withColumnRenamed("_listed", flag or "_listed").select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows for which ``predicate`` is true; a NULL predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def scd2_apply(history: DataFrame, changes: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               carried: Sequence[str], as_of: Column, valid_from: str = "valid_from", valid_to: str = "valid_to",
               current: str = "is_current") -> DataFrame:
    """Type-2 history: a key whose tracked values change (NULL-safe) gets its current version closed at ``as_of``
    and a new current version; new keys get one version with ``carried`` columns NULL. Reapplying the same
    changes adds nothing, and every key keeps exactly one current version.

    ``changes`` holds ``keys`` and ``tracked`` columns, at most one row per key.
    """
    cur = history.filter(F.col(current)).select(*keys, *tracked, *carried) \
        .withColumn("_has_cur", F.lit(True))
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in tracked])
    j = ch.join(cur, list(keys), "left")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(f"_new_{c}").eqNullSafe(F.col(c))
    moving = j.filter(F.col("_has_cur").isNull() | differs)
    new_versions = moving.select(
        *keys, *[F.col(f"_new_{c}").alias(c) for c in tracked],
        *[F.when(F.col("_has_cur"), F.col(c)).alias(c) for c in carried],
        as_of.alias(valid_from), F.lit(None).cast(history.schema[valid_to].dataType).alias(valid_to),
        F.lit(True).alias(current))
    closing = moving.filter(F.col("_has_cur")).select(*keys).withColumn("_close", F.lit(True))
    h = history.join(closing, list(keys), "left")
    close = F.coalesce(F.col("_close"), F.lit(False)) & F.col(current)
    closed = h.withColumns({valid_to: F.when(close, as_of).otherwise(F.col(valid_to)),
                            current: F.when(close, F.lit(False)).otherwise(F.col(current))}) \
        .select(*history.columns)
    return closed.unionByName(new_versions.select(*history.columns))
