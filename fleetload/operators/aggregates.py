"""Grouped text and JSON aggregates with explicit, deterministic order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_concat(df: DataFrame, group: Sequence[str], value: str, sep: str = ", ", out: str = "values",
                 count_col: str | None = None) -> DataFrame:
    """Distinct non-NULL values per group, sorted by code point and joined by ``sep``.

    ``collect_set`` aggregates partially on the map side, so a hot group arrives pre-reduced.
    """
    agg = df.groupBy(*group).agg(F.array_sort(F.collect_set(value)).alias("_vals"))
    cols = [*group, F.array_join("_vals", sep).alias(out)]
    if count_col:
        cols.append(F.size("_vals").cast("bigint").alias(count_col))
    return agg.select(*cols)


def group_json(df: DataFrame, group: Sequence[str], key: str, value: str, out: str = "json") -> DataFrame:
    """One JSON object per group from key/value rows, members sorted by key; keys must be unique per group."""
    agg = df.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"),
                                                                       F.col(value).alias("v")))).alias("_e"))
    return agg.select(*group, F.to_json(F.map_from_entries("_e")).alias(out))
