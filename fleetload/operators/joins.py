"""Join helpers: size-checked broadcast and salted joins for hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest estimated size of a table that is sent to every executor.
BROADCAST_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Spark's own upper estimate of a table's size, from file sizes and the plan; runs no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it is known to be small; else ``df``, and Spark picks the join by the sizes it meets."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", salts: int = 32
                ) -> DataFrame:
    """Equi-join that spreads each key of ``big`` over ``salts`` tasks.

    ``big`` rows get a salt from their position; ``small`` rows are replicated once per salt. A hot key is then
    split over ``salts`` reducers instead of one. Only inner and left joins keep their meaning.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins support inner and left joins")
    b = big.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return b.join(s, list(keys) + ["_salt"], how).drop("_salt")


def skew_safe_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                   max_bytes: int = BROADCAST_BYTES, salts: int = 32) -> DataFrame:
    """Broadcast ``small`` when it is known to be small; otherwise salt the join so hot keys are split."""
    if estimated_bytes(small) <= max_bytes:
        return big.join(F.broadcast(small), list(keys), how)
    return salted_join(big, small, keys, how, salts)
