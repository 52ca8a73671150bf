"""Data-quality rules: count violations, drop failing rows, fail a publish, or quarantine.

A rule set maps a rule name to a boolean Column. A rule that evaluates to NULL (it cannot be decided) counts as
failed, so every row lands on exactly one side of a valid/invalid split.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, Column]


class ExpectationFailed(RuntimeError):
    """Raised when rows break a rule that must hold before anything is published."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        broken = ", ".join(f"{k}={v}" for k, v in sorted(counts.items()) if v)
        super().__init__(f"data-quality rules failed: {broken}")


def passes(rule: Column) -> Column:
    """True only when the rule is true (NULL is a failure)."""
    return F.coalesce(rule, F.lit(False))


def passes_all(rules: Rules) -> Column:
    cond = F.lit(True)
    for r in rules.values():
        cond = cond & passes(r)
    return cond


def failed_rule_names(rules: Rules) -> Column:
    """Sorted array of the names of the rules a row fails (empty when none)."""
    return F.array_compact(F.array(*[F.when(~passes(rules[n]), F.lit(n)) for n in sorted(rules)]))


def rule_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per rule: ``rule``, ``failed`` rows and total ``rows``, all computed in a single aggregation."""
    aggs = [F.count_if(~passes(r)).alias(f"_f{i}") for i, r in enumerate(rules.values())]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    entries = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_f{i}").alias("failed"))
                        for i, n in enumerate(rules)])
    return agg.select(F.inline(entries), F.col("_rows").alias("rows"))


def violation_count(df: DataFrame, rules: Rules) -> int:
    """Rows failing at least one rule (an action returning one number)."""
    return int(df.agg(F.count_if(~passes_all(rules))).first()[0])


def expect_or_drop(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep only rows that pass every rule."""
    return df.filter(passes_all(rules))


def expect_or_fail(df: DataFrame, rules: Rules) -> DataFrame:
    """Return ``df`` unchanged when every row passes every rule; otherwise raise before anything is written."""
    counts = rule_counts(df, rules).collect()
    failed = {r["rule"]: int(r["failed"]) for r in counts}
    if any(failed.values()):
        raise ExpectationFailed(failed)
    return df


def quarantine(df: DataFrame, rules: Rules, failed_col: str = "failed_rules", flag_col: str = "is_quarantined"
               ) -> DataFrame:
    """Add the sorted names of failed rules and a quarantine flag (true when any rule fails)."""
    return df.withColumn(failed_col, failed_rule_names(rules)) \
        .withColumn(flag_col, F.size(F.col(failed_col)) > 0)


def split_valid(flagged: DataFrame, flag_col: str = "is_quarantined") -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) halves of a flagged table."""
    return flagged.filter(~F.col(flag_col)), flagged.filter(F.col(flag_col))
