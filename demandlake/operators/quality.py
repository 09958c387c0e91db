"""Named validity rules: the filter, the audit of what they reject, and the quarantine of rejects.

A rule is a boolean column expression; a row passes when the expression is true, so a NULL operand fails
the rule. Counting rejects as ``raw - clean`` (rather than ``count_if(NOT valid)``) keeps those NULL rows in
the rejected count.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

Rules = Mapping[str, Column]


def passes(rule: Column) -> Column:
    """True when the rule holds; NULL becomes False."""
    return F.coalesce(rule, F.lit(False))


def all_pass(rules: Rules) -> Column:
    out = None
    for rule in rules.values():
        out = passes(rule) if out is None else out & passes(rule)
    return out if out is not None else F.lit(True)


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Keep rows passing every rule. Each comparison with a literal is pushed down to the scan."""
    cond = None
    for rule in rules.values():
        cond = rule if cond is None else cond & rule
    return df if cond is None else df.where(cond)


def failed_rules(rules: Rules) -> Column:
    """Array of the names of the rules a row fails, in rule order, each once."""
    names = [F.when(~passes(rule), F.lit(name)) for name, rule in rules.items()]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def reject_rows(df: DataFrame, rules: Rules, column: str = "failed_rules") -> DataFrame:
    """Rows failing at least one rule, all their columns kept, plus the list of failed rule names."""
    return df.where(~all_pass(rules)).withColumn(column, failed_rules(rules))


def rule_counts(df: DataFrame, rules: Rules, by: list[str], prefix: str = "fail_") -> DataFrame:
    """Per group: raw rows, rows passing all rules, and rows failing each rule on its own.

    One partial/final hash aggregate; the partial step runs before the shuffle, so a hot group costs one
    row per task, not one row per input row.
    """
    aggs = [F.count(F.lit(1)).alias("raw_rows"), F.count_if(all_pass(rules)).alias("clean_rows")]
    aggs += [F.count_if(~passes(rule)).alias(f"{prefix}{name}") for name, rule in rules.items()]
    return df.groupBy(*by).agg(*aggs)


def audit_counts(raw_count: int, clean_count: int) -> dict[str, int]:
    """Raw, clean and rejected counts; logs the rejected share (none when there are no raw rows)."""
    rejected = raw_count - clean_count
    if raw_count:
        logger.info(
            "cleaning: %d raw rows -> %d clean rows (%d rejected, %.1f%%)",
            raw_count,
            clean_count,
            rejected,
            100.0 * rejected / raw_count,
        )
    else:
        logger.info("cleaning: no raw rows")
    return {"raw_count": raw_count, "clean_count": clean_count, "rejected_count": rejected}
