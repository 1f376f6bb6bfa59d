"""Ordered rule lists turned into one Column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Rules become one expression, so a rule list has to stay short.
MAX_RULES = 500


def classify(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """First matching (condition, value) wins; a NULL condition counts as no match."""
    if not rules:
        return F.lit(default)
    cond, value = rules[0]
    expr = F.when(cond, value if isinstance(value, Column) else F.lit(value))
    for cond, value in rules[1:]:
        expr = expr.when(cond, value if isinstance(value, Column) else F.lit(value))
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def map_codes(col: Column, mapping: dict, default=None) -> Column:
    """Recode values through a literal map; unknown or NULL values give `default`."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    found = F.try_element_at(lookup, col)
    if default is None:
        return found
    return F.coalesce(found, default if isinstance(default, Column) else F.lit(default))


def flag(cond: Column) -> Column:
    """1 when `cond` holds, else 0 (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0)


def read_rules(rules: DataFrame, kind: str) -> list[Row]:
    """The rules of one kind from a table of ordered rules, the first to try first."""
    found = rules.filter(F.col("kind") == kind).orderBy("rule_no").limit(MAX_RULES + 1).collect()
    if len(found) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules of kind {kind}")
    return found


def rule_applies(rule: Row, values: dict[str, Column]) -> Column:
    """Whether a row's values are those that a rule names; a field that is NULL in the rule fits any."""
    fits = F.lit(True)
    for field, value in values.items():
        if rule[field] is not None:
            fits = fits & (value == rule[field])
    return fits
