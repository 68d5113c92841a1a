"""Declarative data quality rules.

A rule is a small value object, and a suite is an extensible list of rules::

    Suite("raw_transactions", [not_null("symbol"), between("fees", 0, 100), unique("transaction_id")])

All row rules in a suite are evaluated in a single scan. Only ``not_null`` treats nulls as violations.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomark.operators.keyed import global_aggregates, union_all

# Formats that ``parseable`` accepts in addition to ISO 8601.
_TIMESTAMP_FORMATS = ("MM/dd/yyyy HH:mm:ss", "MM/dd/yyyy")


@dataclass(frozen=True, eq=False)
class RowRule:
    """Requires every row to satisfy the ``holds`` predicate. As in a SQL ``CHECK``, a null result passes."""

    name: str
    column: str
    holds: Column

    @property
    def broken(self) -> Column:
        """Whether a row violates the rule; never null."""
        return self.holds.eqNullSafe(False)


@dataclass(frozen=True)
class UniqueRule:
    """Requires rows to be unique on ``columns``. Nulls are ignored for a single-column key."""

    name: str
    columns: tuple[str, ...]

    @property
    def column(self) -> str:
        """The column names as a comma-separated label."""
        return ",".join(self.columns)

    def repeats(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return the duplicate keys with their ``row_count`` and any additional aggregates."""
        candidates = df.dropna(subset=self.columns) if len(self.columns) == 1 else df
        key_counts = candidates.groupBy(*self.columns).agg(
            F.count("*").alias("row_count"), *aggregates
        )
        return key_counts.filter(F.col("row_count") > 1)


@dataclass(frozen=True)
class RowCountRule:
    """Requires the row count to be within inclusive bounds."""

    least: int
    most: int
    name: str = "row_count"
    column: str = "*"


Rule = RowRule | UniqueRule | RowCountRule


def not_null(column: str) -> RowRule:
    """Require the column to be non-null. Empty strings pass."""
    return RowRule("not_null", column, F.col(column).isNotNull())


def between(
    column: str, min_value: object, max_value: object = None, name: str = "between"
) -> RowRule:
    """Require the value to be within inclusive bounds. Omit ``max_value`` for no upper bound."""
    value = F.col(column)
    return RowRule(
        name,
        column,
        (
            value >= min_value
            if max_value is None
            else value.between(min_value, max_value)
        ),
    )


def in_set(column: str, values: Sequence[object], name: str = "in_set") -> RowRule:
    """Require the value to exactly match one of ``values``."""
    return RowRule(name, column, F.col(column).isin(list(values)))


def matches(column: str, pattern: str) -> RowRule:
    """Require the entire string to match a regular expression."""
    return RowRule("regex", column, F.col(column).rlike(rf"\A(?:{pattern})\z"))


def max_length(column: str, max_chars: int) -> RowRule:
    """Require the string to have at most ``max_chars`` Unicode characters."""
    return RowRule("max_length", column, F.char_length(column) <= max_chars)


def of_type(column: str, type_name: str) -> RowRule:
    """Require the column to have the given Spark SQL type. On a mismatch, every row is a violation."""
    return RowRule("of_type", column, F.typeof(column) == type_name)


def parseable(column: str, formats: Sequence[str] = _TIMESTAMP_FORMATS) -> RowRule:
    """Require a timestamp, or a string that parses as one in ISO 8601 or any of ``formats``."""
    value = F.col(column)
    parsed = (
        F.try_to_timestamp(value.cast("string"), F.lit(pattern)) for pattern in formats
    )
    return RowRule(
        "parseable",
        column,
        value.isNull() | F.coalesce(value.try_cast("timestamp"), *parsed).isNotNull(),
    )


def unique(*columns: str) -> UniqueRule:
    """Require the column, or combination of columns, to be unique."""
    return UniqueRule("unique" if len(columns) == 1 else "unique_combination", columns)


def row_count(min_rows: int, max_rows: int) -> RowCountRule:
    """Require the row count to be between ``min_rows`` and ``max_rows``, inclusive."""
    return RowCountRule(min_rows, max_rows)


def _rule_id_columns(rule: Rule) -> list[Column]:
    return [F.lit(rule.name).alias("rule"), F.lit(rule.column).alias("column_name")]


def violations(rules: Sequence[RowRule]) -> Column:
    """Return a row's rule violations as an array of ``(rule, column_name)`` structs."""
    return F.array_compact(
        F.array(
            *(F.when(rule.broken, F.struct(*_rule_id_columns(rule))) for rule in rules)
        )
    )


def describe_violations(rules: Sequence[RowRule]) -> Column:
    """Return a row's rule violations as comma-separated ``rule:column`` pairs, or null for a valid row."""
    description = F.concat_ws(
        ",", *(F.when(rule.broken, f"{rule.name}:{rule.column}") for rule in rules)
    )
    return F.nullif(description, F.lit(""))


@dataclass(frozen=True, eq=False)
class Suite:
    """Rules for one table, optionally restricted to the rows that match ``scope``.

    If the scope is a recent time window, ``since`` holds its start so that a store can prune earlier partitions.
    """

    table_name: str
    rules: Sequence[Rule]
    scope: Column | None = None
    since: date | None = None

    def extended(self, *rules: Rule) -> "Suite":
        """Return a copy of this suite with ``rules`` appended."""
        return replace(self, rules=[*self.rules, *rules])

    def evaluate(self, df: DataFrame) -> DataFrame:
        """Evaluate the suite and return one result per rule. A failed rule never raises.

        ``unexpected_count`` is the number of rows that violate a rule. ``failure_count`` is the same,
        except that a uniqueness rule counts each duplicate key once.
        """
        df = self._scoped(df)
        row_rules = {
            i: rule for i, rule in enumerate(self.rules) if isinstance(rule, RowRule)
        }
        counts = df.agg(
            F.count("*").alias("element_count"),
            *(
                F.count_if(rule.broken).alias(f"broken_{i}")
                for i, rule in row_rules.items()
            ),
        )
        results = [
            _build_rule_result(rule, df, F.col(f"broken_{i}"))
            for i, rule in enumerate(self.rules)
        ]
        return counts.select(F.array(*results).alias("results")).select(
            self._name(), F.inline("results")
        )

    def failures(self, df: DataFrame, id_col: str = "id") -> DataFrame:
        """Return the failing ids for each rule. Uniqueness rules report the lowest id of each duplicate key."""
        df = self._scoped(df)
        failure_dfs = []
        for rule in self.rules:
            if isinstance(rule, UniqueRule):
                min_id = [] if id_col in rule.columns else [F.min(id_col).alias(id_col)]
                failure_dfs.append(
                    rule.repeats(df, *min_id).select(
                        *_rule_id_columns(rule), id_col, "row_count"
                    )
                )
        if row_rules := [rule for rule in self.rules if isinstance(rule, RowRule)]:
            invalid_df = df.filter(describe_violations(row_rules).isNotNull())
            violations_df = invalid_df.select(F.inline(violations(row_rules)), id_col)
            failure_dfs.append(
                violations_df.groupBy(*violations_df.columns).agg(
                    F.count("*").alias("row_count")
                )
            )
        row_id = F.col(id_col).cast("string").alias("row_id")
        return union_all(failure_dfs).select(
            self._name(), "rule", "column_name", row_id, "row_count"
        )

    def _name(self) -> Column:
        return F.lit(self.table_name).alias("table_name")

    def _scoped(self, df: DataFrame) -> DataFrame:
        return df if self.scope is None else df.filter(self.scope)


def _build_rule_result(rule: Rule, df: DataFrame, violation_count: Column) -> Column:
    """Build one rule's result struct from the counts aggregated in the suite's scan."""
    element_count = F.col("element_count")
    if isinstance(rule, RowCountRule):
        unexpected_count = failure_count = F.lit(None).cast("bigint")
        success = element_count.between(rule.least, rule.most)
    elif isinstance(rule, UniqueRule):
        stats = global_aggregates(
            rule.repeats(df),
            rows=F.coalesce(F.sum("row_count"), F.lit(0)),
            values=F.count("*"),
        )
        unexpected_count = stats["rows"]
        failure_count = stats["values"]
        success = stats["values"] == 0
    else:
        unexpected_count = violation_count
        failure_count = violation_count
        success = violation_count == 0
    return F.struct(
        *_rule_id_columns(rule),
        element_count,
        unexpected_count.alias("unexpected_count"),
        failure_count.alias("failure_count"),
        success.alias("success"),
    )
