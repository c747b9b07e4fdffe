"""Data quality checks. Each can list its violations, and many can be counted together in a single shuffle."""

from abc import ABC, abstractmethod
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from dealhouse.functions.columns import alias_expressions, sql_literal_list
from dealhouse.operators.frames import create_small_dataframe, union_all
from dealhouse.operators.skew import join_skew_aware

Tables = Mapping[str, DataFrame]

_LABEL_SCHEMA = (
    "domain int, slot int, table_name string, column_name string, check_name string"
)


class ChecksFailed(RuntimeError):
    """Raised when at least one data quality check fails."""


class ValueCountSpec(NamedTuple):
    """A value count needed by a check: occurrences of each ``value`` in rows matching ``condition`` (both SQL)."""

    table: str
    value: str
    condition: str


def _non_null_count_spec(table: str, column: str) -> ValueCountSpec:
    return ValueCountSpec(table, column, f"{column} IS NOT NULL")


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a data quality check on one column of a table."""

    table: str
    column: str

    @abstractmethod
    def violations(self, tables: Tables, row_filter: str = "true") -> DataFrame:
        """Return the violations among rows matching ``row_filter``. The check passes if the result is empty."""

    def probes(self) -> list[ValueCountSpec]:
        """Return the value count specs for :func:`run_checks`. Later specs are matched to the first by value."""
        return []

    def failures_per_value(self, *count_exprs: str) -> str:
        """Return SQL for one value's violation count, given a count expression for each spec in :meth:`probes`."""
        return "1"


@dataclass(frozen=True)
class RowRule(Check):
    """Check that no row matches the SQL predicate ``offends``. Rows where it evaluates to null pass."""

    name: str
    offends: str

    def violations(self, tables: Tables, row_filter: str = "true") -> DataFrame:
        return tables[self.table].filter(row_filter).filter(self.offends)


def not_null(table: str, column: str) -> RowRule:
    return RowRule(table, column, "not_null", f"{column} IS NULL")


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique. Each duplicated value counts as one violation."""

    name: str = "unique"

    def violations(self, tables: Tables, row_filter: str = "true") -> DataFrame:
        return find_duplicate_values(
            tables[self.table].filter(row_filter), [self.column]
        ).drop("column_name")

    def probes(self) -> list[ValueCountSpec]:
        return [_non_null_count_spec(self.table, self.column)]

    def failures_per_value(self, *count_exprs: str) -> str:
        return f"IF({count_exprs[0]} > 1, 1, 0)"


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that non-null values exactly match one of ``values``. Each distinct invalid value is one violation."""

    values: tuple[str, ...]
    name: str = "accepted_values"

    def violations(self, tables: Tables, row_filter: str = "true") -> DataFrame:
        invalid_df = tables[self.table].filter(row_filter).filter(self._is_stray)
        return invalid_df.groupBy(*alias_expressions(value_field=self.column)).agg(
            *alias_expressions(n_records="count(*)")
        )

    def probes(self) -> list[ValueCountSpec]:
        return [ValueCountSpec(self.table, self.column, self._is_stray)]

    @property
    def _is_stray(self) -> str:
        return f"{self.column} NOT IN ({sql_literal_list(self.values)})"


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against the ``parent`` table. Null foreign keys pass unless ``required`` is set."""

    parent: str
    parent_key: str = "id"
    required: bool = False
    name: str = "relationships"

    def violations(self, tables: Tables, row_filter: str = "true") -> DataFrame:
        child_df = tables[self.table].filter(row_filter).filter(self._needs_parent)
        parent_keys_df = tables[self.parent].selectExpr(
            f"{self.parent_key} AS {self.column}"
        )
        return join_skew_aware(
            child_df, parent_keys_df, self.column, child_df.columns[0], "left_anti"
        ).select(*child_df.columns)

    def probes(self) -> list[ValueCountSpec]:
        return [
            _non_null_count_spec(self.parent, self.parent_key),
            ValueCountSpec(self.table, self.column, self._needs_parent),
        ]

    def failures_per_value(self, *count_exprs: str) -> str:
        parent_count, child_count = count_exprs
        return f"IF({parent_count} = 0, {child_count}, 0)"

    @property
    def _needs_parent(self) -> str:
        return "true" if self.required else f"{self.column} IS NOT NULL"


def find_duplicate_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the duplicated non-null values in each of ``columns`` in a single scan."""
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in columns)
    return (
        df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, unique_field)"
        )
        .filter("unique_field IS NOT NULL")
        .groupBy("column_name", "unique_field")
        .agg(*alias_expressions(n_records="count(*)"))
        .filter("n_records > 1")
    )


def run_checks(
    checks: Sequence[Check],
    tables: Tables,
    source_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one result row per check: ``table_name``, ``column_name``, ``check_name``, ``failures`` and ``passed``.

    Each table is scanned once, and one aggregation computes the value counts shared by all checks. It also matches
    foreign keys to parent keys without a join, so hot keys cause no skew. For row rules, only failing rows reach
    the aggregation. ``source_overrides`` maps a table to another with the same rows that is read instead.
    """
    domains, failure_exprs = _plan_counts(checks)
    stack_args_by_table = defaultdict(list)
    for domain, specs in enumerate(domains):
        for spec_index, (table, value, condition) in enumerate(specs):
            source_table = (source_overrides or {}).get(table, table)
            stack_args_by_table[source_table].append(
                f"IF({condition}, {domain}, NULL), {spec_index}, IF({condition}, string({value}), NULL)"
            )
    stacked_df = union_all(
        tables[name].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (domain, role, value)"
        )
        for name, stack_args in stack_args_by_table.items()
    )
    count_exprs = {
        f"count_{spec_index}": f"count_if(role = {spec_index})"
        for spec_index in range(max(map(len, domains)))
    }
    value_counts_df = (
        stacked_df.filter("domain IS NOT NULL")
        .groupBy("domain", "value")
        .agg(*alias_expressions(**count_exprs))
    )

    # Checks that share a domain are aggregated into one array, with one slot for each check's failure count.
    labels = []
    cases_by_slot = defaultdict(list)
    next_slot = Counter()
    for check, (domain, failure_expr) in zip(checks, failure_exprs):
        labels.append(
            (domain, next_slot[domain], check.table, check.column, check.name)
        )
        cases_by_slot[next_slot[domain]].append(f"WHEN {domain} THEN {failure_expr}")
        next_slot[domain] += 1
    sums_sql = ", ".join(
        f"sum(CASE domain {' '.join(cases)} END)" for cases in cases_by_slot.values()
    )
    totals_df = value_counts_df.groupBy("domain").agg(
        *alias_expressions(sums=f"array({sums_sql})")
    )
    report_df = create_small_dataframe(
        stacked_df.sparkSession, labels, _LABEL_SCHEMA
    ).join(totals_df, "domain", "left")
    result_columns = alias_expressions(
        failures="coalesce(sums[slot], 0)", passed="coalesce(sums[slot], 0) = 0"
    )
    return report_df.select("table_name", "column_name", "check_name", *result_columns)


def _plan_counts(
    checks: Sequence[Check],
) -> tuple[list[list[ValueCountSpec]], list[tuple[int, str]]]:
    """Return the domains (groups of distinct specs matched by value) and each check's domain index and failure SQL."""
    predicates_by_table = defaultdict(list)
    for check in checks:
        if isinstance(check, RowRule):
            predicates_by_table[check.table].append(check.offends)

    domains, failure_exprs = {}, []
    for check in checks:
        specs = check.probes() or [
            _row_rules_count_spec(check.table, predicates_by_table[check.table])
        ]
        domain_specs = domains.setdefault(specs[0], [])
        domain_specs += [
            spec for spec in dict.fromkeys(specs) if spec not in domain_specs
        ]
        if isinstance(check, RowRule):
            failure_expr = f"IF(substring(value, {predicates_by_table[check.table].index(check.offends) + 1}, 1) = 'x', count_0, 0)"
        else:
            failure_expr = check.failures_per_value(
                *(f"count_{domain_specs.index(spec)}" for spec in specs)
            )
        failure_exprs.append((list(domains).index(specs[0]), failure_expr))
    return list(domains.values()), failure_exprs


def _row_rules_count_spec(table: str, predicates: Sequence[str]) -> ValueCountSpec:
    """Build one count spec for all of a table's row rules. Its value is a mask with an ``x`` for each violated rule."""
    flags_sql = ", ".join(f"IF({predicate}, 'x', '-')" for predicate in predicates)
    return ValueCountSpec(
        table,
        f"concat({flags_sql})",
        " OR ".join(f"({predicate})" for predicate in predicates),
    )


def require_checks_passed(report_df: DataFrame) -> None:
    """Raise :class:`ChecksFailed` listing the failed checks in a :func:`run_checks` report, if there are any."""
    failed_checks = sorted(report_df.filter("NOT passed").collect())
    if failed_checks:
        details = ", ".join(
            f"{row.table_name}.{row.column_name} {row.check_name} ({row.failures})"
            for row in failed_checks
        )
        raise ChecksFailed(f"{len(failed_checks)} checks failed: {details}")
