"""Severity thresholds for data quality checks that tolerate a limited number of violations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealhouse.quality.checks import Check, Tables
from dealhouse.sources.warehouse import AUDIT, Warehouse


@dataclass(frozen=True)
class Threshold:
    """A check with warning and error thresholds.

    ``scope`` filters the rows to check, and ``limit`` caps the number of violations. ``measure`` is the SQL aggregate
    over the violations that produces ``failures``. ``warn_if`` and ``error_if`` are SQL comparisons on that value.
    """

    name: str
    check: Check
    scope: str = "true"
    limit: int | None = None
    measure: str = "count(*)"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"

    def evaluate(self, tables: Tables, warehouse: Warehouse | None = None) -> DataFrame:
        """Return a single result row. If ``warehouse`` is given, overwrite audit table ``name`` with the violations."""
        violations = self.check.violations(tables, self.scope)
        if self.limit is not None:
            violations = violations.limit(self.limit)
        if warehouse:
            violations = warehouse.table(AUDIT, self.name).replace(violations)
        return violations.selectExpr(
            f"bigint(coalesce({self.measure}, 0)) AS failures"
        ).selectExpr(
            f"'{self.name}' AS check_name",
            "failures",
            f"failures {self.warn_if} AS should_warn",
            f"failures {self.error_if} AS should_error",
        )
