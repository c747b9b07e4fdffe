"""Model contracts: the columns, types and constraints a table guarantees to downstream consumers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from dealhouse.functions.columns import alias_expressions
from dealhouse.functions.numbers import total
from dealhouse.operators.schemas import SchemaDifference, compare_schemas
from dealhouse.sources.tables import Table


@dataclass(frozen=True)
class ValidationResult:
    """Result of validating a DataFrame against a contract. Constraints are checked only if the schema matches."""

    mismatches: SchemaDifference
    violating_rows: int | None = None
    broken_constraints: Mapping[str, int] = field(default_factory=dict)

    @property
    def holds(self) -> bool:
        return self.violating_rows == 0

    def __str__(self) -> str:
        violation_summary = ", ".join(
            f"{name} is broken by {row_count} rows"
            for name, row_count in self.broken_constraints.items()
        )
        return str(self.mismatches) or violation_summary or "the contract holds"


class ContractViolationError(ValueError):
    """Raised when a contract violation blocks publishing. ``verdict`` lists the failing columns or constraints."""

    def __init__(self, result: ValidationResult) -> None:
        super().__init__(str(result))
        self.verdict = result


@dataclass(frozen=True)
class ModelContract:
    """A model's expected ``columns`` (DDL, in any order), named SQL ``constraints`` and unique, non-null ``key``.

    As with SQL CHECK constraints, a row passes if the constraint evaluates to null.
    """

    columns: str
    constraints: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()

    def verify(self, df: DataFrame) -> ValidationResult:
        """Validate the schema, then check all constraints in a single scan."""
        mismatches = compare_schemas(StructType.fromDDL(self.columns), df.schema)
        if mismatches.columns:
            return ValidationResult(mismatches)
        violation_exprs = {
            name: f"NOT ({condition})" for name, condition in self.constraints.items()
        }
        has_violation = " OR ".join(violation_exprs.values()) or "false"
        count_exprs = {
            name: f"count_if({expr})" for name, expr in violation_exprs.items()
        }
        # Without a key, this is a global aggregation.
        key_counts_df = df.groupBy(*self.key).agg(
            *alias_expressions(
                _rows="count(*)", _any=f"count_if({has_violation})", **count_exprs
            )
        )
        is_invalid_key = (
            " OR ".join(["_rows > 1", *(f"`{name}` IS NULL" for name in self.key)])
            if self.key
            else "false"
        )
        total_exprs = {
            "_any": f"IF({is_invalid_key}, _rows, _any)",
            "key": f"IF({is_invalid_key}, _rows, 0)",
            **{name: name for name in violation_exprs},
        }
        violation_counts = (
            key_counts_df.select(
                *(
                    total(expr, "bigint").alias(name)
                    for name, expr in total_exprs.items()
                )
            )
            .first()
            .asDict()
        )
        return ValidationResult(
            mismatches,
            violation_counts.pop("_any"),
            {name: count for name, count in violation_counts.items() if count},
        )

    def publish(self, df: DataFrame, table: Table) -> ValidationResult:
        """Overwrite ``table`` with ``df`` if it is valid; otherwise raise :class:`ContractViolationError` without writing."""
        result = self.verify(df)
        if not result.holds:
            raise ContractViolationError(result)
        table.replace(df.select(*StructType.fromDDL(self.columns).names))
        return result
