"""Schema comparison and schema evolution for batches whose columns differ from the target table's."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA_CHANGE_POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")


class SchemaChangeError(ValueError):
    """Raised when a batch's schema differs from the table's and the policy forbids schema changes."""


@dataclass(frozen=True)
class SchemaDifference:
    """Names of columns that were added, removed or changed type. Column order and nullability are ignored."""

    added: tuple[str, ...]
    removed: tuple[str, ...]
    retyped: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.added, *self.removed, *self.retyped)

    def __str__(self) -> str:
        return "; ".join(
            f"{change_type}: {', '.join(names)}"
            for change_type, names in vars(self).items()
            if names
        )


def compare_schemas(old_schema: StructType, new_schema: StructType) -> SchemaDifference:
    old_types = {field.name: field.dataType.simpleString() for field in old_schema}
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    return SchemaDifference(
        added=tuple(name for name in new_types if name not in old_types),
        removed=tuple(name for name in old_types if name not in new_types),
        retyped=tuple(
            name
            for name in old_types
            if name in new_types and new_types[name] != old_types[name]
        ),
    )


def reconcile_schemas(
    target: StructType, batch: StructType, policy: str = "ignore"
) -> StructType:
    """Return the target table's schema after applying the batch under the schema change ``policy``.

    ``ignore`` keeps the target schema, ``fail`` raises :class:`SchemaChangeError` on any difference,
    ``append_new_columns`` adds columns, and ``sync_all_columns`` also drops columns and updates their types.
    """
    if policy not in SCHEMA_CHANGE_POLICIES:
        raise ValueError(
            f"policy must be one of {', '.join(SCHEMA_CHANGE_POLICIES)}, not {policy!r}"
        )
    schema_diff = compare_schemas(target, batch)
    if policy == "ignore" or not schema_diff.columns:
        return target
    if policy == "fail":
        raise SchemaChangeError(
            f"the batch's columns differ from the table's ({schema_diff})"
        )
    added_fields = [batch[name] for name in schema_diff.added]
    if policy == "append_new_columns":
        return StructType([*target, *added_fields])
    return StructType(
        [
            *(batch[name] for name in target.names if name not in schema_diff.removed),
            *added_fields,
        ]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``. Missing columns are filled with nulls."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *(
            (F.col(field.name) if field.name in df.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema.toNullable()
        )
    )
