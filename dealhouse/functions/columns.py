"""Helpers for normalizing column arguments and building SQL expressions."""

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str
ColumnNames = str | Sequence[str]


def as_column(value: ColumnLike) -> Column:
    """Convert a column name or Spark SQL expression to a Column. A Column is returned unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def as_column_names(names: ColumnNames) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def alias_expressions(**expressions: ColumnLike) -> list[Column]:
    """Alias expressions for ``select`` or ``agg``, as in ``agg(*alias_expressions(won_deals="count_if(is_won)"))``."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def sql_identifier_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(f"`{name}`" for name in names)


def sql_literal_list(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals. Braces are also escaped to prevent ``${name}`` substitution."""
    escaped = (re.sub(r"[\\'{]", r"\\\g<0>", value) for value in values)
    return ", ".join(f"'{value}'" for value in escaped)
