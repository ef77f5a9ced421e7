"""Helpers for building SQL expression strings."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Build a comma-separated list of string literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def comma_separated(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def named_struct(**fields: str) -> str:
    """Build a struct with the given field names and values."""
    return f"named_struct({comma_separated(f'{literal(name)}, {value}' for name, value in fields.items())})"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching (condition, value) branch."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def with_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )
