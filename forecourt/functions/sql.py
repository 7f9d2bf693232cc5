"""Helpers for building SQL expression strings and using them with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: str | int | float | None) -> str:
    """Format `value` as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return repr(value)


def is_in(expr: str, values: Iterable[str]) -> str:
    """Check whether `expr` is in `values`, which may be empty. Null input returns null."""
    return f"array_contains(array({', '.join(map(literal, values))}), {expr})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine `conditions` with AND."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine `conditions` with OR."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def case_when(conditions: dict[str, str], default: str | None = None) -> str:
    """Build a CASE expression returning the first label whose condition is true, or `default`."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(default)} END"


def struct(fields: Iterable[str]) -> str:
    """Build a struct of `fields`. Structs compare field by field; nulls sort first and are equal."""
    return f"struct({', '.join(fields)})"


def inline_rows(column_names: Iterable[str], rows: Iterable[Iterable[str]]) -> str:
    """Build a generator expression that explodes each input row into `rows` with `column_names`."""
    column_names = list(column_names)
    structs = (
        struct(
            f"{value} AS {name}" for name, value in zip(column_names, row, strict=True)
        )
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def isolate_codegen(value: str) -> str:
    """Wrap `value` in a no-op so that a projection compiles it into a separate method.

    Whole-stage codegen emits one Java method per stage, and the JVM does not JIT-compile methods
    over 8,000 bytes, so they run at about half the speed. Repeating the expression triggers
    subexpression elimination, which evaluates it once in its own method.
    """
    return f"greatest({value}, {value})"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for `agg` or `select` from name="SQL expression" arguments."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def with_sql_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in `df` from name="SQL expression" arguments."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
