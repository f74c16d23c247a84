"""SQL string builders. An expression over many columns is far cheaper to build as one string."""

from collections.abc import Iterable, Mapping


def quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float | None) -> str:
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def named_struct_sql(members: Mapping[str, str]) -> str:
    pairs = (f"{string_literal(name)}, {value}" for name, value in members.items())
    return f"named_struct({', '.join(pairs)})"


def row_generator_sql(rows: Iterable[Mapping[str, str]]) -> str:
    """Return SQL that explodes each input row into the given rows of column expressions."""
    return f"inline({array_sql(map(named_struct_sql, rows))})"
