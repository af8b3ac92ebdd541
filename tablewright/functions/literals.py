"""Format identifiers and literals as SQL strings."""

from collections.abc import Iterable, Mapping


def quote(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float | None) -> str:
    """Build a double literal that preserves the full precision of ``value``."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from field names and their expressions."""
    pairs = ", ".join(f"{text(name)}, {expr}" for name, expr in fields.items())
    return f"named_struct({pairs})"


def alias_expressions(fields: Mapping[str, str]) -> list[str]:
    """Build a select list from output names and their expressions."""
    return [f"{expr} AS {quote(name)}" for name, expr in fields.items()]


def string_at(values: Iterable[str], index: str) -> str:
    """Build an expression that selects a string literal from ``values`` by zero-based index."""
    return f"string({array(map(text, values))}[{index}])"
