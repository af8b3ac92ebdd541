"""Numeric expressions that treat null, NaN and infinity as missing values."""

from collections.abc import Iterable, Sequence

from tablewright.functions.literals import array, number, quote

_INFINITY = "double('inf')"


def as_double(column: str) -> str:
    """Cast the named column to double."""
    return f"double({quote(column)})"


def double_array(columns: Iterable[str]) -> str:
    """Combine the named columns into an array of doubles."""
    return array(map(as_double, columns))


def is_finite(value: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"abs(double({value})) < {_INFINITY}"


def finite_or_null(value: str) -> str:
    """Cast a value to double, returning null if it is not finite."""
    return f"if({is_finite(value)}, double({value}), NULL)"


def all_finite(columns: Iterable[str]) -> str:
    """Check that all the named columns in a row are finite."""
    return "(" + " AND ".join(is_finite(quote(column)) for column in columns) + ")"


def all_elements_finite(values: str) -> str:
    """Check that all elements are finite; a null one makes ``array_contains`` null, not false."""
    return f"(array_max({values}) < {_INFINITY} AND NOT array_contains({values}, -{_INFINITY}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two values, returning null unless both are finite and the denominator is nonzero."""
    return f"try_divide({finite_or_null(numerator)}, {finite_or_null(denominator)})"


def round_half_even(value: str, scale: int) -> str:
    """Round a double like ``bround``: ties in its shortest decimal form round to the even digit.

    ``bround`` builds a decimal for every value. Away from ties, plain arithmetic gives the same
    result at a fraction of the cost, as long as the scaled value keeps enough fractional digits.
    """
    exact = f"bround({value}, {scale})"
    if not 0 <= scale <= 15:
        return exact
    scaled = f"{value} * 1e{scale}"
    use_fast_path = f"abs({scaled}) < 1e11 AND abs({scaled} - rint({scaled})) < 0.499D"
    return f"if({use_fast_path}, rint({scaled}) / 1e{scale}, {exact})"


def equal_width_bin(value: str, low: str, high: str, bins: int) -> str:
    """Return a value's zero-based index among ``bins`` equal-width bins from ``low`` to ``high``.

    The maximum falls in the last bin, a constant column maps to bin 0, and missing values to null.
    """
    raw_index = f"floor({bins} * ({value} - {low}) / ({high} - {low}))"
    bin_index = f"if({low} = {high}, 0, int(least({bins - 1}, {raw_index})))"
    return f"if({is_finite(value)}, {bin_index}, NULL)"


def edge_bin(value: str, edges: Sequence[float]) -> str:
    """Return a value's zero-based bin index, given ascending ``edges``.

    Each bin includes its lower edge, and the last also includes its upper edge. Values below the
    range map to -1, values above it to the number of bins, and missing values to null.
    """
    if len(edges) < 2 or any(lower >= upper for lower, upper in zip(edges, edges[1:])):
        raise ValueError(
            f"need at least two strictly ascending edges, got {list(edges)}"
        )
    bins = len(edges) - 1
    cases = [
        f"WHEN {value} < {number(edge)} THEN {i - 1}"
        for i, edge in enumerate(edges[:-1])
    ]
    cases.append(f"WHEN {value} <= {number(edges[-1])} THEN {bins - 1}")
    return f"if({is_finite(value)}, CASE {' '.join(cases)} ELSE {bins} END, NULL)"
