"""Arithmetic expressions that use NULL as the only missing value and tolerate division by zero."""

from collections.abc import Iterable


def finite_or_null(value: str) -> str:
    """Return ``value``, or NULL if it is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def min_max_scale(value: str, low: str, high: str) -> str:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1. Return NULL if the bounds are equal.

    Halving the operands is exact and prevents overflow when subtracting very large bounds.
    """
    return f"try_divide({value} * 0.5D - {low} * 0.5D, {high} * 0.5D - {low} * 0.5D)"


def relative_change(value: str, base: str) -> str:
    """Return the fractional change from ``base`` to ``value``, or NULL if ``base`` is 0."""
    return finite_or_null(f"try_divide({value}, {base}) - 1")


def increase_indicator(value: str, base: str) -> str:
    """Return 1 if ``value`` exceeds ``base`` and 0 otherwise, including when either is NULL."""
    return f"IF({value} > {base}, 1, 0)"


def gain(change: str) -> str:
    """Return ``change`` if it is positive and 0 otherwise, preserving NULL."""
    return f"IF({change} <= 0, 0D, {change})"


def loss(change: str) -> str:
    """Return the magnitude of ``change`` if it is negative and 0 otherwise, preserving NULL."""
    return f"IF({change} >= 0, 0D, -({change}))"


def from_percent(value: str) -> str:
    """Convert a percentage to a fraction."""
    return f"({value} / 100)"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, treating 0 / 0 as 0."""
    return f"IF(({numerator}) = 0, 0D, 100D * ({numerator}) / ({denominator}))"


def total(terms: Iterable[str]) -> str:
    """Return the sum of ``terms``, or NULL if any term is NULL."""
    return "(" + " + ".join(terms) + ")"


def fraction_sort_key(numerator: str, denominator: str) -> str:
    """Return an exact sort key for a fraction between 0 and 1, or NULL if the denominator is 0.

    The key holds the first 60 decimal places, computed by long division in five groups of twelve. Distinct
    fractions with denominators below 10^25 differ within 50 places, whereas a double holds only 16.
    """
    scaled_remainder = "(state.rest * 1000000000000)"
    return f"""IF(({denominator}) > 0, aggregate(
        sequence(1, 5),
        struct(CAST({numerator} AS DECIMAL(38)) AS rest, CAST(array() AS ARRAY<BIGINT>) AS digits),
        (state, step) -> struct(
            CAST({scaled_remainder} % ({denominator}) AS DECIMAL(38)) AS rest,
            concat(state.digits, array({scaled_remainder} DIV ({denominator}))) AS digits),
        state -> state.digits), NULL)"""
