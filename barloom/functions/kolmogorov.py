"""The exact p-value of the two-sample Kolmogorov-Smirnov test for samples of equal size."""

import math

from barloom.functions.sql import double


def ks_pvalue(sample_size: str, max_count_diff: str) -> str:
    """Return the probability that two samples' cumulative counts differ by at least ``max_count_diff``.

    By Gnedenko and Korolyuk (1951), with n = sample_size and h = max_count_diff, this is twice the
    alternating sum of ``C(2n, n - jh) / C(2n, n)`` over j = 1, 2, ... Each term is about
    ``exp(-(jh)^2 / n)``, so terms with jh > 7 sqrt(n) are below 1e-21, and for h < sqrt(n) / 5 the
    result is within 1e-25 of 1. At most 35 terms are evaluated, regardless of sample size.
    """
    n, h = f"({sample_size})", f"({max_count_diff})"
    term_indices = f"sequence(1L, least({n} DIV {h}, ceil(7 * sqrt({n}) / {h})))"
    term = f"IF(j % 2 = 1, 2D, -2D) * exp({_log_binomial_ratio(n, f'(j * {h})')})"
    return f"""CASE
        WHEN 5 * {h} < sqrt({n}) THEN 1D
        WHEN {h} > 0 THEN least(1D, aggregate({term_indices}, 0D, (chance, j) -> chance + {term}))
    END"""


def _log_binomial_ratio(n: str, shift: str) -> str:
    """Compute ``ln(C(2n, n - shift) / C(2n, n))`` by Stirling's formula, with large terms cancelled analytically."""
    z = f"({n} + 1D)"
    return (
        f"(0.5D - {z}) * log1p(-pow({shift} / {z}, 2D)) - 2 * {shift} * atanh({shift} / {z})"
        f" + 2 * {_stirling_error(z)}"
        f" - {_stirling_error(f'({z} - {shift})')} - {_stirling_error(f'({z} + {shift})')}"
    )


def _stirling_error(z: str) -> str:
    """Return the error of Stirling's approximation to ``ln((z - 1)!)``, using a series above Spark's limit of 20!."""
    approximation = (
        f"({z} - 0.5D) * ln({z}) - {z} + {double(math.log(2 * math.pi) / 2)}"
    )
    series = f"1 / (12 * {z}) - 1 / (360 * pow({z}, 3D)) + 1 / (1260 * pow({z}, 5D))"
    return f"IF({z} <= 21, ln(factorial(int({z}) - 1)) - ({approximation}), {series})"
