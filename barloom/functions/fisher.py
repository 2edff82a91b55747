"""One-sided Fisher's exact test p-value for 2x2 contingency tables with arbitrarily large counts."""


def fisher_pvalue(tn: str, fp: str, fn: str, tp: str) -> str:
    """Return the probability that ``tp + fp`` draws without replacement include at least ``tp`` of the ``tp + fn`` positives.

    With fixed margins, the probabilities of adjacent tables differ by a simple ratio, so both tails are
    summed relative to the observed table's probability, without factorials. If a tail overflows, the result
    is 0 or 1, which is correct to double precision. The p-value is 1 if any margin is 0.
    """
    a, b, c, d = (f"double({count})" for count in (tp, fp, fn, tn))
    sample_size = f"greatest({a} + {b} + {c} + {d}, 2D)"
    stddev = f"sqrt(({a} + {b}) * ({c} + {d}) * ({a} + {c}) * ({b} + {d}) / ({sample_size} - 1)) / {sample_size}"
    lower_tail = _relative_tail_probability(a, d, b, c, sample_size, stddev)
    upper_tail = _relative_tail_probability(b, c, a, d, sample_size, stddev)
    return f"1 / (1 + {lower_tail} / (1 + {upper_tail}))"


def _relative_tail_probability(
    decreasing_1: str,
    decreasing_2: str,
    increasing_1: str,
    increasing_2: str,
    sample_size: str,
    stddev: str,
) -> str:
    """Sum the relative probabilities of all tables with lower counts on one diagonal and higher on the other.

    By Bernstein's inequality, the mass beyond 10 standard deviations plus 50 steps from the mean is below
    1e-21, and the probability of a table 40 standard deviations plus 500 steps away underflows a double.
    The number of steps therefore grows only with the square root of the sample size.
    """
    steps_to_mean = f"({decreasing_1} * {decreasing_2} - {increasing_1} * {increasing_2}) / {sample_size}"
    max_steps = f"least(greatest({steps_to_mean}, 0D), 40 * {stddev} + 500) + 10 * {stddev} + 50"
    num_steps = f"ceil(least({decreasing_1}, {decreasing_2}, {max_steps}))"
    ratio = f"({decreasing_1} - j + 1) * ({decreasing_2} - j + 1) / (({increasing_1} + j) * ({increasing_2} + j))"
    return f"aggregate(sequence({num_steps}, 0L, -1L), 0D, (further, j) -> IF(j = 0, further, (1 + further) * ({ratio})))"
