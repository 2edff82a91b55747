"""Approximate statistics with guaranteed error bounds, computed in one aggregation without sorting the input."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

from barloom.functions.sql import (
    double,
    format_identifiers,
    to_aliased_columns,
    unpivot_expr,
    quoted,
)

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

# By default, Spark merges all partial sketches in a single task. Spread the merge over this many shards.
_NUM_SHARDS = 256


def build_quantile_sketch(
    df: DataFrame,
    keys: Sequence[str],
    variable_exprs: Mapping[str, str],
    rank_error: float,
) -> DataFrame:
    """Approximate the per-key distribution of each SQL expression with a bounded number of weighted points.

    Each point has a ``variable``, a ``value`` and a ``weight``. The weighted CDF is within ``rank_error``
    of the empirical CDF, regardless of skew or ties. Point spacing uses half of the error budget and
    ``percentile_approx`` a quarter, which leaves room for its rounding to whole rows.
    ``tally`` sums to the exact number of non-NULL values.
    """
    num_points = math.ceil(1 / rank_error)
    probabilities = lit((np.arange(num_points) + 0.5) / num_points)
    sketches = (
        struct(
            count(expr).alias("size"),
            percentile_approx(expr, probabilities, 4 * num_points).alias("points"),
        )
        for expr in map(F.expr, variable_exprs.values())
    )
    return (
        df.groupBy(*keys, spark_partition_id() % _NUM_SHARDS)
        .agg(*(sketch.alias(name) for name, sketch in zip(variable_exprs, sketches)))
        .selectExpr(
            "*",
            unpivot_expr(
                {name: quoted(name) for name in variable_exprs}, "variable", "_sketch"
            ),
        )
        .selectExpr(
            "*",
            "_sketch.size AS weight",
            "posexplode_outer(_sketch.points) AS (_place, value)",
        )
        .select(
            *keys,
            "variable",
            "value",
            "weight",
            *to_aliased_columns({"tally": "IF(_place = 0, weight, 0)"}),
        )
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the quantile ``value`` (within ``rank_error``) and non-NULL count ``n`` per ``feature`` and probability ``p``."""
    sketch_df = build_quantile_sketch(
        df, [], {column: quoted(column) for column in columns}, rank_error
    ).where("weight > 0")
    cdf_sql = "sum(weight) OVER (PARTITION BY variable ORDER BY value) / sum(weight) OVER (PARTITION BY variable)"
    quantile_exprs = (
        f"struct({p} AS p, min(IF(reached >= {p}, value, NULL)) AS value)"
        for p in map(double, probabilities)
    )
    return (
        sketch_df.selectExpr("*", f"{cdf_sql} AS reached")
        .groupBy("variable")
        .agg(
            *to_aliased_columns(
                {"quantiles": f"array({', '.join(quantile_exprs)})", "n": "sum(tally)"}
            )
        )
        .selectExpr("variable AS feature", "inline(quantiles)", "n")
    )


def approximate_auc(
    predictions_df: DataFrame, keys: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``score_auc`` per key from the ``actual`` and ``score`` columns.

    The AUC is estimated from one quantile sketch per class. Its error is bounded by the sum of their
    rank errors, which is ``max_error``.
    """
    class_exprs = {
        "positives": "IF(actual = 1, score, NULL)",
        "negatives": "IF(actual = 0, score, NULL)",
    }
    score_aggs = {
        "up": "double(sum(IF(variable = 'positives', weight, 0)))",
        "down": "double(sum(IF(variable = 'negatives', weight, 0)))",
        **{name: f"sum(IF(variable = '{name}', tally, 0))" for name in class_exprs},
    }
    negatives_below_sql = f"sum(down) OVER (PARTITION BY {format_identifiers(keys)} ORDER BY value) - down / 2"
    auc_sql = "IF(sum(up) * sum(down) > 0, least(1D, sum(up * beaten) / (sum(up) * sum(down))), NULL)"
    return (
        build_quantile_sketch(predictions_df, keys, class_exprs, max_error / 2)
        .groupBy(*keys, "value")
        .agg(*to_aliased_columns(score_aggs))
        .selectExpr("*", f"{negatives_below_sql} AS beaten")
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                {**{name: f"sum({name})" for name in class_exprs}, "score_auc": auc_sql}
            )
        )
    )
