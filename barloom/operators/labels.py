"""Binary price direction labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from barloom.functions import numeric
from barloom.functions.sql import quoted, with_columns
from barloom.operators.series import DAILY, Series
from barloom.operators.steps import ProjectionSteps
from barloom.operators.windows import forward_filled_pair


def rise_label(price: str, alias: str, series: Series = DAILY) -> ProjectionSteps:
    """Label a row 1 if its price is above the previous row's, else 0. First rows, gaps and flat days get 0.

    The label describes the current row's move, so it is known as soon as the row is. For a forecast
    target, take the next row's label with :func:`add_lead_columns`.
    """
    fill_step, current, previous = forward_filled_pair(price, series)
    return [fill_step, {alias: numeric.increase_indicator(current, previous)}]


def add_lead_columns(
    df: DataFrame, columns: Mapping[str, str], series: Series = DAILY
) -> DataFrame:
    """Add columns holding the next row's values. ``columns`` maps each new name to its source column.

    The last row of each series has no next row and is dropped.
    """
    lead_exprs = {
        alias: series.following(quoted(column)) for alias, column in columns.items()
    }
    return (
        with_columns(df, {**lead_exprs, "_followed": series.following("true")})
        .where("_followed")
        .drop("_followed")
    )
