"""Derive columns that require several dependent projections.

Spark makes one pass over a series for every projection that contains window functions. Defining a column
as a list of steps lets independent columns share those passes: all thirteen indicators need only four.
"""

from itertools import chain, zip_longest

from pyspark.sql import DataFrame

from barloom.functions.sql import quoted, with_columns

# Each step maps column names to SQL expressions and may reference columns from earlier steps.
ProjectionSteps = list[dict[str, str]]

_TEMP_COLUMN_PREFIX = "__"


def temp_column_name(*parts: object) -> str:
    """Build the name of a temporary column, which :func:`derive_columns` drops from its result."""
    return _TEMP_COLUMN_PREFIX + "_".join(map(str, parts))


def merge_steps(*step_lists: ProjectionSteps) -> ProjectionSteps:
    """Merge the steps of independent columns. Temporary columns with the same name are shared.

    The lists are aligned on their last step to keep rows narrow for as long as possible.
    """
    reversed_steps = zip_longest(*map(reversed, step_lists), fillvalue={})
    return [
        {name: sql for step in steps for name, sql in step.items()}
        for steps in reversed_steps
    ][::-1]


def outputs(steps: ProjectionSteps) -> tuple[str, ...]:
    """Return the names of the non-temporary columns that ``steps`` produce."""
    return tuple(
        name
        for step in steps
        for name in step
        if not name.startswith(_TEMP_COLUMN_PREFIX)
    )


def derive_columns(df: DataFrame, *step_lists: ProjectionSteps) -> DataFrame:
    """Add the output columns of ``step_lists`` to ``df`` in the given order, dropping temporary columns."""
    output_columns = dict.fromkeys(chain(df.columns, *map(outputs, step_lists)))
    for step in merge_steps(*step_lists):
        df = with_columns(df, step)
    return df.selectExpr(*map(quoted, output_columns))
