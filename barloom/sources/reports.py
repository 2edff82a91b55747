"""CSV reports: one line per record, with arrays serialized as JSON and NULLs as empty fields.

A report is a folder of part files, each with a header. Reading the parts in file name order
preserves the original record order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from barloom.functions.sql import to_aliased_columns, quoted
from barloom.operators.slices import SLICE_COLUMN, running_sums
from barloom.sources.csv_format import DECLARED_READ_OPTIONS, WRITE_OPTIONS
from barloom.sources.outputs import replace_output, require_complete

# Report headers for the performance metric columns. Other columns keep their names.
COLUMN_HEADERS = {
    "confusion_matrix": "Confusion_Matrix",
    "auc": "AUC",
    "f1": "F1",
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "ks_stat": "KS_Stat",
    "ks_pvalue": "KS_pvalue",
}


def write_report(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV report, replacing any existing one. See :mod:`barloom.sources.outputs`."""
    output_exprs = {
        _get_column_header(field): (
            f"to_json({quoted(field.name)})" if _is_array(field) else quoted(field.name)
        )
        for field in df.schema
    }
    replace_output(
        df.select(*to_aliased_columns(output_exprs)),
        path,
        "report",
        "csv",
        WRITE_OPTIONS,
    )


def read_report(
    spark: SparkSession, path: str, schema: StructType, *, with_position: bool = False
) -> DataFrame:
    """Read a report with the given ``schema``, optionally prepending a 1-based ``position`` column."""
    require_complete(spark, path)
    csv_schema = StructType(
        [
            StructField(
                _get_column_header(field),
                StringType() if _is_array(field) else field.dataType,
            )
            for field in schema
        ]
    )
    raw_df = (
        spark.read.schema(csv_schema)
        .options(**DECLARED_READ_OPTIONS, mode="FAILFAST")
        .csv(path)
    )
    parse_exprs = {field.name: _build_parse_expr(field) for field in schema}
    if not with_position:
        return raw_df.select(*to_aliased_columns(parse_exprs))
    with_metadata_df = raw_df.selectExpr(
        "*",
        "regexp_replace(_metadata.file_path, '[^/]*$', '') AS _report",
        f"_metadata.file_name AS {SLICE_COLUMN}",
    ).withColumn("_line", monotonically_increasing_id())
    numbered_df = running_sums(
        with_metadata_df, ["_report"], ["_line"], {"position": "1"}
    )
    return numbered_df.select(
        *to_aliased_columns({"position": "int(position)", **parse_exprs})
    )


def _get_column_header(field: StructField) -> str:
    return COLUMN_HEADERS.get(field.name, field.name)


def _is_array(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def _build_parse_expr(field: StructField) -> str:
    column = quoted(_get_column_header(field))
    return (
        f"from_json({column}, '{field.dataType.simpleString()}')"
        if _is_array(field)
        else column
    )
