"""Run the study on user-supplied ticker files, treating each extra column as an additional feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barloom.functions.sql import to_aliased_columns
from barloom.models.comparison import compare_classifiers
from barloom.models.samples import ModelSpec
from barloom.operators.cleaning import forward_fill
from barloom.operators.metrics import to_performance_records
from barloom.operators.scaling import minmax_by_key
from barloom.operators.series import DAILY, Series
from barloom.operators.splits import shuffled_split
from barloom.plans.features import FILE_FEATURES, LABEL, add_features
from barloom.plans.studies import RECORD_SCHEMA, sort_for_report
from barloom.plans.universe import filter_listed_files
from barloom.sources.reports import read_report, write_report
from barloom.sources.ticker_files import MEASURES, parse_wide_bars

REPORT_SCHEMA = f"{RECORD_SCHEMA}, feature_count INT"


def run_custom_file_study(
    files: DataFrame, watchlist: DataFrame, market: DataFrame, report_path: str
) -> None:
    """Evaluate both classifiers on the watchlist's files and write the results, overwriting any existing report.

    Each file's header defines its ticker's extra columns, which are included in ``feature_count``.
    Invalid files and tickers without a complete row are skipped without failing the job.
    """
    bars = parse_wide_bars(
        filter_listed_files(files, watchlist.selectExpr("ticker AS symbol"))
    )
    spec = ModelSpec(
        (*FILE_FEATURES.names, "further"),
        LABEL,
        Series(("ticker", "feature_count"), DAILY.order),
    )
    records = to_performance_records(
        compare_classifiers(shuffled_split(build_wide_features(bars, market)), spec)
    )
    write_report(
        sort_for_report(
            records.select(*StructType.fromDDL(REPORT_SCHEMA).names), "ticker"
        ),
        report_path,
    )


def read_custom_file_report(spark: SparkSession, report_path: str) -> DataFrame:
    """Read a report written by :func:`run_custom_file_study`, applying its schema."""
    return read_report(spark, report_path, StructType.fromDDL(REPORT_SCHEMA))


def build_wide_features(bars: DataFrame, market: DataFrame) -> DataFrame:
    """Build the feature table for bars with extra measures in the ``further`` array, requiring all to be non-null.

    Each extra measure is exploded into its own series within the ticker's partition, then scaled and forward-filled.
    """
    extra_series = Series((*DAILY.keys, "place"), DAILY.order)
    exploded = bars.selectExpr(
        "* EXCEPT (further)", "posexplode_outer(further) AS (place, value)"
    )
    bar_aggs = {measure: f"first({measure})" for measure in MEASURES}
    bar_aggs["further"] = (
        "sort_array(collect_list(IF(place IS NULL, NULL, struct(place, value)))).value"
    )
    filled = forward_fill(
        minmax_by_key(exploded, ["value"], extra_series), ["value"], extra_series
    )
    scaled = minmax_by_key(
        filled.groupBy(*DAILY.row_key).agg(*to_aliased_columns(bar_aggs)), MEASURES
    )
    return (
        add_features(scaled, market, FILE_FEATURES)
        .where(
            f"{FILE_FEATURES.is_complete} AND forall(further, value -> value IS NOT NULL)"
        )
        .selectExpr("*", f"{len(FILE_FEATURES.names)} + size(further) AS feature_count")
    )
