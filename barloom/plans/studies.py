"""End-to-end pipelines for the watchlist and universe studies.

Both evaluate a logistic and a nearest-neighbour classifier for each ticker. The watchlist study
reads its bars from the vendor's panel; the universe study reads them from a folder of CSV files
and ranks its results.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barloom.models.comparison import LOGISTIC, compare_classifiers
from barloom.operators.metrics import to_performance_records
from barloom.operators.ranking import rank_results
from barloom.operators.splits import shuffled_split
from barloom.plans.bars import STUDY_PERIOD, Period
from barloom.plans.features import (
    FILE_FEATURES,
    VENDOR_FEATURES,
    build_watchlist_features,
)
from barloom.plans.market import build_scaled_context
from barloom.plans.universe import combine_listings, listed_features, restore_file_names
from barloom.sources.inventory import list_files
from barloom.sources.lists import read_listing, read_watchlist
from barloom.sources.reports import read_report, write_report
from barloom.sources.tables import read_validated_table

# Report names within the output folder, and the number of records in the short list.
WATCHLIST_REPORT = "small_universe_performance"
UNIVERSE_REPORT = "large_universe_performance"
SHORT_LIST_REPORT = "large_universe_performance_top20"
SHORT_LIST_LENGTH = 20

RESULT_SCHEMA = "model STRING, best_hyperparameter INT, ticker STRING, tn LONG, fp LONG, fn LONG, tp LONG"
RECORD_SCHEMA = (
    "model STRING, best_hyperparameter INT, ticker STRING, confusion_matrix ARRAY<ARRAY<LONG>>,"
    " fpr ARRAY<DOUBLE>, tpr ARRAY<DOUBLE>, auc DOUBLE, f1 DOUBLE, accuracy DOUBLE, precision DOUBLE,"
    " recall DOUBLE, ks_stat DOUBLE, ks_pvalue DOUBLE"
)
RANKED_RECORD_SCHEMA = f"{RECORD_SCHEMA}, model_rank INT, model_rank_overall INT"


@dataclass(frozen=True)
class StudyInputs:
    """Input paths: three Parquet tables, three CSV files with headers and a folder of ``<ticker>.csv`` files."""

    daily_bars: str
    index_quotes: str
    rate_quotes: str
    watchlist: str
    nyse_listing: str
    nasd_listing: str
    ticker_folder: str


def run_studies(
    spark: SparkSession,
    inputs: StudyInputs,
    output_dir: str,
    period: Period = STUDY_PERIOD,
) -> None:
    """Run both studies with a shared market context and write all three reports, overwriting existing ones.

    All inputs are validated before processing starts; an invalid one raises :class:`barloom.errors.InputError`.
    """
    downloads = read_validated_table(spark, inputs.daily_bars, "daily_bars")
    index_quotes = read_validated_table(spark, inputs.index_quotes, "index_quotes")
    rate_quotes = read_validated_table(spark, inputs.rate_quotes, "rate_quotes")
    watchlist = read_watchlist(spark, inputs.watchlist)
    listings = combine_listings(
        read_listing(spark, inputs.nyse_listing),
        read_listing(spark, inputs.nasd_listing),
    )
    files = restore_file_names(list_files(spark, inputs.ticker_folder), listings)

    market = build_scaled_context(index_quotes, rate_quotes, period)

    @inheritable_thread_target(spark)
    def run_watchlist_study() -> None:
        publish_watchlist_report(
            evaluate_watchlist(downloads, watchlist, market, period), output_dir
        )

    # The studies are independent, so run them concurrently to use cores left idle during small stages.
    with ThreadPoolExecutor(max_workers=1) as pool:
        watchlist_future = pool.submit(run_watchlist_study)
        publish_universe_reports(
            rank_results(evaluate_universe(files, listings, market)), output_dir
        )
        watchlist_future.result()


def evaluate_watchlist(
    downloads: DataFrame,
    watchlist: DataFrame,
    market: DataFrame,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return both classifiers' confusion counts for every watchlist ticker that has feature rows."""
    features = build_watchlist_features(downloads, watchlist, market, period)
    return compare_classifiers(shuffled_split(features), VENDOR_FEATURES.same_day)


def evaluate_universe(
    files: DataFrame, listings: DataFrame, market: DataFrame
) -> DataFrame:
    """Return both classifiers' confusion counts for every listed ticker whose file yields feature rows."""
    return score_file_features(listed_features(files, listings, market))


def score_file_features(features: DataFrame) -> DataFrame:
    """Run the training and testing step of :func:`evaluate_universe`."""
    return compare_classifiers(shuffled_split(features), FILE_FEATURES.same_day)


def publish_watchlist_report(results: DataFrame, output_dir: str) -> None:
    """Write the performance records, sorted by model (logistic first) and then by ticker."""
    records = to_performance_records(sort_for_report(results, "ticker")).select(
        *_get_report_schema(WATCHLIST_REPORT).names
    )
    write_report(records, f"{output_dir}/{WATCHLIST_REPORT}")


def publish_universe_reports(ranked: DataFrame, output_dir: str) -> None:
    """Write the full report, sorted by model (logistic first) and rank, and its top records as the short list."""
    # Sort the raw counts first so the sort's sampling pass does not compute every metric a second time.
    write_report(
        to_ranked_records(sort_for_report(ranked, "model_rank")),
        f"{output_dir}/{UNIVERSE_REPORT}",
    )
    publish_short_list(
        read_study_report(ranked.sparkSession, output_dir, UNIVERSE_REPORT), output_dir
    )


def publish_short_list(records: DataFrame, output_dir: str) -> None:
    """Write the top-ranked records. Nearest-neighbour records appear only if there are too few logistic ones."""
    short_list = sort_for_report(records, "model_rank").limit(SHORT_LIST_LENGTH)
    write_report(short_list, f"{output_dir}/{SHORT_LIST_REPORT}")


def to_ranked_records(ranked: DataFrame) -> DataFrame:
    """Convert ranked results to records with the universe report's schema."""
    return to_performance_records(ranked).select(
        *_get_report_schema(UNIVERSE_REPORT).names
    )


def read_study_report(
    spark: SparkSession, output_dir: str, name: str, *, with_position: bool = False
) -> DataFrame:
    """Read one of the three reports with its schema applied."""
    return read_report(
        spark,
        f"{output_dir}/{name}",
        _get_report_schema(name),
        with_position=with_position,
    )


def _get_report_schema(name: str) -> StructType:
    return StructType.fromDDL(
        RECORD_SCHEMA if name == WATCHLIST_REPORT else RANKED_RECORD_SCHEMA
    )


def sort_for_report(records: DataFrame, sort_col: str) -> DataFrame:
    """Sort records by model (logistic first) and then by ``sort_col``."""
    return records.orderBy(expr(f"model != '{LOGISTIC}'"), sort_col)
