"""The universe: every exchange-listed ticker that has a data file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barloom.functions.scores import RANKING_KEY, scores
from barloom.functions.sql import to_aliased_columns, with_columns
from barloom.functions.text import ticker_to_file_name, safe_file_name
from barloom.models.comparison import KNN, LOGISTIC
from barloom.operators.scaling import minmax_by_key
from barloom.plans.features import (
    FILE_FEATURES,
    MIN_BARS,
    add_features,
    build_feature_table,
)
from barloom.sources.ticker_files import filter_data_files, parse_bars

# Placeholder for missing values in the listings.
UNKNOWN = "n/a"


def combine_listings(nyse: DataFrame, nasd: DataFrame) -> DataFrame:
    """Union both listings with an ``exchange`` column, dropping rows without a symbol and keeping duplicates."""
    listings = nyse.withColumn("exchange", lit("nyse")).unionByName(
        nasd.withColumn("exchange", lit("nasd"))
    )
    return listings.where("symbol != ''")


def aggregate_listings_by_symbol(listings: DataFrame) -> DataFrame:
    """Return each symbol's exchange flags and listing row count. Symbols are not normalised."""
    exchange_flags = {
        "on_nyse": "bool_or(exchange = 'nyse')",
        "on_nasd": "bool_or(exchange = 'nasd')",
    }
    return listings.groupBy("symbol").agg(
        *to_aliased_columns({**exchange_flags, "listing_rows": "count(*)"})
    )


def restore_file_names(inventory: DataFrame, listings: DataFrame) -> DataFrame:
    """Restore the original ``file_name`` of listed tickers' files that are stored under a sanitised name."""
    name_expr = ticker_to_file_name("symbol")
    name_mapping = listings.selectExpr(
        f"{name_expr} AS own_name", f"{safe_file_name(name_expr)} AS stored_as"
    )
    joined = inventory.join(
        name_mapping.where("own_name != stored_as").distinct(), "stored_as", "left"
    )
    return with_columns(joined, {"file_name": "coalesce(own_name, file_name)"}).select(
        *inventory.columns
    )


def filter_listed_files(files: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the data files whose ``ticker`` exactly matches a listed symbol, regardless of their content."""
    return filter_data_files(files).join(
        listings.selectExpr("symbol AS ticker").distinct(), "ticker", "left_semi"
    )


def listed_features(
    files: DataFrame, listings: DataFrame, market: DataFrame
) -> DataFrame:
    """Build the feature table from the listed tickers' files, skipping invalid files and lines."""
    return build_feature_table(
        parse_bars(filter_listed_files(files, listings)), market, FILE_FEATURES
    )


def audit_coverage(
    files: DataFrame, listings: DataFrame, market: DataFrame
) -> DataFrame:
    """Report ``bars``, ``feature_rows`` and the first failed check for every listed symbol and data file."""
    features = add_features(
        minmax_by_key(parse_bars(files), FILE_FEATURES.measures), market, FILE_FEATURES
    )
    # File contents are read and parsed only once. Files without bars are identified by name alone.
    occurrences = (
        listings.selectExpr(
            "symbol AS ticker", "'listing' AS seen_in", "false AS complete"
        )
        .union(filter_data_files(files).selectExpr("ticker", "'file'", "false"))
        .union(features.selectExpr("ticker", "'bar'", FILE_FEATURES.is_complete))
    )
    count_exprs = {
        f"{source}s": f"count_if(seen_in = '{source}')"
        for source in ("listing", "file", "bar")
    }
    count_exprs["feature_rows"] = "IF(any(seen_in = 'listing'), count_if(complete), 0)"
    status_expr = f"""CASE
        WHEN files = 0 THEN 'no_file'
        WHEN listings = 0 THEN 'not_listed'
        WHEN bars = 0 THEN 'no_bars'
        WHEN bars < {MIN_BARS} THEN 'too_short'
        WHEN feature_rows = 0 THEN 'no_features'
        ELSE 'usable'
    END"""
    counts = occurrences.groupBy("ticker").agg(*to_aliased_columns(count_exprs))
    return counts.selectExpr(
        "ticker", f"{status_expr} AS status", "bars", "feature_rows"
    )


def compare_by_sector(results: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each classifier's win count (by F1, then AUC) and mean F1 across the tickers in each sector.

    Only tickers scored by both are included. A ticker with several sectors is assigned the first alphabetically.
    """
    scored = with_columns(results, {"merit": RANKING_KEY, **scores("f1")})
    pivot_exprs = {
        f"{prefix}_{metric}": f"max(IF(model = '{model}', {metric}, NULL))"
        for prefix, model in (("logistic", LOGISTIC), ("knn", KNN))
        for metric in ("merit", "f1")
    }
    pivoted = (
        scored.groupBy("ticker")
        .agg(*to_aliased_columns(pivot_exprs))
        .where("logistic_f1 IS NOT NULL AND knn_f1 IS NOT NULL")
    )
    sectors = (
        listings.where(f"sector NOT IN ('', '{UNKNOWN}')")
        .groupBy(col("symbol").alias("ticker"))
        .agg(F.min("sector").alias("sector"))
    )
    agg_exprs = {
        "tickers": "count(*)",
        "logistic_wins": "count_if(logistic_merit > knn_merit)",
        "knn_wins": "count_if(logistic_merit < knn_merit)",
        "ties": "count_if(logistic_merit = knn_merit)",
        "logistic_mean_f1": "avg(logistic_f1)",
        "knn_mean_f1": "avg(knn_f1)",
    }
    return (
        pivoted.join(sectors, "ticker", "left")
        .fillna({"sector": UNKNOWN})
        .groupBy("sector")
        .agg(*to_aliased_columns(agg_exprs))
    )
