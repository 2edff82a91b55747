"""Input datasets for the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barloom.operators.splits import shuffled_split
from barloom.plans.bars import current_bars
from barloom.plans.features import build_watchlist_features
from barloom.plans.market import build_scaled_context
from barloom.plans.universe import combine_listings, listed_features
from barloom.sources.tables import read_table


@dataclass(frozen=True)
class DataFolder:
    """A folder containing the tables in :data:`barloom.sources.tables.SCHEMAS`. All DataFrames are evaluated lazily."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_table(self.spark, self.path, name)

    def bars(self) -> DataFrame:
        """Return the vendor's current bars for all tickers and dates."""
        return current_bars(self.table("daily_bars"))

    def market(self) -> DataFrame:
        """Build the scaled market context."""
        return build_scaled_context(
            self.table("index_quotes"), self.table("rate_quotes")
        )

    def listings(self) -> DataFrame:
        """Return the combined listings of both exchanges."""
        return combine_listings(self.table("nyse_listing"), self.table("nasd_listing"))

    def watchlist_features(self) -> DataFrame:
        """Build the watchlist feature table."""
        return build_watchlist_features(
            self.table("daily_bars"), self.table("watchlist"), self.market()
        )

    def watchlist_split(self) -> DataFrame:
        """Build the watchlist feature table with a random train/test split."""
        return shuffled_split(self.watchlist_features())

    def universe_features(self) -> DataFrame:
        """Build the feature table for listed tickers from the files archived in ``ticker_files``."""
        return listed_features(
            self.table("ticker_files"), self.listings(), self.market()
        )
