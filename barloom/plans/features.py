"""Build the model-ready table of 22 features and the up/down label."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.sql import quoted
from barloom.models.samples import ModelSpec
from barloom.operators.cleaning import forward_fill
from barloom.operators.distribution import repartition_for_compute
from barloom.operators.indicators import (
    FAMILIES,
    FAMILY_COLUMNS,
    INDICATORS,
    SMA_LENGTHS,
)
from barloom.operators.labels import add_lead_columns, rise_label
from barloom.operators.scaling import minmax_by_key
from barloom.operators.series import DAILY
from barloom.operators.steps import derive_columns
from barloom.operators.windows import pct_change
from barloom.plans.bars import (
    ADJUSTED_MEASURES,
    STUDY_PERIOD,
    Period,
    get_watchlist_bars,
)
from barloom.plans.market import MARKET_SERIES, attach_market
from barloom.sources.ticker_files import MEASURES

LABEL = "price_rise"
NEXT_LABEL = "next_rise"

# Minimum number of bars a ticker needs to produce a feature row.
MIN_BARS = max(SMA_LENGTHS)


@dataclass(frozen=True)
class FeatureSet:
    """Feature definitions for bars with the given ``measures``, one of which is the ``price`` column."""

    measures: tuple[str, ...]
    price: str

    @property
    def price_return(self) -> str:
        """The column name for the scaled price's return."""
        return f"{self.price}_pct_chg"

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names, in column order."""
        return (*self.measures, self.price_return, *INDICATORS, *MARKET_SERIES)

    @property
    def groups(self) -> dict[str, tuple[str, ...]]:
        """Feature names grouped by category."""
        return {
            "measures": self.measures,
            "return": (self.price_return,),
            **FAMILY_COLUMNS,
            "market": MARKET_SERIES,
        }

    @property
    def is_complete(self) -> str:
        """A SQL predicate that is true when all features are non-null.

        Exponential means are non-null from the first price on. Omitting them lets Spark prune them when unused.
        """
        return " AND ".join(
            f"{quoted(name)} IS NOT NULL"
            for name in self.names
            if name not in FAMILY_COLUMNS["macd"]
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the feature table."""
        return ", ".join(
            [
                "ticker STRING, date DATE",
                *(f"{name} DOUBLE" for name in self.names),
                f"{LABEL} INT",
            ]
        )

    @property
    def same_day(self) -> ModelSpec:
        """The model spec for same-day direction. The day's return is a feature, so this is not a forecast."""
        return ModelSpec(self.names, LABEL)

    @property
    def next_day(self) -> ModelSpec:
        """The model spec for forecasting next-day direction on the output of :func:`label_next_day`."""
        return ModelSpec(self.names, NEXT_LABEL)


VENDOR_FEATURES = FeatureSet(ADJUSTED_MEASURES, "adj_close")
FILE_FEATURES = FeatureSet(MEASURES, "close")


def build_feature_table(
    bars: DataFrame, market: DataFrame, features: FeatureSet, keep: Sequence[str] = ()
) -> DataFrame:
    """Build complete, finite feature rows from one bar per ticker and date.

    Measures are min-max scaled over each ticker's full history, and the return, label and indicators
    are derived from the scaled price. Only then are NULLs forward-filled within each ticker. Rows
    that remain incomplete are dropped, which always includes a ticker's first 99. Columns listed
    in ``keep`` are passed through unchanged.
    """
    filled = add_features(minmax_by_key(bars, features.measures), market, features)
    return filled.where(features.is_complete).select(
        *DAILY.row_key, *features.names, LABEL, *keep
    )


def add_features(
    scaled_bars: DataFrame, market: DataFrame, features: FeatureSet
) -> DataFrame:
    """Add the label and forward-filled features to every bar. Some features may still be NULL."""
    derived = derive_columns(
        scaled_bars,
        pct_change(features.price, features.price_return),
        rise_label(features.price, LABEL),
        *(family(features.price, DAILY) for family in FAMILIES),
    )
    return forward_fill(attach_market(derived, market), features.names)


def build_watchlist_features(
    downloads: DataFrame,
    watchlist: DataFrame,
    market: DataFrame,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Build the watchlist's feature table from the vendor's downloads."""
    return build_feature_table(
        repartition_for_compute(
            get_watchlist_bars(downloads, watchlist, period), "ticker"
        ),
        market,
        VENDOR_FEATURES,
    )


def label_next_day(feature_table: DataFrame) -> DataFrame:
    """Add ``next_rise`` and ``next_date`` from each ticker's next row, and drop its last row."""
    return add_lead_columns(feature_table, {NEXT_LABEL: LABEL, "next_date": "date"})
