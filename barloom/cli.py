"""Run studies, table maintenance, streaming jobs and predefined queries."""

import argparse
import dataclasses
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barloom.errors import InputError
from barloom.plans import (
    forecasts,
    own_files,
    resumable,
    saved_forecasters,
    stores,
    studies,
    transfers,
)
from barloom.plans.bars import STUDY_PERIOD, Period
from barloom.plans.features import FILE_FEATURES
from barloom.plans.market import build_scaled_context
from barloom.plans.universe import (
    combine_listings,
    listed_features,
    filter_listed_files,
    restore_file_names,
)
from barloom.queries.catalog import QUERIES
from barloom.session import build_session
from barloom.sources.folders import require_folder
from barloom.sources.inventory import list_files
from barloom.sources.lists import read_listing, read_watchlist
from barloom.sources.outputs import write_parquet
from barloom.sources.tables import SCHEMAS, read_validated_table
from barloom.sources.ticker_files import parse_bars
from barloom.streaming import downloads, files, online, rollups
from barloom.streaming.live_table import LiveTable, stream_parquet

_MARKET_INPUTS = ("index_quotes", "rate_quotes")
_LISTING_INPUTS = ("nyse_listing", "nasd_listing")
_SCORING_OPTIONS = ("models", "forecast_store", "unmodelled")
_STUDY_INPUTS = tuple(field.name for field in dataclasses.fields(studies.StudyInputs))


@dataclasses.dataclass(frozen=True)
class _CommandContext:
    """The Spark session and parsed options for a command, with input and output helpers."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def period(self) -> Period:
        return Period(self.options.start, self.options.end)

    def table(self, name: str) -> DataFrame:
        return read_validated_table(self.spark, getattr(self.options, name), name)

    def market(self) -> DataFrame:
        return build_scaled_context(*map(self.table, _MARKET_INPUTS), self.period)

    def listings(self) -> DataFrame:
        return combine_listings(
            *(
                read_listing(self.spark, getattr(self.options, name))
                for name in _LISTING_INPUTS
            )
        )

    def files_and_listings(self) -> tuple[DataFrame, DataFrame]:
        listings_df = self.listings()
        return (
            restore_file_names(
                list_files(self.spark, self.options.ticker_folder), listings_df
            ),
            listings_df,
        )

    def listed_bars_and_quotes(self) -> tuple[DataFrame, ...]:
        return parse_bars(filter_listed_files(*self.files_and_listings())), *map(
            self.table, _MARKET_INPUTS
        )

    def landing(self, table_name: str) -> DataFrame:
        return stream_parquet(self.spark, self.options.landing, SCHEMAS[table_name])

    def keep_current(self, live_table: LiveTable) -> None:
        if self.options.once:
            live_table.catch_up()
            self.deliver(live_table.read())
        else:
            live_table.start().awaitTermination()

    def deliver(self, df: DataFrame) -> None:
        if self.options.output:
            write_parquet(df, self.options.output)
        else:
            df.show(truncate=False)


def _run_study_command(call: _CommandContext) -> None:
    """Run the watchlist and universe studies and write their three reports."""
    inputs = studies.StudyInputs(
        *(getattr(call.options, name) for name in _STUDY_INPUTS)
    )
    studies.run_studies(call.spark, inputs, call.options.output, call.period)


def _run_universe_command(call: _CommandContext) -> None:
    """Run the universe study in batches, or resume an incomplete run."""
    options = call.options
    inputs = (*call.files_and_listings(), call.market())
    progress = resumable.resume_universe_study(
        *inputs, options.state, options.output, options.waves, options.stop_after
    )
    print(
        f"Trained {progress.waves_trained} wave(s).",
        "Reports written." if progress.published else "Run again to go on.",
    )


def _run_forecast_command(call: _CommandContext) -> None:
    """Train and save a next-day model for every listed ticker, and forecast from its latest bar."""
    features_df = listed_features(*call.files_and_listings(), call.market())
    call.deliver(
        forecasts.train_and_forecast(features_df, FILE_FEATURES, call.options.models)
    )


def _run_train_command(call: _CommandContext) -> None:
    """Train a next-day model per listed ticker on data before a cutoff date and save it with its scaling parameters."""
    options = call.options
    saved_forecasters.train_forecasters(
        *call.listed_bars_and_quotes(), options.before, options.models, call.period
    )


def _run_score_command(call: _CommandContext) -> None:
    """Store a forecast for every day since a given date, using the models saved by the train command."""
    options = call.options
    store = saved_forecasters.forecast_store(call.spark, call.options.forecast_store)
    outputs = (store, options.unmodelled, call.period)
    saved_forecasters.forecast_new_days(
        *call.listed_bars_and_quotes(), options.since, options.models, *outputs
    )


def _run_own_files_command(call: _CommandContext) -> None:
    """Run a study on the watchlist's ticker files, using any extra columns as additional features."""
    spark, options = call.spark, call.options
    inputs = (
        list_files(spark, options.ticker_folder),
        read_watchlist(spark, options.watchlist),
        call.market(),
    )
    own_files.run_custom_file_study(*inputs, options.output)


def _run_load_command(call: _CommandContext) -> None:
    """Load a folder of ticker files into a bars table, quarantining invalid input."""
    transfers.load_files(
        list_files(call.spark, call.options.ticker_folder), call.options.output
    )


def _run_export_command(call: _CommandContext) -> None:
    """Export the vendor's daily bars as one CSV file per ticker."""
    transfers.export_files(
        call.table("daily_bars"), call.options.ticker_folder, call.options.skipped
    )


def _merge(call: _CommandContext) -> None:
    """Upsert a batch of downloaded bars into the bar store."""
    stores.upsert_bars(
        stores.bar_store(call.spark, call.options.bar_store), call.table("daily_bars")
    )


def _run_features_command(call: _CommandContext) -> None:
    """Rebuild the watchlist's feature store from stored bars, or refresh only the tickers in a delivered batch."""
    spark, options = call.spark, call.options
    require_folder(spark, options.bar_store)
    store = stores.feature_store(spark, options.feature_store)
    bars_df = stores.bar_store(spark, options.bar_store).read()
    inputs = (read_watchlist(spark, options.watchlist), call.market(), call.period)
    if options.delivery:
        stores.refresh_features(
            store,
            bars_df,
            read_validated_table(spark, options.delivery, "daily_bars"),
            *inputs,
        )
    else:
        stores.rebuild_feature_store(store, bars_df, *inputs)


def _run_query_command(call: _CommandContext) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    require_folder(call.spark, call.options.data)
    call.deliver(QUERIES[call.options.name](call.spark, call.options.data))


# Stream name -> (job factory, extra required paths, builder for the arguments that precede the state folder).
_STREAMS: dict[
    str,
    tuple[Callable[..., LiveTable], Sequence[str], Callable[[_CommandContext], tuple]],
] = {
    "bars": (
        downloads.live_bars_with_market,
        _MARKET_INPUTS,
        lambda call: (call.landing("daily_bars"), call.market()),
    ),
    "bounds": (
        downloads.live_scaling_bounds,
        (),
        lambda call: (call.landing("daily_bars"),),
    ),
    "indicators": (
        downloads.live_indicators,
        (),
        lambda call: (call.landing("daily_bars"),),
    ),
    "daily-bars": (
        rollups.live_daily_bars,
        (),
        lambda call: (call.landing("intraday_bars"),),
    ),
    "online-scores": (
        online.live_online_scores,
        (),
        lambda call: (call.landing("intraday_bars"),),
    ),
    "monthly-scores": (
        rollups.live_monthly_scores,
        (),
        lambda call: (call.landing("direction_calls"),),
    ),
    "files": (
        files.live_file_bars,
        _LISTING_INPUTS,
        lambda call: (call.options.landing, call.listings()),
    ),
    "leaderboard": (
        files.live_leaderboard,
        (*_LISTING_INPUTS, *_MARKET_INPUTS),
        lambda call: (call.options.landing, call.listings(), call.market()),
    ),
}


def _run_stream_command(call: _CommandContext) -> None:
    """Incrementally update a table as files arrive in a landing folder."""
    job_factory, _, build_args = _STREAMS[call.options.job]
    call.keep_current(job_factory(*build_args(call), call.options.state))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barloom", description=__doc__)
    command_parsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        subparsers,
        name: str,
        handler: Callable,
        *path_options: str,
        help_source: Callable | None = None,
    ) -> argparse.ArgumentParser:
        summary = (help_source or handler).__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, metavar="PATH"
            )
        if set(_MARKET_INPUTS) <= set(path_options):
            for bound, default in STUDY_PERIOD._asdict().items():
                subparser.add_argument(
                    f"--{bound}",
                    type=date.fromisoformat,
                    default=default,
                    help=f"default {default}",
                )
        return subparser

    add_command(command_parsers, "study", _run_study_command, *_STUDY_INPUTS, "output")
    universe_parser = add_command(
        command_parsers,
        "universe",
        _run_universe_command,
        "ticker_folder",
        *_LISTING_INPUTS,
        *_MARKET_INPUTS,
        "state",
        "output",
    )
    universe_parser.add_argument("--waves", type=int, default=resumable.WAVES)
    universe_parser.add_argument("--stop-after", type=int, metavar="WAVES")
    add_command(
        command_parsers,
        "forecast",
        _run_forecast_command,
        "ticker_folder",
        *_LISTING_INPUTS,
        *_MARKET_INPUTS,
        "models",
        "output",
    )
    train_parser = add_command(
        command_parsers,
        "train",
        _run_train_command,
        "ticker_folder",
        *_LISTING_INPUTS,
        *_MARKET_INPUTS,
        "models",
    )
    train_parser.add_argument(
        "--before", type=date.fromisoformat, required=True, metavar="DATE"
    )
    score_parser = add_command(
        command_parsers,
        "score",
        _run_score_command,
        "ticker_folder",
        *_LISTING_INPUTS,
        *_MARKET_INPUTS,
        *_SCORING_OPTIONS,
    )
    score_parser.add_argument(
        "--since", type=date.fromisoformat, required=True, metavar="DATE"
    )
    add_command(
        command_parsers,
        "own-files",
        _run_own_files_command,
        "ticker_folder",
        "watchlist",
        *_MARKET_INPUTS,
        "output",
    )
    add_command(command_parsers, "load", _run_load_command, "ticker_folder", "output")
    add_command(
        command_parsers,
        "export",
        _run_export_command,
        "daily_bars",
        "ticker_folder",
        "skipped",
    )
    add_command(command_parsers, "merge", _merge, "daily_bars", "bar_store")
    features_parser = add_command(
        command_parsers,
        "features",
        _run_features_command,
        "bar_store",
        "watchlist",
        *_MARKET_INPUTS,
        "feature_store",
    )
    features_parser.add_argument(
        "--delivery", metavar="PATH", help="the downloads that were merged last"
    )

    stream_parsers = add_command(
        command_parsers, "stream", _run_stream_command
    ).add_subparsers(dest="job", required=True, metavar="job")
    for name, (job_factory, path_options, _) in _STREAMS.items():
        stream_parser = add_command(
            stream_parsers,
            name,
            _run_stream_command,
            "landing",
            "state",
            *path_options,
            help_source=job_factory,
        )
        stream_parser.add_argument(
            "--once", action="store_true", help="stop when all files so far are done"
        )
        stream_parser.add_argument(
            "--output",
            metavar="PATH",
            help="with --once, copy the table here instead of showing it",
        )

    query_parsers = add_command(
        command_parsers, "query", _run_query_command
    ).add_subparsers(dest="name", required=True, metavar="name")
    for name, query_fn in QUERIES.items():
        query_parser = add_command(
            query_parsers, name, _run_query_command, "data", help_source=query_fn
        )
        query_parser.add_argument(
            "--output",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. With spark-submit, call this from your own driver script."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    try:
        options.run(_CommandContext(build_session(), options))
    except InputError as error:
        sys.exit(f"barloom: {error}")
