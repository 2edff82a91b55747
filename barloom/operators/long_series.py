"""Window operators for series too long for one task.

Bars are shuffled by key and day, which is at most 86,400 one-second bars, or by key and chunk, but
never by key alone. What a row needs to know about the rest of its series comes from a summary with
one row per day or chunk. It is merged in where the rows are already partitioned and sorted for it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barloom.functions import numeric
from barloom.functions.sql import to_aliased_columns, quoted, with_columns
from barloom.operators.cleaning import forward_fill
from barloom.operators.distribution import repartition_for_compute
from barloom.operators.series import INTRADAY, Series

CHUNK_ROWS = 8_192

ChunkOperator = Callable[[DataFrame, Series], DataFrame]

_DAY, _CHUNK = "_day", "_chunk"
_DAY_STATS_COLUMNS = ("_rows_before", "_low", "_high", "_carried")


def scaled_returns(bars: DataFrame, price: str, series: Series = INTRADAY) -> DataFrame:
    """Scale ``price`` over its series, pad its gaps, and derive its return and direction.

    Returns each row's key, ``filled_<price>``, ``<price>_pct_chg`` and ``price_rise``.
    """
    value, filled = quoted(price), f"filled_{price}"
    days = _with_day_stats(
        bars,
        price,
        series,
        {"_earlier_today": f"last({value}, true) {_series_by_day(series).before}"},
    )
    previous = "coalesce(_earlier_today, _carried)"
    padded = with_columns(
        days,
        {
            filled: numeric.min_max_scale(
                f"coalesce({value}, {previous})", "_low", "_high"
            ),
            "_previous": numeric.min_max_scale(previous, "_low", "_high"),
        },
    )
    moves = {
        f"{price}_pct_chg": numeric.relative_change(quoted(filled), "_previous"),
        "price_rise": numeric.increase_indicator(quoted(filled), "_previous"),
    }
    return padded.select(*series.row_key, quoted(filled), *to_aliased_columns(moves))


def apply_in_chunks(
    bars: DataFrame,
    price: str,
    operator: ChunkOperator,
    lookback: int,
    *,
    scaled: bool = True,
    carry: Sequence[str] = (),
    series: Series = INTRADAY,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Run a window ``operator`` that looks at most ``lookback`` rows back over whole long series.

    Each series is cut into chunks of ``chunk_rows`` rows, each led in by the ``lookback`` rows before
    it. The operator receives the chunks as series of their own, and the lead-ins are dropped from
    its result. If ``scaled``, it sees ``price`` scaled to 0..1 over the whole series.

    ``carry`` names results that repeat their last value through a gap in ``price``. They are carried
    from chunk to chunk, since a gap can outlast any lead-in.
    """
    days = _with_day_stats(
        bars,
        price,
        series,
        {"_row_of_day": f"row_number() {_series_by_day(series).ordered}"},
    )
    placed = with_columns(
        days,
        {
            "_position": "_rows_before + _row_of_day - 1",
            price: (
                numeric.min_max_scale(quoted(price), "_low", "_high")
                if scaled
                else quoted(price)
            ),
        },
    ).drop(_DAY, "_row_of_day", *_DAY_STATS_COLUMNS)

    # To carry values in, the lead-in's last row needs a full look back of its own.
    lead_in = lookback + 1 if carry else lookback
    memberships = f"sequence(_position DIV {chunk_rows:d}, (_position + {lead_in:d}) DIV {chunk_rows:d})"
    chunks = _series_by_chunk(series)
    overlapping = repartition_for_compute(
        with_columns(placed, {_CHUNK: f"explode({memberships})"}), *chunks.keys
    )
    # From here on, positions count from the start of the chunk and are negative in its lead-in.
    overlapping = with_columns(
        overlapping, {"_position": f"_position - {_CHUNK} * {chunk_rows:d}"}
    )
    result = (
        _apply_with_forward_fill(overlapping, operator, price, carry, series)
        if carry
        else operator(overlapping, chunks)
    )
    return result.where("_position >= 0").drop(_CHUNK, "_position")


def _series_by_chunk(series: Series) -> Series:
    return Series((*series.keys, _CHUNK), series.order)


def _series_by_day(series: Series) -> Series:
    return Series((*series.keys, _DAY), series.order)


def _last_non_null_sql(column: str, series: Series) -> str:
    return f"max_by({quoted(column)}, IF({quoted(column)} IS NULL, NULL, {quoted(series.order)}))"


def _with_day_stats(
    bars: DataFrame, price: str, series: Series, within_day: dict[str, str]
) -> DataFrame:
    """Add the ``within_day`` windows, and what each day needs to know of the others.

    That is the number of rows before the day, the last price before it, and the series' extremes.
    """
    value = quoted(price)
    calendar = Series(series.keys, _DAY)
    # The join would infer this filter for one side only. On both, they share the shuffles behind ``bars``.
    dated = with_columns(bars, {_DAY: f"date({quoted(series.order)})"}).where(
        f"{_DAY} IS NOT NULL"
    )
    per_day = {
        "bars": "count(*)",
        "low": f"min({value})",
        "high": f"max({value})",
        "last_price": _last_non_null_sql(price, series),
    }
    facts = {
        "_rows_before": f"coalesce(sum(bars) {calendar.before}, 0)",
        "_low": f"min(low) {calendar.whole}",
        "_high": f"max(high) {calendar.whole}",
        "_carried": f"last(last_price, true) {calendar.before}",
    }
    summary = (
        dated.groupBy(*calendar.row_key)
        .agg(*to_aliased_columns(per_day))
        .select(*calendar.row_key, *to_aliased_columns(facts))
    )
    return with_columns(dated, within_day).join(
        summary.hint("merge"), list(calendar.row_key)
    )


def _apply_with_forward_fill(
    overlapping: DataFrame,
    operator: ChunkOperator,
    price: str,
    columns: Sequence[str],
    series: Series,
) -> DataFrame:
    """Run ``operator``, and give each row without a price the ``columns`` of the last row that had one.

    Mostly that row is in the same chunk or ends its lead-in. Only the few chunks that end in a gap
    are run a second time, to hand their last values on to the chunks after them.
    """
    chunk = _series_by_chunk(series)
    chunks = Series(series.keys, _CHUNK)
    reliable = f"{quoted(price)} IS NOT NULL AND _position >= -1"

    def run(rows: DataFrame) -> DataFrame:
        priced = {name: f"IF({reliable}, {quoted(name)}, NULL)" for name in columns}
        return forward_fill(with_columns(operator(rows, chunk), priced), columns, chunk)

    open_ended = with_columns(
        overlapping, {"_end": f"last({quoted(price)}) {chunk.whole}"}
    ).where("_end IS NULL")
    carried = {
        f"_carried_{name}": f"last({quoted(name)}, true) {chunks.so_far}"
        for name in columns
    }
    handed_on = (
        run(open_ended)
        .groupBy(*chunks.row_key)
        .agg(
            *to_aliased_columns(
                {name: _last_non_null_sql(name, series) for name in columns}
            )
        )
        .select(*series.keys, *to_aliased_columns({**carried, _CHUNK: f"{_CHUNK} + 1"}))
    )
    joined = run(overlapping).join(
        handed_on.hint("merge"), list(chunks.row_key), "left"
    )
    filled = {
        name: f"coalesce({quoted(name)}, {quoted(earlier)})"
        for name, earlier in zip(columns, carried)
    }
    return with_columns(joined, filled).drop(*carried)
