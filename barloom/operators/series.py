"""Partition keys, ordering and SQL window clauses for time series."""

from dataclasses import dataclass

from barloom.functions.sql import format_identifiers, quoted

UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Series:
    """Specification of series partitioned by ``keys`` and sorted by ``order``.

    The key and order columns must be non-NULL and together uniquely identify a row.

    An operator that takes a ``Series`` processes each series in a single task. This is safe for daily
    bars: a ticker has at most 366 per year, however often it is downloaded. Series without
    such a bound are first split into chunks by :mod:`barloom.operators.long_series`.
    """

    keys: tuple[str, ...]
    order: str

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, self.order)

    @property
    def whole(self) -> str:
        """The window clause for the entire series, ordered so that it shares a sort with the other windows."""
        return self.sorted_by(quoted(self.order), UNBOUNDED_FRAME)

    @property
    def ordered(self) -> str:
        """The window clause for ranking and offset functions."""
        return self.sorted_by(quoted(self.order))

    @property
    def so_far(self) -> str:
        """The window clause for the current row and all preceding rows."""
        return self.sorted_by(quoted(self.order), CUMULATIVE_FRAME)

    @property
    def before(self) -> str:
        """The window clause for all preceding rows, excluding the current row."""
        return self.sorted_by(quoted(self.order), PRECEDING_FRAME)

    def last(self, num_rows: int) -> str:
        """Return the window clause for the last ``num_rows`` rows, including the current row."""
        if num_rows < 1:
            raise ValueError(f"A window needs at least one row, not {num_rows}.")
        return self.sorted_by(
            quoted(self.order),
            f"ROWS BETWEEN {num_rows - 1:d} PRECEDING AND CURRENT ROW",
        )

    def sorted_by(self, order_sql: str, frame: str = "") -> str:
        """Return a window clause over the series with a custom ordering and optional frame."""
        return f"OVER (PARTITION BY {format_identifiers(self.keys)} ORDER BY {order_sql} {frame})"

    def lag(self, expr: str, offset: int) -> str:
        """Return SQL for ``expr`` lagged by ``offset`` rows."""
        return f"lag({expr}, {offset:d}) {self.ordered}" if offset else expr

    def following(self, expr: str) -> str:
        """Return SQL for the value of ``expr`` on the next row."""
        return f"lead({expr}) {self.ordered}"


DAILY = Series(("ticker",), "date")
INTRADAY = Series(("ticker",), "bar_time")
