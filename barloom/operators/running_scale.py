"""Features for the latest bars of a history, each min-max scaled using only the bars up to it.

Window functions would have to rescale the whole history once per bar. This module scales only the required
windows: for each bar, the latest window in which the feature is defined, which also forward-fills the feature.
"""

import numpy as np

from barloom.operators import indicators
from barloom.operators.windows import ewm_decay, ewm_reach


class ExpandingScaler:
    """Min-max scale one measure's ``values`` (in date order, NaN for NULL) as of each of the last ``num_latest`` rows."""

    def __init__(self, values: np.ndarray, num_latest: int):
        # Halving is exact and prevents overflow when subtracting very large bounds.
        self._halves = values / 2
        self._newest = num_latest
        self._low = np.fmin.accumulate(self._halves)[-num_latest:, None]
        self._range = np.fmax.accumulate(self._halves)[-num_latest:, None] - self._low
        self.present = ~np.isnan(values)

    def windows(self, length: int, valid_mask: np.ndarray, back: int = 0) -> np.ndarray:
        """For each output row, return the scaled window ending at the last ``valid_mask`` row at least ``back`` rows earlier."""
        end_indices = np.concatenate([np.full(back, -1), last_true_index(valid_mask)])[
            : len(valid_mask)
        ][-self._newest :]
        row_indices = end_indices[:, None] + np.arange(1 - length, 1)
        return _safe_divide(
            np.where(
                row_indices >= 0, self._halves.take(row_indices, mode="clip"), np.nan
            )
            - self._low,
            self._range,
        )

    def value(self, back: int = 0) -> np.ndarray:
        """For each output row, return the last non-NaN value at least ``back`` rows earlier, scaled."""
        return self.windows(1, self.present, back)[:, 0]


def last_true_index(mask: np.ndarray) -> np.ndarray:
    """Return the index of the last True value at or before each row, or -1 if there is none."""
    return np.maximum.accumulate(np.where(mask, np.arange(len(mask)), -1))


def compute_latest_indicators(
    prices: np.ndarray, num_latest: int
) -> dict[str, np.ndarray]:
    """Compute forward-filled :data:`barloom.operators.indicators.INDICATORS` for the last ``num_latest`` prices."""
    scaler = ExpandingScaler(prices, num_latest)
    non_null_run = _run_lengths(scaler.present)
    constant_run = 1 + _run_lengths(np.append(False, prices[1:] == prices[:-1]))
    features = {
        f"sma_{n}": scaler.windows(n, non_null_run >= n).mean(axis=1)
        for n in indicators.SMA_LENGTHS
    }

    for span in indicators.EWM_SPANS:
        weights = ewm_decay(span) ** np.arange(ewm_reach(span))[::-1]
        ewm_windows = scaler.windows(len(weights), scaler.present)
        features[f"ewm_{span}"] = _safe_divide(
            np.nansum(ewm_windows * weights, axis=1),
            (~np.isnan(ewm_windows) * weights).sum(axis=1),
        )
    features["macd"] = (
        features[f"ewm_{indicators.MACD_FAST_SPAN}"]
        - features[f"ewm_{indicators.MACD_SLOW_SPAN}"]
    )

    bollinger_windows = scaler.windows(
        indicators.BOLLINGER_LENGTH, non_null_run >= indicators.BOLLINGER_LENGTH
    )
    middle_band = bollinger_windows.mean(axis=1)
    half_width = indicators.BOLLINGER_DEVIATIONS * bollinger_windows.std(axis=1, ddof=1)
    features |= {
        "bb_lower_band": middle_band - half_width,
        "bb_upper_band": middle_band + half_width,
    }

    length = indicators.STOCHASTIC_LENGTH
    signal_length = indicators.STOCHASTIC_SIGNAL_LENGTH
    is_k_defined = (non_null_run >= length) & (constant_run < length)
    recent_k = _places(
        scaler.windows(
            length + signal_length - 1, _run_lengths(is_k_defined) >= signal_length
        ),
        length,
    )
    features["k_indicator"] = _places(scaler.windows(length, is_k_defined), length)[
        :, 0
    ]
    features["k_signal"] = recent_k.mean(axis=1)
    features["k_crossover"] = recent_k[:, -1] - features["k_signal"]

    length = indicators.RSI_LENGTH + 1
    changes = np.diff(
        scaler.windows(length, (non_null_run >= length) & (constant_run < length))
    )
    features["rsi"] = _safe_divide(
        changes.clip(min=0).sum(axis=1), np.abs(changes).sum(axis=1)
    )
    return features


def _run_lengths(mask: np.ndarray) -> np.ndarray:
    """Return the number of consecutive True values ending at each row."""
    return np.arange(len(mask)) - last_true_index(~mask)


def _places(windows: np.ndarray, length: int) -> np.ndarray:
    """Compute stochastic %K: the last value's position (0..1) in the range of each sliding window of ``length`` values."""
    sliding_windows = np.lib.stride_tricks.sliding_window_view(windows, length, axis=1)
    low = sliding_windows.min(axis=2)
    return _safe_divide(
        sliding_windows[:, :, -1] - low, sliding_windows.max(axis=2) - low
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator == 0, np.nan, denominator)
