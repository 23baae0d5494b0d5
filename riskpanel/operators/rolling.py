"""Rolling aggregates and exponential smoothing over each ticker's bars.

Spark window functions are a poor fit for both: a sliding frame is recomputed for every row, so
a 200-bar mean costs 200 steps per row, and recurrences cannot be expressed as windows. Instead,
Spark shuffles and sorts the bars, and the sorted batches are streamed through NumPy, where a
window takes about ``log2(bars)`` array operations. Lags, leads, running counts and all
arithmetic on the results use built-in expressions; see :class:`FeatureFamily`.

A window's result is null unless the window is complete and contains no nulls. Values outside
the window never affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from riskpanel.functions.frames import (
    Formulas,
    map_in_arrow_wide,
    prune_formulas,
    project,
)
from riskpanel.functions.history import BAR_NUMBER
from riskpanel.sources.tables import BAR_KEY


def _shift(values: np.ndarray, bars: int) -> np.ndarray:
    """Lag the values by ``bars`` rows, or lead them if ``bars`` is negative, padding with NaN."""
    shifted = np.roll(values, bars, axis=-1)
    shifted[..., slice(bars) if bars > 0 else slice(bars, None)] = np.nan
    return shifted


def _rolling_reduce(values: np.ndarray, bars: int, merge: Callable) -> np.ndarray:
    """Reduce each trailing window of ``bars`` rows with ``merge``, using recursive doubling."""
    if bars == 1:
        return values
    half = _rolling_reduce(values, bars // 2, merge)
    doubled = merge(half, _shift(half, bars // 2))
    return merge(values, _shift(doubled, 1)) if bars % 2 else doubled


def _merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge counts, means and sums of squared deviations (Chan, Golub and LeVeque, 1979)."""
    count, delta = a[0] + b[0], b[1] - a[1]
    mean_shift = delta * b[0] / count
    return np.stack([count, a[1] + mean_shift, a[2] + b[2] + delta * mean_shift * a[0]])


def _rolling_stddev(values: np.ndarray, bars: int) -> np.ndarray:
    moments = np.stack([np.ones_like(values), values, np.zeros_like(values)])
    return np.sqrt(_rolling_reduce(moments, bars, _merge_moments)[2] / (bars - 1))


_AGGREGATES = {
    "mean": lambda values, bars: _rolling_reduce(values, bars, np.add) / bars,
    "min": lambda values, bars: _rolling_reduce(values, bars, np.minimum),
    "max": lambda values, bars: _rolling_reduce(values, bars, np.maximum),
    "stddev": _rolling_stddev,
}


@dataclass(frozen=True)
class TrailingWindow:
    """The mean, min, max or sample stddev of the last ``bars`` rows, including the current row."""

    aggregate: str
    column: str
    bars: int

    def compute(self, values: np.ndarray, bar_no: np.ndarray) -> np.ndarray:
        """Compute the aggregate over a concatenation of complete ticker histories."""
        aggregated = _AGGREGATES[self.aggregate](values, self.bars)
        return np.where(bar_no >= self.bars, aggregated, np.nan)


class ForwardWindow(TrailingWindow):
    """The same aggregates over the next ``bars`` rows, excluding the current row."""

    def compute(self, values: np.ndarray, bar_no: np.ndarray) -> np.ndarray:
        """Return the trailing result from ``bars`` rows ahead, if that row has the same ticker."""
        return _shift(TrailingWindow.compute(self, values, bar_no - 1), -self.bars)


@dataclass(frozen=True)
class Smoothed:
    """An exponential moving average with alpha ``1 / period``, seeded with the first value.

    Nulls are not averaged in, but earlier weights still decay across them. The result is null
    until ``period`` non-null values have been observed.
    """

    column: str
    period: int

    def compute(self, values: np.ndarray, bar_no: np.ndarray) -> np.ndarray:
        """Compute the moving average over a concatenation of complete ticker histories."""
        by_ticker = pd.Series(values).groupby(np.cumsum(bar_no == 1))
        ewm = by_ticker.ewm(
            alpha=1 / self.period, adjust=False, min_periods=self.period
        )
        return ewm.mean().to_numpy()


@dataclass(frozen=True)
class FeatureFamily:
    """A group of related columns derived from price history in up to three stages.

    ``shifts`` are SQL expressions that may use the per-ticker window. ``rolling`` aggregates
    input columns or ``shifts`` columns. ``results`` are row-level expressions over all of these
    and form the output. Column names in the first two stages start with an underscore.
    """

    results: Formulas
    shifts: Formulas = field(default_factory=dict)
    rolling: Mapping[str, TrailingWindow | Smoothed] = field(default_factory=dict)


def get_output_columns(*families: FeatureFamily) -> list[str]:
    """Return the output column names of the feature families, in order."""
    return [name for family in families for name in family.results]


def _rebatch_by_ticker(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no ticker is split, buffering at most one ticker's history."""
    buffered = []
    for batch in batches:
        ticker_starts = np.flatnonzero(batch["_bar_no"].to_numpy() == 1)
        if len(ticker_starts):
            yield pa.Table.from_batches([*buffered, batch.slice(0, ticker_starts[-1])])
            buffered = []
            batch = batch.slice(ticker_starts[-1])
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _add_rolling_aggregates(
    df: DataFrame,
    rolling: Mapping[str, TrailingWindow | Smoothed],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Return ``passthrough_cols`` and the rolling aggregates for rows where ``_wanted`` is true.

    The input must already be partitioned by ticker.
    """

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bars in filter(len, _rebatch_by_ticker(batches)):
            table = bars.select(passthrough_cols).combine_chunks()
            bar_no = bars["_bar_no"].to_numpy()
            for name, window in rolling.items():
                result = window.compute(
                    bars[window.column].to_numpy().astype(float), bar_no
                )
                table = table.append_column(name, pa.array(result, from_pandas=True))
            mask = bars["_wanted"].to_numpy()
            yield from (table if mask.all() else table.filter(mask)).to_batches()

    dtypes = dict(df.dtypes)
    schema = ", ".join(
        f"`{name}` {dtypes.get(name, 'double')}"
        for name in (*passthrough_cols, *rolling)
    )
    return map_in_arrow_wide(
        df.sortWithinPartitions(*BAR_KEY), aggregate_batches, schema
    )


def add_feature_families(
    bars: DataFrame,
    *families: FeatureFamily,
    wanted: str = "true",
    needed: Iterable[str] | None = None,
) -> DataFrame:
    """Add the families' columns using one shuffle, one sort and at most one Python UDF stage.

    Windows are computed over all bars, but only rows matching the ``wanted`` predicate are
    returned. Catalyst cannot prune columns through a Python UDF, so callers that use only a few
    columns should list them in ``needed``.
    """
    shifts, rolling, results = {"_bar_no": BAR_NUMBER, "_wanted": wanted}, {}, {}
    for family in families:
        shifts |= family.shifts
        rolling |= family.rolling
        results |= family.results
    output_cols = [*bars.columns, *results]
    required_cols = {
        *BAR_KEY,
        "_bar_no",
        "_wanted",
        *(output_cols if needed is None else needed),
    }
    output_cols = [name for name in output_cols if name in required_cols]

    results = prune_formulas(results, required_cols)
    rolling = {
        name: window for name, window in rolling.items() if name in required_cols
    }
    passthrough_cols = [
        name for name in (*bars.columns, *shifts) if name in required_cols
    ]
    input_cols = dict.fromkeys(
        [*passthrough_cols, *(window.column for window in rolling.values())]
    )
    df = project(bars, [], {name: shifts.get(name, f"`{name}`") for name in input_cols})
    df = (
        _add_rolling_aggregates(df, rolling, passthrough_cols)
        if rolling
        else df.where("_wanted")
    )
    return project(
        df, [], {name: results.get(name, f"`{name}`") for name in output_cols}
    )
