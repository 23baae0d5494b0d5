"""Incremental feature computation from each ticker's latest bars, avoiding full history scans.

A *tail* is a ticker's latest bars together with their running state: bar counts and smoothed gains
and losses. Appended bars and recent corrections are computed from the tail alone. A correction
that is too old for the tail triggers a replay of the full history, for that ticker only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskpanel.functions.frames import aggregate, union_all, top_k_per_key, with_columns
from riskpanel.functions.history import BAR_NUMBER, lag, lead, over_full_history
from riskpanel.operators import features
from riskpanel.operators.rolling import FeatureFamily, add_feature_families
from riskpanel.sources.folder import Folder
from riskpanel.sources.stored_table import StoredTable, upsert_by_key
from riskpanel.sources.tables import BAR_KEY
from riskpanel.sources.workspace import broadcast_if_small

# Number of most recent bars that can be corrected without a full replay.
CORRECTION_WINDOW_BARS = 30
RUNNING_STATE_TYPES = {
    "history_days_available": "int",
    "avg_gain": "double",
    "avg_loss": "double",
}

_SMOOTHING_BARS = 14
# Smoothing can resume from an anchor: an unrevised bar whose averages include its own price change.
# Those averages replace all changes up to that bar, so enough bars must precede it to cover the
# warm-up period.
_IS_ANCHOR = (
    f"NOT revised AND avg_gain IS NOT NULL AND adj_close - {lag('adj_close')} IS NOT NULL"
    f" AND {BAR_NUMBER} >= {_SMOOTHING_BARS}"
)


def _resume_from_state(family: FeatureFamily) -> FeatureFamily:
    """Return a copy of ``family`` that resumes smoothing and the bar count from stored state."""
    seed_exprs = {"_gain": "anchor.avg_gain", "_loss": "anchor.avg_loss"}
    shifts = {
        name: f"IF(date <= anchor.date, {seed_exprs[name]}, {sql})"
        for name, sql in family.shifts.items()
    }
    results = {**family.results, "history_days_available": "bars_before + _bar_no"}
    state_exprs = {
        name: f"IF(revised, {results[name]}, stored_{name})"
        for name in RUNNING_STATE_TYPES
    }
    return replace(family, shifts=shifts, results=results | state_exprs)


@dataclass(frozen=True)
class TailWindows:
    """Per-ticker tails of the ``bars`` table, sized for the given look-back and look-ahead.

    ``values`` lists a bar's non-key columns, starting with those that order its versions.
    """

    bars: StoredTable
    table: StoredTable
    values: Sequence[str]
    look_back: int
    look_ahead: int = 0

    @property
    def _state(self) -> list[str]:
        return [name for name in RUNNING_STATE_TYPES if name in self.table.columns]

    def _merged(self, stored_bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
        """Return each bar's latest version, flagged ``revised`` if incoming bars can affect it."""
        versions = with_columns(stored_bars, {"arrived": "false"}).unionByName(
            with_columns(incoming_bars, {"arrived": "true"}), allowMissingColumns=True
        )
        # At most two versions per bar remain, so they can be deduplicated in the ticker's partition.
        version_aggs = {
            "bar": f"max(struct({', '.join(self.values)}))",
            "arrived": "bool_or(arrived)",
        }
        state_aggs = {name: f"max({name})" for name in self._state}
        bars = aggregate(
            versions.repartition("yf_ticker"), BAR_KEY, version_aggs | state_aggs
        )
        min_incoming_date = over_full_history("min(IF(arrived, date, NULL))")
        revised_expr = f"coalesce({lead('date', self.look_ahead)} >= {min_incoming_date}, true) AS revised"
        return bars.selectExpr(*BAR_KEY, "bar.*", *state_aggs, revised_expr)

    def working_bars(self, incoming_bars: DataFrame, scratch: Folder) -> DataFrame:
        """Return the incoming tickers' ``revised`` bars, plus unrevised bars for the look-back.

        ``replayed`` flags tickers whose full history was reloaded; these have no stored state.
        """
        tails = self.table.read_tickers(incoming_bars.select("yf_ticker").distinct())
        merged_bars = with_columns(
            self._merged(tails, incoming_bars),
            {"is_anchor": _IS_ANCHOR if self._state else "true"},
        )
        merged_bars = scratch.store("recent_bars", merged_bars)
        lookback_check = {
            "enough": f"count_if(NOT revised) >= {self.look_back} AND bool_or(is_anchor)"
        }
        non_resumable_tickers = aggregate(
            merged_bars, ["yf_ticker"], lookback_check
        ).filter("NOT enough")
        # A tail shorter than the maximum length already contains the ticker's full history.
        truncated_tickers = (
            tails.groupBy("yf_ticker").count().filter(f"count >= {self._length}")
        )
        replay_tickers = scratch.store(
            "replayed",
            non_resumable_tickers.join(truncated_tickers, "yf_ticker", "semi"),
        )

        null_state_exprs = {
            name: f"CAST(NULL AS {RUNNING_STATE_TYPES[name]})" for name in self._state
        }
        full_history = with_columns(
            self.bars.read_tickers(replay_tickers), null_state_exprs
        )
        replayed_bars = self._merged(
            full_history, incoming_bars.join(replay_tickers, "yf_ticker", "semi")
        )
        resumed_bars = merged_bars.drop("is_anchor").join(
            replay_tickers, "yf_ticker", "anti"
        )
        bars_by_replay_flag = {"false": resumed_bars, "true": replayed_bars}
        return union_all(
            with_columns(df, {"replayed": flag})
            for flag, df in bars_by_replay_flag.items()
        )

    @property
    def _length(self) -> int:
        return self.look_back + self.look_ahead + CORRECTION_WINDOW_BARS

    @property
    def is_in_tail(self) -> str:
        """SQL window expression that is true for the bars retained by :meth:`advance`."""
        return f"{lead('date', self._length)} IS NULL"

    def _newest(self, bars: DataFrame) -> DataFrame:
        """Return each ticker's latest bars, using bar numbers if present to avoid a sort and shuffle."""
        bar_number_col = "history_days_available"
        if bar_number_col not in self._state:
            return top_k_per_key(
                bars, ["yf_ticker"], "date DESC", self._length, "place"
            )
        max_bar_numbers = broadcast_if_small(
            aggregate(bars, ["yf_ticker"], {"last_bar": f"max({bar_number_col})"})
        )
        return bars.join(max_bar_numbers, "yf_ticker").filter(
            f"{bar_number_col} > last_bar - {self._length}"
        )

    def advance(self, bars: DataFrame) -> None:
        """Replace the tail of each ticker in the materialized ``bars`` with its latest bars."""
        tails = self._newest(bars).select(*self.table.columns)
        merge = upsert_by_key("yf_ticker")
        self.table.upsert(bars, lambda stored, _: merge(stored, tails))


def add_incremental_features(
    bars: DataFrame,
    *families: FeatureFamily,
    needed: Sequence[str],
    wanted: str = "true",
) -> DataFrame:
    """Add feature columns, running state and ``rsi_14`` to the working bars matching ``wanted``.

    The running state is valid for every returned row. The other computed columns are valid only
    for ``affected`` rows.
    """
    flagged_bars = with_columns(
        bars, {"affected": "revised", "revised": "revised OR replayed"}
    )
    flagged_bars = with_columns(flagged_bars, {"is_anchor": _IS_ANCHOR})
    initial_state_exprs = {
        "anchor": over_full_history(
            "max(IF(is_anchor, struct(date, avg_gain, avg_loss), NULL))"
        ),
        "bars_before": f"coalesce({over_full_history('min(history_days_available)')} - 1, 0)",
    }
    state_renames = {name: f"stored_{name}" for name in RUNNING_STATE_TYPES}
    seeded_bars = with_columns(flagged_bars, initial_state_exprs).withColumnsRenamed(
        state_renames
    )
    required_columns = (*needed, *RUNNING_STATE_TYPES, "affected")
    resumed_rsi = _resume_from_state(features.RSI)
    return add_feature_families(
        seeded_bars, *families, resumed_rsi, wanted=wanted, needed=required_columns
    )
