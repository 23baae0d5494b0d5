"""Window expressions over each ticker's bars, ordered by date.

Offsets are measured in bars, never in calendar days. The input has one bar per ticker and date,
so a window partition is bounded by the number of dates, however large or skewed the feed is.
"""

from __future__ import annotations

TICKER_WINDOW = "PARTITION BY yf_ticker ORDER BY date"
BAR_NUMBER = f"row_number() OVER ({TICKER_WINDOW})"


def lag(value: str, bars: int = 1) -> str:
    """Return the value ``bars`` bars before the current one."""
    return f"lag({value}, {bars}) OVER ({TICKER_WINDOW})"


def lead(value: str, bars: int = 1) -> str:
    """Return the value ``bars`` bars after the current one."""
    return f"lead({value}, {bars}) OVER ({TICKER_WINDOW})"


def over_full_history(agg_expr: str) -> str:
    """Evaluate an aggregate over all of the ticker's bars, including future ones."""
    return f"{agg_expr} OVER ({TICKER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


IS_LATEST_BAR = f"{lead('date')} IS NULL"
