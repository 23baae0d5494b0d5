"""Data dictionary for the panel columns.

Columns that differ only by horizon or index share a name template, whose placeholder values are
substituted into the description. The templates are maintained separately from the column
expressions, so that undocumented columns can be detected.
"""

from __future__ import annotations

import re

_INDEX_DESCRIPTIONS = {
    "nifty50": "the market index",
    "nifty100": "the wider market index",
    "indiavix": "the volatility index",
    "sector": "the sector's proxy index",
}
_PLACEHOLDER_PATTERNS = {
    "{n}": r"(?P<n>\d+)",
    "{m}": r"(?P<m>\d+)",
    "{index}": f"(?P<index>{'|'.join(_INDEX_DESCRIPTIONS)})",
}

COLUMN_DESCRIPTIONS = {
    "yf_ticker": "The price vendor's ticker of the stock",
    "date": "The trading session",
    "symbol": "The exchange's symbol; null if the stock is not listed",
    "company_name": "The company's name in the exchange's list",
    "industry": "The company's industry in the exchange's list",
    "open": "The first traded price of the session",
    "high": "The highest traded price of the session",
    "low": "The lowest traded price of the session",
    "close": "The last traded price of the session",
    "adj_close": "The close adjusted for splits and dividends",
    "volume": "The number of shares traded",
    "dividends": "Cash paid per share; 0 or null without a payment",
    "stock_splits": "The split ratio; 0 or null without a split",
    "history_days_available": "The stock's number of bars up to and including this one",
    "prev_close": "The close of the stock's previous bar",
    "prev_adj_close": "The adjusted close of the stock's previous bar",
    "return_{n}d": "The {n}-bar relative change of the adjusted close",
    "log_return_1d": "The natural logarithm of the adjusted close over the previous one",
    "raw_return_1d": "The one-bar relative change of the unadjusted close",
    "daily_volatility_{n}d": "The sample standard deviation of the last {n} one-bar returns",
    "annualized_volatility_{n}d": "The {n}-bar volatility scaled to a year of 252 sessions",
    "rolling_high_{n}d": "The highest adjusted close of the last {n} bars",
    "drawdown_from_{n}d_high": "The adjusted close relative to its {n}-bar high; 0 at the high",
    "ma_{n}": "The mean adjusted close of the last {n} bars",
    "adj_close_to_ma_{n}": "The relative distance of the adjusted close from its {n}-bar mean",
    "above_ma_{n}": "1 if the adjusted close is above its {n}-bar mean, else 0",
    "ma_{n}_above_ma_{m}": "1 if the {n}-bar mean is above the {m}-bar mean, else 0",
    "rsi_{n}": "Smoothed gains as a percentage of smoothed gains and losses, at weight 1/{n}",
    "true_range": "The bar's range, widened to reach the previous close",
    "atr_{n}": "The mean true range of the last {n} bars",
    "atr_{n}_pct": "The {n}-bar mean true range as a fraction of the close",
    "intraday_range_pct": "High minus low, as a fraction of the close",
    "open_gap_pct": "The relative change from the previous close to the open",
    "close_position_in_day_range": "Where the close lies between low (0) and high (1)",
    "large_raw_move_flag": "1 if the unadjusted close moved by over 20%, else 0",
    "volume_ma_{n}": "The mean volume of the last {n} bars",
    "volume_ratio_{n}d": "The volume as a multiple of its {n}-bar mean",
    "turnover": "The traded value: close times volume",
    "turnover_ma_{n}": "The mean traded value of the last {n} bars",
    "turnover_ratio_{n}d": "The traded value as a multiple of its {n}-bar mean",
    "{index}_close": "The close of {index} on this date; null if it has no bar",
    "{index}_return_{n}d": "The {n}-bar relative change of {index}",
    "{index}_daily_volatility_{n}d": "The standard deviation of the last {n} returns of {index}",
    "{index}_annualized_volatility_{n}d": "The {n}-bar volatility of {index}, scaled to a year",
    "{index}_close_to_ma_{n}": "The relative distance of {index} from its {n}-bar mean",
    "{index}_uptrend_flag": "1 if {index} is above its 200-bar mean, else 0",
    "vix_above_{n}_flag": "1 if the volatility index closed above {n}, else 0",
    "vix_{n}d_change": "The relative change of the volatility index over {n} of the stock's bars",
    "sector_proxy_ticker": "The ticker of the index that stands for the stock's industry",
    "sector_proxy_name": "The short name of the index that stands for the stock's industry",
    "relative_return_{n}d_vs_{index}": "The stock's {n}-bar return minus that of {index}",
    "volatility_ratio_vs_{index}_{n}d": "The stock's {n}-bar volatility over that of {index}",
    "stock_acceptance_status": "OK, or the first defect found in the stock's whole history",
    "stock_history_rows": "The number of bars in the stock's whole history, later ones included",
    "stock_history_start_date": "The date of the stock's first bar",
    "stock_history_end_date": "The date of the stock's last bar",
    "is_research_universe": "1 if the stock's history was accepted, else 0",
    "is_limited_history": "1 if the stock was rejected for a short history, else 0",
    "large_move_reason": "An analyst's explanation of this bar's move",
    "review_status": "The first verdict that an analyst entered for this bar",
    "large_move_review_flag": "1 if an analyst gave a verdict on this bar, else 0",
    "manual_review_large_move_flag": "1 if the verdict asks for a manual review, else 0",
    "keep_large_move_flag": "1 if the verdict is to keep the bar, else 0",
    "base_features_ready": "1 if the stock's own required features are present, else 0",
    "market_features_ready": "1 if the required market features are present as well, else 0",
    "sector_features_ready": "1 if the required sector features are present as well, else 0",
    "model_ready_v1": "1 for an accepted stock with a year of bars and all required features",
    "model_ready_v1_clean": "1 if the bar is model-ready and awaits no manual review, else 0",
    "future_adj_close_{n}d": "The adjusted close {n} bars later",
    "future_return_{n}d": "The relative change of the adjusted close over the next {n} bars",
    "future_min_adj_close_{n}d": "The lowest adjusted close of the next {n} bars",
    "future_max_adj_close_{n}d": "The highest adjusted close of the next {n} bars",
    "future_min_return_{n}d": "The return to the lowest adjusted close of the next {n} bars",
    "future_max_return_{n}d": "The return to the highest adjusted close of the next {n} bars",
    "target_available_{n}d": "1 if the {n}-bar forward return is known, else 0",
    "path_target_available_{n}d": "1 if all of the next {n} adjusted closes are known, else 0",
    "future_{index}_close_{n}d": "The close of {index} {n} of the stock's bars later",
    "future_{index}_return_{n}d": "The return of {index} over the stock's next {n} bars",
    "future_excess_return_{n}d_vs_{index}": "The {n}-bar forward return minus that of {index}",
    "future_upside_downside_ratio_{n}d": "The best gain over the worst loss of the next {n} bars",
    "target_positive_return_{n}d": "1 if the price is higher after {n} bars; null if unknown",
    "target_downside_{m}pct_{n}d": "1 if the price falls {m}% within {n} bars; null if unknown",
    "target_big_downside_{m}pct_{n}d": "The downside label: 1 for a {m}% fall within {n} bars",
    "target_upside_{m}pct_{n}d": "1 if the price rises {m}% within {n} bars; null if unknown",
    "target_return_bucket_{n}d": "-1 or 1 for a {n}-bar loss or gain of 3% or more, else 0",
    "target_scenario_id_{n}d": "The {n}-bar scenario: 0 quiet, 1 up, 2 both ways, 3 down",
    "target_scenario_{n}d": "In words, whether the next {n} bars reach +5%, -5%, both or neither",
    "target_ready_v1_{n}d": "1 if the bar is model-ready and its {n}-bar outcomes are known",
    "target_ready_v1_clean_{n}d": "1 if it is target-ready for {n} bars and awaits no review",
    "target_outperform_{index}_{n}d": "1 if a target-ready bar beats {index} over {n} bars",
}


def describe_column(name: str) -> str | None:
    """Return a panel column's description, or ``None`` if it is not in the data dictionary."""
    for template, description in COLUMN_DESCRIPTIONS.items():
        if match := re.fullmatch(
            re.sub(
                r"{\w+}",
                lambda placeholder: _PLACEHOLDER_PATTERNS[placeholder[0]],
                template,
            ),
            name,
        ):
            substitutions = {
                key: _INDEX_DESCRIPTIONS.get(value, value)
                for key, value in match.groupdict().items()
            }
            return description.format(**substitutions)
    return None
