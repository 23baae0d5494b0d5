"""Data quality checks, large-move detection and summary statistics for price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last

from riskpanel.functions.frames import (
    add_columns_in_steps,
    aggregate,
    project,
    spread,
    union_with_tag,
    top_k_per_key,
    with_columns,
)
from riskpanel.functions.history import lag
from riskpanel.functions.scalar import (
    relative_change,
    finite_or_null,
    case_when,
    count_true,
    literal,
)
from riskpanel.operators.ordering import add_ranks
from riskpanel.sources.tables import BAR_KEY, PRICE_COLUMNS
from riskpanel.sources.workspace import materialize

LARGE_MOVE_THRESHOLD = 0.20
MIN_RESEARCH_BARS = 1500

RAW_RETURN = relative_change("close", lag("close"))
BAD_PRICE_COUNT = count_true(f"{finite_or_null(name)} <= 0" for name in PRICE_COLUMNS)


def is_large_move(daily_return: str, threshold: float = LARGE_MOVE_THRESHOLD) -> str:
    """Return a SQL predicate that is true when the absolute daily return exceeds ``threshold``."""
    return f"abs({daily_return}) > {literal(threshold)}"


def build_acceptance_rules(
    bad_price_count: str,
    missing_close_count: str,
    bar_count: str,
    min_bars: int = MIN_RESEARCH_BARS,
) -> dict[str, str]:
    """Map each flag that excludes a stock from research to its SQL predicate, most severe first."""
    return {
        "FLAG_BAD_PRICE": f"{bad_price_count} > 0",
        "FLAG_MISSING_CLOSE": f"{missing_close_count} > 0",
        "FLAG_SHORT_HISTORY": f"{bar_count} < {min_bars}",
    }


def count_defects(bars: DataFrame) -> DataFrame:
    """Summarise date range, missing and invalid values, large moves and corporate actions by ticker."""
    return aggregate(
        with_columns(bars, {"daily_return": RAW_RETURN}),
        ["yf_ticker"],
        {
            "row_count": "count(*)",
            "start_date": "min(date)",
            "end_date": "max(date)",
            **{
                f"missing_{name}": f"count_if({name} IS NULL)"
                for name in (*PRICE_COLUMNS, "volume")
            },
            "zero_or_negative_prices": f"sum({BAD_PRICE_COUNT})",
            "negative_volume": "count_if(volume < 0)",
            "zero_volume_days": "count_if(volume = 0)",
            "large_move_gt_20pct": f"count_if({is_large_move('daily_return')})",
            "max_1d_gain_pct": "100 * max(daily_return)",
            "max_1d_loss_pct": "100 * min(daily_return)",
            "dividend_rows": "count_if(dividends <> 0)",
            "split_rows": "count_if(stock_splits <> 0)",
        },
    )


def add_acceptance_status(
    defects: DataFrame, min_bars: int = MIN_RESEARCH_BARS
) -> DataFrame:
    """Add ``status`` to the output of :func:`count_defects`: ``OK`` or the most severe flag."""
    rules = build_acceptance_rules(
        "zero_or_negative_prices", "missing_close", "row_count", min_bars
    )
    return with_columns(defects, {"status": case_when(rules, "OK")})


def count_delivery_defects(
    deliveries: DataFrame, min_bars: int = MIN_RESEARCH_BARS
) -> DataFrame:
    """Count defects per ticker in the raw feed, including duplicates and superseded versions.

    Replayed deliveries are exact duplicates, so aggregating by delivery, then session, then ticker
    gives both distinct counts without sending a skewed ticker to a single task. Nearly every row
    is its own group, so the data is first repartitioned by session to bound the partition size.
    """
    metrics = {
        "copies": "1",
        "no_close": f"int({finite_or_null('close')} IS NULL)",
        "bad_cells": BAD_PRICE_COUNT,
    }
    session_key = [*BAR_KEY, "undated_id"]
    undated_id = "IF(date IS NULL, bar_id, NULL)"
    projected = project(
        deliveries, [*BAR_KEY, "bar_id"], {"undated_id": undated_id, **metrics}
    )
    sum_exprs = {name: f"sum({name})" for name in metrics}
    partitioned = spread(projected, session_key, deliveries.count())
    per_delivery = aggregate(partitioned, [*session_key, "bar_id"], sum_exprs)
    per_session = aggregate(
        per_delivery, session_key, {**sum_exprs, "deliveries": "count(*)"}
    )
    per_ticker = aggregate(
        per_session,
        ["yf_ticker"],
        {
            "row_count": "sum(copies)",
            "undated_rows": "sum(IF(date IS NULL, copies, 0))",
            "sessions": "count(date)",
            "duplicate_dates": "sum(IF(date IS NULL, 0, copies - 1))",
            "replayed_rows": "sum(copies - deliveries)",
            "missing_close": "sum(no_close)",
            "zero_or_negative_prices": "sum(bad_cells)",
        },
    )
    rules = {
        "FLAG_DUPLICATES": "duplicate_dates > 0",
        **build_acceptance_rules(
            "zero_or_negative_prices", "missing_close", "row_count", min_bars
        ),
    }
    return with_columns(per_ticker, {"status": case_when(rules, "OK")})


def find_large_moves(
    bars: DataFrame, threshold: float = LARGE_MOVE_THRESHOLD
) -> DataFrame:
    """Return bars whose close moved by more than ``threshold``, with ``prev_close`` and the return."""
    steps = [
        {"prev_close": lag("close")},
        {"raw_return_1d": relative_change("close", "prev_close")},
    ]
    return add_columns_in_steps(bars, steps).filter(
        is_large_move("raw_return_1d", threshold)
    )


def build_large_move_report(
    bars: DataFrame, universe: DataFrame, top_k: int = 50
) -> DataFrame:
    """Return large moves with diagnostic columns, and ``size_rank`` for the ``top_k`` largest.

    A wide gap between the raw and adjusted return suggests a split or dividend; many moves on
    the same date, or in the same industry, suggest a real market event.
    """
    adjusted = with_columns(
        bars, {"adj_return_1d": relative_change("adj_close", lag("adj_close"))}
    )
    detail_cols = (
        "close",
        "prev_close",
        "dividends",
        "stock_splits",
        "raw_return_1d",
        "adj_return_1d",
    )
    moves = find_large_moves(adjusted).join(universe, "yf_ticker", "left")
    gap_expr = {"raw_adj_gap": "raw_return_1d - adj_return_1d"}
    moves = materialize(project(moves, [*BAR_KEY, "industry", *detail_cols], gap_expr))
    top_moves = top_k_per_key(
        moves, [], "abs(raw_return_1d) DESC, yf_ticker, date", top_k, "place"
    )
    enriched = (
        moves.join(aggregate(moves, ["date"], {"on_date": "count(*)"}), "date", "left")
        .join(
            aggregate(moves, ["date", "industry"], {"in_industry": "count(*)"}),
            ["date", "industry"],
            "left",
        )
        .join(top_moves.select(*BAR_KEY, "place"), list(BAR_KEY), "left")
    )
    return project(
        enriched,
        moves.columns,
        {
            "same_date_large_move_count": "on_date",
            "same_date_industry_large_move_count": "coalesce(in_industry, 0)",
            "size_rank": "place",
        },
    )


def build_review_lists(defects: DataFrame, top_k: int = 20) -> DataFrame:
    """Build ranked lists of suspect and stale histories, and the ``top_k`` shortest and longest."""
    metric_cols = (
        "row_count",
        "end_date",
        "missing_close",
        "zero_or_negative_prices",
        "large_move_gt_20pct",
    )
    defects = materialize(defects.select("yf_ticker", *metric_cols))
    last_session = defects.selectExpr("max(end_date)").scalar()
    suspect = defects.filter(
        "missing_close + zero_or_negative_prices + large_move_gt_20pct > 0"
    )
    stale = defects.filter(col("end_date") < last_session)
    shortest = defects.orderBy("row_count", "yf_ticker").limit(top_k)
    longest = defects.orderBy(desc("row_count"), "yf_ticker").limit(top_k)

    def add_sort_keys(df: DataFrame, primary: str, secondary: str = "0") -> DataFrame:
        return with_columns(
            df, {"first": f"bigint({primary})", "second": f"bigint({secondary})"}
        )

    review_lists = {
        "suspect": add_sort_keys(
            suspect, "-large_move_gt_20pct", "-zero_or_negative_prices"
        ),
        "stale": add_sort_keys(stale, "unix_date(end_date)"),
        "shortest": add_sort_keys(shortest, "row_count"),
        "longest": add_sort_keys(longest, "-row_count"),
    }
    sort_orders = {"place": ["first", "second", "yf_ticker"]}
    ranked = add_ranks(
        materialize(union_with_tag("list_name", review_lists)),
        ["list_name"],
        sort_orders,
    )
    return ranked.selectExpr(
        "list_name", "yf_ticker", "int(place) AS list_position", *metric_cols
    )


def build_return_histogram(
    bars: DataFrame, clip: float = 0.10, num_bins: int = 100
) -> DataFrame:
    """Count daily returns, clipped to +/- ``clip``, in equal-width bins over their observed range."""
    returns = project(bars, [], {"raw": RAW_RETURN}).filter("raw IS NOT NULL")
    clipped = f"greatest({literal(-clip)}, least({literal(clip)}, raw))"
    returns = materialize(project(returns, [], {"value": clipped}))
    low, high = returns.selectExpr("min(value)", "max(value)").first()
    all_bins = bars.sparkSession.range(0 if low is None else num_bins, numPartitions=1)
    range_start = literal(low or 0.0)
    range_width = literal((high or 0.0) - (low or 0.0))
    bin_index = f"coalesce(floor(try_divide(value - {range_start}, {range_width}) * {num_bins}), 0)"
    binned = project(
        returns, [], {"id": f"least({bin_index}, {num_bins - 1})", "hits": "1"}
    )
    counts = aggregate(
        binned.union(all_bins.selectExpr("id", "0")), ["id"], {"hits": "sum(hits)"}
    )
    bin_center = f"{range_start} + (id + 0.5D) * {range_width} / {num_bins}"
    return project(
        counts,
        [],
        {"bin_no": "int(id + 1)", "bin_center": bin_center, "return_count": "hits"},
    )


def summarize_returns(bars: DataFrame) -> DataFrame:
    """Compute the count, mean, min, max and volatility of daily returns per ticker."""
    return aggregate(
        with_columns(bars, {"daily_return": RAW_RETURN}),
        ["yf_ticker"],
        {
            "return_count": "count(daily_return)",
            "mean_return": "avg(daily_return)",
            "min_return": "min(daily_return)",
            "max_return": "max(daily_return)",
            "daily_volatility_pct": "100 * stddev_samp(daily_return)",
        },
    )


def add_volatility_rank(summary: DataFrame, top_k: int = 30) -> DataFrame:
    """Rank the ``top_k`` most volatile tickers per ``asset_type``; the rest get a null rank."""
    summary = materialize(summary)
    join_keys = ["asset_type", "yf_ticker"]
    with_volatility = summary.filter("daily_volatility_pct IS NOT NULL")
    order_by = "daily_volatility_pct DESC, yf_ticker"
    most_volatile = top_k_per_key(
        with_volatility, ["asset_type"], order_by, top_k, "volatility_rank"
    )
    return summary.join(
        most_volatile.select(*join_keys, "volatility_rank"), join_keys, "left"
    )


def rank_by_liquidity(bars: DataFrame) -> DataFrame:
    """Rank all tickers by exact median daily volume, highest first."""
    medians = aggregate(
        bars,
        ["yf_ticker"],
        {"volume_days": "count(volume)", "median_daily_volume": "median(volume)"},
    )
    sort_orders = {"place": [desc_nulls_last("median_daily_volume"), "yf_ticker"]}
    ranked = add_ranks(materialize(medians), [], sort_orders)
    return project(ranked, medians.columns, {"liquidity_rank": "int(place)"})
