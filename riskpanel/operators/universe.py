"""Build the stock universe from the exchange's constituent list and check it against other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskpanel.functions.frames import aggregate, union_with_tag, with_columns
from riskpanel.functions.scalar import literal
from riskpanel.functions.text import trim_to_null

TICKER_SUFFIX = ".NS"
IDENTITY_COLUMNS = ("yf_ticker", "symbol", "company_name", "industry")


def normalize_listings(constituents: DataFrame) -> DataFrame:
    """Trim the symbol, company name and industry, and upper-case the symbol, keeping all rows."""
    return with_columns(
        constituents,
        {
            "symbol": f"upper({trim_to_null('symbol')})",
            "company_name": trim_to_null("company_name"),
            "industry": trim_to_null("industry"),
        },
    )


def build_stock_universe(
    constituents: DataFrame, ticker_suffix: str = TICKER_SUFFIX
) -> DataFrame:
    """Deduplicate listings by symbol, keeping the first, and add the vendor ticker."""
    first_listing = "min_by(struct(company_name, industry, series, isin_code), row_id)"
    valid_listings = normalize_listings(constituents).filter("symbol IS NOT NULL")
    return aggregate(
        valid_listings, ["symbol"], {"listing": first_listing, "listings": "count(*)"}
    ).selectExpr(
        "symbol",
        f"concat(symbol, {literal(ticker_suffix)}) AS yf_ticker",
        "listing.*",
        "true AS active_for_v1",
        "listings",
    )


def find_listings_without_symbol(constituents: DataFrame) -> DataFrame:
    """Return the raw listings whose symbol is null or blank."""
    return constituents.filter(f"{trim_to_null('symbol')} IS NULL")


def find_duplicate_listings(constituents: DataFrame, universe: DataFrame) -> DataFrame:
    """Return all listings whose symbol appears more than once."""
    return normalize_listings(constituents).join(
        universe.filter("listings > 1"), "symbol", "left_semi"
    )


def count_listings(constituents: DataFrame) -> DataFrame:
    """Return one row with counts of listings, distinct symbols, duplicates and missing values."""
    per_symbol = aggregate(
        normalize_listings(constituents),
        ["symbol"],
        {
            "listings": "count(*)",
            "no_name": "count_if(company_name IS NULL)",
            "no_industry": "count_if(industry IS NULL)",
        },
    )
    counts = {
        "row_count": "sum(listings)",
        "distinct_symbols": "count(symbol)",
        "duplicate_rows": "sum(listings - 1) FILTER (WHERE symbol IS NOT NULL)",
        "missing_symbols": "sum(listings) FILTER (WHERE symbol IS NULL)",
        "missing_company_names": "sum(no_name)",
        "missing_industries": "sum(no_industry)",
    }
    return aggregate(
        per_symbol, [], {name: f"coalesce({sql}, 0)" for name, sql in counts.items()}
    )


def build_group_memberships(universe: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return one row per stock and group: its industry and, if mapped, its sector proxy."""
    stocks = universe.filter("industry IS NOT NULL").join(
        sector_map, "industry", "left"
    )
    return stocks.selectExpr(
        "stack(2, 'industry', industry, 'sector_proxy', sector_proxy_ticker)"
        " AS (group_kind, group_name)",
        "symbol",
        "industry",
    ).filter("group_name IS NOT NULL")


def list_members_by_group(universe: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return the sorted, comma-separated symbols of each industry and sector proxy.

    Each group is collected into a single row, so this is intended for reporting. Jobs that need
    the members of large groups should use :func:`build_group_memberships` instead.
    """
    return aggregate(
        build_group_memberships(universe, sector_map),
        ["group_kind", "group_name"],
        {
            "stock_count": "count(*)",
            "symbols": "array_join(sort_array(collect_list(symbol)), ', ')",
            "industries": "array_join(sort_array(collect_set(industry)), ', ')",
        },
    )


def find_unmatched_join_keys(
    stock_deliveries: DataFrame,
    index_deliveries: DataFrame,
    universe: DataFrame,
    core_indices: DataFrame,
    sector_map: DataFrame,
) -> DataFrame:
    """Return the join keys that have no match across the price, universe and mapping tables."""

    def select_keys(df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(f"{column} AS gap_key").filter("gap_key IS NOT NULL")

    def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.distinct().join(right.distinct(), "gap_key", "left_anti")

    stock_keys = select_keys(stock_deliveries.filter("date IS NOT NULL"), "yf_ticker")
    index_keys = select_keys(index_deliveries.filter("date IS NOT NULL"), "yf_ticker")
    core_index_keys = select_keys(core_indices, "yf_ticker")
    industry_keys = select_keys(universe, "industry")
    unmatched_keys = {
        "unmapped_index": anti_join(index_keys, core_index_keys),
        "index_without_bars": anti_join(core_index_keys, index_keys),
        "unlisted_stock": anti_join(stock_keys, select_keys(universe, "yf_ticker")),
        "stock_without_industry": select_keys(
            universe.filter("industry IS NULL"), "yf_ticker"
        ),
        "industry_without_proxy": anti_join(
            industry_keys, select_keys(sector_map, "industry")
        ),
    }
    return union_with_tag("gap_kind", unmatched_keys)
