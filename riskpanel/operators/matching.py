"""Match the exchange's index names to the price vendor's tickers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskpanel.functions.frames import (
    add_columns_in_steps,
    aggregate,
    first_per_key,
    top_k_per_key,
    with_columns,
)
from riskpanel.functions.scalar import case_when, literal, literal_list
from riskpanel.functions.text import collapse_whitespace, trim_to_null

# Index categories in order of precedence, with the keywords that select them.
CATEGORY_KEYWORDS = {
    "volatility": ("vix",),
    "fixed_income": ("g-sec", "bond", "rate index"),
    "sector": (
        "bank",
        "it",
        "auto",
        "fmcg",
        "pharma",
        "metal",
        "energy",
        "realty",
        "oil",
        "gas",
        "healthcare",
        "financial",
        "psu",
        "telecommunications",
        "consumer",
        "cement",
        "chemicals",
        "insurance",
        "power",
        "retail",
        "housing",
    ),
    "factor_strategy": (
        "alpha",
        "momentum",
        "value",
        "equal weight",
        "multifactor",
        "enhanced",
        "esg",
        "dividend",
    ),
    "corporate_group": ("corporate group",),
    "theme": (
        "defence",
        "tourism",
        "railways",
        "manufacturing",
        "rural",
        "new age",
        "internet",
        "ipo",
    ),
    "broad_market": (
        "nifty 50",
        "nifty 100",
        "nifty 200",
        "midcap",
        "smallcap",
        "large",
        "total market",
        "microcap",
    ),
}
# Suffixes appended to an index name to build its search queries.
SEARCH_SUFFIXES = ("", " index", " NSE", " Yahoo Finance")
# Words too common in index names to count as evidence of a match.
STOP_WORDS = ("nifty", "index", "indices", "the", "and", "of", "india")
# Quote types that cannot be an index.
NON_INDEX_QUOTE_TYPES = ("equity", "etf", "mutualfund", "cryptocurrency", "currency")


def extract_index_names(index_master: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-empty names from the exchange's index list."""
    names = index_master.selectExpr(f"{trim_to_null('index_name')} AS index_name")
    return names.filter("index_name IS NOT NULL").distinct()


def categorize(
    index_names: DataFrame, keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS
) -> DataFrame:
    """Add a normalised name and a category. Keywords match as substrings, even inside words."""
    rules = {
        category: " OR ".join(f"contains(_name, {literal(word)})" for word in words)
        for category, words in keywords.items()
    }
    label_exprs = {
        "index_name_clean": collapse_whitespace("replace(_name, '&', 'and')"),
        "index_category": case_when(rules, "other"),
    }
    return add_columns_in_steps(
        index_names, [{"_name": "lower(index_name)"}, label_exprs]
    )


def build_search_queries(index_names: DataFrame) -> DataFrame:
    """Build numbered queries per index: one per suffix, plus a guessed symbol for Nifty indices."""
    query_exprs = [
        f"concat(index_name, {literal(suffix)})" for suffix in SEARCH_SUFFIXES
    ]
    guessed_symbol = "concat('^', replace(upper(index_name), ' ', ''))"
    query_exprs.append(
        f"IF(startswith(lower(index_name), 'nifty'), {guessed_symbol}, NULL)"
    )
    exploded = index_names.selectExpr(
        "index_name", f"posexplode(array({', '.join(query_exprs)}))"
    )
    return exploded.filter("col IS NOT NULL").selectExpr(
        "index_name",
        "pos + 1 AS variant_no",
        f"{collapse_whitespace('col')} AS search_query",
    )


def _tokenize(lower_text: str) -> str:
    tokens = f"regexp_extract_all(replace({lower_text}, '&', 'and'), '[a-z0-9]+', 0)"
    return f"array_except({tokens}, array({literal_list(STOP_WORDS)}))"


def _concat_lowercase(*fields: str) -> str:
    return (
        f"lower(concat_ws(' ', {', '.join(f'candidate_{field}' for field in fields)}))"
    )


def score_candidates(quotes: DataFrame) -> DataFrame:
    """Add ``candidate_score`` and keep the top-scoring search result per index name and symbol."""
    text_exprs = {
        "_text": _concat_lowercase("symbol", "shortname", "longname"),
        "_kind": _concat_lowercase("quote_type", "type_disp"),
        "_venue": _concat_lowercase("exchange", "exch_disp"),
    }
    weights = {
        "startswith(candidate_symbol, '^')": 4,
        "contains(_kind, 'index')": 4,
        "contains(_text, 'nifty')": 3,
        "contains(_text, 'nse') OR contains(_venue, 'nse')": 2,
        "contains(_text, 'india')": 1,
        f"lower(candidate_quote_type) IN ({literal_list(NON_INDEX_QUOTE_TYPES)})": -4,
    }
    rule_score = " + ".join(
        f"IF({condition}, {weight}, 0)" for condition, weight in weights.items()
    )
    token_overlap = (
        f"size(array_intersect({_tokenize('_text')}, {_tokenize('lower(index_name)')}))"
    )
    scored = add_columns_in_steps(
        quotes, [text_exprs, {"candidate_score": f"{rule_score} + 2 * {token_overlap}"}]
    )
    return first_per_key(
        scored, ["index_name", "candidate_symbol"], "candidate_score DESC, hit_id"
    )


def select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per index, numbered by ``candidate_rank``."""
    order_by = "candidate_score DESC, candidate_symbol"
    return top_k_per_key(candidates, ["index_name"], order_by, k, "candidate_rank")


def check_history(
    candidates: DataFrame, deliveries: DataFrame, since: dt.date
) -> DataFrame:
    """Mark candidates ``OK`` if the vendor has bars on or after ``since``, else ``FAILED``."""
    recent = deliveries.filter(f"date >= {literal(since)}")
    history_stats = aggregate(
        recent.selectExpr("yf_ticker AS candidate_symbol", "date").distinct(),
        ["candidate_symbol"],
        {
            "rows_returned": "count(*)",
            "start_date": "min(date)",
            "end_date": "max(date)",
        },
    )
    status_exprs = {
        "status": "IF(start_date IS NULL, 'FAILED', 'OK')",
        "rows_returned": "coalesce(rows_returned, 0)",
    }
    return with_columns(
        candidates.join(history_stats, "candidate_symbol", "left"), status_exprs
    )


def select_best_matches(
    checked_candidates: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the top-scoring ``OK`` candidate per index, breaking ties by longest history."""
    order_by = "candidate_score DESC, rows_returned DESC, candidate_symbol"
    best_matches = first_per_key(
        checked_candidates.filter("status = 'OK'"), ["index_name"], order_by
    )
    return best_matches.join(categories, "index_name", "left").selectExpr(
        "index_name",
        "index_category",
        "candidate_symbol AS yf_ticker",
        "candidate_shortname AS yf_shortname",
        "candidate_longname AS yf_longname",
        "candidate_score",
        "rows_returned",
        "start_date",
        "end_date",
    )
