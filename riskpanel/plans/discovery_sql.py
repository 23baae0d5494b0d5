"""DuckDB SQL reference queries for the index discovery jobs."""

from riskpanel.operators.matching import (
    CATEGORY_KEYWORDS,
    NON_INDEX_QUOTE_TYPES,
    STOP_WORDS,
)
from riskpanel.plans.ingest_sql import WHITESPACE_PATTERN, expand_template, trim

_INDEX_NAMES_SQL = f"""
SELECT DISTINCT * FROM (SELECT {trim("index_name")} AS index_name FROM index_master)
WHERE index_name IS NOT NULL
"""
_CATEGORY_CASES = " ".join(
    f"WHEN regexp_matches(lower(index_name), '{'|'.join(keywords)}') THEN '{category}'"
    for category, keywords in CATEGORY_KEYWORDS.items()
)

INDEX_CATEGORIES_SQL = f"""
SELECT index_name,
       regexp_replace(replace(lower(index_name), '&', 'and'), '{WHITESPACE_PATTERN}+', ' ', 'g')
           AS index_name_clean,
       CASE {_CATEGORY_CASES} ELSE 'other' END AS index_category
FROM ({_INDEX_NAMES_SQL})
"""

SEARCH_QUERIES_SQL = f"""
SELECT index_name, variant_no, regexp_replace(phrase, '{WHITESPACE_PATTERN}+', ' ', 'g') AS search_query
FROM (
    SELECT index_name, unnest([1, 2, 3, 4, 5]) AS variant_no,
           unnest([index_name, index_name || ' index', index_name || ' NSE',
                   index_name || ' Yahoo Finance', '^' || replace(upper(index_name), ' ', '')])
               AS phrase
    FROM ({_INDEX_NAMES_SQL})
)
WHERE variant_no < 5 OR lower(index_name) LIKE 'nifty%'
"""


def _coalesce_text_fields(*keys: str) -> str:
    field_template = "CASE WHEN json_type(quote, '$.@') = 'VARCHAR' THEN nullif(quote ->> '$.@', '') END"
    return f"coalesce({expand_template(field_template, keys)})"


QUOTES_SQL = f"""
SELECT hit_id, index_name, source_method, {_coalesce_text_fields("symbol")} AS candidate_symbol,
       {_coalesce_text_fields("shortname", "shortName")} AS candidate_shortname,
       {_coalesce_text_fields("longname", "longName")} AS candidate_longname,
       {_coalesce_text_fields("quoteType")} AS candidate_quote_type, {_coalesce_text_fields("typeDisp")} AS candidate_type_disp,
       {_coalesce_text_fields("exchange")} AS candidate_exchange, {_coalesce_text_fields("exchDisp")} AS candidate_exch_disp,
       {_coalesce_text_fields("market")} AS candidate_market
FROM (SELECT *, if(json_valid(raw_result), raw_result, 'null') AS quote FROM search_hits)
WHERE candidate_symbol IS NOT NULL
"""

_TOKENIZE_TEMPLATE = f"""[w FOR w IN regexp_extract_all(replace(lower(@), '&', 'and'), '[a-z0-9]+')
    IF w NOT IN {STOP_WORDS}]"""

TOP_CANDIDATES_SQL = f"""
WITH texts AS (
    SELECT *, lower(concat(candidate_symbol, ' ', candidate_shortname, ' ', candidate_longname))
        AS words
    FROM ({QUOTES_SQL})
), scored AS (
    SELECT *, (
        if(candidate_symbol LIKE '^%', 4, 0)
        + if(candidate_quote_type ILIKE '%index%' OR candidate_type_disp ILIKE '%index%', 4, 0)
        + if(words LIKE '%nifty%', 3, 0) + if(words LIKE '%india%', 1, 0)
        + if(words LIKE '%nse%' OR candidate_exchange ILIKE '%nse%'
             OR candidate_exch_disp ILIKE '%nse%', 2, 0)
        + 2 * len(list_distinct(list_intersect({expand_template(_TOKENIZE_TEMPLATE, ["words", "index_name"])})))
        - if(lower(candidate_quote_type) IN {NON_INDEX_QUOTE_TYPES}, 4, 0))::INT AS candidate_score
    FROM texts
    QUALIFY row_number() OVER (
        PARTITION BY index_name, candidate_symbol ORDER BY candidate_score DESC, hit_id) = 1
)
SELECT index_name,
       row_number() OVER (PARTITION BY index_name ORDER BY candidate_score DESC, candidate_symbol)
           ::INT AS candidate_rank,
       candidate_symbol, candidate_shortname, candidate_longname, candidate_score, hit_id
FROM scored QUALIFY candidate_rank <= 5
"""

BEST_MATCHES_SQL = f"""
SELECT index_name, index_category, yf_ticker, candidate_shortname AS yf_shortname,
       candidate_longname AS yf_longname, candidate_score, rows_returned, start_date, end_date
FROM ({TOP_CANDIDATES_SQL})
JOIN (SELECT yf_ticker, count(DISTINCT date) AS rows_returned, min(date) AS start_date,
             max(date) AS end_date
      FROM index_bars WHERE date >= '2015-01-01' GROUP BY 1) ON yf_ticker = candidate_symbol
LEFT JOIN ({INDEX_CATEGORIES_SQL}) USING (index_name)
WHERE candidate_rank <= 3
QUALIFY row_number() OVER (
    PARTITION BY index_name ORDER BY candidate_score DESC, rows_returned DESC, yf_ticker) = 1
"""
