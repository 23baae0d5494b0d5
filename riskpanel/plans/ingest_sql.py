"""DuckDB reference queries for the ingest jobs, defined over the input tables."""

from riskpanel.sources.price_files import FIELDS

WHITESPACE_PATTERN = r"[\s\x0B\x85\p{Z}]"
BAR_VALUES = "open, high, low, close, adj_close, volume, dividends, stock_splits"


def expand_template(template: str, values, separator: str = ", ") -> str:
    """Render the template once per value, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", str(value)) for value in values)


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace and converts empty strings to null."""
    return f"nullif(regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '')"


def deduplicate_deliveries_sql(table: str) -> str:
    """Return a query that keeps the most recently fetched row for each ticker and date."""
    double_columns = (
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        "dividends",
        "stock_splits",
    )
    return f"""
SELECT * REPLACE ({expand_template("CASE WHEN isfinite(@) THEN @ END AS @", double_columns)})
FROM {table} WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY yf_ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1
"""


_BAD_PRICE_COUNT = expand_template(
    "count(*) FILTER (@ <= 0)", ("open", "high", "low", "close"), " + "
)

STOCK_BARS_SQL = f"SELECT yf_ticker, date, {BAR_VALUES} FROM ({deduplicate_deliveries_sql('stock_bars')})"
INDEX_BARS_SQL = f"SELECT yf_ticker, date, {BAR_VALUES} FROM ({deduplicate_deliveries_sql('index_bars')})"
ALL_BARS_SQL = f"""
SELECT 'stock' AS asset_type, * FROM ({STOCK_BARS_SQL})
UNION ALL SELECT 'index', * FROM ({INDEX_BARS_SQL})
"""

_LISTINGS_SQL = f"""
SELECT * REPLACE (upper({trim("symbol")}) AS symbol, {trim("company_name")} AS company_name,
                  {trim("industry")} AS industry)
FROM constituents
"""

UNIVERSE_SQL = f"""
SELECT symbol, symbol || '.NS' AS yf_ticker, company_name, industry, series, isin_code,
       true AS active_for_v1, count(*) OVER (PARTITION BY symbol) AS listings
FROM ({_LISTINGS_SQL}) WHERE symbol IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY row_id) = 1
"""

LISTING_COUNTS_SQL = f"""
SELECT count(*) AS row_count, count(DISTINCT symbol) AS distinct_symbols,
       count(symbol) - count(DISTINCT symbol) AS duplicate_rows,
       count(*) - count(symbol) AS missing_symbols,
       count(*) - count(company_name) AS missing_company_names,
       count(*) - count(industry) AS missing_industries
FROM ({_LISTINGS_SQL})
"""

UNIVERSE_VALIDATION_SQL = f"""
SELECT u.yf_ticker, symbol, company_name, industry,
       CASE WHEN count(date) = 0 THEN 'FAILED' WHEN {_BAD_PRICE_COUNT} > 0 THEN 'FLAGGED' ELSE 'OK' END
           AS status,
       count(date) AS rows_returned, min(date) AS start_date, max(date) AS end_date,
       arg_max(close, date) FILTER (close IS NOT NULL) AS latest_close, {_BAD_PRICE_COUNT} AS bad_prices
FROM ({UNIVERSE_SQL}) u
LEFT JOIN ({STOCK_BARS_SQL}) b ON b.yf_ticker = u.yf_ticker AND date >= '2019-01-01'
GROUP BY ALL
"""

LOAD_LOG_SQL = f"""
WITH assets AS (
    SELECT 'stock' AS asset_type, yf_ticker, symbol, DATE '2019-01-01' AS since
    FROM ({UNIVERSE_SQL})
    UNION ALL SELECT 'index', yf_ticker, index_name, DATE '2015-01-01' FROM core_indices
), bars AS ({ALL_BARS_SQL}), judged AS (
    SELECT a.asset_type, a.yf_ticker, symbol,
           CASE WHEN count(date) = 0 THEN 'FAILED' WHEN {_BAD_PRICE_COUNT} > 0 THEN 'FLAGGED'
                ELSE 'OK' END AS status
    FROM assets a
    LEFT JOIN bars b ON b.asset_type = a.asset_type AND b.yf_ticker = a.yf_ticker AND date >= since
    GROUP BY ALL
)
SELECT j.asset_type, j.yf_ticker, symbol, status, count(date) AS row_count,
       min(date) AS start_date, max(date) AS end_date,
       CASE WHEN status = 'OK'
            THEN regexp_replace(replace(j.yf_ticker, '^', ''), '[^A-Za-z0-9_-]', '_', 'g')
       END AS file_stem
FROM judged j
LEFT JOIN bars b ON b.asset_type = j.asset_type AND b.yf_ticker = j.yf_ticker
                AND status = 'OK' AND date >= '2010-01-01'
GROUP BY j.asset_type, j.yf_ticker, symbol, status
"""

_SPLIT_LINE_TEMPLATE = """[regexp_replace(f, '^"(.*)"$', '\\1')
    FOR f IN regexp_extract_all(@ || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""
_FILES_SQL = f"""
SELECT *, [regexp_replace(replace(replace(replace(lower(trim(h)), ' ', '_'), '-', '_'), '.', ''),
                          '^datetime$', 'date')
           FOR h IN {expand_template(_SPLIT_LINE_TEMPLATE, ["lines[1]"])}] AS header
FROM (SELECT *, regexp_split_to_array(ltrim(csv_text, chr(65279)), '\\r?\\n') AS lines
      FROM price_files)
"""
_PARSE_NUMBER_TEMPLATE = r"""CASE WHEN regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(TRY_CAST(@ AS DOUBLE)) THEN TRY_CAST(@ AS DOUBLE) END AS @"""

FILE_ROWS_SQL = f"""
WITH numbered AS (
    SELECT file_id, file_name, yf_ticker, header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM ({_FILES_SQL})
), cells AS (
    SELECT file_id, line_no, file_name, yf_ticker,
           {expand_template("trim(fields[list_position(header, '@')]) AS @", FIELDS)}
    FROM (SELECT *, {expand_template(_SPLIT_LINE_TEMPLATE, ["line"])} AS fields FROM numbered WHERE line_no > 1)
), typed AS (
    SELECT file_id, line_no, file_name AS source_file, yf_ticker,
           TRY_CAST(regexp_extract(date, '^\\d{{4}}-\\d\\d-\\d\\d') AS DATE) AS date,
           {expand_template(_PARSE_NUMBER_TEMPLATE, BAR_VALUES.split(", "))}
    FROM cells
)
SELECT * REPLACE (CASE WHEN volume = floor(volume) THEN TRY_CAST(volume AS BIGINT) END AS volume)
FROM typed WHERE date IS NOT NULL
"""

FILE_VALIDATION_SQL = f"""
WITH facts AS (
    SELECT f.file_id, f.yf_ticker,
           list_has_all(header, ['date', 'open', 'high', 'low', 'close', 'volume']) AS complete,
           count(date) AS rows_returned, min(date) AS start_date, max(date) AS end_date,
           first(close ORDER BY date DESC, line_no DESC) FILTER (close IS NOT NULL) AS latest_close,
           {_BAD_PRICE_COUNT} AS bad_prices
    FROM ({_FILES_SQL}) f LEFT JOIN ({FILE_ROWS_SQL}) r ON r.file_id = f.file_id
    GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN complete IS NOT TRUE THEN 'missing_columns'
                   WHEN rows_returned = 0 THEN 'no_data'
                   WHEN bad_prices > 0 THEN 'non_positive_price' END AS issue
    FROM facts
)
SELECT file_id, yf_ticker,
       CASE WHEN issue IS NULL THEN 'OK' WHEN issue = 'non_positive_price' THEN 'FLAGGED'
            ELSE 'FAILED' END AS status,
       issue, rows_returned, start_date, end_date, latest_close, bad_prices
FROM judged
"""

_QUALIFY_LATEST_LINE = """
QUALIFY row_number() OVER (PARTITION BY yf_ticker, date ORDER BY file_id DESC, line_no DESC) = 1
"""

MERGED_BARS_SQL = f"""
WITH stored AS ({STOCK_BARS_SQL}), updates AS (
    SELECT * FROM ({FILE_ROWS_SQL})
    WHERE file_id IN (SELECT file_id FROM ({FILE_VALIDATION_SQL}) WHERE status = 'OK') {_QUALIFY_LATEST_LINE}
)
SELECT *, 'kept' AS merge_action, NULL::BIGINT AS file_id
FROM stored ANTI JOIN updates USING (yf_ticker, date)
UNION ALL
SELECT yf_ticker, date, {BAR_VALUES}, if(known, 'replaced', 'inserted'), file_id
FROM updates LEFT JOIN (SELECT yf_ticker, date, true AS known FROM stored) USING (yf_ticker, date)
"""

CLOSE_RECONCILIATION_SQL = f"""
WITH f AS (SELECT * FROM ({FILE_ROWS_SQL}) {_QUALIFY_LATEST_LINE}), s AS (
    SELECT * FROM ({STOCK_BARS_SQL})
    JOIN (SELECT yf_ticker, min(date) AS lo, max(date) AS hi FROM f GROUP BY 1) USING (yf_ticker)
    WHERE date BETWEEN lo AND hi
)
SELECT coalesce(f.yf_ticker, s.yf_ticker) AS yf_ticker, coalesce(f.date, s.date) AS date,
       f.close AS file_close, s.close AS stored_close, f.close - s.close AS close_delta,
       CASE WHEN s.date IS NULL THEN 'only_file' WHEN f.date IS NULL THEN 'only_stored'
            WHEN (f.close IS NULL AND s.close IS NULL) OR abs(f.close - s.close) <= 0.1::DOUBLE
            THEN 'match' ELSE 'differs' END AS outcome
FROM f FULL JOIN s ON f.yf_ticker = s.yf_ticker AND f.date = s.date
"""

EXPORTED_PANEL_SQL = f"""
SELECT unnest(['csv', 'parquet']) AS stored_format, yf_ticker, date, company_name, industry,
       {BAR_VALUES}
FROM ({STOCK_BARS_SQL}) LEFT JOIN ({UNIVERSE_SQL}) USING (yf_ticker)
"""
