"""Parse the price vendor's raw symbol search responses into candidate records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskpanel.functions.frames import project
from riskpanel.functions.scalar import literal

# Maps each output column to the vendor's JSON keys, in order of precedence.
QUOTE_KEYS = {
    "candidate_symbol": ("symbol",),
    "candidate_shortname": ("shortname", "shortName"),
    "candidate_longname": ("longname", "longName"),
    "candidate_quote_type": ("quoteType",),
    "candidate_type_disp": ("typeDisp",),
    "candidate_exchange": ("exchange",),
    "candidate_exch_disp": ("exchDisp",),
    "candidate_market": ("market",),
}

_HIT_COLUMNS = ("hit_id", "index_name", "source_method")
_JSON_OBJECT_PATTERN = literal(r"(?s)\A\s*\{.*\}\s*\z")


def _string_field_expr(key: str) -> str:
    value_expr = f"quote['{key}']"
    return f"IF(schema_of_variant({value_expr}) = 'STRING', nullif(string({value_expr}), ''), NULL)"


def parse_quotes(hits_df: DataFrame) -> DataFrame:
    """Return one row per search hit whose payload is a single valid JSON object with a symbol.

    The payload is parsed as a map of variants: map keys are case-sensitive, and variants
    distinguish strings from numbers. Wrapping it in an array makes trailing text a parse error.
    """
    parse_expr = """from_json(
        concat('[', raw_result, ']'),
        'array<map<string, variant>>',
        map('allowSingleQuotes', 'false')
    )"""
    quotes_df = (
        hits_df.filter(f"raw_result RLIKE {_JSON_OBJECT_PATTERN}")
        .selectExpr(*_HIT_COLUMNS, f"{parse_expr} AS objects")
        .selectExpr(
            *_HIT_COLUMNS, "explode(IF(size(objects) = 1, objects, NULL)) AS quote"
        )
    )
    field_exprs = {
        name: f"coalesce({', '.join(map(_string_field_expr, keys))})"
        for name, keys in QUOTE_KEYS.items()
    }
    return project(quotes_df, _HIT_COLUMNS, field_exprs).filter(
        "candidate_symbol IS NOT NULL"
    )
