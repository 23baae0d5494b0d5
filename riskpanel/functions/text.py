"""Text normalization expressions for symbols, names and file headers."""

from __future__ import annotations

from riskpanel.functions.scalar import literal

# All Unicode whitespace characters, with the most common first.
_WHITESPACE = (
    " \t\n\r\v\f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace, such as tabs and non-breaking spaces."""
    return f"btrim({text}, {literal(_WHITESPACE)})"


def trim_to_null(text: str) -> str:
    """Trim whitespace, returning null if the result is empty."""
    return f"nullif({trim_whitespace(text)}, '')"


def collapse_whitespace(text: str) -> str:
    """Replace each run of Unicode whitespace with a single space."""
    return f"regexp_replace({text}, {literal(f'[{_WHITESPACE}]+')}, ' ')"


def normalize_header(text: str) -> str:
    """Convert a file header field to a column name: ``' Adj. Close'`` becomes ``adj_close``."""
    return f"translate(lower({trim_whitespace(text)}), ' -.', '__')"


def ticker_to_file_stem(ticker: str) -> str:
    """Convert a ticker to a safe file name: ``^ABC`` to ``ABC``, ``A&B.NS`` to ``A_B_NS``."""
    return f"regexp_replace(replace({ticker}, '^', ''), '[^A-Za-z0-9_-]', '_')"
