"""Cleaning rules for a single CSV cell.

Rules never raise, with or without ANSI mode: unparseable values become null.

Most cells are already clean, so each rule starts with a cheap fast-path check. The general case is wrapped
in a lambda. Spark interprets lambdas instead of generating code for them, which keeps the generated code
for a whole row small enough for the JVM to JIT-compile; otherwise cleaning runs three times slower.
"""

from __future__ import annotations

from collections.abc import Sequence

from staymart.functions.expressions import literal, literals, bind_value
from staymart.schemas import Kind

# Strings that represent a missing value. They are matched exactly, before any trimming.
NULL_TOKENS = ("", "N/A", "NaN", "null", "NULL")

# Regex character class body for Unicode whitespace; Java's \s matches only six of these characters.
WHITE_SPACE = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"

# A URL starts with one of these three prefixes and extends to the next whitespace.
_URL_PATTERN = rf"(?:https?://|www\.)[^{WHITE_SPACE}]+"

_URL = literal(_URL_PATTERN)
_NO_WORDS = literal(rf"\A(?:[{WHITE_SPACE}]+|{_URL_PATTERN})*+\z")
_SPACES = literal(rf"[{WHITE_SPACE}]+")
_ONLY_ORDINARY_SPACES = literal(rf"\A(?:[ -~]+|[^{WHITE_SPACE}])*+\z")
_DECIMAL = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_PADDED_DECIMAL = literal(rf"\A[{WHITE_SPACE}]*+({_DECIMAL})[{WHITE_SPACE}]*+\z")
_SHORT_DECIMAL = literal(r"\A-?[0-9]{1,20}(?:\.[0-9]*)?\z")
_DOLLARS = literal(r"\A\$[0-9][0-9,]{0,20}\.[0-9]*\z")

# The range 0-z excludes whitespace, dots and slashes, so a matching cell needs no cleaning.
_SINGLE_WORD = literal(r"\A[0-z]+\z")


def without_tokens(cell: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Return null if the cell is a null token, otherwise the cell unchanged."""
    return clean_cell(cell, Kind.PLAIN, tokens)


def without_urls(cell: str) -> str:
    """Strip URLs from the cell. A URL extends to the next whitespace."""
    may_contain_url = f"contains({cell}, '://') OR contains({cell}, 'www.')"
    return f"if({may_contain_url}, regexp_replace({cell}, {_URL}, ''), {cell})"


def normalize_whitespace(cell: str) -> str:
    """Trim the cell and collapse each run of whitespace, including line breaks, to a single space."""
    is_normalized = f"NOT contains(line, '  ') AND line RLIKE {_ONLY_ORDINARY_SPACES}"
    return bind_value(
        cell,
        "line",
        f"trim(if({is_normalized}, line, regexp_replace(line, {_SPACES}, ' ')))",
    )


def quotes_doubled(cell: str) -> str:
    """Escape double quotes by doubling them, as required inside a quoted CSV field."""
    return f"""replace({cell}, '"', '""')"""


def text(cell: str) -> str:
    """Strip URLs and normalize whitespace; return null if the result is empty."""
    cleaned = bind_value(
        normalize_whitespace(without_urls(cell)), "words", "if(words = '', NULL, words)"
    )
    return f"if({cell} RLIKE {_SINGLE_WORD}, {cell}, {cleaned})"


def flag(cell: str) -> str:
    """Clean and lowercase the text, mapping ``t``/``f`` to ``true``/``false``. Other values pass through."""
    when_clauses = "WHEN 't' THEN 'true' WHEN 'f' THEN 'false'"
    cleaned = bind_value(
        f"lower({text(cell)})", "word", f"CASE word {when_clauses} ELSE word END"
    )
    return f"CASE {cell} {when_clauses} ELSE {cleaned} END"


def number(cell: str) -> str:
    """Parse a finite number in decimal or scientific notation. A plain cast would also accept ``12d`` and ``inf``."""
    return f"if({cell} RLIKE {_SHORT_DECIMAL}, try_cast({cell} AS DOUBLE), {_parse_double(cell)})"


def integer(cell: str) -> str:
    """Parse a number and truncate it to an integer; return null on 32-bit overflow."""
    return f"if({_is_all_digits(cell)}, try_cast({cell} AS INT), try_cast({_parse_double(cell)} AS INT))"


def price(cell: str) -> str:
    """Parse an amount with an optional dollar sign and comma thousands separators."""
    fast_path = f"try_cast(replace(substr({cell}, 2), ',', '') AS DOUBLE)"
    fallback = _parse_double(f"replace(replace({cell}, '$', ''), ',', '')")
    return f"if({cell} RLIKE {_DOLLARS}, {fast_path}, {fallback})"


def date(cell: str) -> str:
    """Parse a valid ``YYYY-MM-DD`` date. A plain cast would also accept ``2025`` and ``2025-2-9``."""
    # Given both dashes and a trailing digit, the cast rejects all other invalid input. This is faster than a regex.
    has_date_format = (
        f"octet_length({cell}) = 10 AND substr({cell}, 5, 1) = '-' AND substr({cell}, 8, 1) = '-'"
        f" AND {_is_all_digits(f'substr({cell}, 10)')} AND {cell} >= '0001'"
    )
    return f"if({has_date_format}, try_cast({cell} AS DATE), NULL)"


def _parse_double(cell: str) -> str:
    digits = f"regexp_extract({cell}, {_PADDED_DECIMAL}, 1)"
    is_finite = "digits != '' AND abs(try_cast(digits AS DOUBLE)) < double('Infinity')"
    return bind_value(
        digits, "digits", f"if({is_finite}, try_cast(digits AS DOUBLE), NULL)"
    )


def _is_all_digits(cell: str) -> str:
    return f"trim(LEADING '0123456789' FROM {cell}) = ''"


_RULES = {
    Kind.TEXT: text,
    Kind.FLAG: flag,
    Kind.NUMBER: number,
    Kind.INTEGER: integer,
    Kind.PRICE: price,
    Kind.DATE: date,
}


def clean_cell(cell: str, kind: Kind, tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Convert a raw cell to its typed value using the rule for ``kind``. Null tokens become null."""
    value = cell if kind is Kind.PLAIN else _RULES[kind](cell)
    return f"if({cell} NOT IN ({literals(tokens)}), {value}, NULL)" if tokens else value


def is_unparseable(cell: str, kind: Kind) -> str:
    """Check whether a cell cleans to null even though it is neither null nor a null token."""
    if kind is Kind.PLAIN:
        return "false"
    is_invalid = (
        f"{cell} RLIKE {_NO_WORDS}"
        if kind in (Kind.TEXT, Kind.FLAG)
        else f"{_RULES[kind](cell)} IS NULL"
    )
    return f"if({cell} NOT IN ({literals(NULL_TOKENS)}), {is_invalid}, false)"
