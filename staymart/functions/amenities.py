"""Parse a listing's amenities, which arrive as a JSON array string."""

from __future__ import annotations

from staymart.functions.expressions import literal

# Spark's JSON parser also accepts numbers, single quotes and trailing text, so validate the format first.
_JSON_WHITESPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    rf'"(?:[^"\\\x00-\x1F]+|\\["\\/bfnrt]|\\u[0-9a-fA-F]{{4}})*+"{_JSON_WHITESPACE}'
)
_ARRAY_OF_STRINGS = literal(
    rf"\A\[{_JSON_WHITESPACE}(?:{_JSON_STRING}(?:,{_JSON_WHITESPACE}{_JSON_STRING})*+)?\]\z"
)


def parse_amenities(cell: str) -> str:
    """Return the distinct, non-empty names, trimmed and lowercased; null unless the cell is an array of strings."""
    names = f"transform(from_json({cell}, 'ARRAY<STRING>'), item -> lower(trim(item)))"
    return (
        f"if({cell} RLIKE {_ARRAY_OF_STRINGS}, array_except({names}, array('')), NULL)"
    )
