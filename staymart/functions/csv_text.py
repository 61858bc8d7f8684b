"""Parse CSV text stored in a column.

Spark's CSV reader uses one header per scan and does not expose a record's field count. Landed files have
different headers and their ragged records must be counted, so they are parsed with SQL expressions instead.
A quote is special only at the start of a field, and a backslash is never an escape character.
"""

from __future__ import annotations

from staymart.functions.expressions import literal

QUOTED = r'"(?:[^"]+|"")*+"'

_RECORD = literal(rf'(?:[^"\r\n]+|(?<![^,\n]){QUOTED}|"|\r(?!\n))++')
_FIELD = literal(rf"((?:{QUOTED})?+[^,]*),")


def records(text: str) -> str:
    """Split ``text`` into an array of records, dropping line terminators and empty lines."""
    return f"regexp_extract_all({text}, {_RECORD}, 0)"


def parse_fields(record: str) -> str:
    """Parse a record into an array of field values."""
    values = f"transform({_split_raw_fields(record)}, field -> {unquote('field')})"
    return f"""if(contains({record}, '"'), {values}, split({record}, ','))"""


def width(record: str) -> str:
    """Count the fields in a record without decoding them."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ',', ''))"
    return f"""if(contains({record}, '"'), size({_split_raw_fields(record)}), {comma_count} + 1)"""


def unquote(field: str) -> str:
    """Strip the enclosing quotes from a quoted field and unescape it. Unquoted fields pass through."""
    is_quoted = (
        f"""startswith({field}, '"') AND endswith({field}, '"') AND {field} != '"'"""
    )
    return f"""if({is_quoted}, replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _split_raw_fields(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), {_FIELD}, 1)"
