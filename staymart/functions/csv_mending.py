"""SQL expressions that repair CSV records with malformed quoting.

The record is split on every unquoted comma. Extra fragments are merged into the malformed field, which is requoted.
This is a heuristic: it recovers records with one malformed field and no missing fields.
"""

from __future__ import annotations

from staymart.functions.csv_text import QUOTED
from staymart.functions.expressions import literal, bind_value

_FRAGMENT = literal(rf"({QUOTED}|[^,]*+),")
_VALID_FIELD = literal(rf'\A(?:{QUOTED}|[^",\n]*+)\z')

# An odd-length run of quotes at either end of a field includes an enclosing quote; all other quotes are literal.
_OPENING_QUOTE = r'\A"(?=(?:"")*+(?!"))'
_ENCLOSING_QUOTE = literal(rf'{_OPENING_QUOTE}|(?<!")"(?=(?:"")*+\z)')


def repair_records(records: str, header: str) -> str:
    """Repair the quoting of each record in the array of malformed ``records``."""
    invalid_indices = f"filter(sequence(0, size(pieces) - 1), place -> pieces[place] NOT RLIKE {_VALID_FIELD})"
    merged = """concat(
        slice(pieces, 1, head),
        array(array_join(slice(pieces, head + 1, surplus + 1), ',')),
        slice(pieces, head + surplus + 2, size(pieces)))"""
    merged = bind_value(
        f"least({_field_start('pieces', 'unsound', 'surplus')}, wanted - 1)",
        "head",
        merged,
    )
    merged = bind_value(
        "size(pieces) - wanted",
        "surplus",
        bind_value(invalid_indices, "unsound", merged),
    )
    fields = f"if({_has_split_field('pieces', 'wanted')}, {merged}, pieces)"
    quoted_fields = f"transform({fields}, field -> if(field RLIKE {_VALID_FIELD}, field, {_requote_field('field')}))"
    return _transform_records(records, header, f"array_join({quoted_fields}, ',')")


def repaired_field_counts(records: str, header: str) -> str:
    """Return the field count each malformed record will have after repair, without repairing it."""
    return _transform_records(
        records,
        header,
        f"if({_has_split_field('pieces', 'wanted')}, wanted, size(pieces))",
    )


def _transform_records(records: str, header: str, body: str) -> str:
    """Evaluate ``body`` per record, binding ``pieces`` to its fragments and ``wanted`` to the header's field count."""
    transformed = f"transform({records}, record -> {bind_value(_split_fragments('record'), 'pieces', body)})"
    return bind_value(f"size({_split_fragments(header)})", "wanted", transformed)


def _split_fragments(record: str) -> str:
    return rf"regexp_extract_all(concat(trim(TRAILING '\r\n' FROM {record}), ','), {_FRAGMENT}, 1)"


def _has_split_field(fragments: str, width: str) -> str:
    return f"size({fragments}) > {width} AND exists({fragments}, piece -> piece NOT RLIKE {_VALID_FIELD})"


def _field_start(fragments: str, invalid_indices: str, extra_count: str) -> str:
    """Return the index of the malformed field's first fragment, identified by its opening quote.

    Without one, count back from the field's closing quote or its last comma followed by a space.
    """
    first = f"{invalid_indices}[0]"
    is_start = f"""{fragments}[{first}] RLIKE {literal(_OPENING_QUOTE)} AND {fragments}[{first}] != '"'"""
    candidates = f"sequence(least(array_max({invalid_indices}), {first} + {extra_count}), size({fragments}) - 1)"
    is_end = f"""endswith({fragments}[place], '"') OR NOT startswith(coalesce(get({fragments}, place + 1), ''), ' ')"""
    return f"if({is_start}, {first}, least(greatest(filter({candidates}, place -> {is_end})[0] - {extra_count}, 1), {first}))"


def _requote_field(field: str) -> str:
    value = f"""replace(regexp_replace({field}, {_ENCLOSING_QUOTE}, ''), '""', '"')"""
    return f"""concat('"', replace({value}, '"', '""'), '"')"""
