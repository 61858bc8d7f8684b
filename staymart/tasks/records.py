"""CSV record boundary detection for streamed text, tolerant of misplaced quotes.

A field is *valid* if it has no quote, comma or line feed, or is fully quoted with its inner quotes doubled. A file of
valid fields passes through unchanged, even if its rows are ragged. A record with an invalid field runs from the last
line that looks like a record start to the next such line, and is flagged as malformed. All other output can therefore
be parsed strictly, and the result does not depend on how the stream is chunked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

# Number of characters to scan for a closing quote before treating the quote as unclosed.
LOOKAHEAD = 16 << 20

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'

# One valid record with its line ending, or an empty line.
_VALID_RECORD = (
    rf'(?!\Z)(?:[^"\n]++|(?<![^,\n]){_QUOTED_FIELD}(?=,|\r?\n|\Z))*+(?:\n|\Z)'
)

# An id is digits or a null marker, ignoring quotes and whitespace.
_PADDING = r'(?:[^\S\n]|")*+'
_ID_FIELD = rf"{_PADDING}(?:N/A|NaN|null|NULL|(?:[0-9]++{_PADDING})*+){_PADDING}"

_NEXT_RECORD = re.compile(rf"(?:\r?\n)*+({_VALID_RECORD}|[^\n]++\n?)?")
_FRAGMENT = re.compile(rf"({_QUOTED_FIELD}|[^,]*+),")


def split_segments(
    chunks: Iterator[str], segment_size: int, lookahead: int = LOOKAHEAD
) -> Iterator[tuple[str, bool]]:
    """Yield the header, then segments of about ``segment_size`` characters of valid records, or one malformed record.

    ``chunks`` must be split at line boundaries. Each item is a ``(text, is_malformed)`` pair.
    """
    text, pos, detector = "", 0, None
    while True:
        while (
            len(text) - pos <= lookahead and (chunk := next(chunks, None)) is not None
        ):
            text, pos = text[pos:] + chunk, 0
        if pos == len(text):
            return
        end_pos = text.find("\n", pos + lookahead) + 1 or len(text)
        if detector is None:
            match = _NEXT_RECORD.match(text, pos, end_pos)
            segment = match[0]
            header = re.sub(r"\r?\n\Z", "", match[1] or "")
            if header:
                detector = _RecordBoundaryDetector(header)
                yield header, False
        elif segment := detector.sound_records(text, pos, segment_size, end_pos):
            yield segment, False
        else:
            detector = (
                detector
                if detector.warily
                else _RecordBoundaryDetector(header, warily=True)
            )
            segment = detector.damaged_record(text, pos, end_pos)
            yield segment, True
        pos += len(segment)


def count_records(text: str) -> int:
    """Count the records in correctly quoted CSV text."""
    return sum(map(bool, _NEXT_RECORD.findall(text)))


class _RecordBoundaryDetector:
    """Detects record boundaries in CSV text with a given header.

    If the first column is an id, a line looks like a record start if it begins with an id, or with an alphanumeric code
    and enough commas. Other lines continue the previous record. For any other header, only the field count can be used.

    After a file's first malformed record, ``warily`` enables stricter quote matching: an unclosed quote may appear to be
    closed by the opening quote of a later record. Such a quote follows a comma and ends a line that is either a complete
    record itself or is followed by text that does not start a record.
    """

    def __init__(self, header: str, warily: bool = False) -> None:
        column_names = [name.strip('"') for name in _split_fragments(header)]
        self.width = len(column_names)
        self.warily = warily
        self._has_ids = self.width > 1 and column_names[0] in ("id", "listing_id")
        remaining_fields = rf"(?:,[^,\n]*+){{{self.width - 1}}}"
        record_start = (
            rf'[0-9]++,|{_ID_FIELD},|"?[A-Za-z_-]*+[0-9][\w-]*+"?{remaining_fields}'
            if self._has_ids
            else r"[^\r\n]"
        )

        closes_in_later_record = (
            rf'"(?:(?:[^"\n]++|"")*+\n)++[0-9]++{remaining_fields}(?:(?<=,")|(?<=,"\r))'
        )
        leaves_trailing_text = (
            rf'{_QUOTED_FIELD}(?<=,")(?:\r?\n)++(?!{record_start}|\Z)'
        )
        quoted_field = (
            f"(?!{closes_in_later_record}|{leaves_trailing_text}){_QUOTED_FIELD}"
            if warily
            else _QUOTED_FIELD
        )
        valid_record = _VALID_RECORD.replace(_QUOTED_FIELD, quoted_field)
        # Accept a record only once the next one starts, because a later line may still make it malformed.
        self._sound_run = re.compile(f"(?>(?:{valid_record})+?(?={record_start}))++")
        self._sound_record = re.compile(rf"(?:{valid_record})+?(?={record_start}|\Z)")
        field = (
            rf"(?>{quoted_field}(?=,|\Z|(?:\r?\n)++(?:{record_start}|\Z))\r?|[^,\n]*+)"
        )
        self._lines = re.compile(
            rf"(?:(?!\Z){field}(?:,{field})*+(?:\n|\Z))+?(?={record_start}|\Z)"
        )

    def sound_records(
        self, text: str, pos: int, segment_size: int, end_pos: int
    ) -> str | None:
        """Return the valid records from ``pos`` that fit in ``segment_size``, or else the first record if it is valid."""
        match = self._sound_run.match(
            text, pos, min(pos + segment_size, end_pos)
        ) or self._sound_record.match(text, pos, end_pos)
        return match and match[0]

    def damaged_record(self, text: str, pos: int, end_pos: int) -> str:
        """Return the text of the malformed record that starts at ``pos``."""
        record = self._lines.match(text, pos, end_pos)[0]
        while (
            next_match := self._lines.match(text, pos + len(record), end_pos)
        ) and self._continues(record, next_match[0]):
            record += next_match[0]
        return record

    def _continues(self, record: str, line: str) -> bool:
        """Return whether a line that looks like a record start actually continues the malformed ``record``."""
        if len(_split_fragments(line)) >= self.width:
            return False
        if self._has_ids:
            return line.startswith(",")
        return len(_split_fragments(record)) < self.width or not line[0].isdigit()


def _split_fragments(record: str) -> list[str]:
    return _FRAGMENT.findall(record.rstrip("\r\n") + ",")
