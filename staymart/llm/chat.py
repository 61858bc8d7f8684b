"""Format conversations as training text with a loss mask.

A template declares each role's markers and which roles may precede it. This defines a finite-state machine whose
state is the previous role; it runs over the turns to count ordering errors. Conversations are
split into parts with a bounded number of turns, each starting from the previous part's final state, so no
task has to hold a very long conversation in memory.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from staymart.functions.expressions import literal, literals, named_columns, over

START = "start"


@dataclass(frozen=True)
class Role:
    """A chat role: its markers, the states it may follow, and whether its text contributes to the loss."""

    name: str
    opening: str
    closing: str
    follows: tuple[str, ...]
    trained: bool = False


@dataclass(frozen=True)
class Template:
    """A chat template that defines how turns are rendered.

    A turn with an undeclared role is rendered as its role name and text, delimited by the three ``other`` markers.
    Text is escaped by doubling backslashes and inserting a backslash after the first character of any marker.
    """

    roles: tuple[Role, ...] = (
        Role("system", "[SYS]", "[/SYS]", follows=(START,)),
        Role("user", "[INST]", "[/INST]", follows=(START, "system", "assistant")),
        Role("assistant", "[REPLY]", "</s>", follows=("user", "tool"), trained=True),
        Role("tool", "[TOOL]", "[/TOOL]", follows=("assistant", "tool")),
    )
    begin: str = "<s>"
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    train_on_closing: bool = False

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs at least two characters and no backslash")
        if (
            len({self.begin, self.other[0], *(role.opening for role in self.roles)})
            < len(self.roles) + 2
        ):
            raise ValueError("Every role needs an opening of its own")
        for left, right in product(self.markers, repeat=2):
            if (left != right and left in right) or any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} overlap, so a text could forge one"
                )

    @property
    def markers(self) -> list[str]:
        role_markers = (
            marker for role in self.roles for marker in (role.opening, role.closing)
        )
        return sorted({self.begin, *self.other, *role_markers})

    def escaped(self, text: str) -> str:
        marker_patterns = (
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return f"regexp_replace({text}, {literal('|'.join([r'\\', *marker_patterns]))}, {literal(r'$0\\')})"


def unescape(text: str) -> str:
    """Return a SQL expression that reverses ``Template.escaped``."""
    return f"regexp_replace({text}, {literal(r'(?s)\\(.)')}, '$1')"


def format_conversations(
    turns: DataFrame, template: Template = Template(), *, turns_per_part: int = 256
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with ``segments`` of ``(text, loss)`` and the concatenated ``text``.

    Each part covers ``turns_per_part`` turn numbers; concatenating the parts in order gives the full conversation.
    ``order_errors`` counts the part's turns that violate the template's role order, and ``first_error`` is the
    number of the first such turn. These turns are still rendered, so the caller decides what to drop.

    Null text and roles are treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept. Text is never
    truncated, empty input produces empty output, and other input columns are ignored.
    """
    part_expr = (
        f"struct(conv_id, coalesce(turn div {turns_per_part}, {2**63 - 1}) AS number)"
    )
    turn_expr = "struct(BIGINT(turn) AS number, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    keyed_turns = turns.select(*named_columns(part=part_expr, turn=turn_expr))
    parts = keyed_turns.groupBy("part").agg(
        *named_columns(turns="sort_array(collect_list(turn))")
    )
    last_state = _state_after_role("max(struct(turn.number, turn.role)).role", template)
    entry_expr = (
        f"lag(state, 1, '{START}') {over(['part.conv_id'], 'part.number')} AS entry"
    )
    entry_states = (
        keyed_turns.groupBy("part")
        .agg(*named_columns(state=last_state))
        .selectExpr("part", entry_expr)
    )
    formatted = parts.join(entry_states, "part").select(
        "part",
        *named_columns(segments=_segments(template), run=_run_state_machine(template)),
    )
    return formatted.selectExpr(
        "part.conv_id",
        "part.number AS part",
        "segments",
        "concat_ws('', segments.text) AS text",
        "run.order_errors",
        "run.first_error",
    )


def parse_conversations(
    formatted: DataFrame, template: Template = Template()
) -> DataFrame:
    """Add ``turns``, parsed from ``text`` alone, and ``trained_text``, the unescaped text selected by the loss mask."""
    role_opening, text_opening, other_closing = template.other
    openings = [re.escape(role.opening) for role in template.roles]
    openings.append(f"{re.escape(role_opening)}.*?{re.escape(text_opening)}")
    closings = {
        re.escape(other_closing),
        *(re.escape(role.closing) for role in template.roles),
    }
    pattern = literal(
        f"(?s)({'|'.join(openings)})(.*?)(?:{'|'.join(sorted(closings))})"
    )

    cases = " ".join(
        f"WHEN {literal(role.opening)} THEN {literal(role.name)}"
        for role in template.roles
    )
    role_name = f"substr(opening, {len(role_opening) + 1}, length(opening) - {len(role_opening + text_opening)})"
    turn_expr = f"struct(CASE opening {cases} ELSE {unescape(role_name)} END AS role, {unescape('body')} AS text)"
    groups = ", ".join(
        f"regexp_extract_all(text, {pattern}, {group})" for group in (1, 2)
    )
    trained_segments = f"transform(filter(segments, segment -> segment.loss), segment -> {unescape('segment.text')})"
    return formatted.select(
        "*",
        *named_columns(
            turns=f"zip_with({groups}, (opening, body) -> {turn_expr})",
            trained_text=f"concat_ws('', {trained_segments})",
        ),
    )


def _state_after_role(role_expr: str, template: Template) -> str:
    """Build SQL for the state after a role's turn. Undeclared roles share one state with no valid transitions."""
    return f"if({role_expr} IN ({literals(role.name for role in template.roles)}), {role_expr}, '')"


def _run_state_machine(template: Template) -> str:
    """Build SQL that runs the state machine over a part's ``turns``, starting from its ``entry`` state."""
    cases = (
        f"WHEN {literal(role.name)} THEN run.state IN ({literals(role.follows)})"
        for role in template.roles
    )
    is_allowed = f"CASE turn.role {' '.join(cases)} ELSE false END"
    transition = (
        f"struct({_state_after_role('turn.role', template)} AS state, run.order_errors + if({is_allowed}, 0, 1) AS order_errors,"
        f" if(run.order_errors > 0 OR {is_allowed}, run.first_error, turn.number) AS first_error)"
    )
    initial_state = (
        "struct(entry AS state, 0L AS order_errors, BIGINT(NULL) AS first_error)"
    )
    return f"aggregate(turns, {initial_state}, (run, turn) -> {transition})"


def _segments(template: Template) -> str:
    def build_segment(text: str, loss: bool = False) -> str:
        return f"struct({text} AS text, {loss} AS loss)"

    def render_turn(opening: str, closing: str, trained: bool = False) -> str:
        body = build_segment(template.escaped("turn.text"), trained)
        return f"array({build_segment(opening)}, {body}, {build_segment(closing, trained and template.train_on_closing)})"

    cases = " ".join(
        f"WHEN {literal(role.name)} THEN {render_turn(literal(role.opening), literal(role.closing), role.trained)}"
        for role in template.roles
    )
    role_opening, text_opening, closing = map(literal, template.other)
    fallback = render_turn(
        f"concat({role_opening}, {template.escaped('turn.role')}, {text_opening})",
        closing,
    )
    prefix = f"if(entry = '{START}', array({build_segment(literal(template.begin))}), array())"
    return f"concat({prefix}, flatten(transform(turns, turn -> CASE turn.role {cases} ELSE {fallback} END)))"
