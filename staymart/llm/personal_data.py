"""Detect personal data (PII) by format, then find more by bootstrapping from the surrounding context.

Validated regex matches are the seeds, and the words around each seed are context patterns. Patterns and identifiers
form a bipartite graph whose sides are scored alternately: a pattern is trusted if the identifiers it surrounds are
mostly known and of one kind, and an unknown identifier is accepted if trusted patterns surround it. Accepted
identifiers provide evidence for more patterns in the next pass (Agichtein and Gravano, "Snowball", DL 2000).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymart.functions.expressions import (
    literal,
    literals,
    named_columns,
    over,
    bind_value,
)
from staymart.llm.frames import (
    pack_input_row,
    materialize_for_join,
    unpack_with_results,
)
from staymart.llm.text import TEXT
from staymart.operators.skew import LookupTable
from staymart.sources.storage import materialized

_DIGITS = "regexp_extract_all(value, '[0-9]', 0)"
_LUHN_TERMS = f"transform(reverse({_DIGITS}), (digit, at) -> INT(digit) * (1 + at % 2))"
_LUHN = f"aggregate({_LUHN_TERMS}, 0, (total, term) -> total + if(term > 9, term - 9, term)) % 10 = 0"

# Each kind's regex and the validation a matched ``value`` must pass. The possessive quantifiers and lookbehinds do not
# affect the matches; they keep matching linear and avoid stack overflows on very long runs of letters or digits.
SEED_FORMATS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS INT) <= 255, false))",
    ),
    "card": (r"[0-9](?:[\x20-]?[0-9]){13,}+", f"size({_DIGITS}) <= 19 AND {_LUHN}"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", f"size({_DIGITS}) BETWEEN 10 AND 15"),
}

LEARNED_KIND = "identifier"

# Candidate identifiers: a number written in digit groups, or a token containing a digit or an at sign.
_CANDIDATE_FORMAT = (
    r"(?<![\p{L}\p{N}@._%+/-])(?:[+(]?[0-9]{1,5}+(?:[\x20().-]{1,2}+[0-9]{2,}+){2,}+"
    r"|(?=[A-Za-z._%+/-]*+[0-9@])[+@]?[A-Za-z0-9]++(?:[@._%+/-]++[A-Za-z0-9]++)*+)",
    "length(value) >= 6",
)

_FORMATS = {**SEED_FORMATS, LEARNED_KIND: _CANDIDATE_FORMAT}
_KEY = "struct(doc_id, xxhash64(text) AS content)"
_CONTEXT_CHARS = 48
_SPAN = (
    "STRUCT<kind STRING, start BIGINT, end BIGINT, resembles STRING, confidence DOUBLE>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for pattern bootstrapping.

    A pattern needs ``min_support`` distinct identifiers of one kind. Identifiers of other kinds count fully
    against it. Unknown ones are weighted by ``unknown_weight``, since they may be undiscovered true positives.
    """

    passes: int = 3
    min_confidence: float = 0.75
    min_support: int = 5
    unknown_weight: float = 0.25


def with_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add each text's PII ``spans``, sorted by start offset and then in ``SEED_FORMATS`` order.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``confidence``. Each seed
    format yields leftmost, non-overlapping matches, and those that fail validation are dropped. A learned span has
    the kind ``identifier``, records the kind it ``resembles`` and never overlaps a seed. Null or empty texts have no
    spans. Every row gets the spans of its own text, even if its id is null or duplicated. Repeated occurrences of an
    identifier in the same context count as evidence only once. Texts are never truncated, empty input gives empty
    output, and ``spans`` overwrites an input column of the same name.
    """
    mentions = materialized(_extract_mentions(docs), "mentions")
    seeds = mentions.filter(f"kind != '{LEARNED_KIND}'").selectExpr(
        "*", "kind AS resembles", "1D AS confidence"
    )
    known_values = _bootstrap_identifiers(mentions, seeds, bootstrap)
    learned = known_values.attach(
        mentions.filter(f"kind = '{LEARNED_KIND}'"), ["value"], spread_by=["key"]
    )
    kind_order = f"array_position(array({literals(_FORMATS)}), kind)"
    sortable_span = f"struct(start, {kind_order}, struct(kind, start, end, resembles, confidence) AS span)"
    spans = (
        seeds.unionByName(learned)
        .groupBy("key")
        .agg(*named_columns(spans=f"sort_array(collect_list({sortable_span})).span"))
    )
    annotated = pack_input_row(docs, key=_KEY).join(
        materialize_for_join(spans, "spans", "64 + 80 * size(spans)"), "key", "left"
    )
    return unpack_with_results(
        annotated, spans=f"coalesce(spans, CAST(array() AS ARRAY<{_SPAN}>))"
    )


def redact(annotated: DataFrame) -> DataFrame:
    """Replace each span found by ``with_personal_data`` with a placeholder for its kind, such as ``[email]``.

    Overlapping spans share one placeholder, and null text stays null.
    """
    redacted_chunk = (
        "concat(substr(text, done.end + 1, span.start - done.end), '[', span.kind, ']')"
    )
    prefix = f"concat(done.head, if(span.start < done.end, '', {redacted_chunk}))"
    merge = f"struct({prefix} AS head, greatest(done.end, span.end) AS end)"
    finish = "concat(done.head, substr(text, done.end + 1))"
    text = f"aggregate(spans, struct('' AS head, 0L AS end), (done, span) -> {merge}, done -> {finish})"
    return annotated.withColumn("text", *named_columns(text=text))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed and per candidate that overlaps no seed, with its offsets and context ``patterns``."""
    matches = ", ".join(
        _find_matches(kind, pattern) for kind, (pattern, _) in _FORMATS.items()
    )
    checks = " ".join(
        f"WHEN '{kind}' THEN {check}" for kind, (_, check) in _FORMATS.items()
    )
    max_seed_end = (
        f"max(if(kind = '{LEARNED_KIND}', NULL, end)) {over(['key'], 'start')}"
    )
    next_seed_start = (
        f"min(if(kind = '{LEARNED_KIND}', NULL, start)) {over(['key'], 'start DESC')}"
    )
    return (
        docs.filter("text RLIKE '[0-9@]'")
        .select(*named_columns(key=_KEY, text=TEXT))
        .selectExpr("key", f"inline(concat({matches}))")
        .repartition("key")
        .distinct()
        .selectExpr(
            "*", f"sum(gap + length(value)) {over(['key', 'kind'], 'number')} AS end"
        )
        .filter(f"CASE kind {checks} END")
        .selectExpr("*", "end - length(value) AS start")
        .selectExpr(
            "*", f"{max_seed_end} > start OR {next_seed_start} < end AS overlaps"
        )
        .filter(f"kind != '{LEARNED_KIND}' OR overlaps IS NOT TRUE")
        .selectExpr(
            "key",
            "kind",
            "start",
            "end",
            "lower(value) AS value",
            f"{_context_patterns()} AS patterns",
        )
    )


def _find_matches(kind: str, pattern: str) -> str:
    """Build SQL for the text's matches, each with its ``gap`` from the previous match and the context on either side."""
    match = (
        f"struct('{kind}' AS kind, at AS number, value AS value, length(gaps[at]) AS gap,"
        f" right(gaps[at], {_CONTEXT_CHARS}) AS before, left(gaps[at + 1], {_CONTEXT_CHARS}) AS after)"
    )
    gaps = f"if(size(found) > 0, split(text, {literal(pattern)}), NULL)"
    match_structs = bind_value(
        gaps, "gaps", f"transform(found, (value, at) -> {match})"
    )
    return bind_value(
        f"regexp_extract_all(text, {literal(pattern)}, 0)", "found", match_structs
    )


def _context_patterns() -> str:
    """Build SQL for a mention's context patterns, with ``_`` in place of the mention.

    The patterns are the previous word, the previous two words, one word on each side, and the next two words.
    """
    word_regex = literal(r"\p{L}+")
    templates = (
        "get(back, 0), ' _'",
        "get(back, 1), ' ', get(back, 0), ' _'",
        "get(back, 0), ' _ ', get(ahead, 0)",
        "'_ ', get(ahead, 0), ' ', get(ahead, 1)",
    )
    patterns = f"array_compact(array({', '.join(f'concat({template})' for template in templates)}))"
    with_right_context = bind_value(
        f"regexp_extract_all(lower(after), {word_regex}, 0)", "ahead", patterns
    )
    return bind_value(
        f"reverse(regexp_extract_all(lower(before), {word_regex}, 0))",
        "back",
        with_right_context,
    )


def _bootstrap_identifiers(
    mentions: DataFrame, seeds: DataFrame, bootstrap: BootstrapConfig
) -> LookupTable:
    """Return a lookup of every seed and accepted ``value``, with the kind it ``resembles`` and its ``confidence``."""
    edges = materialized(
        mentions.selectExpr("value", "explode(patterns) AS pattern").distinct(),
        "pattern-graph",
    )
    known_values = LookupTable(
        seeds.groupBy("value").agg(
            *named_columns(resembles="min(kind)", confidence="1D")
        )
    )
    for _ in range(bootstrap.passes):
        scored_edges = known_values.attach(
            edges, ["value"], spread_by=["pattern"], how="left"
        )
        trusted_patterns = LookupTable(_trusted_patterns(scored_edges, bootstrap))
        unknown = scored_edges.filter("confidence IS NULL").select("value", "pattern")
        pattern_matches = trusted_patterns.attach(
            unknown, ["pattern"], spread_by=["value"]
        )
        accepted = materialized(_score_values(pattern_matches), "identifiers")
        if accepted.isEmpty():
            break
        known_values = LookupTable(known_values.table.unionByName(accepted))
    return known_values


def _trusted_patterns(scored_edges: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    # Decimal sums are order-independent, which keeps the threshold check deterministic across runs.
    weight = (
        f"sum(CAST(coalesce(confidence, {bootstrap.unknown_weight}) AS DECIMAL(12, 6)))"
    )
    by_kind = scored_edges.groupBy("pattern", "resembles").agg(
        *named_columns(weight=weight, support="count(confidence)")
    )
    best = "max(if(support > 0, struct(weight, support, resembles), NULL))"
    return (
        by_kind.groupBy("pattern")
        .agg(*named_columns(best=best, total="sum(weight)"))
        .filter(f"best.support >= {bootstrap.min_support}")
        .selectExpr(
            "pattern",
            "best.resembles",
            "DOUBLE(best.weight) / DOUBLE(total + 1) AS confidence",
        )
        .filter(f"confidence >= {bootstrap.min_confidence}")
    )


def _score_values(pattern_matches: DataFrame) -> DataFrame:
    """Return each value's most likely kind, combining the confidences of its matching patterns with a noisy-OR."""
    confidence = "round(1 - exp(sum(ln(1 - confidence))), 6)"
    by_kind = pattern_matches.groupBy("value", "resembles").agg(
        *named_columns(confidence=confidence)
    )
    best = by_kind.groupBy("value").agg(
        *named_columns(best="max(struct(confidence, resembles))")
    )
    return best.selectExpr("value", "best.resembles", "best.confidence")
