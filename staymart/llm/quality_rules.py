"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

Every metric is computed from a single document, so no shuffle or Python UDF is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymart.functions.expressions import literal, literals, bind_value
from staymart.llm.frames import pack_input_row, unpack_with_results
from staymart.llm.text import TEXT, WORD, WORDS


@dataclass(frozen=True)
class Rule:
    """A quality threshold. A document passes if ``measure``, divided by the ``per`` metric if set, is within bounds."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def broken(self, metrics_col: str) -> str:
        """Return a SQL predicate that is true when the ``metrics_col`` struct violates the rule.

        Bounds are compared as decimals, so values exactly on a threshold are handled correctly.
        """
        divisor = f"{metrics_col}.{self.per}" if self.per else "1"
        bounds = [
            (op, bound)
            for op, bound in (("<", self.at_least), (">", self.at_most))
            if bound is not None
        ]
        conditions = (
            f"{metrics_col}.{self.measure} {op} {bound}BD * {divisor}"
            for op, bound in bounds
        )
        return " OR ".join(conditions) or "false"


RULES = (
    Rule("length", "n_words", at_least=20),
    Rule("word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.3),
    Rule("stutter", "n_stutter_words", per="n_words", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("cut_off_lines", "n_cut_off_lines", per="n_lines", at_most=0.3),
    Rule("shouted_lines", "shouted_line_chars", per="line_chars", at_most=0.5),
)

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

REPEAT_WINDOW = 8

_SYMBOL = literal(r"[#*$%&|<>]")
_BULLET = literal(r"\A\s*+[-*•‣◦]\s")


def with_quality_verdict(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Add each document's quality metrics, its ``failed_rules``, and a ``kept`` flag that is true if none failed.

    ``n_repeat_words`` counts the words covered by 8-grams that occur more than once in the text. Lines without
    a word are ignored. ``n_stop_words`` is null unless a ``lang`` column holds a language in ``stop_words``, and a
    null metric never fails a rule. For null or empty text all other metrics are zero, so it fails the length rule.
    Texts are never truncated, and each row is evaluated independently, regardless of its id or any duplicates.
    Empty input gives empty output, and output columns overwrite input columns of the same name.
    """
    rule_checks = ", ".join(
        f"if({rule.broken('measures')}, {literal(rule.name)}, NULL)" for rule in rules
    )
    failed_rules = f"array_compact(CAST(array({rule_checks}) AS ARRAY<STRING>))"
    metrics = _measures(stop_words, "lang" if "lang" in docs.columns else "NULL")
    metrics_struct = f"struct({', '.join(f'BIGINT({expr}) AS {name}' for name, expr in metrics.items())})"
    lines = f"filter(split({TEXT}, '\\n'), line -> line RLIKE {WORD})"
    metrics_expr = bind_value(
        WORDS, "words", bind_value(lines, "lines", metrics_struct)
    )
    verdict = bind_value(
        metrics_expr,
        "measures",
        f"struct(measures AS measures, {failed_rules} AS failed)",
    )
    return unpack_with_results(
        pack_input_row(docs, verdict=verdict),
        **{name: f"verdict.measures.{name}" for name in metrics},
        failed_rules="verdict.failed",
        kept="size(verdict.failed) = 0",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, Sequence[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    input_cols = {name: name for name in ("text", "lang") if name in docs.columns}
    return unpack_with_results(
        with_quality_verdict(
            pack_input_row(docs, **input_cols), rules, stop_words
        ).filter("kept")
    )


def _measures(
    stop_words: Mapping[str, Sequence[str]], lang_expr: str
) -> dict[str, str]:
    """Map each metric name to a SQL expression over a text's ``words`` and ``lines``."""
    # Match against the stop words of all languages, so that a document with a wrong language tag is not dropped.
    case_variants = {
        form
        for words in stop_words.values()
        for word in words
        for form in (word, word.capitalize())
    }
    stop_word_count = (
        f"size(filter(words, word -> word IN ({literals(sorted(case_variants))})))"
    )
    uppercase_lines = (
        "filter(lines, line -> line = upper(line) AND line != lower(line))"
    )
    return {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count({TEXT}, {_SYMBOL})",
        "n_stop_words": (
            f"if({lang_expr} IN ({literals(stop_words)}), {stop_word_count}, NULL)"
            if case_variants
            else "NULL"
        ),
        "n_repeat_words": f"if(size(words) > {REPEAT_WINDOW} AND {_may_repeat()}, {_repeated_words()}, 0)",
        "n_stutter_words": "size(filter(words, (word, at) -> word = get(words, at - 1)))",
        "n_lines": "size(lines)",
        "line_chars": "length(concat_ws('', lines))",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {_BULLET}))",
        "n_cut_off_lines": "size(filter(lines, line -> endswith(line, '...') OR endswith(line, '…')))",
        "shouted_line_chars": f"length(concat_ws('', {uppercase_lines}))",
    }


def _may_repeat() -> str:
    """Return a SQL predicate for duplicate n-gram hashes, a cheap check that lets most texts skip the exact count."""
    hashes = "zip_with(words, slice(words, 2, size(words)), (one, other) -> xxhash64(one, other))"
    width = 2
    while 2 * width <= REPEAT_WINDOW:
        ngram_count = f"size(words) - {2 * width - 1}"
        halves = f"slice(hashes, 1, {ngram_count}), slice(hashes, {width + 1}, {ngram_count})"
        hashes = bind_value(
            hashes,
            "hashes",
            f"zip_with({halves}, (one, other) -> one ^ shiftleft(other, {width}))",
        )
        width *= 2
    return bind_value(hashes, "hashes", "size(array_distinct(hashes)) < size(hashes)")


def _repeated_words() -> str:
    """Return a SQL expression that sorts the n-grams to find duplicates and counts the words they cover."""
    phrase = f"concat_ws(' ', {', '.join(f'words[start + {offset}]' for offset in range(REPEAT_WINDOW))})"
    starts = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    windows = f"sort_array(transform({starts}, start -> struct({phrase} AS phrase, start AS start)))"
    duplicates = "filter(windows, (one, at) -> one.phrase IN (get(windows, at - 1).phrase, get(windows, at + 1).phrase))"
    covered_counts = f"transform(starts, (start, at) -> least(start - get(starts, at - 1), {REPEAT_WINDOW}))"
    return bind_value(
        bind_value(windows, "windows", f"sort_array({duplicates}.start)"),
        "starts",
        f"aggregate({covered_counts}, 0, (total, more) -> total + more)",
    )
