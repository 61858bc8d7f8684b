"""Substring deduplication: remove passages that occur earlier in the corpus, using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted forward by the same offset,
less than the period, so that both fall in the set. Two identical windows therefore always contain a shorter
*anchor* that starts at a cover position in both texts, and only those anchors need to be shuffled: 4 in 13 by default
(Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking", CPM 2003). Each duplicate
anchor is then extended to its surrounding windows, and only the first occurrence of each window is kept.

Occurrences are grouped rather than compared pairwise, and a task emits each hash once per batch, so a passage
shared by a third of the corpus costs no more than any other.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, count
from math import isqrt

from pyspark.sql import DataFrame

from staymart.functions.expressions import named_columns, over
from staymart.llm.frames import (
    pack_input_row,
    materialize_for_join,
    unpack_with_results,
)
from staymart.llm.tasks import passages
from staymart.llm.text import TEXT

_ID = f"coalesce(BIGINT(doc_id), {2**63 - 1})"
_DOCUMENT_KEY = ("id", "version")
_OCCURRENCE_SCHEMA = "id BIGINT, version INT, position INT, known BIGINT"


def without_repeated_passages(
    docs: DataFrame, *, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by integer document id, then by position in the original input text. Adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (word positions, end exclusive).
    Anchors have ``window - period + 1`` words: a longer period gives fewer anchors but more chance matches.
    The result does not depend on the period. Windows are compared by a 96-bit hash, so the probability
    of any collision among a trillion distinct windows is 1 in 150,000.

    Null text becomes empty, and text shorter than the window is unchanged. Null ids sort last. Different texts with
    the same id are ordered by hash, while duplicate rows count as one document and all get the same result. Texts are
    never truncated, empty input gives empty output, and output columns overwrite input columns of the same name.
    """
    if not 1 <= period <= window:
        raise ValueError("The period must be between 1 and the window")
    # Distinguishing texts that share an id widens every shuffled row, so only do it when there are duplicate ids.
    ids_are_unique = (
        docs.groupBy(*named_columns(id=_ID)).count().filter("count > 1").isEmpty()
    )
    columns = {
        "id": _ID,
        "version": "0" if ids_are_unique else f"hash({TEXT})",
        "text": TEXT,
    }
    texts_df = docs.select(*named_columns(**columns))
    find_anchors = partial(
        passages.anchors,
        width=window - period + 1,
        period=period,
        cover=difference_cover(period),
    )
    anchors_df = texts_df.mapInArrow(
        find_anchors, f"hash0 BIGINT, {_OCCURRENCE_SCHEMA}"
    )
    shared_anchors_df = _collect_duplicate_positions(
        anchors_df, f"count(*) {over(['hash0'])} > 1", "shared-anchors"
    )

    extend_anchors = partial(passages.windows, width=window, reach=period - 1)
    windows_df = texts_df.join(shared_anchors_df, list(_DOCUMENT_KEY)).mapInArrow(
        extend_anchors, f"hash0 BIGINT, hash1 BIGINT, {_OCCURRENCE_SCHEMA}"
    )
    duplicates_df = _collect_duplicate_positions(
        windows_df,
        f"rank() {over(['hash0', 'hash1'], 'id, version, position')} > 1",
        "repeated-windows",
    )

    marked_df = pack_input_row(docs, **columns).join(
        duplicates_df, list(_DOCUMENT_KEY), "left"
    )
    marked_df = marked_df.select(
        marked_df["carried"].dropFields("text").alias("carried"), "text", "marks"
    )
    output_types = {
        "text": "STRING",
        "n_words": "BIGINT",
        "n_removed": "BIGINT",
        "removed_spans": "ARRAY<STRUCT<start BIGINT, end BIGINT>>",
    }
    schema = marked_df.select(
        "carried",
        *named_columns(
            **{
                name: f"CAST(NULL AS {data_type})"
                for name, data_type in output_types.items()
            }
        ),
    ).schema
    deduplicated_df = marked_df.mapInArrow(partial(passages.cut, width=window), schema)
    return unpack_with_results(deduplicated_df, **{name: name for name in output_types})


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues whose pairwise differences cover every residue modulo ``period``. Minimal for periods up to 21."""
    if period > 21:
        step = isqrt(period)
        return tuple(
            sorted(
                {
                    *range(step),
                    *(
                        position % period
                        for position in range(step, period + step, step)
                    ),
                }
            )
        )
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _collect_duplicate_positions(
    occurrences_df: DataFrame, duplicate_condition: str, label: str
) -> DataFrame:
    """Build per-document bitmasks of the positions that are known duplicates or match ``duplicate_condition``."""
    mask = f"known | if(known = 0 AND {duplicate_condition}, shiftleft(1L, position % 64), 0L)"
    marks_df = (
        occurrences_df.select(
            *_DOCUMENT_KEY, *named_columns(block="position div 64", mask=mask)
        )
        .filter("mask != 0")
        .groupBy(*_DOCUMENT_KEY, "block")
        .agg(*named_columns(mask="bit_or(mask)"))
        .groupBy(*_DOCUMENT_KEY)
        .agg(*named_columns(marks="collect_list(struct(block, mask))"))
    )
    return materialize_for_join(marks_df, label, "48 + 32 * size(marks)")
