"""Exact deduplication that handles heavy hitters separately to avoid skew.

A Misra-Gries pass finds every digest that accounts for more than ``1 / (max_heavy + 1)`` of all rows. These are
counted exactly and their winners are broadcast, so their duplicates are resolved map-side. Only the remaining
rows are shuffled by digest, and none of their groups can exceed that fraction.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from staymart.functions.expressions import named_columns, over
from staymart.llm.frames import pack_input_row, unpack_with_results
from staymart.llm.tasks.frequent import summarise
from staymart.llm.text import SPACES, TEXT
from staymart.sources.storage import materialized

MAX_HEAVY_HITTERS = 4096

# ``digest`` is the deduplication key and ``claim`` the sort key. The row with the smallest ``claim`` is kept.
DEDUP_COLUMNS = {
    "digest": f"unhex(sha2(regexp_replace({TEXT}, {SPACES}, ''), 256))",
    "claim": f"struct(-length({TEXT}) AS shortness, doc_id IS NULL AS unnamed, doc_id)",
}


def copy_groups(docs: DataFrame, *, max_heavy: int = MAX_HEAVY_HITTERS) -> DataFrame:
    """Group exact duplicates, replacing ``text`` with ``keep_id``, ``group_size``, ``text_sha256`` and a ``kept`` flag.

    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group. The longest
    original text is kept, with ties broken by smallest id (nulls last). Exactly one row per group is
    kept, even if that row is duplicated. Text is hashed without truncation, empty input produces empty output, and
    result columns replace input columns of the same name.
    """
    hashed_docs = materialized(
        pack_input_row(docs, **DEDUP_COLUMNS).withColumn(
            "carried", col("carried").dropFields("text")
        ),
        "claims",
    )
    flagged = _flag_heavy_hitter_duplicates(
        hashed_docs, find_heavy_hitters(hashed_docs, max_heavy)
    )
    digest_window = over(
        ["digest"], "claim", "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    known_duplicates = flagged.filter("settled").selectExpr(
        "carried", "digest", "winner", "copies", "false AS kept"
    )
    candidates = flagged.filter("NOT settled").selectExpr(
        "carried",
        "digest",
        f"min(claim) {digest_window} AS winner",
        f"coalesce(copies, count(*) {digest_window}) AS copies",
        f"row_number() {over(['digest'], 'claim')} = 1 AS kept",
    )
    return unpack_with_results(
        known_duplicates.unionByName(candidates),
        keep_id="winner.doc_id",
        group_size="copies",
        kept="kept",
        text_sha256="lower(hex(digest))",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, max_heavy: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return the original rows that ``copy_groups`` would mark as ``kept``."""
    heavy_hitters = find_heavy_hitters(
        materialized(docs.select(*named_columns(**DEDUP_COLUMNS)), "claims"), max_heavy
    )
    candidates = _flag_heavy_hitter_duplicates(
        pack_input_row(docs, **DEDUP_COLUMNS), heavy_hitters
    ).filter("NOT settled")
    ranked = candidates.selectExpr(
        "carried", f"row_number() {over(['digest'], 'claim')} AS place"
    )
    return unpack_with_results(ranked.filter("place = 1"))


def find_heavy_hitters(
    hashed_docs: DataFrame, max_heavy: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return up to ``max_heavy`` heavy-hitter digests, each with its exact count (``copies``) and ``winner``.

    With twice as many counters, a heavy hitter's estimated count exceeds half the threshold, which few digests can do.
    """
    threshold = hashed_docs.count() / (max_heavy + 1)
    estimate_counts = partial(summarise, counters=2 * max_heavy + 1)
    summaries = hashed_docs.select("digest").mapInArrow(
        estimate_counts, "digest BINARY, votes BIGINT"
    )
    candidates = (
        summaries.groupBy("digest")
        .agg(*named_columns(votes="sum(votes)"))
        .filter(col("votes") > threshold / 2)
    )
    candidate_groups = hashed_docs.join(
        broadcast(candidates), "digest", "semi"
    ).groupBy("digest")
    return candidate_groups.agg(
        *named_columns(copies="count(*)", winner="min(claim)")
    ).filter(col("copies") > max(threshold, 1))


def _flag_heavy_hitter_duplicates(df: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    """Add a ``settled`` flag for rows that are known duplicates of a heavy hitter's winning row."""
    df = df.join(
        broadcast(materialized(heavy_hitters, "heavy-winners")), "digest", "left"
    )
    return df.selectExpr("*", "coalesce(claim != winner, false) AS settled")
