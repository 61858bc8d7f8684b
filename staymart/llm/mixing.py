"""Mix sources to target weights using systematic sampling.

Within a source, a cumulative sum of expected copies, shifted by one random offset, gives each document an interval.
A document is sampled once per integer boundary its interval crosses, which rounds its expected copies up or down.
Documents are sorted by size, so a source's word count misses its target by at most the size of its longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from staymart.functions.expressions import literal, named_columns, over
from staymart.llm.frames import (
    pack_input_row,
    materialize_for_join,
    unpack_with_results,
)
from staymart.llm.text import WORDS
from staymart.operators.skew import LookupTable
from staymart.sources.storage import materialized

# Expected copies are summed as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 24

# A struct join key is null-safe: it matches even when a field is null.
_KEY = "struct(doc_id, source, xxhash64(text) AS content)"


@dataclass(frozen=True)
class MixConfig:
    """Settings that determine each source's target word count.

    ``weights`` maps sources to weights; omitted sources contribute nothing. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. The total budget is ``budget`` times the corpus word count. Each
    source is capped at ``max_copies`` times its own word count, and any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_copies) < 0:
            raise ValueError(
                "A recipe needs at least one weight, and no negative number"
            )


def with_mix_copies(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and the ``copies`` to sample.

    A null source is treated as its own source. Null or empty texts have size 0, and a source without words contributes
    nothing. Rows with the same id, source and text, including null ids, all count towards their source's size and get
    the same number of copies. Sampling is deterministic given the rows and the seed; ties in size are broken by id.
    Texts are never truncated, empty input gives empty output, and result columns overwrite same-named input columns.
    """
    word_counts = docs.select(
        *named_columns(key=_KEY, pool="struct(source)", size=f"BIGINT(size({WORDS}))")
    )
    sizes = materialized(
        word_counts.groupBy("key", "pool", "size").count(), "mix-sizes"
    )
    targets = LookupTable(_compute_source_targets(sizes, recipe))
    cumulative = _with_prefix_sums(targets.attach(sizes, ["pool"], spread_by=["key"]))
    start = f"(before + pmod(xxhash64({recipe.seed}, pool), {_FIXED_POINT_SCALE}))"
    n_copies = f"INT(({start} + expected) div {_FIXED_POINT_SCALE} - {start} div {_FIXED_POINT_SCALE})"
    copy_counts = cumulative.selectExpr(
        "key", "size", "source_size", "target", f"{n_copies} AS copies"
    )
    joined = pack_input_row(docs, key=_KEY).join(
        materialize_for_join(
            copy_counts, "mix-draws", "96 + coalesce(octet_length(key.source), 0)"
        ),
        "key",
    )
    return unpack_with_results(
        joined, size="size", source_size="source_size", target="target", copies="copies"
    )


def mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by ``with_mix_copies``."""
    sampled = with_mix_copies(
        pack_input_row(docs, doc_id="doc_id", source="source", text="text"), recipe
    )
    return unpack_with_results(
        sampled.selectExpr("carried", "explode(array_repeat(0, copies)) AS copy")
    )


def _compute_source_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return one row per source, with its target and the ``expected`` copies per document.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming all earlier sources are capped
    gives each source a candidate level of words per unit weight. No candidate exceeds the true level, and one
    equals it. The windows run over all sources in a single task.
    """
    window_prefix = "ORDER BY try_divide(most, weight), pool ROWS BETWEEN"
    allocated = f"coalesce(sum(most) OVER ({window_prefix} UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    remaining_weight = f"sum(weight) OVER () - sum(weight) OVER ({window_prefix} UNBOUNDED PRECEDING AND CURRENT ROW) + weight"
    level = f"try_divide({recipe.budget}D * sum(source_size) OVER () - {allocated}, {remaining_weight})"
    return (
        sizes.groupBy("pool")
        .agg(*named_columns(source_size="sum(size * count)"))
        .selectExpr("*", f"DOUBLE({_weight(recipe.weights)}) AS weight")
        .selectExpr(
            "*", f"if(weight > 0, {recipe.max_copies} * source_size, 0) AS most"
        )
        .selectExpr("*", f"{level} AS level")
        .selectExpr(
            "pool",
            "source_size",
            "least(DOUBLE(most), weight * max(level) OVER ()) AS target",
        )
        .selectExpr(
            "*",
            f"coalesce(BIGINT(round(try_divide(target, source_size) * {_FIXED_POINT_SCALE})), 0) AS expected",
        )
    )


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> str:
    if not isinstance(weights, Mapping):
        source_index = "row_number() OVER (ORDER BY pool.source NULLS LAST) - 1"
        return (
            f"array({', '.join(map(str, weights))})[({source_index}) % {len(weights)}]"
        )
    cases = (
        f"WHEN pool.source <=> {'NULL' if source is None else literal(source)} THEN {weight}"
        for source, weight in weights.items()
    )
    return f"CASE {' '.join(cases)} ELSE 0 END"


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``expected`` copies within each source.

    Range partitioning spreads a large source across many tasks. The partitions are materialized because their
    boundaries can change on recomputation; the sums themselves do not depend on the boundaries.
    """
    partitioned = df.repartitionByRange("pool", "size", "key")
    partitioned = materialized(
        partitioned.selectExpr(
            "*", "struct(pool, spark_partition_id() AS part) AS stretch"
        ),
        "mix-order",
    )
    offsets = (
        partitioned.groupBy("stretch")
        .agg(*named_columns(total="sum(expected)"))
        .selectExpr(
            "stretch",
            f"sum(total) {over(['stretch.pool'], 'stretch.part')} - total AS earlier",
        )
    )
    prefix_sum = f"earlier + sum(expected) {over(['stretch'], 'size, key')} - expected"
    return partitioned.join(offsets, "stretch").selectExpr(
        "*", f"{prefix_sum} AS before"
    )
