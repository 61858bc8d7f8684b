"""Range-partition records into shards of nearly equal byte size.

Keys are sampled with probability proportional to their size, and quantiles of the sample become splitters. The
ranges between splitters are then measured exactly, and oversized ones are sampled and split in the same way.
Finally, consecutive ranges are packed into shards. Only the samples and one row per range are collected to the
driver, and both are bounded by the requested number of ranges.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, array_contains, col, expr, get, lit, when

from staymart.functions.expressions import named_columns, over
from staymart.llm.frames import pack_input_row, constant, unpack_with_results
from staymart.llm.text import TEXT
from staymart.sources.storage import materialized

# A record is stored as an 8-byte id followed by its text.
RECORD_BYTES = f"octet_length({TEXT}) + 8L"

_SAMPLES_PER_RANGE = 16


def with_shards(
    records: DataFrame,
    shards: int,
    *,
    key: str = f"xxhash64({TEXT})",
    size: str = RECORD_BYTES,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Add each record's ``size``, ``shard`` and ``slot`` within the shard. Both indices are contiguous from 0.

    ``key`` is an integer or string expression. The default, a hash of the text, gives a pseudorandom order. Records
    with the same key stay together unless that key alone exceeds the range size limit; they are then split by
    ``doc_id``. A range holds at most ``1 / ranges_per_shard`` of a shard, or else one record and its duplicates,
    which roughly bounds a shard's deviation from the mean size. Each range is sorted by a single task, so increase
    ``ranges_per_shard`` when there are only a few very large shards.

    Null keys and ids sort first, a null size counts as 0, and duplicate rows get adjacent slots. Trailing shards
    stay empty if there are too few records, and a record is never split, however large. Output columns overwrite
    input columns of the same name.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range for each")
    sort_key = f"struct({key} AS key, false AS beyond, doc_id)"
    packed_df = pack_input_row(
        records, place=sort_key, size=f"coalesce(BIGINT({size}), 0)"
    )
    key_stats_df = materialized(
        packed_df.groupBy("place").agg(
            *named_columns(size="sum(size)", records="count(*)")
        ),
        "shard-keys",
    )
    splitters, ranges = _find_balanced_splitters(
        key_stats_df, shards * ranges_per_shard
    )
    assignments = constant(
        _assign_ranges_to_shards(ranges, len(splitters.places) + 1, shards),
        "ARRAY<STRUCT<shard INT, first_slot BIGINT>>",
    )
    ranged = packed_df.withColumn("index", splitters.range_index()).withColumn(
        "home", assignments[col("index")]
    )
    slot = f"home.first_slot + row_number() {over(['index'], 'place, size')} - 1"
    return unpack_with_results(ranged, size="size", shard="home.shard", slot=slot)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write the output of ``with_shards`` to new ``shard=N`` partitions, whose file names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


@dataclass(frozen=True)
class _Splitters:
    """Range boundaries in ascending key order, as JSON. Range ``i`` starts at boundary ``i - 1``.

    A boundary is a record's full sort key, a key alone (which sorts before that key's records), or a key with
    ``beyond`` set (which sorts after them).
    """

    places: list[str]
    data_type: str

    def range_index(self) -> Column:
        """Return the number of splitters at or before a row's ``place``, using binary search."""
        boundaries = constant(
            [json.loads(boundary) for boundary in self.places],
            f"ARRAY<{self.data_type}>",
        )
        steps = lit([1 << bit for bit in range(len(self.places).bit_length(), -1, -1)])

        def advance_index(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= col("place"), index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance_index)

    def with_cuts(self, cuts: dict[int, list[str]]) -> _Splitters:
        """Return a copy merged with ``cuts``, which maps a range index to its new splitters in ascending order."""
        merged = []
        for index in range(len(self.places) + 1):
            merged += cuts.get(index, []) + self.places[index : index + 1]
        return _Splitters(list(dict.fromkeys(merged)), self.data_type)


def _find_balanced_splitters(
    key_stats_df: DataFrame, target_range_count: int
) -> tuple[_Splitters, list[Row]]:
    """Refine the splitters until no splittable range is oversized. Return them with stats for each non-empty range."""
    splitters = _Splitters([], key_stats_df.schema["place"].dataType.simpleString())
    while True:
        ranged = key_stats_df.withColumn("index", splitters.range_index())
        ranges = _measured(ranged)
        limit = sum(stats.size for stats in ranges) / target_range_count
        oversized = {
            stats.number: stats
            for stats in ranges
            if stats.size > limit and stats.divisible
        }
        refined = splitters.with_cuts(
            _quantile_splitters(ranged, oversized, limit) if oversized else {}
        )
        if refined == splitters:
            return splitters, ranges
        splitters = refined


def _measured(ranged: DataFrame) -> list[Row]:
    aggregations = named_columns(
        size="sum(size)", records="sum(records)", low="min(place)", high="max(place)"
    )
    range_stats_df = (
        ranged.groupBy("index")
        .agg(*aggregations)
        .selectExpr(
            "index AS number",
            "size",
            "records",
            "low != high AS divisible",
            "low.key <=> high.key AS one_key",
            "to_json(struct(low.key)) AS first_key",
            "if(low.key <=> high.key, NULL, to_json(struct(low.key, true AS beyond))) AS first_cut",
            "if(low.key <=> high.key, to_json(high), to_json(struct(high.key))) AS last_cut",
        )
    )
    return sorted(range_stats_df.collect(), key=attrgetter("number"))


def _quantile_splitters(
    ranged: DataFrame, oversized: dict[int, Row], limit: float
) -> dict[int, list[str]]:
    """Return splitters that divide each oversized range into subranges of about half the ``limit``."""
    bytes_per_sample = limit / _SAMPLES_PER_RANGE
    uniform_draw = f"pmod(xxhash64(place, index), {1 << 52}) / {1 << 52}"
    is_oversized = array_contains(constant(list(oversized), "ARRAY<INT>"), col("index"))
    sample_df = (
        ranged.filter(
            expr(f"{uniform_draw} * {bytes_per_sample}D < size") & is_oversized
        )
        .orderBy("place")
        .selectExpr(
            "index AS number",
            "size",
            "to_json(place) AS at_record",
            "to_json(struct(place.key)) AS at_key",
        )
    )
    # Also split off both ends, so that a range shrinks even with an unrepresentative sample and a hot key is isolated.
    cuts = {
        range_index: list(filter(None, (stats.first_cut, stats.last_cut)))
        for range_index, stats in oversized.items()
    }
    for range_index, samples in groupby(sample_df.collect(), attrgetter("number")):
        range_stats = oversized[range_index]
        subrange_bytes = 0.0
        for sample in samples:
            splitter = sample.at_record if range_stats.one_key else sample.at_key
            weight = max(sample.size, bytes_per_sample)
            if (
                subrange_bytes
                and subrange_bytes + weight > limit / 2
                and splitter != range_stats.first_key
            ):
                cuts[range_index].insert(-1, splitter)
                subrange_bytes = 0.0
            subrange_bytes += weight
    return cuts


def _assign_ranges_to_shards(
    ranges: list[Row], range_count: int, shards: int
) -> list[dict | None]:
    """Return each range's shard and first slot. Each shard ends closest to an even share of the remaining bytes."""
    assignments: list[dict | None] = [None] * range_count
    remaining_bytes = sum(stats.size for stats in ranges)
    shard = shard_bytes = slot = 0
    for stats in ranges:
        if (
            slot
            and shard < shards - 1
            and shard_bytes + stats.size / 2 > remaining_bytes / (shards - shard)
        ):
            shard = shard + 1
            remaining_bytes = remaining_bytes - shard_bytes
            shard_bytes = 0
            slot = 0
        assignments[stats.number] = {"shard": shard, "first_slot": slot}
        shard_bytes = shard_bytes + stats.size
        slot = slot + stats.records
    return assignments
