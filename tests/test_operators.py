"""Compare the shared operators with brute-force implementations on random input."""

from __future__ import annotations

import datetime
import random
import statistics
from itertools import groupby

import pytest

from staymart.operators import nights
from staymart.operators.components import connected_components
from staymart.operators.quantiles import compute_medians, positions
from staymart.operators.skew import LookupTable
from tests.builders import JANUARY, make_df
from tests.comparing import assert_same_rows, collect_rows


def test_medians_and_ranks_are_exact(spark):
    rng = random.Random(5)
    samplers = {
        None: lambda: 7.0,
        "close": lambda: 100 + rng.random(),
        "wide": lambda: 10 ** rng.uniform(-200, 200),
    }
    groups = {
        (kind, size): [(sampler(), rng.randint(1, 3)) for _ in range(size)]
        for kind, sampler in samplers.items()
        for size in (1, 2, 3, 10, 500)
    }
    df = make_df(
        spark,
        "kind STRING, size INT, value DOUBLE, copies BIGINT",
        [key + row for key in groups for row in groups[key]],
    )
    expanded_groups = {
        key: sorted(value for value, weight in groups[key] for _ in range(weight))
        for key in groups
    }
    assert_same_rows(
        compute_medians(df, ["kind", "size"], "value", smallest="1", largest="n"),
        [
            (
                *key,
                len(values),
                statistics.fmean(values),
                statistics.median(values),
                values[0],
                values[-1],
            )
            for key, values in expanded_groups.items()
        ],
    )
    assert_same_rows(
        positions(df, ["kind", "size"], "value"),
        [
            (*key, value, values.count(value), values.index(value))
            for key, values in expanded_groups.items()
            for value in set(values)
        ],
    )


def test_consecutive_runs_span_month_and_year_boundaries(spark):
    rng = random.Random(6)
    start_date = datetime.date(2023, 11, 20)
    dates_by_listing = {
        str(fraction): [
            start_date + datetime.timedelta(offset)
            for offset in range(500)
            if rng.random() < fraction
        ]
        for fraction in (0.01, 0.5, 0.9, 0.99, 1.0)
    }
    rows = [
        ("a", JANUARY, listing_id, day)
        for listing_id in dates_by_listing
        for day in dates_by_listing[listing_id] * 2
    ]
    calendar_df = make_df(
        spark,
        "city STRING, snapshot_date DATE, listing_id STRING, calendar_date DATE",
        rows,
    )
    expected = []
    for listing_id, dates in dates_by_listing.items():
        for _, run in groupby(
            enumerate(dates), lambda item: item[1].toordinal() - item[0]
        ):
            run = [day for _, day in run]
            expected.append((listing_id, run[0], run[-1]))
    assert_same_rows(
        nights.find_consecutive_runs(
            nights.build_month_masks(calendar_df, mask="true"), ["listing_id"]
        ),
        expected,
    )


def test_finds_connected_components_spanning_multiple_partitions(
    spark, many_small_tasks
):
    chain = [(f"c{index:03}", f"c{index + 1:03}") for index in range(300)]
    star = [("s", f"s{index}") for index in range(200)]
    cycles = [
        (f"{prefix}{index}", f"{prefix}{(index + 1) % 5}")
        for prefix in "xyz"
        for index in range(5)
    ]
    edges = chain + star + cycles + star[:5]
    labels = collect_rows(
        connected_components(make_df(spark, "node STRING, other STRING", edges))
    )
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node[0] == component[0] for node, component in labels)
    assert len({component for _, component in labels}) == 5


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_broadcast_rows", [2, 3], ids=["salted", "broadcast"])
def test_lookup_join_matches_plain_join(spark, how, max_broadcast_rows):
    join_keys = ("hot", "hot", "cold", "lost", None)
    fact_df = make_df(
        spark,
        "key STRING, item INT",
        [(join_keys[item % 5], item) for item in range(500)],
    )
    lookup_df = make_df(
        spark,
        "key STRING, label STRING",
        [("hot", "h"), ("cold", "c"), ("unused", "u")],
    )
    result_df = LookupTable(lookup_df, max_broadcast_rows=max_broadcast_rows).attach(
        fact_df, ["key"], spread_by=["*"], how=how
    )
    assert_same_rows(result_df, collect_rows(fact_df.join(lookup_df, "key", how)))
