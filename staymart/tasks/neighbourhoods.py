"""Radius search that counts and ranks the offers near each site in one spatial tile."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Number of consecutive ranks, starting at half the count, needed to compute any leave-one-out median.
MIDDLE_RANKS = 3

# Maximum number of site-offer pairs to compare by brute force before splitting the sites.
_MAX_DIRECT_COMPARISONS = 1 << 17

# Tolerance in metres, so rounding errors never prune or bulk-count an offer on the search boundary.
_DISTANCE_TOLERANCE = 1e-6


def find_middle_prices(sites: pa.Table, offers: pa.Table, reach: float) -> pa.Table:
    """Count the offers within radius ``reach`` of each site and find the prices at the middle ranks.

    A site's ``cheaper`` and ``dearer`` columns count its offers in other tiles. The price is null for a
    middle rank that falls among those offers.

    Sites are bisected recursively. Offers out of range of every site in a half are pruned, and those in
    range of every site are counted in bulk unless they are median candidates. For a dense tile this is
    much cheaper than comparing every site with every offer.
    """
    offers = offers.sort_by("price")
    site_points, offer_points = (
        np.array([table[axis] for axis in "xyz"]) for table in (sites, offers)
    )
    prices = offers["price"].to_numpy()
    weights = offers["copies"].to_numpy()
    cheaper_counts = sites["cheaper"].to_numpy().copy()
    total_counts = cheaper_counts + sites["dearer"].to_numpy()
    middle_prices = np.full((MIDDLE_RANKS, len(sites)), np.nan)

    stack = [(np.arange(len(sites)), np.arange(len(offers)))]
    while stack:
        site_indices, offer_indices = stack.pop()
        if not len(site_indices) or not len(offer_indices):
            continue
        centroid = site_points[:, site_indices].mean(axis=1, keepdims=True)
        site_offsets = site_points[:, site_indices] - centroid
        offer_offsets = offer_points.take(offer_indices, axis=1) - centroid
        if (
            len(site_indices) == 1
            or len(site_indices) * len(offer_indices) <= _MAX_DIRECT_COMPARISONS
        ):
            counts, cumulative_counts = _compute_cumulative_counts(
                site_offsets, offer_offsets, weights[offer_indices], reach
            )
            total_counts[site_indices] += counts
            ranks = (
                total_counts[site_indices] // 2
                + np.arange(MIDDLE_RANKS)[:, None]
                - cheaper_counts[site_indices]
            )
            middle_indices = offer_indices[
                cumulative_counts.searchsorted(counts.cumsum() - counts + ranks)
                % len(offer_indices)
            ]
            middle_prices[:, site_indices] = np.where(
                (ranks >= 1) & (ranks <= counts), prices[middle_indices], np.nan
            )
            continue
        bounding_radius = (
            np.sqrt(_squared_norms(site_offsets).max()) + _DISTANCE_TOLERANCE
        )
        distances = np.sqrt(_squared_norms(offer_offsets))
        max_weights = weights[offer_indices] * (distances <= reach + bounding_radius)
        min_weights = max_weights * (distances <= reach - bounding_radius)
        start, stop = _find_median_candidate_range(
            max_weights,
            min_weights,
            cheaper_counts[site_indices],
            total_counts[site_indices],
        )
        cheaper_counts[site_indices] += min_weights[:start].sum()
        min_weights[start:stop] = 0
        total_counts[site_indices] += min_weights.sum()
        remaining_offers = offer_indices[max_weights > min_weights]
        sites_by_widest_axis = site_indices[
            site_offsets[np.ptp(site_offsets, axis=1).argmax()].argsort()
        ]
        stack += [
            (half, remaining_offers) for half in np.array_split(sites_by_widest_axis, 2)
        ]

    price_columns = {
        f"middle_{rank_offset}": pa.array(values, from_pandas=True)
        for rank_offset, values in enumerate(middle_prices)
    }
    return pa.table(
        {
            **{name: sites[name] for name in sites.column_names},
            "found": total_counts,
            **price_columns,
        }
    )


def _find_median_candidate_range(
    max_weights, min_weights, cheaper_counts, total_counts
) -> tuple[int, int]:
    """Return the index range of the offers that could fall at a middle rank for any of the sites."""
    lowest_rank = ((total_counts + min_weights.sum()) // 2 - cheaper_counts).min()
    highest_rank = (
        ((total_counts + max_weights.sum()) // 2 - cheaper_counts).max()
        + MIDDLE_RANKS
        - 1
    )
    return (
        max_weights.cumsum().searchsorted(lowest_rank),
        min_weights.cumsum().searchsorted(highest_rank) + 1,
    )


def _compute_cumulative_counts(site_points, offer_points, weights, reach):
    """Return each site's weighted count of offers within ``reach``, and the cumulative sum over all site-offer pairs."""
    in_range = (
        site_points.T @ offer_points - _squared_norms(offer_points) / 2
        >= (_squared_norms(site_points)[:, None] - reach**2) / 2
    )
    cumulative_counts = (in_range * weights).cumsum()
    return (
        np.diff(cumulative_counts[len(weights) - 1 :: len(weights)], prepend=0),
        cumulative_counts,
    )


def _squared_norms(points):
    return np.einsum("ij,ij->j", points, points)
