"""Least-squares estimation of one city's month effects from its normal equations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def month_effects(cells: pa.Table) -> pa.Table:
    """Solve for each month's effect relative to the earliest month; null for months not connected to it.

    ``cells`` holds the matrix as ``(month, other_month, weight)`` and, on the diagonal, the right-hand
    side ``deviation``. Its size depends on the number of months, not on the number of listings.
    """
    month = cells["month"].to_numpy()
    other_month = cells["other_month"].to_numpy()
    diagonal = cells.filter(month == other_month).sort_by("month")
    months = diagonal["month"].to_numpy()
    matrix = np.zeros((len(months), len(months)))
    matrix[months.searchsorted(month), months.searchsorted(other_month)] = cells[
        "weight"
    ].to_numpy()

    connected = frontier = np.arange(len(months)) == 0
    while frontier.any():
        frontier = matrix[frontier].any(axis=0) & ~connected
        connected = connected | frontier

    free_indices = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(months))
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)],
        diagonal["deviation"].to_numpy()[free_indices],
    )
    return diagonal.select(["city", "month", "listings"]).append_column(
        "effect", pa.array(effects, mask=~connected)
    )
