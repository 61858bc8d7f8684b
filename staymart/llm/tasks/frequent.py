"""A Misra-Gries heavy-hitters summary of the digests in one partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def summarise(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` digests with their ``votes``, which undercount by at most ``rows / (counters + 1)``.

    Each batch is merged in one step, then all counts are decremented by the ``counters + 1``-th largest (Agarwal
    et al., "Mergeable summaries", PODS 2012).
    """
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "votes": pa.array([], pa.int64())}
    )
    for batch in batches:
        batch_votes = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        merged = (
            pa.concat_tables([summary, batch_votes])
            .group_by("digest", use_threads=False)
            .aggregate([("votes", "sum")])
        )
        votes = merged["votes_sum"].to_numpy()
        if len(votes) > counters:
            votes = votes - np.partition(votes, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], votes], schema=summary.schema).filter(
            votes > 0
        )
    yield from summary.to_batches()
