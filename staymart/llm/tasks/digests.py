"""Incremental checksums for conversations, which may be too long to fit in one row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa

_COUNTS = ("n_turns", "loss_chars", "formatted_chars", "order_errors")


def conversation_digests(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compute total counts and SHA-256 digests per conversation. Its parts must be contiguous and in order."""

    def compute_digest(conv_id: object, parts: Iterable[dict]) -> dict:
        totals, turns_hasher, loss_hasher = (
            dict.fromkeys(_COUNTS, 0),
            sha256(),
            sha256(),
        )
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            turns_hasher.update(part["transcript"])
            loss_hasher.update(part["trained_text"])
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hasher.hexdigest(),
            "loss_sha256": loss_hasher.hexdigest(),
            **totals,
        }

    parts = (part for batch in batches for part in batch.to_pylist())
    for digests in batched(
        (compute_digest(*group) for group in groupby(parts, itemgetter("conv_id"))),
        4096,
    ):
        yield pa.RecordBatch.from_pylist(digests, schema)
