"""Compute partition-based signatures and exact overlaps of shingle sets for a set similarity join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymart.llm.tasks.words import (
    Words,
    chained,
    to_list_array,
    factorize,
    counts_to_offsets,
    mix64,
    split_batches,
    expand_group_indices,
)
from staymart.tasks.graphs import label_components

_COLUMN_BATCH_SIZE = 4096

# Unrelated sets match on segments that are empty or contain only boilerplate. Add spare segments to outnumber those.
_DIFFERENCES_PER_SPARE = 5
_MIN_SPARES = 4


class Similarity(NamedTuple):
    """Near-duplicate criteria: the shingle size in ``words`` and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def band_starts(self) -> np.ndarray:
        """Return each band's minimum set size. Bands are wide enough that similar sets are at most one band apart."""
        starts = [1]
        while starts[-1] < 1 << 32:
            starts.append(-(-starts[-1] * 100 // min(self.percent, 66)))
        return np.array(starts)


class _Placements:
    """Shingle sets segmented for their own (``home``) size band, and for the band below if they could match there."""

    def __init__(self, texts: pa.Array, similarity: Similarity) -> None:
        shingles, self.set_sizes = _hashed_sets(texts, similarity.words)
        percent = similarity.percent
        band_starts = similarity.band_starts()
        home_band, lowest_band = (
            np.searchsorted(band_starts, size, "right") - 1
            for size in (self.set_sizes, -(-self.set_sizes * percent // 100))
        )
        self.per_text = np.where(self.set_sizes > 0, home_band - lowest_band + 1, 0)
        self.owners, band_offset = expand_group_indices(self.per_text)
        self.bands = home_band[self.owners] - band_offset
        self.home = band_offset == 0

        sizes = self.set_sizes[self.owners]
        band_max_size = band_starts[self.bands + 1] - 1
        max_candidate_size = np.minimum(sizes, band_max_size)
        max_differences = band_max_size * (100 - percent) // percent
        self.segments = (
            max_differences
            + 1
            + max_differences // _DIFFERENCES_PER_SPARE
            + np.minimum(max_differences, _MIN_SPARES)
        )
        # Similar sets share at least ``equal`` segments, and a set differs from a smaller match in under ``probes`` shingles.
        self.probes = (sizes + max_candidate_size) * (100 - percent) // (
            100 + percent
        ) + 1
        self.equal = self.segments - np.where(
            self.home, sizes * (100 - percent) // percent, self.probes - 1
        )

        placement, position = expand_group_indices(sizes)
        self.shingles = shingles[
            counts_to_offsets(self.set_sizes)[self.owners][placement] + position
        ]
        segment = (self.shingles >> np.uint64(33)).view(np.int64) * self.segments[
            placement
        ] >> 31
        self.slots = counts_to_offsets(self.segments)[placement] + segment
        self.slot_placements, self.slot_segments = expand_group_indices(self.segments)
        self.signatures = mix64(
            (self.bands[self.slot_placements] << 32 | self.slot_segments).view(
                np.uint64
            )
        )
        np.add.at(self.signatures, self.slots, self.shingles)


def segment_signatures(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with its shingle count and its ``placements``, which hold one signature per segment."""
    for batch in split_batches(batches):
        segmented = _Placements(batch["text"], similarity)
        fields = [
            segmented.home,
            segmented.equal,
            to_list_array(segmented.segments, segmented.signatures.view(np.int64)),
        ]
        placements = to_list_array(
            segmented.per_text,
            pa.StructArray.from_arrays(fields, ["home", "equal", "signatures"]),
        )
        output_batch = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(segmented.set_sizes)
        )
        yield output_batch.append_column("placements", placements)


def postings(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield inverted index postings: one per ``whole`` segment of a set and one per single-shingle deletion from it."""
    for batch in split_batches(batches):
        segmented = _Placements(batch["text"], similarity)
        slots = np.concatenate([np.arange(len(segmented.signatures)), segmented.slots])
        signatures = np.concatenate(
            [
                segmented.signatures,
                segmented.signatures[segmented.slots] - segmented.shingles,
            ]
        )
        placements = segmented.slot_placements[slots]
        is_whole = np.arange(len(slots)) < len(segmented.signatures)
        yield pa.record_batch(
            {
                "signature": signatures.view(np.int64),
                "set_id": batch["set_id"].take(segmented.owners[placements]),
                "home": segmented.home[placements],
                "segment": segmented.slot_segments[slots],
                "whole": is_whole,
                "probes": segmented.probes[placements],
            }
        )


def tile_links(tile: pa.Table, similarity: Similarity, spanning: bool) -> pa.Table:
    """Return edges between similar sets on a tile's probe side (``visiting``) and its build side (the other rows).

    If ``spanning`` is true, return only enough edges to preserve the connected components.
    """
    ids = tile["set_id"].to_numpy()
    is_probe = tile["visiting"].to_numpy()
    doc_indices, shingles = _exact_sets(tile["text"].combine_chunks(), similarity.words)
    probe_indices = np.flatnonzero(is_probe)
    build_indices = np.flatnonzero(~is_probe)
    sizes = np.bincount(doc_indices, minlength=len(ids))
    overlaps = _intersection_sizes(doc_indices, shingles, is_probe)
    rows, columns = np.nonzero(
        100 * overlaps
        >= similarity.percent
        * (sizes[probe_indices, None] + sizes[build_indices] - overlaps)
    )
    left = probe_indices[rows]
    right = build_indices[columns]
    if spanning:
        ids, nodes = np.unique(ids, return_inverse=True)
        left, right = np.arange(len(ids)), label_components(
            nodes[left], nodes[right], len(ids)
        )
    is_distinct = ids[left] != ids[right]
    return pa.table({"node": ids[left[is_distinct]], "other": ids[right[is_distinct]]})


def _intersection_sizes(
    doc_indices: np.ndarray, shingles: np.ndarray, is_probe: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of probe-side and build-side sets by multiplying membership matrices."""
    on_side = np.zeros((2, shingles.max() + 1), bool)
    on_side[is_probe[doc_indices].astype(np.int64), shingles] = True
    is_shared = on_side.all(axis=0)
    doc_indices = doc_indices[is_shared[shingles]]
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]

    overlaps = np.zeros((is_probe.sum(), (~is_probe).sum()), np.int64)
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        membership = np.zeros(
            (len(is_probe), min(_COLUMN_BATCH_SIZE, is_shared.sum() - start)),
            np.float32,
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        membership[doc_indices[in_batch], columns[in_batch] - start] = 1
        overlaps += (membership[is_probe] @ membership[~is_probe].T).astype(np.int64)
    return overlaps


def _shingle_words(
    words: Words, values: np.ndarray, width: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each shingle's document index and one array of ``values`` per word offset. Short texts are zero-padded."""
    starts = np.flatnonzero(words.fit(width) | (words.positions == 0))
    doc_indices = words.owners[starts]
    short_shingles = np.flatnonzero(words.counts[doc_indices] < width)
    columns = [values.take(starts + offset, mode="clip") for offset in range(width)]
    for offset, column in enumerate(columns):
        column[short_shingles[words.counts[doc_indices[short_shingles]] <= offset]] = 0
    return doc_indices, columns


def _hashed_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text, concatenated, and the count per text."""
    words = Words(pc.ascii_lower(texts))
    doc_indices, columns = _shingle_words(words, words.hashes(), width)
    hashes = reduce(chained, columns)
    for start, end in pairwise(counts_to_offsets(np.bincount(doc_indices)).tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    return hashes[is_first], np.bincount(doc_indices[is_first], minlength=len(texts))


def _exact_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, shingle id) pairs. Ids are based on the exact words rather than a hash."""
    words = Words(pc.ascii_lower(texts))
    doc_indices, columns = _shingle_words(words, words.numbers() + 1, width)
    packed_pairs = np.sort(
        doc_indices << 32
        | reduce(
            lambda prefix_ids, word_ids: factorize(prefix_ids << 32 | word_ids), columns
        )
    )
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
