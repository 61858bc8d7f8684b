"""Hash sliding windows of words and remove marked windows from texts.

A set of word positions is encoded as ``marks``, a sparse bitmap: a 64-bit ``mask`` per non-empty ``block`` of 64 words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staymart.llm.tasks.words import (
    Words,
    chained,
    to_list_array,
    counts_to_offsets,
    split_batches,
)

# Hashes are combined map-side in batches of this size, so even the most frequent is shuffled only once per batch.
_COMBINED_BYTES = 4 << 20


def anchors(
    batches: Iterable[pa.RecordBatch], width: int, period: int, cover: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences of the ``width``-word anchors at cover positions, marking those duplicated within a batch."""
    is_covered = np.isin(np.arange(period), cover)
    for batch in split_batches(batches, _COMBINED_BYTES):
        words = Words(batch["text"])
        starts = np.flatnonzero(words.fit(width) & is_covered[words.positions % period])
        hashes = _window_hashes(words.hashes(), width)[starts]
        order = np.argsort(hashes)
        starts = starts[order]
        hashes = hashes[order][None, :]
        is_first = _is_group_start(hashes)
        is_unique = is_first & np.append(is_first[1:], True)[: len(is_first)]
        yield _build_occurrences(
            batch,
            words,
            starts[is_first],
            hashes[:, is_first],
            known=starts[~is_unique],
        )


def windows(
    batches: Iterable[pa.RecordBatch], width: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield occurrences of the windows that start up to ``reach`` words before a mark, keyed by a 96-bit hash.

    Within a batch, every occurrence of a window after the first is marked as a known duplicate.
    """
    for batch in split_batches(batches, _COMBINED_BYTES):
        words = Words(batch["text"])
        marked = _marked_word_indices(batch["marks"], words)
        is_candidate = _coverage_mask(
            marked - np.minimum(words.positions[marked], reach),
            marked + 1,
            len(words.starts),
        )
        starts = np.flatnonzero(is_candidate & words.fit(width))
        hashes = np.stack(
            [_window_hashes(words.hashes(seed), width)[starts] for seed in (1, 2)]
        )
        hashes[1] >>= np.uint64(32)
        doc_keys = (
            batch[name].to_numpy()[words.owners[starts]] for name in ("id", "version")
        )
        locations = np.stack([*doc_keys, words.positions[starts]])
        order = np.lexsort([*locations[::-1], *hashes])
        starts, hashes, locations = starts[order], hashes[:, order], locations[:, order]
        is_first = _is_group_start(hashes)
        is_duplicate = (
            locations != locations[:, is_first][:, np.cumsum(is_first) - 1]
        ).any(axis=0)
        yield _build_occurrences(
            batch,
            words,
            starts[is_first],
            hashes[:, is_first],
            known=starts[is_duplicate],
        )


def cut(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Remove the windows that start at marked positions, including their trailing whitespace."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        marked = _marked_word_indices(batch["marks"], words)
        removed_words = np.flatnonzero(
            _coverage_mask(marked, marked + width, len(words.starts))
        )
        is_span_start = (np.diff(removed_words, prepend=-2) > 1) | (
            words.positions[removed_words] == 0
        )
        first_words = removed_words[is_span_start]
        last_words = removed_words[np.roll(is_span_start, -1)]
        doc_indices = words.owners[first_words]

        starts = words.starts[first_words]
        ends = np.minimum(
            np.append(words.starts, len(words.data))[last_words + 1],
            words.offsets[doc_indices + 1],
        )
        removed_byte_counts = np.bincount(
            doc_indices, ends - starts, len(batch)
        ).astype(np.int64)
        retained_data = words.data[~_coverage_mask(starts, ends, len(words.data))]
        buffers = [
            None,
            pa.py_buffer(words.offsets - counts_to_offsets(removed_byte_counts)),
            pa.py_buffer(retained_data),
        ]
        spans = pa.StructArray.from_arrays(
            [words.positions[first_words], words.positions[last_words] + 1],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "text": pa.Array.from_buffers(
                    pa.large_string(), len(batch), buffers
                ).cast(batch["text"].type),
                "n_words": words.counts,
                "n_removed": np.bincount(
                    words.owners[removed_words], minlength=len(batch)
                ),
                "removed_spans": to_list_array(
                    np.bincount(doc_indices, minlength=len(batch)), spans
                ),
            }
        )


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every window of ``width`` consecutive words by repeatedly combining the hashes of shorter windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = chained(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def _is_group_start(hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the columns in sorted ``hashes`` that differ from the previous column."""
    is_start = np.ones(hashes.shape[1], bool)
    is_start[1:] = (hashes[:, 1:] != hashes[:, :-1]).any(axis=0)
    return is_start


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` for the positions inside any range. Starts and ends must both be ascending."""
    boundaries = np.maximum.accumulate(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def _marked_word_indices(marks: pa.ListArray, words: Words) -> np.ndarray:
    """Decode ``marks`` into word indices in ascending order."""
    blocks = marks.flatten()
    doc_indices = np.repeat(
        np.arange(len(marks)), pc.fill_null(marks.value_lengths(), 0).to_numpy()
    )
    bits = np.flatnonzero(
        np.unpackbits(blocks.field("mask").to_numpy().view(np.uint8), bitorder="little")
    )
    return np.sort(
        (words.firsts[doc_indices] + 64 * blocks.field("block").to_numpy())[bits // 64]
        + bits % 64
    )


def _build_occurrences(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    hashes: np.ndarray,
    known: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per candidate hash, plus one row with the ``known`` bitmask per block with known duplicates.

    Bitmask rows get a hash of their location, used only to spread them evenly across shuffle partitions.
    """
    ids = batch["id"].to_numpy()
    versions = batch["version"].to_numpy()
    bits = words.positions[known] % 64
    block_starts, block_indices = np.unique(known - bits, return_inverse=True)
    masks = np.zeros(len(block_starts), np.int64)
    np.bitwise_or.at(masks, block_indices, 1 << bits)
    shuffle_keys = chained(
        ids[words.owners[block_starts]].view(np.uint64), block_starts.view(np.uint64)
    )

    word_indices = np.concatenate([starts, block_starts])
    columns = {
        f"hash{i}": np.concatenate([values, shuffle_keys]).view(np.int64)
        for i, values in enumerate(hashes)
    }
    return pa.record_batch(
        {
            **columns,
            "id": ids[words.owners[word_indices]],
            "version": versions[words.owners[word_indices]],
            "position": words.positions[word_indices].astype(np.int32),
            "known": np.concatenate([np.zeros(len(starts), np.int64), masks]),
        }
    ).take(np.argsort(word_indices))
