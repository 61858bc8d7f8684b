"""Vectorized whitespace tokenization and word hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Whitespace-delimited words, stored as byte ranges in one buffer and indexed across the whole batch."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = text_bytes(texts)
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = self.solid = (self.data != 32) & (
            self.data - np.uint8(9) > 4
        )
        continues_word = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte[1:] & ~continues_word)
        self.ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word)

        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)
        self.owners, self.positions = expand_group_indices(self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        salts = mix64((lengths + (seed << 32)).view(np.uint64))
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]) ^ salts
        )

        long_words = np.flatnonzero(lengths > 8)
        group_idx, block_idx = expand_group_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[group_idx]
        byte_offsets = 8 * block_idx + 8
        tail_blocks = (
            blocks[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(
                tail_blocks
                ^ (salts[word_idx] + byte_offsets.view(np.uint64) * _GOLDEN_GAMMA)
            ),
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as dense integer ids. Unlike hashes, the ids never collide."""
        offsets = counts_to_offsets(self.ends - self.starts)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[self.solid])]
        return factorize(
            pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)
        )

    def fit(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram of ``width`` words within their text."""
        return self.positions + width <= self.counts[self.owners]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        slice_ids = (
            counts_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // target_bytes
        )
        boundaries = [
            *np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(),
            len(batch),
        ]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first * _GOLDEN_GAMMA + second)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into an Arrow list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )
