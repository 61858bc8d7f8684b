"""Extract two feature vectors per document: one for text content and one for page layout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from staymart.llm.tasks.words import (
    Words,
    chained,
    to_list_array,
    counts_to_offsets,
    split_batches,
)

WORD_BUCKETS = 64
TAG_BUCKETS = 32

# Byte classes whose relative frequencies are used as character-level features. All other bytes are in class 0.
_BYTE_CLASSES = (
    bytes(range(ord("a"), ord("z") + 1)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b".,;:",
    b"!?",
    b"#$%&*<>|",
    bytes(range(128, 256)),
)


def views(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each row's ``key`` with ``content`` and ``page`` features computed from its ``text`` and hashed ``tags``."""
    for batch in split_batches(batches):
        words = Words(batch["text"])
        features = {
            "content": _content_features(words),
            "page": _page_features(words, batch["tags"]),
        }
        columns = {
            name: to_list_array(
                np.full(len(batch), values.shape[1]), values.astype(np.float32).ravel()
            )
            for name, values in features.items()
        }
        yield pa.record_batch({"key": batch["key"], "n_words": words.counts, **columns})


def _content_features(words: Words) -> np.ndarray:
    """Compute hashed-word and byte-class frequencies, word length, and word and bigram repetition rates."""
    hashes = words.hashes()
    word_counts = np.maximum(words.counts, 1)
    byte_class = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES, start=1):
        byte_class[list(members)] = class_id
    byte_counts = np.diff(counts_to_offsets(words.ends - words.starts)[words.firsts])
    doc_word_hashes = chained(hashes, words.owners.view(np.uint64))
    bigram_starts = np.flatnonzero(words.fit(2))
    repeated_words = _count_duplicates(doc_word_hashes, words.owners, len(word_counts))
    repeated_bigrams = _count_duplicates(
        chained(doc_word_hashes[bigram_starts], hashes[bigram_starts + 1]),
        words.owners[bigram_starts],
        len(word_counts),
    )
    return np.column_stack(
        [
            np.sqrt(
                _class_frequencies(
                    (hashes % np.uint64(WORD_BUCKETS)).view(np.int64),
                    words.counts,
                    WORD_BUCKETS,
                )
            ),
            np.sqrt(
                _class_frequencies(
                    byte_class[words.data[words.solid]],
                    byte_counts,
                    len(_BYTE_CLASSES) + 1,
                )
            ),
            np.log1p(byte_counts / word_counts),
            1 / np.sqrt(word_counts),
            repeated_words / word_counts,
            repeated_bigrams / word_counts,
        ]
    )


def _page_features(words: Words, tags: pa.ListArray) -> np.ndarray:
    """Compute vocabulary-independent layout features from tags, text size, line lengths and word lengths."""
    text_sizes = np.diff(words.offsets)
    line_starts = np.union1d(np.flatnonzero(words.data == ord("\n")) + 1, words.offsets)
    line_lengths = np.diff(line_starts)
    line_counts = np.diff(np.searchsorted(line_starts, words.offsets))
    word_length_bins = np.minimum(words.ends - words.starts, 12) - 1
    return np.column_stack(
        [
            _class_frequencies(
                tags.flatten().to_numpy() % TAG_BUCKETS,
                tags.value_lengths().to_numpy(),
                TAG_BUCKETS,
            ),
            np.sqrt(
                _class_frequencies(
                    np.minimum(np.log2(line_lengths).astype(np.int64), 11),
                    line_counts,
                    12,
                )
            ),
            np.sqrt(_class_frequencies(word_length_bins, words.counts, 12)),
            np.log1p(text_sizes) / 4,
            np.log1p(line_counts) / 4,
            1 / np.sqrt(np.maximum(text_sizes, 8) / 8),
        ]
    )


def _class_frequencies(
    classes: np.ndarray, counts: np.ndarray, width: int
) -> np.ndarray:
    """Return the relative frequency of each class within consecutive groups whose sizes are given by ``counts``."""
    flat_indices = np.repeat(np.arange(len(counts)) * width, counts) + classes
    return (
        np.bincount(flat_indices, minlength=len(counts) * width).reshape(-1, width)
        / np.maximum(counts, 1)[:, None]
    )


def _count_duplicates(
    hashes: np.ndarray, doc_indices: np.ndarray, doc_count: int
) -> np.ndarray:
    """Count the duplicate hashes in each document, excluding first occurrences."""
    order = np.argsort(hashes)
    return np.bincount(
        doc_indices[order[1:][np.diff(hashes[order]) == 0]], minlength=doc_count
    )
