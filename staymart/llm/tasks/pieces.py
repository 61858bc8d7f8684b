"""Dictionary-encode a block of texts as its distinct words and, per text, a list of indexes into them."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark import Broadcast

from staymart.llm.tasks.words import to_list_array, split_batches, text_bytes

# The fold-based BPE merge is quadratic in word length, so outliers longer than this many bytes use a heap instead.
LONGEST_FOLDED_WORD = 256

_BLOCK_BYTES = 4 << 20
_KNOWN_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})

# Lookup table of the bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)


class Lexicon(NamedTuple):
    """The parts of a tokenizer vocabulary that are needed on executors."""

    pattern: str
    byte_ids: list[int]
    merges: dict[tuple[int, int], int]
    whole_words: dict[bytes, int]

    def known_words(self, files: Iterable[bytes] = ()) -> pa.Table:
        """Build a lookup table from ``word`` to final token ``ids``, using ``whole_words`` and the Parquet ``files``."""
        whole_word_table = pa.Table.from_pylist(
            [{"word": word, "ids": [rank]} for word, rank in self.whole_words.items()],
            _KNOWN_WORDS_SCHEMA,
        )
        file_batches = (
            pq.ParquetFile(pa.BufferReader(file)).iter_batches(use_threads=False)
            for file in files
        )
        return pa.Table.from_batches(
            [
                *(batch.cast(_KNOWN_WORDS_SCHEMA) for batch in chain(*file_batches)),
                *whole_word_table.to_batches(),
            ],
            _KNOWN_WORDS_SCHEMA,
        )


def block_words(
    batches: Iterable[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct words in each block."""
    for batch in split_batches(batches, _BLOCK_BYTES):
        yield pa.record_batch(
            {"word": _dictionary_encode_words(batch["text"], pattern)[0]}
        )


def spelled_words(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Append a ``spelling`` column with the token encoding of each ``word``."""
    known_words = lexicon.known_words()
    for batch in batches:
        yield batch.append_column(
            "spelling", _encode_words(batch["word"], lexicon, known_words)
        )


def blocks(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon, word_files: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: its distinct words' encodings (``spellings``) and its ``docs`` with their ``indexes``."""
    known_words = lexicon.known_words(word_files.value)
    for batch in split_batches(batches, _BLOCK_BYTES):
        words, indexes = _dictionary_encode_words(batch["text"], lexicon.pattern)
        docs = pa.StructArray.from_arrays(
            [batch["carried"], indexes], ["carried", "indexes"]
        )
        encodings = _encode_words(words, lexicon, known_words)
        yield pa.record_batch(
            {
                "spellings": to_list_array([len(words)], encodings),
                "docs": to_list_array([len(docs)], docs),
            }
        )
        pa.default_memory_pool().release_unused()


def _dictionary_encode_words(
    texts: pa.Array, pattern: str
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct words, and each text as a list of indexes into them.

    Texts are first split at spaces that are guaranteed word boundaries, so the regex only runs on distinct chunks.
    """
    data, offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = is_boundary[
        offsets
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()

    find_words = regex.compile(pattern).findall
    matches = (
        find_words(chunk.decode(errors="replace"))
        for chunk in chunks.dictionary.to_numpy(False)
    )
    chunk_words = pa.array(matches, pa.list_(pa.binary()), size=len(chunks.dictionary))
    words = chunk_words.flatten().dictionary_encode()
    indexes = pa.ListArray.from_arrays(chunk_words.offsets, words.indices).take(
        chunks.indices
    )
    text_offsets = indexes.offsets.take(np.searchsorted(boundaries, offsets))
    return words.dictionary, pa.ListArray.from_arrays(text_offsets, indexes.values)


def _encode_words(
    words: pa.Array, lexicon: Lexicon, known_words: pa.Table
) -> pa.StructArray:
    """Return each word's token ``ids``: the final ids if ``merged`` is true, otherwise one id per byte."""
    data, offsets = text_bytes(words)
    byte_ids = to_list_array(
        np.diff(offsets), np.array(lexicon.byte_ids, np.int32)[data]
    )
    match_indices = pc.index_in(known_words["word"], words)
    known_ids = known_words["ids"].filter(match_indices.is_valid()).chunks
    long_word_indices = np.flatnonzero(np.diff(offsets) > LONGEST_FOLDED_WORD)
    merged_ids = pa.array(
        [
            _apply_merges_with_heap(ids, lexicon.merges)
            for ids in byte_ids.take(long_word_indices).to_pylist()
        ],
        byte_ids.type,
    )

    source_indices = np.arange(len(words))
    source_indices[long_word_indices] = len(words) + np.arange(len(long_word_indices))
    source_indices[match_indices.drop_null().to_numpy()] = (
        len(words)
        + len(long_word_indices)
        + np.arange(len(match_indices) - match_indices.null_count)
    )
    ids = pa.concat_arrays([byte_ids, merged_ids, *known_ids]).take(source_indices)
    return pa.StructArray.from_arrays(
        [ids, pa.array(source_indices >= len(words))], ["ids", "merged"]
    )


def _apply_merges_with_heap(
    ids: list[int | None], merges: dict[tuple[int, int], int]
) -> list[int]:
    ids = [None, *ids, None]
    prev_pos = list(range(-1, len(ids)))
    next_pos = list(range(1, len(ids) + 1))
    heap: list[tuple[int, int]] = []

    def get_merge_rank(pos: int) -> int | None:
        return merges.get((ids[pos], ids[next_pos[pos]]))

    def push_candidates(positions: Iterable[int]) -> None:
        for pos in positions:
            if (rank := get_merge_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

    push_candidates(range(len(ids) - 1))
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_merge_rank(pos) == rank:
            ids[pos], ids[next_pos[pos]] = rank, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidates((prev_pos[pos], pos))
    return [token_id for token_id in ids if token_id is not None]
