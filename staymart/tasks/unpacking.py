"""Decompression of delivered files, the only ingestion step with no built-in Spark expression.

Each file is a row with a ``file_name`` and either its ``content`` or its storage ``path``. Files are
streamed: a task buffers a few tens of megabytes at a time, or one line if that is longer.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

from staymart.tasks.records import count_records, split_segments

# Marks a malformed record's position in a block. Valid CSV never has a lone quote in the middle of a field.
PLACEHOLDER = '_"_'

_CORRUPT_ARCHIVE_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_CHUNK_BYTES = 4 << 20

# Archives with fewer chunks than this are validated by decompressing into memory; larger ones need a separate pass.
_MAX_BUFFERED_CHUNKS = 8

# Flush buffered blocks to Spark once they total this many characters, regardless of the block size.
_BATCH_CHARACTERS = 2 << 20

_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "block_no": pa.int64(),
        "header": pa.string(),
        "text": pa.string(),
        "invalid_bytes": pa.int64(),
        "mended": pa.list_(pa.int32()),
        "damaged": pa.list_(pa.string()),
    }
)
_FILE_LIST_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "landed_at": pa.timestamp("us")}
)


def text_blocks(
    batches: Iterable[pa.RecordBatch],
    block_size: int,
    lookahead: int,
    headers_only: bool,
) -> Iterator[pa.RecordBatch]:
    """Split each file's text into blocks of complete records. An unreadable file yields one block with a null header.

    Records with malformed quoting are listed unchanged in ``damaged`` and replaced by a ``PLACEHOLDER`` line in the text.
    """
    for batch in batches:
        file_metadata = batch.drop_columns(
            [name for name in ("content", "path") if name in batch.column_names]
        )
        file_indices, blocks, buffered_chars = [], [], 0
        for index, file in enumerate(_iter_rows(batch)):
            for block in _blocks(file, block_size, lookahead, headers_only):
                file_indices.append(index)
                blocks.append(block)
                buffered_chars += sum(
                    map(len, (block["header"] or "", block["text"], *block["damaged"]))
                )
                if buffered_chars >= _BATCH_CHARACTERS:
                    yield _build_labelled_batch(
                        file_metadata.take(file_indices), blocks
                    )
                    file_indices, blocks, buffered_chars = [], [], 0
        if blocks:
            yield _build_labelled_batch(file_metadata.take(file_indices), blocks)


def extract_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress each file to its ``target`` and report ``unpacked_bytes``, which is null for an unreadable file."""
    for batch in batches:
        sizes = pa.array([_extract(file) for file in _iter_rows(batch)], pa.int64())
        yield batch.select(["file_name", "target"]).append_column(
            "unpacked_bytes", sizes
        )


def list_files(folder: str) -> Iterator[pa.RecordBatch]:
    """Recursively list files in ``folder``, including empty ones. Skip files and directories starting with ``.`` or ``_``."""
    filesystem, root = _resolve_filesystem(folder)
    entries = filesystem.get_file_info(
        fs.FileSelector(root, allow_not_found=True, recursive=True)
    )
    files = (
        {
            "path": folder + relative_path,
            "length": entry.size,
            "landed_at": entry.mtime_ns // 1000,
        }
        for entry in entries
        if entry.is_file
        and not re.search("/[._]", relative_path := entry.path.removeprefix(root))
    )
    for file_batch in batched(files, 10_000):
        yield pa.RecordBatch.from_pylist(file_batch, _FILE_LIST_ARROW_SCHEMA)


def _blocks(
    file: dict, block_size: int, lookahead: int, headers_only: bool
) -> Iterator[dict]:
    invalid_byte_counts: list[int] = []
    segments = split_segments(
        _decode_chunks(_read_validated_chunks(file) or (), invalid_byte_counts),
        block_size,
        lookahead,
    )
    header, _ = next(segments, (None, False))
    for block_no, block_segments in enumerate(
        _group_segments(() if headers_only else segments, block_size)
    ):
        text = "".join(
            f"{PLACEHOLDER}\n" if is_malformed else text
            for text, is_malformed in block_segments
        )
        malformed_records = [
            text for text, is_malformed in block_segments if is_malformed
        ]
        invalid_bytes = sum(invalid_byte_counts)
        invalid_byte_counts.clear()
        yield dict(
            zip(
                _BLOCK_ARROW_SCHEMA.names,
                (
                    block_no,
                    header,
                    text,
                    invalid_bytes,
                    _find_damaged_indexes(block_segments),
                    malformed_records,
                ),
            )
        )


def _group_segments(
    segments: Iterable[tuple[str, bool]], block_size: int
) -> Iterator[list[tuple[str, bool]]]:
    """Group segments into blocks of roughly ``block_size`` characters. The last group may be empty."""
    buffer, buffered_chars = [], 0
    for segment in segments:
        buffer.append(segment)
        buffered_chars += len(segment[0])
        if 2 * buffered_chars >= block_size:
            yield buffer
            buffer, buffered_chars = [], 0
    yield buffer


def _find_damaged_indexes(segments: list[tuple[str, bool]]) -> list[int]:
    indexes, record_count = [], 0
    for text, is_malformed in (
        segments if any(is_malformed for _, is_malformed in segments) else ()
    ):
        indexes += [record_count] * is_malformed
        record_count += 1 if is_malformed else count_records(text)
    return indexes


def _decode_chunks(
    chunks: Iterable[bytes], invalid_byte_counts: list[int]
) -> Iterator[str]:
    """Decode line-aligned chunks as UTF-8, appending the number of bytes dropped from each to ``invalid_byte_counts``."""
    for index, chunk in enumerate(_align_chunks_to_lines(chunks)):
        text = chunk.decode(errors="ignore")
        invalid_byte_counts.append(len(chunk) - len(text.encode()))
        yield text if index else text.removeprefix("\ufeff")


def _align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = []
    for chunk in chunks:
        lines, newline, remainder = chunk.rpartition(b"\n")
        if newline:
            yield b"".join([*partial_line, lines, newline])
            partial_line = []
        partial_line.append(remainder)
    yield b"".join(partial_line)


def _extract(file: dict) -> int | None:
    if (chunks := _read_validated_chunks(file)) is None:
        return None
    filesystem, target_path = _resolve_filesystem(file["target"])
    target_info = filesystem.get_file_info(target_path)
    if target_info.is_file and _compute_digest(file) == _compute_digest(
        {"file_name": "", "path": file["target"]}
    ):
        return target_info.size
    # Readers skip dot-prefixed files, so a task that fails here never exposes partial output.
    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as output:
        bytes_written = sum(output.write(chunk) for chunk in chunks)
    filesystem.move(temp_path, target_path)
    return bytes_written


def _read_validated_chunks(file: dict) -> Iterator[bytes] | None:
    """Return the decompressed chunks, or None if the row has no content or path, or any part of the archive is corrupt."""
    if file.get("content", file.get("path")) is None:
        return None
    chunks = _read_chunks(file)
    try:
        buffer = list(islice(chunks, _MAX_BUFFERED_CHUNKS))
        for _ in (
            _read_chunks(file)
            if len(buffer) == _MAX_BUFFERED_CHUNKS and file["file_name"].endswith(".gz")
            else ()
        ):
            pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return chain(buffer, chunks)


def _read_chunks(file: dict) -> Iterator[bytes]:
    if "content" in file:
        raw_stream = io.BytesIO(file["content"])
    else:
        filesystem, path = _resolve_filesystem(file["path"])
        raw_stream = filesystem.open_input_file(path)
    with raw_stream:
        stream = (
            gzip.GzipFile(fileobj=raw_stream, mode="rb")
            if file["file_name"].endswith(".gz")
            else raw_stream
        )
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk
        if stream is not raw_stream and raw_stream.tell() == 0:
            raise EOFError("An empty file is no archive")


def _compute_digest(file: dict) -> bytes:
    digest = hashlib.sha256()
    for chunk in _read_chunks(file):
        digest.update(chunk)
    return digest.digest()


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI, whose path is not percent-encoded."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:/]+):(?://([^/]*))?(/.*)", uri
    ).groups()
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}{quote(path)}"
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return (batch.slice(index, 1).to_pylist()[0] for index in range(len(batch)))


def _build_labelled_batch(
    file_metadata: pa.RecordBatch, blocks: list[dict]
) -> pa.RecordBatch:
    columns = (
        file_metadata.columns
        + pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA).columns
    )
    return pa.record_batch(
        columns, names=file_metadata.column_names + _BLOCK_ARROW_SCHEMA.names
    )
