"""Tests that a task unpacking many files buffers only a few in memory at a time."""

from __future__ import annotations

import pyarrow as pa
import pytest

from staymart.sources.csv_files import BLOCK_SIZE
from staymart.tasks.records import LOOKAHEAD
from staymart.tasks.unpacking import text_blocks

WORDS = "word " * 20_000

# Synthetic test data; the unclosed quote is intentional.
FILES = {
    "large blocks": (f"id,comments\n1,{WORDS}\n", 32 << 20),
    "damaged records": (f'id,comments\n1,"{WORDS}\n', BLOCK_SIZE),
    "long headers": (f"id,{WORDS}\n1,fine\n", BLOCK_SIZE),
}


@pytest.mark.parametrize("kind", FILES)
def test_batch_size_does_not_grow_with_file_count(kind):
    text, block_size = FILES[kind]
    files = pa.record_batch(
        {"file_name": [f"{i}.csv" for i in range(80)], "content": [text.encode()] * 80}
    )
    batches = list(text_blocks([files], block_size, LOOKAHEAD, headers_only=False))
    assert max(batch.nbytes for batch in batches) < 3 << 20

    blocks = pa.Table.from_batches(batches).to_pylist()
    assert [block["file_name"] for block in blocks] == files["file_name"].to_pylist()
    assert all(
        WORDS in "".join([block["header"], block["text"], *block["damaged"]])
        for block in blocks
    )
