"""A byte-level BPE vocabulary, read from a rank file."""

from __future__ import annotations

from base64 import b64decode
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

# Pre-tokenization regex for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BITS = 20


class Vocabulary:
    """BPE tokens and their ranks, which also serve as token ids.

    ``merges`` maps a pair of token ids to the merged token's id. ``whole_words`` holds tokens unreachable by merging;
    they are used only when an entire word matches. The ``pattern`` must start a new match at every space
    that immediately precedes a visible character.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= 1 << ID_BITS
        ):
            raise ValueError(
                f"A vocabulary needs a token for every byte, and ranks of at most {ID_BITS} bits"
            )
        self.ranks, self.pattern = dict(ranks), pattern
        self.byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        parts = {token: self._parts(token) for token in ranks if len(token) > 1}
        self.merges = {
            part_ids: ranks[token]
            for token, part_ids in parts.items()
            if len(part_ids) == 2
        }
        self.whole_words = {
            token: ranks[token]
            for token, part_ids in parts.items()
            if len(part_ids) > 2
        }

    def _parts(self, token: bytes) -> tuple[int, ...]:
        """Run BPE on a token's bytes and return the ids before the final merge, which is the same in any word."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            candidates = [
                (self.ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in self.ranks
            ]
            if not candidates:
                break
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(self.ranks[part] for part in parts)


@lru_cache(maxsize=4)
def read_vocabulary(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a vocabulary from a local file with a Base64-encoded token and its rank on each line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return Vocabulary({b64decode(token): int(rank) for token, rank in lines}, pattern)
