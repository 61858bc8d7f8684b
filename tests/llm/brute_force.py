"""Brute-force reference implementations of the corpus operators in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from hashlib import sha256
from itertools import combinations

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def checksum(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def compute_mix_targets(
    sizes: Mapping[str | None, int],
    weights: Sequence[float],
    budget: float,
    max_copies: int,
) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sorted_sources)
    }
    capped_targets: dict[str | None, float] = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source, target in targets.items()
            if target > max_copies * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = max_copies * sizes[source]
            del uncapped_weights[source]


def find_seed_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        if pii_type == "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in value.split(".")
            )
        if pii_type == "card":
            doubled = [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]
            return 14 <= len(digits) <= 19 and sum(digits[::2] + doubled) % 10 == 0
        return pii_type == "email" or 10 <= len(digits) <= 15

    matches = (
        (pii_type, match)
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (pii_type, *match.span())
            for pii_type, match in matches
            if is_valid(pii_type, match[0])
        ),
        key=lambda span: span[1],
    )


def deduplicate_passages(
    texts: Mapping[int, str | None], window_size: int
) -> dict[int, list[str]]:
    seen_ngrams, retained_words = set(), {}
    for doc_id in sorted(texts):
        doc_words, duplicate_positions = words(texts[doc_id]), set()
        for start in range(len(doc_words) - window_size + 1):
            ngram = tuple(doc_words[start : start + window_size])
            if ngram in seen_ngrams:
                duplicate_positions.update(range(start, start + window_size))
            seen_ngrams.add(ngram)
        retained_words[doc_id] = [
            word for i, word in enumerate(doc_words) if i not in duplicate_positions
        ]
    return retained_words


def group_exact_duplicates(
    texts: Mapping[int, str | None],
) -> dict[int, tuple[int, int, bool, str]]:
    groups = defaultdict(list)
    for doc_id in sorted(texts, key=lambda key: (-len(texts[key] or ""), key)):
        groups["".join(words(texts[doc_id]))].append(doc_id)
    return {
        member_id: (ids[0], len(ids), member_id == ids[0], checksum(text))
        for text, ids in groups.items()
        for member_id in ids
    }


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    doc_words = words((text or "").encode().lower().decode())
    return (
        {
            tuple(doc_words[start : start + width])
            for start in range(max(len(doc_words) - width + 1, 1))
        }
        if doc_words
        else set()
    )


def links(
    texts: Mapping[int, str | None], width: int, threshold_pct: int
) -> set[tuple[int, int]]:
    shingle_sets = sorted(
        (doc_id, doc_shingles)
        for doc_id, text in texts.items()
        if (doc_shingles := shingles(text, width))
    )
    return {
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if 100 * min(len(a), len(b)) >= threshold_pct * max(len(a), len(b))
        and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    }


def find_connected_components(
    texts: Mapping[int, str | None], width: int, threshold_pct: int
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in texts}
    edges = links(texts, width, threshold_pct)
    while any(labels[left_id] != labels[right_id] for left_id, right_id in edges):
        for left_id, right_id in edges:
            labels[left_id] = labels[right_id] = min(labels[left_id], labels[right_id])
    return labels


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
