"""SQL expressions for the whitespace tokenization shared by the corpus operators."""

from __future__ import annotations

from staymart.functions.expressions import literal

WORD = literal(r"[^\x20\x09-\x0D]+")
SPACES = literal(r"[\x20\x09-\x0D]+")

TEXT = "coalesce(text, '')"
WORDS = f"regexp_extract_all({TEXT}, {WORD}, 0)"
