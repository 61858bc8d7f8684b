"""Text preparation for language model training: filtering, deduplication, mixing, formatting and tokenisation.

Each operator takes a DataFrame with ``doc_id`` and ``text`` columns and appends its result columns. Other columns
pass through, unless replaced by a result column of the same name. Null text is treated as empty, and
empty input produces empty output. Nothing else in the library depends on this package.
"""
