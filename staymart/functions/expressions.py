"""Helpers for building expressions as SQL strings.

The library composes expressions as strings because Spark parses a whole expression in one JVM call, while
every ``Column`` operator needs a separate call. On an 80-column table that saves seconds of planning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
    return f"'{escaped}'"


def literals(texts: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, texts))


def bind_value(expression: str, name: str, body: str) -> str:
    """Bind ``expression`` to ``name`` within ``body``, evaluating it once however often it is referenced."""
    return f"transform(array({expression}), {name} -> {body})[0]"


def month_label(date: str) -> str:
    """Format a date as ``YYYY-MM``."""
    return f"substr(CAST({date} AS STRING), 1, 7)"


def over(partition_by: Iterable[str], order_by: str = "", frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    order_clause = f" ORDER BY {order_by} {frame}" if order_by else ""
    return f"OVER (PARTITION BY {', '.join(partition_by)}{order_clause})"
