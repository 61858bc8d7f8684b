"""Means and percentages that round correctly to two decimals, regardless of partitioning.

Floating-point sums depend on the order of addition, which can change how a mean on a half-cent boundary rounds.
A *total* is a fixed-point accumulator struct that avoids this. No single decimal type is wide enough, so each value
is split into three integers that are summed separately: ``high`` in multiples of 1e15, ``units`` of 1e-12 and
``fine`` of 1e-31. ``weight`` counts the values. Magnitudes of 1e33 or more are summed as doubles in ``excess``.
"""

from __future__ import annotations

from staymart.functions.expressions import bind_value

_UNITS_PER_ONE = 10**12
_FINE_PER_UNIT = 10**19
_HIGH = 10**15
_PARTS = ("high", "units", "fine", "excess", "weight")


def total(value: str, weight: str) -> str:
    """Aggregate the non-null values into a total, weighting each by ``weight``."""
    # Fast path: nearly all values are whole cents and need no decimal expansion. The rest are split in a lambda.
    is_whole_cents = f"abs({value}) < 1e12 AND {value} = rint({value} * 100) / 100"
    large_decimal = "try_cast(value AS DECIMAL(35, 2))"
    precise_decimal = "try_cast(value AS DECIMAL(27, 12))"
    low = f"if(abs(value) < {_HIGH}D, {precise_decimal}, CAST({large_decimal} % {_HIGH}BD AS DECIMAL(27, 12)))"
    residual = "try_cast(value AS DECIMAL(37, 31)) - try_cast(value AS DECIMAL(18, 12))"

    def build_part(fast_path: str, fallback: str) -> str:
        return f"if({is_whole_cents}, {fast_path}, {bind_value(value, 'value', f'CAST({fallback} AS DECIMAL(38, 0))')})"

    return _weighted_sums(
        weight,
        high=build_part(
            "NULL", f"if(abs(value) < {_HIGH}D, NULL, {large_decimal} div {_HIGH}BD)"
        ),
        units=build_part(
            f"bigint(rint({value} * 100)) * {_UNITS_PER_ONE // 100}BD",
            f"{low} * {_UNITS_PER_ONE}BD",
        ),
        fine=build_part("NULL", f"({residual}) * {_UNITS_PER_ONE * _FINE_PER_UNIT}BD"),
        excess=f"if(abs({value}) >= 1e33, {value}, NULL)",
        weight=f"if({value} IS NULL, 0, 1)",
    )


def merge_totals(totals: str, weight: str = "1") -> str:
    """Aggregate partial totals into one, weighting each by ``weight``."""
    return _weighted_sums(weight, **{name: f"{totals}.{name}" for name in _PARTS})


def mean(totals: str) -> str:
    """Return the mean of a total, rounded half up to two decimals, or null if it has no values.

    Means of 1e15 or more use floating-point division, since a double cannot represent cents at that magnitude.
    """
    high, units, fine, excess = (f"coalesce(total.{name}, 0)" for name in _PARTS[:4])
    weight = "if(total.weight = 0, NULL, total.weight)"
    approx_mean = f"({excess} + double({high}) * {_HIGH} + double({units}) / {_UNITS_PER_ONE}) / {weight}"
    whole_units = (
        f"{high} * {_HIGH * _UNITS_PER_ONE}BD + {units} + {fine} div {_FINE_PER_UNIT}BD"
    )
    # Truncate toward zero: a remainder of the opposite sign reduces the sum's magnitude by one unit.
    truncated_sum = f"summed - if(sign(summed) * sign({fine} % {_FINE_PER_UNIT}BD) < 0, int(sign(summed)), 0)"
    thousandths = f"({truncated_sum}) div (CAST({weight} AS DECIMAL(19, 0)) * {_UNITS_PER_ONE // 1000}BD)"
    in_exact_range = (
        f"{excess} = 0 AND abs({high}) < 1e10 AND abs({approx_mean}) < {_HIGH}D"
    )
    exact_mean = bind_value(whole_units, "summed", _round_half_up(thousandths))
    return bind_value(
        totals, "total", f"if({in_exact_range}, {exact_mean}, round({approx_mean}, 2))"
    )


def percentage(numerator: str, denominator: str) -> str:
    """Return one count as a percentage of another, rounded half up to two decimals."""
    return _round_half_up(
        f"CAST({numerator} AS DECIMAL(19, 0)) * 100000 div nullif({denominator}, 0)"
    )


def divide_rounded(amount: str, count: str) -> str:
    """Divide an amount by a positive integer, rounding half up to two decimals."""
    thousandths = f"CAST({amount} AS DECIMAL(38, 22)) div ({count} * 0.001BD)"
    return f"if(abs({amount}) < {_HIGH}D, {_round_half_up(thousandths)}, round({amount} / {count}, 2))"


def _round_half_up(thousandths: str) -> str:
    """Round thousandths to two decimals. Truncated input is safe, since only the third decimal affects rounding."""
    return f"double(round(CAST({thousandths} AS DECIMAL(19, 0)) * 0.001, 2))"


def _weighted_sums(multiplier: str, /, **parts: str) -> str:
    return f"struct({', '.join(f'sum({part} * ({multiplier})) AS {name}' for name, part in parts.items())})"
