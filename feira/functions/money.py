"""Exact money and ratio arithmetic as Spark column expressions.

Amounts arrive as doubles that carry two decimals. Summing doubles depends on
row order and rounds on every step, so sums are taken over integer cents
(``bigint``), and every rounded ratio is computed with integer half-up
division. The result is cast to double only at the end. This keeps results
identical whatever the partitioning, and keeps the aggregation buffers fixed
width so Spark uses its hash aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def cents(c: Column | str) -> Column:
    """A 2-decimal double amount as exact integer cents (half-up, NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * 100).cast("bigint")


def from_cents(c: Column | str) -> Column:
    """Integer cents back to a double amount (the nearest double to the decimal value)."""
    c = F.col(c) if isinstance(c, str) else c
    return c / F.lit(100.0)


def _sql(expr: str) -> str:
    """A SQL expression; a bare column name is quoted."""
    return f"`{expr}`" if re.fullmatch(r"\w+", expr) else expr


def half_up_div(num: Column | str, den: Column | str) -> Column:
    """round(num / den) half away from zero, in exact integer arithmetic.

    NULL when den is 0 or NULL. Intermediate values are widened to 38 digits so
    that no step overflows. Arguments are columns or SQL expressions (strings);
    strings build the whole expression in one step.
    """
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(_half_up_sql(num, den))
    num = F.expr(num) if isinstance(num, str) else num
    den = F.expr(den) if isinstance(den, str) else den
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    neg = (n < 0) != (d < 0)
    return F.when(d == 0, F.lit(None).cast("bigint")).when(neg, -q).otherwise(q)


def _half_up_sql(num: str, den: str) -> str:
    n, d = f"CAST(({_sql(num)}) AS {_WIDE})", f"CAST(({_sql(den)}) AS {_WIDE})"
    q = f"((abs({n}) * 2 + abs({d})) div (abs({d}) * 2))"
    return f"(CASE WHEN {d} = 0 THEN CAST(NULL AS BIGINT) WHEN ({n} < 0) != ({d} < 0) THEN -{q} ELSE {q} END)"


def round_ratio(num: Column | str, den: Column | str, scale: int = 2, factor: int = 1) -> Column:
    """factor * num / den rounded half up to ``scale`` decimals, as double.

    ``num`` and ``den`` are integer-valued (counts, cents, integer sums), given
    as columns or SQL expressions.
    """
    mult = factor * 10**scale
    if isinstance(num, str) and isinstance(den, str):
        return F.expr(f"{_half_up_sql(f'CAST(({_sql(num)}) AS {_WIDE}) * {mult}', den)} / {float(10**scale)}D")
    num = F.expr(num) if isinstance(num, str) else num
    return half_up_div(num.cast(_WIDE) * F.lit(mult).cast(_WIDE), den) / F.lit(float(10**scale))


def mean_cents_2dp(sum_cents: Column | str, count: Column | str) -> Column:
    """Mean of amounts given their cent sum and count, rounded half up to 2 decimals."""
    if isinstance(sum_cents, str) and isinstance(count, str):
        return F.expr(f"{_half_up_sql(sum_cents, count)} / 100.0D")
    return half_up_div(sum_cents, count) / F.lit(100.0)


def pct_2dp(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole rounded half up to 2 decimals; NULL when whole is 0."""
    return round_ratio(part, whole, scale=2, factor=100)


def pct_2dp_sql(part: str, whole: str) -> str:
    """SQL text of :func:`pct_2dp` for SQL expressions ``part`` and ``whole``."""
    return f"({_half_up_sql(f'CAST(({_sql(part)}) AS {_WIDE}) * 10000', whole)} / 100.0D)"


def ratio(num: Column, den: Column) -> Column:
    """Unrounded num / den as double; NULL when den is 0 (no ANSI error)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def exact_sample_stddev(n: Column, s1: Column, s2: Column, divisor: float = 1.0) -> Column:
    """Sample standard deviation from the count, sum and sum of squares of integers.

    The variance is formed exactly in 38-digit decimals, ``(n*s2 - s1^2) /
    (n*(n-1))``, then divided once into double and square-rooted, so the result
    does not depend on summation order. ``divisor`` scales integer values back
    to their real unit (100 for cents). NULL when n < 2.
    """
    nn = n.cast(_WIDE)
    num = nn * s2.cast(_WIDE) - s1.cast(_WIDE) * s1.cast(_WIDE)
    den = nn * (nn - 1)
    var = num.cast("double") / den.cast("double")
    return F.when(n >= 2, F.sqrt(var) / F.lit(float(divisor)))


def square(c: Column) -> Column:
    """Square of an integer column in 38-digit decimals."""
    w = c.cast(_WIDE)
    return w * w
