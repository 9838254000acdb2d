"""Exact decimal arithmetic for money.

Spark limits decimal quotients to six places and integral division of wide
decimals overflows a long, so rounding is done on an integer numerator with
the remainder operator, which is exact at any width.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

WIDE = "decimal(38,0)"


def round_ratio(numerator, denominator: int, scale: int = 2, precision: int = 20) -> Column:
    """round(numerator / denominator, scale), half away from zero, exactly.

    ``numerator`` is an integral column (any width up to 38 digits) and
    ``denominator`` a positive integer constant.
    """
    n = numerator.cast(WIDE) if isinstance(numerator, Column) else F.col(numerator).cast(WIDE)
    unit = denominator // (10 ** scale) if denominator % (10 ** scale) == 0 else None
    if unit is None:
        # Scale the numerator instead so the unit stays integral.
        n = n * F.lit(10 ** scale).cast(WIDE)
        unit = denominator
    mag = F.abs(n)
    rem = mag % F.lit(unit).cast(WIDE)
    whole = ((mag - rem) / F.lit(unit).cast(WIDE)).cast(WIDE)
    bumped = F.when(rem * 2 >= F.lit(unit), whole + 1).otherwise(whole)
    signed = F.when(n < 0, -bumped).otherwise(bumped)
    return (signed.cast(WIDE) / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})")
