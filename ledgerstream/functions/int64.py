"""64-bit sums of absolute amounts that stop at the greatest value instead of failing.

One extreme amount must not end a job for all customers. Sums of absolute amounts
only rise, so once one passes 2**63 - 1 it stays there, in whatever order and in
however many parts it is added up.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

GREATEST = 2**63 - 1


def magnitude(amount: Column) -> Column:
    """The absolute value; the least 64-bit number, which has none, gives the greatest."""
    return F.when(amount == F.lit(-2**63), F.lit(GREATEST)).otherwise(F.abs(amount))


def add_capped(a: Column, b: Column) -> Column:
    """Sum of two values of 0 or more."""
    return F.coalesce(F.try_add(a, b), F.lit(GREATEST))


def sum_capped(values: Column, over: WindowSpec | None = None) -> Column:
    """Sum of values of 0 or more, over a group or frame that is not empty."""
    total = F.try_sum(values)
    return F.coalesce(total if over is None else total.over(over), F.lit(GREATEST))
