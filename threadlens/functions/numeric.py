"""Rounding that matches NumPy: scale, round half to even, scale back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals the way ``numpy.round`` does.

    Spark's ``round`` and ``bround`` work on the decimal value, so 1.015 (stored
    as 1.01499...) would become 1.02 under ``round``. Scaling the double first
    and applying ``rint`` gives 1.01, as NumPy and pandas do. Adding 0.0 clears
    a negative zero.
    """
    col = F.col(x) if isinstance(x, str) else x
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
