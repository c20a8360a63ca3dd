"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A double converts to its shortest decimal text, so sums do not depend on the order of the rows.
QUANTITY_DECIMAL = "decimal(38,13)"


def exact_sum(quantity: Column | str) -> Column:
    """Sum of a quantity in decimal arithmetic, as a double; null and not-a-number count as 0.

    Numbers of more than 25 digits before the point are added as doubles.
    """
    col = F.col(quantity) if isinstance(quantity, str) else quantity
    exact = col.try_cast(QUANTITY_DECIMAL)
    large = F.when(col.isNotNull() & exact.isNull() & ~F.isnan(col.cast("double")), col.cast("double")).otherwise(F.lit(0.0))
    return F.sum(F.coalesce(exact, F.lit(0).cast(QUANTITY_DECIMAL))).cast("double") + F.sum(large)


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round the decimal value of a double to ``digits`` places, halves to even; 1.015 gives 1.02.

    Numbers beyond 25 digits have no places to round and stay as they are.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.bround(col.try_cast("decimal(38,13)"), digits).cast("double"), col)
