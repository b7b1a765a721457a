"""Monetary aggregates that do not depend on row order or partitioning.

Summing doubles accumulates rounding error, so a payment and its reversals can add up to 1e-13 and
change the result of a check such as ``total > 0``. Decimals would be exact, but are slow and have a
fixed scale. Instead, whole cents are summed as integer-valued doubles, which is exact up to 9e13
currency units, and sub-cent remainders are summed separately.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def money_sum(amount: Column, window: WindowSpec | None = None) -> Column:
    """Return the sum of non-null amounts in the group or ``window``, or null if there are none."""
    cents = F.rint(amount * 100)
    cents_sum = F.sum(cents)
    remainder_sum = F.sum(amount - cents / 100)
    if window is not None:
        cents_sum = cents_sum.over(window)
        remainder_sum = remainder_sum.over(window)
    return cents_sum / 100 + remainder_sum


def money_mean(amount: Column) -> Column:
    """Return the mean of non-null amounts, or null if there are none."""
    return F.try_divide(money_sum(amount), F.count(amount))


def money_stddev(amount: Column) -> Column:
    """Return the sample standard deviation: null for one amount, exactly zero for equal amounts."""
    return F.stddev_samp(amount) * (F.max(amount) > F.min(amount)).cast("double")
