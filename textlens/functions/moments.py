"""Standard deviations that are exactly 0 for constant values.

Floating-point sums otherwise leave an error around 1e-17, which blows up when used as a divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, sqrt, stddev, when


def sample_stddev(value: Column) -> Column:
    """Return a sample standard deviation aggregate, or 0 for fewer than two distinct values."""
    return when(F.min(value) < F.max(value), stddev(value)).otherwise(0.0)


def stddev_from_sums(
    n: Column, total: Column, sum_squares: Column, is_constant: Column
) -> Column:
    """Compute the sample standard deviation from mergeable sums, or null if `n` is less than 2."""
    sum_squared_deviations = greatest(sum_squares - total * total / n, lit(0.0))
    return when(
        n > 1, when(is_constant, 0.0).otherwise(sqrt(sum_squared_deviations / (n - 1)))
    )
