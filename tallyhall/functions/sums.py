"""Order-independent, overflow-safe sums, so a single extreme value cannot fail a job."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

WIDE_INTEGER = "decimal(38,0)"
FIXED_POINT = "decimal(38,18)"


def fixed_point(value: Column) -> Column:
    """Convert a double to a decimal with scale 18, or null if its integer part overflows 64 bits.

    Decimal addition is associative, unlike floating-point addition. The integer and fractional
    parts are converted via longs because a direct cast formats the double as a string first, which
    is three times slower and loses the trailing digits of large values.
    """
    integer_part = value.try_cast("long")
    scaled_fraction = (
        ((value - integer_part) * 1e18).try_cast("long").try_cast("decimal(18,0)")
    )
    return (
        integer_part.cast("decimal(19,0)") + scaled_fraction * lit(Decimal("1e-18"))
    ).cast(FIXED_POINT)


def wide_sum(value: Column | str) -> Column:
    """Sum 64-bit integers as decimal(38,0), so partial sums can be combined without overflow."""
    column = col(value) if isinstance(value, str) else value
    return F.sum(column.cast(WIDE_INTEGER))


def integer_sum(value: Column | str) -> Column:
    """Sum 64-bit integers, returning null if the total overflows 64 bits."""
    return wide_sum(value).try_cast("long")
