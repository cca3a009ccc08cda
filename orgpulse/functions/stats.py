"""Means whose results do not depend on row order or partitioning.

A plain ``avg`` over doubles adds in task order, so reruns with other partition
counts can differ in the last bits, and two organisations whose true means are
equal can rank in either order.  The hype means here are built from the integer
counts instead: each term ``passive / (active + 1)`` is the exact fraction rounded
once to 18 decimals, the terms are added exactly as decimals (decimal addition is
associative), and the exact sum is converted to a double once and divided by the
number of terms.  The result is within 1e-18 of the true mean and is the same on
every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale of a mean term.  decimal(37, 18) leaves one digit of headroom so that the
# difference of two terms is exact too (Spark rounds 39-digit results to fewer
# decimals); integer parts up to 10^19 fit.
MEAN_SCALE = 18
MEAN_TYPE = DecimalType(37, MEAN_SCALE)
_COUNT_TYPE = DecimalType(20, 0)


def ratio_term(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator for non-negative counts, exact to 18 decimals.

    Dividing two decimal(20, 0) values gives decimal(38, 18) rounded half up.
    """
    return (numerator.cast(_COUNT_TYPE) / denominator.cast(_COUNT_TYPE)).cast(MEAN_TYPE)


def mean_of_terms(term: Column) -> Column:
    """Aggregate: exact sum of decimal terms, converted once, over their number."""
    return mean_of_sum(F.sum(term), F.count(term))


def mean_of_sum(total: Column, count: Column) -> Column:
    """The mean from an exact decimal sum.

    The sum goes to a double through its decimal text, which is parsed to the
    nearest double; a direct decimal-to-double cast may round twice.
    """
    return total.cast("string").cast("double") / count
