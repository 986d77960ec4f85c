"""Aggregation and rounding of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    log1p,
    rint,
    signum,
    try_divide,
    when,
)

TOTAL_DECIMAL_TYPE = "decimal(22,2)"

_MICROS_PER_UNIT = 1e6
_MAX_EXACT_PRICE = 1e9


def sum_prices(price: Column) -> Column:
    """Sum floating-point prices, returning 0 if there are none. NaN and infinity propagate.

    Floating-point addition is order-dependent, so a plain sum on a half-cent boundary could
    round differently between runs. Prices are instead summed as whole micro-units, which doubles
    add exactly; only sub-micro remainders and very large prices are summed unscaled.
    """
    micros = when(
        F.abs(price) < _MAX_EXACT_PRICE, rint(price * _MICROS_PER_UNIT)
    ).otherwise(0.0)
    remainder = price - micros / _MICROS_PER_UNIT
    return coalesce(F.sum(micros) / _MICROS_PER_UNIT + F.sum(remainder), lit(0.0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of stored amounts, treating nulls as 0."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_DECIMAL_TYPE)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half up to two decimals, or null if the denominator is 0."""
    return try_divide(numerator.cast("decimal(19,0)") * 100, denominator).cast(
        "decimal(5,2)"
    )


def log_bucket(amount: Column | str, steps: int = 64) -> Column:
    """Return a non-decreasing log-scale bucket index, with ``steps`` buckets per factor of e.

    This keeps the number of buckets small without knowing the range of amounts in advance.
    """
    return floor(signum(amount) * log1p(F.abs(amount)) * steps)
