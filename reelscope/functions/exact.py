"""Deterministic decimal arithmetic for metrics that are rounded and then ranked.

Floating-point summation is order-dependent, so a mean on a rounding boundary, such as 8.075, could
round to 8.07 on one run and 8.08 on the next. These expressions return the same result regardless
of partitioning.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelscope.functions.columns import ColumnOrName, as_column

# An exact sum is a struct of integer sums, one per digit group. Each group spans (low, high) powers of ten.
DIGIT_GROUPS = {
    "finest": (-18, -11),
    "fine": (-11, -4),
    "usual": (-4, 3),
    "large": (3, 11),
    "largest": (11, 19),
}
# Larger values do not fit the decimal type. They are summed as doubles in this unit to avoid overflow.
OVERFLOW_UNIT = 2.0**64
SUM_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in DIGIT_GROUPS)}, huge: double, n: bigint>"


def as_decimal(value: ColumnOrName) -> Column:
    """Cast a double to the decimal matching its string representation; null for NaN and magnitudes >= 10^15."""
    return as_column(value).try_cast("decimal(33,18)")


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two 64-bit counts as decimals, since the product may overflow 64 bits."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(19,0)"
    )


def round_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Divide integers or decimals and round half up to `scale` places; null unless the denominator is positive.

    Spark's decimal division already rounds, and double rounding can cross a boundary. Integer division into
    half units avoids this. A quotient too large for that method has no digits left to round as a double.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    half_unit = F.lit(Decimal(5).scaleb(-scale - 1))
    half_unit_count = _integer_divide(
        F.abs(numerator), F.when(denominator > 0, denominator * half_unit)
    )
    units = F.signum(numerator).cast("bigint") * F.shiftright(half_unit_count + 1, 1)
    estimate = numerator.cast("double") / F.when(denominator > 0, denominator)
    rounded = (units.cast("decimal(19,0)") * Decimal(1).scaleb(-scale)).cast("double")
    return F.when(F.abs(estimate) * 10**scale < 4e18, rounded).otherwise(estimate)


def decimal_sum(value: ColumnOrName, sign: ColumnOrName | None = None) -> Column:
    """Aggregate finite values into an exact sum and a count `n`, using their decimal representations.

    Returns a struct for `add_sums`, `sum_as_decimal` and `mean_from_sum`. Rows whose `sign` is -1 are
    retracted. A high-precision decimal sum would allocate objects for every row, so only values with more
    than four decimal places or a magnitude >= 1000 are cast to decimal.
    """
    value, sign = as_column(value), F.lit(1) if sign is None else as_column(sign)
    units = F.rint(value * 1e4)
    magnitude = F.abs(value)
    is_fast_path = (magnitude < 1e3) & (units / 1e4 == value)
    decimal_value = F.when(
        ~is_fast_path & (magnitude < 1e19), value.cast("decimal(37,18)")
    )
    parts = {
        name: _integer_divide(decimal_value % _power_of_ten(high), _power_of_ten(low))
        for name, (low, high) in DIGIT_GROUPS.items()
    }
    parts["usual"] = F.when(is_fast_path, units.cast("bigint")).otherwise(
        parts["usual"]
    )
    parts["huge"] = F.when(
        (magnitude >= 1e19) & (magnitude < math.inf), value / OVERFLOW_UNIT
    )
    parts["n"] = (magnitude < math.inf).cast("bigint")
    return F.struct(
        *[
            F.coalesce(F.sum(sign * part), F.lit(0)).alias(name)
            for name, part in parts.items()
        ]
    )


def add_sums(sums: ColumnOrName) -> Column:
    """Aggregate partial `decimal_sum` results into a single total."""
    return F.struct(
        *[
            F.sum(as_column(sums)[name]).alias(name)
            for name in (*DIGIT_GROUPS, "huge", "n")
        ]
    )


def sum_as_decimal(total: ColumnOrName) -> Column:
    """Convert a `decimal_sum` result to a single decimal; null for magnitudes >= 10^18."""
    total = as_column(total)
    terms = [
        total[name].cast("decimal(19,0)") * _power_of_ten(low)
        for name, (low, _) in DIGIT_GROUPS.items()
    ]
    high_order_sum = (terms[2] + terms[3] + terms[4]).try_cast("decimal(22,4)")
    return F.when(total["huge"] == 0, high_order_sum + (terms[0] + terms[1]))


def divide_sum(total: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide a `decimal_sum` result of any magnitude in double precision; null unless the divisor is positive."""
    total, divisor = as_column(total), F.when(
        as_column(divisor) > 0, as_column(divisor)
    )
    in_range_sum = sum(
        total[name] * 10.0**low for name, (low, _) in DIGIT_GROUPS.items()
    )
    return in_range_sum / divisor + total["huge"] / divisor * OVERFLOW_UNIT


def mean_from_sum(total: ColumnOrName, scale: int = 2) -> Column:
    """Compute the mean from a `decimal_sum` result, rounded half up. Exact unless the sum reaches 10^18."""

    def build_stats(sum_struct: Column) -> Column:
        estimate = F.round(divide_sum(sum_struct, sum_struct["n"]), scale)
        return F.struct(
            sum_as_decimal(sum_struct).alias("sum"),
            sum_struct["n"].alias("n"),
            estimate.alias("estimate"),
        )

    def compute_mean(stats: Column) -> Column:
        return F.coalesce(
            round_ratio(stats["sum"], stats["n"], scale), stats["estimate"]
        )

    # An expression bound to a lambda argument is planned and evaluated once rather than once per reference.
    return F.transform(
        F.transform(F.array(as_column(total)), build_stats), compute_mean
    )[0]


def decimal_mean(value: ColumnOrName, scale: int = 2) -> Column:
    """Aggregate values into an exact mean, rounded half up. Nulls, NaN and infinities are ignored."""
    return mean_from_sum(decimal_sum(value), scale)


def round_estimate(estimate: Column, exact: Column, scale: int) -> Column:
    """Round a cheap `estimate`, falling back to the pre-rounded `exact` value (if non-null) when rounding is unsafe."""
    units = estimate * 10**scale
    is_safe = (F.abs(units - F.rint(units)) < 0.4999) & (F.abs(units) < 1e10)
    return F.when(is_safe, F.rint(units) / 10**scale + 0.0).otherwise(
        F.coalesce(exact, F.round(estimate, scale))
    )


def format_percent(count: ColumnOrName, total: ColumnOrName) -> Column:
    """Format `count` as a percentage of `total`, such as `3.40%`; null if `total` is zero."""
    percent = round_ratio(as_column(count) * 100, total, 2)
    return F.concat(percent.cast("decimal(20,2)").cast("string"), F.lit("%"))


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for the ratio of two integer-valued decimals below 10^26. Equal ratios always tie.

    The key is computed by long division to 24 decimal places, more than Spark's decimal division can hold.
    """
    digits = []
    for _ in range(3):
        digits.append(_integer_divide(numerator, denominator))
        numerator = numerator % denominator * 10**12
    return F.array(*digits)


def _power_of_ten(exponent: int) -> Column:
    return F.expr(f"{Decimal(10) ** exponent:f}BD")


def _integer_divide(numerator: Column, denominator: Column) -> Column:
    return F.call_function("div", numerator, denominator)
