"""Exact arithmetic on monetary amounts.

Amounts arrive as doubles and are interpreted as their printed decimal values. Summing doubles
gives totals that depend on row order and rounds ties such as 1.005 incorrectly, so sums, means and
percentages are computed in decimal and only the final, rounded result is cast back to double.
Rounding is half away from zero throughout.

No decimal type holds every finite double, so a *total* is a struct of three partial sums, none of
which can overflow within 10^12 rows: ``small`` holds amounts below 1e9, ``whole`` the integer parts
of amounts from 1e9 to below 1e25 (their fractions go to ``small``), and ``vast`` all larger
amounts. The partial sums are combined last.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    log10,
    pmod,
    rint,
    shiftright,
    signum,
    split,
    struct,
    try_divide,
    try_mod,
    try_multiply,
    when,
    zeroifnull,
)

from tillworks.functions.columns import ColumnOrName, column, finite_or_null, let

TOTAL_PART_TYPES = {
    "small": "decimal(38,16)",
    "whole": "decimal(38,0)",
    "vast": "double",
}
TOTAL_TYPE = (
    "struct<" + ", ".join(f"{name}: {t}" for name, t in TOTAL_PART_TYPES.items()) + ">"
)

# Maximum allowed difference between the charged and expected amounts.
TOLERANCE = Decimal("0.01")

_WHOLE_FROM, _VAST_FROM = 1e9, 1e25
_DECIMAL_36_16 = "decimal(36,16)"
_DECIMAL_36_18 = "decimal(36,18)"

_FIXED_POINT_SCALE = 10_000
_LOW_BITS = 17


def split_amount(amount: ColumnOrName) -> dict[str, Column]:
    """Split an amount into the parts of a total. All parts are null for NaN and infinity."""
    amount = column(amount)
    magnitude = F.abs(amount)
    large = amount.try_cast("decimal(35,9)")
    is_large = (magnitude >= _WHOLE_FROM) & (magnitude < _VAST_FROM)
    fraction = when(is_large, pmod(large, lit(1)).cast(_DECIMAL_36_16))
    return {
        "small": when(
            magnitude < _WHOLE_FROM, amount.try_cast(_DECIMAL_36_16)
        ).otherwise(fraction),
        "whole": when(is_large, floor(large).cast(TOTAL_PART_TYPES["whole"])),
        "vast": when(magnitude >= _VAST_FROM, finite_or_null(amount)),
    }


def build_total(*parts: ColumnOrName) -> Column:
    """Build a total struct from its three parts."""
    fields = zip(map(column, parts), TOTAL_PART_TYPES.items())
    return struct(
        *[part.cast(sql_type).alias(name) for part, (name, sql_type) in fields]
    )


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate the finite amounts into a total. All parts are null if there are none.

    Casting every double to a wide decimal would dominate the scan time. As a fast path, amounts
    below one million with at most four decimal places are summed as fixed-point integers, split
    into high and low bits to avoid 64-bit overflow. Only the remaining amounts are cast.
    """
    fixed_point = _to_fixed_point(column(amount))
    high = F.sum(shiftright(fixed_point, _LOW_BITS)).cast("decimal(20,0)")
    low = F.sum(fixed_point.bitwiseAND(2**_LOW_BITS - 1))
    fast_sum = ((high * 2**_LOW_BITS + low) / _FIXED_POINT_SCALE).cast("decimal(37,16)")
    parts = split_amount(amount)
    fallback_sum = F.sum(when(fixed_point.isNull(), parts["small"])).cast(
        "decimal(37,16)"
    )
    small = coalesce(fast_sum + fallback_sum, fast_sum, fallback_sum)
    return build_total(small, F.sum(parts["whole"]), F.sum(parts["vast"]))


def sum_totals(total: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum total structs, either as an aggregate or over a window."""
    sums = [F.sum(column(total)[name]) for name in TOTAL_PART_TYPES]
    return build_total(*[part.over(window) if window else part for part in sums])


def as_decimal(total: ColumnOrName) -> Column:
    """Convert a total to a decimal; null from 1e20 up, where :func:`as_double` is sufficient."""
    small, whole, vast = (column(total)[name] for name in TOTAL_PART_TYPES)
    combined = zeroifnull(whole).try_cast(_DECIMAL_36_16) + small.try_cast(
        _DECIMAL_36_16
    )
    return when(zeroifnull(vast) == 0, combined.try_cast(_DECIMAL_36_16))


def as_double(total: ColumnOrName) -> Column:
    """Convert a total to an unrounded double."""
    return coalesce(as_decimal(total).cast("double"), _large_total_value(column(total)))


def round_total(total: ColumnOrName, places: int = 2) -> Column:
    """Convert a total to a rounded double for reporting."""
    exact = F.round(as_decimal(total), places).cast("double")
    return coalesce(exact, _large_total_value(column(total)))


def mean_amount(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Divide a total by a count and return a rounded double; null if the count is zero."""
    fallback = F.round(try_divide(_large_total_value(column(total)), count), places)
    return coalesce(mean(as_decimal(total), count, places), fallback)


def percent_of_total(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Compute :func:`percent` for two total structs."""
    fallback = F.round(try_divide(as_double(part), as_double(whole)) * 100, 2)
    return coalesce(percent(as_decimal(part), as_decimal(whole)), fallback)


def percent_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return the percentage change from the old total to the new one."""
    fallback = F.round((try_divide(as_double(new), as_double(old)) - 1) * 100, 2)
    return coalesce(
        percent(as_decimal(new) - as_decimal(old), as_decimal(old)), fallback
    )


def mean(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """Divide an integer or decimal by a count and return a rounded double; null for a zero count."""
    return _divide_and_round(column(total), column(count), places).cast("double")


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``100 * part / whole`` to two places for integers or decimals; null if whole is 0."""
    return try_multiply(
        _divide_and_round(column(part), column(whole), 4), lit(100)
    ).cast("double")


def check_total(
    quantity_col: str, unit_price_col: str, discount_col: str, charged: str
) -> Column:
    """Validate the charged amount against ``quantity * unit_price * (1 - discount)``.

    Returns a struct of ``expected`` (the product, rounded once to cents) and ``agrees`` (whether
    the charged amount is within tolerance). Null if any factor is null or not finite.
    """
    quantity, price, discount, actual = map(
        col, (quantity_col, unit_price_col, discount_col, charged)
    )
    gross = try_multiply(quantity, _to_fixed_point(price))
    fast_total = try_multiply(
        gross, _FIXED_POINT_SCALE - _to_fixed_point(discount)
    ) * lit(Decimal("1e-8"))

    def check_exact(exact: Column) -> Column:
        expected = F.round(exact, 2)
        agrees = F.abs(actual.try_cast(_DECIMAL_36_16) - expected) <= lit(TOLERANCE)
        return when(
            exact.isNotNull(), _build_check_result(expected.cast("double"), agrees)
        )

    def check_rescaled(exponent: Column) -> Column:
        """Run the check with a rescaled price, for magnitudes outside the decimal range."""

        def unscale_and_check(exact: Column) -> Column:
            value = concat(exact.cast("string"), lit("E"), exponent).try_cast("double")
            expected = F.round(coalesce(value, quantity * price * (1 - discount)), 2)
            abs_diff = F.abs(_scale_down_decimal(actual, exponent) - exact) * F.pow(
                10, exponent
            )
            double_agrees = F.round(F.abs(actual - expected), 6) <= float(TOLERANCE)
            decimal_agrees = when(F.abs(expected) >= 1e18, abs_diff <= float(TOLERANCE))
            return _build_check_result(
                expected, coalesce(decimal_agrees, double_agrees)
            )

        return let(
            _discounted_total(quantity, _scale_down_decimal(price, exponent), discount),
            unscale_and_check,
        )

    unrounded_price = when(
        price.try_cast(_DECIMAL_36_18).cast("double") == price,
        price.try_cast(_DECIMAL_36_18),
    )
    return when(
        (quantity * finite_or_null(price) * finite_or_null(discount)).isNotNull(),
        coalesce(
            check_exact(fast_total),
            let(_discounted_total(quantity, unrounded_price, discount), check_exact),
            let(zeroifnull(floor(log10(F.abs(price)))), check_rescaled),
        ),
    )


def _to_fixed_point(amount: Column) -> Column:
    """Convert an amount to integer ten-thousandths; null if inexact or not below 1e6 in size."""
    scaled = rint(amount * _FIXED_POINT_SCALE)
    is_representable = (F.abs(amount) < 1e6) & (scaled / _FIXED_POINT_SCALE == amount)
    return when(is_representable, scaled.try_cast("bigint"))


def _large_total_value(total: Column) -> Column:
    small, whole, vast = (total[name] for name in TOTAL_PART_TYPES)
    rounded_sum = (F.round(small) + zeroifnull(whole)).cast("double")
    return coalesce(rounded_sum + vast, rounded_sum, vast)


def _build_check_result(expected: Column, agrees: Column) -> Column:
    return struct(expected.alias("expected"), agrees.alias("agrees"))


def _scale_down_decimal(amount: Column, exponent: Column) -> Column:
    """Divide an amount's printed decimal value by ``10 ** exponent``."""
    parts = split(amount.cast("string"), "E")
    new_exponent = zeroifnull(get(parts, 1).cast("int")) - exponent
    return concat(parts[0], lit("E"), new_exponent).try_cast(_DECIMAL_36_18)


def _discounted_total(quantity: Column, price: Column, discount: Column) -> Column:
    """Return ``quantity * price * (1 - discount)`` truncated to 18 places; null from 1e18 up.

    Spark would round a product of wide decimals to six places, so the integer and fractional parts
    are multiplied separately. A discount too small for 18 places still breaks a rounding tie.
    """
    epsilon = signum(discount).cast("int") * lit(Decimal("1e-18"))
    factor = 1 - when(F.abs(discount) < 1e-18, epsilon).otherwise(
        discount.try_cast(_DECIMAL_36_18)
    )
    whole, fraction = _split_whole_and_fraction(price)
    gross = (quantity * whole).try_cast(_DECIMAL_36_18) + quantity * fraction

    def multiply(factors: Column) -> Column:
        left, right = (_split_whole_and_fraction(factors[i]) for i in (0, 1))
        frac_product = left[1] * right[1]
        total = when(frac_product < 0, ceil(frac_product, 18)).otherwise(
            floor(frac_product, 18)
        )
        for term in (left[0] * right[0], left[0] * right[1], left[1] * right[0]):
            total = (total + term.try_cast(_DECIMAL_36_18)).try_cast(_DECIMAL_36_18)
        return total

    return let(
        array(gross.try_cast(_DECIMAL_36_18), factor.try_cast(_DECIMAL_36_18)), multiply
    )


def _split_whole_and_fraction(value: Column) -> tuple[Column, Column]:
    """Split a value into integer and fractional parts, both with the value's sign."""
    whole = when(value < 0, ceil(value)).otherwise(floor(value)).cast("decimal(18,0)")
    return whole, (value - whole).cast("decimal(18,18)")


def _divide_and_round(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide and round, avoiding double rounding.

    Decimal division already rounds, so rounding again can push a value just below a tie over it.
    Subtracting the remainder first makes the quotient exact at ``places + 1`` decimal places,
    which is all the final rounding needs.
    """
    step = divisor * lit(Decimal(1).scaleb(-places - 1))
    return F.round(try_divide(dividend - try_mod(dividend, step), divisor), places)
