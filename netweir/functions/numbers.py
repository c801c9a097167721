"""Counter arithmetic and human-readable formatting of sizes and rates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB")
RATE_UNITS = ("bps", "Kbps", "Mbps", "Gbps", "Tbps")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division. The `/` operator casts to double and loses precision above 2^53."""
    return F.call_function("div", dividend, F.lit(divisor))


def prorate(amount: Column, part: Column, whole: Column) -> Column:
    """Return `amount * part / whole`, rounded half-even. Exact for any non-negative 64-bit amount if part <= whole."""
    scaled_remainder = amount % whole * part
    rounded_down = integer_divide(amount, whole) * part + integer_divide(
        scaled_remainder, whole
    )
    # Adding the parity bit rounds a tie up only when the result would be even.
    rounds_up = 2 * (scaled_remainder % whole) + rounded_down % 2 > whole
    return (
        F.when(part == whole, amount)
        .when(part == 0, 0)
        .otherwise(rounded_down + rounds_up.cast("long"))
    )


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`, returning 0 instead of null when there are no values."""
    return F.coalesce(
        F.sum(column if where is None else F.when(where, F.col(column))), F.lit(0)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return numerator / F.when(denominator > 0, denominator)


def readable_bytes(size: Column) -> Column:
    """Format a byte count using the largest applicable binary unit, such as '1.50 KiB'."""
    return _format_with_unit(size, 1024, BYTE_UNITS)


def readable_bps(rate: Column) -> Column:
    """Format a bit rate using the largest applicable decimal unit, such as '1.50 Mbps'."""
    return _format_with_unit(rate, 1000, RATE_UNITS)


def _format_with_unit(value: Column, base: int, units: tuple[str, ...]) -> Column:
    unit_index = sum(
        (value >= base**exponent).cast("int") for exponent in range(1, len(units))
    )
    scaled = F.bround(value / F.pow(F.lit(base), unit_index), 2).cast("decimal(38,2)")
    return F.concat(
        scaled.cast("string"), F.lit(" "), F.get(F.lit(list(units)), unit_index)
    )
