"""Integer division, threshold bucketing and unit conversion."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier for each resource quantity suffix.
QUANTITY_FACTORS = {
    "": 1,
    "k": 1000,
    "M": 1000**2,
    "G": 1000**3,
    "T": 1000**4,
    "Ki": 1024,
    "Mi": 1024**2,
    "Gi": 1024**3,
    "Ti": 1024**4,
}
_QUANTITY_PATTERN = r"\A([0-9]+(?:\.[0-9]*)?|\.[0-9]+)([A-Za-z]*)\z"

# Human-readable size units, in powers of 1024. Values switch to the next unit at the threshold.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_THRESHOLD = 10240


def trunc_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, truncating towards zero; null for a zero divisor."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def band(value: Column, default: str, thresholds: Mapping[float, str]) -> Column:
    """Label ``value`` by the highest threshold it reaches, else ``default``. Null stays null."""
    band_name = F.when(value.isNull(), F.lit(None).cast("string"))
    for threshold in sorted(thresholds, reverse=True):
        band_name = band_name.when(value >= threshold, thresholds[threshold])
    return band_name.otherwise(default)


def parse_quantity(text: Column) -> Column:
    """Parse a quantity such as ``250m`` or ``1.5Gi`` into cores or bytes; null if invalid."""
    number = F.regexp_extract(text, _QUANTITY_PATTERN, 1).try_cast("double")
    suffix = F.regexp_extract(text, _QUANTITY_PATTERN, 2)
    factors = F.map_from_arrays(
        F.lit(list(QUANTITY_FACTORS)),
        F.lit([float(f) for f in QUANTITY_FACTORS.values()]),
    )
    return F.when(suffix == "m", number / 1000).otherwise(
        number * F.try_element_at(factors, suffix)
    )


def parse_quantity_decimal(text: Column) -> Column:
    """Like :func:`parse_quantity`, but return a decimal with scale 12 for exact sums."""
    number, suffix = (
        F.regexp_extract(text, _QUANTITY_PATTERN, group) for group in (1, 2)
    )
    # For each factor, cast to the highest precision that keeps the product exact.
    amount = F.when(suffix == "m", number.try_cast("decimal(32,9)") * Decimal("0.001"))
    for unit, factor in QUANTITY_FACTORS.items():
        precision = 35 - len(str(factor))
        scaled = number.try_cast(f"decimal({precision},12)") * Decimal(factor)
        amount = amount.when(suffix == unit, scaled)
    return amount


def format_bytes(size: Column) -> Column:
    """Format a byte count as a string such as ``8192 bytes`` or ``16 kB``."""
    formatted = F.when(
        size < SIZE_UNIT_THRESHOLD, F.concat(size.cast("string"), F.lit(" bytes"))
    )
    for power, unit in enumerate(SIZE_UNITS[1:], start=1):
        half_units = F.shiftright(size, 10 * power - 1)
        rounded = F.shiftright(half_units + 1, 1)
        fits_unit = (
            F.lit(True) if unit == SIZE_UNITS[-1] else rounded < SIZE_UNIT_THRESHOLD
        )
        formatted = formatted.when(
            fits_unit, F.concat(rounded.cast("string"), F.lit(f" {unit}"))
        )
    return formatted
