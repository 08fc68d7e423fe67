"""Exact sums of hours that are order-independent and do not drift when values are added and then retracted.

Floating point guarantees neither, and a decimal cannot represent every finite double. Each value is therefore assigned
to a *band* spanning twelve orders of magnitude and stored as a decimal *mantissa* scaled to that band. Band 0, from
1e-6 to 1e6, holds all typical hour values unscaled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = "DECIMAL(25, 18)"
MANTISSA_SUM = "DECIMAL(35, 18)"


def band(number: Column) -> Column:
    """Return a number's magnitude band, or 0 for zero."""
    return F.coalesce(F.floor((F.log10(F.abs(number)) + 6) / 12), F.lit(0)).cast("int")


def mantissa(number: Column) -> Column:
    """Divide a number by its band's scale factor and cast it to decimal."""
    return (
        number / _band_scale_sqrt(band(number)) / _band_scale_sqrt(band(number))
    ).cast(_MANTISSA)


def sum_bands(band_col: str, mantissa_col: str) -> Column:
    """Combine per-band mantissa sums into a single total, adding in ascending band order."""
    scale_sqrt = _band_scale_sqrt(F.col(band_col))
    band_totals = F.sort_array(
        F.collect_list(
            F.struct(
                band_col, (F.col(mantissa_col) * scale_sqrt * scale_sqrt).alias("value")
            )
        )
    )
    return F.aggregate(band_totals["value"], F.lit(0.0), lambda acc, value: acc + value)


def ordinary_part(number: Column) -> Column:
    """Return the number as a decimal if it is in band 0, otherwise 0."""
    return F.when(band(number) != 0, 0).otherwise(number).cast(_MANTISSA)


def extreme_part(number: Column) -> Column:
    """Return the number if it is outside band 0, otherwise 0."""
    return F.when(band(number) != 0, number).otherwise(0.0)


def _band_scale_sqrt(band_number: Column) -> Column:
    """Return the square root of a band's scale. It is applied twice, as the outermost scales do not fit in a double."""
    return F.pow(F.lit(10), 6 * band_number)
