"""Display text of KPI values, as the reports print them.

All formatting goes through ``format_number``, which rounds the double's exact
value half to even, as Python's own ``format`` does; ``format_string`` and
``bround`` do not agree with it on rounding ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CURRENCY = "₹"


def _plain(value: Column, decimals: int) -> Column:
    """Fixed decimals, no thousands separator."""
    return F.regexp_replace(F.format_number(value, decimals), ",", "")


def integer_text(value: Column) -> Column:
    """Whole number with comma separators: 25000 -> '25,000'."""
    return F.format_number(value, 0)


def percent_text(value: Column) -> Column:
    """Fraction as a percent with two decimals and no separators: 12.5 -> '1250.00%'."""
    return F.concat(_plain(value * F.lit(100.0), 2), F.lit("%"))


def unit_text(value: Column, unit: str) -> Column:
    """Two decimals, no separators, then a unit: '1248.84 minutes'."""
    return F.concat(_plain(value, 2), F.lit(" " + unit))


def currency_text(value: Column, symbol: str = DEFAULT_CURRENCY) -> Column:
    """Money with the sign before the symbol: -64083.55 -> '-₹64,083.55'."""
    body = F.concat(F.lit(symbol), F.format_number(F.abs(value), 2))
    return F.when(value < 0, F.concat(F.lit("-"), body)).otherwise(body)


def display_text(value: Column, display_format: Column | str, symbol: str = DEFAULT_CURRENCY) -> Column:
    """Display text of ``value`` by its declared format; NULL value gives NULL."""
    fmt = F.lit(display_format) if isinstance(display_format, str) else display_format
    v = value.cast("double")
    text = (
        F.when(fmt == "integer", integer_text(v))
        .when(fmt == "percent", percent_text(v))
        .when(fmt == "minutes", unit_text(v, "minutes"))
        .when(fmt == "days", unit_text(v, "days"))
        .when(fmt == "currency", currency_text(v, symbol))
        .otherwise(v.cast("string"))
    )
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(text)


def round2(value: Column) -> Column:
    """Round to two decimals, half to even on the exact double (as Python's ``round``)."""
    return _plain(value, 2).cast("double")
