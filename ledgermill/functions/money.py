"""Exact invoice arithmetic.

Spark reduces a decimal product's scale when its precision exceeds 38, as it does for quantity × price × rate.
The casts here preserve full precision until a single final rounding step, for totals below 10^23.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, column, fill_null

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"
CURRENCY = "TRY"

_HUNDREDTHS_TYPE = "decimal(37,12)"


def cast_to_total(amount: ColumnOrName) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL_TYPE``, rounding half away from zero to four decimal places."""
    return column(amount).cast(MONEY_TOTAL_TYPE)


def total_or_zero(amount: ColumnOrName) -> Column:
    """Apply :func:`cast_to_total` and replace null with 0."""
    return fill_null(cast_to_total(amount), 0)


def percent_hundredths(amount: ColumnOrName, percent: ColumnOrName) -> Column:
    """Return ``amount`` × ``percent`` exactly, without dividing by 100. ``amount`` may have a scale of up to 8."""
    amount = column(amount).cast("decimal(37,8)")
    percent = column(percent).cast(MONEY_TYPE)
    rounded_amount = amount.cast("decimal(29,0)")
    remainder = (amount - rounded_amount).cast("decimal(9,8)")
    return (rounded_amount * percent).cast(_HUNDREDTHS_TYPE) + remainder * percent


def from_hundredths(hundredths: ColumnOrName) -> Column:
    """Divide by 100, rounding once, half away from zero, to four decimal places."""
    return cast_to_total(
        column(hundredths).cast("decimal(30,2)") * F.lit(Decimal("0.01"))
    )


def gross_total(net: ColumnOrName, vat_hundredths: ColumnOrName) -> Column:
    """Add the exact net amount and VAT, rounding only the result."""
    net_hundredths = (column(net).cast("decimal(31,8)") * F.lit(Decimal(100))).cast(
        _HUNDREDTHS_TYPE
    )
    return from_hundredths(
        net_hundredths + column(vat_hundredths).cast(_HUNDREDTHS_TYPE)
    )


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount for display, e.g. "12,870.00 ₺"."""
    return F.concat(F.format_number(amount, 2), F.lit(" ₺"))
