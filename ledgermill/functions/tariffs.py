"""Pricing for messages, ERP calls and subscription plans."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, column, map_value

# A single SMS fits 160 characters; longer messages are split into segments of 153. Prices are in lira.
SINGLE_SMS_LENGTH = 160
SMS_PART_LENGTH = 153
SEGMENT_PRICE = Decimal("0.05")

# The ERP charges credit for every call except login and logout.
CALL_CREDIT = Decimal("0.0125")
SESSION_SERVICES = ("login", "logout")

MONTHLY_PRICES = {"starter": 99, "professional": 299, "enterprise": 999}


def sms_segments(text: ColumnOrName) -> Column:
    """Return the number of SMS segments needed to send ``text``."""
    length = F.length(text)
    return (
        F.when(length <= SINGLE_SMS_LENGTH, 1)
        .otherwise(F.ceil(length / SMS_PART_LENGTH))
        .cast("int")
    )


def sms_cost(segments: ColumnOrName) -> Column:
    """Return the exact cost of the given number of SMS segments."""
    return column(segments) * F.lit(SEGMENT_PRICE)


def is_billable_call(service_name: ColumnOrName) -> Column:
    """Return true for ERP services that consume call credit."""
    return ~column(service_name).isin(*SESSION_SERVICES)


def call_credit(billable_calls: ColumnOrName) -> Column:
    """Return the exact credit consumed by the given number of billable calls."""
    return column(billable_calls) * F.lit(CALL_CREDIT)


def monthly_price(plan_name: ColumnOrName) -> Column:
    """Return a plan's monthly fee. Trials and unknown plans are free."""
    return map_value(plan_name, MONTHLY_PRICES, 0)
