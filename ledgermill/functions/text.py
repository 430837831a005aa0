"""Turkish case conversion, plus validation and normalization of phone numbers, tax numbers and names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, column, is_true

# Validation patterns.
STRICT_PHONE_PATTERN = r"\+90[0-9]{10}"
MOBILE_DIGITS_PATTERN = "(?:90|0)?(5[0-9]{9})"
TAX_NUMBER_PATTERN = "[0-9]{10,11}"
COMPANY_TAX_NUMBER_PATTERN = "[0-9]{10}"
SENDER_NAME_PATTERN = "[A-Z0-9]{1,11}"
SUBDOMAIN_PATTERN = "(?!-)[a-z0-9çğıöşü-]{3,63}(?<!-)"
UUID = "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return true if ``text`` fully matches ``pattern``. Null input or a trailing newline returns false."""
    return is_true(column(text).rlike(rf"\A(?:{pattern})\z"))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true if ``text`` is neither null nor empty."""
    return is_true(column(text) != "")


def turkish_lower(text: ColumnOrName) -> Column:
    """Lowercase using Turkish rules: İ becomes i and I becomes ı."""
    return F.lower(_replace_literal(_replace_literal(text, "İ", "i"), "I", "ı"))


def turkish_upper(text: ColumnOrName) -> Column:
    """Uppercase using Turkish rules: i becomes İ and ı becomes I."""
    return F.upper(_replace_literal(text, "i", "İ"))


def _replace_literal(text: ColumnOrName, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def extract_digits(text: ColumnOrName) -> Column:
    """Remove all characters except the digits 0-9 from ``text``."""
    return F.regexp_replace(text, "[^0-9]+", "")


def mobile_number(phone: ColumnOrName) -> Column:
    """Normalize a Turkish mobile number to the gateway format (905XXXXXXXXX), returning null if invalid."""
    digits = extract_digits(phone)
    return F.when(
        is_full_match(digits, MOBILE_DIGITS_PATTERN),
        F.concat(F.lit("90"), F.substring(digits, -10, 10)),
    )


def display_phone(phone: ColumnOrName) -> Column:
    """Ensure ``phone`` starts with the country code, replacing any trunk prefix 0. No other cleanup is applied."""
    return F.when(is_non_empty(phone), F.regexp_replace(phone, r"\A(?:\+90|0)?", "+90"))


def strip_tax_prefix(tax_number: ColumnOrName) -> Column:
    """Strip the tax office prefix "VD:" that some users type before the number."""
    return F.regexp_replace(tax_number, r"\AVD:", "")


def clean_tax_number(tax_number: ColumnOrName) -> Column:
    """Remove whitespace and dashes, returning null unless the result is 10 or 11 digits."""
    cleaned = F.regexp_replace(tax_number, r"[\s-]+", "")
    return F.when(is_full_match(cleaned, TAX_NUMBER_PATTERN), cleaned)


def is_invalid_tax_number(tax_number: ColumnOrName) -> Column:
    """Return true if the tax number is non-empty but can't be normalized."""
    return is_non_empty(tax_number) & F.isnull(clean_tax_number(tax_number))


def clean_email(email: ColumnOrName) -> Column:
    """Trim the address and lowercase its ASCII letters, returning null if it has no @."""
    normalized = F.translate(
        F.trim(email), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.when(column(email).contains("@"), normalized)


def normalize_subdomain(name: ColumnOrName) -> Column:
    """Lowercase a subdomain. Return null if it contains İ, which has no single-character lowercase outside Turkish."""
    return F.when(~column(name).contains("İ"), F.lower(name))


def deterministic_uuid(*parts: ColumnOrName) -> Column:
    """Derive a version 8 UUID from a hash of ``parts``, so that ids are stable across task retries."""
    digest = F.sha2(F.concat_ws("/", *parts), 256)
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
