"""Normalization of codes and contact details."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    nullif,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

MIN_PHONE_DIGITS = 7


def normalize_code(code: Column) -> Column:
    """Trim and uppercase the code, returning null if it is blank."""
    return nullif(upper(trim(code)), lit(""))


def normalize_email(email: Column) -> Column:
    """Trim the address and lowercase A-Z, returning null for placeholders without an ``@``."""
    return when(
        email.contains("@"), translate(trim(email), ascii_uppercase, ascii_lowercase)
    )


def normalize_phone(phone: Column) -> Column:
    """Strip non-digit characters, returning null for placeholders with too few digits."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)
