"""Strict number parsing and exact decimal aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"
MONEY_TEXT = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def strict_integer(text: Column, type_name: str = "bigint") -> Column:
    """Optional minus and digits, no spaces, within ``type_name``; else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def strict_money(text: Column, type_name: str = "decimal(14,2)") -> Column:
    """Digits with up to two decimals that fit ``type_name``; else null."""
    return F.when(text.rlike(MONEY_TEXT), text.try_cast(type_name))


def money_sum(amount: Column, type_name: str = "decimal(18,2)") -> Column:
    """Null-skipping sum, null when no value, as ``type_name``."""
    return F.sum(amount).cast(type_name)


def money_mean(amount: Column, mode: str = "truncate", type_name: str = "decimal(18,2)") -> Column:
    """Mean of the non-null values in whole cents.

    ``truncate`` cuts toward zero and ``half_up`` rounds half away from zero.
    Both are computed from an exact decimal sum and count, never via doubles.
    """
    total = F.sum(amount)
    count = F.count(amount)
    if mode == "truncate":
        # Casting a decimal to scale 0 rounds half up, so cut toward zero explicitly.
        exact_cents = total * 100 / count
        cents = F.when(exact_cents >= 0, F.floor(exact_cents)).otherwise(F.ceil(exact_cents))
        return F.when(count > 0, cents / 100).cast(type_name)
    if mode == "half_up":
        return F.when(count > 0, F.round(total / count, 2)).cast(type_name)
    raise ValueError(f"unknown mean mode {mode!r}")
