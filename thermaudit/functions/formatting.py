"""Rendering values the way the protocol prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(value: Column, places: int) -> Column:
    """A number with exactly `places` decimals, '.' separator, no grouping; NULL stays NULL.

    The value is rounded as a double, half to even on its exact binary value.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))


def as_stored(value: Column) -> Column:
    """A decimal printed with its own scale (90.00 stays '90.00')."""
    return value.cast("string")


def iso_date(value: Column) -> Column:
    return F.date_format(value, "yyyy-MM-dd")


def iso_moment(value: Column) -> Column:
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss")


def grouped(value: Column, places: int) -> Column:
    """A number with `places` decimals and ',' between thousands (1,234.50)."""
    return F.format_number(value.cast("double"), places)
