"""Normalized join keys for matching free-text street and borough names across sources."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    trim,
    upper,
    when,
)

UNKNOWN = "unknown"
STREET = ("borough_key", "street_key")

# Street suffixes that vary between sources, mapped to the centerline's abbreviations.
STREET_SUFFIXES = {"STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "BOULEVARD": "BLVD"}


def street_key(name: Column) -> Column:
    """Uppercase a street name, collapse spaces and abbreviate the suffix; null if blank."""
    key = regexp_replace(upper(trim(name)), " {2,}", " ")
    for suffix, abbreviation in STREET_SUFFIXES.items():
        key = regexp_replace(key, rf"{suffix}\z(?<![^ ]{suffix})", abbreviation)
    return when(trim(name) != "", key)


def borough_key(name: Column) -> Column:
    """Normalize a borough name to its decoded form, such as ``staten_island``; null if blank."""
    return when(trim(name) != "", regexp_replace(lower(trim(name)), " +", "_"))


def street_keys(borough_col: str, street_col: str) -> dict[str, Column]:
    """Build the ``STREET``, which identify a street within a borough."""
    return {
        "borough_key": borough_key(col(borough_col)),
        "street_key": street_key(col(street_col)),
    }


def label(value: Column, default: str = UNKNOWN) -> Column:
    """Cast a value to a string for reporting, replacing null with ``default``."""
    return coalesce(value.cast("string"), lit(default))
