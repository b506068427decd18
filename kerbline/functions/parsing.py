"""Strict parsers for numbers, dates and times in raw exports; malformed values become null.

Each parser validates the format with a regex before casting, so the result does not depend on
the session's time zone, parser policy or ANSI mode. Input columns are passed by name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL = r"\A[+-]?\d+(?:\.\d*)?\z"
_MONTH_DAY_YEAR = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_TIME_OF_DAY = r"\A(?:[01]?\d|2[0-3]):[0-5]\d\z"
_DATE_AND_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _when_matches(column: str, pattern: str, value_expr: str) -> Column:
    return expr(f"CASE WHEN {column} RLIKE r'{pattern}' THEN {value_expr} END")


def empty_to_null(column: str) -> Column:
    """Convert empty strings to null, as a CSV reader would; whitespace-only values are kept."""
    return expr(f"nullif({column}, '')")


def parse_integer(column: str, integer_type: str) -> Column:
    """Parse a decimal string such as ``25`` or ``1.0`` as an integer, rounding half to even."""
    decimal_type = "decimal(38, 28)" if integer_type == "int" else "decimal(38, 19)"
    rounded = f"bround(try_cast({column} AS {decimal_type}))"
    return _when_matches(column, _DECIMAL, f"try_cast({rounded} AS {integer_type})")


def parse_date(column: str) -> Column:
    """Parse a month/day/year date such as ``7/04/2019``."""
    year = f"substring_index({column}, '/', -1)"
    month_day = f"substring_index({column}, '/', 2)"
    year_month_day = f"concat({year}, '-', replace({month_day}, '/', '-'))"
    return _when_matches(column, _MONTH_DAY_YEAR, f"try_cast({year_month_day} AS date)")


def parse_timestamp(column: str) -> Column:
    """Parse a string in the exact format ``YYYY-MM-DD HH:MM:SS`` as a ``timestamp_ntz``."""
    return _when_matches(column, _DATE_AND_TIME, f"try_cast({column} AS timestamp_ntz)")


def minute_of_day(column: str) -> Column:
    """Convert an ``H:MM`` or ``HH:MM`` time to minutes since midnight."""
    hour, minute = (
        f"try_cast(substring_index({column}, ':', {index}) AS int)" for index in (1, -1)
    )
    return _when_matches(column, _TIME_OF_DAY, f"{hour} * 60 + {minute}")
