"""Date conversions for the Jalali (Solar Hijri) calendar used by the attendance system.

This is the arithmetic calendar, with eight leap years spread evenly over each 33-year cycle: those
where ``year % 33`` is 1, 5, 9, 13, 17, 22, 26 or 30. The first six months have 31 days, the next
five have 30, and the last has 29 or 30.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    floor,
    least,
    lit,
    substring,
    unix_date,
    when,
)

from nightporter.functions.clock import to_date, zero_pad
from nightporter.functions.columns import (
    ColumnOrName,
    as_column,
    integer_divide,
    reusable,
)

_CYCLE_YEARS = 33
_CYCLE_DAYS = 33 * 365 + 8
_LONG_MONTH_DAYS = 6 * 31

# Year y starts on Unix day (y * _CYCLE_DAYS - _EPOCH_OFFSET) // _CYCLE_YEARS. The offset is anchored
# at 1403/01/01 (2024-03-20), when 25/33 of a day has accumulated towards the next leap day.
_EPOCH_OFFSET = (
    1403 * _CYCLE_DAYS - (date(2024, 3, 20) - date(1970, 1, 1)).days * _CYCLE_YEARS - 25
)

_DATE_PATTERN = r"\A[0-9]{4}/(0[1-6]/(0[1-9]|[12][0-9]|3[01])|(0[7-9]|1[0-2])/(0[1-9]|[12][0-9]|30))\z"


def _cycle_position(date_col: ColumnOrName) -> Column:
    """Return the offset from the start of year 0 to the end of the day, in units of 1/33 day."""
    return unix_date(to_date(date_col)).cast("long") * _CYCLE_YEARS + (
        _EPOCH_OFFSET + _CYCLE_YEARS - 1
    )


def jalali_year(date_col: ColumnOrName) -> Column:
    """Return the Jalali year of a date or timestamp."""
    return integer_divide(_cycle_position(date_col), _CYCLE_DAYS)


def jalali_year_start(year: Column) -> Column:
    """Return the Gregorian date on which a Jalali year starts."""
    unix_day = floor((year.cast("long") * _CYCLE_DAYS - _EPOCH_OFFSET) / _CYCLE_YEARS)
    return date_from_unix_date(unix_day.cast("int"))


@reusable
def to_jalali(date_col: ColumnOrName, separator: str = "/") -> Column:
    """Format a date or timestamp as Jalali ``YYYY/MM/DD``, zero-padded to sort chronologically."""
    day_offset = integer_divide(_cycle_position(date_col) % _CYCLE_DAYS, _CYCLE_YEARS)
    in_long_month = day_offset < _LONG_MONTH_DAYS
    month = when(in_long_month, integer_divide(day_offset, 31)).otherwise(
        integer_divide(day_offset - 6, 30)
    )
    day_of_month = when(in_long_month, day_offset % 31).otherwise((day_offset - 6) % 30)
    return concat(
        zero_pad(jalali_year(date_col), 4),
        lit(separator),
        zero_pad(month + 1, 2),
        lit(separator),
        zero_pad(day_of_month + 1, 2),
    )


def jalali_month(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as Jalali ``YYYY/MM``."""
    return substring(to_jalali(date_col), 1, 7)


@reusable
def from_jalali(date_str: ColumnOrName) -> Column:
    """Parse Jalali ``YYYY/MM/DD`` to a Gregorian date, or null if the format or date is invalid."""
    date_str = as_column(date_str)
    year, month, day = (
        substring(date_str, start, length).try_cast("int")
        for start, length in ((1, 4), (6, 2), (9, 2))
    )
    day_offset = (month - 1) * 30 + least(month - 1, lit(6)) + day - 1
    gregorian = date_add(jalali_year_start(year), day_offset)
    return when(
        date_str.rlike(_DATE_PATTERN) & (gregorian < jalali_year_start(year + 1)),
        gregorian,
    )
