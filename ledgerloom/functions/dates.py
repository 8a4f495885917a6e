"""Date parsing that is independent of the session time zone and time parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_TRADING_DAY_PATTERN = r"\A\d{1,2}-[A-Za-z]{3}-\d{2}\z"
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

# Two-digit years at or above the pivot map to the 1900s, and the rest to the 2000s.
_CENTURY_PIVOT = "69"


def us_date(text: Column) -> Column:
    """Parse a month/day/year date such as ``6/30/2013``, or return null if invalid."""
    iso_date = F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")
    return F.when(text.rlike(_US_DATE_PATTERN), iso_date.try_cast("date"))


def bracketed_us_date(text: Column) -> Column:
    """Parse a parenthesized date such as ``(6/30/2013)``, or return null if invalid."""
    return us_date(F.regexp_extract(text, r"\A\((.*)\)\z", 1))


def trading_day(text: Column) -> Column:
    """Parse a date such as ``8-Nov-13`` (case-insensitive), or return null if invalid."""
    day = F.substring_index(text, "-", 1)
    month = F.find_in_set(F.lower(F.substring(text, -6, 3)), F.lit(_MONTHS))
    year = F.substring(text, -2, 2)
    century = F.when(year >= _CENTURY_PIVOT, "19").otherwise("20")
    iso_date = F.concat_ws("-", F.concat(century, year), month, day)
    return F.when(text.rlike(_TRADING_DAY_PATTERN), iso_date.try_cast("date"))


def hour_start(ts: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour, avoiding ``date_trunc``'s time zone conversion."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), zero, zero
    )
