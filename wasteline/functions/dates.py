"""Service dates and period keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wasteline.functions.numbers import parse_number
from wasteline.functions.text import trim_edges

# Leading ISO date: the text is read as an ISO date or date-time only when it starts so.
ISO_DATE = r"^\s*\d{4}-\d{1,2}-\d{1,2}"
# US month/day/year text, with or without an hour:minute time.
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
US_DATE_TIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$"

# Full English month names in calendar order; they name the months of the logs.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Year used to place a period whose year text is not a number.
DEFAULT_YEAR = 2024
# Month number used to place a period whose month text is not a full month name.
DEFAULT_MONTH = 1

FOUR_DIGIT_YEAR = r"^\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_service_date(c: Column | str) -> Column:
    """A zone-less timestamp from a date cell, or null when it does not parse.

    Text that starts like an ISO date is cast as an ISO date or date-time;
    otherwise only exact ``M/d/yyyy`` or ``M/d/yyyy H:mm`` is accepted.
    Serial numbers, month names and words give null.
    """
    c = _col(c)
    iso = F.when(c.rlike(ISO_DATE), trim_edges(c).try_cast("timestamp_ntz"))
    us_day = F.when(c.rlike(US_DATE), F.try_to_timestamp(c, F.lit("M/d/yyyy")))
    us_time = F.when(c.rlike(US_DATE_TIME), F.try_to_timestamp(c, F.lit("M/d/yyyy H:mm")))
    return F.coalesce(iso, us_day.cast("timestamp_ntz"), us_time.cast("timestamp_ntz"))


def month_key(ts: Column | str) -> Column:
    """Month key such as '2024-10'."""
    return F.date_format(_col(ts), "yyyy-MM")


def year_key(ts: Column | str) -> Column:
    """Four-digit year text."""
    return F.date_format(_col(ts), "yyyy")


def month_number(c: Column | str, default: int = DEFAULT_MONTH) -> Column:
    """1-12 for an exact full English month name, else ``default``."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES, 1) for x in (F.lit(m), F.lit(i))])
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default))


def year_number(c: Column | str, default: int = DEFAULT_YEAR) -> Column:
    """The year text read as a decimal number, else ``default``."""
    return parse_number(c, float(default))


def period_label(month: Column | str, year: Column | str) -> Column:
    """Display label such as 'October 2024'."""
    return F.concat(_col(month), F.lit(" "), _col(year))


def is_valid_month(c: Column | str) -> Column:
    """True for an exact full English month name (capital initial)."""
    return F.coalesce(_col(c).isin(*MONTH_NAMES), F.lit(False))


def is_valid_year(c: Column | str) -> Column:
    """True for a four-digit year text."""
    return F.coalesce(_col(c).rlike(FOUR_DIGIT_YEAR), F.lit(False))


def period_month_key(year: Column | str, month: Column | str) -> Column:
    """'yyyy-MM' for a valid year and month text, else null."""
    year, month = _col(year), _col(month)
    mm = F.lpad(month_number(month).cast("string"), 2, "0")
    return F.when(is_valid_year(year) & is_valid_month(month), F.concat(year, F.lit("-"), mm))


def utc_timestamp(value) -> Column:
    """A timestamp literal for a UTC wall-clock time, independent of the session time zone."""
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(value.timestamp()))
