"""Date and time helpers, independent of the session time zone. Invalid strings parse to null."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column, string_array

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_SECONDS_PER_DAY = 86_400


def strict_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date formatted exactly as ``yyyy-MM-dd``."""
    text = as_column(text).cast("string")
    return F.when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def strict_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid UTC timestamp formatted exactly as ``yyyy-MM-ddTHH:mm:ssZ``."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"^{_ISO_DATE_PATTERN}T{_ISO_TIME_PATTERN}Z\z"),
        text.try_cast("timestamp_ltz"),
    )


def utc_date(timestamp_col: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_day_end(date_col: ColumnOrName) -> Column:
    """Return the exclusive end of a UTC day, i.e. the start of the next day."""
    return F.timestamp_seconds(
        (F.unix_date(date_col).cast("long") + 1) * _SECONDS_PER_DAY
    )


def is_weekend(date_col: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday, and false for other days and null dates."""
    return F.coalesce(
        F.weekday(date_col) >= WEEKDAY_NAMES.index("Saturday"), F.lit(False)
    )


def weekday_name(date_col: ColumnOrName) -> Column:
    """Return the full English name of a date's weekday."""
    return string_array(WEEKDAY_NAMES)[F.weekday(date_col)]


def month_name(date_col: ColumnOrName) -> Column:
    """Return the full English name of a date's month."""
    return F.element_at(string_array(MONTH_NAMES), F.month(date_col))


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(date_col).cast("string"), 1, len("yyyy-MM"))


def landing_date() -> Column:
    """Build the landing date from year, month and day. Filters on it allow partition pruning."""
    return F.make_date("year", "month", "day")


def landed_on(day: date) -> Column:
    """Return a partition filter for the given landing date."""
    return (
        (F.col("year") == day.year)
        & (F.col("month") == day.month)
        & (F.col("day") == day.day)
    )


def landing_day_columns(date_col: ColumnOrName) -> dict[str, Column]:
    """Split a date into the year, month and day partition columns."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
    }


def padded_landing_day() -> dict[str, Column]:
    """Return the year, month and day columns as the zero-padded strings used in landing paths."""
    widths = {"year": 4, "month": 2, "day": 2}
    return {
        col_name: F.lpad(col_name, F.greatest(F.length(col_name), F.lit(width)), "0")
        for col_name, width in widths.items()
    }


def landing_folder(source: Column) -> Column:
    """Build the partition path for a source and the row's landing date, with a trailing slash."""
    return F.format_string(
        "%s/year=%s/month=%s/day=%s/", source, *padded_landing_day().values()
    )
