"""Date keys and UTC conversions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_micros = F.unix_micros(timestamp_col)
    midnight_micros = epoch_micros - F.pmod(epoch_micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(
        F.call_function("div", midnight_micros, F.lit(_MICROS_PER_DAY)).cast("int")
    )


def format_iso_utc(timestamp_col: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with six fractional digits unless they are all zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp_col), epoch)
    formatted = F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.replace(formatted, F.lit(".000000"), F.lit(""))


def iso_week_label(date_col: Column | str) -> Column:
    """Return an ISO week label such as ``2024-W05``, using the ISO year so no week is split at a year boundary."""
    return F.format_string(
        "%d-W%02d", F.extract(F.lit("YEAROFWEEK"), date_col), F.weekofyear(date_col)
    )
