"""UTC date arithmetic and ISO 8601 parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch seconds at the start of years 1 and 10000.
_MIN_EPOCH_SECONDS = -62_135_596_800
_END_EPOCH_SECONDS = 253_402_300_800

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|{_OFFSET_PATTERN})\z"
)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, truncating fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def format_iso8601(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with a ``+00:00`` offset, including microseconds only when non-zero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(MICROS_PER_SECOND))
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    datetime_str = F.replace(format_utc(timestamp), F.lit(" "), F.lit("T"))
    return F.concat(datetime_str, fraction.otherwise(""), F.lit("+00:00"))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp rounded to microseconds; null if non-finite or outside years 1 to 9999."""
    whole_seconds = F.floor(seconds)
    micros = whole_seconds * MICROS_PER_SECOND + F.rint(
        (seconds - whole_seconds) * MICROS_PER_SECOND
    ).cast("bigint")
    return F.when(
        (seconds >= _MIN_EPOCH_SECONDS) & (seconds < _END_EPOCH_SECONDS),
        F.timestamp_micros(micros),
    )


def parse_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date, returning null for invalid dates."""
    return F.when(~text.startswith("0000"), text.try_cast("date"))


def parse_utc(text: Column) -> Column:
    """Parse a datetime string without a time zone as UTC, returning null for invalid values."""
    return F.when(
        ~text.startswith("0000"), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction]`` followed by ``Z`` or an offset, returning null for other formats."""
    local_ts = F.concat(
        F.regexp_extract(text, _TIMESTAMP_PATTERN, 1), F.lit("Z")
    ).try_cast("timestamp")
    is_utc = text.endswith("+00:00") | text.endswith("Z")
    offset_minutes = (
        F.substring(text, -6, 6).try_cast("interval hour to minute").try_cast("bigint")
    )
    return F.timestamp_micros(
        F.unix_micros(local_ts)
        - F.when(is_utc, 0).otherwise(offset_minutes * 60 * MICROS_PER_SECOND)
    )
