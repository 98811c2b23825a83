"""EXIF date text to timestamps, and timestamps to report text."""

from pyspark.sql import Column, functions as F

# 'YYYY:MM:DD HH:MM:SS' with one- or two-digit fields, a day that may be a
# space and one digit, and any run of whitespace between date and time.
EXIF_DATETIME_PATTERN = (
    r"^(\d{4}):(\d{1,2}):(\d{1,2}| \d)\s+(\d{1,2}):(\d{1,2}):(\d{1,2})$")


def parse_exif_datetime(text: Column) -> Column:
    """The naive timestamp an EXIF date string denotes, or null.

    The date must exist, the year lies in 1..9999, the hour in 0..23 and
    minutes and seconds in 0..59; anything before or after the pattern, a
    trailing space or '-' separators make the value null.
    """
    def field(i: int) -> Column:
        return F.trim(F.regexp_extract(text, EXIF_DATETIME_PATTERN, i)).try_cast("int")

    year, month, day, hour, minute, second = (field(i) for i in range(1, 7))
    valid = (text.rlike(EXIF_DATETIME_PATTERN) & (year >= 1)
             & (hour <= 23) & (minute <= 59) & (second <= 59))
    return F.when(valid, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def iso_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when the microseconds are
    not zero; null stays null."""
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


def month_text(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")
