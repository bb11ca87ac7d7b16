"""UTC timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{6})?Z\z"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division. Unlike `floor(a / b)`, this is exact for 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(time), period_seconds * MICROS_PER_SECOND)


def period_start(time: Column | str, period_seconds: int) -> Column:
    return F.timestamp_seconds(period_number(time, period_seconds) * period_seconds)


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(period_number(time, SECONDS_PER_DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its UTC week."""
    return F.trunc(utc_day(time), "week")


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_iso_time(text: Column) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS[.ffffff]Z, returning null for invalid timestamps."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_time(time: Column | str) -> Column:
    """Format a timestamp as accepted by `parse_iso_time`, omitting fractional seconds when they are zero."""
    seconds = F.pmod(period_number(time, 1), F.lit(SECONDS_PER_DAY))
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    return F.concat(
        utc_day(time).cast("string"),
        F.format_string(
            "T%02d:%02d:%02d",
            F.floor(seconds / 3600),
            F.floor(seconds / 60) % 60,
            seconds % 60,
        ),
        F.when(micros > 0, F.format_string(".%06dZ", micros)).otherwise("Z"),
    )


def parse_pdf_date(text: Column) -> Column:
    """Read a PDF date such as D:20250305062638+02'00'; null unless it is a real time.

    Fields omitted at the end take their lowest values, and a date without a zone is in UTC.
    """
    pattern = r"\AD:((?!0000)[0-9]{4}(?:[0-9]{2}){0,5})(?:Z(?:00'?){0,2}|([+-])([0-9]{2})'?(?:([0-5][0-9])'?)?)?\z"
    digits, sign, hours, minutes = (
        F.regexp_extract(text, pattern, group) for group in (1, 2, 3, 4)
    )
    padded_digits = F.overlay(F.lit("00000101000000"), digits, 1)
    local_time = parse_iso_time(
        F.regexp_replace(
            padded_digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
        )
    )
    offset = (
        F.lpad(hours, 2, "0").cast("int") * 3600
        + F.lpad(minutes, 2, "0").cast("int") * 60
    )
    return F.when(
        offset < SECONDS_PER_DAY,
        add_seconds(local_time, F.when(sign == "+", -offset).otherwise(offset)),
    )
