"""Timestamp expressions. Values are UTC in ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = "INTERVAL '0 01:00:00' DAY TO SECOND"
DAY = "INTERVAL '1 00:00:00' DAY TO SECOND"

# Matches an ISO 8601 timestamp with seconds, up to six fractional digits and an optional offset of at most 18 hours.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:[+-](?:0\d|1[0-7]):[0-5]\d|Z|[+-]18:00)?\z"
)


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp, or null if invalid. A missing offset means UTC.

    Spark's cast also accepts date-only strings, padding and zone names, so the format is validated first.
    The cast then rejects invalid calendar dates.
    """
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset = F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    local_ts = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    return local_ts - offset * F.expr("INTERVAL '1' MINUTE")


def start_of_hour(ts: Column) -> Column:
    """Truncate to the hour. Avoids ``date_trunc``, which is affected by DST gaps in the session time zone."""
    return start_of_day(ts) + F.hour(ts) * F.expr(HOUR)


def start_of_day(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")


def week_number(ts: Column) -> Column:
    """Return the number of whole weeks since the Unix epoch, which is non-decreasing over time."""
    return F.floor(F.unix_date(ts.cast("date")) / 7)


def interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)").cast("double")


def cyclical_features(ts: Column) -> dict[str, Column]:
    """Return sine and cosine encodings of the month (January is 1) and weekday (Monday is 0)."""
    month_angle = 2 * math.pi * F.month(ts) / 12
    weekday_angle = 2 * math.pi * F.weekday(ts) / 7
    return {
        "month_sin": F.sin(month_angle),
        "month_cos": F.cos(month_angle),
        "day_of_week_sin": F.sin(weekday_angle),
        "day_of_week_cos": F.cos(weekday_angle),
    }
