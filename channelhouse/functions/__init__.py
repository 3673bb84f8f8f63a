"""Column expressions shared by the jobs: typing, durations, labels, calendar."""

from channelhouse.functions.calendar import (
    date_label, hour_label, hour_of_day, india_date_label, month_name, month_start,
    upload_year, weekday_name, weekday_no, year_month)
from channelhouse.functions.durations import (
    LONG_OVER_SECONDS, SHORT_MAX_SECONDS, duration_minutes, iso_seconds, legacy_seconds,
    length_class)
from channelhouse.functions.parsing import api_time, counter

__all__ = [
    "api_time", "counter", "iso_seconds", "legacy_seconds", "duration_minutes",
    "length_class", "upload_year", "month_start", "month_name",
    "year_month", "date_label", "hour_of_day", "hour_label", "weekday_name",
    "weekday_no", "india_date_label", "SHORT_MAX_SECONDS", "LONG_OVER_SECONDS",
]
