"""Publish-calendar expressions. All assume a UTC session (see ``session.prepare``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upload_year(ts: Column | str) -> Column:
    return F.year(_col(ts)).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def month_name(ts: Column | str) -> Column:
    """Full English month name, 'March'."""
    return F.date_format(_col(ts), "MMMM")


def year_month(ts: Column | str) -> Column:
    return F.date_format(_col(ts), "yyyy-MM")


def date_label(ts: Column | str) -> Column:
    """'Mar 05, 2024'."""
    return F.date_format(_col(ts), "MMM dd, yyyy")


def hour_of_day(ts: Column | str) -> Column:
    return F.hour(_col(ts)).cast("int")


def hour_label(ts: Column | str) -> Column:
    """Two-digit 12-hour clock with AM/PM: '12 AM', '01 PM'."""
    return F.date_format(_col(ts), "hh a")


def weekday_name(ts: Column | str) -> Column:
    """'Monday' to 'Sunday'."""
    return F.date_format(_col(ts), "EEEE")


def weekday_no(ts: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(ts)).cast("int")


def india_date_label(ts: Column | str) -> Column:
    """The date label of the instant in India time (UTC+05:30)."""
    return F.date_format(F.from_utc_timestamp(_col(ts), "Asia/Kolkata"), "MMM dd, yyyy")
