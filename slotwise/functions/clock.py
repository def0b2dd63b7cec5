"""Clock rules: weekly slots to UTC instants, as Spark column expressions.

All expressions assume the session time zone is UTC (see
``slotwise.session.use_utc``): a wall-clock time in zone Z is held as the
instant at which a UTC clock shows that time.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/New_York"
GRACE = timedelta(minutes=90)  # a meeting that started this recently is still listed
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def parse_instant(value: str | datetime) -> datetime:
    """A run clock as an aware UTC datetime, from ISO text or a datetime."""
    if isinstance(value, datetime):
        dt = value
    else:
        dt = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def instant_lit(value: str | datetime) -> Column:
    return F.lit(parse_instant(value)).cast("timestamp")


def iso_text(value: str | datetime) -> str:
    """Python rendering of an instant in the published ISO form."""
    dt = parse_instant(value)
    return dt.strftime("%Y-%m-%dT%H:%M:%S.") + f"{dt.microsecond // 1000:03d}Z"


def iso_utc(ts: Column) -> Column:
    """Instant as yyyy-MM-ddTHH:mm:ss.SSSZ text."""
    return F.date_format(ts, ISO_MILLIS)


def zone_or_default(timezone_col: Column) -> Column:
    return F.coalesce(timezone_col, F.lit(DEFAULT_ZONE))


def local_week_start(as_of: Column, zone: Column) -> Column:
    """Local date of the Monday of the ISO week that contains ``as_of`` in ``zone``."""
    return F.to_date(F.date_trunc("week", F.from_utc_timestamp(as_of, zone)))


def slot_instant(week_start: Column, weekday: Column, hour: Column, minute: Column, zone: Column) -> Column:
    """Instant of local date ``week_start + weekday - 1`` at hour:minute in ``zone``.

    A local time skipped by a clock change moves forward by the gap; a repeated
    local time takes the earlier instant. Out-of-range clocks give null.
    """
    day = F.date_add(week_start, weekday - 1)
    return F.try_make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), hour, minute, F.lit(0), zone
    )


def roll_elapsed(candidate: Column, as_of: datetime) -> Column:
    """Add 168 elapsed hours when the slot began over 90 minutes before ``as_of``."""
    threshold = F.lit(as_of - GRACE).cast("timestamp")
    return F.when(candidate < threshold, candidate + F.expr("INTERVAL '168' HOUR")).otherwise(candidate)


def roll_wall_clock(candidate: Column, zone: Column, as_of: datetime) -> Column:
    """Like ``roll_elapsed``, but a rolled slot keeps its local wall-clock time."""
    threshold = F.lit(as_of - GRACE).cast("timestamp")
    next_week_local = F.from_utc_timestamp(candidate, zone) + F.expr("INTERVAL '7' DAY")
    return F.when(candidate < threshold, F.to_utc_timestamp(next_week_local, zone)).otherwise(candidate)


def iso_offset_instant(text: Column) -> Column:
    """ISO-8601 instant text carrying Z or a numeric offset; null otherwise."""
    pattern = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))
