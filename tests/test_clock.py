"""Next-occurrence cases: week placement, grace, zones and clock changes."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from slotwise.functions import clock

NY = "America/New_York"

# as_of, zone, weekday, hour, minute, expected (elapsed roll), expected (wall-clock roll)
CASES = [
    ("2024-01-10T17:00:00Z", NY, 3, 19, 30, "2024-01-11T00:30:00", None),
    ("2024-01-10T17:00:00Z", "UTC", 3, 19, 30, "2024-01-10T19:30:00", None),
    ("2024-01-10T17:00:00Z", NY, 3, 10, 30, "2024-01-10T15:30:00", None),
    ("2024-01-10T17:00:00Z", NY, 3, 10, 29, "2024-01-17T15:29:00", None),
    ("2024-01-10T17:00:00Z", NY, 1, 0, 0, "2024-01-15T05:00:00", None),
    ("2024-01-10T17:00:00Z", NY, 7, 23, 30, "2024-01-15T04:30:00", None),
    ("2024-01-15T02:00:00Z", NY, 7, 22, 0, "2024-01-15T03:00:00", None),
    ("2024-01-15T05:30:00Z", NY, 7, 23, 30, "2024-01-22T04:30:00", None),
    ("2024-12-31T17:00:00Z", NY, 3, 9, 0, "2025-01-01T14:00:00", None),
    ("2024-03-08T17:00:00Z", NY, 1, 19, 0, "2024-03-12T00:00:00", "2024-03-11T23:00:00"),
    ("2024-11-01T16:00:00Z", NY, 1, 19, 0, "2024-11-04T23:00:00", "2024-11-05T00:00:00"),
    ("2024-03-08T17:00:00Z", NY, 7, 2, 30, "2024-03-10T07:30:00", None),
    ("2024-11-01T16:00:00Z", NY, 7, 1, 30, "2024-11-03T05:30:00", None),
    ("2025-01-08T17:00:00Z", NY, 3, 25, 0, None, None),
]


@pytest.mark.parametrize("as_of, zone, weekday, hour, minute, elapsed, wall", CASES)
def test_next_occurrence(spark, as_of, zone, weekday, hour, minute, elapsed, wall):
    at = clock.parse_instant(as_of)
    df = spark.createDataFrame([(zone, weekday, hour, minute)], "zone string, weekday int, hour int, minute int")
    df = df.withColumn("week_start", clock.local_week_start(clock.instant_lit(at), F.col("zone")))
    df = df.withColumn(
        "candidate",
        clock.slot_instant(F.col("week_start"), F.col("weekday"), F.col("hour"), F.col("minute"), F.col("zone")),
    )
    row = df.select(
        clock.roll_elapsed(F.col("candidate"), at).alias("elapsed"),
        clock.roll_wall_clock(F.col("candidate"), F.col("zone"), at).alias("wall"),
    ).first()

    def iso(v):
        return None if v is None else v.replace(tzinfo=None).isoformat()

    assert iso(row.elapsed) == elapsed
    assert iso(row.wall) == (wall if wall is not None else elapsed)


def test_iso_rendering(spark):
    ts = datetime(2025, 1, 9, 0, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp")
    assert [r[0] for r in df.select(clock.iso_utc(F.col("t"))).collect()] == ["2025-01-09T00:30:00.000Z", None]
    assert clock.iso_text("2025-01-08T17:00:00Z") == "2025-01-08T17:00:00.000Z"


FEED_STARTS = [
    ("2024-05-01T14:00:00Z", "2024-05-01T14:00:00"),
    ("2024-05-01T14:00:00.250Z", "2024-05-01T14:00:00.250000"),
    ("2024-05-01T14:00:00+02:00", "2024-05-01T12:00:00"),
    ("2024-05-01 14:00", None),
    ("", None),
    ("TBA", None),
    (None, None),
]


def test_feed_start_parsing(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(FEED_STARTS)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(clock.iso_offset_instant(F.col("t"))).collect()]
    assert [None if v is None else v.replace(tzinfo=None).isoformat() for v in got] == [e for _, e in FEED_STARTS]
