"""Meetings as a weekly cycle: clashes on one link, and times without any meeting.

Every meeting lasts an hour and repeats each week, so its start is a place in a cycle of
168 hours.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import clock, text
from slotwise.operators.meetings import DURATION_MINUTES

_MINUTE = 60_000_000
_LENGTH = DURATION_MINUTES * _MINUTE
_WEEK = 168 * 60 * _MINUTE
_HOURS = _WEEK // _LENGTH


def double_booked_links(directory: DataFrame) -> DataFrame:
    """Pairs of different meetings that use one link at overlapping times of the week.

    ``directory`` lists each meeting once (``reports.meeting_directory``), so a link has at
    most a few meetings for each minute of the week. A meeting can only clash with those
    that start in its own hour of the cycle or the next one; pairs are joined on the link
    and that hour, which spreads a popular link over 168 keys.
    """
    starts = directory.select(
        text.shared_link(F.col("join_url")).alias("link"),
        "site_id",
        "row_idx",
        F.pmod(F.unix_micros("next_occurrence"), F.lit(_WEEK)).alias("_place"),
    ).filter(F.col("link").isNotNull())
    hour = F.floor(F.col("_place") / F.lit(_LENGTH)).cast("int")
    first = starts.select(
        "link",
        F.col("site_id").alias("first_site_id"),
        F.col("row_idx").alias("first_row_idx"),
        F.col("_place").alias("_first"),
        F.explode(F.array(hour, (hour + 1) % _HOURS)).alias("_hour"),
    )
    second = starts.select(
        "link",
        F.col("site_id").alias("second_site_id"),
        F.col("row_idx").alias("second_row_idx"),
        F.col("_place").alias("_second"),
        hour.alias("_hour"),
    )
    apart = F.pmod(F.col("_second") - F.col("_first"), F.lit(_WEEK))
    pairs = first.join(second, ["link", "_hour"]).withColumn("_apart", apart)
    return pairs.filter((F.col("_apart") > 0) & (F.col("_apart") < _LENGTH)).select(
        "link",
        "first_site_id",
        "first_row_idx",
        "second_site_id",
        "second_row_idx",
        (F.lit(DURATION_MINUTES) - F.col("_apart") / F.lit(_MINUTE)).cast("int").alias("overlap_minutes"),
    )


def coverage_gaps(meetings: DataFrame, sites: DataFrame, as_of: str | datetime) -> DataFrame:
    """Stretches of the coming week in which a site has no meeting under way.

    ``sites`` holds the site_id of every site to report on, ``meetings`` site_id and
    next_occurrence. Rows without site_id tell the same for all sites together. A week has
    a bounded number of start times, so these are made distinct before any are sorted.
    """
    begins = clock.instant_lit(as_of)
    offset = F.pmod(F.unix_micros("next_occurrence") - F.unix_micros(begins), F.lit(_WEEK))
    starts = (
        meetings.filter(F.col("next_occurrence").isNotNull())
        .join(sites.select("site_id"), "site_id", "left_semi")
        .select("site_id", offset.alias("_start"))
        .distinct()
    )
    together = starts.select(F.lit(None).cast("string").alias("site_id"), "_start").distinct()
    starts = starts.unionByName(together)
    # One that is under way at the week's end was also under way at its start.
    wrapped = starts.filter(F.col("_start") > _WEEK - _LENGTH).withColumn("_start", F.col("_start") - _WEEK)
    # Something that ends with the week's beginning makes the first gap start there.
    every = sites.select("site_id").unionByName(sites.sparkSession.createDataFrame([(None,)], "site_id string"))
    edge = every.withColumn("_start", F.lit(-_LENGTH).cast("bigint"))
    following = F.lead("_start").over(Window.partitionBy("site_id").orderBy("_start"))
    gaps = starts.unionByName(wrapped).unionByName(edge).select(
        "site_id",
        (F.col("_start") + _LENGTH).alias("_from"),
        F.coalesce(following, F.lit(_WEEK)).alias("_to"),
    )

    def instant(column: str) -> F.Column:
        return F.timestamp_micros(F.unix_micros(begins) + F.col(column))

    return gaps.filter(F.col("_from") < F.col("_to")).select(
        "site_id",
        instant("_from").alias("gap_start"),
        instant("_to").alias("gap_end"),
        F.floor((F.col("_to") - F.col("_from")) / F.lit(_MINUTE)).alias("minutes"),
    )
