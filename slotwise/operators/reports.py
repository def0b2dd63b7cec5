"""Per-site and cross-site reports over assessed rows.

All are grouped aggregates with map-side combining, so a site holding a third
of all rows costs one partial row per input partition in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import text
from slotwise.operators.grid import FOOTER_ROWS
from slotwise.operators.rows import REJECT_REASONS


def row_counts(assessed: DataFrame, sites_with_snapshot: DataFrame, skip_tail: int = FOOTER_ROWS) -> DataFrame:
    """Raw, trimmed, kept and rejected-by-reason counts per site.

    ``sites_with_snapshot`` holds site_id and row_count (the current
    snapshot's distinct rows) of every valid-zone site with a loaded sheet.
    """
    reasons = {
        r: F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS
    }
    per_site = assessed.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("trimmed_rows"),
        F.count_if(F.col("reject_reason").isNull()).alias("kept"),
        *reasons.values(),
        F.count_if(F.col("reject_reason").isNull() & F.col("next_occurrence").isNull()).alias("null_instant"),
    )
    counts = ["trimmed_rows", "kept", *REJECT_REASONS, "null_instant"]
    joined = sites_with_snapshot.join(per_site, "site_id", "left")
    return joined.select(
        "site_id",
        (F.col("row_count") - skip_tail).cast("bigint").alias("raw_rows"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def platform_mix(classified: DataFrame) -> DataFrame:
    return classified.groupBy("site_id", "platform").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if("must_contact").alias("must_contact")
    )


def meeting_totals(classified: DataFrame) -> DataFrame:
    """Meetings by site, weekday and platform, with every subtotal and the grand total.

    A null in one of these columns stands for all of its values. Subtotals are added up
    from the finest counts, so the meetings themselves are shuffled and read only once.
    """
    levels = ["site_id", "weekday", "platform"]
    finest = classified.groupBy(*levels).agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if("must_contact").alias("must_contact")
    )
    return finest.cube(*levels).agg(F.sum("meetings").alias("meetings"), F.sum("must_contact").alias("must_contact"))


def audience_mix(classified: DataFrame) -> DataFrame:
    return classified.groupBy("site_id", "gender", "open_meeting").agg(F.count(F.lit(1)).alias("meetings"))


def slot_histogram(kept: DataFrame) -> DataFrame:
    return (
        kept.filter(F.col("in_range"))
        .groupBy("site_id", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("meetings"))
    )


def feedback_email_index(classified: DataFrame) -> DataFrame:
    """Addresses with the number of distinct sites and of meetings naming them.

    The distinct-site count is taken over (address, site) pairs first, so a
    popular address does not gather all its rows in one task.
    """
    named = classified.filter(F.col("feedback_email").isNotNull())
    per_site = named.groupBy("feedback_email", "site_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_site.groupBy("feedback_email").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("_n").cast("bigint").alias("meetings")
    )


def _links(kept: DataFrame) -> DataFrame:
    link = text.trim_ws(F.col("join_url"))
    return kept.withColumn("link", link).filter(F.col("link").isNotNull() & (F.col("link") != ""))


def shared_join_links(kept: DataFrame) -> DataFrame:
    """Links used by kept rows of at least two distinct sheets."""
    per_pair = _links(kept).groupBy("link", "sheet_id", "site_id").agg(F.count(F.lit(1)).alias("_n"))
    per_sheet = per_pair.groupBy("link", "sheet_id").agg(
        F.count(F.lit(1)).alias("_sites"), F.sum("_n").alias("_n")
    )
    # A site lists exactly one sheet, so distinct sites add up over sheets.
    return (
        per_sheet.groupBy("link")
        .agg(
            F.count(F.lit(1)).alias("sheets"),
            F.sum("_sites").cast("bigint").alias("sites"),
            F.sum("_n").cast("bigint").alias("meetings"),
        )
        .filter(F.col("sheets") >= 2)
    )


def duplicate_listings(kept: DataFrame) -> DataFrame:
    """Groups of two or more rows of one site with equal slot and link."""
    return (
        _links(kept)
        .filter(F.col("in_range"))
        .groupBy("site_id", "weekday", "hour", "minute", "link")
        .agg(F.count(F.lit(1)).alias("listings"), F.min("row_idx").alias("first_row_idx"))
        .filter(F.col("listings") >= 2)
    )


def reject_summary(assessed: DataFrame) -> DataFrame:
    reason = F.coalesce(F.col("reject_reason"), F.lit("kept"))
    per_site = assessed.groupBy(reason.alias("reason"), "site_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_site.groupBy("reason").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("sites")
    )


def reject_details(assessed: DataFrame) -> DataFrame:
    """Rejected rows per site, check and exact weekday and time text."""
    rejected = assessed.filter(F.col("reject_reason").isNotNull())
    return rejected.groupBy("site_id", "reject_reason", "day_text", "time_text").agg(F.count(F.lit(1)).alias("rows"))


def meeting_directory(kept: DataFrame) -> DataFrame:
    """Upcoming meetings of all sites; rows with equal start and join link are one meeting.

    Rows without a link that names one room stay meetings of their own.
    """
    rows = kept.filter(F.col("next_occurrence").isNotNull()).withColumn("_link", text.shared_link(F.col("join_url")))
    alone = F.when(F.col("_link").isNull(), F.struct("site_id", "row_idx"))
    merged = rows.withColumn("_alone", alone).groupBy("next_occurrence", "_link", "_alone").agg(
        F.min(F.struct("site_id", "row_idx", F.col("name_out").alias("name"), "join_url")).alias("_first"),
        F.array_sort(F.collect_set("site_id")).alias("sites"),
        F.count(F.lit(1)).alias("listings"),
    )
    return merged.select(
        "_first.site_id", "_first.row_idx", "_first.name", "next_occurrence", "_first.join_url", "sites", "listings"
    )
