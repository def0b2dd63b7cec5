"""What sheets listed over time: histories over all snapshots, not only current ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions import clock
from slotwise.operators import grid
from slotwise.operators.rows import CELL_NAMES, name_columns, parse_rows

#: A site published again later than this after its last publication is overdue.
LONGEST_PAUSE = "INTERVAL 12 HOURS"


def accepted_rows(sheet_rows: DataFrame) -> DataFrame:
    """Trimmed rows of every snapshot that pass all checks, with their export_id."""
    ranked = grid.ranked_rows(sheet_rows.select("sheet_id", "export_id", "row_idx", "cells"))
    named = name_columns(grid.trim_rows(ranked), "sheet_id", "export_id", "row_idx")
    return parse_rows(named).filter(F.col("reject_reason").isNull())


def listing_history(sheet_rows: DataFrame, as_of: str | datetime | None) -> DataFrame:
    """One row per sheet, listing and unbroken run of snapshots that hold it.

    A listing is the exact combination of the eight named cells. Snapshots are numbered
    per sheet; the numbers of an unbroken run differ from the listing's own count of
    snapshots by a constant, which tells runs apart.
    """
    loaded = grid.loaded_rows(sheet_rows, as_of)
    in_order = Window.partitionBy("sheet_id").orderBy("exported_at", "export_id")
    snapshots = grid.export_heads(loaded).select(
        "export_id",
        "exported_at",
        F.row_number().over(in_order).alias("_number"),
        F.lead("exported_at").over(in_order).alias("_next"),
    )
    listing = ["sheet_id", *CELL_NAMES]
    held = accepted_rows(loaded).select(*listing, "export_id").distinct().join(snapshots, "export_id")
    count = F.row_number().over(Window.partitionBy(*listing).orderBy("_number"))
    state = F.struct("_number", "export_id", "exported_at", "_next")
    runs = held.withColumn("_run", F.col("_number") - count).groupBy(*listing, "_run").agg(
        F.min(state).alias("_first"), F.max(state).alias("_last")
    )
    return runs.select(
        *listing,
        F.col("_first.export_id").alias("first_export_id"),
        F.col("_first.exported_at").alias("listed_from"),
        F.col("_last._next").alias("listed_to"),
    )


def publication_audit(sites: DataFrame, sheet_rows: DataFrame, publication_log: DataFrame) -> DataFrame:
    """Each past publication with the snapshot it showed and whether it came too late.

    Arrivals of snapshots and publications are put on one time line per sheet; the
    running maximum of (exported_at, export_id) is the snapshot current at each
    publication. Only one short row per snapshot and publication takes part.
    """
    by_time = Window.partitionBy("site_id").orderBy("published_at")
    runs = publication_log.select("site_id", "published_at").distinct().withColumn(
        "previous_published", F.lag("published_at").over(by_time)
    )
    runs = runs.join(sites.select("site_id", "sheet_id"), "site_id", "left")
    snapshot = F.struct("exported_at", "export_id")
    arrivals = grid.export_heads(sheet_rows).select(
        "sheet_id", F.col("loaded_at").alias("at"), snapshot.alias("snapshot")
    )
    published = runs.filter(F.col("sheet_id").isNotNull()).withColumn("at", F.col("published_at"))
    until_now = Window.partitionBy("sheet_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    shown = (
        published.unionByName(arrivals, allowMissingColumns=True)
        .withColumn("snapshot", F.max("snapshot").over(until_now))
        .filter(F.col("published_at").isNotNull())
        .drop("at")
        .unionByName(runs.filter(F.col("sheet_id").isNull()), allowMissingColumns=True)
        .select("*", "snapshot.export_id", "snapshot.exported_at")
    )
    meetings = accepted_rows(sheet_rows).groupBy("export_id").agg(F.count(F.lit(1)).alias("_meetings"))
    late = F.col("published_at") > F.col("previous_published") + F.expr(LONGEST_PAUSE)
    return shown.join(meetings, "export_id", "left").select(
        "site_id",
        "published_at",
        "previous_published",
        F.coalesce(late, F.lit(False)).alias("overdue"),
        "export_id",
        "exported_at",
        F.when(F.col("export_id").isNotNull(), F.coalesce("_meetings", F.lit(0))).alias("meeting_count"),
    )


def publication_outages(
    sites: DataFrame, sheet_rows: DataFrame, publication_log: DataFrame, as_of: str | datetime
) -> DataFrame:
    """Pauses of more than ``LONGEST_PAUSE`` in a site's publications, up to ``as_of``.

    A pause left visitors with an outdated list when the sheet's current snapshot changed
    during it. Both ends of each pause are put on one time line per sheet with the arrivals
    of snapshots; the running maximum of (exported_at, export_id) is the current snapshot.
    A site that was never published has one row without a pause.
    """
    now = clock.instant_lit(as_of)
    runs = publication_log.filter(F.col("published_at") <= now).select("site_id", "published_at").distinct()
    following = F.lead("published_at").over(Window.partitionBy("site_id").orderBy("published_at"))
    runs = runs.select("site_id", F.col("published_at").alias("last_published"), following.alias("resumed_at"))
    until = F.coalesce("resumed_at", now)
    pauses = (
        runs.filter(until > F.col("last_published") + F.expr(LONGEST_PAUSE))
        .join(sites.select("site_id", "sheet_id"), "site_id")
        .withColumn("at", F.explode(F.array("last_published", until)))
    )
    arrivals = grid.export_heads(grid.loaded_rows(sheet_rows, as_of)).select(
        "sheet_id", F.col("loaded_at").alias("at"), F.struct("exported_at", "export_id").alias("snapshot")
    )
    until_then = Window.partitionBy("sheet_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = pauses.unionByName(arrivals, allowMissingColumns=True).withColumn("snapshot", F.max("snapshot").over(until_then))
    hours = F.floor((F.unix_micros(F.max("at")) - F.unix_micros("last_published")) / F.lit(3_600_000_000))
    outages = ends.filter(F.col("last_published").isNotNull()).groupBy("site_id", "last_published", "resumed_at").agg(
        hours.alias("hours"),
        # One end without a snapshot differs from one with; two without are equal.
        ((F.count("snapshot") == 1) | F.coalesce(F.min("snapshot") != F.max("snapshot"), F.lit(False))).alias("outdated"),
    )
    never = sites.select("site_id").join(runs, "site_id", "left_anti")
    return outages.unionByName(never, allowMissingColumns=True)
