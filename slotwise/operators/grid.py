"""Exported sheet grids: snapshots, positions, current snapshot, trimming.

A sheet is exported as snapshots (``export_id``); each row of a snapshot has a
position ``row_idx`` (gaps allowed) and may be delivered more than once as an
identical copy. A sheet's *current* snapshot is its export with the greatest
``exported_at``, ties broken by the greater ``export_id`` - never the one that
merely arrived last. Only rows loaded by the run's clock count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.clock import parse_instant
from slotwise.operators.ranking import BLOCK_ROWS
from slotwise.session import materialize

# Rows before the first meeting (title, column labels, instructions) and
# after the last one (footers), removed by position without looking at them.
HEADER_ROWS = 3
FOOTER_ROWS = 2


def loaded_rows(sheet_rows: DataFrame, as_of: str | datetime | None) -> DataFrame:
    """Rows that had arrived by ``as_of`` (all rows when ``as_of`` is None)."""
    if as_of is None:
        return sheet_rows
    return sheet_rows.filter(F.col("loaded_at") <= F.lit(parse_instant(as_of)).cast("timestamp"))


def export_heads(rows: DataFrame) -> DataFrame:
    """One row per snapshot: sheet_id, export_id, exported_at, loaded_at.

    A map-side combined aggregate, so a huge snapshot costs one small row per
    input partition in the shuffle.
    """
    return rows.groupBy("sheet_id", "export_id").agg(
        F.max("exported_at").alias("exported_at"), F.max("loaded_at").alias("loaded_at")
    )


def current_exports(heads: DataFrame) -> DataFrame:
    """The current snapshot of every sheet: sheet_id, export_id, exported_at.

    One row per sheet, written once by each call so that the branches that filter
    rows to current snapshots share it. Nothing outlives the run, so a later run
    reads the input afresh.
    """
    newest = F.max(F.struct("exported_at", "export_id")).alias("_newest")
    return materialize(heads.groupBy("sheet_id").agg(newest).select(
        "sheet_id",
        F.col("_newest.export_id").alias("export_id"),
        F.col("_newest.exported_at").alias("exported_at"),
    ))


def current_exports_at(sheet_rows: DataFrame, as_of: str | datetime | None) -> DataFrame:
    """The current snapshot of every sheet at ``as_of``, found by one scan of four columns.

    A run that needs it more than once takes it here and hands it on as ``current``.
    """
    return current_exports(export_heads(loaded_rows(sheet_rows, as_of)))


def ranked_rows(rows: DataFrame, sheets: DataFrame | None = None) -> DataFrame:
    """Distinct (export_id, row_idx) rows with ``rank`` (0-based) and ``row_count``.

    Rows are gathered per (export, block of 4096 positions) as a set: partial
    aggregation drops repeated deliveries on the map side, so even a row
    delivered millions of times crosses the shuffle once per map task, and a
    block holds at most 4096 distinct rows. Sorting a block's set gives each
    row its place in the block; running sums over the block sizes (one small
    row per block) give the block offsets. The rows are shuffled once: sizes and
    rows share the exchange, since both need the same columns and filters below it.

    ``sheets`` (unique sheet_id and more columns) keeps the rows of its sheets only and
    adds its columns. It joins the block sizes, so the rows stay where they are and the
    blocks of a huge sheet never meet in one task.
    """
    keys = ["export_id", "sheet_id", "_row_block"]
    keyed = rows.withColumn("_row_block", F.floor(F.col("row_idx") / F.lit(BLOCK_ROWS)))
    for column in ("row_idx", *keys):
        keyed = keyed.filter(F.col(column).isNotNull())
    blocks = keyed.groupBy(*keys).agg(F.array_sort(F.collect_set(F.struct("row_idx", "cells"))).alias("_rows"))
    sizes = blocks.select(*keys, F.size("_rows").alias("_n"))
    earlier = (
        Window.partitionBy("export_id").orderBy("_row_block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = sizes.select(
        *keys,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"),
        F.sum("_n").over(Window.partitionBy("export_id")).cast("int").alias("row_count"),
    )
    added = []
    if sheets is not None:
        added = [column for column in sheets.columns if column != "sheet_id"]
        offsets = offsets.join(sheets, "sheet_id")
    exploded = blocks.join(offsets, keys).select(
        "sheet_id", "export_id", "_base", "row_count", *added, F.posexplode("_rows").alias("_pos", "_row")
    )
    return exploded.select(
        "sheet_id",
        "export_id",
        F.col("_row.row_idx").alias("row_idx"),
        F.col("_row.cells").alias("cells"),
        (F.col("_base") + F.col("_pos")).cast("int").alias("rank"),
        "row_count",
        *added,
    )


def grid_scan(sheet_rows: DataFrame, as_of: str | datetime | None) -> DataFrame:
    """Every distinct snapshot row with its rank, its snapshot's row count and
    whether it belongs to its sheet's current snapshot."""
    rows = loaded_rows(sheet_rows, as_of)
    current = current_exports(export_heads(rows)).select(
        "export_id", F.lit(True).alias("current")
    )
    ranked = ranked_rows(rows.select("sheet_id", "export_id", "row_idx", "cells"))
    return ranked.join(current, "export_id", "left").select(
        "sheet_id",
        "export_id",
        "row_idx",
        "rank",
        "row_count",
        F.coalesce("current", F.lit(False)).alias("current"),
        "cells",
    )


def _in_current(rows: DataFrame, current: DataFrame) -> DataFrame:
    """The rows of current snapshots, picked where they are read.

    Only the ids of the current exports travel, one number per sheet. Without the hint
    Spark shuffles all rows by export, since it can't tell the size of a checkpoint.
    """
    return rows.join(F.broadcast(current.select("export_id")), "export_id", "left_semi")


def current_grid(
    sheet_rows: DataFrame,
    as_of: str | datetime | None,
    current: DataFrame | None = None,
    sheets: DataFrame | None = None,
) -> DataFrame:
    """Distinct rows of each sheet's current snapshot, with rank and row_count.

    Older snapshots are removed before the shuffle. ``sheets`` is that of ``ranked_rows``.
    """
    if current is None:
        current = current_exports_at(sheet_rows, as_of)
    rows = loaded_rows(sheet_rows, as_of).select("sheet_id", "export_id", "row_idx", "cells")
    return ranked_rows(_in_current(rows, current), sheets)


def trim_rows(ranked: DataFrame, skip_head: int = HEADER_ROWS, skip_tail: int = FOOTER_ROWS) -> DataFrame:
    """Drop the first ``skip_head`` and last ``skip_tail`` rows of each snapshot by rank."""
    return ranked.filter((F.col("rank") >= skip_head) & (F.col("rank") < F.col("row_count") - skip_tail))


def trim_grid(
    sheet_rows: DataFrame,
    as_of: str | datetime | None,
    skip_head: int = HEADER_ROWS,
    skip_tail: int = FOOTER_ROWS,
    current: DataFrame | None = None,
    sheets: DataFrame | None = None,
) -> DataFrame:
    """Rows between the header and footer rows of every current snapshot.

    ``sheets`` is that of ``ranked_rows``.
    """
    return trim_rows(current_grid(sheet_rows, as_of, current, sheets), skip_head, skip_tail).drop("rank", "row_count")


def late_snapshots(sheet_rows: DataFrame) -> DataFrame:
    """Snapshots loaded after a newer snapshot of the same sheet had arrived.

    Snapshots of a sheet are ordered by arrival; a running maximum of
    (exported_at, export_id) over those that arrived strictly earlier is the
    newest snapshot already loaded. When it is newer than the snapshot at hand,
    that snapshot is late, ``newer_export_id`` is the running maximum and
    ``lag_seconds`` the arrival gap. Works on the one-row-per-snapshot table.
    """
    heads = export_heads(sheet_rows).withColumn("_loaded_us", F.unix_micros("loaded_at"))
    earlier = (
        Window.partitionBy("sheet_id")
        .orderBy("_loaded_us")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    newest_before = F.max(F.struct("exported_at", "export_id", "loaded_at")).over(earlier)
    mine = F.struct("exported_at", "export_id")
    flagged = heads.withColumn("_prior", newest_before)
    late = flagged.filter(
        F.col("_prior").isNotNull()
        & (F.struct(F.col("_prior.exported_at"), F.col("_prior.export_id")) > mine)
    )
    return late.select(
        "sheet_id",
        "export_id",
        "exported_at",
        "loaded_at",
        F.col("_prior.export_id").alias("newer_export_id"),
        F.floor(
            (F.col("_loaded_us") - F.unix_micros(F.col("_prior.loaded_at"))) / F.lit(1_000_000)
        ).cast("bigint").alias("lag_seconds"),
    )


def unlisted_sheets(sheet_rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Exported sheets that no site publishes, with their export and row counts."""
    listed = sites.select("sheet_id").distinct()
    rows = sheet_rows.join(listed, "sheet_id", "left_anti")
    per_export = rows.groupBy("sheet_id", "export_id").agg(
        F.count_distinct("row_idx").alias("_rows"), F.max("loaded_at").alias("_loaded")
    )
    return per_export.groupBy("sheet_id").agg(
        F.count(F.lit(1)).alias("exports"),
        F.sum("_rows").cast("bigint").alias("rows"),
        F.max("_loaded").alias("last_loaded"),
    )


def current_snapshot_sizes(
    sheet_rows: DataFrame, as_of: str | datetime | None, current: DataFrame | None = None
) -> DataFrame:
    """sheet_id and row_count (distinct rows) of every sheet's current snapshot.

    Counted per (export, row block) first, so a huge snapshot is counted by
    many tasks.
    """
    if current is None:
        current = current_exports_at(sheet_rows, as_of)
    keyed = _in_current(loaded_rows(sheet_rows, as_of), current).select("sheet_id", "export_id", "row_idx")
    distinct = keyed.distinct()
    return distinct.groupBy("sheet_id", "export_id").agg(F.count(F.lit(1)).cast("int").alias("row_count")).select(
        "sheet_id", "row_count"
    )
