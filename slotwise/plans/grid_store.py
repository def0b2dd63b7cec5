"""A stored table of sheet snapshots that grows by batches.

Arriving export rows are merged in batches. A merge writes the rows that the store does
not hold yet to a folder of their own, a small table of the snapshots among them, and
last a one-row commit that names the batch. Readers see committed batches only, so a
merge that stops half-way loses nothing and can simply run again.

Whenever ``MOST_BATCHES`` batches of one size have gathered, their rows are written once
more as one larger batch. The list of batches in use is then started anew, and a one-row
version record makes readers take the new list. Until that record is written the old list
counts, so nothing is lost here either. Reading therefore opens a few dozen folders, however
many merges there were, and a row is rewritten once for each size it passes through.
Folders of replaced batches are no longer read; the store never removes them itself.
One merge runs at a time.

For a clock the store gives each sheet's newest snapshot loaded by then (greatest
exported_at, then export_id), also when newer ones have arrived since. The result is the
same for any split and order of the deliveries; an older snapshot - even one that arrives
later - never replaces a newer one.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators import grid
from slotwise.sources.tables import SHEET_ROWS_SCHEMA

ROW_COLUMNS = [f.name for f in SHEET_ROWS_SCHEMA.fields]
SNAPSHOT_COLUMNS = ["sheet_id", "export_id", "exported_at", "loaded_at"]
#: Batches of one size that are merged into a larger one.
MOST_BATCHES = 32
#: Name of the first list of batches, before any were merged.
FIRST_LIST = "first"


def _small_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the store's own records; empty before the first is written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _batches(spark: SparkSession, path: str) -> tuple[int, str, list[tuple[str, int]]]:
    """The newest version's number, the name of its list, and its batches with their size class."""
    newest = _small_table(spark, f"{path}/versions", "version int, list string").orderBy(F.desc("version")).first()
    version, name = newest or (0, FIRST_LIST)
    rows = _small_table(spark, f"{path}/commits/{name}", "batch string, size_class int").collect()
    return version, name, [tuple(row) for row in rows]


def _read(spark: SparkSession, path: str, columns: list[str], batches: list[tuple[str, int]]) -> DataFrame:
    """The given batches of the store's rows or snapshots, with the batch of each row."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SHEET_ROWS_SCHEMA if f.name in columns)
    schema = f"{fields}, batch string"
    if not batches:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/batch={name}" for name, _ in batches]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def _rows_of(spark: SparkSession, path: str, batches: list[tuple[str, int]], snapshots: DataFrame) -> DataFrame:
    """The stored rows of the given snapshots."""
    rows = _read(spark, f"{path}/rows", ROW_COLUMNS, batches)
    return rows.join(snapshots.select("batch", "export_id"), ["batch", "export_id"], "left_semi").select(*ROW_COLUMNS)


def merge_exports(batch: DataFrame, path: str) -> None:
    """Add the sheet rows that the store at ``path`` does not hold yet."""
    spark = batch.sparkSession
    if batch.isEmpty():
        return
    _, commits, batches = _batches(spark, path)
    arriving = batch.select(*ROW_COLUMNS)
    stored = _read(spark, f"{path}/snapshots", SNAPSHOT_COLUMNS, batches)
    known = stored.join(arriving.select("export_id").distinct(), "export_id", "left_semi")
    row = ["export_id", "row_idx", "cells", "loaded_at"]
    name = uuid.uuid4().hex
    rows = f"{path}/rows/batch={name}"
    arriving.join(_rows_of(spark, path, batches, known).select(*row), row, "left_anti").write.parquet(rows)
    added = spark.read.schema(SHEET_ROWS_SCHEMA).parquet(rows)
    if not added.isEmpty():
        added.select(*SNAPSHOT_COLUMNS).distinct().write.parquet(f"{path}/snapshots/batch={name}")
        record = spark.createDataFrame([(name, 0)], "batch string, size_class int")
        record.coalesce(1).write.mode("append").parquet(f"{path}/commits/{commits}")
    merge_batches(spark, path)


def merge_batches(spark: SparkSession, path: str, most: int = MOST_BATCHES) -> None:
    """Write batches of one size class as one of the next, where ``most`` have gathered."""
    version, _, batches = _batches(spark, path)
    merged, size_class = list(batches), 0
    while size_class <= max((size for _, size in merged), default=-1):
        small = [x for x in merged if x[1] == size_class]
        if len(small) >= most:
            name = uuid.uuid4().hex
            for table, columns in (("rows", ROW_COLUMNS), ("snapshots", SNAPSHOT_COLUMNS)):
                whole = _read(spark, f"{path}/{table}", columns, small).drop("batch")
                whole.write.parquet(f"{path}/{table}/batch={name}")
            merged = [x for x in merged if x[1] != size_class] + [(name, size_class + 1)]
        size_class += 1
    if merged != batches:
        commits = uuid.uuid4().hex
        spark.createDataFrame(merged, "batch string, size_class int").coalesce(1).write.parquet(f"{path}/commits/{commits}")
        record = spark.createDataFrame([(version + 1, commits)], "version int, list string")
        record.coalesce(1).write.mode("append").parquet(f"{path}/versions")


def current_snapshots(spark: SparkSession, path: str, as_of: str | datetime | None = None) -> DataFrame:
    """Every sheet's newest snapshot at ``as_of``: sheet_id, export_id, exported_at."""
    batches = _batches(spark, path)[2]
    return grid.current_exports(grid.loaded_rows(_read(spark, f"{path}/snapshots", SNAPSHOT_COLUMNS, batches), as_of))


def current_sheet_rows(
    spark: SparkSession, path: str, as_of: str | datetime | None = None, current: DataFrame | None = None
) -> DataFrame:
    """Rows of every sheet's newest snapshot at ``as_of``, in the shape of sheet_rows.

    ``current`` is the result of ``current_snapshots``, if already at hand. A row
    delivered again within one batch appears as often as it was delivered.
    """
    if current is None:
        current = current_snapshots(spark, path, as_of)
    batches = _batches(spark, path)[2]
    stored = grid.loaded_rows(_read(spark, f"{path}/snapshots", SNAPSHOT_COLUMNS, batches), as_of)
    rows = _rows_of(spark, path, batches, stored.join(current.select("export_id"), "export_id", "left_semi"))
    return grid.loaded_rows(rows, as_of)


def current_grid_table(spark: SparkSession, path: str, as_of: str | datetime | None = None) -> DataFrame:
    """Distinct rows of every sheet's newest snapshot at ``as_of``, with its row_count."""
    current = current_snapshots(spark, path, as_of)
    ranked = grid.ranked_rows(current_sheet_rows(spark, path, as_of, current))
    return ranked.join(current.select("export_id", "exported_at"), "export_id").select(
        "sheet_id", "export_id", "row_idx", "row_count", "cells", "exported_at"
    )
