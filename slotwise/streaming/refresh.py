"""Hourly refresh: sheet exports arrive as a stream; every trigger republishes.

Next occurrences move with the clock even when no sheet changes, so each
trigger must rebuild every site. The stream therefore unions the export rows
with a one-row-per-batch tick source: every trigger yields a micro-batch, and
``foreachBatch``

1. adds the batch's export rows to the snapshot store (a batch replayed after
   a failure changes nothing), then
2. runs the publisher over each sheet's newest snapshot at the trigger's
   clock, with fresh ``sites`` and ``templates``.

The query's checkpoint records which export files were consumed, so a
restarted stream resumes without loss or double counting.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.plans import grid_store
from slotwise.plans.publish import Inputs, publish, run_stamp
from slotwise.session import use_utc
from slotwise.sources import SHEET_ROWS_SCHEMA, SourceTables


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def export_stream(spark: SparkSession, exports_dir: str, file_glob: str = "*.parquet") -> DataFrame:
    """Sheet rows as a stream of newly arriving parquet files."""
    return (
        spark.readStream.schema(SHEET_ROWS_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .parquet(exports_dir)
    )


def start_refresh(
    spark: SparkSession,
    exports_dir: str,
    tables_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    every: str = "1 hour",
    file_glob: str = "*.parquet",
    clock: Callable[[], datetime] = _now,
    available_now: bool = False,
) -> StreamingQuery:
    """Start the refresh stream; returns the running query.

    ``tables_dir`` holds ``sites.parquet`` and ``templates.parquet`` (re-read at
    every trigger); published files and run tables go under ``out_dir``.
    ``available_now`` processes what has arrived and stops (one catch-up run).
    """
    use_utc(spark)
    checkpoint_dir = checkpoint_dir.rstrip("/")
    store = f"{checkpoint_dir}/snapshots"
    rows = export_stream(spark, exports_dir, file_glob).withColumn("_tick", F.lit(None).cast("bigint"))
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .select(F.col("value").alias("_tick"))
    )
    stream = rows.unionByName(ticks, allowMissingColumns=True)

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        grid_store.merge_exports(batch.filter(F.col("_tick").isNull()).drop("_tick"), store)
        as_of = clock()
        tables = SourceTables(spark, tables_dir)
        current = grid_store.current_snapshots(spark, store, as_of)
        sheet_rows = grid_store.current_sheet_rows(spark, store, as_of, current)
        inputs = Inputs(tables.sites, sheet_rows, tables.templates, current=current)
        publish(inputs, out_dir, as_of, run_name=run_stamp(as_of))

    writer = (
        stream.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{checkpoint_dir}/stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def last_status(spark: SparkSession, out_dir: str, as_of: str | datetime) -> DataFrame:
    """The status table the refresh wrote for the trigger at ``as_of``."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/runs/{run_stamp(as_of)}/status")
