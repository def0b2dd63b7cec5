"""Readers for inputs kept as files rather than tables.

* Templates stored one HTML file per key (``<key>``, e.g.
  ``site.template.html``) are read whole, with the file name as key and the
  file's modification time as ``updated_at``.
* Sheet exports saved as JSON lines, one export per line with its cell grid
  (``values``: rows of display strings, as a spreadsheet API returns them),
  are flattened to one row per grid row with its zero-based position. A large
  export may take several lines; ``first_row`` then says at which position a
  line's rows begin. The file's modification time is the load time when the
  line carries none.

Both return DataFrames in the shape of the corresponding input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

GRID_EXPORT_SCHEMA = StructType(
    [
        StructField("sheet_id", StringType()),
        StructField("export_id", LongType()),
        StructField("exported_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
        StructField("first_row", LongType()),
        StructField("values", ArrayType(ArrayType(StringType()))),
    ]
)


def read_template_files(spark: SparkSession, folder: str, file_glob: str = "*.html") -> DataFrame:
    """HTML files read whole: template_key (file name), html, updated_at."""
    # Passed as keywords: text() would otherwise reset wholetext to its default.
    pages = spark.read.text(folder, wholetext=True, pathGlobFilter=file_glob)
    return pages.select(
        F.col("_metadata.file_name").alias("template_key"),
        F.col("value").alias("html"),
        F.col("_metadata.file_modification_time").alias("updated_at"),
    )


def read_grid_exports(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines grid exports as sheet rows (sheet_id, export_id, row_idx, cells, ...)."""
    exports = spark.read.schema(GRID_EXPORT_SCHEMA).json(path)
    rows = exports.select(
        "sheet_id",
        "export_id",
        "exported_at",
        F.coalesce(F.col("loaded_at"), F.col("_metadata.file_modification_time")).alias("loaded_at"),
        F.coalesce("first_row", F.lit(0)).alias("first_row"),
        F.posexplode("values").alias("row_idx", "cells"),
    )
    return rows.select(
        "sheet_id",
        "export_id",
        (F.col("first_row") + F.col("row_idx")).cast("int").alias("row_idx"),
        "cells",
        "exported_at",
        "loaded_at",
    )
