"""Input tables, read with declared schemas (never inferred).

* ``sites``       - one row per publishing site.
* ``sheet_rows``  - one row per exported spreadsheet row; an export is one
  snapshot of one sheet, and rows may be delivered more than once.
* ``templates``   - one HTML page per template key.
* ``event_feeds`` - nested feeds of one-off sessions grouped in channels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SITES_SCHEMA = StructType(
    [
        StructField("site_id", StringType()),
        StructField("site_name", StringType()),
        StructField("sheet_id", StringType()),
        StructField("timezone", StringType()),
        StructField("template_key", StringType()),
        StructField("output_name", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

SHEET_ROWS_SCHEMA = StructType(
    [
        StructField("sheet_id", StringType()),
        StructField("export_id", LongType()),
        StructField("row_idx", IntegerType()),
        StructField("cells", ArrayType(StringType())),
        StructField("exported_at", TimestampType()),
        StructField("loaded_at", TimestampType()),
    ]
)

TEMPLATES_SCHEMA = StructType(
    [
        StructField("template_key", StringType()),
        StructField("html", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

CONNECTION_DETAILS = StructType(
    [
        StructField("joinUrl", StringType()),
        StructField("zoomId", StringType()),
        StructField("zoomPassword", StringType()),
    ]
)

SESSION = StructType(
    [
        StructField("startTimestamp", StringType()),
        StructField("title", StringType()),
        StructField("speaker", StringType()),
        StructField("sessionType", StringType()),
        StructField("language", StringType()),
        StructField("notes", StringType()),
    ]
)

CHANNEL = StructType(
    [
        StructField("channelTitle", StringType()),
        StructField("scheduleModalTitle", StringType()),
        StructField("channelSubject", StringType()),
        StructField("youTubeUrl", StringType()),
        StructField("notes", StringType()),
        StructField("connectionDetails", CONNECTION_DETAILS),
        StructField("sessions", ArrayType(SESSION)),
    ]
)

EVENT_FEEDS_SCHEMA = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("site_id", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("title", StringType()),
        StructField(
            "eventTimestamps",
            StructType([StructField("start", StringType()), StructField("end", StringType())]),
        ),
        StructField(
            "donateDetails",
            StructType([StructField("title", StringType()), StructField("url", StringType())]),
        ),
        StructField("channels", ArrayType(CHANNEL)),
    ]
)

PUBLICATION_LOG_SCHEMA = StructType(
    [StructField("site_id", StringType()), StructField("published_at", TimestampType())]
)


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_sites(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SITES_SCHEMA)


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SHEET_ROWS_SCHEMA)


def read_templates(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, TEMPLATES_SCHEMA)


def read_event_feeds(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, EVENT_FEEDS_SCHEMA)


@dataclass(frozen=True)
class SourceTables:
    """The input tables of one run, read lazily from one folder.

    Each table is read once per instance, so its files are listed once and
    every branch of a query plan shares the same relation.
    """

    spark: SparkSession
    base_dir: str

    def path(self, name: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{name}.parquet"

    @cached_property
    def sites(self) -> DataFrame:
        return read_sites(self.spark, self.path("sites"))

    @cached_property
    def sheet_rows(self) -> DataFrame:
        return read_sheet_rows(self.spark, self.path("sheet_rows"))

    @cached_property
    def templates(self) -> DataFrame:
        return read_templates(self.spark, self.path("templates"))

    @cached_property
    def event_feeds(self) -> DataFrame:
        return read_event_feeds(self.spark, self.path("event_feeds"))

    @cached_property
    def publication_log(self) -> DataFrame:
        return _read(self.spark, self.path("publication_log"), PUBLICATION_LOG_SCHEMA)
