"""Publishing schedules: the scheduled run and its variants.

A run judges every row once and writes the judged rows as a table; status,
rejects, metrics and documents are all derived from that written table, so
nothing is recomputed and a lost executor never re-runs the parsing of
finished partitions. Only sites with status ``ok`` get files; the files of
other sites are left as they were.

Folder layout under ``out_dir``::

    site/<output_name>.json   published schedule document
    site/<output_name>.html   template with the schedule injected
    runs/<clock>/rows         every trimmed row with its reject_reason
    runs/<clock>/rejects      rows that failed a check
    runs/<clock>/metrics      per-site row counts
    runs/<clock>/status       per-site status (the run's result)
    runs/<clock>/documents    meeting count and list digest of each ok site's document
    runs/<clock>/published    manifest of written files
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions import clock
from slotwise.operators import calendars, feeds, grid, meetings, reports, rows, schedule
from slotwise.plans.files import write_site_files
from slotwise.sources import SourceTables

REJECT_COLUMNS = ("site_id", "sheet_id", "row_idx", "reject_reason", "day_text", "time_text", "name")
STATUS_COLUMNS = ("site_id", "status", "meeting_count", "rejected_count")


def run_stamp(as_of: str | datetime) -> str:
    """Folder-safe form of a run clock, e.g. 20250108T170000Z."""
    return clock.parse_instant(as_of).strftime("%Y%m%dT%H%M%S") + "Z"


@dataclass(frozen=True)
class Inputs:
    """The inputs of one run, optionally narrowed to a few sites."""

    sites: DataFrame
    sheet_rows: DataFrame
    templates: DataFrame
    #: Rows dropped at the start and end of every sheet.
    skip_head: int = grid.HEADER_ROWS
    skip_tail: int = grid.FOOTER_ROWS
    #: Each sheet's current snapshot at the run's clock, where the caller knows it.
    current: DataFrame | None = None

    def current_at(self, as_of: str | datetime) -> DataFrame:
        return grid.current_exports_at(self.sheet_rows, as_of) if self.current is None else self.current

    @classmethod
    def of(cls, tables: SourceTables, site_ids: list[str] | None = None) -> "Inputs":
        sites, sheet_rows = tables.sites, tables.sheet_rows
        if site_ids is not None:
            sites = sites.filter(F.col("site_id").isin(site_ids))
            # At most one sheet per requested site: a bounded list that lets the
            # scan skip row groups of other sheets.
            sheet_ids = [r.sheet_id for r in sites.select("sheet_id").distinct().collect()]
            sheet_rows = sheet_rows.filter(F.col("sheet_id").isin(sheet_ids))
        return cls(sites, sheet_rows, tables.templates)


def persist(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table at ``path`` and read it back (cuts lineage)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def published_meetings(assessed: DataFrame) -> DataFrame:
    """site_id, row_idx, next_occurrence and meeting_json of the meetings among ok sites' rows."""
    return meetings.sheet_meeting_json(rows.kept_rows(assessed)).select(
        "site_id", "row_idx", "next_occurrence", "meeting_json"
    )


def evaluate(inputs: Inputs, as_of: str | datetime) -> tuple[DataFrame, DataFrame]:
    """(assessed rows of ok sites, site_id of ok sites) without writing anything.

    Whether a site is ok depends only on its zone, its sheet's arrival and its
    template, so the ok list is computed from those small tables. Other sites are
    left out before the rows are assessed, so the rows aren't moved to drop them.
    """
    current = inputs.current_at(as_of)
    ok = schedule.ok_sites(inputs.sites, current, inputs.templates, as_of)
    sites = inputs.sites.join(ok, "site_id", "left_semi")
    return rows.assess_rows(inputs.sheet_rows, sites, as_of, current=current), ok


def publish(inputs: Inputs, out_dir: str, as_of: str | datetime, run_name: str | None = None) -> DataFrame:
    """Run the publisher at ``as_of`` and return the status table it wrote."""
    spark = inputs.sites.sparkSession
    out_dir = out_dir.rstrip("/")
    run_dir = f"{out_dir}/runs/{run_name or run_stamp(as_of)}"
    site_dir = f"{out_dir}/site"

    current = inputs.current_at(as_of)
    judged = rows.assess_rows(
        inputs.sheet_rows, inputs.sites, as_of, False, inputs.skip_head, inputs.skip_tail, current
    )
    assessed = persist(judged, f"{run_dir}/rows")
    assessed.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(
        f"{run_dir}/rejects"
    )
    sizes = grid.current_snapshot_sizes(inputs.sheet_rows, as_of, current)
    valid = rows.site_zones(inputs.sites, as_of).filter("zone_valid").select("site_id", "sheet_id")
    sized = valid.join(sizes, "sheet_id").select("site_id", "row_count")
    reports.row_counts(assessed, sized, inputs.skip_tail).write.mode("overwrite").parquet(f"{run_dir}/metrics")

    status = persist(
        schedule.site_status(inputs.sites, inputs.sheet_rows, inputs.templates, assessed, as_of, current),
        f"{run_dir}/status",
    )
    ok = status.filter(F.col("status") == "ok").select("site_id")
    published = published_meetings(assessed.join(ok, "site_id", "left_semi"))
    schedule.meeting_list_digests(published, ok).write.mode("overwrite").parquet(f"{run_dir}/documents")

    sites = inputs.sites.join(ok, "site_id", "left_semi")
    files = schedule.document_files(sites, as_of).unionByName(schedule.page_files(sites, inputs.templates, as_of))
    written = write_site_files(files, site_dir, schedule.document_pieces(published))
    written.write.mode("overwrite").parquet(f"{run_dir}/published")
    return spark.read.parquet(f"{run_dir}/status").select(*STATUS_COLUMNS)


def _safe(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9._-]", "_", text)


def publish_one(tables: SourceTables, site_id: str, out_dir: str, as_of: str | datetime) -> DataFrame:
    """Rebuild and publish one site by the rules of the scheduled run."""
    inputs = Inputs.of(tables, [site_id])
    return publish(inputs, out_dir, as_of, run_name=f"{run_stamp(as_of)}-site-{_safe(site_id)}")


def gzip_documents(tables: SourceTables, folder: str, as_of: str | datetime) -> DataFrame:
    """Write ``folder/<output_name>.json.gz`` for every ok site; return the manifest.

    The manifest is kept as a table under ``folder/_runs``.
    """
    inputs = Inputs.of(tables)
    assessed, ok = evaluate(inputs, as_of)
    files = schedule.document_files(inputs.sites.join(ok, "site_id", "left_semi"), as_of, ".json.gz")
    pieces = schedule.document_pieces(published_meetings(assessed))
    manifest = persist(
        write_site_files(files, folder, pieces, compress=True),
        f"{folder.rstrip('/')}/_runs/{run_stamp(as_of)}/published",
    )
    return manifest.select("site_id", "file_name", F.col("entries").cast("int").alias("meeting_count"))


def publish_calendars(tables: SourceTables, out_dir: str, as_of: str | datetime) -> DataFrame:
    """Write ``site/<output_name>.ics`` for every ok site; return the calendars."""
    inputs = Inputs.of(tables)
    assessed, ok = evaluate(inputs, as_of)
    out_dir = out_dir.rstrip("/")
    run_dir = f"{out_dir}/runs/{run_stamp(as_of)}"
    kept = meetings.with_defaults(rows.kept_rows(assessed))
    events = persist(calendars.site_events(kept, as_of), f"{run_dir}/events")
    files = calendars.calendar_files(inputs.sites.join(ok, "site_id", "left_semi"))
    written = write_site_files(files, f"{out_dir}/site", calendars.calendar_pieces(events), separator="")
    persist(written, f"{run_dir}/published_calendars")
    return calendars.site_calendars(events, ok)


def publish_merged(
    tables: SourceTables,
    out_dir: str,
    as_of: str | datetime,
    prefix: str = feeds.DEFAULT_PREFIX,
    contact_info: str | None = None,
    fellowship: str = feeds.DEFAULT_FELLOWSHIP,
) -> tuple[DataFrame, DataFrame]:
    """Publish every ok site's sheet meetings and feed sessions as one document.

    Writes ``site/<output_name>.json`` under ``out_dir`` and returns the ordered entries
    and the documents. Entries are written before they are ordered, since ordering reads
    them more than once.
    """
    inputs = Inputs.of(tables)
    assessed, ok = evaluate(inputs, as_of)
    sheet = meetings.sheet_meeting_json(rows.kept_rows(assessed)).select(
        "site_id", "row_idx", F.col("name_out").alias("name"), "next_occurrence", "meeting_json"
    )
    sessions = feeds.flatten_sessions(feeds.feed_sessions(tables.event_feeds), prefix, contact_info, fellowship)
    feed = feeds.feed_meeting_json(sessions.join(ok, "site_id", "left_semi")).select(
        "site_id", "feed_id", "channel_pos", "session_pos", "name", "next_occurrence", "meeting_json"
    )
    out_dir = out_dir.rstrip("/")
    run_dir = f"{out_dir}/runs/{run_stamp(as_of)}"
    merged = persist(feeds.union_sessions(sheet, feed), f"{run_dir}/meetings")
    ordered = persist(schedule.order_merged_meetings(merged.drop("meeting_json")), f"{run_dir}/entries")
    files = schedule.document_files(inputs.sites.join(ok, "site_id", "left_semi"), as_of)
    persist(write_site_files(files, f"{out_dir}/site", schedule.document_pieces(merged)), f"{run_dir}/published")
    return ordered, schedule.site_documents(merged, ok, as_of)


def published_digests(spark: SparkSession, out_dir: str, as_of: str | datetime) -> DataFrame | None:
    """site_id and digest of each document that the run at ``as_of`` published.

    None when ``out_dir`` holds no such run, or one that did not get as far as its files.
    """
    run_dir = f"{out_dir.rstrip('/')}/runs/{run_stamp(as_of)}"
    try:
        spark.read.schema("site_id string").parquet(f"{run_dir}/published")
        return spark.read.schema("site_id string, digest string").parquet(f"{run_dir}/documents")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def changed_sites(
    tables: SourceTables,
    as_of: str | datetime,
    previous: str | datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ok sites at ``as_of`` whose meeting list differs from the run at ``previous``.

    ``previous`` is an hour earlier unless given. When that run published to ``out_dir``,
    its stored digests are read; otherwise its meeting lists are built again. Sites that
    were not ok then count as changed.
    """
    now = clock.parse_instant(as_of)
    before = clock.parse_instant(previous) if previous is not None else now - timedelta(hours=1)
    inputs = Inputs.of(tables)

    def digests(at: datetime) -> DataFrame:
        assessed, ok = evaluate(inputs, at)
        return schedule.meeting_list_digests(published_meetings(assessed), ok).select("site_id", "digest")

    prior = published_digests(tables.spark, out_dir, before) if out_dir is not None else None
    if prior is None:
        prior = digests(before)
    return digests(now).join(prior.withColumnRenamed("digest", "_prior"), "site_id", "left").select(
        "site_id", (F.col("_prior").isNull() | (F.col("_prior") != F.col("digest"))).alias("changed")
    )


def forced_refresh(
    tables: SourceTables,
    as_of: str | datetime,
    last_published: DataFrame | None = None,
    min_hours: int = 6,
    max_hours: int = 12,
    out_dir: str | None = None,
) -> DataFrame:
    """Which ok sites to republish at ``as_of``: changed ones, plus unchanged
    ones whose last publication is older than their refresh interval.

    Each site's interval lies between ``min_hours`` and ``max_hours``, spread
    by a hash of its id so that forced refreshes do not all fall in one hour.
    ``last_published`` (site_id, published_at) is the publication log; without
    it a site counts as last published when its current snapshot arrived.
    """
    now = clock.parse_instant(as_of)
    changes = changed_sites(tables, now, out_dir=out_dir)
    if last_published is None:
        rows_now = grid.loaded_rows(tables.sheet_rows, now)
        current = grid.current_exports(grid.export_heads(rows_now))
        arrivals = grid.export_heads(rows_now).join(current.select("export_id"), "export_id", "left_semi")
        last_published = tables.sites.select("site_id", "sheet_id").join(
            arrivals.select("sheet_id", F.col("loaded_at").alias("published_at")), "sheet_id"
        ).select("site_id", "published_at")
    span = max_hours - min_hours + 1
    interval_hours = F.lit(min_hours) + F.pmod(F.xxhash64("site_id"), F.lit(span))
    joined = changes.join(last_published, "site_id", "left")
    age_hours = (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("published_at")) / F.lit(3_600_000_000)
    due = F.col("published_at").isNull() | (age_hours >= interval_hours)
    return joined.select(
        "site_id",
        "changed",
        "published_at",
        interval_hours.cast("int").alias("refresh_hours"),
        due.alias("refresh_due"),
        (F.col("changed") | due).alias("publish"),
    )
