"""Named queries: each takes ``(spark, source_dir, **parameters)``.

``source_dir`` is a folder holding ``sites.parquet``, ``sheet_rows.parquet``,
``templates.parquet`` and ``event_feeds.parquet``. ``as_of`` is the run's single
clock; production runs pass the current instant, and ``DEFAULT_AS_OF`` is the
clock used when none is given.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions import clock, text
from slotwise.operators import grid, history, meetings, reports, rows, schedule, spelling, week
from slotwise.plans import grid_store, publish
from slotwise.session import shared_dir, use_utc
from slotwise.sources import SourceTables, read_grid_exports, read_template_files
from slotwise.streaming import refresh

DEFAULT_AS_OF = "2025-01-08T17:00:00Z"

Instant = str | datetime


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    use_utc(spark)
    return SourceTables(spark, source_dir)


# ---------------------------------------------------------------- grid stage


def grid_scan(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Distinct snapshot rows with rank, snapshot row count and current flag."""
    t = _tables(spark, source_dir)
    return grid.grid_scan(t.sheet_rows, as_of)


def trim_grid(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Rows of current snapshots between three header and two footer rows."""
    t = _tables(spark, source_dir)
    return grid.trim_grid(t.sheet_rows, as_of)


def name_columns(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """The first eight cells of every trimmed row as named text columns."""
    t = _tables(spark, source_dir)
    return rows.name_columns(grid.trim_grid(t.sheet_rows, as_of))


def require_time(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Named rows that have a start-time cell."""
    named = name_columns(spark, source_dir, as_of)
    return named.filter(F.col("time_text").isNotNull()).select("sheet_id", "row_idx", "time_text")


def require_time_digit(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Rows whose start-time text holds an ASCII digit."""
    timed = require_time(spark, source_dir, as_of)
    return timed.filter(text.has_ascii_digit(F.col("time_text")))


def require_connection(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Rows with a digit in the time that give an id, a password or a join URL."""
    named = name_columns(spark, source_dir, as_of)
    return named.filter(
        F.col("time_text").isNotNull()
        & text.has_ascii_digit(F.col("time_text"))
        & (F.col("meeting_id").isNotNull() | F.col("password").isNotNull() | F.col("join_url").isNotNull())
    ).select("sheet_id", "row_idx", "meeting_id", "password", "join_url")


def normalize_weekdays(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """ISO weekday numbers of the weekday cells of named rows."""
    named = name_columns(spark, source_dir, as_of)
    return named.select("sheet_id", "row_idx", "day_text", text.weekday_number(F.col("day_text")).alias("weekday"))


def normalize_times(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """24-hour hour and minute of the 12-hour clock cells of named rows."""
    named = name_columns(spark, source_dir, as_of).filter(F.col("time_text").isNotNull())
    parsed = named.withColumn("_c", text.parse_clock(F.col("time_text")))
    return parsed.select(
        "sheet_id",
        "row_idx",
        "time_text",
        F.col("_c.matched").alias("matched"),
        F.col("_c.hour").alias("hour"),
        F.col("_c.minute").alias("minute"),
        F.col("_c.in_range").alias("in_range"),
    )


def pattern_flags(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Six data-quality flags per named row."""
    named = name_columns(spark, source_dir, as_of)
    flags = text.pattern_flags(F.col("meeting_id"), F.col("password"), F.col("name"), F.col("join_url"))
    return named.select("sheet_id", "row_idx", *[c.alias(n) for n, c in flags.items()])


def attach_site(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Every trimmed row paired with every site listing its sheet, with the zone."""
    t = _tables(spark, source_dir)
    return rows.attach_site(grid.trim_grid(t.sheet_rows, as_of), t.sites, as_of)


# ---------------------------------------------------------- assessed rows


def _assessed(spark: SparkSession, source_dir: str, as_of: Instant, wall_clock: bool = False) -> DataFrame:
    t = _tables(spark, source_dir)
    return rows.assess_rows(t.sheet_rows, t.sites, as_of, wall_clock=wall_clock)


def _kept(spark: SparkSession, source_dir: str, as_of: Instant, wall_clock: bool = False) -> DataFrame:
    return rows.kept_rows(_assessed(spark, source_dir, as_of, wall_clock))


def quarantine_rows(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Every trimmed row of every valid-zone site with its first failing check.

    The rows that fail one are also written to the table ``rejects`` under ``out_dir``.
    """
    folder = out_dir or f"{_out(spark, 'quarantine', source_dir)}/{uuid.uuid4().hex}"
    judged = _assessed(spark, source_dir, as_of).select(
        "site_id", "sheet_id", "row_idx", "reject_reason", "day_text", "time_text", "name"
    )
    judged = publish.persist(judged, f"{folder}/rows")
    judged.filter(F.col("reject_reason").isNotNull()).write.mode("overwrite").parquet(f"{folder}/rejects")
    return judged


def slot_to_instant(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Each kept slot placed in the current local week, as a UTC instant."""
    return _kept(spark, source_dir, as_of).select("site_id", "row_idx", "candidate")


def next_occurrence(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Each kept meeting's next start (168 elapsed hours added when past)."""
    return _kept(spark, source_dir, as_of).select("site_id", "row_idx", "next_occurrence")


def next_occurrence_wall_clock(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Each kept meeting's next start, rolled by one local calendar week."""
    return _kept(spark, source_dir, as_of, wall_clock=True).select("site_id", "row_idx", "next_occurrence")


def iso_instants(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Next starts and the run clock as published ISO text."""
    return _kept(spark, source_dir, as_of).select(
        "site_id",
        "row_idx",
        clock.iso_utc(F.col("next_occurrence")).alias("next_occurrence_iso"),
        F.lit(clock.iso_text(as_of)).alias("generated_at"),
    )


def apply_defaults(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Defaults and constant published fields of kept meetings."""
    df = meetings.with_defaults(_kept(spark, source_dir, as_of))
    return df.select(
        "site_id",
        "row_idx",
        F.col("name_out").alias("name"),
        F.col("notes_out").alias("notes"),
        "participant_count",
        "duration_minutes",
        "host_location",
        "language",
    )


def _classified(spark: SparkSession, source_dir: str, as_of: Instant, whole_words: bool = False) -> DataFrame:
    return meetings.classify(_kept(spark, source_dir, as_of), whole_words=whole_words)


def classify_platform(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Connection platform of each kept meeting from its join URL."""
    return _classified(spark, source_dir, as_of).select("site_id", "row_idx", "join_url", "platform")


def classify_audience(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Audience restriction of each kept meeting (substrings count)."""
    return _classified(spark, source_dir, as_of).select("site_id", "row_idx", "name", "gender")


def classify_audience_whole_words(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Audience restriction of each kept meeting (whole words only)."""
    return _classified(spark, source_dir, as_of, whole_words=True).select("site_id", "row_idx", "name", "gender")


def flag_open(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Whether each kept meeting's name marks it open."""
    return _classified(spark, source_dir, as_of).select("site_id", "row_idx", "name", "open_meeting")


def flag_must_contact(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Whether each kept meeting lacks a join URL."""
    return _classified(spark, source_dir, as_of).select("site_id", "row_idx", "join_url", "must_contact")


def extract_emails(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """First e-mail address in each kept meeting's contact text."""
    return _classified(spark, source_dir, as_of).select("site_id", "row_idx", "contact_info", "feedback_email")


def flag_valid_id(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Whether each kept meeting's id is present and free of letters."""
    return _kept(spark, source_dir, as_of).select(
        "site_id", "row_idx", "meeting_id", text.valid_id(F.col("meeting_id")).alias("valid_id")
    )


# ------------------------------------------------------------- schedules


def _positioned(spark: SparkSession, source_dir: str, as_of: Instant) -> DataFrame:
    kept = meetings.with_defaults(_kept(spark, source_dir, as_of))
    # Only the ordered columns are kept, so the checkpoint before ordering is small.
    return schedule.order_sheet_meetings(kept.select("site_id", "row_idx", "name_out", "next_occurrence"))


def upcoming_meetings(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Each site's meetings in published order with a stable position."""
    return _positioned(spark, source_dir, as_of).select(
        "site_id", "position", "row_idx", F.col("name_out").alias("name"), "next_occurrence"
    )


def soonest_meetings_topk(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, k: int = 3
) -> DataFrame:
    """The next ``k`` meetings with a known start of every site."""
    known = meetings.with_defaults(_kept(spark, source_dir, as_of)).filter(F.col("next_occurrence").isNotNull())
    # A limit on a rank lets every task drop all but its own first k before the shuffle.
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy("next_occurrence", "row_idx"))
    return known.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        "site_id", "rank", "row_idx", F.col("name_out").alias("name"), "next_occurrence"
    )


def meetings_starting_soon(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, window_minutes: int = 60
) -> DataFrame:
    """Meetings of every site starting within ``window_minutes`` after as_of."""
    start = clock.parse_instant(as_of)
    end = start + timedelta(minutes=window_minutes)
    kept = meetings.with_defaults(_kept(spark, source_dir, as_of))
    soon = kept.filter(
        (F.col("next_occurrence") >= F.lit(start).cast("timestamp"))
        & (F.col("next_occurrence") < F.lit(end).cast("timestamp"))
    )
    return soon.select(
        "site_id",
        "row_idx",
        F.col("name_out").alias("name"),
        "next_occurrence",
        "join_url",
        text.platform(F.col("join_url")).alias("platform"),
    )


def meetings_in_progress(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Meetings under way at as_of, given the fixed 60-minute duration."""
    now = clock.parse_instant(as_of)
    began = now - timedelta(minutes=meetings.DURATION_MINUTES)
    kept = meetings.with_defaults(_kept(spark, source_dir, as_of))
    live = kept.filter(
        (F.col("next_occurrence") <= F.lit(now).cast("timestamp"))
        & (F.col("next_occurrence") > F.lit(began).cast("timestamp"))
    )
    elapsed = F.floor(
        (F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("next_occurrence")) / F.lit(60_000_000)
    ).cast("int")
    return live.select(
        "site_id", "row_idx", F.col("name_out").alias("name"), "next_occurrence", elapsed.alias("minutes_elapsed")
    )


def attach_template(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site with its template's presence and marker count."""
    t = _tables(spark, source_dir)
    return schedule.attach_template(t.sites, t.templates)


def template_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each stored template with the sites using it and its marker count."""
    t = _tables(spark, source_dir)
    return schedule.template_scan(t.templates, t.sites)


def site_status(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Status of every site with its kept and rejected row counts."""
    t = _tables(spark, source_dir)
    current = grid.current_exports_at(t.sheet_rows, as_of)
    assessed = rows.assess_rows(t.sheet_rows, t.sites, as_of, current=current)
    return schedule.site_status(t.sites, t.sheet_rows, t.templates, assessed, as_of, current)


def late_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots that arrived after a newer snapshot of the same sheet."""
    t = _tables(spark, source_dir)
    return grid.late_snapshots(t.sheet_rows)


def unlisted_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported sheets that no site publishes."""
    t = _tables(spark, source_dir)
    return grid.unlisted_sheets(t.sheet_rows, t.sites)


# --------------------------------------------------------------- reports


def row_counts(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Per-site raw, trimmed, kept and rejected-by-reason row counts.

    They are also written to the table ``metrics`` under ``out_dir``.
    """
    folder = out_dir or f"{_out(spark, 'row_counts', source_dir)}/{uuid.uuid4().hex}"
    t = _tables(spark, source_dir)
    current = grid.current_exports_at(t.sheet_rows, as_of)
    assessed = rows.assess_rows(t.sheet_rows, t.sites, as_of, current=current)
    snapshot_sizes = grid.current_snapshot_sizes(t.sheet_rows, as_of, current)
    sites = rows.site_zones(t.sites, as_of).filter("zone_valid").select("site_id", "sheet_id")
    counts = reports.row_counts(assessed, sites.join(snapshot_sizes, "sheet_id").select("site_id", "row_count"))
    return publish.persist(counts, f"{folder}/metrics")


def platform_mix(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Per site, meetings per connection platform and how many lack a link."""
    return reports.platform_mix(_classified(spark, source_dir, as_of))


def meeting_totals(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Meetings by site, weekday and platform, with subtotals; null stands for all."""
    return reports.meeting_totals(_classified(spark, source_dir, as_of))


def audience_mix(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Per site, meetings per audience restriction and open flag."""
    return reports.audience_mix(_classified(spark, source_dir, as_of))


def slot_histogram(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Per site, meetings per local weekday and hour of the sheet's clock."""
    return reports.slot_histogram(_kept(spark, source_dir, as_of))


def feedback_email_index(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Feedback addresses with how many sites and meetings name them."""
    return reports.feedback_email_index(_classified(spark, source_dir, as_of))


def shared_join_links(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Join links used on more than one sheet."""
    return reports.shared_join_links(_kept(spark, source_dir, as_of))


def duplicate_listings(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Meetings listed more than once on one site (same slot and link)."""
    return reports.duplicate_listings(_kept(spark, source_dir, as_of))


def reject_summary(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Rows and sites per validation outcome across all sites."""
    return reports.reject_summary(_assessed(spark, source_dir, as_of))


def reject_details(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Rejected rows per site, check and spelling, to tell volunteers what to fix."""
    return reports.reject_details(_assessed(spark, source_dir, as_of))


def meeting_directory(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Upcoming meetings of all sites, each once, with the sites that list it."""
    return reports.meeting_directory(meetings.with_defaults(_kept(spark, source_dir, as_of)))


def listing_history(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """When each listing of every sheet appeared and when it was changed or removed."""
    return history.listing_history(_tables(spark, source_dir).sheet_rows, as_of)


def publication_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The snapshot and number of meetings every past publication showed."""
    t = _tables(spark, source_dir)
    return history.publication_audit(t.sites, t.sheet_rows, t.publication_log)


def publication_outages(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """When each site's pages stopped being refreshed, and whether visitors saw an old list."""
    t = _tables(spark, source_dir)
    return history.publication_outages(t.sites, t.sheet_rows, t.publication_log, as_of)


def double_booked_links(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Different meetings that use one join link or phone line at overlapping times."""
    return week.double_booked_links(meeting_directory(spark, source_dir, as_of))


def coverage_gaps(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """When in the coming week no meeting is under way, per site and across all sites."""
    t = _tables(spark, source_dir)
    current = grid.current_exports_at(t.sheet_rows, as_of)
    sites = rows.site_zones(t.sites, as_of).filter("zone_valid").join(current.select("sheet_id"), "sheet_id", "left_semi")
    kept = rows.kept_rows(rows.assess_rows(t.sheet_rows, t.sites, as_of, current=current))
    return week.coverage_gaps(kept.select("site_id", "next_occurrence"), sites.select("site_id"), as_of)


def sheet_corrections(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Accepted spellings for the weekdays and times that got sheet rows rejected."""
    return spelling.sheet_corrections(_assessed(spark, source_dir, as_of))


def respelled_meetings(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, min_similarity: float = 0.75
) -> DataFrame:
    """Meetings that a site probably lists twice under slightly different names."""
    return spelling.respelled_meetings(_kept(spark, source_dir, as_of), min_similarity)


# ------------------------------------------------------ documents and runs


def _out(spark: SparkSession, job: str, source_dir: str) -> str:
    """Output folder of a job under the shared folder, one per input folder."""
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/slotwise/{job}/{tag}"


def schedule_json(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """The compact JSON schedule document of every ok site."""
    inputs = publish.Inputs.of(_tables(spark, source_dir))
    assessed, ok = publish.evaluate(inputs, as_of)
    return schedule.site_documents(publish.published_meetings(assessed), ok, as_of)


def render_pages(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Every ok site's template with its schedule injected at the first marker."""
    t = _tables(spark, source_dir)
    return schedule.render_pages(schedule_json(spark, source_dir, as_of), t.sites, t.templates)


def publish_schedules(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Scheduled run: publish every ok site's JSON and HTML; return site status."""
    t = _tables(spark, source_dir)
    return publish.publish(publish.Inputs.of(t), out_dir or _out(spark, "publish", source_dir), as_of)


def publish_from_files(
    sites: DataFrame,
    exports_dir: str,
    templates_dir: str,
    out_dir: str,
    as_of: Instant = DEFAULT_AS_OF,
    skip_head: int = grid.HEADER_ROWS,
    skip_tail: int = grid.FOOTER_ROWS,
) -> DataFrame:
    """Publish ``sites`` from JSON sheet exports and HTML template files.

    Sheets lose their first ``skip_head`` and last ``skip_tail`` rows, whatever these
    hold; take ``skip_tail=0`` for exports that leave out trailing rows.
    """
    spark = sites.sparkSession
    use_utc(spark)
    sheet_rows, templates = read_grid_exports(spark, exports_dir), read_template_files(spark, templates_dir)
    return publish.publish(publish.Inputs(sites, sheet_rows, templates, skip_head, skip_tail), out_dir, as_of)


def publish_one_site(
    spark: SparkSession,
    source_dir: str,
    site_id: str | None = None,
    as_of: Instant = DEFAULT_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild and publish one site on demand; return its status row.

    Without ``site_id`` the first listed site (smallest site_id) is rebuilt.
    """
    t = _tables(spark, source_dir)
    if site_id is None:
        first = t.sites.agg(F.min("site_id").alias("site_id")).first()
        site_id = first.site_id if first is not None else ""
    return publish.publish_one(t, site_id, out_dir or _out(spark, "publish", source_dir), as_of)


def publish_calendars(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Every ok site's upcoming meetings as a calendar file ``<output_name>.ics``."""
    return publish.publish_calendars(_tables(spark, source_dir), out_dir or _out(spark, "publish", source_dir), as_of)


def gzip_json_sink(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, folder: str = "schedules"
) -> DataFrame:
    """Gzip copies of every ok site's schedule document under ``folder``.

    A folder without a slash is taken to lie in the shared folder.
    """
    t = _tables(spark, source_dir)
    return publish.gzip_documents(t, folder if "/" in folder else f"{shared_dir(spark)}/{folder}", as_of)


def changed_sites(
    spark: SparkSession,
    source_dir: str,
    as_of: Instant = DEFAULT_AS_OF,
    previous: Instant | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ok sites whose meeting list differs from the previous hourly run.

    What that run published to ``out_dir`` (where ``publish_schedules`` writes unless told
    otherwise) is read back; without such a run its meeting lists are built again.
    """
    published = out_dir or _out(spark, "publish", source_dir)
    return publish.changed_sites(_tables(spark, source_dir), as_of, previous, published)


def forced_refresh(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Ok sites to republish: changed ones and those due a periodic refresh."""
    return publish.forced_refresh(_tables(spark, source_dir), as_of, out_dir=_out(spark, "publish", source_dir))


def current_grid_upsert(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, store: str | None = None
) -> DataFrame:
    """Merge the exports loaded by as_of into the snapshot store; return the current grid.

    Without ``store`` each input folder has a store of its own under the shared folder,
    which later runs go on with.
    """
    t = _tables(spark, source_dir)
    path = store or _out(spark, "snapshots", source_dir)
    grid_store.merge_exports(grid.loaded_rows(t.sheet_rows, as_of), path)
    return grid_store.current_grid_table(spark, path, as_of)


def refresh_schedules_stream(
    spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF, state_dir: str | None = None
) -> DataFrame:
    """Catch the refresh stream up on every export in ``source_dir`` and trigger
    once at ``as_of``; return the status of that trigger.

    Pass ``state_dir`` to resume an earlier stream; without it the stream
    starts from fresh state.
    """
    use_utc(spark)
    base = state_dir or f"{_out(spark, 'refresh', source_dir)}/{uuid.uuid4().hex}"
    fixed = clock.parse_instant(as_of)
    # The table is one file or, as Spark writes it, a folder of part files.
    table = _tables(spark, source_dir).path("sheet_rows")
    is_folder = any(not f.endswith("/sheet_rows.parquet") for f in spark.read.parquet(table).inputFiles())
    query = refresh.start_refresh(
        spark,
        exports_dir=table if is_folder else source_dir,
        tables_dir=source_dir,
        out_dir=f"{base}/out",
        checkpoint_dir=f"{base}/state",
        file_glob="*.parquet" if is_folder else "sheet_rows.parquet",
        clock=lambda: fixed,
        available_now=True,
    )
    query.awaitTermination()
    return refresh.last_status(spark, f"{base}/out", fixed).select(*publish.STATUS_COLUMNS)


# ------------------------------------------------------------------ feeds


def meeting_records(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Each kept meeting's published record, nested and as compact JSON."""
    df = meetings.sheet_meeting_json(_kept(spark, source_dir, as_of))
    return df.select("site_id", "row_idx", meetings.sheet_meeting_record().alias("meeting"), "meeting_json")


def build_schedules(spark: SparkSession, source_dir: str, as_of: Instant = DEFAULT_AS_OF) -> DataFrame:
    """Every ok site's schedule as nested data: metadata and ordered meetings."""
    inputs = publish.Inputs.of(_tables(spark, source_dir))
    assessed, ok = publish.evaluate(inputs, as_of)
    positioned = schedule.order_sheet_meetings(
        meetings.sheet_meeting_json(rows.kept_rows(assessed)).select(
            "site_id", "row_idx", "next_occurrence", meetings.sheet_meeting_record().alias("meeting")
        )
    )
    return schedule.site_schedules(positioned, ok, as_of)
