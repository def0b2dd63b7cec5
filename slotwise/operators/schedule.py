"""Ordering meetings, building per-site documents and pages, site status."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock
from slotwise.operators.grid import current_exports_at
from slotwise.operators.ranking import BLOCK_ROWS, blocked_rank
from slotwise.operators.rows import site_zones
from slotwise.session import materialize

# Marker in a template that the schedule replaces (first occurrence only).
INJECT_MARKER = "/* INJECT_SCHEDULE_JSON */"
INJECT_PREFIX = "const JSON_SCHEDULE="
#: What stands after the meetings in a document.
DOCUMENT_TAIL = "]}"
# Meetings gathered together before a site's nested schedule is put together.
CHUNK_MEETINGS = 2048
# Sheet rows whose meetings stand in one piece of a document.
PIECE_ROWS = 1024
_NULL_LAST = 9_223_372_036_854_775_807


def instant_sort_key(ts_col: str) -> F.Column:
    """A non-null long that sorts instants ascending with nulls last."""
    return F.coalesce(F.unix_micros(F.col(ts_col)), F.lit(_NULL_LAST))


def order_sheet_meetings(kept: DataFrame) -> DataFrame:
    """Add ``position``: 1-based per site by next_occurrence (nulls last), then
    row_idx. Start minutes are segments (a few thousand per week) and row
    blocks split each segment, so one huge site is ranked by many tasks.

    The ranking reads its input twice (counts and rows), so the input is
    checkpointed first.
    """
    keyed = materialize(kept).withColumns(
        {
            "_when": instant_sort_key("next_occurrence"),
            "_row_block": F.floor(F.col("row_idx") / F.lit(BLOCK_ROWS)),
        }
    )
    ranked = blocked_rank(
        keyed,
        group_cols=["site_id"],
        segment_cols=["_when"],
        block_cols=["_row_block"],
        order_within=[F.col("row_idx")],
        rank_col="position",
    )
    return ranked.drop("_when", "_row_block")


def _in_pieces(meetings: DataFrame, value: str) -> DataFrame:
    """``value`` of each site's meetings in published order, gathered by many tasks.

    A piece holds the meetings of one start among a bounded range of sheet rows, or those
    of one feed, so pieces need no ranking: they follow each other in the order of
    ``part``, and so do the ``values`` inside one.
    """
    own = ["row_idx"]
    source, block = F.lit(0), F.floor(F.col("row_idx") / F.lit(PIECE_ROWS))
    if "feed_id" in meetings.columns:
        own += ["feed_id", "channel_pos", "session_pos"]
        source, block = F.col("source"), F.when(F.col("source") == 0, block).otherwise(F.col("feed_id"))
    part = F.struct(
        instant_sort_key("next_occurrence").alias("start"), source.alias("source"), block.alias("block")
    )
    return meetings.select("site_id", part.alias("part"), F.struct(*own, value).alias("_entry")).groupBy(
        "site_id", "part"
    ).agg(F.transform(F.array_sort(F.collect_list("_entry")), lambda entry: entry[value]).alias("values"))


def document_pieces(meetings: DataFrame) -> DataFrame:
    """The meetings of each site's document as joined JSON records: site_id, part, text, entries.

    ``meetings`` holds site_id, row_idx, next_occurrence and meeting_json, and for feed
    sessions the columns of ``feeds.union_sessions``.
    """
    return _in_pieces(meetings, "meeting_json").select(
        "site_id", "part", F.array_join("values", ",").alias("text"), F.size("values").cast("bigint").alias("entries")
    )


def _ordered_join(key: str, value: str, separator: str = ",") -> F.Column:
    return F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda c: c[value]), separator
    )


def document_head(as_of: str | datetime) -> str:
    """What stands before the meetings in a document generated at ``as_of``."""
    return '{"metadata":{"scheduleType":"fullWeek","generatedAt":"' + clock.iso_text(as_of) + '"},"meetings":['


def site_documents(meetings: DataFrame, sites_ok: DataFrame, as_of: str | datetime) -> DataFrame:
    """One compact JSON schedule per site in ``sites_ok`` (site_id only).

    Takes ``meetings`` as ``document_pieces`` does. They are brought together by site at
    once, since a document is one value: texts are shuffled once, not again as pieces. A
    site without meetings gets ``"meetings":[]``. Returns site_id, document and
    meeting_count.
    """
    bodies = document_pieces(meetings.repartition("site_id")).groupBy("site_id").agg(
        _ordered_join("part", "text").alias("_body"), F.sum("entries").alias("_count")
    )
    return sites_ok.select("site_id").join(bodies, "site_id", "left").select(
        "site_id",
        F.concat(F.lit(document_head(as_of)), F.coalesce(F.col("_body"), F.lit("")), F.lit(DOCUMENT_TAIL)).alias("document"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("int").alias("meeting_count"),
    )


def meeting_list_digests(meetings: DataFrame, sites_ok: DataFrame) -> DataFrame:
    """site_id, meeting_count and digest of each site's ordered meeting list.

    Equal lists give equal digests, whatever the clock in the metadata. Meetings are
    hashed where they are read, so their texts are neither shuffled nor joined. Hashes are
    joined per start first: where pieces of one start end depends on row numbers, which
    the published list doesn't show.
    """
    hashed = meetings.select("site_id", "row_idx", "next_occurrence", F.md5("meeting_json").alias("_hash"))
    pieces = _in_pieces(hashed, "_hash").select(
        "site_id", "part", F.array_join("values", "").alias("_hashes"), F.size("values").alias("_n")
    )
    starts = pieces.groupBy("site_id", F.col("part.start").alias("_start")).agg(
        F.sha2(_ordered_join("part", "_hashes", ""), 256).alias("_digest"), F.sum("_n").alias("_n")
    )
    lists = starts.groupBy("site_id").agg(
        F.sha2(_ordered_join("_start", "_digest"), 256).alias("_digest"), F.sum("_n").alias("_n")
    )
    return sites_ok.select("site_id").join(lists, "site_id", "left").select(
        "site_id",
        F.coalesce("_n", F.lit(0)).cast("int").alias("meeting_count"),
        F.coalesce("_digest", F.lit("")).alias("digest"),
    )


def marker_count(html: F.Column) -> F.Column:
    """Non-overlapping occurrences of the exact injection marker."""
    return (
        (F.char_length(html) - F.char_length(F.replace(html, F.lit(INJECT_MARKER), F.lit(""))))
        / F.lit(len(INJECT_MARKER))
    ).cast("int")


def around_marker(html: F.Column) -> tuple[F.Column, F.Column, F.Column]:
    """(before, after, injected): what surrounds a schedule put in place of the first marker."""
    pos = F.instr(html, INJECT_MARKER)
    before = F.concat(F.substring_index(html, INJECT_MARKER, 1), F.lit(INJECT_PREFIX))
    after = html.substr(pos + F.lit(len(INJECT_MARKER)), F.lit(2_147_483_647))
    return before, after, pos > 0


def inject(html: F.Column, document: F.Column) -> tuple[F.Column, F.Column]:
    """(page, injected): the first marker replaced literally by the schedule.

    Every '<' of the embedded document is written as its JSON escape so that
    text such as ``</script>`` cannot close the page's script element.
    """
    before, after, injected = around_marker(html)
    payload = F.replace(document, F.lit("<"), F.lit("\\u003c"))
    return F.when(injected, F.concat(before, payload, after)).otherwise(html), injected


def attach_template(sites: DataFrame, templates: DataFrame) -> DataFrame:
    """Each site with whether its template exists and how many markers it has."""
    t = templates.select("template_key", marker_count(F.col("html")).alias("marker_count"), F.lit(True).alias("_t"))
    return sites.select("site_id", "template_key").join(t, "template_key", "left").select(
        "site_id",
        "template_key",
        F.coalesce("_t", F.lit(False)).alias("has_template"),
        "marker_count",
    )


def template_scan(templates: DataFrame, sites: DataFrame) -> DataFrame:
    """Each template with every site using it (null site when unused)."""
    return templates.join(sites.select("template_key", "site_id"), "template_key", "left").select(
        "template_key",
        "site_id",
        marker_count(F.col("html")).alias("marker_count"),
        F.char_length("html").alias("html_chars"),
    )


def _site_health(sites: DataFrame, current: DataFrame, templates: DataFrame, as_of: str | datetime) -> DataFrame:
    """site_id, zone_valid and status of every site; needs no parsed rows."""
    zones = site_zones(sites, as_of)
    # Every sheet with a row loaded by as_of has a current snapshot.
    loaded_sheets = current.select("sheet_id", F.lit(True).alias("_has_rows"))
    keys = templates.select("template_key").distinct().withColumn("_has_template", F.lit(True))
    joined = (
        zones.select("site_id", "sheet_id", "template_key", "zone_valid")
        .join(loaded_sheets, "sheet_id", "left")
        .join(keys, "template_key", "left")
    )
    status = (
        F.when(~F.col("zone_valid"), F.lit("bad_timezone"))
        .when(F.col("_has_rows").isNull(), F.lit("no_source"))
        .when(F.col("_has_template").isNull(), F.lit("no_template"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("site_id", "zone_valid", status.alias("status"))


def ok_sites(sites: DataFrame, current: DataFrame, templates: DataFrame, as_of: str | datetime) -> DataFrame:
    """site_id of every site whose status is ok at ``as_of``.

    ``current`` holds each sheet's current snapshot (``grid.current_exports_at``).
    """
    health = _site_health(sites, current, templates, as_of)
    return health.filter(F.col("status") == "ok").select("site_id")


def site_status(
    sites: DataFrame,
    sheet_rows: DataFrame,
    templates: DataFrame,
    assessed: DataFrame,
    as_of: str | datetime,
    current: DataFrame | None = None,
) -> DataFrame:
    """Status of every site at ``as_of`` with its kept and rejected row counts.

    Status is the first that applies: bad_timezone, no_source (no rows of its
    sheet loaded by as_of), no_template, ok.
    """
    counts = assessed.groupBy("site_id").agg(
        F.count_if(F.col("reject_reason").isNull()).alias("_kept"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("_rejected"),
    )
    if current is None:
        current = current_exports_at(sheet_rows, as_of)
    joined = _site_health(sites, current, templates, as_of).join(counts, "site_id", "left")
    return joined.select(
        "site_id",
        "status",
        F.when(F.col("zone_valid"), F.coalesce("_kept", F.lit(0))).cast("int").alias("meeting_count"),
        F.when(F.col("zone_valid"), F.coalesce("_rejected", F.lit(0))).cast("int").alias("rejected_count"),
    )


def order_merged_meetings(merged: DataFrame) -> DataFrame:
    """Add ``position`` to sheet and feed meetings of each site.

    Order: next_occurrence ascending with nulls last, then source (sheet
    before feed), then row_idx for sheet rows or feed_id, channel_pos,
    session_pos for feed sessions. Sheet rows are blocked by row_idx, feed
    sessions by feed, so every block holds a bounded number of rows. The
    ranking reads ``merged`` twice, so it should be a written table.
    """
    keyed = merged.withColumns(
        {
            "_when": instant_sort_key("next_occurrence"),
            "_block": F.when(
                F.col("source") == 0, F.floor(F.col("row_idx") / F.lit(BLOCK_ROWS))
            ).otherwise(F.col("feed_id")),
        }
    )
    ranked = blocked_rank(
        keyed,
        group_cols=["site_id"],
        segment_cols=["_when", "source"],
        block_cols=["_block"],
        order_within=[F.col("row_idx"), F.col("feed_id"), F.col("channel_pos"), F.col("session_pos")],
        rank_col="position",
    )
    return ranked.drop("_when", "_block")


def render_pages(documents: DataFrame, sites: DataFrame, templates: DataFrame) -> DataFrame:
    """Each document injected into its site's template: site_id, injected, page.

    Documents join on site_id only, so sites that share a template don't meet in one task
    with their documents.
    """
    pages = sites.select("site_id", "template_key").join(templates.select("template_key", "html"), "template_key")
    paired = documents.join(pages, "site_id")
    page, injected = inject(F.col("html"), F.col("document"))
    return paired.select("site_id", injected.alias("injected"), page.alias("page"))


def document_files(sites: DataFrame, as_of: str | datetime, suffix: str = ".json") -> DataFrame:
    """The document file of each site, for ``write_site_files`` to fill with its pieces."""
    return sites.select(
        "site_id",
        F.concat("output_name", F.lit(suffix)).alias("file_name"),
        F.lit(document_head(as_of)).alias("head"),
        F.lit(DOCUMENT_TAIL).alias("tail"),
        F.lit(False).alias("in_script"),
    )


def page_files(sites: DataFrame, templates: DataFrame, as_of: str | datetime) -> DataFrame:
    """The page file of each site: the page of ``render_pages`` around the document's pieces."""
    before, after, injected = around_marker(F.col("html"))
    return sites.join(templates.select("template_key", "html"), "template_key").select(
        "site_id",
        F.concat("output_name", F.lit(".html")).alias("file_name"),
        F.when(injected, F.concat(before, F.lit(document_head(as_of)))).otherwise(F.col("html")).alias("head"),
        F.when(injected, F.concat(F.lit(DOCUMENT_TAIL), after)).otherwise("").alias("tail"),
        F.when(injected, F.lit(True)).alias("in_script"),
    )


def site_schedules(positioned: DataFrame, sites_ok: DataFrame, as_of: str | datetime) -> DataFrame:
    """One nested schedule per site: site_id, metadata, meetings (ordered array).

    ``positioned`` holds site_id, position and ``meeting`` (the record struct).
    The array is built from fixed-size chunks; a site without meetings gets an
    empty array.
    """
    chunks = positioned.groupBy(
        "site_id", F.floor((F.col("position") - 1) / F.lit(CHUNK_MEETINGS)).alias("_chunk")
    ).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("position", "meeting"))), lambda m: m["meeting"]
        ).alias("_part")
    )
    merged = chunks.groupBy("site_id").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_part"))), lambda c: c["_part"])
        ).alias("_meetings")
    )
    meetings_type = merged.schema["_meetings"].dataType
    metadata = F.struct(
        F.lit("fullWeek").alias("scheduleType"), F.lit(clock.iso_text(as_of)).alias("generatedAt")
    )
    return sites_ok.select("site_id").join(merged, "site_id", "left").select(
        "site_id",
        metadata.alias("metadata"),
        F.coalesce(F.col("_meetings"), F.array().cast(meetings_type)).alias("meetings"),
    )
