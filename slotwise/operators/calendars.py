"""Schedules as iCalendar texts (RFC 5545) that visitors can subscribe to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock, text
from slotwise.operators.meetings import DURATION_MINUTES

UTC_FORM = "yyyyMMdd'T'HHmmss'Z'"
LINE_END = "\r\n"
#: What stands before and after a calendar's events.
HEAD = LINE_END.join(["BEGIN:VCALENDAR", "VERSION:2.0", "PRODID:-//slotwise//schedules//EN", ""])
TAIL = f"END:VCALENDAR{LINE_END}"
#: Sheet rows whose events are joined by one task before a site's pieces are.
CHUNK_ROWS = 2048


def text_value(value: Column) -> Column:
    """Text as a property value: escaped, without control characters but tabs."""
    one_break = F.regexp_replace(value, r"\R", "\n")
    clean = F.regexp_replace(one_break, r"[\p{Cc}&&[^\t\n]]", "")
    escaped = F.regexp_replace(clean, r"([\\;,])", r"\\$1")
    return F.replace(escaped, F.lit("\n"), F.lit("\\n"))


def folded(line: Column) -> Column:
    """A content line of any length as lines of at most 75 bytes each."""

    def every(characters: int) -> Column:
        return F.regexp_replace(line, f"(?s)(.{{{characters}}})(?=.)", f"$1{LINE_END} ")

    # A character has up to four bytes.
    return (
        F.when(F.octet_length(line) <= 75, line)
        .when(F.octet_length(line) == F.char_length(line), every(74))
        .otherwise(every(18))
    )


def event(as_of: str | datetime) -> Column:
    """One meeting's event; null values leave their property out."""
    location = F.nullif(text.trim_ws(F.col("join_url")), F.lit(""))
    details = [F.col(name) for name in ("meeting_id", "password", "contact_info", "notes")]
    described = F.when(F.coalesce(*details).isNotNull(), F.concat_ws("\n", *details))
    stamp = clock.parse_instant(as_of).strftime("%Y%m%dT%H%M%SZ")
    lines = [
        F.lit("BEGIN:VEVENT"),
        folded(F.concat(F.lit("UID:"), text_value(F.concat("site_id", F.lit("-"), F.col("row_idx").cast("string"))))),
        F.lit(f"DTSTAMP:{stamp}"),
        F.concat(F.lit("DTSTART:"), F.date_format("next_occurrence", UTC_FORM)),
        F.lit(f"DURATION:PT{DURATION_MINUTES}M"),
        folded(F.concat(F.lit("SUMMARY:"), text_value(F.col("name_out")))),
        folded(F.concat(F.lit("LOCATION:"), text_value(location))),
        folded(F.concat(F.lit("DESCRIPTION:"), text_value(described))),
        F.lit("END:VEVENT"),
    ]
    return F.concat_ws(LINE_END, *lines)


def site_events(meetings: DataFrame, as_of: str | datetime) -> DataFrame:
    """site_id, row_idx and event of each meeting with a known start; takes kept rows with defaults."""
    known = meetings.filter(F.col("next_occurrence").isNotNull())
    return known.select("site_id", "row_idx", event(as_of).alias("event"))


def calendar_pieces(events: DataFrame) -> DataFrame:
    """Events joined in pieces of ``CHUNK_ROWS`` sheet rows by many tasks: site_id, part, text, entries."""
    chunk = F.floor(F.col("row_idx") / F.lit(CHUNK_ROWS)).alias("_chunk")
    return events.groupBy("site_id", chunk).agg(
        F.min("event").alias("part"),
        F.concat(F.array_join(F.array_sort(F.collect_list("event")), LINE_END), F.lit(LINE_END)).alias("text"),
        F.count(F.lit(1)).alias("entries"),
    ).drop("_chunk")


def calendar_files(sites: DataFrame) -> DataFrame:
    """The calendar file of each site, for ``write_site_files`` to fill with its pieces."""
    return sites.select(
        "site_id",
        F.concat("output_name", F.lit(".ics")).alias("file_name"),
        F.lit(HEAD).alias("head"),
        F.lit(TAIL).alias("tail"),
        F.lit(False).alias("in_script"),
    )


def site_calendars(events: DataFrame, sites: DataFrame) -> DataFrame:
    """One calendar per site in ``sites``: site_id, document, event_count."""
    bodies = calendar_pieces(events).groupBy("site_id").agg(
        F.array_join(F.array_sort(F.collect_list("text")), "").alias("_body"), F.sum("entries").alias("_events")
    )
    return sites.select("site_id").join(bodies, "site_id", "left").select(
        "site_id",
        F.concat(F.lit(HEAD), F.coalesce("_body", F.lit("")), F.lit(TAIL)).alias("document"),
        F.coalesce("_events", F.lit(0)).cast("int").alias("event_count"),
    )
