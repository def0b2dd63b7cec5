"""Clashes, gaps, corrections, respelled names, outages and calendars on rows made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest

from slotwise import queries
from slotwise.operators import spelling
from slotwise.sources.tables import PUBLICATION_LOG_SCHEMA
from tests.tables import export, site, template, write_tables

AS_OF = datetime(2024, 1, 10, 17, tzinfo=timezone.utc)  # a Wednesday
ROOM = "https://example.zoom.us/j/1"


def utc_tables(spark, folder, sheets, **more):
    """One site in UTC per sheet, with its sheet's rows."""
    sites = [site(name, name, "UTC") for name in sheets]
    rows = [row for number, (name, body) in enumerate(sheets.items()) for row in export(name, number, body)]
    return write_tables(spark, folder, sites, rows, [template(f"{name}.template.html") for name in sheets], **more)


def test_meetings_in_one_room_clash_when_they_overlap(spark, tmp_path):
    folder = utc_tables(spark, tmp_path, {
        "a": [
            ["Wednesday", "3:15 PM", "Next week already", None, None, ROOM],
            ["Friday", "7:00 PM", "First", None, None, f" {ROOM} "],
            ["Friday", "8:00 PM", "An hour later", None, None, ROOM],
            ["Friday", "7:00 PM", "By mail", None, None, "mailto:a@example.org"],
            ["Friday", "7:30 PM", "By mail", None, None, "mailto:a@example.org"],
            ["Friday", "7:30 PM", "No link", "12", None, "ask host"],
        ],
        "b": [
            ["Wednesday", "3:45 PM", "Still this week", None, None, ROOM],
            ["Friday", "7:20 PM", "Second", None, None, ROOM],
            ["Friday", "7:00 PM", "The same meeting", None, None, ROOM],
            ["Friday", "7:00 PM", "Another case", None, None, ROOM.upper()],
        ],
    })
    got = queries.double_booked_links(spark, folder, AS_OF).collect()
    assert {tuple(r) for r in got} == {
        (ROOM, "a", 3, "b", 3, 30), (ROOM, "a", 4, "b", 4, 40), (ROOM, "b", 4, "a", 5, 20),
    }
    assert len(got) == 3


def test_gaps_end_at_meetings_and_at_the_ends_of_the_week(spark, tmp_path):
    link = ["x", "1"]
    folder = utc_tables(spark, tmp_path, {
        "a": [["Wednesday", "4:30 PM", *link], ["Friday", "5:00 PM", *link], ["Friday", "6:00 PM", *link], ["Friday", "6:30 PM", *link]],
        "b": [["Thursday", "5:00 PM", *link], ["Monday", "13:00 PM", *link]],
        "c": [],
    })
    got = queries.coverage_gaps(spark, folder, AS_OF).collect()

    def hours(value):
        return (value.astimezone(timezone.utc) - AS_OF) / timedelta(hours=1)

    found = {}
    for r in got:
        found.setdefault(r.site_id, []).append((hours(r.gap_start), hours(r.gap_end)))
        assert r.minutes == round(60 * (hours(r.gap_end) - hours(r.gap_start)))
    assert {name: sorted(gaps) for name, gaps in found.items()} == {
        "a": [(0.5, 48.0), (50.5, 167.5)],
        "b": [(0.0, 24.0), (25.0, 168.0)],
        "c": [(0.0, 168.0)],
        None: [(0.5, 24.0), (25.0, 48.0), (50.5, 167.5)],
    }


DAYS = {
    "Mon": "Monday", "MONDAYS": "Monday", "Tusday": "Tuesday", "Tuedsay": "Tuesday", "T.h.u.": "Thursday", " Sat\xa0": "Saturday",
    "Mo": None, "Daily": None, "Sonday": None, "Wednesdayss": None, "Satrday": "Satrday", " monday": " monday", None: None, "": None,
}
TIMES = {
    "7 PM": "7:00 PM", "7:05 P.M. EST": "7:05 PM", "07:30:15pm et": "7:30 PM", "12 a.m.": "12:00 AM", "19:30": "7:30 PM", "0:05": "12:05 AM",
    "00:00:10": "12:00 AM", "13:00": "1:00 PM", "7:30": None, "12:30": None, "24:00": None, "13 PM": None, "7:75 PM EST": None,
    "7:30 PM": "7:30 PM", "13:00 PM": "13:00 PM", "7-8 PM": None, "19": None, None: None,
}


def test_corrections(spark):
    days = spark.createDataFrame([(x,) for x in DAYS], "typed string")
    assert {r[0]: r[1] for r in days.select("typed", spelling.suggested_day(days.typed)).collect()} == DAYS
    times = spark.createDataFrame([(x,) for x in TIMES], "typed string")
    assert {r[0]: r[1] for r in times.select("typed", spelling.suggested_time(times.typed)).collect()} == TIMES


def test_corrected_rows_are_kept(spark, tmp_path):
    body = [[day, time, "x", "1"] for day in ("Mon", "Friday", "Daily") for time in ("7:00 PM", "7 PM", "19:15", "8:00-9:00")]
    folder = utc_tables(spark, tmp_path / "typed", {"a": body})
    rows = {r.row_idx: r for r in queries.sheet_corrections(spark, folder, AS_OF).collect()}
    assert len(rows) == 11  # only "Friday", "7:00 PM" was right
    for row in rows.values():
        body[row.row_idx - 3][:2] = [row.suggested_day or row.day_text, row.suggested_time or row.time_text]
    corrected = queries.quarantine_rows(spark, utc_tables(spark, tmp_path / "corrected", {"a": body}), AS_OF).collect()
    kept = {r.row_idx for r in corrected if r.reject_reason is None}
    assert kept == {4 + 3} | {i for i, r in rows.items() if r.suggested_day and r.suggested_time}


def test_respelled_names_find_their_nearest_twin(spark, tmp_path):
    def at_seven(*names):
        return [["Friday", "7:00 PM", name, "1"] for name in names]

    names = at_seven(
        "Big Book Study Group", "Study group: BIG book!", "Big Book Study", "big book study circle", "Übung am Abend", "Ubung am Abend",
        "\U0001f600", "...", None,
    )
    folder = utc_tables(spark, tmp_path, {"a": [*names, ["Friday", "8:00 PM", "Big Book Study", "1"]], "b": at_seven("Big Book Study")})
    got = {r.row_idx: (r.twin_row_idx, round(r.similarity, 3)) for r in queries.respelled_meetings(spark, folder, AS_OF).collect()}
    assert got == {3: (4, 1.0), 4: (3, 1.0), 5: (3, 0.75), 6: (5, 0.75)}
    loose = queries.respelled_meetings(spark, folder, AS_OF, min_similarity=0.5).collect()
    assert {r.row_idx: r.twin_name for r in loose if r.row_idx in (7, 8)} == {7: "Ubung am Abend", 8: "Übung am Abend"}
    with pytest.raises(ValueError):
        queries.respelled_meetings(spark, folder, AS_OF, min_similarity=0)


def test_outages_and_outdated_lists(spark, tmp_path):
    def after(hours):
        return AS_OF + timedelta(hours=hours)

    rows = [*export("s", 1, [], after(-100)), *export("s", 2, [], after(-50), after(-20)), *export("s", 3, [], after(-99), after(-5))]
    folder = write_tables(spark, tmp_path, [site("a", "s"), site("b", "s"), site("c", "none"), site("d", "s")], rows)
    log = [("a", h) for h in (-120, -90, -78, -78, -40, -10, 3)] + [("b", -12), ("c", -13.5), ("gone", -50), ("d", 1)]
    spark.createDataFrame([(name, after(h)) for name, h in log], PUBLICATION_LOG_SCHEMA).write.parquet(f"{folder}/publication_log.parquet")
    got = queries.publication_outages(spark, folder, AS_OF).collect()

    def back(value):
        return value and (value.astimezone(timezone.utc) - AS_OF) / timedelta(hours=1)

    assert {(r.site_id, back(r.last_published), back(r.resumed_at), r.hours, r.outdated) for r in got} == {
        ("a", -120, -90, 30, True),  # the first snapshot arrived
        ("a", -78, -40, 38, False),
        ("a", -40, -10, 30, True),
        ("c", -13.5, None, 13, False),
        ("d", None, None, None, None),
    }


def parsed(document):
    """Events of a calendar as property dictionaries, unfolded and unescaped."""
    assert document.endswith("\r\n") and all(len(line.encode()) <= 75 for line in document.split("\r\n"))
    events = []
    for line in document.replace("\r\n ", "").removesuffix("\r\n").split("\r\n"):
        name, _, value = line.partition(":")
        if line == "BEGIN:VEVENT":
            events.append({})
        elif events and name not in ("BEGIN", "END"):
            plain = value.replace("\\\\", "\0").replace("\\n", "\n").replace("\\,", ",").replace("\\;", ";")
            events[-1][name] = plain.replace("\0", "\\")
    return {event["UID"]: event for event in events}


def test_calendars_hold_each_upcoming_meeting(spark, tmp_path):
    long_name = "Überraschung \U0001f600, " * 20
    folder = utc_tables(spark, tmp_path / "in", {
        "a": [
            ["Friday", "7:00 PM", long_name, "12", None, f"\t{ROOM} ", "a\\b; c", "one\r\ntwo\rthree\x07\tend"],
            ["Wednesday", "4:00 PM", None, None, "pw"],
            ["Friday", "13:00 PM", "No start", "1"],
        ],
        "b": [],
    })
    out = tmp_path / "out"
    got = {r.site_id: r for r in queries.publish_calendars(spark, folder, AS_OF, out_dir=str(out)).collect()}
    assert {name: r.event_count for name, r in got.items()} == {"a": 2, "b": 0}
    assert parsed(got["b"].document) == {}
    assert (out / "site/a.ics").read_bytes().decode() == got["a"].document
    stamp = {"DTSTAMP": "20240110T170000Z", "DURATION": "PT60M"}
    assert parsed(got["a"].document) == {
        "a-3": {
            "UID": "a-3", **stamp, "DTSTART": "20240112T190000Z", "SUMMARY": long_name, "LOCATION": ROOM,
            "DESCRIPTION": "12\na\\b; c\none\ntwo\nthree\tend",
        },
        "a-4": {"UID": "a-4", **stamp, "DTSTART": "20240110T160000Z", "SUMMARY": "<Untitled Meeting>", "DESCRIPTION": "pw"},
    }


def test_frequent_words_are_looked_up_without_a_shuffle(spark):
    # Names made up for the test.
    kept = spark.sql("SELECT 'a' AS site_id, timestamp'2025-01-09 01:00:00' AS next_occurrence, CAST(id AS INT) AS row_idx,"
                     " concat('Monday night circle ', id) AS name FROM range(3)")
    found = spelling.respelled_meetings(kept, 0.5)
    assert sorted((r.row_idx, r.twin_row_idx) for r in found.collect()) == [(0, 1), (1, 0), (2, 0)]
    assert "hashpartitioning(word#" not in found._jdf.queryExecution().executedPlan().toString()
