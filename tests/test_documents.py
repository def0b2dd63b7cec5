"""Published documents and pages, on tiny made-up tables."""

import json

from slotwise import queries
from tests.tables import MARKED, export, site, template, write_tables

NY_SITE = "site-ny"


def golden_tables(spark, folder, html=MARKED, notes=None):
    body = [["Wednesday", "7:30 PM", "Open Discussion", None, None, "https://example.zoom.us/j/1", "host@example.org", notes]]
    return write_tables(
        spark,
        folder,
        sites=[site(NY_SITE, "sheet-ny")],
        rows=export("sheet-ny", 1, body),
        templates=[template(f"{NY_SITE}.template.html", html)],
    )


GOLDEN = {
    "metadata": {"scheduleType": "fullWeek", "generatedAt": "2024-01-10T17:00:00.000Z"},
    "meetings": [
        {
            "name": "Open Discussion",
            "nextOccurrence": "2024-01-11T00:30:00.000Z",
            "connectionDetails": {
                "platform": "zoom",
                "mustContactForConnectionInfo": False,
                "joinUrl": "https://example.zoom.us/j/1",
            },
            "contactInfo": "host@example.org",
            "feedbackEmail": "host@example.org",
            "notes": "",
            "participantCount": "",
            "durationMinutes": 60,
            "metadata": {
                "hostLocation": "",
                "language": "en",
                "restrictions": {"openMeeting": True, "gender": "ALL"},
            },
        }
    ],
}


def test_golden_document(spark, tmp_path):
    folder = golden_tables(spark, tmp_path / "in")
    row = queries.schedule_json(spark, folder, as_of="2024-01-10T17:00:00Z").first()
    assert row.meeting_count == 1
    assert " " not in row.document.replace("Open Discussion", "")
    parsed = json.loads(row.document)
    assert parsed == GOLDEN
    assert json.dumps(parsed) == json.dumps(GOLDEN)  # same key order


def test_site_without_meetings_gets_empty_list(spark, tmp_path):
    folder = write_tables(
        spark,
        tmp_path / "in",
        sites=[site("s1", "sheet-1")],
        rows=export("sheet-1", 1, []),
        templates=[template("s1.template.html")],
    )
    row = queries.schedule_json(spark, folder, as_of="2024-01-10T17:00:00Z").first()
    assert json.loads(row.document)["meetings"] == [] and row.meeting_count == 0


def pages(spark, folder):
    return {r.site_id: r for r in queries.render_pages(spark, folder, as_of="2024-01-10T17:00:00Z").collect()}


def test_first_marker_only_and_literal_splice(spark, tmp_path):
    marker = "/* INJECT_SCHEDULE_JSON */"
    html = f"<p>$& and $$</p><script>{marker}</script><script>{marker}</script>"
    # Notes with replacement tokens and a closing script tag, made up for the test.
    folder = golden_tables(spark, tmp_path / "in", html=html, notes="$& bring </script> $$ \\ here")
    page = pages(spark, folder)[NY_SITE]
    assert page.injected
    head, rest = page.page.split("const JSON_SCHEDULE=", 1)
    assert head == "<p>$& and $$</p><script>"
    embedded, tail = rest.split(f"</script><script>{marker}</script>", 1)
    assert tail == ""
    assert "<" not in embedded
    document = json.loads(embedded)
    assert document["meetings"][0]["notes"] == "$& bring </script> $$ \\ here"
    raw = queries.schedule_json(spark, folder, as_of="2024-01-10T17:00:00Z").first().document
    assert "</script>" in raw and json.loads(raw) == document


def test_page_without_marker_is_unchanged(spark, tmp_path):
    html = "<html><script>/*INJECT_SCHEDULE_JSON*/</script></html>"
    folder = golden_tables(spark, tmp_path / "in", html=html)
    page = pages(spark, folder)[NY_SITE]
    assert not page.injected and page.page == html


def test_positions_follow_time_then_sheet_order(spark, tmp_path):
    body = [
        ["Thursday", "9:00 AM", "B", "1"],
        ["Wednesday", "7:30 PM", "A", "1"],
        ["Thursday", "9:00 AM", "C", "1"],
        ["Friday", "13:00 PM", "Out of range", "1"],
        ["Wednesday", "7:30 PM", "D", "1"],
    ]
    folder = write_tables(
        spark,
        tmp_path / "in",
        sites=[site("s1", "sheet-1")],
        rows=export("sheet-1", 1, body),
        templates=[template("s1.template.html")],
    )
    got = queries.upcoming_meetings(spark, folder, as_of="2024-01-10T17:00:00Z").orderBy("position").collect()
    assert [(r.position, r.name) for r in got] == [(1, "A"), (2, "D"), (3, "B"), (4, "C"), (5, "Out of range")]
    doc = json.loads(queries.schedule_json(spark, folder, as_of="2024-01-10T17:00:00Z").first().document)
    assert [m["name"] for m in doc["meetings"]] == ["A", "D", "B", "C", "Out of range"]
    assert "nextOccurrence" not in doc["meetings"][-1]


def test_nested_schedule_serialises_to_the_document(spark, data_root):
    from pyspark.sql import functions as F

    folder = f"{data_root}/sf0.001"
    nested = queries.build_schedules(spark, folder).select(
        "site_id", F.to_json(F.struct("metadata", "meetings")).alias("doc")
    )
    docs = {r.site_id: r.document for r in queries.schedule_json(spark, folder).collect()}
    got = {r.site_id: r.doc for r in nested.collect()}
    assert got.keys() == docs.keys()
    for site_id, doc in docs.items():
        assert json.loads(got[site_id]) == json.loads(doc)


def test_meeting_records_match_json(spark, data_root):
    from pyspark.sql import functions as F

    df = queries.meeting_records(spark, f"{data_root}/sf0.001")
    bad = df.filter(F.to_json("meeting") != F.col("meeting_json")).count()
    assert bad == 0 and df.count() > 0
