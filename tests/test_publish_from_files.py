"""Publishing from JSON sheet exports and HTML files, made up for the tests."""

import json

from slotwise import queries
from slotwise.sources import SITES_SCHEMA
from tests.tables import HEADER, MARKED, site

MEETINGS = [[d, "7:00 PM", d, "1"] for d in ("Monday", "Tuesday", "Friday")]


def test_sheets_and_pages_come_from_files(spark, tmp_path):
    sheets, pages = tmp_path / "sheets", tmp_path / "pages"
    sheets.mkdir()
    pages.mkdir()
    for number, sheet in enumerate(["s1", "s2"]):
        record = {
            "sheet_id": sheet, "export_id": number, "values": [*HEADER, *MEETINGS],
            "exported_at": "2024-01-01T00:00:00Z", "loaded_at": "2024-01-01T00:00:00Z",
        }
        (sheets / f"{sheet}.json").write_text(json.dumps(record))
    (pages / "a.template.html").write_text(MARKED)
    sites = spark.createDataFrame([site("a", "s1"), site("b", "s2"), site("c", "none")], SITES_SCHEMA)

    def run(out, **settings):
        status = queries.publish_from_files(sites, str(sheets), str(pages), str(tmp_path / out), **settings)
        return {r.site_id: (r.status, r.meeting_count) for r in status.collect()}

    assert run("default")["a"] == ("ok", 1)  # the last two rows count as footers
    got = run("whole", skip_tail=0)
    assert got["a"] == ("ok", 3)
    assert (got["b"][0], got["c"][0]) == ("no_template", "no_source")
    document = json.loads((tmp_path / "whole/site/a.json").read_text())
    assert {m["name"] for m in document["meetings"]} == {"Monday", "Tuesday", "Friday"}
    assert sorted(p.name for p in (tmp_path / "whole/site").iterdir() if p.suffix != ".crc") == ["a.html", "a.json"]
