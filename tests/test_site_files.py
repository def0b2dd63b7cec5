"""Documents are built and written in bounded pieces, on meetings made up for the tests."""

import gzip
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from slotwise import queries
from slotwise.operators import schedule
from slotwise.sources import read_grid_exports
from tests.tables import export, site, template, write_tables

AS_OF = "2024-01-10T17:00:00Z"
ROWS = 2500


def records(spark, first_row=0):
    """Meetings of one site that all begin at once, in rows from ``first_row`` on."""
    start = F.lit(datetime(2024, 1, 11, tzinfo=timezone.utc)).cast("timestamp")
    return spark.range(ROWS).select(
        F.lit("a").alias("site_id"),
        (F.col("id") + first_row).cast("int").alias("row_idx"),
        start.alias("next_occurrence"),
        F.concat(F.lit('{"n":"<'), F.col("id"), F.lit('"}')).alias("meeting_json"),
    )


def test_digest_does_not_depend_on_row_numbers(spark):
    ok = spark.createDataFrame([("a",), ("b",)], "site_id string")
    first, moved = ({r.site_id: r for r in schedule.meeting_list_digests(records(spark, n), ok).collect()} for n in (0, 700))
    assert first == moved and first["a"].meeting_count == ROWS and first["b"].digest == ""
    fewer = schedule.meeting_list_digests(records(spark).filter("row_idx != 1500"), ok).collect()
    assert {r.site_id: r.digest for r in fewer}["a"] != first["a"].digest


def test_published_page_holds_the_written_document(spark, tmp_path):
    body = [["Wednesday", "7:30 PM", "A </script> <b>", "123"], ["Friday", "9:00 AM", "Morning", "1"]]
    folder = write_tables(spark, tmp_path / "in", [site("a", "s")], export("s", 1, body), [template("a.template.html")])
    queries.publish_schedules(spark, folder, AS_OF, out_dir=str(tmp_path / "out"))
    page, document = (queries.render_pages(spark, folder, AS_OF).first().page, queries.schedule_json(spark, folder, AS_OF).first().document)
    assert (tmp_path / "out/site/a.html").read_text() == page
    assert (tmp_path / "out/site/a.json").read_text() == document


def test_an_export_may_take_several_lines(spark, tmp_path):
    lines = [{"sheet_id": "s", "export_id": 1, "values": [["a"], []]}, {"sheet_id": "s", "export_id": 1, "first_row": 2, "values": [["c"]]}]
    (tmp_path / "s.json").write_text("\n".join(map(json.dumps, lines)))
    got = {r.row_idx: r.cells for r in read_grid_exports(spark, str(tmp_path)).collect()}
    assert got == {0: ["a"], 1: [], 2: ["c"]}
