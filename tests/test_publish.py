"""Publishing writes exact file names, leaves failed sites alone, and gzips."""

import gzip
import json
import os

from slotwise import queries
from slotwise.session import shared_dir
from tests.tables import export, site, template, write_tables

AS_OF = "2024-01-10T17:00:00Z"
BODY = [["Wednesday", "7:30 PM", "Evening Circle", "123", None, "https://example.zoom.us/j/1"]]


def three_sites(spark, folder, with_template_for_b=True):
    templates = [template("a.template.html"), template("c.template.html", "<html>no marker</html>")]
    if with_template_for_b:
        templates.append(template("b.template.html"))
    return write_tables(
        spark,
        folder,
        sites=[
            site("a", "sheet-a", output_name="site-a"),
            site("b", "sheet-b", output_name="site-b"),
            site("c", "sheet-c", output_name="site-c"),
            site("d", "sheet-d", timezone_name="Eastern Time", output_name="site-d"),
            site("e", "sheet-none", output_name="site-e"),
        ],
        rows=export("sheet-a", 1, BODY) + export("sheet-b", 2, BODY) + export("sheet-c", 3, BODY)
        + export("sheet-d", 4, BODY),
        templates=templates,
    )


def test_publish_writes_ok_sites_and_keeps_failed_outputs(spark, tmp_path):
    out = str(tmp_path / "out")
    folder = three_sites(spark, tmp_path / "in1")
    status = {r.site_id: r for r in queries.publish_schedules(spark, folder, AS_OF, out_dir=out).collect()}
    assert {k: v.status for k, v in status.items()} == {
        "a": "ok",
        "b": "ok",
        "c": "ok",
        "d": "bad_timezone",
        "e": "no_source",
    }
    assert status["a"].meeting_count == 1 and status["a"].rejected_count == 0
    assert status["d"].meeting_count is None and status["e"].meeting_count == 0
    site_dir = os.path.join(out, "site")
    assert sorted(os.listdir(site_dir)) == sorted(
        f"site-{s}.{ext}" for s in "abc" for ext in ("json", "html")
    )
    doc = json.load(open(os.path.join(site_dir, "site-a.json")))
    assert doc["meetings"][0]["name"] == "Evening Circle"
    page = open(os.path.join(site_dir, "site-a.html")).read()
    assert page.startswith("<html><head><script>const JSON_SCHEDULE={")
    assert open(os.path.join(site_dir, "site-c.html")).read() == "<html>no marker</html>"
    before = open(os.path.join(site_dir, "site-b.json")).read()

    # Site b loses its template: it is not republished and keeps its old files.
    folder2 = three_sites(spark, tmp_path / "in2", with_template_for_b=False)
    later = "2024-01-11T17:00:00Z"
    status2 = {r.site_id: r.status for r in queries.publish_schedules(spark, folder2, later, out_dir=out).collect()}
    assert status2["b"] == "no_template"
    assert open(os.path.join(site_dir, "site-b.json")).read() == before
    assert json.load(open(os.path.join(site_dir, "site-a.json")))["metadata"]["generatedAt"] == "2024-01-11T17:00:00.000Z"
    rejects = spark.read.parquet(os.path.join(out, "runs", "20240111T170000Z", "rejects"))
    assert rejects.count() == 0
    assert not [n for n in os.listdir(site_dir) if n.endswith(".tmp")]


def test_publish_one_site_touches_only_that_site(spark, tmp_path):
    out = str(tmp_path / "out")
    folder = three_sites(spark, tmp_path / "in")
    rows = queries.publish_one_site(spark, folder, site_id="b", as_of=AS_OF, out_dir=out).collect()
    assert [(r.site_id, r.status, r.meeting_count) for r in rows] == [("b", "ok", 1)]
    assert sorted(os.listdir(os.path.join(out, "site"))) == ["site-b.html", "site-b.json"]
    assert queries.publish_one_site(spark, folder, site_id="B", as_of=AS_OF, out_dir=out).count() == 0


def test_gzip_copies_round_trip(spark, tmp_path):
    folder = three_sites(spark, tmp_path / "in")
    target = str(tmp_path / "archive")
    got = {r.site_id: r for r in queries.gzip_json_sink(spark, folder, AS_OF, folder=target).collect()}
    assert sorted(got) == ["a", "b", "c"]
    docs = {r.site_id: r.document for r in queries.schedule_json(spark, folder, AS_OF).collect()}
    for site_id, row in got.items():
        with gzip.open(os.path.join(target, row.file_name), "rt", encoding="utf-8") as f:
            assert json.loads(f.read()) == json.loads(docs[site_id])
        assert row.meeting_count == 1
    named = queries.gzip_json_sink(spark, folder, AS_OF).collect()
    assert sorted(tuple(r) for r in named) == sorted(tuple(r) for r in got.values())
    assert os.path.exists(os.path.join(shared_dir(spark), "schedules", "site-a.json.gz"))
    queries.gzip_json_sink(spark, folder, AS_OF, folder=target).collect()
    assert sorted(n for n in os.listdir(target) if n.endswith(".gz")) == [
        "site-a.json.gz",
        "site-b.json.gz",
        "site-c.json.gz",
    ]


def test_changed_sites_detects_rollover(spark, tmp_path):
    folder = three_sites(spark, tmp_path / "in")
    # The Wednesday 19:30 New York meeting (00:30 UTC Thursday) rolls a week on
    # once 90 minutes have passed; between 02:00 and 03:00 UTC the list changes.
    changed = {r.site_id: r.changed for r in queries.changed_sites(spark, folder, "2024-01-11T03:00:00Z").collect()}
    assert changed == {"a": True, "b": True, "c": True}
    steady = {r.site_id: r.changed for r in queries.changed_sites(spark, folder, "2024-01-11T05:00:00Z").collect()}
    assert steady == {"a": False, "b": False, "c": False}


def test_changed_sites_reads_what_the_previous_run_published(spark, tmp_path):
    from slotwise.plans import publish as plans
    from slotwise.sources import SourceTables

    folder = three_sites(spark, tmp_path / "in")
    out = str(tmp_path / "out")
    for previous, now in (("2024-01-11T02:00:00Z", "2024-01-11T03:00:00Z"), ("2024-01-11T04:00:00Z", "2024-01-11T05:00:00Z")):
        queries.publish_schedules(spark, folder, previous, out_dir=out).collect()
        from_store = sorted(tuple(r) for r in queries.changed_sites(spark, folder, now, out_dir=out).collect())
        rebuilt = sorted(tuple(r) for r in plans.changed_sites(SourceTables(spark, folder), now, previous).collect())
        assert from_store == rebuilt
    # The stored digests count, not what the tables would give for that hour now.
    run_dir = os.path.join(out, "runs", plans.run_stamp("2024-01-11T04:00:00Z"))
    spark.createDataFrame([("a", "another list")], "site_id string, digest string").write.mode("overwrite").parquet(
        f"{run_dir}/documents"
    )
    changed = queries.changed_sites(spark, folder, "2024-01-11T05:00:00Z", out_dir=out).collect()
    assert {r.site_id: r.changed for r in changed} == {"a": True, "b": True, "c": True}


def test_forced_refresh_republishes_changed_or_due_sites(spark, tmp_path):
    from datetime import datetime, timezone

    from slotwise.plans import publish as plans
    from slotwise.sources import SourceTables

    folder = three_sites(spark, tmp_path / "in")
    tables = SourceTables(spark, folder)
    now = "2024-01-11T05:00:00Z"  # nothing rolls over between 04:00 and 05:00 UTC
    recent = spark.createDataFrame(
        [("a", datetime(2024, 1, 11, 4, tzinfo=timezone.utc)), ("b", datetime(2024, 1, 10, 4, tzinfo=timezone.utc))],
        "site_id string, published_at timestamp",
    )
    got = {r.site_id: r for r in plans.forced_refresh(tables, now, last_published=recent).collect()}
    assert sorted(got) == ["a", "b", "c"]
    for r in got.values():
        assert 6 <= r.refresh_hours <= 12
        assert r.publish == (r.changed or r.refresh_due)
    assert not got["a"].changed and not got["a"].refresh_due and not got["a"].publish
    assert got["b"].refresh_due and got["b"].publish  # 25 hours since its last publication
    assert got["c"].published_at is None and got["c"].publish  # never published


def test_zone_names_spark_cannot_use_are_invalid(spark, tmp_path):
    folder = write_tables(
        spark,
        tmp_path / "in",
        sites=[site("f", "sheet-f", timezone_name="Factory"), site("u", "sheet-u", timezone_name="Europe/Berlin")],
        rows=export("sheet-f", 1, BODY) + export("sheet-u", 2, BODY),
        templates=[template("f.template.html"), template("u.template.html")],
    )
    status = {r.site_id: r.status for r in queries.site_status(spark, folder, AS_OF).collect()}
    assert status == {"f": "bad_timezone", "u": "ok"}
