"""Histories over all snapshots, on sheets made up for the tests."""

from datetime import timedelta, timezone

from slotwise import queries
from slotwise.sources.tables import PUBLICATION_LOG_SCHEMA
from tests.tables import T0, export, site, write_tables

A = ["Monday", "7:00 PM", "A", "1"]
B = ["Tuesday", "8:00 PM", "B", "2"]
BAD = ["Monday", "TBD", "C", "3"]


def after(hours):
    return T0 + timedelta(hours=hours)


def utc(value):
    return value and value.astimezone(timezone.utc)


def tables(spark, folder):
    rows = [
        *export("s", 1, [A, B, A, BAD], after(0)),
        *export("s", 2, [B], after(10)),
        *export("s", 3, [A, B], after(20), loaded_at=after(50)),
        *export("s", 4, [BAD], after(30)),
    ]
    return write_tables(spark, folder, [site("x", "s"), site("empty", "none")], rows + rows[:4])


def test_listing_history_has_a_row_per_unbroken_run(spark, tmp_path):
    got = queries.listing_history(spark, tables(spark, tmp_path)).collect()
    runs = {(r.name, r.first_export_id, utc(r.listed_from), utc(r.listed_to)) for r in got}
    assert len(got) == 3
    assert runs == {("A", 1, after(0), after(10)), ("A", 3, after(20), after(30)), ("B", 1, after(0), after(30))}
    early = queries.listing_history(spark, str(tmp_path), as_of=after(40)).collect()
    assert {(r.name, r.first_export_id, utc(r.listed_to)) for r in early} == {("A", 1, after(10)), ("B", 1, after(30))}


def test_publication_audit_shows_the_snapshot_of_the_time(spark, tmp_path):
    folder = tables(spark, tmp_path)
    hours = [-1, 0, 12, 25, 60, 60]
    log = [("x", after(h)) for h in hours] + [("gone", after(5)), ("empty", after(5))]
    spark.createDataFrame(log, PUBLICATION_LOG_SCHEMA).write.parquet(f"{folder}/publication_log.parquet")
    got = queries.publication_audit(spark, folder).collect()
    found = {(r.site_id, utc(r.published_at)): (r.overdue, r.export_id, r.meeting_count) for r in got}
    assert len(got) == 7
    assert found == {
        ("x", after(-1)): (False, None, None),
        ("x", after(0)): (False, 1, 3),
        ("x", after(12)): (False, 2, 1),
        ("x", after(25)): (True, 2, 1),
        ("x", after(60)): (True, 4, 0),
        ("gone", after(5)): (False, None, None),
        ("empty", after(5)): (False, None, None),
    }
    assert {utc(r.previous_published) for r in got if r.site_id == "x"} == {None, *map(after, [-1, 0, 12, 25])}
