"""The refresh stream ends where the batch publisher is, however rows arrive."""

import os
import shutil
from datetime import datetime, timedelta, timezone

from slotwise import queries
from slotwise.sources import SHEET_ROWS_SCHEMA
from slotwise.streaming import refresh
from tests.tables import export, site, template, write_tables

AS_OF = datetime(2024, 1, 10, 17, 0, tzinfo=timezone.utc)
T = datetime(2023, 12, 1, tzinfo=timezone.utc)


def exports():
    body_old = [["Monday", "7:00 PM", "Old listing", "1"]]
    body_new = [["Tuesday", "8:00 PM", "New listing", "1"], ["Friday", "TBD", "Unknown", "1"]]
    old = export("sheet-a", 1, body_old, exported_at=T, loaded_at=T + timedelta(days=3))
    new = export("sheet-a", 2, body_new, exported_at=T + timedelta(days=1), loaded_at=T + timedelta(days=2))
    b = export("sheet-b", 3, body_new, exported_at=T, loaded_at=T)
    return [new + b, old, new[:4]]  # newer first, older later, then a repeated delivery


def test_stream_matches_batch_after_restart(spark, tmp_path):
    tables_dir = write_tables(
        spark,
        tmp_path / "tables",
        sites=[site("a", "sheet-a"), site("b", "sheet-b"), site("c", "sheet-c")],
        rows=[r for batch in exports() for r in batch],
        templates=[template("a.template.html"), template("b.template.html"), template("c.template.html")],
    )
    landing = tmp_path / "landing"
    os.makedirs(landing)
    state, out = str(tmp_path / "state"), str(tmp_path / "out")

    def deliver(i, batch):
        staging = str(tmp_path / f"staging{i}")
        spark.createDataFrame(batch, SHEET_ROWS_SCHEMA).coalesce(1).write.parquet(staging)
        part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
        shutil.copy(os.path.join(staging, part), landing / f"export-{i}.parquet")

    def run_once():
        q = refresh.start_refresh(
            spark, str(landing), tables_dir, out, state, clock=lambda: AS_OF, available_now=True
        )
        q.awaitTermination()

    batches = exports()
    deliver(0, batches[0])
    run_once()
    first = {r.site_id: r.meeting_count for r in refresh.last_status(spark, out, AS_OF).collect()}
    # Restart with more files: the late, older snapshot and a repeat arrive.
    deliver(1, batches[1])
    deliver(2, batches[2])
    run_once()
    final = sorted(tuple(r) for r in refresh.last_status(spark, out, AS_OF).collect())
    batch = sorted(tuple(r) for r in queries.site_status(spark, tables_dir, AS_OF).collect())
    assert final == batch
    assert first["a"] == 1 and dict((r[0], r[2]) for r in final)["a"] == 1
    assert dict((r[0], r[1]) for r in final)["c"] == "no_source"


def test_stream_matches_batch_at_a_clock_inside_the_load_history(spark, tmp_path):
    tables_dir = write_tables(
        spark,
        tmp_path / "tables",
        sites=[site("a", "sheet-a"), site("b", "sheet-b")],
        rows=[r for batch in exports() for r in batch]
        + export("sheet-a", 9, [["Sunday", "7:00 PM", "Later", "1"]] * 3, exported_at=AS_OF, loaded_at=AS_OF + timedelta(days=2)),
        templates=[template("a.template.html"), template("b.template.html")],
    )
    for as_of in (AS_OF, AS_OF + timedelta(days=3), T + timedelta(days=1)):
        stream = sorted(tuple(r) for r in queries.refresh_schedules_stream(spark, tables_dir, as_of).collect())
        assert stream == sorted(tuple(r) for r in queries.site_status(spark, tables_dir, as_of).collect())


def test_trigger_without_new_exports_still_republishes(spark, tmp_path):
    import json

    tables_dir = write_tables(
        spark,
        tmp_path / "tables",
        sites=[site("a", "sheet-a")],
        rows=exports()[0],
        templates=[template("a.template.html")],
    )
    landing = tmp_path / "landing"
    os.makedirs(landing)
    staging = str(tmp_path / "staging")
    spark.createDataFrame(exports()[0], SHEET_ROWS_SCHEMA).coalesce(1).write.parquet(staging)
    part = [n for n in os.listdir(staging) if n.endswith(".parquet")][0]
    shutil.copy(os.path.join(staging, part), landing / "export-0.parquet")
    state, out = str(tmp_path / "state"), str(tmp_path / "out")
    later = AS_OF + timedelta(days=1)
    for at in (AS_OF, later):
        q = refresh.start_refresh(spark, str(landing), tables_dir, out, state, clock=lambda at=at: at, available_now=True)
        q.awaitTermination()
    assert [r.status for r in refresh.last_status(spark, out, later).collect()] == ["ok"]
    with open(os.path.join(out, "site", "a.json"), encoding="utf-8") as f:
        doc = json.load(f)
    assert doc["metadata"]["generatedAt"] == "2024-01-11T17:00:00.000Z"
    assert len(doc["meetings"]) == 1
