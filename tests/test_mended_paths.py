"""Folder names as Spark writes them, changed inputs, and tables that jobs promise."""

import os
import shutil

import pytest

from slotwise import queries
from tests.tables import export, site, write_tables

AS_OF = "2025-01-08T17:00:00Z"


@pytest.fixture
def source(tmp_path, data_root):
    folder = tmp_path / "in"
    shutil.copytree(os.path.join(data_root, "sf0.001"), folder)
    folder.chmod(0o755)
    for table in folder.iterdir():
        table.chmod(0o644 if table.is_file() else 0o755)
    return folder


def test_replaced_input_is_read_afresh_and_rejects_are_written(spark, source, tmp_path):
    judged = queries.quarantine_rows(spark, str(source), AS_OF, out_dir=str(tmp_path / "out"))
    assert judged.count() > 0
    rejects = spark.read.parquet(str(tmp_path / "out/rejects"))
    assert rejects.count() == judged.where("reject_reason IS NOT NULL").count() > 0
    table = source / "sheet_rows.parquet"
    spark.read.parquet(str(table)).where("sheet_id < 'zzzz'").limit(0).write.parquet(str(tmp_path / "none"))
    table.unlink()
    shutil.copytree(tmp_path / "none", table)
    assert queries.quarantine_rows(spark, str(source), AS_OF).count() == 0


def test_stream_reads_a_folder_of_part_files(spark, source, tmp_path):
    want = queries.publish_schedules(spark, str(source), AS_OF, out_dir=f"file:{tmp_path}/published")
    want = sorted(map(str, want.select("site_id", "status").collect()))
    table = source / "sheet_rows.parquet"
    spark.read.parquet(str(table)).repartition(3).write.parquet(str(tmp_path / "parts"))
    table.unlink()
    shutil.copytree(tmp_path / "parts", table)
    got = queries.refresh_schedules_stream(spark, str(source), AS_OF)
    assert sorted(map(str, got.select("site_id", "status").collect())) == want


def test_zone_is_shown_as_the_site_writes_it(spark, tmp_path):
    body = [["Monday", "7:00 PM", "Evening", "1"]]
    zones = {"a": "ROC", "b": "Asia/Taipei", "c": "Nowhere/City", "d": None}
    folder = write_tables(spark, tmp_path, [site(k, "s", zone) for k, zone in zones.items()], export("s", 1, body))
    got = {r.site_id: (r.zone, r.zone_valid) for r in queries.attach_site(spark, folder, AS_OF).collect()}
    assert got == {
        "a": ("ROC", True), "b": ("Asia/Taipei", True), "c": ("Nowhere/City", False), "d": ("America/New_York", True)
    }
    starts = {r.site_id: r.next_occurrence for r in queries.next_occurrence(spark, folder, AS_OF).collect()}
    assert starts["a"] == starts["b"] != starts["d"]
