"""The snapshot store gives each sheet's newest snapshot, however rows arrive."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrameWriter

from slotwise.operators import grid
from slotwise.plans import grid_store
from slotwise.sources import SHEET_ROWS_SCHEMA
from tests.tables import export

T = datetime(2024, 3, 1, tzinfo=timezone.utc)


def snapshots():
    old = export("s1", 10, [["Monday", "7:00 PM", "Old"]], exported_at=T, loaded_at=T + timedelta(days=5))
    new = export("s1", 11, [["Monday", "8:00 PM", "New"]] * 2, exported_at=T + timedelta(days=1),
                 loaded_at=T + timedelta(days=2))
    other = export("s2", 20, [["Tuesday", "9:00 AM", "Other"]], exported_at=T, loaded_at=T)
    return old, new, other


def table(spark, path):
    return sorted(tuple(r) for r in grid_store.current_grid_table(spark, path).collect())


def test_merge_order_and_repeats_do_not_matter(spark, tmp_path):
    old, new, other = snapshots()
    repeated = new[:3]  # delivered twice

    def merge_all(path, batches):
        for b in batches:
            grid_store.merge_exports(spark.createDataFrame(b, SHEET_ROWS_SCHEMA), path)
        return table(spark, path)

    a = merge_all(str(tmp_path / "a"), [old, new, other])
    b = merge_all(str(tmp_path / "b"), [new + repeated, other, old])
    c = merge_all(str(tmp_path / "c"), [other + old + new])
    again = merge_all(str(tmp_path / "c"), [other + old + new])
    assert a == b == c == again
    assert {r[1] for r in a} == {11, 20}  # the late, older snapshot 10 never wins
    assert all(r[3] == 7 for r in a if r[1] == 11)  # 3 header + 2 body + 2 footer rows


def test_store_matches_batch_current_grid(spark, tmp_path):
    old, new, other = snapshots()
    rows = spark.createDataFrame(old + new + other, SHEET_ROWS_SCHEMA)
    path = str(tmp_path / "store")
    grid_store.merge_exports(rows, path)
    want = sorted(
        (r.sheet_id, r.export_id, r.row_idx, r.row_count)
        for r in grid.current_grid(rows, None).collect()
    )
    got = sorted((r[0], r[1], r[2], r[3]) for r in table(spark, path))
    assert got == want


def test_store_answers_for_a_clock_before_its_last_load(spark, tmp_path):
    old, new, other = snapshots()
    rows = spark.createDataFrame(old + new + other, SHEET_ROWS_SCHEMA)
    path = str(tmp_path / "store")
    newest = export("s1", 12, [["Monday", "9:00 PM", "Newest"]], exported_at=T + timedelta(days=8),
                    loaded_at=T + timedelta(days=9))
    rows = rows.unionByName(spark.createDataFrame(newest, SHEET_ROWS_SCHEMA))
    grid_store.merge_exports(rows, path)
    for day, exports in ((0, {20}), (3, {11, 20}), (6, {11, 20}), (9, {12, 20})):
        found = grid_store.current_grid_table(spark, path, T + timedelta(days=day)).collect()
        assert {r.export_id for r in found} == exports


def test_a_merge_that_stops_loses_nothing(spark, tmp_path, monkeypatch):
    old, new, other = snapshots()
    path = str(tmp_path / "store")
    grid_store.merge_exports(spark.createDataFrame(old + other, SHEET_ROWS_SCHEMA), path)
    before = table(spark, path)
    write = DataFrameWriter.parquet
    for part in ("snapshots", "commits"):

        def stop(self, target, *args, part=part, **kwargs):
            if f"/{part}" in target:
                raise InterruptedError(part)
            return write(self, target, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(InterruptedError):
            grid_store.merge_exports(spark.createDataFrame(new, SHEET_ROWS_SCHEMA), path)
        monkeypatch.undo()
        assert table(spark, path) == before
    grid_store.merge_exports(spark.createDataFrame(new, SHEET_ROWS_SCHEMA), path)
    assert {r[1] for r in table(spark, path)} == {11, 20}


def test_a_repeated_delivery_adds_no_batch(spark, tmp_path):
    _, new, other = snapshots()
    path = str(tmp_path / "store")
    for rows in (new[:2], new + other, new, other[1:]):
        grid_store.merge_exports(spark.createDataFrame(rows, SHEET_ROWS_SCHEMA), path)
    assert len([x for x in os.listdir(f"{path}/snapshots") if x.startswith("batch=")]) == 2
    assert len(table(spark, path)) == len(new) + len(other)


def test_merged_batches_hold_the_same_and_a_stopped_merge_keeps_the_old_ones(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    monkeypatch.setattr(grid_store, "merge_batches", lambda *_: None)
    for day in range(5):
        at = T + timedelta(days=day)
        rows = export("s1", day, [["Monday", "7:00 PM", f"Day {day}"]], exported_at=at)
        grid_store.merge_exports(spark.createDataFrame(rows, SHEET_ROWS_SCHEMA), path)
    monkeypatch.undo()
    clocks = [T + timedelta(days=day) for day in range(5)]

    def answers():
        return [sorted(map(tuple, grid_store.current_grid_table(spark, path, at).collect())) for at in clocks]

    before = answers()
    write = DataFrameWriter.parquet
    for part in ("snapshots/", "commits/", "versions"):

        def stop(self, target, *args, part=part, **kwargs):
            if f"/{part}" in target:
                raise InterruptedError(part)
            return write(self, target, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(InterruptedError):
            grid_store.merge_batches(spark, path, most=2)
        monkeypatch.undo()
        assert answers() == before
    grid_store.merge_batches(spark, path, most=2)
    assert [size for _, size in grid_store._batches(spark, path)[2]] == [1]
    assert answers() == before
    late = export("s1", 9, [["Friday", "7:00 PM", "Late"]], exported_at=T - timedelta(days=1), loaded_at=clocks[-1])
    grid_store.merge_exports(spark.createDataFrame(late, SHEET_ROWS_SCHEMA), path)
    assert answers() == before
    assert len(grid_store._batches(spark, path)[2]) == 2


def test_late_snapshots_are_reported(spark):
    old, new, other = snapshots()
    rows = spark.createDataFrame(old + new + other, SHEET_ROWS_SCHEMA)
    late = grid.late_snapshots(rows).collect()
    assert [(r.export_id, r.newer_export_id, r.lag_seconds) for r in late] == [(10, 11, 3 * 86400)]


def test_ranking_collapses_many_copies_of_one_row(spark):
    # One header row delivered 500 times, spread over 10 input partitions.
    rows = export("s9", 90, [["Monday", "7:00 PM", f"Row {i}"] for i in range(6)])
    copies = [rows[0]] * 500 + rows[1:] * 3
    df = spark.createDataFrame(copies, SHEET_ROWS_SCHEMA).repartition(10)
    ranked = sorted((r.row_idx, r.rank, r.row_count) for r in grid.ranked_rows(df).collect())
    n = len(rows)
    assert ranked == [(i, i, n) for i in range(n)]
