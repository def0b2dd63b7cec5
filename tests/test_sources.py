"""Round trips for inputs kept as files."""

import json
import os
from datetime import datetime, timezone

from slotwise.sources import read_grid_exports, read_template_files, read_templates


def test_template_files_read_whole(spark, data_root, tmp_path):
    templates = read_templates(spark, f"{data_root}/sf0.001/templates.parquet").collect()
    folder = tmp_path / "templates"
    os.makedirs(folder)
    for t in templates:
        with open(folder / t.template_key, "w", encoding="utf-8", newline="") as f:
            f.write(t.html)
    got = {r.template_key: r.html for r in read_template_files(spark, str(folder)).collect()}
    assert got == {t.template_key: t.html for t in templates}


def test_grid_exports_flatten_with_positions(spark, tmp_path):
    # Made-up grid exports: one export per line, rows of display strings.
    lines = [
        {
            "sheet_id": "sheet-1",
            "export_id": 7,
            "exported_at": "2024-02-01T10:00:00Z",
            "values": [["Title"], [], ["Monday", "7:30 PM", None, ""], ["x"]],
        },
        {
            "sheet_id": "sheet-2",
            "export_id": 8,
            "exported_at": "2024-02-02T10:00:00Z",
            "loaded_at": "2024-02-02T11:00:00Z",
            "values": [],
        },
    ]
    path = tmp_path / "exports.jsonl"
    path.write_text("\n".join(json.dumps(x) for x in lines) + "\n", encoding="utf-8")
    rows = read_grid_exports(spark, str(path)).orderBy("export_id", "row_idx").collect()
    assert [(r.sheet_id, r.export_id, r.row_idx, r.cells) for r in rows] == [
        ("sheet-1", 7, 0, ["Title"]),
        ("sheet-1", 7, 1, []),
        ("sheet-1", 7, 2, ["Monday", "7:30 PM", None, ""]),
        ("sheet-1", 7, 3, ["x"]),
    ]
    assert rows[0].exported_at.replace(tzinfo=timezone.utc) == datetime(2024, 2, 1, 10, tzinfo=timezone.utc)
    assert rows[0].loaded_at is not None
