"""Plan shape: no Python evaluation, no single-partition exchange, pushdown."""

import re

import pytest

from slotwise import queries
from tests.tables import export, site, template, write_tables

CORE = ["upcoming_meetings", "quarantine_rows", "schedule_json", "row_counts", "grid_scan", "render_pages"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_on_the_jvm(spark, data_root, name):
    text = plan_text(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "SinglePartition" not in text


def test_clock_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(queries.trim_grid(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(loaded_at), LessThanOrEqual(loaded_at" in text
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("exported_at" not in s or "loaded_at" in s for s in scans)


@pytest.fixture
def large_sites(spark, tmp_path):
    """A folder of tables whose sites count as too many to send to every task."""
    row = ["Monday", "7:00 PM", "Hope", "123", None, "https://example.org/j/1", None, "Notes"]
    folder = write_tables(spark, tmp_path, [site("a", "s1")], export("s1", 1, [row]), [template("a.template.html")])
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield folder
    spark.conf.set(key, before)


def text_shuffles(df, capsys):
    """(text columns, keys) of each shuffle that carries cells, notes or finished records."""
    capsys.readouterr()
    df.explain("formatted")
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*), \d+\)", capsys.readouterr().out)
    assert found
    named = [tuple(re.sub(r"#\d+L?", "", part).split(", ") for part in pair) for pair in found]
    texts = [({"cells", "notes", "meeting_json"} & set(columns), keys) for columns, keys in named]
    return [(sorted(columns), keys) for columns, keys in texts if columns]


def test_pages_shuffle_records_once_and_by_site(spark, large_sites, capsys):
    pages = queries.render_pages(spark, large_sites)
    assert text_shuffles(pages, capsys) == [(["meeting_json"], ["site_id"])]
    assert "Hope" in pages.first().page


def test_refresh_shuffles_hashes_instead_of_records(spark, large_sites, capsys):
    due = queries.forced_refresh(spark, large_sites)
    assert text_shuffles(due, capsys) == []
    assert [(r.site_id, r.changed) for r in due.collect()] == [("a", False)]
