"""Builds tiny input folders (sites, sheet_rows, templates, event_feeds).

All names, ids, addresses and links here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from slotwise.sources import EVENT_FEEDS_SCHEMA, SHEET_ROWS_SCHEMA, SITES_SCHEMA, TEMPLATES_SCHEMA

HEADER = [["Schedule title"], ["Day", "Time", "Name"], ["Use 12-hour times"]]
FOOTER = [["Last updated by the volunteers"], ["Footer note"]]
T0 = datetime(2023, 12, 1, 12, 0, tzinfo=timezone.utc)
MARKED = "<html><head><script>/* INJECT_SCHEDULE_JSON */</script></head><body></body></html>"


def site(site_id, sheet_id, timezone_name=None, template_key=None, output_name=None):
    return (
        site_id,
        f"Site {site_id}",
        sheet_id,
        timezone_name,
        template_key or f"{site_id}.template.html",
        output_name or site_id,
        datetime(2023, 1, 1, tzinfo=timezone.utc),
    )


def export(sheet_id, export_id, body, exported_at=T0, loaded_at=None, header=True, footer=True):
    """Rows of one snapshot: header rows, ``body`` rows, footer rows."""
    cells = (HEADER if header else []) + list(body) + (FOOTER if footer else [])
    loaded = loaded_at or exported_at
    return [(sheet_id, export_id, i, c, exported_at, loaded) for i, c in enumerate(cells)]


def template(key, html=MARKED):
    return (key, html, datetime(2023, 6, 1, tzinfo=timezone.utc))


def write_tables(spark, folder, sites, rows, templates=(), feeds=()):
    spark.createDataFrame(list(sites), SITES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/sites.parquet")
    spark.createDataFrame(list(rows), SHEET_ROWS_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/sheet_rows.parquet"
    )
    spark.createDataFrame(list(templates), TEMPLATES_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/templates.parquet"
    )
    spark.createDataFrame(list(feeds), EVENT_FEEDS_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/event_feeds.parquet"
    )
    return str(folder)
