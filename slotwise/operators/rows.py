"""Sheet rows as meetings: named cells, sites, validation and next start.

``assess_rows`` is the core of every schedule job. It pairs the trimmed rows
of each current snapshot with every valid-zone site that lists the sheet and
adds, per row, the first failing check (``reject_reason``) or - for kept rows -
the weekday, clock and next UTC start. Each row carries the sites that list its
sheet and is parsed before it is repeated for them, so a sheet listed by two sites
is parsed once.
"""

from __future__ import annotations

import zoneinfo
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock, text
from slotwise.operators.grid import FOOTER_ROWS, HEADER_ROWS, trim_grid

# Names of the first eight cells, left to right; later cells are ignored.
CELL_NAMES = (
    "day_text",
    "time_text",
    "name",
    "meeting_id",
    "password",
    "join_url",
    "contact_info",
    "notes",
)

# Checks in the order a row fails them; a row takes the first that applies.
REJECT_REASONS = ("missing_time", "time_no_digit", "no_connection", "bad_weekday", "bad_time")


# Names in Python's copy of the zone database that Spark's time-zone functions
# (Java's zone rules) do not accept; a site naming one is treated as invalid
# rather than failing the job.
UNSUPPORTED_ZONES = ("Factory", "localtime")


@lru_cache(maxsize=1)
def iana_zones() -> tuple[str, ...]:
    """Zone ids of the IANA time zone database (a few hundred, exact case)."""
    return tuple(sorted(set(zoneinfo.available_timezones()) - set(UNSUPPORTED_ZONES)))


@lru_cache(maxsize=1)
def _zone_list_sql() -> str:
    # Zone ids hold only letters, digits, '/', '_', '+' and '-', so quoting is safe.
    return ", ".join(f"'{z}'" for z in iana_zones())


def is_iana_zone(zone_sql: str) -> Column:
    """True when the SQL expression ``zone_sql`` names an IANA zone (exact case).

    Written as one IN list, which the optimizer turns into a hash-set lookup.
    """
    return F.expr(f"coalesce({zone_sql} IN ({_zone_list_sql()}), false)")


def name_columns(trimmed: DataFrame, *keys: str) -> DataFrame:
    """The first eight cells as nullable text columns (empty text is null).

    ``keys`` are the columns kept beside them, ``sheet_id`` and ``row_idx`` by default.
    """
    return trimmed.select(
        *(keys or ("sheet_id", "row_idx")),
        *[text.cell(F.col("cells"), i).alias(name) for i, name in enumerate(CELL_NAMES)],
    )


def site_zones(sites: DataFrame, as_of: str | datetime) -> DataFrame:
    """Sites with ``zone`` (timezone, default America/New_York), ``zone_valid``
    and, for valid zones, ``clock_zone``, the name by which Spark converts times, and
    ``week_start``, the local Monday of as_of's week."""
    zone = clock.zone_or_default(F.col("timezone"))
    valid = is_iana_zone(f"coalesce(timezone, '{clock.DEFAULT_ZONE}')")
    # ROC is a link that Java does not know.
    safe_zone = F.when(valid, F.when(zone == "ROC", "Asia/Taipei").otherwise(zone))
    return sites.select(
        "*",
        zone.alias("zone"),
        valid.alias("zone_valid"),
        safe_zone.alias("clock_zone"),
        clock.local_week_start(clock.instant_lit(as_of), safe_zone).alias("week_start"),
    )


def attach_site(trimmed: DataFrame, sites: DataFrame, as_of: str | datetime) -> DataFrame:
    """Pair every trimmed row with every site listing its sheet (exact sheet_id)."""
    zones = site_zones(sites, as_of).select("site_id", "sheet_id", "zone", "zone_valid")
    return trimmed.join(zones, "sheet_id").select(
        "site_id", "sheet_id", "row_idx", "zone", "zone_valid"
    )


def parse_rows(named: DataFrame) -> DataFrame:
    """Add weekday, clock fields and ``reject_reason`` to named rows."""
    parsed = named.withColumns(
        {
            "weekday": text.weekday_number(F.col("day_text")),
            "_clock": text.parse_clock(F.col("time_text")),
        }
    )
    reason = (
        F.when(F.col("time_text").isNull(), F.lit("missing_time"))
        .when(~text.has_ascii_digit(F.col("time_text")), F.lit("time_no_digit"))
        .when(
            F.col("meeting_id").isNull() & F.col("password").isNull() & F.col("join_url").isNull(),
            F.lit("no_connection"),
        )
        .when(F.col("weekday").isNull(), F.lit("bad_weekday"))
        .when(~F.col("_clock.matched"), F.lit("bad_time"))
    )
    return parsed.select(
        "*",
        reason.alias("reject_reason"),
        F.col("_clock.hour").alias("hour"),
        F.col("_clock.minute").alias("minute"),
        F.col("_clock.in_range").alias("in_range"),
    ).drop("_clock")


def assess_rows(
    sheet_rows: DataFrame,
    sites: DataFrame,
    as_of: str | datetime,
    wall_clock: bool = False,
    skip_head: int = HEADER_ROWS,
    skip_tail: int = FOOTER_ROWS,
    current: DataFrame | None = None,
) -> DataFrame:
    """Every trimmed current row of every valid-zone site, judged.

    Kept rows (``reject_reason`` null) carry ``candidate`` (the slot in the
    current local week) and ``next_occurrence`` (rolled a week on when it began
    over 90 minutes before as_of; by 168 elapsed hours, or by one local calendar
    week when ``wall_clock``).
    """
    as_of_dt = clock.parse_instant(as_of)
    listed = site_zones(sites, as_of_dt).filter("zone_valid").groupBy("sheet_id").agg(
        F.collect_list(F.struct("site_id", "clock_zone", "week_start")).alias("_sites")
    )
    trimmed = trim_grid(sheet_rows, as_of_dt, skip_head, skip_tail, current, listed)
    parsed = parse_rows(name_columns(trimmed, "sheet_id", "row_idx", "_sites"))
    paired = parsed.select("*", F.inline("_sites")).drop("_sites")
    kept = F.col("reject_reason").isNull()
    candidate = F.when(
        kept & F.col("in_range"),
        clock.slot_instant(
            F.col("week_start"), F.col("weekday"), F.col("hour"), F.col("minute"), F.col("clock_zone")
        ),
    )
    paired = paired.withColumn("candidate", candidate)
    roll = (
        clock.roll_wall_clock(F.col("candidate"), F.col("clock_zone"), as_of_dt)
        if wall_clock
        else clock.roll_elapsed(F.col("candidate"), as_of_dt)
    )
    return paired.withColumn("next_occurrence", roll)


def kept_rows(assessed: DataFrame) -> DataFrame:
    return assessed.filter(F.col("reject_reason").isNull())
