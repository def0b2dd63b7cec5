"""Laws that hold on any input: row accounting, time window, partitioning."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from slotwise import queries
from slotwise.functions import clock

AS_OF = "2025-01-08T17:00:00Z"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_row_accounting(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    for r in queries.row_counts(spark, source).collect():
        parts = r.kept + r.missing_time + r.time_no_digit + r.no_connection + r.bad_weekday + r.bad_time
        assert r.trimmed_rows == parts
        if r.raw_rows + 2 >= 5:
            assert r.raw_rows == r.trimmed_rows + 3
        assert r.null_instant <= r.kept
    status = {r.site_id: r for r in queries.site_status(spark, source).collect()}
    counts = {r.site_id: r for r in queries.row_counts(spark, source).collect()}
    for site_id, r in counts.items():
        assert status[site_id].meeting_count == r.kept
        assert status[site_id].rejected_count == r.trimmed_rows - r.kept
    summary = queries.reject_summary(spark, source).agg(F.sum("rows")).first()[0]
    assert summary == queries.quarantine_rows(spark, source).count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_next_starts_fall_in_the_coming_week(spark, data_root, folder):
    # No zone changes its clock in the week of this clock.
    at = clock.parse_instant(AS_OF)
    starts = queries.next_occurrence(spark, f"{data_root}/{folder}", AS_OF).filter(
        F.col("next_occurrence").isNotNull()
    )
    low = F.lit(at - timedelta(minutes=90)).cast("timestamp")
    high = F.lit(at + timedelta(days=7)).cast("timestamp")
    outside = starts.filter((F.col("next_occurrence") < low) | (F.col("next_occurrence") >= high)).count()
    assert starts.count() > 0 and outside == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    source = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            up = queries.upcoming_meetings(spark, source).collect()
            docs = queries.schedule_json(spark, source).collect()
            results.append((sorted(tuple(r) for r in up), sorted(tuple(r) for r in docs)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_positions_run_without_gaps(spark, data_root):
    up = queries.upcoming_meetings(spark, f"{data_root}/odd")
    per_site = up.groupBy("site_id").agg(
        F.count("*").alias("n"), F.min("position").alias("lo"), F.max("position").alias("hi"),
        F.count_distinct("position").alias("d"),
    )
    assert per_site.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0
