"""Blocked ranking equals a plain sort, including ties, nulls and hot groups."""

import random

from pyspark.sql import functions as F

from slotwise.operators import grid
from slotwise.operators.ranking import blocked_rank
from slotwise.sources import SHEET_ROWS_SCHEMA
from tests.tables import export
from slotwise.operators.schedule import instant_sort_key


def test_blocked_rank_matches_sort(spark):
    rng = random.Random(7)
    data = []
    for g, size in (("hot", 500), ("a", 17), ("b", 1)):
        idx = rng.sample(range(10_000), size)
        for i in idx:
            when = rng.choice([None, 5, 5, 7, 9, 11])
            data.append((g, i, when))
    df = spark.createDataFrame(data, "g string, row_idx int, t long")
    keyed = df.withColumns(
        {
            "_when": F.coalesce(F.col("t"), F.lit(2**63 - 1)),
            "_blk": F.floor(F.col("row_idx") / F.lit(7)),
        }
    )
    ranked = blocked_rank(
        keyed, ["g"], ["_blk"], [F.col("row_idx")], rank_col="pos", total_col="n", segment_cols=["_when"]
    )
    got = {(r.g, r.row_idx): (r.pos, r.n) for r in ranked.collect()}
    for g in ("hot", "a", "b"):
        rows = sorted(
            (d for d in data if d[0] == g), key=lambda d: (d[2] is None, d[2] if d[2] is not None else 0, d[1])
        )
        for position, d in enumerate(rows, start=1):
            assert got[(g, d[1])] == (position, len(rows))


def test_instant_sort_key_puts_nulls_last(spark):
    df = spark.createDataFrame([(1, None), (2, "2025-01-01 00:00:00")], "i int, s string").withColumn(
        "ts", F.col("s").cast("timestamp")
    )
    keys = {r.i: r.k for r in df.select("i", instant_sort_key("ts").alias("k")).collect()}
    assert keys[1] > keys[2]


def test_blocked_rank_without_segments(spark):
    data = [("e1", i) for i in (5, 1, 9, 2, 7, 100, 3)] + [("e2", 4)]
    df = spark.createDataFrame(data, "g string, row_idx int").withColumn("_blk", F.floor(F.col("row_idx") / 3))
    ranked = blocked_rank(df, ["g"], ["_blk"], [F.col("row_idx")], rank_col="pos", total_col="n")
    got = sorted((r.g, r.row_idx, r.pos, r.n) for r in ranked.collect())
    assert got == [
        ("e1", 1, 1, 7), ("e1", 2, 2, 7), ("e1", 3, 3, 7), ("e1", 5, 4, 7),
        ("e1", 7, 5, 7), ("e1", 9, 6, 7), ("e1", 100, 7, 7), ("e2", 4, 1, 1),
    ]


def test_sheet_rows_are_shuffled_once(spark, tmp_path):
    spark.createDataFrame(export("s", 1, [["Monday"]]), SHEET_ROWS_SCHEMA).write.parquet(str(tmp_path / "rows"))
    ranked = grid.ranked_rows(spark.read.schema(SHEET_ROWS_SCHEMA).parquet(str(tmp_path / "rows")))
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan and plan.count("partial_collect_set") == 1
