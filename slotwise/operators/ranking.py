"""Ranking rows inside very large groups without sending a group to one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY k)`` moves every row of
group ``g`` into one task. One sheet or one site may hold a third of all rows,
so positions are computed from counts instead. The sort order of a group is
split into

* segments - values of a leading sort key with few distinct values per group
  (for example a meeting's start minute), and
* blocks - ranges of a dense integer tie-breaker inside a segment (for example
  ``row_idx div 4096``), each holding a bounded number of rows.

Rows are counted per (group, segment, block) with a map-side combined
aggregate. Running sums over those small count tables give each segment's
offset within its group and each block's offset within its segment; neither
window sees more than (segments per group) or (rows of a segment / block size)
entries. ``row_number()`` inside each block plus the two offsets is the rank.
The data rows are shuffled once, by (group, segment, block), and the offsets
join them on the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one segment ranked together in one task (bounds a block's size).
BLOCK_ROWS = 4096


def _exclusive_running_sum(col: str, partition: Sequence[str], order: Sequence[str]) -> Column:
    frame = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(col).over(frame), F.lit(0))


def blocked_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_within: Sequence[Column],
    rank_col: str = "rank",
    total_col: str | None = None,
    segment_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank_col`` of each row within ``group_cols``.

    Rows are ordered by ``segment_cols``, then ``block_cols``, then
    ``order_within``. Segment and block columns must already exist, be
    non-null, and agree with the intended order. ``total_col`` optionally
    receives the group size.
    """
    segment_keys = [*group_cols, *segment_cols]
    keys = [*segment_keys, *block_cols]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_block_rows"))
    in_segment = sizes.select(
        *keys, _exclusive_running_sum("_block_rows", segment_keys, block_cols).alias("_in_segment")
    )
    offsets = in_segment
    if segment_cols or total_col:
        segments = sizes.groupBy(*segment_keys).agg(F.sum("_block_rows").alias("_segment_rows"))
        bases = segments.select(
            *segment_keys,
            (
                _exclusive_running_sum("_segment_rows", group_cols, segment_cols)
                if segment_cols
                else F.lit(0).cast("bigint")
            ).alias("_segment_base"),
            *(
                [F.sum("_segment_rows").over(Window.partitionBy(*group_cols)).alias(total_col)]
                if total_col
                else []
            ),
        )
        offsets = in_segment.join(bases, on=list(segment_keys)).withColumn(
            "_in_segment", F.col("_in_segment") + F.col("_segment_base")
        ).drop("_segment_base")
    local = df.withColumn(
        "_in_block", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_within))
    )
    return (
        local.join(offsets, on=list(keys), how="inner")
        .withColumn(rank_col, (F.col("_in_segment") + F.col("_in_block")).cast("int"))
        .drop("_in_segment", "_in_block")
    )
