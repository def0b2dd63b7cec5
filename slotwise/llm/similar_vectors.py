"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors with a cosine of at least ``c`` lie within ``sqrt(2 - 2c)`` of each
other. Vectors are turned onto their principal axes and sorted by label and by the
grid cells, one such distance wide, of the leading axes. The sorted sequence is cut
into short intervals, each with its bounds on every leading axis. Pairs of intervals
are joined from the top of a tree over the sequence: a pair of stretches whose bounds
are further apart than the distance is skipped with all that it holds, others are
split. Only the pairs of intervals that remain exchange vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.components import connected_components
from slotwise.llm.vectors import finite_rows, padded, principal_axes
from slotwise.session import materialize

#: Vectors in one interval of the sorted sequence.
INTERVAL = 512
#: Leading principal axes that are cut into grid cells, and those that have bounds.
GRID_AXES = 4
BOUND_AXES = 16
#: Stretches of one tree level that form a stretch of the level above.
FANOUT = 8


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, rows = finite_rows(batch.column("vector"))
        scale = np.abs(vectors).max(axis=1, initial=0.0)
        rows, vectors, scale = rows[scale > 0], vectors[scale > 0], scale[scale > 0]
        vectors = vectors / scale[:, None]  # squares of very small or large numbers stay finite
        vectors /= np.sqrt((vectors * vectors).sum(axis=1))[:, None]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id").take(pa.array(rows)),
                batch.column("label").take(pa.array(rows)),
                pa.array([x.tobytes() for x in vectors], pa.binary()),
            ],
            ["id", "label", "unit"],
        )


def _grid(axes: np.ndarray, distance: float):
    """Adds each vector's grid cells and its place on the leading axes."""
    dims = len(axes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            places = padded([np.frombuffer(x.as_py()) for x in batch.column("unit")], dims) @ axes
            cells = np.floor(places[:, :GRID_AXES] / distance).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array(cells.tolist(), pa.list_(pa.int32())),
                    pa.array(places[:, :BOUND_AXES].tolist(), pa.list_(pa.float64())),
                ],
                [*batch.schema.names, "cells", "places"],
            )

    return run


def _apart(distance: float) -> str:
    """SQL: the bounds of two stretches leave more than the distance between them."""
    gap = (
        "greatest(0D, element_at(low, k) - element_at(other_high, k),"
        " element_at(other_low, k) - element_at(high, k))"
    )
    squares = f"transform(sequence(1, least(size(low), size(other_low))), k -> {gap} * {gap})"
    return f"aggregate({squares}, 0D, (s, x) -> s + x) > {distance * distance + 1e-9!r}"


def _level(intervals: DataFrame, size: int, axes: int) -> DataFrame:
    """Bounds of the stretches of ``size`` intervals of one label."""
    part = F.floor(F.col("part") / size).alias("part")
    lows = [F.min(F.col("low")[k]) for k in range(axes)]
    highs = [F.max(F.col("high")[k]) for k in range(axes)]
    return intervals.groupBy("label", part).agg(F.array(*lows).alias("low"), F.array(*highs).alias("high"))


def _near_intervals(intervals: DataFrame, axes: int, distance: float) -> DataFrame:
    """Pairs ``(label, part, other)`` of intervals, part <= other, that may hold near vectors."""
    last = intervals.agg(F.max("part")).first()[0] or 0
    size = 1
    while size <= last:
        size *= FANOUT
    pairs = intervals.select("label").distinct().select(
        "label", F.lit(0).cast("bigint").alias("part"), F.lit(0).cast("bigint").alias("other")
    )
    while size > 1:
        size //= FANOUT
        level = materialize(_level(intervals, size, axes)) if size > 1 else intervals
        inner = F.sequence(F.lit(0), F.lit(FANOUT - 1))
        pairs = (
            pairs.withColumn("i", F.explode(inner))
            .withColumn("j", F.explode(inner))
            .select("label", (F.col("part") * FANOUT + F.col("i")).alias("part"),
                    (F.col("other") * FANOUT + F.col("j")).alias("other"))
            .where("part <= other")
        )
        others = level.select("label", F.col("part").alias("other"), F.col("low").alias("other_low"),
                              F.col("high").alias("other_high"))
        pairs = materialize(
            pairs.join(level, ["label", "part"]).join(others, ["label", "other"])
            .where(f"NOT ({_apart(distance)})").select("label", "part", "other")
        )
    return pairs


def _compare(cosine: float):
    """Counts links between the vectors of two intervals and keeps links that span them."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples():
                ids = np.asarray(row.ids, dtype=np.int64)
                a = padded([np.frombuffer(x) for x in row.units])
                weights = np.asarray(row.copies, dtype=np.int64)
                same = row.part == row.other
                other_ids = np.asarray(row.other_ids, dtype=np.int64)
                other_weights = np.asarray(row.other_copies, dtype=np.int64)
                b = padded([np.frombuffer(x) for x in row.other_units])
                width = min(a.shape[1], b.shape[1])
                near = a[:, :width] @ b[:, :width].T >= cosine
                if same:
                    np.fill_diagonal(near, False)
                if not near.any():
                    continue
                counts = near @ other_weights
                # The smallest id that links reach inside this pair names each side's vectors.
                best, other_best = ids.copy(), other_ids.copy()
                top = np.iinfo(np.int64).max
                while True:
                    new = np.minimum(best, np.where(near, other_best, top).min(axis=1))
                    new_other = np.minimum(other_best, np.where(near, new[:, None], top).min(axis=0))
                    if same:
                        new = new_other = np.minimum(new, new_other)
                    if (new == best).all() and (new_other == other_best).all():
                        break
                    best, other_best = new, new_other
                linked = near.any(axis=1)
                out.append(pd.DataFrame({"id": ids, "near": best, "n": counts})[linked])
                if not same:
                    linked = near.any(axis=0)
                    counts = weights @ near
                    out.append(pd.DataFrame({"id": other_ids, "near": other_best, "n": counts})[linked])
            if out:
                yield pd.concat(out)

    return run


def similar_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine`` (over 0, up to 1).

    Returns one row ``(id_column, n_links, component_id, kept)`` per input row: how many
    other rows it links with, the smallest id reachable over links, and whether the row
    is that one. Cosines are taken in double precision. Null and zero vectors, vectors
    with null or non-finite components and rows without a label or an id link with
    nothing. A shorter vector counts as padded with zeros. Equal vectors are compared
    once for all their rows. Ids are integers and expected to be unique.
    """
    source = vectors.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.col(label_column).cast("string").alias("label"),
    )
    rows = source.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    units = materialize(rows.mapInArrow(_unit_rows, "id bigint, label string, unit binary"))
    distinct = materialize(
        units.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    axes = principal_axes(distinct.select("unit"), "unit")
    distance = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    kept_axes = min(BOUND_AXES, len(axes))
    placed = materialize(distinct.mapInArrow(
        _grid(axes, max(distance, 1e-3)),
        "label string, unit binary, id bigint, copies bigint, cells array<int>, places array<double>",
    ))

    # Cut the order (label, cells) into intervals: number the rows inside each range partition.
    ordered = placed.repartitionByRange("label", "cells", F.xxhash64("id")).sortWithinPartitions("label", "cells")
    numbered = materialize(ordered.withColumn("at", F.monotonically_increasing_id()))
    numbered = numbered.withColumn("piece", F.floor(F.col("at") / INTERVAL))
    bounds = numbered.groupBy("label", "piece").agg(
        F.array(*[F.min(F.col("places")[k]) for k in range(kept_axes)]).alias("low"),
        F.array(*[F.max(F.col("places")[k]) for k in range(kept_axes)]).alias("high"),
    )
    in_order = Window.partitionBy("label").orderBy("piece")
    intervals = bounds.withColumn("part", (F.row_number().over(in_order) - 1).cast("bigint"))
    intervals = materialize(intervals)
    pairs = _near_intervals(intervals.select("label", "part", "low", "high"), kept_axes, distance)

    parts = numbered.join(intervals.select("label", "piece", "part"), ["label", "piece"])
    held = materialize(parts.groupBy("label", "part").agg(F.collect_list(F.struct("id", "unit", "copies")).alias("v")).select(
        "label", "part", F.col("v.id").alias("ids"), F.col("v.unit").alias("units"), F.col("v.copies").alias("copies")
    ))
    others = held.select("label", F.col("part").alias("other"), F.col("ids").alias("other_ids"),
                         F.col("units").alias("other_units"), F.col("copies").alias("other_copies"))
    near = materialize(
        pairs.join(held, ["label", "part"]).join(others, ["label", "other"]).drop("label")
        .mapInPandas(_compare(cosine), "id bigint, near bigint, n bigint")
    )
    groups = connected_components(near, "id", "near").withColumnRenamed("node", "id")
    links = near.groupBy("id").agg(F.sum("n").alias("n"))
    by_vector = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    by_row = units.join(by_vector, ["label", "unit"]).select("id", "n_links", "component_id")
    # An id may stand on rows with and without a usable vector; each of the latter is alone.
    usable = units.groupBy("id").agg(F.count("*").alias("usable"))
    alone = source.groupBy("id").agg(F.count("*").alias("rows")).join(usable, "id", "left")
    alone = alone.withColumn("rows", F.col("rows") - F.coalesce("usable", F.lit(0))).where("rows > 0")
    alone = alone.select("id", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    found = by_row.unionByName(
        alone.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    )
    return found.select(
        F.col("id").alias(id_column), "n_links", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
