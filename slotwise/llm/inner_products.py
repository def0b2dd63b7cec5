"""Exact top-k search by inner product over norm-sorted blocks of vectors.

Vectors are sorted by descending length and cut into blocks. The longest vectors
give every query a first list of results, and the last score on it is a floor for
all others. Each query block then meets each other block only if some query's length
times the block's greatest length can reach that query's floor. Inside a pair of
blocks, products of the leading coordinates on the principal axes, plus the product
of what is left of both lengths (the Cauchy-Schwarz bound), rule out most
candidates; the rest get their exact integer score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.vectors import finite_rows, padded, principal_axes
from slotwise.session import materialize

#: Vectors in one block, and the coordinates whose products are summed first.
BLOCK = 1024
LEADING = 24
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53


def _whole_rows(scale: float):
    """Packs ``floor(scale * x)`` of each finite vector with its length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, rows = finite_rows(batch.column("vector"))
            with np.errstate(over="ignore"):
                vectors = np.floor(vectors * scale)
            good = np.isfinite(vectors).all(axis=1)
            vectors, rows = vectors[good], rows[good]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(rows)),
                    pa.array([x.tobytes() for x in vectors], pa.binary()),
                    pa.array([float(np.hypot.reduce(x)) for x in vectors], pa.float64()),
                ],
                ["id", "whole", "length"],
            )

    return run


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact also beyond 53 bits."""
    if len(a) and len(b) and (np.abs(a).max(axis=0) * np.abs(b).max(axis=0)).sum() >= EXACT:
        exact = np.array([[int(v) for v in x] for x in a], dtype=object)
        return exact @ np.array([[int(v) for v in x] for x in b], dtype=object).T
    return a @ b.T


def _best(axes: np.ndarray, k: int):
    """Each query's k best candidates of one block that can reach the query's floor."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                queries = padded([np.frombuffer(x) for x in row.queries], len(axes))
                found = padded([np.frombuffer(x) for x in row.found], len(axes))
                query_ids, ids = np.asarray(row.query_ids), np.asarray(row.ids)
                floors = np.asarray(row.floors, dtype=np.float64)
                turned, other = queries @ axes, found @ axes
                rest = np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))
                other_rest = np.sqrt((other[:, LEADING:] ** 2).sum(axis=1))
                bound = turned[:, :LEADING] @ other[:, :LEADING].T + np.outer(rest, other_rest)
                slack = 1 + 1e-9 * np.outer(np.sqrt((turned**2).sum(axis=1)), np.sqrt((other**2).sum(axis=1)))
                possible = (bound + slack >= floors[:, None]) & (query_ids[:, None] != ids)
                queries_left = possible.any(axis=1)
                out = []
                if queries_left.any():
                    columns = possible.any(axis=0)
                    scores = _products(queries[queries_left], found[:, :][columns])
                    for q, line, open_ in zip(query_ids[queries_left], scores, possible[queries_left][:, columns], strict=True):
                        at = np.flatnonzero(open_)
                        names = ids[columns][at]
                        order = np.lexsort((names, -line[at]))[:k]
                        out += [(q, names[i], int(line[at[i]])) for i in order]
                yield pd.DataFrame(out, columns=["query_id", "id", "score"])

    return run


def _blocks(vectors: DataFrame, prefix: str, order: str | None = None) -> DataFrame:
    """Gathers BLOCK vectors a row; with ``order``, runs of that order."""
    if order:
        vectors = vectors.repartitionByRange(F.col(order).desc(), F.xxhash64("id"))
        vectors = vectors.sortWithinPartitions(F.col(order).desc())
    numbered = materialize(vectors.withColumn("at", F.monotonically_increasing_id()))
    return numbered.withColumn("block", F.floor(F.col("at") / BLOCK)).drop("at")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best distinct candidates of each query, ties to the smaller id."""
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def largest_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    Every component x counts as ``floor(scale * x)``. Returns ``(query_id, rank,
    id_column, score)`` with ranks from 1; equal scores go to the smaller id, and a query
    never finds the row of its own id. With fewer than ``k`` other vectors all are
    returned. Null vectors and those with null or non-finite components take no part; a
    shorter vector counts as padded with zeros. Repeated rows of one id count once, and
    rows without an id take no part. Scores beyond 64 bits are not supported.
    """

    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("bigint").alias("id"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
        rows = rows.where("id IS NOT NULL AND vector IS NOT NULL").dropDuplicates(["id"])
        return rows.mapInArrow(_whole_rows(scale), "id bigint, whole binary, length double")

    searched = _blocks(whole(vectors), "found", "length")
    asked = _blocks(whole(queries), "query")
    axes = principal_axes(searched, "whole")
    blocks = materialize(searched.groupBy("block").agg(
        F.max("length").alias("longest"), F.collect_list(F.struct("id", "whole")).alias("v")
    ).select("block", "longest", F.col("v.id").alias("ids"), F.col("v.whole").alias("found")))

    def questions(rows: DataFrame) -> DataFrame:
        return rows.groupBy("block").agg(F.collect_list(F.struct("id", "whole", "floor", "length")).alias("v")).select(
            F.col("v.id").alias("query_ids"), F.col("v.whole").alias("queries"), F.col("v.floor").alias("floors"),
            F.col("v.length").alias("lengths"),
        )

    kinds = "query_id bigint, id bigint, score bigint"
    first = blocks.orderBy("block").limit(1)  # the longest vectors, a bounded first slice
    opening = questions(asked.withColumn("floor", F.lit(float("-inf"))))
    begun = materialize(opening.join(F.broadcast(first)).mapInPandas(_best(axes, k), kinds))
    floors = begun.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n"), F.min("score").alias("floor"))
    floors = floors.select("id", F.when(F.col("n") >= k, F.col("floor").cast("double")).alias("floor"))
    rest = questions(
        asked.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    )
    later = blocks.join(first.select("block"), "block", "left_anti")
    reach = F.exists(
        F.arrays_zip("lengths", "floors"),
        lambda q: q["lengths"] * F.col("longest") * (1 + 1e-9) + 1 >= q["floors"],
    )
    # A stated set of queries in blocks against all rows in blocks; short blocks drop out.
    more = rest.join(later, reach).mapInPandas(_best(axes, k), kinds)
    return _ranked(begun.unionByName(more), k).select("query_id", "rank", F.col("id").alias(id_column), "score")
