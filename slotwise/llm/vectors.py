"""Arrow columns of vectors as matrices, and the principal axes of a whole table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def finite_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors without null or non-finite components, padded with zeros, and their rows."""
    lengths = np.diff(column.offsets.to_numpy())
    lengths[column.is_null().to_numpy(zero_copy_only=False)] = 0
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=0))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = flat
    good = np.isfinite(out).all(axis=1) & (lengths > 0)
    return out[good], np.flatnonzero(good)


def padded(rows: list[np.ndarray], width: int = 0) -> np.ndarray:
    """Vectors of different lengths as one matrix, filled up with zeros."""
    width = max([width, *(len(x) for x in rows)])
    out = np.zeros((len(rows), width))
    for to, x in zip(out, rows, strict=True):
        to[: len(x)] = x
    return out


def _second_moments(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((0, 0))
        for batch in batches:
            if batch.num_rows:
                rows = padded([np.frombuffer(x.as_py()) for x in batch.column(name)], len(total))
                total = np.pad(total, (0, rows.shape[1] - len(total))) + rows.T @ rows
        if len(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["moments"])

    return run


def _sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((0, 0))
    for batch in batches:
        for x in batch.column("moments"):
            flat = np.frombuffer(x.as_py())
            side = int(round(len(flat) ** 0.5))
            width = max(side, len(total))
            total = np.pad(total, (0, width - len(total))) + np.pad(flat.reshape(side, side), (0, width - side))
    if len(total):
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["moments"])


def principal_axes(vectors: DataFrame, name: str) -> np.ndarray:
    """Principal axes of all vectors (packed doubles) as columns, the longest first.

    Each task adds up the products of its vectors' components; 32 tasks add those sums,
    so the driver gets at most 32 matrices with a vector's length as side, however many
    rows there are.
    """
    sums = vectors.select(name).mapInArrow(_second_moments(name), "moments binary")
    sums = sums.repartition(32).mapInArrow(_sum_moments, "moments binary").toArrow()
    last = list(_sum_moments(iter(sums.to_batches())))
    if not last:
        return np.zeros((0, 0))
    flat = np.frombuffer(last[0].column("moments")[0].as_py())
    side = int(round(len(flat) ** 0.5))
    return np.linalg.eigh(flat.reshape(side, side))[1][:, ::-1].copy()
