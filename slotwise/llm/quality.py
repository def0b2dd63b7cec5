"""Document quality by a generalised additive model with pairwise interactions.

Every feature of a text is cut into bins. Shallow trees are boosted in turn, one
feature after the other, and each tree only adds to its feature's table of bin
values; then trees over two features at once add to the tables of the pairs that
still explain most. A score is the sum of looked-up values, passed through the
logistic function, so every contribution can be read from the tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import pieces, shingle_sets, text_bytes, tidy, word_hashes
from slotwise.session import materialize

BINS, PAIR_BINS = 32, 8
#: Byte classes: other, space, line end, lower, upper, digit, then single marks, then other marks.
_CLASSES = np.zeros(256, dtype=np.uint8)
for _name, _bytes in enumerate((b" \t", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                b"0123456789", b".,;:'\"-", b"!?", b"|", b"()[]{}<>=/\\_", b"*#$%&@^~+`"), 1):
    _CLASSES[list(_bytes)] = _name
FEATURES = 20


def _features(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    words, word_offsets = word_hashes(column)
    codes = _CLASSES[data]
    out = np.zeros((len(column), FEATURES))
    sets = shingle_sets(column, 3)
    for i, (row, shingles) in enumerate(zip(out, sets, strict=True)):
        low, high, first, last = offsets[i], offsets[i + 1], word_offsets[i], word_offsets[i + 1]
        size, count = high - low, last - first
        if not count:
            continue
        row[:11] = np.bincount(codes[low:high], minlength=11) / size
        own = words[first:last]
        ordered = np.sort(own)
        fresh = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        row[11] = np.log1p(size)
        row[12] = size / count
        row[13] = len(fresh) / count
        row[14] = np.diff(fresh, append=count).max() / count
        row[15] = (own[1:] == own[:-1]).mean() if count > 1 else 0.0
        row[16] = 1 - len(shingles) / max(1, count - 2)
        row[17] = row[4] / (row[3] + row[4] + 1e-9)
        row[18] = row[1] * size / count
        row[19] = row[2] * size / count
    return out


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            rows = _features(part.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([x.tobytes() for x in rows], pa.binary())], ["id", "features"]
            )


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Newton steps of a tree over a grid of gradient sums ``g`` and curvatures ``h``."""
    best = (1e-6, 0, 0)
    if depth:
        base = g.sum() ** 2 / (h.sum() + 1)
        for axis in range(g.ndim):
            others = tuple(k for k in range(g.ndim) if k != axis)
            left, weight = np.cumsum(g.sum(axis=others))[:-1], np.cumsum(h.sum(axis=others))[:-1]
            if len(left):
                gain = left**2 / (weight + 1) + (g.sum() - left) ** 2 / (h.sum() - weight + 1) - base
                best = max(best, (float(gain.max()), axis, int(gain.argmax()) + 1))
    if not best[2]:
        return np.full(g.shape, g.sum() / (h.sum() + 1))
    sides = zip(np.split(g, [best[2]], axis=best[1]), np.split(h, [best[2]], axis=best[1]), strict=True)
    return np.concatenate([_tree(a, b, depth - 1) for a, b in sides], axis=best[1])


@dataclass
class AdditiveModel:
    """Bin edges and value tables; ``score`` adds up the values of each row's bins."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], rows[:, k], side="right")]
        for (a, b), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[a], rows[:, a], side="right"),
                           np.searchsorted(self.coarse[b], rows[:, b], side="right")]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, good: np.ndarray, rounds: int = 150, pair_rounds: int = 60, pairs: int = 8,
        rate: float = 0.1) -> AdditiveModel:
    """Boost the tables of single features in turn, then those of the best pairs."""

    def cut(bins: int) -> list[np.ndarray]:
        return [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) for x in rows.T] if len(rows) else [np.zeros(0)] * FEATURES

    edges, coarse = cut(BINS), cut(PAIR_BINS)
    start = float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1)))
    model = AdditiveModel(edges, coarse, start, [np.zeros(len(e) + 1) for e in edges], {})
    if not len(rows) or good.min() == good.max():
        return model
    total = np.full(len(rows), start)
    bins = [np.searchsorted(e, x, side="right") for e, x in zip(edges, rows.T, strict=True)]
    small = [np.searchsorted(e, x, side="right") for e, x in zip(coarse, rows.T, strict=True)]

    def boost(at: np.ndarray, table: np.ndarray, step: float) -> np.ndarray:
        chance = 1 / (1 + np.exp(-total))
        g = np.bincount(at, good - chance, table.size).reshape(table.shape)
        h = np.bincount(at, chance * (1 - chance), table.size).reshape(table.shape)
        return step * _tree(g, h, 2)

    for _ in range(rounds):
        for k, at in enumerate(bins):
            change = boost(at, model.tables[k], rate)
            model.tables[k] += change
            total += change[at]
    gains = {}
    for a in range(len(bins)):
        for b in range(a):
            shape = (len(coarse[a]) + 1, len(coarse[b]) + 1)
            at = small[a] * shape[1] + small[b]
            change = boost(at, np.zeros(shape), 1.0).ravel()[at]
            gains[a, b] = float((change * (good - 1 / (1 + np.exp(-total)))).sum())
    for a, b in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[a, b] = np.zeros((len(coarse[a]) + 1, len(coarse[b]) + 1))
    for _ in range(pair_rounds):
        for (a, b), table in model.pairs.items():
            at = small[a] * table.shape[1] + small[b]
            change = boost(at, table, rate)
            table += change
            total += change.ravel()[at]
    return model


def _scored(model: AdditiveModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = b"".join(batch.column("features").to_pylist())
            rows = np.frombuffer(packed, dtype=np.float32).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.score(rows))], ["id", "score"])

    return run


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample: int = 20_000,
) -> DataFrame:
    """Score every whole text from 0 to 1; higher means that label 1 is likelier.

    Learns from at most ``sample`` of the ``labels`` rows that have a document, drawn by a
    hash of the id; rows with a null label are ignored. Only the text decides a score.
    Returns one row ``(id_column, score)`` per document. Null and empty texts score as
    the labels of such texts suggest. Without usable labels of both kinds every score is
    the share of label 1, and a half without any label. Ids are integers.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    rows = materialize(texts.mapInArrow(tidy(_feature_rows), "id bigint, features binary"))
    known = labels.select(F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("int").alias("label"))
    known = known.where("label IS NOT NULL").join(rows, "id").orderBy(F.xxhash64("id"), "id", "label").limit(sample)
    learned = known.select("label", "features").toArrow()
    packed = b"".join(learned["features"].to_pylist())
    model = fit(np.frombuffer(packed, dtype=np.float32).reshape(-1, FEATURES).astype(np.float64),
                (learned["label"].to_numpy() > 0).astype(np.float64))
    return rows.mapInArrow(tidy(_scored(model)), "id bigint, score double").withColumnRenamed("id", id_column)
