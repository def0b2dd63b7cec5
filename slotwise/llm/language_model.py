"""Log-probabilities of texts under a word model learned from the same table.

The model is a weighted automaton. Its states are the last two words, the last word, or
nothing (the root). A state has an arc for every word seen after it in the training texts
and a failure arc to the state without its first word; at the root any word has an arc. A
text is read once from left to right: each word takes its arc, or failure arcs until a
state has one, and the logarithms of the weights add up.

With ``n`` occurrences of a state and ``c`` of them before a word, the word's weight is
``(c + k * lower) / (n + k)``, where ``lower`` is its weight one state further down; the
failure arc weighs ``k / (n + k)``. So the weights of all words after a state, with one
for all unknown words, add up to one. The strength ``k`` of each order is the one at
which the training texts would be expected to hold as many distinct arcs as they do.

No task holds the whole automaton. Texts are gathered into chunks of bounded size. A chunk
asks for the counts of its distinct words, pairs and triples, the askings meet by hash,
and each chunk gets the part of the automaton that its texts walk through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import mix, pieces, text_bytes, word_hashes
from slotwise.session import materialize

#: UTF-8 bytes of the texts in one chunk, and full chunks for each bucket of askings.
CHUNK_BYTES = 8 << 20
CHUNKS_A_BUCKET = 3
#: Counts are summed up by their binary logarithm to find the strengths.
LEVELS = 48
_END, _START, _PAIR, _TRIPLE = (
    np.uint64(x) for x in (0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F)
)
#: Bytes kept of the hashes of words, pairs and triples inside a bucket: words need exact
#: counts, others may rarely meet.
_KEPT = (6, 5, 5)
_KINDS = len(_KEPT)


def _chunk(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One row that holds the texts of all parts, compressed together."""
    rows = pa.Table.from_batches(parts).combine_chunks()
    data, offsets = text_bytes(rows["text"])
    columns = [rows["id"].to_pylist(), rows["learned"].to_pylist(), np.diff(offsets).tolist()]
    packed = pa.Codec("zstd", 5).compress(np.ascontiguousarray(data), asbytes=True)
    kinds = (pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [*(pa.array([x], kind) for x, kind in zip(columns, kinds, strict=True)), pa.array([packed], pa.binary())],
        ["ids", "learned", "lengths", "packed"],
    )


def _gather(size: int):
    """Gathers neighbouring rows into chunks of ``size`` bytes; a longer text is a chunk by itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for part in pieces(batch, "text", size // 8):
                length = int(text_bytes(part["text"])[1][-1])
                if parts and held + length > size:
                    yield _chunk(parts)
                    parts, held = [], 0
                parts.append(part)
                held += length
        if parts:
            yield _chunk(parts)

    return run


def _texts(lengths: list[int], packed: bytes) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    data = pa.decompress(packed, int(offsets[-1]), "zstd") if offsets[-1] else pa.py_buffer(b"")
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), data)


def _walk(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words with an end after each text, the word before each, and text offsets."""
    words, offsets = word_hashes(texts)
    count = len(texts)
    tokens = np.insert(words, offsets[1:], _END)
    offsets = offsets + np.arange(count + 1)
    before = np.concatenate([[_START], tokens[:-1]])
    before[offsets[:-1]] = _START
    return tokens, before, offsets


def _askings(grams: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of distinct grams by bucket and kept hash, and the buckets' offsets."""
    bucket = grams % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _short(grams: np.ndarray, kept: int) -> np.ndarray:
    return np.unique(grams >> np.uint64(64 - 8 * kept), return_inverse=True)


def _noisy_planes(count: int, kept: int) -> int:
    """How many low bytes of the differences between sorted hashes are close to random."""
    return max(0, 8 * kept - count.bit_length()) // 8


def _pack_hashes(values: np.ndarray, kept: int) -> bytes:
    """Sorted hashes as byte planes of their differences; only the high planes compress well."""
    planes = np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)[:, :kept].T
    noisy = _noisy_planes(len(values), kept)
    return planes[:noisy].tobytes() + pa.compress(planes[noisy:].tobytes(), "zstd", asbytes=True)


def _unpack_hashes(data: bytes, count: int, kept: int) -> np.ndarray:
    noisy = _noisy_planes(count, kept)
    cut = noisy * count
    planes = data[:cut] + pa.decompress(data[cut:], (kept - noisy) * count, "zstd", asbytes=True)
    steps = np.zeros((count, 8), dtype=np.uint8)
    steps[:, :kept] = np.frombuffer(planes, dtype=np.uint8).reshape(kept, count).T
    return np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64)


def _pack_counts(values: np.ndarray) -> bytes:
    return pa.compress(values.astype(np.int64).tobytes(), "zstd", asbytes=True)


def _unpack_counts(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 8 * count, "zstd", asbytes=True), dtype=np.int64)


def _grams(tokens: np.ndarray, before: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words followed by each text's start, pairs, and triples; a text begins after two starts."""
    starts = np.full(len(offsets) - 1, _START, dtype=np.uint64)
    pairs = mix(before * _PAIR + tokens)
    return np.concatenate([tokens, starts]), pairs, mix(_previous(pairs, offsets, starts) * _TRIPLE + tokens)


def _previous(values: np.ndarray, offsets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each token's predecessor's value; the first token of a text gets the text's own."""
    shifted = np.concatenate([values[:1], values[:-1]])
    shifted[offsets[:-1]] = first
    return shifted


def _ask(buckets: int):
    """A chunk's distinct words, pairs and triples with their counts in its training texts."""

    def asked(row: dict) -> pa.RecordBatch:
        tokens, before, offsets = _walk(_texts(row["lengths"], row["packed"]))
        learned = np.array(row["learned"], dtype=bool)
        weight = np.repeat(learned, np.diff(offsets))
        rows = []
        for kind, grams in enumerate(_grams(tokens, before, offsets)):
            distinct, at = np.unique(grams, return_inverse=True)
            counted = np.concatenate([weight, learned]) if kind == 0 else weight
            counts = np.bincount(at, counted, len(distinct)).astype(np.int64)
            order, cuts = _askings(distinct, buckets)
            for bucket, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if high > low:
                    values, place = _short(distinct[order[low:high]], _KEPT[kind])
                    sums = np.bincount(place, counts[order[low:high]]).astype(np.int64)
                    rows.append((_KINDS * bucket + kind, row["chunk"], len(values),
                                 _pack_hashes(values, _KEPT[kind]), _pack_counts(sums)))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
            ["bucket", "chunk", "size", "grams", "counts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield asked(batch.slice(i, 1).to_pylist()[0])

    return run


def _answer(buckets: int):
    """Total counts in one bucket for each chunk that asked, and a summary of the counts.

    The summary says how many distinct grams have a total at each level, and their sum.
    """

    def run(table: pa.Table) -> pa.Table:
        bucket, sizes = table["bucket"][0].as_py(), table["size"].to_pylist()
        kept = _KEPT[bucket % _KINDS]
        grams = np.concatenate([_unpack_hashes(x, n, kept) for x, n in zip(table["grams"].to_pylist(), sizes, strict=True)])
        counts = np.concatenate([_unpack_counts(x, n) for x, n in zip(table["counts"].to_pylist(), sizes, strict=True)])
        distinct, at = np.unique(grams, return_inverse=True)
        totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
        known = totals > 0
        if bucket % _KINDS == 0 and int(_START) % buckets == bucket // _KINDS:
            known &= distinct != _START >> np.uint64(64 - 8 * kept)  # starts are counted but are no words
        level = np.log2(totals[known]).astype(np.int64)
        once = [None] * (len(sizes) - 1)
        return pa.table({
            "chunk": table["chunk"], "bucket": table["bucket"], "size": table["size"],
            "totals": pa.array([_pack_counts(x) for x in np.split(totals[at], np.cumsum(sizes)[:-1])], pa.binary()),
            "grams": pa.array([np.bincount(level, minlength=LEVELS).tolist(), *once], pa.list_(pa.int64())),
            "sums": pa.array([np.bincount(level, totals[known], LEVELS).astype(np.int64).tolist(), *once], pa.list_(pa.int64())),
        })

    return run


def strength(states: list[tuple[int, int]], arcs: int) -> float:
    """The ``k`` at which states are expected to have ``arcs`` distinct arcs in all.

    ``states`` holds ``(number of states, sum of their counts)`` of states with similar
    counts. A state's next occurrence after ``i`` others brings a new arc with probability
    ``k / (i + k)``.
    """
    number, total = (np.array(x, dtype=float) for x in zip(*states, strict=True)) if states else (np.zeros(0), np.zeros(0))
    mean = total / np.maximum(number, 1)
    low, high = 1e-3, 1e9
    for _ in range(100):
        k = (low * high) ** 0.5
        expected = (number * (1 + k * np.log((k + mean - 0.5) / (k + 0.5)))).sum()
        low, high = (k, high) if expected < arcs else (low, k)
    return float(k)


def _read(buckets: int, tokens_in_all: int, kinds_in_all: int, strengths: list[float]):
    """Reads a chunk's texts with its part of the automaton."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]  # a chunk is one row
        tokens, before, offsets = _walk(_texts(row["lengths"], row["packed"]))
        texts = len(row["ids"])
        given = {b: (x, n) for b, x, n in zip(
            answers["bucket"].to_pylist(), answers["totals"].to_pylist(), answers["size"].to_pylist(), strict=True)}
        found = []
        for kind, grams in enumerate(_grams(tokens, before, offsets)):
            distinct, at = np.unique(grams, return_inverse=True)
            order, cuts = _askings(distinct, buckets)
            totals = np.zeros(len(distinct), dtype=np.int64)
            for bucket, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if high > low:
                    part = order[low:high]
                    totals[part] = _unpack_counts(*given[_KINDS * bucket + kind])[_short(distinct[part], _KEPT[kind])[1]]
            found.append(totals[at])
        words, starts = found[0][: len(tokens)], found[0][len(tokens) :]
        text = np.repeat(np.arange(texts), np.diff(offsets))
        root = (words + 1) / (tokens_in_all + kinds_in_all + 1)
        weight, states = root, words
        for arcs, k in zip(found[1:], strengths, strict=True):
            weight = (arcs + k * weight) / (_previous(states, offsets, starts) + k)
            states = arcs
        return pa.table({
            "id": pa.array(row["ids"], pa.int64()), "learned": pa.array(row["learned"], pa.bool_()),
            "n_tokens": pa.array(np.diff(offsets)),
            "n_known": pa.array(np.bincount(text, words > 0, texts).astype(np.int64)),
            "base_score": pa.array(np.bincount(text, np.log10(root), texts)),
            "score": pa.array(np.bincount(text, np.log10(weight), texts)),
        })

    return run


def score_texts(documents: DataFrame, learned: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text with a model of the texts for which ``learned`` is true.

    Returns ``(id_column, learned, n_tokens, n_known, train_tokens, base_score, score)``
    per row. Tokens are a text's words, A-Z as a-z, and one end; a null or empty text has
    the end only. ``base_score`` is the log10 probability under word counts plus one, and
    ``score`` that under the automaton. Rows for which ``learned`` is null are not learned
    from. Ids are integers.
    """
    rows = documents.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"),
        F.coalesce(learned, F.lit(False)).alias("learned"),
    )
    chunks = materialize(rows.mapInArrow(
        _gather(CHUNK_BYTES), "ids array<bigint>, learned array<boolean>, lengths array<bigint>, packed binary"
    ).withColumn("chunk", F.monotonically_increasing_id()))
    size = chunks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0
    buckets = size // (CHUNK_BYTES * CHUNKS_A_BUCKET) + 1
    asked = chunks.mapInArrow(_ask(buckets), "bucket bigint, chunk bigint, size bigint, grams binary, counts binary")
    answers = materialize(asked.groupBy("bucket").applyInArrow(
        _answer(buckets),
        "chunk bigint, bucket bigint, size bigint, totals binary, grams array<bigint>, sums array<bigint>",
    ))
    levels = answers.where("grams IS NOT NULL").select(
        (F.col("bucket") % _KINDS).alias("kind"), F.posexplode(F.arrays_zip("grams", "sums")).alias("level", "n")
    ).groupBy("kind", "level").agg(F.sum("n.grams").alias("grams"), F.sum("n.sums").alias("sums")).where("grams > 0")
    counted: list[list[tuple[int, int]]] = [[] for _ in _KEPT]
    for kind, _, grams, total in levels.collect():  # at most LEVELS rows a kind
        counted[kind].append((grams, total))
    distinct = [sum(grams for grams, _ in x) for x in counted]
    tokens = sum(total for _, total in counted[0])
    # Ends occur as often as starts, so the counts of words are those of the states too.
    strengths = [strength(states, arcs) for states, arcs in zip(counted[:-1], distinct[1:], strict=True)]
    read = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _read(buckets, tokens, distinct[0], strengths),
        "id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    return read.select(
        F.col("id").alias(id_column), "learned", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )
