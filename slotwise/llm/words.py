"""Hashes of words and word shingles, computed for whole Arrow text columns at once.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A word's 64-bit hash depends on its
bytes only, so hashes agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; longer texts are cut at white space.
SEGMENT = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = b" \t\n\v\f\r"


def tidy(
    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, giving Arrow's free memory back to the machine at its end.

    Spark keeps a task's Python worker for later ones; while it waits it would hold on to
    what the largest batches took.
    """

    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return tidied


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that near inputs give far outputs."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    codes[65:91] = codes[97:123]
    return codes


_CODES = _byte_codes()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(_SPACES)] = True
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, at least n of each."""
    size = max(SEGMENT, 1 << (n - 1).bit_length())
    if size not in _POWERS:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _POWERS.clear()
        _POWERS[size] = (tables[0], tables[1])
    return _POWERS[size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _segment_words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word starts and hashes of one segment; cuts are text starts inside it."""
    inside = ~_IS_SPACE[data]
    fresh = np.ones(len(data) + 1, dtype=bool)
    fresh[1:-1] = ~inside[:-1]
    fresh[cuts] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    fresh[1:-1] = ~inside[1:]
    fresh[cuts] = True
    ends = np.flatnonzero(inside & fresh[1:]) + 1
    powers, inverses = _powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * powers[: len(data)], out=sums[1:])
    return starts, mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n + 1 offsets of each text's words."""
    data, offsets = text_bytes(column)
    starts, hashes, low = [], [], 0
    while low < len(data):
        high = min(low + SEGMENT, len(data))
        if high < len(data):
            boundary = offsets[np.searchsorted(offsets, high, side="right") - 1]
            spaces = np.flatnonzero(_IS_SPACE[data[low:high]])
            high = max(int(boundary), low + int(spaces[-1]) + 1 if len(spaces) else 0)
            if high <= low:  # one word longer than a segment
                after = np.flatnonzero(_IS_SPACE[data[low:]])
                following = offsets[np.searchsorted(offsets, low, side="right")]
                high = min(int(following), low + int(after[0]) + 1 if len(after) else len(data))
        first, last = np.searchsorted(offsets, [low, high])
        at, found = _segment_words(data[low:high], offsets[first:last] - low)
        starts.append(at + low)
        hashes.append(found)
        low = high
    if not starts:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text with fewer than ``width`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, offsets = word_hashes(column)
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    for k in range(width):
        total += words[k : k + len(total)] * weights[k]
    total = mix(total)
    for low, high in zip(offsets[:-1], offsets[1:], strict=True):
        if high - low >= width:
            yield np.unique(total[low : high - width + 1])
        elif high > low:
            short = (words[low:high] * weights[: high - low]).sum(dtype=np.uint64)
            yield mix(np.array([short + np.uint64(high - low)], dtype=np.uint64))
        else:
            yield np.zeros(0, dtype=np.uint64)


def pieces(batch: pa.RecordBatch, text: str, size: int = 4 * SEGMENT) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes at most."""
    _, offsets = text_bytes(batch.column(text))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` by its byte length and its compressed bytes; other columns stay.

    Texts that are shuffled or kept for later take about a third of the space this way.
    """
    codec = pa.Codec("zstd", 1)
    for batch in batches:
        texts = [(x.as_py() or "").encode() for x in batch.column("text")]
        packed = [codec.compress(x, asbytes=True) for x in texts]
        others = [c for c in batch.schema.names if c not in ("id", "text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(packed, pa.binary()), *map(batch.column, others)],
            ["id", "length", "packed", *others],
        )


def unpack_texts(rows: pa.RecordBatch | pa.Table, end: str = "") -> pa.Array:
    """The texts that ``pack_texts`` compressed."""
    codec = pa.Codec("zstd", 1)
    packed = zip(rows.column(f"packed{end}").to_pylist(), rows.column(f"length{end}").to_pylist(), strict=True)
    return pa.array([codec.decompress(x, n, asbytes=True) for x, n in packed], pa.large_binary()).cast(pa.large_string())
