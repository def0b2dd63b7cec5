"""Fill-in-the-middle training examples: texts cut in three and put in another order.

Cuts are made on UTF-8 bytes but asked for and reported in characters. A sparse index
converts between the two: it lists only the characters of more than one byte, each with
the excess bytes up to it. A binary search in that list gives the excess at any place;
everything else is addition, so ASCII text costs nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import pieces, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: What texts are cut between: words with the white space before them, or characters.
UNITS = ("words", "characters")

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class ByteIndex:
    """Converts places in one UTF-8 text between bytes and characters."""

    def __init__(self, data: np.ndarray) -> None:
        self.size = len(data)
        #: First bytes of the characters that have more than one.
        self.places = np.flatnonzero(data >= 0xC0)
        first = data[self.places]
        #: Excess bytes before the first such character, and up to each of them.
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.characters = self.places - self.excess[:-1]

    def __len__(self) -> int:
        return self.size - int(self.excess[-1])

    def to_characters(self, cut: int) -> int:
        """Characters before a byte offset that lies between two characters."""
        return int(cut - self.excess[np.searchsorted(self.places, cut)])

    def to_bytes(self, cut: int) -> int:
        """Byte offset of a place between two characters."""
        return int(cut + self.excess[np.searchsorted(self.characters, cut)])


def word_ends(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which words end; white space after the last word ends one more."""
    space = _SPACE[data]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(data)) if len(data) else ends


def _draws(seed: int, key: object) -> list[int]:
    """Four numbers below 2**32 that depend on the seed and the key only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: bytes, draws: list[int], percent: int, percent_spm: int, units: str) -> tuple:
    """(units, form, characters of the prefix and of the middle, output) of one text."""
    data = np.frombuffer(text, dtype=np.uint8)
    index = ByteIndex(data)
    ends = word_ends(data) if units == "words" else None
    count = len(index) if ends is None else len(ends)
    marked = any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= percent:
        return count, "plain", None, None, text
    cuts = sorted(draw % (count + 1) for draw in draws[:2])
    low, high = (index.to_bytes(x) if ends is None else int(ends[x - 1]) if x else 0 for x in cuts)
    before = index.to_characters(low)
    prefix, middle, suffix = PREFIX.encode() + text[:low], MIDDLE.encode() + text[low:high], SUFFIX.encode() + text[high:]
    form = "spm" if draws[3] % 100 < percent_spm else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return count, form, before, index.to_characters(high) - before, output


def fill_in_middle(
    documents: DataFrame,
    seed: int = 42,
    percent: int = 50,
    percent_spm: int = 80,
    units: str = "words",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Rearrange about ``percent`` of 100 texts into prefix, suffix and middle.

    Both cuts fall between ``units``, drawn from the seed and the document's id. ``psm``
    texts read ``<P>prefix<S>suffix<M>middle``; ``percent_spm`` of 100 rearranged ones are
    ``spm``, ``<S>suffix<P>prefix<M>middle``. ``plain`` texts stay as they are: those not
    drawn, empty ones, and those that hold one of the marks already. Returns ``(id_column,
    n, form, prefix_chars, middle_chars, output)`` per input row, where ``n`` counts the
    text's units. A null text is empty, rows repeated under one id are cut alike when
    their texts are equal, and rows without an id are drawn as if it were empty text.
    """
    if units not in UNITS:
        raise ValueError(f"units must be one of {UNITS}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                data, offsets = text_bytes(part.column("text"))
                texts = (data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True))
                keys = part.column("key").to_pylist()
                rows = [
                    rearranged(text, _draws(seed, key), percent, percent_spm, units)
                    for key, text in zip(keys, texts, strict=True)
                ]
                count, form, before, middle, output = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"), pa.array(count, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
                        pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string()),
                    ],
                    ["id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    rows = documents.select(
        F.col(id_column).alias("id"), F.col(id_column).cast("string").alias("key"), F.col(text_column).cast("string").alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    out = f"id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"
    return rows.mapInArrow(run, out).withColumnRenamed("id", id_column)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made an output from."""

    def between(start: str, end: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
