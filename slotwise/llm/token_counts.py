"""Numbers of SentencePiece tokens without the tokens themselves.

Merging never joins characters that no piece of the vocabulary holds side by side. Texts
therefore fall into pre-tokens whose pieces can be counted one by one: a word with the
spaces before it, or a character that only ever stands alone. Every task lists the
distinct pre-tokens of its texts, has the tokenizer count the pieces of each once, joins
these counts to the frequencies of pre-tokens in each document and adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import pieces, text_bytes

#: How SentencePiece writes a space; in a text the two count as one character.
SPACE = "▁"
#: Pre-tokens whose counts a worker remembers from one run of texts to the next.
REMEMBERED = 1_000_000


class PieceCounter:
    """Counts the pieces of texts under a byte-pair SentencePiece model."""

    def __init__(self, serialized: bytes) -> None:
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(serialized)
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only byte-pair models that leave the text as it is are supported")
        longer = [p.piece for p in model.pieces if p.type != 6 and len(p.piece) > 1]
        if any(SPACE in p.lstrip(SPACE) for p in longer):
            raise ValueError("pieces that go on after a space are not supported")
        if any(p.type == 4 for p in model.pieces):
            raise ValueError("symbols that are matched before merging are not supported")
        joined = set().union(*longer) | {" "}
        #: Bytes of ASCII characters that never merge with a neighbour.
        self.alone = np.array([byte < 128 and chr(byte) not in joined for byte in range(256)])
        self.start = " " if rules.add_dummy_prefix else ""
        # Pre-tokens are counted as they stand, the space at a text's start included.
        rules.add_dummy_prefix = False
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.known: dict[str, int] = {}

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All pre-tokens of all texts in order, and the n + 1 offsets of each text's."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[offsets] = True
        alone, space = self.alone[data], data == 0x20
        cut[:-1] |= alone
        cut[1:] |= alone
        cut[1:-1] |= space[1:] & ~space[:-1]
        starts = np.flatnonzero(cut)
        if not len(data):
            return pa.array([], pa.large_string()), np.zeros(len(offsets), dtype=np.int64)
        buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
        return pa.LargeStringArray.from_buffers(len(starts) - 1, *buffers[1:]), np.searchsorted(starts, offsets)

    def pieces_of(self, distinct: list[str]) -> np.ndarray:
        """Pieces of distinct pre-tokens; only those not met before go to the tokenizer."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [x for x in distinct if x not in self.known]
        self.known.update(zip(new, map(len, self.tokenizer.encode(new, num_threads=1)), strict=True))
        return np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Pieces of every text; null and empty texts have none."""
        texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
        begun = pc.binary_join_element_wise(self.start, texts, "")
        found, offsets = self.pre_tokens(pc.if_else(pc.equal(texts, ""), "", begun))
        if not len(found):
            return np.zeros(len(texts), dtype=np.int64)
        found = found.dictionary_encode()
        counts = self.pieces_of(found.dictionary.to_pylist())
        # One number for each pair of a document and a pre-token, then the frequency of each.
        document = np.repeat(np.arange(len(texts)), np.diff(offsets))
        pairs, frequency = np.unique(document * len(counts) + found.indices.to_numpy(), return_counts=True)
        totals = np.zeros(len(texts), dtype=np.int64)
        np.add.at(totals, pairs // len(counts), frequency * counts[pairs % len(counts)])
        return totals


_COUNTERS: dict[bytes, PieceCounter] = {}


def count_tokens(
    documents: DataFrame, serialized: bytes, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count every whole text's tokens under a SentencePiece model, given as its file's bytes.

    The numbers equal those of the sentencepiece library without begin and end marks.
    Returns ``(id_column, n_bytes, n_tokens, over_limit)`` per input row, repeated rows and
    rows without an id included; ``over_limit`` marks texts of more than ``limit`` tokens.
    Null and empty texts have no bytes and no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _COUNTERS.get(serialized) or _COUNTERS.setdefault(serialized, PieceCounter(serialized))
        for batch in batches:
            for part in pieces(batch, "text"):
                tokens = counter.count(part.column("text"))
                columns = [part.column("id"), part.column("n_bytes"), pa.array(tokens), pa.array(tokens > limit)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens", "over_limit"])

    text = F.col(text_column).cast("string")
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    rows = documents.select(F.col(id_column).alias("id"), size.alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
    return counted.withColumnRenamed("id", id_column)
