"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are joined into one text with a suffix array. Every
piece of the vocabulary is found in it by binary search; its range of suffixes is the
list of its occurrences. Occurrences are edges of a graph over text positions. Sorted
by their end, they are relaxed from left to right for all words at once: of the pieces
that end at a position, the one that byte-pair merging would leave next to its
predecessor is kept. The result equals that of merging pairs by score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import pieces as runs_of_rows
from slotwise.llm.words import tidy

SPACE = "▁"
#: Characters of new words that are joined and indexed at a time.
INDEXED = 1 << 18
#: Encoded words that a worker remembers.
REMEMBERED = 400_000


class PieceModel:
    """Vocabulary of a byte-pair SentencePiece model with byte fallback."""

    def __init__(self, serialized: bytes) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(serialized)
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("the model is not a byte-pair model with byte fallback")
        if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that rewrite the text are not supported")
        self.prefix = SPACE if model.normalizer_spec.add_dummy_prefix else ""
        self.text = [p.piece if p.type == 1 else None for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        named = {p.piece: (p.score, i) for i, p in enumerate(model.pieces) if p.type == 1}
        self.spaces = {len(p): i for p, (_, i) in named.items() if not p.strip(SPACE)}
        named = {p: x for p, x in named.items() if p.strip(SPACE) or p == SPACE}
        if any(SPACE in p[1:] for p in named):
            raise ValueError("pieces that go on after a space are not supported")
        # Order of merging: single characters first, then pieces by falling score.
        order = sorted(named, key=lambda p: (len(p) > 1, -named[p][0]))
        rank = {p: i for i, p in enumerate(order)}
        self.left, self.right = np.arange(len(order)), np.arange(len(order))
        made = {i for i, p in enumerate(order) if len(p) == 1}
        for i, p in enumerate(order):
            if len(p) > 1:
                parts = self._merged(p, rank, i)
                if len(parts) == 2:
                    self.left[i], self.right[i] = parts
                    made.add(i)
        self.ids = np.array([named[p][1] for p in order])
        self.order = [p if i in made else "" for i, p in enumerate(order)]
        joined = [(int(a) * len(order) + int(b), i) for i, (a, b) in enumerate(zip(self.left, self.right, strict=True)) if a != i]
        self.pairs, self.joined = map(np.array, zip(*sorted(joined), strict=True)) if joined else (np.array([-1]), np.array([0]))
        self.longest = max(map(len, self.order))
        self.lengths = np.array([len(p) for p in self.order])
        self.codes = np.full((self.longest, len(order)), -1, dtype=np.int64)
        for i, p in enumerate(self.order):
            self.codes[: len(p), i] = list(map(ord, p))
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _merged(piece: str, rank: dict[str, int], below: int) -> list[int]:
        """Parts left when only merges before ``below`` are made."""
        parts = list(piece)
        while len(parts) > 1:
            best = min((rank.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if best[0] >= below:
                break
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
        return [rank.get(p, -1) for p in parts]

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece ``a`` next to piece ``b`` as they are."""
        a, b = a.copy(), b.copy()
        n = len(self.order)
        limit = np.full(len(a), n + 1)
        good = np.ones(len(a), dtype=bool)
        open_ = np.flatnonzero((a < n) & (b < n))  # unknown characters never merge
        while len(open_):
            x, y, most = a[open_], b[open_], limit[open_]
            keys = x * n + y
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            merged = (self.pairs[at] == keys) & (self.joined[at] < most)
            good[open_[merged]] = False
            from_left = x > y
            # Undo the later of the two merges; if that piece is a character, the other one.
            from_left = np.where(from_left, self.right[x] != x, self.left[y] == y)
            limit[open_] = np.where(from_left, x, y + 1)
            a[open_] = np.where(from_left, self.right[x], x)
            b[open_] = np.where(from_left, y, self.left[y])
            ended = (self.right[x] == x) & (self.left[y] == y)
            open_ = open_[~merged & ~ended]
        return good

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and piece numbers of all occurrences of all pieces in a text."""
        n = len(text)
        rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
        width = 1
        while True:
            key = rank * (n + 2)
            key[: n - width] += rank[width:]
            suffixes = np.argsort(key, kind="stable")
            ordered = key[suffixes]
            rank = np.empty(n, dtype=np.int64)
            rank[suffixes] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
            width *= 2
            if width >= self.longest or ordered.size == rank.max():
                break
        lengths = self.lengths
        padded = np.concatenate([text.astype(np.int64), np.full(self.longest, -1)])
        used = np.flatnonzero(lengths)

        def search(after: bool) -> np.ndarray:
            low, high = np.zeros(len(used), dtype=np.int64), np.full(len(used), n)
            while (low < high).any():
                middle = (low + high) // 2
                start = suffixes[np.minimum(middle, n - 1)]
                order = np.zeros(len(used), dtype=np.int64)
                for k in range(self.longest):
                    here = (order == 0) & (k < lengths[used])
                    if not here.any():
                        break
                    order[here] = np.sign(padded[start[here] + k] - self.codes[k, used[here]])
                less = (order < 0) | (after & (order == 0))
                less &= low < high
                low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
            return low

        first, last = search(False), search(True)
        counts = last - first
        places = np.repeat(first - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        return suffixes[places], np.repeat(used, counts)

    def learn(self, words: list[str]) -> None:
        """Encode distinct words and remember their ids as packed 32-bit numbers."""
        lengths = np.array([len(w) + 1 for w in words])
        text = np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        starts, names = self.occurrences(text)
        sizes = self.lengths[names]
        covered = np.zeros(len(text), dtype=bool)
        covered[starts[sizes == 1]] = True
        unknown = np.flatnonzero(~covered)
        starts = np.concatenate([starts, unknown])
        names = np.concatenate([names, np.full(len(unknown), len(self.order))])
        ends = np.concatenate([starts[: len(sizes)] + sizes, unknown + 1])
        depth = ends - np.repeat(firsts, lengths)[starts]
        by_depth = np.argsort(depth, kind="stable")
        starts, names, ends, depth = starts[by_depth], names[by_depth], ends[by_depth], depth[by_depth]
        last = np.full(len(text) + 1, -1)  # the piece that ends at a position
        back = np.zeros(len(text) + 1, dtype=np.int64)
        is_first = np.zeros(len(text) + 1, dtype=bool)
        is_first[firsts] = True
        cuts = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            start, name, end = starts[low:high], names[low:high], ends[low:high]
            before = np.where(is_first[start], len(self.order), last[start])
            fits = before >= 0
            fits[fits] = self.stay_apart(before[fits], name[fits])
            # Position 0 of a word also ends the separator before it, which is_first hides.
            last[end[fits]], back[end[fits]] = name[fits], start[fits]
        last, back, firsts, ends = last.tolist(), back.tolist(), firsts.tolist(), (firsts + lengths - 1).tolist()
        ids = self.ids.tolist()
        for word, first, at in zip(words, firsts, ends, strict=True):
            out, end = [], at
            while at > first:
                name, start = last[at], back[at]
                if name < len(ids):
                    out.append(ids[name])
                else:
                    out += [self.bytes[b] for b in reversed(word[len(word) - end + start :][:1].encode())]
                at = start
            key = word[1:] if word[0] == SPACE else SPACE + word
            self.known[key] = np.array(out[::-1], dtype=np.int32).tobytes()

    def _run_of_spaces(self, count: int) -> bytes:
        parts, at = [1] * count, 0
        while at < len(parts) - 1:  # equal scores: the first pair that can merge does
            if parts[at] + parts[at + 1] in self.spaces:
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                at = max(at - 1, 0)
            else:
                at += 1
        return np.array([self.spaces[n] for n in parts], dtype=np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of every text."""
        split = [(self.prefix + t.replace(" ", SPACE)).split(SPACE) if t else [] for t in texts]
        # Words after a space are known by themselves, a first word without one as "▁word".
        first = [words[0] if words else "" for words in split]
        split = [words[1:] for words in split]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*split) - self.known.keys() - {""}
        new = sorted({SPACE + w for w in new} | {w for w in first if w and SPACE + w not in self.known})
        # Words don't depend on each other, so a text of many new ones is learned in runs.
        ends = np.cumsum([len(w) + 1 for w in new], dtype=np.int64)
        low = 0
        while low < len(new):
            reached = ends[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(ends, reached + INDEXED, side="right")))
            self.learn(new[low:high])
            low = high
        bare = np.array([self.spaces[1]], dtype=np.int32).tobytes()
        out = []
        for start, words in zip(first, split, strict=True):
            parts, spaces = [self.known[SPACE + start]] if start else [], 0
            if "" not in words:
                parts += map(self.known.__getitem__, words)
                words = []
            for word in words:
                if not word:
                    spaces += 1
                    continue
                found = self.known[word]
                if spaces:
                    if found[:4] == bare:  # the word's own space joins the run
                        spaces, found = spaces + 1, found[4:]
                    parts.append(self._run_of_spaces(spaces))
                    spaces = 0
                parts.append(found)
            if spaces:
                parts.append(self._run_of_spaces(spaces))
            out.append(np.frombuffer(b"".join(parts), dtype=np.int32))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; other ids than pieces and bytes give nothing."""
        if not hasattr(self, "parts"):
            self.parts = [p.replace(SPACE, " ").encode() if p else b"" for p in self.text]
            for value, i in self.bytes.items():
                self.parts[i] = bytes([value])
        text = b"".join([self.parts[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[len(self.prefix) :] if text.startswith(" ") else text


_MODELS: dict[int, PieceModel] = {}


def _model(serialized: bytes) -> PieceModel:
    key = hash(serialized)
    if key not in _MODELS:
        _MODELS[key] = PieceModel(serialized)
    return _MODELS[key]


#: Bytes of text encoded together; their ids are Python objects of many times the size.
ENCODED_BYTES = 1 << 19


def encode_texts(documents: DataFrame, serialized: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text with a SentencePiece model, given as its file's bytes.

    Returns ``(id_column, n_tokens, token_ids, restored)`` per row; ``restored`` says that
    decoding the ids gives the text back (U+2581 comes back as a space). Null and empty
    texts have no ids and count as restored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(serialized)
        for batch in batches:
            for part in runs_of_rows(batch, "text", ENCODED_BYTES):
                texts = [x or "" for x in part.column("text").to_pylist()]
                ids = model.encode(texts)
                restored = [model.decode(x) == t.replace(SPACE, " ") for x, t in zip(ids, texts, strict=True)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(ends).astype(np.int64)), lists, pa.array(restored, pa.bool_())],
                    ["id", "n_tokens", "token_ids", "restored"],
                )

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(tidy(run), f"id {kind}, n_tokens bigint, token_ids array<int>, restored boolean")
    return found.withColumnRenamed("id", id_column)
