"""Personal data in texts: fixed patterns plus contexts learned from what they find.

E-mail addresses, IP addresses, payment card and phone numbers are found by their form.
They are the seeds of a bootstrapped search, for texts often announce such values: by a
label ("mail:", "account =") or by the two words before or after them ("write to ...").
These patterns and the values beside them form a graph. Patterns that mostly stand beside
known identifiers become trusted, their other values become likely identifiers, and these
in turn support further patterns, for a few rounds. Values beside trusted patterns that no
fixed form covers are reported as kind ``id``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.words import tidy
from slotwise.session import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A match can only start where a run of digits does, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LABELLED = re.compile(r"""(?<![^\s"'(,;])([^\s:=#"'(,;]{2,30})\s{0,3}[:=#]\s{0,3}["'(]?([^\s"'(),;]+)""")
_NUMBERED = re.compile(r"""(?<![^\s"'(),;])[^\s"'(),;0-9@]*[0-9@][^\s"'(),;]*""")
#: Characters beside a value in which its two neighbouring words must lie.
_REACH = 64
_IDENTIFIER = re.compile(r"(?=.{6})(?=.*[0-9@])[A-Za-z0-9@._%+/-]+$")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(x), 10)) for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = floor + len(text[floor:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        floor = domain.end() if domain else at + 1
        at = text.find("@", floor)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Sorted ``(start, kind number, end)`` of the values that their form gives away."""
    found = [(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if len(m[0]) >= 14 else ""
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _digest(value: str) -> str:
    """Stands for a value, however long it is; values are only compared."""
    return hashlib.blake2b(value.encode(), digest_size=16).hexdigest()


def _between_words(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Known values and tokens that look like identifiers, with the two words on either side.

    Other tokens are never reported, so they say nothing about a pattern.
    """
    places, at = [(a, b, True) for a, _, b in spans], 0
    for m in _NUMBERED.finditer(text):
        while at < len(spans) and spans[at][2] <= m.start():
            at += 1
        if (at == len(spans) or spans[at][0] >= m.end()) and _IDENTIFIER.match(m[0]):
            places.append((*m.span(), False))
    for start, end, seed in places:
        before = text[max(0, start - _REACH) : start].split()[start > _REACH :][-2:]
        after = text[end : end + _REACH].split()
        after = after[: len(after) - (end + _REACH < len(text))][:2]
        value = _digest(text[start:end])
        for words, label in ((before, "{} {} _"), (after, "_ {} {}")):
            if len(words) == 2:
                yield {"label": _DIGIT.sub("0", label.format(*words).lower()), "value": value, "seed": seed,
                       "likely": True, "open": not seed, "start": start, "end": end}


def _labelled(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Values after labels, to the end of their token; one that overlaps a span is a seed.

    A seed's value is the whole span, since a number may go on after a space. ``open`` says
    that the token has letters or digits outside all spans.
    """
    if not any(mark in text for mark in ":=#"):
        return
    at = 0
    for m in _LABELLED.finditer(text):
        start, end = m.span(2)
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        seed = at < len(spans) and spans[at][0] < end
        value = text[spans[at][0] : spans[at][2]] if seed else m[2]
        rest, done, i = "", start, at
        while i < len(spans) and spans[i][0] < end:
            rest += text[done : spans[i][0]]
            done, i = max(done, spans[i][2]), i + 1
        rest += text[done:end]
        yield {
            "label": _DIGIT.sub("0", m[1].lower()), "value": _digest(value), "seed": seed,
            "likely": bool(_IDENTIFIER.match(m[2])), "open": any(map(str.isalnum, rest)), "start": start, "end": end,
        }


_CONTEXTS = pa.list_(pa.struct([("label", pa.string()), ("value", pa.string()), ("seed", pa.bool_()),
                                ("likely", pa.bool_()), ("open", pa.bool_()), ("start", pa.int64()), ("end", pa.int64())]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, hashes, texts, contexts = [], [], [], []
        for x in batch.column("text"):
            text = x.as_py() or ""
            spans = fixed_spans(text)
            counts.append([sum(k == kind for _, k, _ in spans) for kind in range(4)])
            texts.append(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans))
            hashes.append(hashlib.sha256(texts[-1].encode()).hexdigest())
            contexts.append([*_labelled(text, spans), *_between_words(text, spans)])
        numbers = [pa.array([x[k] for x in counts], pa.int64()) for k in range(4)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_key"), *numbers, pa.array(hashes, pa.string()), pa.array(texts, pa.string()), pa.array(contexts, _CONTEXTS)],
            ["id", "row_key", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "contexts"],
        )


def _trusted_labels(contexts: DataFrame, rounds: int, least: int, share: float) -> DataFrame:
    """Patterns whose distinct values are, by graph scores, identifiers nearly throughout."""
    edges = materialize(contexts.groupBy("label", "value").agg(
        F.max("seed").alias("seed"), F.max("likely").alias("likely")
    ))
    scored = edges.withColumn("trust", F.col("seed").cast("double"))
    for step in range(rounds):
        labels = materialize(scored.groupBy("label").agg(
            F.sum("trust").alias("known"), (F.sum("trust") / (F.count("*") + 1)).alias("score")
        ).where(F.col("known") >= least))
        if step + 1 < rounds:
            # Only likely values that are not known wait for a score; others keep theirs. The
            # mean keeps a value that stands in many places from making all of them trusted.
            open_values = edges.where("likely AND NOT seed")
            means = open_values.join(labels, "label", "left").groupBy("value").agg(
                F.avg(F.coalesce("score", F.lit(0.0))).alias("trust")
            )
            settled = edges.where("seed OR NOT likely").withColumn("trust", F.col("seed").cast("double"))
            scored = settled.unionByName(open_values.join(means, "value"))
    return labels.where(F.col("score") >= share).select("label")


def row_key(id_column: str, text_column: str) -> Column:
    """Tells rows apart, also those that repeat an id with another text."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def find_personal_data(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rounds: int = 3,
    least: int = 5,
    share: float = 0.6,
) -> DataFrame:
    """Find personal data in every whole text.

    Returns ``(id_column, n_email, n_ip, n_card, n_phone, base_sha256, spans, row_key)`` per row:
    counts of the fixed patterns, the SHA-256 of their list, and the list of all spans as
    ``kind:start:end`` in code points, end exclusive, sorted by start and kind. Spans that
    learned patterns add have the kind ``id``; a pattern needs ``least`` known values and a
    score of ``share``. Null texts count as empty; empty texts have no spans.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                             row_key(id_column, text_column).alias("row_key"))
    kind = texts.schema["id"].dataType.simpleString()
    item = "struct<label: string, value: string, seed: boolean, likely: boolean, open: boolean, start: bigint, end: bigint>"
    found = materialize(texts.mapInArrow(
        tidy(_search),
        f"id {kind}, row_key bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string, contexts array<{item}>",
    )).withColumn("row", F.monotonically_increasing_id())
    contexts = found.where(F.size("contexts") > 0).select("row", F.explode("contexts").alias("c")).select("row", "c.*")
    labels = _trusted_labels(contexts, rounds, least, share)
    added = contexts.where("likely AND open").join(labels, "label").groupBy("row").agg(
        F.collect_set(F.concat_ws(":", F.lit("id"), "start", "end")).alias("added")
    )
    spans = F.concat(F.when(F.col("spans") != "", F.split("spans", ",")).otherwise(F.array()), "added")
    order = F.transform(spans, lambda s: F.struct(
        F.split_part(s, F.lit(":"), F.lit(2)).cast("bigint").alias("at"),
        F.array_position(F.array(*map(F.lit, (*KINDS, "id"))), F.split_part(s, F.lit(":"), F.lit(1))).alias("kind"),
        s.alias("span"),
    ))
    merged = F.array_join(F.transform(F.array_sort(order), lambda s: s["span"]), ",")
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_column), "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        F.when(F.col("added").isNull(), F.col("spans")).otherwise(merged).alias("spans"), "row_key",
    )


def _mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans, strict=True):
        if found:
            parts, at = [], 0
            for kind, start, end in (x.split(":") for x in found.split(",")):
                if int(start) >= at:
                    parts += [text[at : int(start)], f"[{kind.upper()}]"]
                at = max(at, int(end))
            text = "".join(parts) + text[at:]
        out.append(text)
    return pd.Series(out, dtype=object)


def mask_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same rows and columns with every found span replaced by its kind in brackets.

    Overlapping spans become one mark, that of the first. Other text, also null and empty
    text, stays as it is.
    """
    spans = find_personal_data(documents, id_column, text_column).where("spans <> ''")
    # Longer than any input column, so these names cannot clash.
    own = "_" * max(map(len, documents.columns))
    key, found = f"{own}key", f"{own}spans"
    spans = spans.select(F.col("row_key").alias(key), F.col("spans").alias(found)).dropDuplicates([key])
    keyed = documents.withColumn(key, row_key(id_column, text_column))
    masked = F.pandas_udf(_mask, "string")(F.col(text_column), F.col(found))
    return keyed.join(spans, key, "left").withColumn(text_column, masked).select(documents.columns)
