import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.llm.fill_in_middle import ByteIndex, fill_in_middle, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def made_up_texts():
    """Random mixtures of one- to four-byte characters and white space, and odd texts."""
    rng = random.Random(8)
    letters = ["a", "b", "é", "€", "한", "😀", " ", "\n", "\t", "\v", " ", "<", ">"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(400)]
    return [*texts, None, "", " ", " \n ", "x", "😀", "tail  ", "has <S> inside", "a <P", "M> b", "long words " * 30_000]


def by_hand(key, text, units):
    """n, form, prefix and middle characters and output, cut in characters."""
    text = text or ""
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    parts = TOKEN.findall(text) if units == "words" else list(text)
    n = len(parts)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(parts[:low]), "".join(parts[low:high]), "".join(parts[high:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("units", ["words", "characters"])
def test_examples_equal_cuts_in_characters_and_can_be_undone(spark, units):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    found = fill_in_middle(df.repartition(3), units=units).withColumn("back", restored(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in found.collect()}
    assert len(rows) == len(texts)
    assert {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(i, text, units)
        assert r.back == (text or "")


def test_index_converts_every_place_both_ways():
    text = "aé€ 😀b한\n"
    index = ByteIndex(np.frombuffer(text.encode(), dtype=np.uint8))
    assert len(index) == len(text)
    for cut in range(len(text) + 1):
        at = len(text[:cut].encode())
        assert index.to_bytes(cut) == at
        assert index.to_characters(at) == cut


def test_missing_ids_repeated_rows_and_no_rows(spark):
    kind = "doc_id long, text string"
    rows = [(None, "one two three")] * 2 + [(3, "four five")] * 2
    got = fill_in_middle(spark.createDataFrame(rows, kind), percent=100).collect()
    assert len(got) == 4 and len(set(got)) == 2
    assert fill_in_middle(spark.createDataFrame([], kind)).collect() == []
