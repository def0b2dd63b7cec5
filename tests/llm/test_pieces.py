import os
import random

import sentencepiece

from slotwise.llm.pieces import PieceModel, encode_texts


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_those_of_the_library(spark):
    rng = random.Random(8)
    parts = ["the", "ing", "é", "日本", "\U0001f600", " ", "  ", "     ", "\n", "\t", "Un", "believ", "able", "1", "00", "!!", ".",
             "▁", "token", "ization", "x", "aaaa", "\0", "ß", "Straße", "http://", "co", "=="]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += [None, "", " ", "z" * 3000, " " * 70, " lead and trail ", "word " * 50_000]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    data = open(model_file(), "rb").read()
    got = {r.doc_id: r for r in encode_texts(rows, data).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    for i, text in enumerate(texts):
        assert got[i].token_ids == library.encode(text or ""), repr(text)[:200]
        assert got[i].n_tokens == len(got[i].token_ids) and got[i].restored
    assert encode_texts(rows.limit(0), data).collect() == []


def test_decoding_other_ids():
    import numpy as np

    model = PieceModel(open(model_file(), "rb").read())
    assert model.decode(np.array([1, 2])) == ""
