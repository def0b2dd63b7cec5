import os
import random

import sentencepiece

from slotwise.llm.queries import tokenizer_model
from slotwise.llm.token_counts import count_tokens


def made_up_texts():
    rng = random.Random(4)
    parts = ["the", "The", "token", "izer", " ", "  ", "     ", "\n", "\n\n", "\t", "é", "한국", "😀", "▁", "▁▁", "<s>", "</s>", "<0x0A>", "12,5", "...", "====", "\x00", "\r\n", "数据"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    return [*texts, None, "", " ", "▁", "   ", "a ", " a", "x" * 5000, "word " * 4095, "word " * 4097, "\n" * 9]


def test_counts_equal_those_of_the_library(spark):
    texts = made_up_texts()
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string")
    got = {r.doc_id: r for r in count_tokens(df.repartition(3), tokenizer_model()).collect()}
    for i, text in enumerate(texts):
        count = len(library.encode(text or ""))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), count, count > 4096), repr(text)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    kind = "doc_id long, text string"
    rows = [(1, "same text"), (1, "same text"), (None, "other")]
    got = count_tokens(spark.createDataFrame(rows, kind), tokenizer_model(), limit=1).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.over_limit) for r in got) == [(0, 1, False), (1, 2, True), (1, 2, True)]
    assert count_tokens(spark.createDataFrame([], kind), tokenizer_model()).collect() == []
