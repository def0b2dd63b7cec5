import random
import re
from collections import Counter
from math import isclose, log10

from pyspark.sql import functions as F

from slotwise.llm import language_model


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def steps(text):
    """Every token of a text with the two before it."""
    own = tokens(text)
    return list(zip(["<s>", "<s>", *own], ["<s>", *own], own, strict=False))


class PlainModel:
    """Counts in dictionaries, without an automaton."""

    def __init__(self, texts, orders=2):
        grams = [x for text in texts for x in steps(text)]
        self.counts = [Counter(x[2 - n :] for x in grams) for n in range(orders + 1)]
        self.states = [Counter(x[2 - n : 2] for x in grams) for n in range(orders + 1)]
        self.total = len(grams)
        self.strengths = []
        for n in range(1, orders + 1):
            groups = {}  # the counts of all words or pairs, by binary logarithm
            for count in self.counts[n - 1].values():
                number, total = groups.get(count.bit_length(), (0, 0))
                groups[count.bit_length()] = number + 1, total + count
            self.strengths.append(language_model.strength(list(groups.values()), len(self.counts[n])))

    def weight(self, a, b, c):
        p = (self.counts[0][c,] + 1) / (self.total + len(self.counts[0]) + 1)
        for n, k in enumerate(self.strengths, 1):
            gram = (a, b, c)[2 - n :]
            p = (self.counts[n][gram] + k * p) / (self.states[n][gram[:-1]] + k)
        return p

    def score(self, text):
        return sum(log10(self.weight(*x)) for x in steps(text))


def test_scores_equal_a_plain_count_and_repeats_are_likelier(spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 20_000)
    rng = random.Random(9)
    words = [f"W{i}" for i in range(400)]
    phrase = " ".join(rng.choices(words, k=60))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(600)]
    texts += [phrase] * 30 + [None, "", "unseen words only", "long " * 40_000]
    rows = [(i, t, i % 4 > 0, 0.0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, train boolean, score double")
    got = {r.doc_id: r for r in language_model.score_texts(df.repartition(3), F.col("train")).collect()}
    model = PlainModel([text for _, text, train, _ in rows if train])
    for i, text, train, _ in rows:
        own, r = tokens(text), got[i]
        base = sum(log10((model.counts[0][t,] + 1) / (model.total + len(model.counts[0]) + 1)) for t in own)
        assert (r.learned, r.n_tokens, r.train_tokens) == (train, len(own), model.total)
        assert r.n_known == sum(model.counts[0][t,] > 0 for t in own)
        assert isclose(r.base_score, base, rel_tol=1e-9) and isclose(r.score, model.score(text), rel_tol=1e-9), i
    assert got[600].score > got[600].base_score + 20
    assert language_model.score_texts(df.limit(0), F.col("train")).collect() == []


def test_next_words_add_up_to_one_after_every_state(spark):
    known = ["a b a", "b b a c", "a", "c a b"]
    places = [(), ("a",), ("a", "b"), ("b", "b"), ("c", "c"), ("new", "a"), ("new", "new")]
    rows = [(i, text, True) for i, text in enumerate(known)]
    asked = [(before, word) for before in places for word in ("a", "b", "c", "unknown")]
    rows += [(100 + i, " ".join([*before, word]), False) for i, (before, word) in enumerate(asked)]
    df = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = {r.doc_id: r.score for r in language_model.score_texts(df, F.col("train")).collect()}
    model = PlainModel(known)
    for i, (before, word) in enumerate(asked):
        assert isclose(got[100 + i], model.score(" ".join([*before, word])), rel_tol=1e-9)
    for before in places:
        last = ("<s>", "<s>", *before)[-2:]
        assert isclose(sum(model.weight(*last, w) for w in ("a", "b", "c", "unknown", None)), 1.0)


def test_unseen_texts_are_likelier_than_under_pairs_or_words_alone(spark):
    rng = random.Random(3)
    follows = {}

    def sentence():
        a, b, out = 0, 0, []
        for _ in range(40):
            likely = follows.setdefault((a, b), rng.sample(range(30), 2))
            a, b = b, rng.choice(likely)
            out.append(f"w{b}")
        return " ".join(out)

    texts = [sentence() for _ in range(800)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scored = language_model.score_texts(df, F.col("doc_id") % 5 > 0).where("NOT learned")
    whole, words = scored.agg(F.sum("score"), F.sum("base_score")).first()
    pairs = PlainModel([t for i, t in enumerate(texts) if i % 5], orders=1)
    assert whole > sum(pairs.score(t) for i, t in enumerate(texts) if i % 5 == 0) > words
