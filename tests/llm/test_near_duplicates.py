import random
import re

from slotwise.llm import near_duplicates as module
from slotwise.llm.components import connected_components
from slotwise.llm.near_duplicates import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def smallest_reachable(ids, links):
    best = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            changed |= best[a] != low or best[b] != low
            best[a] = best[b] = low
    return best


def made_up_texts():
    """Random words: unrelated texts, edited copies, chains of edits and a shared passage."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(900)]
    passage = [rng.choice(words) for _ in range(60)]
    texts = [None, "", " \n\t", "one", "One ", "one two", "ÄB c", "äb c", "a b c d e", "A b c d e"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(6, 120))]
        texts += [" ".join(base), " ".join(base).upper()]
        for _ in range(rng.randint(0, 12)):
            for _ in range(rng.randint(1, 3)):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    texts += [" ".join(passage + [rng.choice(words) for _ in range(rng.randint(2, 60))]) for _ in range(40)]
    texts.append(" ".join(rng.choice(words) for _ in range(30000)))
    texts.append(texts[-1] + " end")
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i * 3 + 1, t, "x", 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, size string, sketch int")
    sets = {i: shingles(t) for i, t, *_ in rows}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = smallest_reachable(sets, links)
    got = near_duplicates(df.repartition(5)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == want
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_texts_just_below_the_threshold_are_not_held_against_every_near_copy(spark, monkeypatch):
    # Made-up words: 150 close copies of one text, and 60 whose edits take them out of reach.
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    places = range(2, 148, 6)

    def edited(count):
        words = list(base)
        for place in rng.sample(places, count):
            words[place] = f"x{rng.randrange(4)}"
        return " ".join(words)

    texts = [" ".join(base), *(edited(rng.randint(1, 3)) for _ in range(150))]
    texts += [edited(rng.randint(5, 7)) for _ in range(60)]
    sets = dict(enumerate(map(shingles, texts)))
    pairs = [(a, b) for a in sets for b in sets if a < b]
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    compared, confirm = [], module._links

    def counted(likely, *rest):
        compared.append(likely.count())
        return confirm(likely, *rest)

    monkeypatch.setattr(module, "_links", counted)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == smallest_reachable(sets, links)
    assert compared[1] < 5 * len(texts)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (1, 1, True), (1, 1, True), (2, 1, False)
    ]
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000 + i, 999) for i in range(1, 50)] + [(1001, 1001), (5000, None)]
    df = spark.createDataFrame(chain + star, "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 0 for i in range(201)}, **{i: 999 for i in [999, *range(1001, 1050)]}}
