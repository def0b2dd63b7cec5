import random
import zlib
from collections import Counter, defaultdict

from slotwise.llm.mixing import mix_sources
from slotwise.llm.sharding import best_fit, even_bins, shard_documents


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 60) for _ in range(3000)), reverse=True)
    rooms, want = [], []
    for size in sizes:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
        i = min(fits)[1] if fits else len(rooms)
        rooms += [] if fits else [100]
        rooms[i] -= size
        want.append(i)
    assert best_fit(sizes, 100) == want
    assert max(even_bins(sizes, 7)) == 6 and even_bins([], 3) == []


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(2)
    texts = ["é" * rng.randint(0, 400) + str(i) for i in range(3000)] + [None, "", "x" * 5000]
    texts += ["same text"] * 200 + ["too many" * 20] * 2500
    rows = [(i, t, 1, "s") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int, key string")
    got = shard_documents(df.repartition(4), shards=8).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    sizes, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id] or ""].add(r.shard)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) < 0.03 * max(sizes.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {t for t, s in shards.items() if len(s) > 1} <= {"too many" * 20}
    assert shard_documents(df.limit(0)).collect() == []


def test_budgets_follow_weights_and_pass_shortages_to_siblings_first(spark):
    counts = {("web", "en", "a"): 3000, ("web", "en", "b"): 100, ("web", "de", "a"): 2000, ("books", "en", "c"): 50, (None, "en", "a"): 1}
    rows = [(f"{k}{i}", *k, 10, 5) for k, n in counts.items() for i in range(n)]
    df = spark.createDataFrame(rows, "doc_id string, domain string, lang string, source string, n int, copies int")
    got = mix_sources(df, ["domain", "lang", "source"], "n", 0.5, {"domain": {"web": 3.0}}, epochs=2, seed=1).collect()
    used = Counter()
    for r in got:
        used[r.domain, r.lang, r.source] += r.copies * r.n
    budget = sum(counts.values()) * 10 * 0.5  # 25755: small domains give all they can, twice
    web = (budget - 1000 - 20) / 2
    want = {("web", "en", "b"): 2000, ("web", "en", "a"): web - 2000, ("web", "de", "a"): web, ("books", "en", "c"): 1000, (None, "en", "a"): 20}
    assert set(used) == set(want)
    assert all(0 <= used[k] - want[k] < 10 for k in want)
    assert mix_sources(df.limit(0), ["lang"], "n").collect() == []
    again = mix_sources(df.repartition(7), ["domain", "lang", "source"], "n", 0.5, {"domain": {"web": 3.0}}, epochs=2, seed=1)
    assert sorted(map(str, got)) == sorted(map(str, again.collect()))


def test_a_very_long_document_leaves_no_budget_unused(spark):
    rows = [(f"{source}{i}", f"s{source}", 1000 if i == 0 else 10) for source in range(20) for i in range(101)]
    df = spark.createDataFrame(rows, "doc_id string, source string, n int")
    used, longest = Counter(), Counter()
    for r in mix_sources(df, ["source"], "n", 0.5).collect():
        assert r.copies == 1
        used[r.source] += r.n
        longest[r.source] = max(longest[r.source], r.n)
    assert len(used) == 20 and all(1000 <= used[k] < 1000 + longest[k] for k in used)
    # Whole epochs only: no document gets one more copy, also if it has no tokens.
    even = mix_sources(df.unionByName(df.limit(5).selectExpr("'e' || doc_id AS doc_id", "source", "0 AS n")), ["source"], "n", 3.0, epochs=3)
    assert {r.copies for r in even.collect()} == {3}


def test_mixture_keeps_columns_named_like_working_ones(spark):
    rows = [(i, f"s{i % 3}", 10, f"a{i}", f"b{i}", i) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id long, source string, n int, _tokens string, _range string, _level0 long")
    mixed = mix_sources(df, ["source"], "n", weights={"source": {"s0": 3.0}})
    assert mixed.columns == [*df.columns, "copies"]
    got = mixed.collect()
    assert all(tuple(r)[:-1] == rows[r.doc_id] for r in got)
    assert sum(r.copies for r in got if r.source == "s0") == 36
