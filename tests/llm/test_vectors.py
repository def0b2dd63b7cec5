import math
import random

from slotwise.llm.inner_products import largest_products
from slotwise.llm.similar_vectors import similar_vectors
from tests.llm.test_near_duplicates import smallest_reachable


def made_up_vectors(n=700, dims=12):
    """Random clusters with near and exact copies, plus unusable vectors."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        if i and rng.random() < 0.6:
            base = rng.choice(rows)[1]
            noise = rng.choice([0.0, 0.02, 0.1, 0.2])
            rows.append((i, [x + rng.gauss(0, noise) for x in base], rng.randint(0, 1)))
        else:
            rows.append((i, [rng.gauss(0, 0.5) for _ in range(dims)], rng.randint(0, 1)))
    odd = [None, [0.0] * dims, [math.nan] * dims, [1.0, None], [math.inf, 1.0], []]
    rows += [(n + i, x, 1) for i, x in enumerate(odd)]
    return rows + [(n + 10, rows[0][1], None), (n + 11, [1e-200, 1e-200], 1), (n + 12, [1e200, 1e200], 1)]


def usable(x):
    return bool(x) and all(v is not None and math.isfinite(v) for v in x)


def test_links_equal_those_of_all_pairs(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, unit string")
    good = {}
    for i, x, label in rows:
        top = max(map(abs, x)) if usable(x) else 0
        if top and label is not None:
            length = math.sqrt(sum((v / top) ** 2 for v in x))
            good[i] = ([v / top / length for v in x], label)
    links = [
        (a, b) for a, (x, p) in good.items() for b, (y, q) in good.items()
        if a != b and p == q and sum(map(lambda v, w: v * w, x, y)) >= 0.93
    ]
    want = smallest_reachable([r[0] for r in rows], links)
    got = {r.vec_id: r for r in similar_vectors(df.repartition(6)).collect()}
    assert len(got) == len(rows)
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_links for i, r in got.items()} == {i: sum(a == i for a, _ in links) for i in want}


def test_products_equal_those_of_all_pairs(spark):
    rows = made_up_vectors()
    rows = [r for r in rows if r[0] != 712] + [(900, [1.0, 2.0], 0)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    whole = {i: [math.floor(256 * v) for v in x] for i, x, _ in rows if usable(x)}
    want = {}
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(map(lambda v, w: v * w, whole[q], x)), i) for i, x in whole.items() if i != q)
            want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:5])}
    got = largest_products(df.repartition(3), df.where("vec_id % 50 = 0")).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want


def test_empty_tables_give_no_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert similar_vectors(df).collect() == []
    assert largest_products(df, df).collect() == []


def test_no_row_vanishes_when_an_id_repeats(spark):
    rows = [(1, [1.0, 0.0], 1), (1, None, 1), (1, [0.0, 0.0], 1), (2, [1.0, 0.0], 1), (None, None, 1), (None, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id or 0) for r in similar_vectors(df).collect())
    assert got == [(0, 0, 0), (0, 0, 0), (1, 0, 1), (1, 0, 1), (1, 1, 1), (2, 1, 1)]
