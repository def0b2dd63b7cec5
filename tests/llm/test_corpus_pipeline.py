import os

import corpus_pipeline


def test_odd_rows_pass_all_stages(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, source)
        assert after.columns == columns, name
        before, docs = docs, spark.createDataFrame(after.collect(), docs.schema)
        assert 0 < docs.count() <= 4 * before.count(), name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, source)
    assert last.where("NOT restored").isEmpty() and last.count() == docs.count()
    empty = docs.limit(0)
    assert all(stage(spark, empty, source).isEmpty() for _, stage in corpus_pipeline.STAGES)


def test_repeated_rows_and_clashing_columns(spark):
    # Texts and extra columns are made up for this test.
    a, b = (" ".join(f"{start}{i}" for i in range(40)) for start in "ab")
    rows = [(1, a), (1, a), (2, a), (3, b), (None, b + " more"), (4, None)]
    kind = "doc_id long, text string, lang string, source string, n_chars int, id int, row int, copies int, kept string, rows int, _id int"
    docs = spark.createDataFrame([(i, t, "en", "web", 7, n, n, n, "x", n, n) for n, (i, t) in enumerate(rows)], kind)
    stages = dict(corpus_pipeline.STAGES)
    single = stages["near duplicates"](spark, docs, "")
    assert single.columns == docs.columns
    kept = single.collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, b + " more"), (1, a), (3, b), (4, "")]
    assert all(r.id == r.row == r.copies == r.rows == r["_id"] and r.kept == "x" for r in kept)
    mixed = stages["mixture"](spark, single, "")
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(kept) and mixed.where("doc_id IS NULL OR doc_id IN (1, 3)").count() >= 2
