"""The whole chain from documents to token files, on odd rows and on no rows."""

import random

import corpus_pipeline
from attainment.llm import simhash


def written(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "A benchmark item that only one of the documents repeats word by word")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_odd_rows(spark, table, odd, scratch_dir):
    pick = random.Random(7)
    prose = lambda: " ".join("".join(pick.choices("abcdefgh", k=pick.randrange(2, 9))) for _ in range(90))
    rows = [(i, prose()) for i in range(100, 160)]
    # Made up for the test: a repeated row, two texts under one id, copies without id, benchmark text.
    rows += [rows[3], (200, prose()), (200, prose()), (None, rows[5][1]), (None, prose()),
             (300, "so: a benchmark item that only one of the documents repeats word by word, " + prose())]
    docs = table(rows, source=lambda i: None if i % 9 == 0 else "s").unionByName(odd)
    folder = written(spark, scratch_dir, docs, [])  # without ratings every document passes the first stage
    placed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in placed}
    assert 300 not in ids and len(ids & set(range(100, 160))) > 20  # the mix leaves out a part of a large source
    starts = sorted((r.start, r.n_tokens) for r in placed)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    again = lambda: sorted(map(str, simhash.without_near_duplicates(docs.repartition(5)).collect()))
    assert again() == again() == sorted(map(str, kept.collect()))
    rows_kept = kept.collect()
    assert [sum(r.doc_id == i for r in rows_kept) for i in (103, 105, 200)] == [1, 1, 2]
    assert not any(r.doc_id is None and r.text == rows[5][1] for r in rows_kept)


def test_no_rows(spark, odd, scratch_dir):
    assert corpus_pipeline.run(spark, written(spark, scratch_dir, odd.limit(0), [])).count() == 0
