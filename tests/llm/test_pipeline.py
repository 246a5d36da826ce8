import corpus_pipeline
from corpus_pipeline import benchmark_decontamination, near_duplicates
from samples import documents, frame


def test_one_row_of_each_group_stays_whatever_its_doc_id(spark):
    # Made-up texts: each letter stands for one group of copies.
    text = {c: " ".join(f"{c}{i}" for i in range(30)) for c in "abcd"}
    rows = [(None, "a"), (5, "a"), (3, "a"), (None, "b"), (None, "b"), (7, "c"), (7, "c"), (7, "d"), (None, None), (None, None)]
    docs = frame(spark, [(i, text.get(c), "en", "s", c, 1) for i, c in rows])
    got = [(row.doc_id, row.id) for row in near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(3, "a"), (None, "b"), (7, "c"), (7, "d"), (None, None), (None, None)], key=str)


def test_only_the_leaking_row_goes(spark, tmp_path):
    # A made-up question, in documents that share their doc_id or have none.
    question = "A farmer walks 12 miles to the old market and sells 30 baskets of green apples before noon each day"
    spark.createDataFrame([(1, question)], "item_id LONG, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    plain = "Nothing of this kind stands in any of the other rows that came along with it"
    rows = [(i, text, "en", "s", "clash", n) for n, (i, text) in enumerate([(None, plain), (None, question), (4, plain), (4, question), (5, None)])]
    docs = frame(spark, rows).withColumnRenamed("id", "row_number")
    docs.write.parquet(str(tmp_path / "docs"))
    for given in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        got = benchmark_decontamination(spark, given, str(tmp_path))
        assert got.columns == docs.columns
        assert sorted((row.n, row.row_number) for row in got.collect()) == [(0, "clash"), (2, "clash"), (4, "clash")]


def test_all_stages(spark, tmp_path):
    spark.createDataFrame([], "item_id LONG, text STRING").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [row for row in documents(n=200) if row[1] and len(row[1].split()) > 60]
    frame(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 0 < len(got) <= len(rows)
    assert len({row.doc_id for row in got}) == len(got)
