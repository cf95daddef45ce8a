from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, mid_dir), "test_stage")
        assert docs.columns == columns
        left = docs.count()
        assert 0.5 * n < left <= n, name
        n = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert packed.select("doc_id").distinct().count() == n


def test_odd_rows(odd_docs, spark, mid_dir, prose):
    """Made-up rows with nulls, copies, and columns named like those that the stages add."""
    names = ["score", "lang_pred", "n_lines", "n_dropped", "fingerprint", "component_id", "id_", "row_", "split_"]
    learned = [(1000 + i, prose(i, 60), "en", None, None, None) for i in range(40)] + [(50, prose(99, 30), "en", "s", None, None)] * 2
    docs = odd_docs.union(spark.createDataFrame(learned, odd_docs.schema)).drop("length")
    docs = docs.select("*", *[F.concat_ws("/", F.lit(n), "doc_id").alias(n) for n in names])
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, mid_dir), "test_stage")
        assert docs.columns == columns
    rows = docs.collect()
    for r in rows:
        assert r.text and all(r[n] == "/".join([n, str(r.doc_id)] if r.doc_id is not None else [n]) for n in names)
    ids = [r.doc_id for r in rows]
    assert ids.count(50) == 2 and set(range(1000, 1040)) <= set(ids)
    assert 5 in ids and 6 not in ids  # copies under two ids
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert packed.where("piece = 0").count() == len(rows)
