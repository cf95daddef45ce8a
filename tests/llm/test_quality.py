from pyspark.sql import functions as F

from seiscope.llm import quality


def test_real_documents(spark, data_root):
    """Fitted on half of the labels and judged on the other half."""
    path = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{path}/documents.parquet"), spark.read.parquet(f"{path}/labels.parquet")
    found = quality.judged(docs, labels.where("doc_id % 2 = 0"), F.col("source"), F.col("lang"))
    rows = found.join(labels.where("doc_id % 2 = 1"), "doc_id").select("keep", (labels.quality == 1).alias("fine"), labels.toxic).collect()
    clean = [r.keep for r in rows if r.fine and not r.toxic]
    assert sum(clean) / len(clean) > 0.98
    # About a tenth of the labels are wrong: those texts hold no insult.
    assert sum(not r.keep for r in rows if r.toxic) / sum(r.toxic for r in rows) > 0.85
    assert sum(not r.keep for r in rows if not r.fine) / sum(not r.fine for r in rows) > 0.9


def test_small_sites_follow_the_others(spark, prose):
    """A made-up corpus: one site writes nothing but shouting, others never do."""
    text = lambda i, bad: prose(i, 60).upper() if bad else prose(i, 60)
    rows = [(i, text(i, i % 4 == 0), f"s{i % 4}", "a") for i in range(400)]
    rows += [(1000, text(1000, False), "s0", "new"), (1001, text(1001, False), "unseen", "a"), (1002, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string, path string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(300)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.judged(docs, labels, F.col("site"), F.col("path")).collect()}
    assert len(got) == len(rows)
    assert all(got[i].keep == (i % 4 != 0) for i in range(400))
    assert got[1000].path_bad > 0.6 > 0.4 > got[1001].path_bad > got[1].path_bad


def test_odd_rows(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", F.lit(1).alias("quality"), F.lit(None).cast("int").alias("toxic"))
    for given in (labels, labels.limit(0)):
        got = quality.judged(odd_docs, given, F.col("source"), F.col("lang")).collect()
        assert len(got) == odd_docs.count() and all(r.keep for r in got)
    assert quality.judged(no_docs, labels, F.col("source"), F.col("lang")).count() == 0
