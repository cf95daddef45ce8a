from collections import Counter

from pyspark.sql import functions as F

from seiscope.llm import decontamination as dc


def shingles(text, n=5):
    words = (text or "").lower().split()
    return [tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []


def expected(docs, items):
    """Brute force over every window: best similarity of each document and item."""
    out = {}
    for doc_id, text in docs:
        own = shingles(text)
        known = set(own)
        for item_id, item in items:
            want = Counter(shingles(item))
            n = sum(want.values())
            if not n or len(known & want.keys()) < 0.5 * len(want):
                continue
            size = min(n, len(own))  # a shorter document is one window
            best = max(2 * sum((Counter(own[s : s + size]) & want).values()) / (n + size) for s in range(len(own) - size + 1))
            if best >= 0.8:
                out[doc_id, item_id] = round(best, 6)
    return out


def found(df):
    return {(r.doc_id, r.item_id): round(r.similarity, 6) for r in df.collect()}


def test_real_documents(spark, mid_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/benchmark.parquet").select("item_id", "text").collect()]
    want = expected(docs, items)
    assert want and found(dc.contaminated_documents(spark, mid_dir)) == want


def test_changed_passages(spark, prose):
    item = prose(11, 50).split()
    around = prose(12, 300)
    forms = {
        1: item, 2: item[:20] + ["new"] + item[21:], 3: item[:25] + ["two", "more"] + item[25:], 4: item[25:] + item[:25],
        5: item[3:], 6: item[:12] + ["a"] + item[13:30] + ["b"] + item[31:44] + ["c"] + item[45:], 7: item[:30], 8: [w.upper() for w in item],
    }
    docs = [(k, f"{around}\n {'  '.join(v)}\t{around}") for k, v in forms.items()] + [(9, around), (10, " ".join(item))]
    items = [(1, " ".join(item)), (2, prose(13, 20)), (3, "only three words"), (4, None), (5, " "), (1, " ".join(item))]
    make = lambda rows, names: spark.createDataFrame(rows, names)
    got = found(dc.contaminated(make(docs + [(11, "Only three  words")], "doc_id long, text string"), make(items, "item_id long, text string")))
    assert got == expected(docs + [(11, "Only three  words")], items)
    assert {1, 2, 8, 10, 11} <= {d for d, _ in got} and not {7, 9} & {d for d, _ in got}


def test_documents_shorter_than_the_item(spark, prose):
    item = prose(21, 38).split()
    parts = {1: item[:-2], 2: item[3:], 3: item[:27], 4: item[:26], 5: item[:20], 6: item[:15] + ["new"] + item[16:-1], 7: item}
    docs, items = [(k, " ".join(v)) for k, v in parts.items()], [(1, " ".join(item)), (2, prose(22, 30))]
    rows = dc.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = expected(docs, items)
    assert found(rows) == want and {(1, 1), (2, 1), (3, 1), (7, 1)} <= want.keys() and (5, 1) not in want
    assert {r.doc_id: (r.start_word, r.n_words) for r in rows.collect()}[1] == (0, 36)


def test_odd_rows(spark, odd_docs, no_docs):
    items = odd_docs.where("length(text) < 1000").select(F.col("doc_id").alias("item_id"), "text", "source")
    got = dc.contaminated(odd_docs, items)
    assert {(5, 5), (5, 6), (6, 5), (10, 5)} <= {(r.doc_id, r.item_id) for r in got.collect()}
    assert dc.contaminated(no_docs, items).count() == 0
    assert dc.contaminated(odd_docs, items.limit(0)).count() == 0
