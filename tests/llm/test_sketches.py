import hashlib

from pyspark.sql import functions as F

from seiscope.llm import sketches


def edits(rows):
    """Brute force: (doc_id, n_chars, digest of the edited text) over (doc_id, text)."""
    order = sorted({(i is None, i or 0, t or "") for i, t in rows})
    out = []
    for doc_id, text in rows:
        text = text or ""
        later = order[(order.index((doc_id is None, doc_id or 0, text)) + 1) % len(order)][2]
        k = len(text) // 4
        out.append((doc_id, len(text), hashlib.sha256((text[: len(text) - k] + later[:k]).encode()).hexdigest()))
    return sorted(out, key=repr)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_real_documents(spark, mid_dir):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect())
    got = sketches.document_fingerprints(spark, mid_dir).collect()
    assert sorted([(r.doc_id, r.n_chars, r.edited_sha256) for r in got], key=repr) == edits(docs)
    near = {r.doc_id: r for r in got}
    errors = []
    for (a, text), (_, later) in zip(docs, docs[1:]):
        x, y = shingles(text), shingles(later)
        if min(len(x), len(y)) > 200:
            errors.append(abs(len(x & y) / min(len(x), len(y)) - near[a].near_next))
            assert near[a].near_edited > 0.5
    assert sum(errors) / len(errors) < 0.02
    by_text = {}
    for doc_id, text in docs:
        by_text.setdefault(text, set()).add(near[doc_id].fingerprint)
    assert all(len(v) == 1 for v in by_text.values())


def test_odd_rows(odd_docs, no_docs):
    got = sketches.compare_with_edits(odd_docs).collect()
    rows = [(r.doc_id, r.text) for r in odd_docs.where("doc_id is not null").collect()]
    assert len(got) == odd_docs.count()
    assert {(r.doc_id, r.n_chars) for r in got if r.doc_id is not None} == {(i, len(t or "")) for i, t in rows}
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert sketches.compare_with_edits(no_docs).count() == 0


def test_sketches_merge(spark):
    """Containment of a short text in one that holds it, from sketches alone."""
    words = [f"w{i}" for i in range(4000)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[500:1500]))], "long string, short string")
    both = sketches.with_sketch(sketches.with_sketch(df, F.col("long"), "a"), F.col("short"), "b")
    row = both.select("a", "b", sketches.containment(F.col("a"), F.col("b")).alias("c")).first()
    assert row.c > 0.99 and len(row.b) < len(row.a) / 3
