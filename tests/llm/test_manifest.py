import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from seiscope.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def fold(nodes, place):
    """The top of a tree over ``nodes`` and the siblings of one of them, level by level."""
    beside = []
    while len(nodes) > 1:
        run = place - place % 3
        beside.append((nodes[run:place], nodes[place + 1 : run + 3]))
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        place //= 3
    return nodes[0], beside


def expected(rows, text_now):
    """Every row's proof, worked out one by one."""
    sources = sorted({r.source for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = {s: sorted((r.doc_id is not None, r.doc_id or 0, leaf(r, r.text), i) for i, r in enumerate(rows) if r.source == s) for s in sources}
    subroots = [fold([g[2] for g in groups[s]], 0)[0] for s in sources]
    found = []
    for k, s in enumerate(sources):
        for place, (_, _, own, i) in enumerate(groups[s]):
            beside = fold([g[2] for g in groups[s]], place)[1] + fold(subroots, k)[1]
            top = leaf(rows[i], text_now(rows[i]))
            for left, right in beside:
                top = h(*left, top, *right)
            root = fold(subroots, 0)[0]
            proof = h(*[x for left, right in beside for x in left + right])
            found.append((rows[i].doc_id, own, subroots[k], root, proof, top, top == root))
    return sorted(found, key=str)


def without_breaks(row):
    odd = zlib.crc32(str(row.doc_id).encode()) % 2 if row.doc_id is not None else 1
    return row.text if odd or row.text is None else row.text.replace("\n", "")


def changed():
    return F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))


def test_odd_rows(spark, odd_docs):
    rows = odd_docs.collect()
    found = manifest.proofs(odd_docs, changed()).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, without_breaks)


@pytest.mark.parametrize("sizes", [[1], [1, 1], [1, 3, 4, 28], [81, 1, 82, 2, 9]])
def test_every_shape(spark, sizes):
    texts = [(i * 100 + k, f"line {k}\nend", "en", None if i == 1 else f"s{i}", k) for i, n in enumerate(sizes) for k in range(n)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string, n_chars long")
    found = manifest.proofs(docs, changed()).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs.collect(), without_breaks)


def test_empty_table(no_docs):
    assert manifest.proofs(no_docs, F.col("text")).count() == 0


def test_real_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = manifest.proofs(docs, changed()).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs.collect(), without_breaks)
