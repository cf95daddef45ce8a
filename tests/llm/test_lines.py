import hashlib
from collections import defaultdict

from seiscope.llm.lines import deduplicated_lines, without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def expected(rows):
    """Brute force over (doc_id, text)."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    ids = lambda i: (i is None, i or 0)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(ids(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or ids(doc_id) == min(holders[key(x)])]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


def test_repeated_lines_stay_in_their_first_document(spark):
    shared, accented = "A line that many hold", "ÉCOLE de la ligne"
    rows = [(i, f"own {i}\n  {shared.upper() if i % 3 else shared}\t\nshort\n{accented}\n{shared}") for i in range(40, 0, -1)]
    rows += [(100, "\n".join([shared] * 200 + ["another long line"])), (101, f"école de la ligne\n{accented}\n"), (102, "another long line")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted([(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()], key=repr)
    assert got == expected(rows)


def test_odd_rows(odd_docs, no_docs):
    got = without_repeated_lines(odd_docs)
    assert set(odd_docs.columns) < set(got.columns)
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted([(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()], key=repr) == expected(rows)
    assert without_repeated_lines(no_docs).count() == 0


def test_real_documents(spark, mid_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()]
    want = [(a, b, c, hashlib.sha256(t.encode()).hexdigest()) for a, b, c, t in expected(rows)]
    assert sorted([tuple(r) for r in deduplicated_lines(spark, mid_dir).collect()], key=repr) == sorted(want, key=repr)
    assert sum(r[2] for r in want) > 0
