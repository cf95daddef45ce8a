import hashlib
import random

import numpy as np

from seiscope.llm import suffixes


def expected(rows):
    """Brute force over (doc_id, text)."""
    first, order = {}, lambda i: (i is None, i or 0)
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            s = data[i : i + 50]
            first[s] = min(first.get(s, order(doc_id)), order(doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < order(doc_id):
                gone[i : i + 50] = b"\1" * 50
        runs = sum(1 for i, g in enumerate(gone) if g and (not i or not gone[i - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def result(df):
    return sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in df.collect()], key=repr)


def test_suffix_array():
    rng = random.Random(7)
    for letters, n in (("a", 60), ("ab", 300), ("abc", 500), ("abcdefgh \0\xff", 3000)):
        text = bytes(ord(rng.choice(letters)) for _ in range(n))
        order = suffixes.suffix_array(np.frombuffer(text, np.uint8)).tolist()
        assert sorted(order) == list(range(n))
        found = [text[i : i + 50] for i in order]
        assert found == sorted(found)
        wanted = np.array(sorted(rng.sample(range(n), n // 4)))
        some = suffixes.suffix_array(np.frombuffer(text, np.uint8), wanted).tolist()
        assert len(set(some)) == len(some) and set(wanted.tolist()) <= set(some)
        assert [text[i : i + 50] for i in some] == sorted(text[i : i + 50] for i in some)


def test_real_documents(spark, small_dir, mid_dir):
    for path in (small_dir, mid_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
        got = sorted([tuple(r) for r in suffixes.deduplicated_passages(spark, path).collect()], key=repr)
        assert got == expected(rows)
        assert sum(r[2] for r in got) > 0


def test_shared_passages(spark, prose, monkeypatch):
    """Passages that overlap, touch, repeat within a document, and vary at their ends; many small buckets."""
    monkeypatch.setattr(suffixes, "BUCKET_BYTES", 3000)
    monkeypatch.setattr(suffixes, "SLICE_CHARS", 2000)
    monkeypatch.setattr(suffixes, "SORTED_BYTES", 700)
    rng = random.Random(2)
    long = prose(50, 400)
    rows = []
    for i in range(60):
        parts = []
        for _ in range(4):
            a = rng.randrange(len(long) - 200)
            parts += [long[a : a + rng.randrange(30, 200)], prose(100 + i, rng.randrange(0, 12)), "é"]
        rows.append((rng.randrange(40) * 3, "".join(parts)))
    rows += [(500, "a" * 300), (501, "a" * 49), (502, "a" * 50), (503, "ab" * 60), (504, "ba" * 60)]
    assert result(suffixes.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))) == expected(rows)


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert result(suffixes.without_repeated_passages(odd_docs)) == expected(rows)
    assert suffixes.without_repeated_passages(no_docs).count() == 0


def test_one_letter_gives_few_pieces():
    text = np.frombuffer(b"x" * 400_000, np.uint8)
    start, end, anchor = suffixes.pieces(text, np.array([200_000, 400_000]))
    assert len(start) == 2 * 1000 and len(set(anchor.tolist())) == 1
    assert (end - start).max() < 256 and end.max() == 400_000
