import random

import numpy as np
import xxhash

from seiscope.llm import simhash
from seiscope.llm.graph import component_roots


def slow_simhash(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({c: 32 for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """Brute force: component of each fingerprint."""
    values = sorted(set(prints))
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for b in values[:i]:
                if (a ^ b).bit_count() <= radius and label[a] != label[b]:
                    low, high = sorted((label[a], label[b]))
                    label = {k: low if v == high else v for k, v in label.items()}
                    changed = True
    return label


def expected(rows, radius=4):
    prints = [slow_simhash(t) for _, t in rows]
    label = groups(prints, radius)
    least = {}
    for (doc_id, _), p in zip(rows, prints):
        if doc_id is not None:
            least[label[p]] = min(doc_id, least.get(label[p], doc_id))
    return sorted([(i, f"{p:016x}", least.get(label[p])) for (i, _), p in zip(rows, prints)], key=repr)


def test_near_pairs_equals_all_pairs():
    rng = np.random.default_rng(3)
    for radius in (0, 1, 3, 4, 7, 9):
        base = rng.integers(0, 2**63, 30, dtype=np.uint64)
        flips = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)) for n in rng.integers(1, 9, 300)]
        values = base[rng.integers(0, 30, 300)] ^ np.array(flips, np.uint64)
        bucket = np.sort(rng.integers(0, 3, 300))
        got = {(int(a), int(b)) for x, y in simhash.near_pairs(values, np.searchsorted(bucket, bucket, "right"), radius) for a, b in zip(x, y)}
        want = {
            (i, j)
            for i in range(300)
            for j in range(i + 1, 300)
            if bucket[i] == bucket[j] and int(values[i] ^ values[j]).bit_count() <= radius
        }
        assert got == want


def test_links_of_large_buckets(spark, monkeypatch):
    """Chains of close values, with buckets that must be split."""
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    rng = random.Random(4)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values)[:12]:
        for _ in range(25):
            v ^= 1 << rng.randrange(64) | 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(v)
    rows = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in component_roots(simhash.near_links(rows)).collect()}
    want = groups(values, 4)
    unsigned = lambda x: x % 2**64
    got = {v: unsigned(roots.get(int(np.uint64(v).astype(np.int64)), int(np.uint64(v).astype(np.int64)))) for v in values}
    same = lambda label: {frozenset(v for v in label if label[v] == x) for x in label.values()}
    assert same(got) == same(want)


def test_long_chain(spark):
    edges = [(i + 1, i) for i in range(300)] + [(1000 + i, 1000) for i in range(1, 50)]
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 50)}


def test_odd_rows(odd_docs, no_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted([tuple(r) for r in simhash.near_duplicates(odd_docs).collect()], key=repr) == expected(rows)
    assert simhash.near_duplicates(no_docs).count() == 0


def test_real_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = [tuple(r) for r in simhash.near_duplicate_documents(spark, small_dir).collect()]
    assert sorted(got, key=repr) == expected(rows)
    assert any(r[0] != r[2] for r in got)
