import math
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from seiscope.llm import scoring


def words(text):
    return (text or "").encode().lower().split() + [b""]


def expected(rows):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words(t))
    return sorted([(i, held(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), n, round(base(t), 3)) for i, t in rows], key=repr)


def result(rows):
    return sorted([(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in rows], key=repr)


def test_real_documents(spark, mid_dir):
    rows = scoring.document_scores(spark, mid_dir).collect()
    docs = [tuple(r) for r in spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert result(rows) == expected(docs)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)  # a lower perplexity than the baseline


def test_odd_rows(odd_docs, no_docs):
    rows = scoring.scored(odd_docs).collect()
    assert result(rows) == expected([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert scoring.scored(no_docs).count() == 0


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    counts = rng.poisson(rng.gamma(0.1, 30, (20, 20))).astype(float)
    counts[3] = 0
    assert scoring.predictive(counts).sum(axis=1) == pytest.approx(1)
    by_count, n_words = np.array([0, 1, 2, 3, 10, 200]), np.array([1, 500, 100, 40, 9, 2])
    assert (scoring.rare_words(by_count, n_words) * n_words).sum() == pytest.approx(1)


def hash_of(word):
    return int(np.uint64(xxhash.xxh64_intdigest(word) if word else 0).astype(np.int64))


def neighbours(text):
    return list(zip([b"", *words(text)], words(text)))


def test_scores_match_a_plain_computation(spark, prose):
    texts = [prose(i, 60) + f" only{i} once{i}" for i in range(40)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    counts = Counter(w for t in learned for w in words(t))
    pairs = Counter(p for t in learned for p in neighbours(t))
    every = sorted({p for t in texts for p in neighbours(t)})
    context, follower = np.array([[hash_of(w) for w in p] for p in every], np.int64).T
    kept, given = scoring.seat_pairs(context, follower & (2**48 - 1), np.array([pairs[p] for p in every]), np.ones(len(every)))
    seated = {p: (k, g) for p, k, g in zip(every, kept, given)}
    model = scoring.train(scoring.blocks(docs), spark.createDataFrame([(hash_of(w), n) for w, n in counts.items()], "word long, count long"))
    symbol = {w: list(model.symbols).index(hash_of(w)) + 1 if hash_of(w) in model.symbols else 0 for p in every for w in p}

    def chance(before, after):
        rare = np.interp(counts[after], model.rare_counts, model.rare) if symbol[after] == 0 else 0
        coarse = 10 ** (model.transitions[symbol[before], symbol[after]] + rare)
        k, g = seated[before, after]
        return (k + (scoring.STRENGTH + g) * coarse) / (scoring.STRENGTH + counts[before])

    got = {r.doc_id: r.score for r in scoring.scored(docs).collect()}
    assert got == pytest.approx({i: sum(math.log10(chance(*p)) for p in neighbours(t)) for i, t in enumerate(texts)}, rel=1e-5)


def test_rare_words_are_known_by_what_they_follow(spark, prose):
    pairs = " ".join(f"left{i} right{i}" for i in range(300))  # made up for the test
    swapped = " ".join(f"left{i} right{(i + 7) % 300}" for i in range(300))
    held = [i for i in range(40) if zlib.crc32(str(i).encode()) % 5 == 1]
    texts = {i: pairs for i in range(40)} | {held[0]: pairs, held[1]: swapped}
    got = {r.doc_id: r for r in scoring.scored(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got[held[0]].base_score == pytest.approx(got[held[1]].base_score)
    assert got[held[0]].score > got[held[1]].score + 300


def test_groups_share_a_frequent_word(spark, prose, monkeypatch):
    docs = spark.createDataFrame([(i, " the ".join(prose(i, 100).split())) for i in range(50)], "doc_id long, text string").coalesce(1)
    whole = {r.doc_id: r.score for r in scoring.scored(docs).collect()}
    monkeypatch.setattr(scoring, "GROUP_TOKENS", 1000)
    assert {r.doc_id: r.score for r in scoring.scored(docs).collect()} == pytest.approx(whole, rel=0.05)  # groups of a few hundred words differ in discount

    coded = scoring.staged(scoring.blocks(docs), "token_blocks")
    block = coded.first()
    hashes, counts = np.array(block.words), np.array(block.counts)
    shares = scoring.shares_of(coded, spark.createDataFrame(list(zip(hashes.tolist(), counts.tolist())), "word long, count long"))
    assert shares.groups > 5 and shares.parts.max() > 1
    rows = scoring.seated_pairs(coded, shares).collect()
    before, _, group, _ = scoring.pairs_of(hashes, np.frombuffer(zlib.decompress(block.tokens), np.int32), shares)
    unpack = lambda name: np.concatenate([np.frombuffer(zlib.decompress(r[name]), np.float32) for r in sorted((r for r in rows if r.block), key=lambda r: r.group)])
    given = np.zeros(len(hashes))
    np.add.at(given, before[scoring.starts_of(group, before)], unpack("given"))
    assert np.bincount(before, unpack("kept")) + given == pytest.approx(counts, rel=1e-4)  # no customer is lost
    totals = Counter()
    for r in rows:
        if r.block is None:
            totals[r.word] += r.total
    assert totals == pytest.approx({w: given[hashes.tolist().index(w)] for w in shares.frequent.tolist()}, rel=1e-4)
