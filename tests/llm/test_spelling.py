import random
from collections import Counter

import pytest

from seiscope.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: dict[str, int], factor: int = 5):
    """All words compared with all others."""
    found = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= factor * n else None
        found[word] = (form, n, len(near), words[form] if form else None)
    rows = set()
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, *rest))
    return rows


def some_words(seed: int, n: int) -> dict[str, int]:
    """Made-up words, many of them one to three edits from another."""
    rng = random.Random(seed)
    words = {"".join(rng.choice("etanioszàÿ") for _ in range(rng.choice([6, 7, 8, 60]))) for _ in range(n // 4)}
    for word in [*words, *words, *words]:
        i = rng.randrange(len(word))
        words.add(word[:i] + rng.choice(["", "e", "q", word[i] * 2]) + word[i + 1 :])
    return {w: rng.choice([5, 6, 30, 31, 155, 900, 5000]) for w in words}


@pytest.mark.parametrize("part_words", [4000, 10])
def test_every_pair(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    words = some_words(part_words, 900) | {"x" * 4999 + "a": 7, "x" * 5000: 40, "x" * 5000 + "y": 300}
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == expected(words)


def test_words_of_odd_texts(spark, odd_docs, no_docs):
    rows = spelling.word_counts(odd_docs, min_letters=1, min_count=1).collect()
    counts = Counter(w for r in odd_docs.collect() for w in spelling.words_of(r.text or ""))
    assert {r.word: r.n for r in rows} == counts
    assert spelling.spelling_variants(spelling.word_counts(no_docs)).count() == 0


def test_real_documents(spark, small_dir):
    words = spelling.word_counts(spark.read.parquet(f"{small_dir}/documents.parquet"))
    counts = {r.word: r.n for r in words.collect()}
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == expected(counts)
