import random

import pytest

# Invented words; the rows below are made up for the tests.
WORDS = "tarn obel firo ganet lusk moro pendil quay rost silva tumber ulm verd wixa yoll zant".split()


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "a", "en", "is"]) for _ in range(n))


@pytest.fixture(scope="session")
def prose():
    return made_up


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, short, repeated and long texts, null ids, and a clashing extra column."""
    long = made_up(1, 30_000)
    texts = [None, "", " \t\n ", "a", "É Ü ß", made_up(2, 40), made_up(2, 40), made_up(3, 6), "x" * 5000, long, "\n" * 70 + made_up(2, 40)]
    rows = [(i, t, "en" if i % 2 else None, "s0", 7, -i) for i, t in enumerate(texts)]
    rows += [rows[5], (None, made_up(4, 12), None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, length long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
