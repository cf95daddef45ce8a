import numpy as np

from seiscope.llm import language


def test_presence_counts_distinct_grams():
    letters = language.letter_table()
    texts = ["", "12 - 3", "aba", "ABA aba!", "ab. 1 cé"]
    present = language.gram_presence(texts, letters)

    def grams(text):
        text = "".join(c if c.isalpha() else " " for c in text.lower())
        while "  " in text:
            text = text.replace("  ", " ")
        return {text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1)} - {" "}

    want = [len(grams(t)) for t in texts]
    assert all(got <= n and got >= n - 1 for got, n in zip(present.sum(axis=1), want))  # hashing may merge two
    assert not present[1, :].any()
    assert (present[2] <= present[3]).all()


def test_weights_equal_kernel_regression():
    """The folded matrix gives what the kernel against every landmark gives."""
    rng = np.random.default_rng(1)
    present = rng.random((60, language.GRAM_SLOTS)) < np.where(np.arange(60) % 2, 0.02, 0.05)[:, None]
    names = np.where(np.arange(60) % 2, "xx", "yy").astype(object)
    model = language.fit(present, names, landmarks=60, ridge=1e-9)
    scores = language.normalised(present) @ model.weights
    assert [model.languages[i] for i in scores.argmax(axis=1)] == names.tolist()
    assert np.allclose(np.abs(scores), 1, atol=0.05)  # nothing is lost with every text a landmark


def test_held_out_accuracy(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    rows = language.document_languages(spark, mid_dir).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out and r.lang]
    assert len(rows) == docs.count()
    assert sum(r.lang_pred == r.lang for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(odd_docs, no_docs):
    model = language.train(odd_docs)
    rows = language.predict(odd_docs, model, ["doc_id", "length"]).collect()
    assert len(rows) == odd_docs.count()
    blank = {r.doc_id for r in odd_docs.collect() if not any(c.isalpha() for c in r.text or "")}
    assert all((r.lang_pred == "und") == (r.doc_id in blank) or r.doc_id is None for r in rows)
    assert language.predict(no_docs, language.train(no_docs), ["doc_id"]).count() == 0
    assert {r.lang_pred for r in language.predict(odd_docs, language.train(no_docs), ["doc_id"]).collect()} == {"und"}
