import codecs
import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from seiscope.llm import pieces

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    codecs.register_error("each_byte", pieces.each_byte)
    with open(MODEL_FILE, "rb") as f:
        return pieces.PieceTokenizer(f.read())


def odd_texts():
    """Made-up strings: runs of spaces, marks, letters of several scripts and characters without a piece."""
    rng = random.Random(5)
    parts = ["  ", " ", "a", "e", "th", "ing", " the", "\n", "\t", "\0", "▁", "é", "日", "🙂", "²", "_", ".", "(", "\\", "{", "1", "İ", "ẞ", "​"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(5000)]
    return texts + [" " * n for n in range(70)] + [" " * n + "the" for n in range(40)] + ["a" * 5000, "x" * 50_000, "  \n" * 2000]


def test_same_ids_and_texts_as_the_library(tokenizer, library):
    for text in odd_texts():
        ids = tokenizer.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True), text[:50]
        assert tokenizer.decode(ids) == library.decode(ids.tolist()), text[:50]


def test_placing_equals_merging(tokenizer, prose):
    for word in set(prose(8, 3000).split()):
        assert tokenizer.placed("▁" + word) == tokenizer.merged("▁" + word)


def test_incomplete_characters(tokenizer, library):
    snowman = [tokenizer.byte_ids[b] for b in "☃".encode()]
    for ids in [snowman, snowman[:2], snowman[1:], [1, *snowman[:1], 264, *snowman]]:
        assert tokenizer.decode(np.array(ids, "<u4")) == library.decode(ids)


def test_documents(spark, odd_docs, no_docs, library):
    found = pieces.encoded(odd_docs, MODEL_FILE)
    rows = found.collect()
    texts = [r.text or "" for r in odd_docs.collect()]
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert [r.text for r in pieces.decoded(found, MODEL_FILE).collect()] == texts
    assert pieces.encoded(no_docs, MODEL_FILE).count() == 0


def test_real_documents(spark, small_dir, library):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = pieces.encoded_documents(spark, small_dir).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ids = library.encode(docs[r.doc_id], add_bos=True, add_eos=True)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
