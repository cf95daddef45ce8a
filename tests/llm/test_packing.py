import math
import os
import zlib

import numpy as np
import pytest

from seiscope.llm import packing

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(FILE)


def check(rows, texts, tokenizer, size=2048):
    """Exact round trip: pieces hold the document's ids in order, sequences have no gap or overlap."""
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(math.ceil(len(ids) / size)))
        for r in own:
            part = ids[r.piece * size : (r.piece + 1) * size]
            assert (r.start, r.length) == (r.piece * size, len(part))
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    return len(sequences)


def test_real_documents(spark, mid_dir, tokenizer):
    rows = packing.packed_documents(spark, mid_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    n = check(rows, texts, tokenizer)
    assert n <= math.ceil(sum(r.length for r in rows) / 2048) * 1.01 + 1


def test_odd_rows(odd_docs, no_docs, tokenizer):
    strange = ["It's  x's.. ÀÉ ΑΣ. 12,3 \t\r q <|endoftext|>b", "éa ́b", "日本 語。", "from İstanbul to İzmir and back"]
    docs = odd_docs.where("doc_id is not null").dropDuplicates().select("doc_id", "text")
    docs = docs.union(docs.sparkSession.createDataFrame([(100 + i, t) for i, t in enumerate(strange)], docs.schema))
    check(packing.pack_documents(docs, FILE).collect(), dict(docs.collect()), tokenizer)
    assert packing.pack_documents(odd_docs, FILE).where("piece = 0").count() == odd_docs.count()
    assert packing.pack_documents(no_docs, FILE).count() == 0


def test_words_split_by_the_tokenizer(tokenizer, monkeypatch):
    """Words keep their own ids, also when one in their batch has several end marks."""
    words = ["road", "İstanbul", "ferry", "aİb", "harbour", "winter"]
    ids = {w: tokenizer.encode(w, add_special_tokens=False).ids for w in words}
    for plain in (packing.is_plain, str.isalpha):
        monkeypatch.setattr(packing, "is_plain", plain)
        encoder = packing.WordEncoder(tokenizer.to_str())
        encoder.encode_parts(set(words))
        assert {w: np.frombuffer(encoder.parts[w], np.uint32).tolist() for w in words} == ids


def test_sequences_hold_the_ids(odd_docs, tokenizer):
    pieces = packing.staged(packing.tokenize_pieces(odd_docs, FILE, with_ids=True), "test_pieces")
    packed = packing.pack_pieces(pieces)
    sequences = {r.sequence_id: r.ids for r in packing.training_sequences(packed).collect()}
    for r in packed.collect():
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids


def test_sum_of_squares_choice():
    """Each item goes where the sum of squared counts becomes smallest."""
    rng = np.random.default_rng(5)
    sizes, cap = rng.integers(1, 12, 300), 12
    sequence, offset = packing.place_by_squares(sizes, cap)
    gaps = {}
    cost = lambda g: sum(v * v for v in np.bincount([x for x in g.values() if x], minlength=cap + 1)[1:].tolist())
    for size, s, at in zip(sizes.tolist(), sequence.tolist(), offset.tolist()):
        options = [cost({**gaps, b: g - size}) for b, g in gaps.items() if g >= size]
        if options:
            assert cost({**gaps, s: gaps[s] - size}) == min(options)
        else:
            assert s not in gaps
        assert at == cap - gaps.get(s, cap)
        gaps[s] = gaps.get(s, cap) - size
