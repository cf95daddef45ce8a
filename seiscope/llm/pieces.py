"""Encoding texts as SentencePiece ids and back, with a vocabulary built by merging."""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from seiscope.llm.common import staged, text_slices
from seiscope.sources.tables import read_parquet

SPACE = "▁"
CACHED_PARTS = 600_000
LATIN = "A-Za-z\u00c0-\u024f"
# Ways to cut a text where no piece of the vocabulary can join what is left and right; finest first.
PARTS = [f"{SPACE}*[{LATIN}]+|{SPACE}*[^{SPACE}{LATIN}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s).+"]


class PieceTokenizer:
    """Ids of texts under a SentencePiece model of merge type with byte fallback, and texts of ids.

    Merging joins, again and again, the two neighbours whose joint piece has the best score. The same
    result comes from placing whole pieces from left to right: the longest that matches, as long as
    merging it together with the piece before leaves both as they are. Where no piece fits, the last
    one is taken back and its end marked as a place that leads nowhere, so no place is tried twice.
    Characters without a piece become one id for each byte. The known parts of texts, mostly words,
    are kept with their ids.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.bos, self.eos = self.model.bos_id(), self.model.eos_id()
        self.scores: dict[str, float] = {}
        self.piece_ids: dict[str, int] = {}
        self.byte_ids, self.surfaces = {}, []
        for i in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif self.model.is_control(i) or self.model.is_unknown(i):
                self.surfaces.append(b"" if self.model.is_control(i) else " \u2047 ".encode())
            elif self.model.is_unused(i):
                raise ValueError("models with unused pieces are not supported")
            else:
                self.piece_ids[piece], self.scores[piece] = i, self.model.get_score(i)
                self.surfaces.append(piece.replace(SPACE, " ").encode())
        self.spaced = {i for p, i in self.piece_ids.items() if p[0] == SPACE}
        if len(self.byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        shared = Counter(s for p, s in self.scores.items() if len(p) > 1)
        tied = [re.escape(p) for p, s in self.scores.items() if len(p) > 1 and shared[s] > 1]
        self.tied = re.compile("|".join(tied)) if tied else None
        self.part = next(p for p in map(re.compile, PARTS) if all(p.fullmatch(x) and len(p.findall(x)) == 1 for x in self.scores))
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            if self.merged(piece) == [piece]:  # others never come out of merging
                self.automaton.add_word(piece, (len(piece) - 1, piece))
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.automaton), "") for p in self.automaton}
        self.automaton.make_automaton()
        self.characters = {p for p in self.scores if len(p) == 1}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of ``text`` by merging; of equally good pairs the leftmost goes first."""
        parts = list(text)
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        waiting: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (joint := parts[left] + parts[right]) in self.scores:
                heapq.heappush(waiting, (-self.scores[joint], left, right, joint))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while waiting:
            _, left, right, joint = heapq.heappop(waiting)
            if not parts[left] or not parts[right] or parts[left] + parts[right] != joint:
                continue  # one of the two has been merged since
            parts[left], parts[right] = joint, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' joint text gives these two again."""
        found = self.neighbours[left, right] = not left or self.merged(left + right) == [left, right]
        return found

    def placed(self, text: str) -> list[str]:
        """The pieces of ``text``, whose characters are all in the vocabulary."""
        if self.tied and self.tied.search(text):
            return self.merged(text)  # here the order of merging depends on places, which pairs don't show
        longest = [""] * len(text)
        for end, (before_end, piece) in self.automaton.iter(text):
            longest[end - before_end] = piece  # ends ascend, so the longest stays
        failed = bytearray(len(text) // 8 + 1)
        pieces, shorter, neighbours = [""], self.shorter, self.neighbours
        at, piece = 0, longest[0]
        while True:
            last = pieces[-1]
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = neighbours.get((last, piece))
                    if fits or fits is None and self.may_follow(last, piece):
                        break
                piece = shorter[piece]
            if piece:
                pieces.append(piece)
                if end == len(text):
                    return pieces[1:]
                at, piece = end, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(last)
                piece = shorter[pieces.pop()]

    def encode_part(self, part: str) -> bytes:
        if self.characters.issuperset(part):
            runs = [part]
        else:
            runs = ["".join(run) for _, run in groupby(part, self.characters.__contains__)]
        ids: list[int] = []
        for run in runs:
            if run[0] in self.characters:
                ids += map(self.piece_ids.__getitem__, self.placed(run))
            else:
                ids += map(self.byte_ids.__getitem__, run.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` with the begin and end ids."""
        parts = self.part.findall(self.model.normalize(text))
        known = self.known
        if len(known) > CACHED_PARTS:
            known.clear()
        for part in set(parts).difference(known):
            known[part] = self.encode_part(part)
        ends = np.array([self.bos, self.eos], "<u4").tobytes()
        return np.frombuffer(ends[:4] + b"".join(map(known.__getitem__, parts)) + ends[4:], "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``. A byte that is no part of a character becomes U+FFFD."""
        joined = b"".join(map(self.surfaces.__getitem__, ids.tolist()))
        if next((i for i in ids if self.surfaces[i]), None) in self.spaced:
            joined = joined[1:]  # the space that encoding puts before a text
        return joined.decode(errors="each_byte")


def each_byte(error: UnicodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


def encoded(docs: DataFrame, model_file: str, with_ids: bool = True) -> DataFrame:
    """Encode every whole text of ``docs`` (doc_id, text) and decode the ids again.

    Returns, for each row, doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    numbers), decoded_sha256 (of the decoded text in UTF-8) and, unless left out, the ids. A null text
    is an empty one: the begin and end ids alone. Repeated rows and rows without a doc_id each
    get a row; other columns are not looked at.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codecs.register_error("each_byte", each_byte)
        held = shared.value  # stays in the worker between tasks, and the known parts with it
        tokenizer = held.get("tokenizer") or held.setdefault("tokenizer", PieceTokenizer(held["model"]))
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in text_slices(texts, 4_000_000):
                rows = []
                for doc_id, text in zip(batch["doc_id"].iloc[part], texts[part]):
                    ids = tokenizer.encode(text)
                    digests = [hashlib.sha256(x).hexdigest() for x in (ids, tokenizer.decode(ids).encode())]
                    rows.append((doc_id, len(ids), *digests, ids.tolist() if with_ids else None))
                out = pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])
                yield out if with_ids else out.drop(columns="ids")

    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(encode, columns + ", ids array<long>" * with_ids)


def decoded(rows: DataFrame, model_file: str) -> DataFrame:
    """The texts of ``rows`` (doc_id, ids): doc_id and text; null ids give an empty text."""
    with open(model_file, "rb") as f:
        shared = rows.sparkSession.sparkContext.broadcast({"model": f.read()})

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codecs.register_error("each_byte", each_byte)
        held = shared.value
        tokenizer = held.get("tokenizer") or held.setdefault("tokenizer", PieceTokenizer(held["model"]))
        for batch in batches:
            texts = [tokenizer.decode(np.array([] if ids is None else ids, "<u4")) for ids in batch["ids"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts})

    return rows.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document of ``documents``."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return staged(encoded(read_parquet(spark, data_dir, "documents"), model_file, with_ids=False), "pieces")
